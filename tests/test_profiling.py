import pytest
from duck_compare import assert_frames_match
from pyspark.sql import functions as F

from quarry.operators import cleaning, encoding, profile
from quarry.plans import profiling as P
from quarry.plans import profiling_sql as S

CASES = [
    (P.missing_value_profile_job, S.MISSING_VALUE_PROFILE_SQL),
    (P.column_summary_job, S.COLUMN_SUMMARY_SQL),
    (P.group_statistics_job, S.GROUP_STATISTICS_SQL),
    (P.value_counts_job, S.VALUE_COUNTS_SQL),
    (P.class_balance_job, S.CLASS_BALANCE_SQL),
    (P.target_rate_by_category_job, S.TARGET_RATE_BY_CATEGORY_SQL),
    (P.histogram_bins_job, S.HISTOGRAM_BINS_SQL),
    (P.boxplot_stats_job, S.BOXPLOT_STATS_SQL),
    (P.lorenz_curve_job, S.LORENZ_CURVE_SQL),
    (P.gini_coefficient_job, S.GINI_COEFFICIENT_SQL),
    (P.duplicate_report_job, S.DUPLICATE_REPORT_SQL),
    (P.keep_most_complete_job, S.KEEP_MOST_COMPLETE_SQL),
    (P.drop_uninformative_columns_job, S.DROP_UNINFORMATIVE_COLUMNS_SQL),
    (P.downcast_types_job, S.DOWNCAST_TYPES_SQL),
    (P.faceted_filter_job, S.FACETED_FILTER_SQL),
    (P.remove_small_groups_job, S.REMOVE_SMALL_GROUPS_SQL),
    (P.composite_score_job, S.COMPOSITE_SCORE_SQL),
    (P.pivot_table_summary_job, S.PIVOT_TABLE_SUMMARY_SQL),
    (P.one_hot_encoding_job, S.ONE_HOT_ENCODING_SQL),
    (P.factorize_codes_job, S.FACTORIZE_CODES_SQL),
    (P.ordinal_frequency_codes_job, S.ORDINAL_FREQUENCY_CODES_SQL),
    (P.rows_with_missing_job, S.ROWS_WITH_MISSING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_frames_match(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_frames_match(job(spark, odd), sql, odd)


def test_known_shape_statistics(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 1.0), ("g", 2.0), ("g", 5.0), (None, 3.0)], "k string, v double")
    row = profile.group_statistics(df, "v", "k").first()
    assert row["count"] == 4 and row["mode"] == 1.0
    assert row.skew == pytest.approx(1.658524, abs=1e-6)
    assert row.kurtosis == pytest.approx(2.615468, abs=1e-6)


def test_known_lorenz_and_gini(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    shares = [r.value_share for r in profile.lorenz_curve(df, "v").orderBy("k").collect()]
    assert shares == pytest.approx([0, 0.1, 0.3, 0.6, 1.0])
    assert profile.gini_coefficient(df, "v").first().gini == pytest.approx(0.25)


def test_lorenz_repeated_values_spread_in_chunks(spark):
    df = spark.createDataFrame([(2.0,)] * 7 + [(1.0,)] * 3, "v double")
    rows = profile.lorenz_curve(df, "v", chunk=2).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(11))
    assert rows[3].value_share == pytest.approx(3 / 17)
    assert rows[-1].value_share == pytest.approx(1.0)


def test_known_codes(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a")], "id long, c string")
    codes = encoding.fit_first_appearance_codes(df, "c", "id")
    out = {r.id: r.c for r in encoding.apply_codes(df, codes, "c").collect()}
    assert out == {1: 0, 2: -1, 3: 1}
    freq = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("c",), (None,)], "c string")
    got = {r.level: r.code for r in encoding.ordinal_frequency_codes(freq, "c").collect()}
    assert got == {"a": 1, "b": 0, "c": 0}


def test_density_integrates_to_one_and_shifts(spark):
    rows = [(float(x) * 0.37 % 5,) for x in range(200)]
    df = spark.createDataFrame(rows, "v double")
    d = profile.density_estimate(df, "v").orderBy("grid_index").toPandas()
    step = d.x.iloc[1] - d.x.iloc[0]
    assert (d.density.sum() * step) == pytest.approx(1.0, abs=0.02)
    shifted = profile.density_estimate(df.select((F.col("v") + 10).alias("v")), "v") \
        .orderBy("grid_index").toPandas()
    assert shifted.density.values == pytest.approx(d.density.values)


def test_sample_is_reproducible_and_sized(spark, sf01):
    app = spark.read.parquet(f"{sf01}/application.parquet")
    a = cleaning.sample_rows(app, "SK_ID_CURR", 0.3, seed=7)
    b = cleaning.sample_rows(app.repartition(5), "SK_ID_CURR", 0.3, seed=7)
    assert sorted(r.SK_ID_CURR for r in a.collect()) == sorted(r.SK_ID_CURR for r in b.collect())
    n = app.count()
    assert abs(a.count() - 0.3 * n) <= 4 * (n * 0.3 * 0.7) ** 0.5
    w = cleaning.sample_rows(app, "SK_ID_CURR", 0.5, seed=3, with_replacement=True)
    assert abs(w.count() - 0.5 * n) <= 4 * (n * 0.5) ** 0.5 + 1
    assert w.groupBy("SK_ID_CURR").agg(F.max("copy").alias("m"), F.count("*").alias("c")) \
        .filter("m != c").count() == 0


def test_risk_flags_rules(spark):
    rows = [(i, "x" if i < 10 else "y", 1 if i < 1 else 0) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, c string, t int")
    got = {r.level: r for r in encoding.risk_group_table(df, "t", ["c"], 1, 8.2, 8.2).collect()}
    assert got["x"].rate_pct == 10.0 and got["x"].high_risk == 1 and got["x"].low_risk == 0
    assert got["y"].rate_pct == 0.0 and got["y"].low_risk == 0 and got["y"].high_risk == 0
