import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from duck_compare import assert_frames_match
from pyspark.sql import functions as F
from quarry.operators import timeseries as TS
from quarry.plans import series as S

CASES = [
    (S.series_hourly_grid_job, S.SERIES_HOURLY_GRID_SQL),
    (S.running_stats_job, S.RUNNING_STATS_SQL),
    (S.time_delay_embedding_job, S.TIME_DELAY_EMBEDDING_SQL),
    (S.forecast_error_metrics_job, S.FORECAST_ERROR_METRICS_SQL),
    (S.temporal_cv_splits_job, S.TEMPORAL_CV_SPLITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_frames_match(job(spark, sf001), sql, sf001)


def test_grid_on_odd_rows(spark, odd):
    assert_frames_match(S.series_hourly_grid_job(spark, odd), S.SERIES_HOURLY_GRID_SQL, odd)


def _series(spark, values, key="k"):
    start = dt.datetime(2024, 1, 1)
    rows = [(key, start + dt.timedelta(hours=i), float(v) if v is not None else None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_key string, ts timestamp, v1 double")


def test_grid_law_and_interpolation(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("a", start, 1.0, None, 0.0), ("a", start, 1.0, None, 0.0),
            ("a", start + dt.timedelta(hours=3), 4.0, 2.0, float("nan")),
            ("a", start + dt.timedelta(hours=3, minutes=30), 6.0, None, 1.0)]
    df = spark.createDataFrame(rows, "series_key string, ts timestamp, v1 double, v2 double, v3 double")
    g = TS.hourly_grid(df).orderBy("ts").collect()
    assert [r.v1 for r in g] == pytest.approx([1.0, 2.333333333, 3.666666667, 5.0])
    assert [r.filled for r in g] == [False, True, True, False]
    assert g[0].v2 is None and g[3].v2 == 2.0


def test_embedding_known(spark):
    rows = TS.time_delay_embedding(_series(spark, [1, 2, 3, 4, 5])).orderBy("ts").collect()
    assert [(r.t_m1, r.t_m0, r.t_p1, r.t_p2) for r in rows] == [(1, 2, 3, 4), (2, 3, 4, 5)]


def test_invert_differencing_known(spark):
    df = _series(spark, [7, 10, 12, 15, 19])
    lv = TS.invert_differencing(df, horizon=2, second_diff=True).orderBy("step").collect()
    assert [r.level for r in lv] == [15.0, 19.0]
    lv1 = TS.invert_differencing(df, horizon=2).orderBy("step").collect()
    assert [r.level for r in lv1] == [15.0, 19.0]


def test_forecast_metrics_known(spark):
    vals = [50.0] * 23 + [100.0] + [100.0, 200.0]
    df = _series(spark, vals)
    got = {r.model: r for r in TS.forecast_error_metrics(df, horizon=2, season=1).collect()}
    assert got["naive"].mae == 50.0


def test_splits_known(spark):
    df = _series(spark, range(10))
    blocked = TS.temporal_cv_splits(df, "blocked", k=3).toPandas()
    pos = {t: i for i, t in enumerate(sorted(blocked.ts.unique()))}
    blocked["p"] = blocked.ts.map(pos)
    tests = blocked[blocked.role == "test"].groupby("fold").p.apply(sorted).tolist()
    assert tests == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]
    hv = TS.temporal_cv_splits(df, "hv_blocked", k=3, gap=2).toPandas()
    hv["p"] = hv.ts.map(pos)
    assert sorted(hv[(hv.fold == 1) & (hv.role == "train")].p) == [0, 1, 8, 9]
    sl = TS.temporal_cv_splits(_series(spark, range(12)), "sliding", k=3, gap=0).toPandas()
    pos12 = {t: i for i, t in enumerate(sorted(sl.ts.unique()))}
    sl["p"] = sl.ts.map(pos12)
    got = [(sorted(sl[(sl.fold == f) & (sl.role == "train")].p),
            sorted(sl[(sl.fold == f) & (sl.role == "test")].p)) for f in range(3)]
    assert got == [([0, 1, 2], [3, 4, 5]), ([2, 3, 4, 5], [6, 7, 8]), ([5, 6, 7, 8], [9, 10, 11])]


def test_montecarlo_roles_follow_origin(spark):
    df = _series(spark, range(100))
    mc = TS.randomised_cv_splits(df, "montecarlo", k=3, train_size=0.5, test_size=0.1, gap=0,
                                 seed=4).toPandas()
    mc["p"] = ((mc.ts - pd.Timestamp("2024-01-01")) / pd.Timedelta(hours=1)).astype(int)
    for f, part in mc.groupby("fold"):
        o = part.origin.iloc[0]
        assert 50 <= o < 90
        assert sorted(part[part.role == "test"].p) == list(range(o, o + 9))
        assert sorted(part[part.role == "train"].p) == list(range(o - 50, o))


def test_modified_folds_are_disjoint_and_gapped(spark):
    df = _series(spark, range(40))
    m = TS.randomised_cv_splits(df, "modified", k=5, gap=1, seed=1).toPandas()
    pos = {t: i for i, t in enumerate(sorted(m.ts.unique()))}
    m["p"] = m.ts.map(pos)
    tests = m[m.role == "test"]
    assert sorted(tests.p) == list(range(40))
    for f, part in m.groupby("fold"):
        t = set(part[part.role == "test"].p)
        for p in part[part.role == "train"].p:
            assert all(abs(p - q) > 1 for q in t)


def test_series_are_spread_over_tasks(spark):
    points = spark.range(4000).select(F.concat(F.lit("s"), F.col("id") % 40).alias("series_key"),
                                      F.timestamp_seconds(F.col("id") * 3600).alias("ts"),
                                      *[F.lit(1.0).alias(v) for v in ("v1", "v2", "v3")])
    for rows in (TS.hourly_grid(points), TS.randomised_cv_splits(TS.hourly_grid(points))):
        assert rows.select(F.spark_partition_id().alias("p")).distinct().count() > 4


def test_kernel_jobs_run(spark, sf001):
    for job in (S.acf_pacf_job, S.adf_stationarity_job, S.differencing_order_job,
                S.heteroskedasticity_tests_job, S.granger_causality_matrix_job,
                S.cointegration_tests_job, S.kendall_tau_job, S.exponential_smoothing_fixed_job,
                S.seasonal_decomposition_job, S.moving_average_bands_job):
        assert job(spark, sf001).count() > 0


def test_granger_finds_planted_lag(spark, sf001):
    g = S.granger_causality_matrix_job(spark, sf001).filter(
        (F.col("response") == "v2") & (F.col("predictor") == "v1")).collect()
    # only some sites carry the planted lag from v1 to v2
    assert any(r.min_p_value < 0.001 for r in g)


def test_seasonal_profile_sums_to_zero(spark, sf001):
    d = S.seasonal_decomposition_job(spark, sf001).toPandas()
    prof = d.dropna(subset=["seasonal"]).groupby("series_key").seasonal.apply(
        lambda s: s.iloc[:24].sum())
    assert np.allclose(prof.values, 0, atol=1e-9)
    ok = d.dropna(subset=["trend", "resid"])
    assert np.allclose(ok.observed, ok.trend + ok.seasonal + ok.resid)
