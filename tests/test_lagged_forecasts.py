import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import timeseries as TS
from quarry.operators.lagged_forecasts import lagged_forecast_validation
from quarry.plans import series


def lag_names(n):
    return [f"t_m{i}" for i in range(n)]


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(4)
    rows = []
    for key, n, level in (("a", 150, 50.0), ("b", 61, -3.0), ("tiny", 6, 0.0), ("flat", 40, 0.0)):
        values = level + np.cumsum(rng.normal(size=n)) + np.sin(np.arange(n) / 4) if key != "flat" else np.full(n, 7.0)
        rows += [(key, t.to_pydatetime(), float(v)) for t, v in zip(pd.date_range("2024-01-01", periods=n, freq="h"), values)]
    return spark.createDataFrame(rows, "series_key string, ts timestamp, v1 double")


def validated(points, **options):
    lagged = TS.time_delay_embedding(points, "v1", 3, 1)
    return lagged_forecast_validation(lagged, lag_names(3), "t_p1", "t_m0", **options)


def test_every_fold_equals_a_direct_fit(points):
    got = validated(points, measures={"mae": lambda a, p: F.avg(F.abs(a - p))}).toPandas().set_index(["series_key", "method", "fold"])
    lagged = TS.time_delay_embedding(points, "v1", 3, 1)
    expected = set()
    for method in TS.TEMPORAL_METHODS:
        split = lagged.join(TS.temporal_cv_splits(lagged, method), ["series_key", "ts"]).toPandas()
        for (key, fold), rows in split.groupby(["series_key", "fold"]):
            expected.add((key, method, fold))
            train, test = rows[rows.role == "train"], rows[rows.role == "test"]
            row = got.loc[(key, method, fold)]
            assert (row.n_train, row.n_test) == (len(train), len(test))
            if len(test):
                assert row.naive_rmse == pytest.approx(np.sqrt(np.mean((test.t_m0 - test.t_p1) ** 2)))
            if len(train) < 4 or not len(test):
                assert np.isnan(row.rmse) and np.isnan(row.mae)
                continue
            design = lambda part: np.column_stack([np.ones(len(part)), part[lag_names(3)]])
            weights = np.linalg.lstsq(design(train), train.t_p1, rcond=None)[0]
            error = design(test) @ weights - test.t_p1
            assert row.rmse == pytest.approx(np.sqrt(np.mean(error ** 2)), rel=1e-6, abs=1e-9)
            assert row.mae == pytest.approx(np.mean(np.abs(error)), rel=1e-6, abs=1e-9)
    assert set(got.index) == expected


def test_a_constant_shift_changes_no_error(points):
    columns = ["series_key", "method", "fold"]
    before = validated(points).toPandas().sort_values(columns).reset_index(drop=True)
    after = validated(points.withColumn("v1", F.col("v1") + 1000)).toPandas().sort_values(columns).reset_index(drop=True)
    pd.testing.assert_frame_equal(before, after, rtol=1e-6, atol=1e-8)


def test_no_rows_give_no_folds(points):
    assert validated(points.where("false")).count() == 0


def test_job_on_odd_readings(spark, odd):
    rows = series.lagged_forecast_validation_job(spark, odd).collect()
    assert rows and all(r.rmse is None for r in rows if r.n_train < 25 or r.n_test == 0)
