"""Hourly series jobs: grid building, diagnosis, smoothing, forecasting
scores and temporal cross-validation over ``series_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import series_kernels as K
from quarry.operators import timeseries as TS
from quarry.operators.lagged_forecasts import Measure, lagged_forecast_validation
from quarry.operators.seasonal_forms import seasonal_form_selection
from quarry.session import cut_lineage, new_result_dir
from quarry.sources import read_table, write_parquet

READINGS_SCHEMA = T.StructType([
    T.StructField("series_key", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("v1", T.DoubleType()), T.StructField("v2", T.DoubleType()),
    T.StructField("v3", T.DoubleType())])


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the declared schema (extra columns are not read)."""
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/series_points.parquet")


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.hourly_grid(read_readings(spark, data_dir))


def write_hourly_grid(df: DataFrame, path: str) -> None:
    write_parquet(df, path, partition_by=["series_key"])


def series_hourly_grid_job(spark, data_dir, out_dir: str | None = None):
    """The hourly grid, also written by series to ``out_dir`` (a new folder if not given)."""
    hourly = cut_lineage(grid(spark, data_dir))
    write_hourly_grid(hourly, f"{out_dir or new_result_dir(spark, 'hourly_grid')}/series_hourly")
    return hourly


def time_delay_embedding_job(spark, data_dir):
    return TS.time_delay_embedding(grid(spark, data_dir), "v1", 2, 2)


def running_stats_job(spark, data_dir):
    return TS.running_stats(grid(spark, data_dir), "v1")


def moving_average_bands_job(spark, data_dir):
    return TS.moving_average_bands(grid(spark, data_dir), "v1", 24, 1.96)


def seasonal_decomposition_job(spark, data_dir, model: str = "additive"):
    return TS.seasonal_decomposition(grid(spark, data_dir), "v1", 24, model)


def invert_differencing_job(spark, data_dir, second_diff: bool = False):
    return TS.invert_differencing(grid(spark, data_dir), "v1", 24, second_diff)


def forecast_error_metrics_job(spark, data_dir):
    return TS.forecast_error_metrics(grid(spark, data_dir), "v1", 24, 24)


def temporal_cv_splits_job(spark, data_dir, method: str = "blocked"):
    return TS.temporal_cv_splits(grid(spark, data_dir), method)


def randomised_cv_splits_job(spark, data_dir, method: str = "modified", seed: int = 0):
    return TS.randomised_cv_splits(grid(spark, data_dir), method, seed=seed)


def acf_pacf_job(spark, data_dir, max_lag: int = 48):
    return K.per_series(grid(spark, data_dir), K.acf_pacf_kernel(max_lag),
                        "series_key string, lag int, acf double, pacf double, band double", ["v1"])


ADF_SCHEMA = ("series_key string, adf_stat double, p_value double, used_lag int, n_obs int, "
              "crit_1 double, crit_5 double, crit_10 double, stationary boolean")


def adf_stationarity_job(spark, data_dir, signif: float = 0.05):
    return K.per_series(grid(spark, data_dir), K.adf_kernel("v1", signif), ADF_SCHEMA, ["v1"])


def differencing_order_job(spark, data_dir):
    return K.per_series(grid(spark, data_dir), K.differencing_order_kernel("v1"),
                        "series_key string, diff_order int, p_value double", ["v1"])


def exponential_smoothing_fixed_job(spark, data_dir, model: str = "simple"):
    return K.per_series(grid(spark, data_dir), K.exponential_smoothing_kernel(model),
                        "series_key string, ts timestamp, kind string, value double", ["v1"])


def smoothing_parameter_search_job(spark, data_dir):
    return K.per_series(grid(spark, data_dir), K.smoothing_search_kernel(24),
                        "series_key string, model string, alpha double, beta double, "
                        "gamma double, phi double, sse double", ["v1"])


def heteroskedasticity_tests_job(spark, data_dir):
    return K.per_series(grid(spark, data_dir), K.heteroskedasticity_kernel("v1"),
                        "series_key string, white_p double, breusch_pagan_p double, "
                        "goldfeld_quandt_p double", ["v1"])


def granger_causality_matrix_job(spark, data_dir):
    return K.per_series(grid(spark, data_dir), K.granger_kernel(),
                        "series_key string, response string, predictor string, min_p_value double",
                        ["v1", "v2", "v3"])


def cointegration_tests_job(spark, data_dir):
    return K.per_series(grid(spark, data_dir), K.cointegration_kernel(),
                        "series_key string, test string, hypothesis string, statistic double, "
                        "crit_5 double, reject boolean", ["v1", "v2", "v3"])


def kendall_tau_job(spark, data_dir, method: str = "kendall"):
    return K.per_series(grid(spark, data_dir), K.correlation_kernel(method),
                        "series_key string, method string, n bigint, coefficient double",
                        ["v1", "v2"])


SERIES_HOURLY_GRID_SQL = """
WITH r AS (SELECT DISTINCT series_key, ts, v1, v2, v3 FROM series_points),
h AS (SELECT series_key, date_trunc('hour', ts) AS ts,
        avg(CASE WHEN v1::VARCHAR IN ('nan', '-nan') THEN NULL ELSE v1 END) AS v1,
        avg(CASE WHEN v2::VARCHAR IN ('nan', '-nan') THEN NULL ELSE v2 END) AS v2,
        avg(CASE WHEN v3::VARCHAR IN ('nan', '-nan') THEN NULL ELSE v3 END) AS v3
      FROM r GROUP BY 1, 2),
g AS (SELECT series_key, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
      FROM h GROUP BY 1),
j AS (SELECT g.series_key, g.ts, h.v1, h.v2, h.v3, h.ts IS NULL AS filled,
        epoch(g.ts) AS e FROM g LEFT JOIN h USING (series_key, ts)),
w AS (SELECT *,
  last_value(CASE WHEN v1 IS NOT NULL THEN struct_pack(t := e, v := v1) END IGNORE NULLS)
    OVER (PARTITION BY series_key ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p1,
  first_value(CASE WHEN v1 IS NOT NULL THEN struct_pack(t := e, v := v1) END IGNORE NULLS)
    OVER (PARTITION BY series_key ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n1,
  last_value(CASE WHEN v2 IS NOT NULL THEN struct_pack(t := e, v := v2) END IGNORE NULLS)
    OVER (PARTITION BY series_key ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p2,
  first_value(CASE WHEN v2 IS NOT NULL THEN struct_pack(t := e, v := v2) END IGNORE NULLS)
    OVER (PARTITION BY series_key ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n2,
  last_value(CASE WHEN v3 IS NOT NULL THEN struct_pack(t := e, v := v3) END IGNORE NULLS)
    OVER (PARTITION BY series_key ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p3,
  first_value(CASE WHEN v3 IS NOT NULL THEN struct_pack(t := e, v := v3) END IGNORE NULLS)
    OVER (PARTITION BY series_key ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n3
  FROM j)
SELECT series_key, ts,
  coalesce(v1, CASE WHEN n1.t = p1.t THEN p1.v ELSE p1.v + (n1.v - p1.v) * (e - p1.t) / (n1.t - p1.t) END) AS v1,
  coalesce(v2, CASE WHEN n2.t = p2.t THEN p2.v ELSE p2.v + (n2.v - p2.v) * (e - p2.t) / (n2.t - p2.t) END) AS v2,
  coalesce(v3, CASE WHEN n3.t = p3.t THEN p3.v ELSE p3.v + (n3.v - p3.v) * (e - p3.t) / (n3.t - p3.t) END) AS v3,
  filled
FROM w
"""

_GRID = f"grid AS ({SERIES_HOURLY_GRID_SQL})"

RUNNING_STATS_SQL = f"""
WITH {_GRID}
SELECT series_key, ts,
  coalesce(sum(v1) OVER w, 0)::DOUBLE AS cum_sum, avg(v1) OVER w AS cum_mean,
  stddev_samp(v1) OVER w AS cum_std
FROM grid WINDOW w AS (PARTITION BY series_key ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TIME_DELAY_EMBEDDING_SQL = f"""
WITH {_GRID},
x AS (SELECT series_key, ts, lag(v1, 2) OVER w AS t_m1, lag(v1, 1) OVER w AS t_m0, v1 AS t_p1,
        lead(v1, 1) OVER w AS t_p2 FROM grid WINDOW w AS (PARTITION BY series_key ORDER BY ts))
SELECT * FROM x WHERE t_m1 IS NOT NULL AND t_m0 IS NOT NULL AND t_p1 IS NOT NULL AND t_p2 IS NOT NULL
"""

FORECAST_ERROR_METRICS_SQL = f"""
WITH {_GRID},
r AS (SELECT series_key, ts, v1 AS a, lag(v1, 24) OVER (PARTITION BY series_key ORDER BY ts) AS sn,
        row_number() OVER (PARTITION BY series_key ORDER BY ts DESC) AS back FROM grid),
lt AS (SELECT series_key, a AS last FROM r WHERE back = 25),
f AS (SELECT r.series_key, a, 'naive' AS model, lt.last AS p FROM r LEFT JOIN lt USING (series_key) WHERE back <= 24
      UNION ALL SELECT series_key, a, 'seasonal_naive', sn FROM r WHERE back <= 24),
s AS (SELECT series_key, model, count(*) AS n, avg(abs(p - a)) AS mae, avg((p - a) * (p - a)) AS mse,
        avg(CASE WHEN a <> 0 THEN abs(p - a) / abs(a) END) AS mape,
        round_even(100 * avg(CASE WHEN abs(p) + abs(a) = 0 THEN 0.0 ELSE abs(p - a) / ((abs(p) + abs(a)) / 2) END), 2)
          AS smape
      FROM f WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2)
SELECT series_key, model, n, mae, mse, sqrt(mse) AS rmse, mape, smape,
  (row_number() OVER (PARTITION BY series_key ORDER BY sqrt(mse), model))::INT AS rank
FROM s
"""

TEMPORAL_CV_SPLITS_SQL = f"""
WITH {_GRID},
r AS (SELECT series_key, ts, row_number() OVER (PARTITION BY series_key ORDER BY ts) - 1 AS p,
        count(*) OVER (PARTITION BY series_key) AS n FROM grid),
f AS (SELECT r.*, fold, n // 5 AS base, n % 5 AS extra FROM r, range(0, 5) t(fold)),
b AS (SELECT *, fold * base + least(fold, extra) AS s,
        fold * base + least(fold, extra) + base + CASE WHEN fold < extra THEN 1 ELSE 0 END AS e FROM f)
SELECT series_key, ts, fold::INT AS fold, CASE WHEN p >= s AND p < e THEN 'test' ELSE 'train' END AS role
FROM b
"""


def series_forecast_evaluation_job(spark, data_dir):
    """Whole series job: stationarity diagnosis, lag differencing, a time
    split, smoothing fits, forecasts, undone differences and error scores."""
    return K.per_series(grid(spark, data_dir), K.forecast_evaluation_kernel(),
                        "series_key string, model string, diff_order int, n bigint, mae double, "
                        "rmse double, smape double", ["v1"])


def lagged_forecast_validation_job(spark, data_dir, n_lags: int = 24, measures: dict[str, Measure] | None = None):
    """Linear forecasts of the next hour from the last ``n_lags``, scored on every fold of
    every time-ordered split by root mean squared error and the caller's own ``measures``."""
    lagged = TS.time_delay_embedding(grid(spark, data_dir), "v1", n_lags, 1)
    return lagged_forecast_validation(lagged, [f"t_m{i}" for i in range(n_lags)], "t_p1", "t_m0", measures=measures)


def seasonal_form_selection_job(spark, data_dir):
    """Whether trend and season of each series add up or multiply, by the error on its last day."""
    return seasonal_form_selection(grid(spark, data_dir))
