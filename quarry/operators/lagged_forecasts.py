"""Linear forecasts from lagged values, fitted and scored on every fold of time-ordered splits.

A row belongs to the training or test part of many folds.  Instead of copying
it into each of them, rows that are in the same parts of all folds form a
segment, and each task reduces a segment to a small triangular matrix that
holds all that least squares needs.  A fold's fit combines the matrices of its
segments, so a long series is never gathered in one place for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.timeseries import TEMPORAL_METHODS, fold_role
from quarry.session import cut_lineage

#: An error measure takes the actual and the predicted value of a row and returns an aggregate over rows.
Measure = Callable[[Column, Column], Column]


def rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(F.avg((predicted - actual) * (predicted - actual)))


def triangular(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``: least squares on it gives the same fit as on the rows."""
    return np.linalg.qr(rows, mode="r")


def least_squares(factors: Sequence[np.ndarray]) -> np.ndarray:
    """Weights of all columns but the last, which they are to predict, from the factors of several sets of rows."""
    whole = np.vstack(factors)
    return np.linalg.lstsq(whole[:, :-1], whole[:, -1], rcond=None)[0]


def _segment_factors(rows: DataFrame, width: int, key: str) -> DataFrame:
    """(key, parts, n, factor): each task's rows of one segment, reduced to at most ``width`` rows."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(name, parts, len(group), triangular(np.stack(group["x"])).ravel())
                   for (name, parts), group in batch.groupby([key, "parts"], dropna=False)]
            yield pd.DataFrame(out, columns=[key, "parts", "n", "factor"])

    return rows.select(key, "parts", "x").mapInPandas(reduce, f"{key} string, parts string, n long, factor array<double>")


def lagged_forecast_validation(lagged: DataFrame, lags: list[str], target: str, latest: str,
                               methods: Sequence[str] = TEMPORAL_METHODS, k: int = 5,
                               measures: dict[str, Measure] | None = None,
                               key: str = "series_key", ts: str = "ts") -> DataFrame:
    """Errors of a linear forecaster and of the naive forecast on each fold of each split.

    ``lagged`` has one row per series and time with the columns ``lags`` and
    ``target``, none of them null.  Returns one row per series, method and
    fold that has rows: ``n_train``, ``n_test``, and for each measure its
    value for the fitted forecasts and, as ``naive_<measure>``, for ``latest``
    as the forecast.  ``rmse`` is always there; ``measures`` adds others.
    Fits need as many training rows as they have weights; errors of other
    folds are null, and so are all errors of folds without test rows.
    """
    measures = {"rmse": rmse, **(measures or {})}
    width = len(lags) + 2
    whole = Window.partitionBy(key)
    folds = [(m, f) for m in methods for f in range(1 if m == "holdout" else k)]
    rows = lagged.select(key, (F.row_number().over(whole.orderBy(ts)) - 1).alias("p"), F.count(F.lit(1)).over(whole).alias("n"),
                         F.avg(target).over(whole).alias("centre"), F.array(*lags).alias("lags"),
                         F.col(target).alias("actual"), F.col(latest).alias("naive"))
    # One letter per fold: T(est), L(earn) or a dash.
    parts = [F.when((role := fold_role(m, F.col("p"), F.col("n"), F.lit(f), k)) == "test", "T")
             .when(role == "train", "L").otherwise("-") for m, f in folds]
    # An intercept absorbs any shift, and values around zero are fitted more exactly.
    shifted = F.transform("lags", lambda v: v - F.col("centre"))
    rows = rows.select(key, "actual", "naive", "centre", F.concat(*parts).alias("parts"),
                       F.concat(F.array(F.lit(1.0)), shifted, F.array(F.col("actual") - F.col("centre"))).alias("x"))

    names = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(f).alias("fold")) for m, f in folds])
    in_folds = F.filter(F.transform(names, lambda part, i: F.struct(
        part["method"].alias("method"), part["fold"].alias("fold"), F.substring("parts", i + 1, F.lit(1)).alias("part"))),
        lambda part: part["part"] != "-")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        learn, test = group[group["part"] == "L"], group[group["part"] == "T"]
        n_train = int(learn["n"].sum())
        weights = least_squares([f.reshape(-1, width) for f in learn["factor"]]) if n_train >= width - 1 else None
        return pd.DataFrame([(*group[[key, "method", "fold"]].iloc[0], n_train, int(test["n"].sum()), weights)],
                            columns=[key, "method", "fold", "n_train", "n_test", "weights"])

    # The factors of test rows are not needed, only their number.
    factors = _segment_factors(rows, width, key).select(key, "n", "factor", F.explode(in_folds).alias("in"))
    factors = factors.select(key, "n", "in.*", F.when(F.col("in.part") == "L", F.col("factor")).alias("factor"))
    fits = cut_lineage(factors.groupBy(key, "method", "fold").applyInPandas(
        fit, f"{key} string, method string, fold int, n_train long, n_test long, weights array<double>"))

    tests = rows.select(key, "actual", "naive", "centre", "x", F.explode(in_folds).alias("in")).where("in.part = 'T'")
    tests = tests.select(key, "actual", "naive", "centre", "x", "in.method", "in.fold")
    products = F.zip_with("weights", F.slice("x", 1, width - 1), lambda w, x: w * x)
    predicted = F.col("centre") + F.aggregate(products, F.lit(0.0), lambda total, v: total + v)
    scored = tests.join(fits.select(key, "method", "fold", "weights"), [key, "method", "fold"]).withColumn("predicted", predicted)
    errors = scored.groupBy(key, "method", "fold").agg(
        *[e for name, measure in measures.items()
          for e in (F.when(F.count("predicted") > 0, measure(F.col("actual"), F.col("predicted"))).alias(name),
                    measure(F.col("actual"), F.col("naive")).alias(f"naive_{name}"))])
    return fits.drop("weights").join(errors, [key, "method", "fold"], "left")
