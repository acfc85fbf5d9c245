"""Choice between additive and multiplicative trend and season for smoothed series.

The recursion needs a series in order, so each series is smoothed in one task.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORMS = ("add", "mul")


def box_cox_lambda(y: np.ndarray, low: float = -5.0, high: float = 5.0, within: float = 1e-5) -> float:
    """The power in [low, high] that maximises the Box-Cox likelihood of positive values.

    Relative to the geometric mean the likelihood is a falling function of the
    variance of the transformed values alone.  Ever finer grids are laid
    around the best point of the one before.
    """
    u = np.log(y) - np.log(y).mean()

    def spread(power: float) -> float:
        with np.errstate(over="ignore", invalid="ignore"):
            value = np.var(np.expm1(power * u) / power) if power else np.var(u)
        return value if np.isfinite(value) else math.inf

    step = (high - low) / 100
    grid = np.linspace(low, high, 101)
    while True:
        best = float(min(grid, key=spread))
        if step <= within:
            return best
        grid = np.linspace(max(low, best - step), min(high, best + step), 21)
        step = grid[1] - grid[0]


def box_cox(y: np.ndarray, power: float) -> np.ndarray:
    return np.expm1(power * np.log(y)) / power if power else np.log(y)


def undo_box_cox(z: np.ndarray, power: float) -> np.ndarray:
    """Original values; NaN where none transforms to ``z``."""
    if not power:
        return np.exp(z)
    return np.exp(np.log1p(np.where(power * z > -1, power * z, np.nan)) / power)


def smoothed_forecast(z: np.ndarray, trend: str, season: str, steps: int, alpha: float = 0.5, beta: float = 0.1,
                      gamma: float = 0.1, period: int = 24) -> np.ndarray:
    """Forecasts after the last value by Holt-Winters smoothing with fixed parameters.

    A 'mul' part multiplies or divides where an 'add' part is added or subtracted.
    """
    grow = (lambda level, slope, h=1: level * slope ** h) if trend == "mul" else (lambda level, slope, h=1: level + h * slope)
    change = np.divide if trend == "mul" else np.subtract
    put_on, take_off = (np.multiply, np.divide) if season == "mul" else (np.add, np.subtract)
    level, slope = z[0], change(z[1], z[0])
    seasonal = take_off(z[:period], z[:period].mean())
    for t, value in enumerate(z):
        phase, expected = t % period, grow(level, slope)
        new = alpha * take_off(value, seasonal[phase]) + (1 - alpha) * expected
        slope = beta * change(new, level) + (1 - beta) * slope
        seasonal[phase] = gamma * take_off(value, new) + (1 - gamma) * seasonal[phase]
        level = new
    return np.array([put_on(grow(level, slope, h), seasonal[(len(z) + h - 1) % period]) for h in range(1, steps + 1)])


def form_errors(y: np.ndarray, horizon: int = 24, period: int = 24) -> list[tuple[str, str, float | None, float | None]]:
    """(trend, season, lambda, rmse) of each form on the last ``horizon`` of the values."""
    train, test = y[:max(len(y) - horizon, 0)], y[max(len(y) - horizon, 0):]
    if len(train) < period or (train <= 0).any() or (train == train[0]).all():
        return [(trend, season, None, None) for trend, season in itertools.product(FORMS, FORMS)]
    power = box_cox_lambda(train)
    z, rows = box_cox(train, power), []
    for trend, season in itertools.product(FORMS, FORMS):
        error = math.nan
        if (trend, season) == ("add", "add") or (z > 0).all():
            with np.errstate(all="ignore"):
                forecast = undo_box_cox(smoothed_forecast(z, trend, season, horizon, period=period), power)
                error = float(np.sqrt(np.mean((forecast - test) ** 2)))
        rows.append((trend, season, power, error if math.isfinite(error) else None))
    return rows


def seasonal_form_selection(grid: DataFrame, value: str = "v1", horizon: int = 24, period: int = 24,
                            key: str = "series_key", ts: str = "ts") -> DataFrame:
    """One row per series, trend and season form: Box-Cox power, held-out error and rank.

    The power and the error are null if there are fewer training values than a
    period, or if they are all equal or not all positive.  The error is also
    null if a multiplicative form meets a transformed value that is not
    positive, or if a forecast cannot be transformed back.
    """
    def run(series: pd.DataFrame) -> pd.DataFrame:
        y = series.sort_values(ts)[value].to_numpy(float)
        rows = [(series[key].iloc[0], *row) for row in form_errors(y[~np.isnan(y)], horizon, period)]
        return pd.DataFrame(rows, columns=[key, "trend", "season", "lambda", "rmse"])

    errors = grid.select(key, ts, value).groupBy(key).applyInPandas(
        run, f"{key} string, trend string, season string, lambda double, rmse double")
    best_first = Window.partitionBy(key).orderBy(F.col("rmse").asc_nulls_last(), "trend", "season")
    return errors.withColumn("rank", F.row_number().over(best_first).cast("int"))
