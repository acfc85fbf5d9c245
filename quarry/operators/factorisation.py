"""Non-negative factorisation: rows as weighted sums of a few profiles, with no negative number anywhere.

Profiles and row weights are fitted in turn, each exactly for the given other,
so the error never rises.  The weights of a row depend on the profiles alone.
They are worked out where the row lies and only their sums leave a task; no
state is kept between passes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nonnegative_fit(gram: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """For each row c of ``cross`` the w >= 0 that minimises w G w - 2 c w, where G is ``gram``.

    The best w solves the equations of its own non-zero places, so every choice
    of places is tried; with few components there are few.
    """
    n, k = cross.shape
    best, value = np.zeros((n, k)), np.zeros(n)
    for size in range(1, k + 1):
        for places in map(list, itertools.combinations(range(k), size)):
            found = cross[:, places] @ np.linalg.pinv(gram[np.ix_(places, places)], rcond=1e-12, hermitian=True)
            gain = (found * cross[:, places]).sum(axis=1)
            better = np.flatnonzero((found >= 0).all(axis=1) & (gain > value))
            best[better] = 0
            best[np.ix_(better, places)] = found[better]
            value[better] = gain[better]
    return best


def _pass_sums(rows: DataFrame, cols: list[str], profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights times values, weights times weights and squared values, each summed over all rows."""
    k, d = profiles.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(k * d + k * k + 1)
        for batch in batches:
            x = batch.to_numpy(float)
            w = nonnegative_fit(profiles @ profiles.T, x @ profiles.T)
            total += np.concatenate(((w.T @ x).ravel(), (w.T @ w).ravel(), [(x * x).sum()]))
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = rows.select(*cols).mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    flat = np.zeros(k * d + k * k + 1)
    for row in sums.collect():
        flat[row.place] = row.value
    return flat[:k * d].reshape(k, d), flat[k * d:-1].reshape(k, k), flat[-1]


def factorise(rows: DataFrame, cols: list[str], k: int, max_passes: int = 60, tolerance: float = 1e-5,
              seed: int = 0) -> tuple[np.ndarray, list[float]]:
    """``k`` profiles over non-negative columns without nulls, and the squared error before each pass.

    Passes end when one lowers the error by less than ``tolerance`` of it.
    Each profile has length 1; those with the largest weights come first.
    """
    profiles = np.random.default_rng(seed).random((k, len(cols)))
    errors: list[float] = []
    for _ in range(max_passes):
        cross, gram, squares = _pass_sums(rows, cols, profiles)
        errors.append(max(0.0, squares - 2 * (profiles * cross).sum() + (gram * (profiles @ profiles.T)).sum()))
        profiles = nonnegative_fit(gram, cross.T).T
        if len(errors) > 1 and errors[-2] - errors[-1] <= tolerance * errors[-2]:
            break
    length = np.linalg.norm(profiles, axis=1)
    weight = np.sqrt(np.diag(gram)) * length
    return (profiles / np.where(length, length, 1)[:, None])[np.argsort(-weight, kind="stable")], errors


def row_weights(rows: DataFrame, key: str, cols: list[str], profiles: np.ndarray) -> DataFrame:
    """``key``, ``component`` (from 1) and ``value``: how much of each profile a row holds."""
    k = len(profiles)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            w = nonnegative_fit(profiles @ profiles.T, batch[cols].to_numpy(float) @ profiles.T)
            yield pd.DataFrame({key: batch[key].repeat(k).to_numpy(), "component": np.tile(np.arange(1, k + 1), len(batch)), "value": w.ravel()})

    return rows.select(key, *cols).mapInPandas(fit, f"`{key}` {dict(rows.dtypes)[key]}, component int, value double")
