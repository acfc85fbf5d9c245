"""Choosing features by what tree models make of them.

``all_relevant`` keeps every feature that does better than chance: in each
round a forest also gets a shuffled copy of each feature, and a feature scores
a hit if it is more important than all copies.  ``selection_by_auc`` looks for
what remains once the strongest features are taken away.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.metrics import binary_summary

#: Rows among which a copied feature is shuffled.
SHUFFLED_ROWS = 10_000
ROUNDS_AT_ONCE = 5
#: Start of the names of shuffled copies.
SHADOW = "__shadow_"


def with_shadows(rows: DataFrame, key: str, features: list[str], n_rows: int, seed: int) -> DataFrame:
    """Add a shuffled copy of each feature.

    Rows are dealt at random into parts of about ``SHUFFLED_ROWS``, and each
    copy is shuffled by itself inside its part.  So no value leaves its task,
    and a copy has the values of its feature but no tie to the other columns.
    """
    dealt = rows.repartition(max(1, -(-n_rows // SHUFFLED_ROWS)), F.xxhash64(F.lit(seed), key))
    dealt = dealt.sortWithinPartitions(F.xxhash64(F.lit(seed), key), key)

    def shuffle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rng = np.random.default_rng([seed, len(batch)])
            copies = {SHADOW + f: rng.permutation(batch[f].to_numpy()) for f in features}
            yield pd.concat([batch, pd.DataFrame(copies, index=batch.index)], axis=1)

    types = dict(rows.dtypes)
    columns = [*rows.dtypes, *[(SHADOW + f, types[f]) for f in features]]
    return dealt.mapInPandas(shuffle, ", ".join(f"`{name}` {kind}" for name, kind in columns))


def at_least(hits: int, rounds: int) -> float:
    """Chance of that many heads or more in as many tosses of a fair coin."""
    return sum(math.comb(rounds, k) for k in range(hits, rounds + 1)) / 2 ** rounds


def unlikely(chances: np.ndarray, alpha: float, rounds: int) -> np.ndarray:
    """Which chances are too small: at a false discovery rate of ``alpha`` over features, and corrected for repeated rounds."""
    order = np.argsort(chances)
    passed = np.flatnonzero(chances[order] <= alpha * np.arange(1, len(chances) + 1) / max(len(chances), 1))
    found = np.zeros(len(chances), bool)
    found[order[:passed[-1] + 1 if len(passed) else 0]] = True
    return found & (chances <= alpha / rounds)


def all_relevant(rows: DataFrame, key: str, label: str, features: list[str], max_rounds: int = 40, alpha: float = 0.05,
                 trees: int = 50, seed: int = 0) -> DataFrame:
    """Status and rank of every feature: 1 ``confirmed``, 2 ``tentative``, then ``rejected`` ones by importance.

    Rounds end when each feature is decided, or at ``max_rounds``.  A feature
    still open then stays tentative if its median importance exceeds the
    median of the best copy's, and is rejected otherwise.  ``hits`` counts its
    wins over all copies in ``rounds`` rounds.  Rows need a 0/1 label and no
    nulls in the features.
    """
    n_rows, n = rows.count(), len(features)
    hits, rounds, decided = np.zeros(n, int), np.zeros(n, int), np.zeros(n, int)
    history: list[np.ndarray] = []
    best_copies: list[float] = []

    def importances(round_: int, left: np.ndarray) -> np.ndarray:
        names = [features[i] for i in left]
        both = with_shadows(rows.select(key, label, *names), key, names, n_rows, seed + round_)
        assembled = VectorAssembler(inputCols=names + [SHADOW + f for f in names], outputCol="__features").transform(both)
        forest = RandomForestClassifier(featuresCol="__features", labelCol=label, numTrees=trees, maxDepth=5, seed=seed + round_)
        return forest.fit(assembled.select("__features", label)).featureImportances.toArray()

    while n_rows and len(history) < max_rounds and (decided == 0).any():
        left = np.flatnonzero(decided >= 0)
        started = range(len(history), min(len(history) + ROUNDS_AT_ONCE, max_rounds))
        with ThreadPoolExecutor(ROUNDS_AT_ONCE) as pool:  # a fit is many short jobs, so several share the cluster
            for found in pool.map(lambda r: importances(r, left), started):
                own, best = found[:len(left)], found[len(left):].max()
                history.append(np.full(n, np.nan))
                history[-1][left] = own
                best_copies.append(best)
                hits[left] += own > best
                rounds[left] += 1
        open_ = np.flatnonzero(decided == 0)
        done = len(history)
        decided[open_[unlikely(np.array([at_least(h, done) for h in hits[open_]]), alpha, done)]] = 1
        decided[open_[unlikely(np.array([at_least(done - h, done) for h in hits[open_]]), alpha, done)]] = -1
    median = np.nanmedian(history, axis=0) if history else np.zeros(n)
    threshold = float(np.median(best_copies)) if best_copies else 0.0
    status = np.where(decided == 1, "confirmed", np.where((decided == 0) & (median > threshold), "tentative", "rejected"))
    rejected = sorted(np.flatnonzero(status == "rejected"), key=lambda i: (-median[i], features[i]))
    rank = {**{i: 1 if status[i] == "confirmed" else 2 for i in range(n)}, **{i: 3 + k for k, i in enumerate(rejected)}}
    out = [(f, str(status[i]), rank[i], int(hits[i]), int(rounds[i]), float(median[i])) for i, f in enumerate(features)]
    return rows.sparkSession.createDataFrame(out, "feature string, status string, rank int, hits int, rounds int, median_importance double")


def selection_by_auc(rows: DataFrame, label: str, features: list[str], limit: float = 0.7, max_rounds: int = 20,
                     trees: int = 20, seed: int = 0) -> DataFrame:
    """Round in which each feature is used, and whether it is dropped.

    Each round fits boosted trees on the features not used before and sets
    aside those that they use.  Once the area under the ROC curve on the
    training rows is at most ``limit``, the features of that fit carry too
    little between them and are dropped, used or not.  If the features or the
    rounds run out first, none is dropped.  ``auc`` is that of the round.
    """
    left, used, dropped = list(features), {}, set()
    for round_ in range(1, max_rounds + 1):
        assembled = VectorAssembler(inputCols=left, outputCol="__features").transform(rows).select("__features", label)
        model = GBTClassifier(featuresCol="__features", labelCol=label, maxIter=trees, maxDepth=3, seed=seed).fit(assembled)
        auc = binary_summary(model.transform(assembled).select(F.col(label).alias("label"), vector_to_array("probability")[1].alias("score")))["auc"]
        chosen = [f for f, v in zip(left, model.featureImportances.toArray()) if v > 0]
        used |= {f: (round_, auc) for f in chosen}
        if auc is None or auc <= limit:
            dropped = set(left)
        left = [f for f in left if f not in used]
        if dropped or not chosen or not left:
            break
    out = [(f, *used.get(f, (None, None)), f in dropped) for f in features]
    return rows.sparkSession.createDataFrame(out, "feature string, round int, auc double, dropped boolean")
