"""What each feature adds to the probability that boosted trees give a row.

A contribution is a Shapley value: the change of the probability when a feature
takes the row's value instead of a background row's, averaged over background
rows and over the order in which the features change.  In each order the
changes of a row add up to its score minus the background row's, so the
contributions add up to the score minus the mean background score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows explained in one go; bounds the memory of a task.
ROWS_AT_ONCE = 2_000


@dataclass(frozen=True)
class BoostedTrees:
    """The trees of several boosted models whose probabilities are averaged, as flat arrays of nodes.

    A leaf is its own child.  ``value`` is a leaf's vote times its tree's
    weight, ``model`` the model that each tree belongs to.
    """

    roots: np.ndarray
    model: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def votes(self, rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Weighted vote of each of the given trees on each row."""
        node = np.broadcast_to(self.roots[trees], (len(rows), len(trees)))
        at = np.arange(len(rows))[:, None]
        while True:
            below = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            if (below == node).all():
                return self.value[node]
            node = below

    def by_model(self, trees: np.ndarray) -> np.ndarray:
        return (self.model[trees, None] == np.arange(self.model.max() + 1)).astype(float)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(-2 * margins))).mean(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        every = np.arange(len(self.roots))
        return self.probability(self.votes(rows, every) @ self.by_model(every))

    def split_trees(self) -> dict[int, np.ndarray]:
        """For each feature that any tree splits on, those trees."""
        inner = np.flatnonzero(self.left != np.arange(len(self.left)))
        tree = np.searchsorted(self.roots, inner, "right") - 1
        return {int(f): np.unique(tree[self.feature[inner] == f]) for f in np.unique(self.feature[inner])}


def saved_trees(spark: SparkSession, models: Sequence[PipelineModel], paths: Sequence[str]) -> BoostedTrees:
    """Trees of saved pipelines that each end in a boosted classifier; their size is set by the models, not the data."""
    parts, size = [], 0
    for k, (model, path) in enumerate(zip(models, paths)):
        last = len(model.stages) - 1
        nodes = (spark.read.parquet(f"{path}/stages/{last}_{model.stages[-1].uid}/data").select("treeID", "nodeData.*")
                 .select("treeID", "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
                         F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold")).toPandas()
                 .sort_values(["treeID", "id"], ignore_index=True))
        own, leaf = np.arange(len(nodes)), nodes.leftChild.to_numpy() < 0
        first = np.flatnonzero(nodes.id == 0)
        root = first[np.searchsorted(first, own, "right") - 1]
        child = lambda name: size + np.where(leaf, own, root + nodes[name].to_numpy())
        parts.append((size + first, np.full(len(first), k), np.where(leaf, 0, nodes.feature), np.where(leaf, 0.0, nodes.threshold),
                      child("leftChild"), child("rightChild"), nodes.prediction * np.array(model.stages[-1].treeWeights)[nodes.treeID]))
        size += len(nodes)
    return BoostedTrees(*(np.concatenate(p) for p in zip(*parts)))


def shapley_values(trees: BoostedTrees, rows: np.ndarray, background: np.ndarray, orders: Sequence[np.ndarray]) -> np.ndarray:
    """Contribution of each feature to each row's probability.

    ``orders`` has an order of the split features for each background row.
    When a feature changes, only the trees that split on it vote again.
    """
    split, every = trees.split_trees(), np.arange(len(trees.roots))
    owner = {f: trees.by_model(t) for f, t in split.items()}
    out = np.zeros(rows.shape)
    for start, order in zip(background, orders, strict=True):
        mixed = np.repeat(start[None], len(rows), axis=0)
        votes = np.repeat(trees.votes(start[None], every), len(rows), axis=0)
        margins = votes @ trees.by_model(every)
        before = trees.probability(margins)
        for f in order:
            mixed[:, f] = rows[:, f]
            new = trees.votes(mixed, split[f])
            margins += (new - votes[:, split[f]]) @ owner[f]
            votes[:, split[f]] = new
            after = trees.probability(margins)
            out[:, f] += after - before
            before = after
    return out / len(background)


def explain_scores(rows: DataFrame, key: str, features: list[str], trees: BoostedTrees, background: np.ndarray,
                   seed: int = 0) -> DataFrame:
    """One row per key and feature that moves its score, the strongest first.

    ``contribution`` is in units of probability.  Those of a key add up to
    ``score`` minus ``base_score``, the mean score of the background rows.
    ``value`` is the feature's value as the model sees it.  ``features`` must
    hold no nulls; ``background`` has one column for each of them.
    """
    rng, used = np.random.default_rng(seed), np.array(sorted(trees.split_trees()))
    # Every other order is the reverse of the one before it, which evens out the effect of coming early.
    orders: list[np.ndarray] = []
    for i in range(len(background)):
        orders.append(orders[-1][::-1] if i % 2 else rng.permutation(used))
    base, names = float(trees.scores(background).mean()), np.array(features, object)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for first in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.iloc[first:first + ROWS_AT_ONCE]
                x = batch[features].to_numpy(float)
                found = shapley_values(trees, x, background, orders)
                order = np.argsort(-np.abs(found), axis=1, kind="stable")
                strength = np.take_along_axis(found, order, axis=1)
                row, place = np.nonzero(strength)
                column = order[row, place]
                yield pd.DataFrame({key: batch[key].to_numpy()[row], "rank": place + 1, "feature": names[column], "value": x[row, column],
                                    "contribution": strength[row, place], "score": trees.scores(x)[row], "base_score": base})

    kind = dict(rows.dtypes)[key]
    return rows.select(key, *features).mapInPandas(
        explain, f"`{key}` {kind}, rank int, feature string, value double, contribution double, score double, base_score double")
