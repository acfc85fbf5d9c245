import itertools

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.operators import explain

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    """Two boosted models on made-up rows in which a and b matter together, c a little and d not at all."""
    rng = np.random.default_rng(2)
    x = rng.integers(0, 6, (300, 4)).astype(float)
    y = ((x[:, 0] > 2) & (x[:, 1] > 1) | (x[:, 2] > 4)).astype(float)
    rows = spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                                 "id long, a double, b double, c double, d double, label double")
    models, paths = [], []
    for k in range(2):
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), GBTClassifier(maxIter=4 + k, maxDepth=3, seed=k)]
        models.append(Pipeline(stages=steps).fit(rows.filter(F.col("id") % 3 != k)))
        paths.append(str(tmp_path_factory.mktemp("models") / f"m{k}"))
        models[-1].save(paths[-1])
    return rows, x, models, explain.saved_trees(spark, models, paths)


def test_saved_trees_score_as_the_models_do(fitted):
    rows, x, models, trees = fitted
    want = np.mean([[r.p for r in m.transform(rows).orderBy("id").select(vector_to_array("probability")[1].alias("p")).collect()]
                    for m in models], axis=0)
    assert np.allclose(trees.scores(x), want, atol=1e-12)


def test_values_equal_the_definition(fitted):
    """Against the mean over all orders, with every mixed row scored from scratch."""
    _, x, _, trees = fitted
    rows, background = x[:5], x[50:53]
    used = sorted(trees.split_trees())
    orders = list(itertools.permutations(used))
    want = np.zeros(rows.shape)
    for start in background:
        for order in orders:
            for i, row in enumerate(rows):
                mixed = start.copy()
                for f in order:
                    before = trees.scores(mixed[None])[0]
                    mixed[f] = row[f]
                    want[i, f] += trees.scores(mixed[None])[0] - before
    want /= len(background) * len(orders)
    pairs = list(itertools.product(background, orders))
    found = explain.shapley_values(trees, rows, np.array([b for b, _ in pairs]), [np.array(o) for _, o in pairs])
    assert np.allclose(found, want, atol=1e-12)


def test_contributions_add_up_and_come_strongest_first(fitted, monkeypatch):
    rows, x, _, trees = fitted
    monkeypatch.setattr(explain, "ROWS_AT_ONCE", 70)
    found = explain.explain_scores(rows.withColumn("rank", F.lit("clash")), "id", FEATURES, trees, x[:40]).toPandas()
    by_row = found.groupby("id").agg(total=("contribution", "sum"), score=("score", "first"), base=("base_score", "first"))
    scores = trees.scores(x)
    assert np.allclose(by_row.score, scores[by_row.index])
    assert np.allclose(by_row.total, by_row.score - scores[:40].mean(), atol=1e-12)
    assert (found.sort_values(["id", "rank"]).groupby("id").contribution.apply(lambda c: c.abs().is_monotonic_decreasing)).all()
    strength = found.groupby("feature").contribution.apply(lambda c: c.abs().sum())
    assert strength["a"] > strength.get("d", 0) and strength["b"] > strength.get("d", 0)
    assert explain.explain_scores(rows.limit(0), "id", FEATURES, trees, x[:40]).count() == 0
