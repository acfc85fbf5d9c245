import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import selection as S

USEFUL, NOISE = ["u1", "u2", "weak"], ["n1", "n2", "n3", "n4", "n5"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label follows three features and no other."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(700, 8))
    y = (2 * x[:, 0] - 2 * x[:, 1] + x[:, 2] + 0.5 * rng.normal(size=700) > 0).astype(float)
    names = ", ".join(f"{c} double" for c in USEFUL + NOISE)
    return spark.createDataFrame([(i, float(t), *map(float, r)) for i, (r, t) in enumerate(zip(x, y))], f"id long, y double, {names}").persist()


def test_planted_features_are_confirmed_and_noise_rejected(rows):
    found = {r.feature: r for r in S.all_relevant(rows, "id", "y", USEFUL + NOISE, max_rounds=20, trees=20).collect()}
    assert all(found[f].status == "confirmed" and found[f].rank == 1 for f in USEFUL)
    assert all(found[f].status == "rejected" for f in NOISE)
    assert sorted(found[f].rank for f in NOISE) == [3, 4, 5, 6, 7]
    assert all(r.hits <= r.rounds for r in found.values())


def test_copies_keep_their_values_but_not_their_rows(rows, monkeypatch):
    monkeypatch.setattr(S, "SHUFFLED_ROWS", 200)
    both = S.with_shadows(rows, "id", ["u1", "u2"], 700, 1).toPandas()
    assert len(both) == 700
    for f in ("u1", "u2"):
        assert sorted(both[f]) == sorted(both[S.SHADOW + f])
        assert abs(both[S.SHADOW + f].corr(both.y)) < 0.15 < abs(both[f].corr(both.y))
    assert abs(both[S.SHADOW + "u1"].corr(both[S.SHADOW + "u2"])) < 0.15


def test_chances():
    assert S.at_least(0, 9) == 1 and S.at_least(9, 9) == 1 / 512 and S.at_least(5, 9) == 0.5
    assert S.unlikely(np.array([0.001, 0.9, 0.02]), 0.05, 1).tolist() == [True, False, True]
    assert S.unlikely(np.array([0.001, 0.9, 0.02]), 0.05, 10).tolist() == [True, False, False]


def test_strong_features_are_used_up_first(rows):
    found = {r.feature: r for r in S.selection_by_auc(rows, "y", USEFUL + NOISE, 0.99, trees=2).collect()}
    assert found["u1"].round == 1 and found["u1"].auc <= 0.99 and all(r.dropped for r in found.values())
    kept = S.selection_by_auc(rows, "y", USEFUL + NOISE, 0.0, max_rounds=3, trees=2).collect()
    assert not any(r.dropped for r in kept) and max(r.round or 0 for r in kept) <= 3
    assert {r.feature for r in kept if r.round == 1} >= {"u1", "u2"}


def test_no_rows(rows):
    empty = S.all_relevant(rows.filter(F.col("id") < 0), "id", "y", ["u1", "n1"]).collect()
    assert [(r.status, r.rounds) for r in empty] == [("rejected", 0)] * 2
