import math
from collections import Counter

import numpy as np
import pytest
from quarry.plans import food


def brute_force(queries, references, k):
    return {q: sorted((math.dist(a, b), r) for r, b in references.items())[:k] for q, a in queries.items()}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up points on a coarse grid with exact steps, so that ties abound; a third of the references are one point."""
    rng = np.random.default_rng(7)
    points = lambda n: rng.integers(0, 12, (n, 3)) * np.array([1.0, 0.5, 0.125])
    references = {f"r{i}": tuple(map(float, p)) for i, p in enumerate(np.vstack((points(400), np.tile([3.0, 2.0, 0.5], (200, 1)))))}
    queries = {i: tuple(map(float, p)) for i, p in enumerate(np.vstack((points(120), [[99.0, -99.0, 0.0]], np.tile([3.0, 2.0, 0.5], (70, 1)))))}
    frame = lambda rows, kind: spark.createDataFrame([(i, *p) for i, p in rows.items()], f"id {kind}, a double, b double, c double").repartition(3)
    return queries, references, frame(queries, "long"), frame(references, "string")


def test_grades_follow_the_most_similar_products(spark):
    rng = np.random.default_rng(11)
    rows = [(f"{i:03}", rng.choice(list("abcde")) if i % 4 else None, *[float(v) for v in rng.integers(0, 4, 5)], 7.0) for i in range(160)]
    products = spark.createDataFrame(rows, "code string, nutrition_grade_fr string, " + ", ".join(f"{c} double" for c in food.GRADE_FEATURES))
    graded, asked = products.filter("nutrition_grade_fr IS NOT NULL"), products.filter("nutrition_grade_fr IS NULL")
    x = np.array([r[2:7] for r in rows if r[1]])
    mean, std = x.mean(axis=0), x.std(axis=0)
    scaled = {r[0]: tuple((np.array(r[2:7]) - mean) / std) for r in rows}
    grade = {r[0]: r[1] for r in rows}
    near = brute_force({c: p for c, p in scaled.items() if not grade[c]}, {c: p for c, p in scaled.items() if grade[c]}, 160)
    found = {r.code: r for r in food.predict_grades(asked, graded).collect()}
    assert found.keys() == near.keys()
    for code, voters in near.items():
        voters = sorted((round(d, 9), r) for d, r in voters)[:10]
        weights = Counter()
        for d, r in voters:
            weights[grade[r]] += (1.0 if d == 0 else 0.0) if voters[0][0] == 0 else 1 / d
        best = max(weights.values())
        assert found[code].vote_share == pytest.approx(best / sum(weights.values()), abs=1e-6)
        assert weights[found[code].predicted] == pytest.approx(best, rel=1e-6)
    empty = food.predict_grades(asked, graded.limit(0)).collect()
    assert len(empty) == len(near) and all(r.predicted is None and r.vote_share is None for r in empty)
