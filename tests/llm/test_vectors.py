"""Vector operators against brute force, on random vectors with near copies."""

import numpy as np
import pytest

from quarry.llm import vector_dup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, block string"


@pytest.fixture(scope="module")
def rows():
    rnd = np.random.default_rng(8)
    base = rnd.standard_normal((500, 12))
    copies = base[rnd.integers(0, 40, 300)] + 0.05 * rnd.standard_normal((300, 12))
    vectors = np.concatenate((base, copies, np.repeat(base[:1], 200, 0))).astype(np.float32)
    rows = [(i, v.tolist(), int(rnd.integers(0, 2)) if i % 50 else None, "clash") for i, v in enumerate(vectors)]
    return rows + [(2001, None, 1, ""), (2002, [0.0] * 12, 1, ""), (2003, [1.0, None] + [0.0] * 10, 1, ""), (2004, [float("nan")] * 12, 1, "")]


def test_links_match_all_pairs(spark, rows):
    known = [r for r in rows if r[0] < 2000 and r[2] is not None]
    unit = np.array([r[1] for r in known], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in known])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in known])
    while True:
        lower = np.minimum(group, np.where(linked, group, 10 ** 6).min(1))
        if (lower == group).all():
            break
        group = lower
    expected = {r[0]: (0, r[0]) for r in rows} | {r[0]: (int(n), int(g)) for r, n, g in zip(known, linked.sum(1), group)}
    found = vector_dup.vector_links(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected and len(found) == len(rows)


def test_search_recall(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = vector_search.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, k=5).collect()
    known = [r for r in rows if r[0] < 2000]
    matrix, ids = np.array([r[1] for r in known], float), np.array([r[0] for r in known])
    hits = 0
    for query in ids[ids % 20 == 0]:
        scores = (matrix * matrix[query]).sum(1)
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [r for r, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(best))
    assert hits >= 0.9 * 5 * (ids % 20 == 0).sum()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_dup.vector_links(empty).count() == vector_search.nearest_vectors(empty, empty).count() == 0
