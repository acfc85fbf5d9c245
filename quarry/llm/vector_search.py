"""Nearest-neighbour search over learned partitions.

A neighbour graph of a sample is cut into balanced parts, and a small
classifier learns which part a vector's neighbours lie in.  It assigns every
row to a part and sends each query to its most probable parts, where all rows
are ranked by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import sample_by_hash, write_out
from quarry.llm.vectors import matrix, usable, widen
from quarry.sources.tables import read_table

#: Rows and queries that meet in one task.
TASK_ROWS, TASK_QUERIES = 8192, 4096


def neighbours(rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` rows of largest inner product with each row, itself left out."""
    found = []
    for start in range(0, len(rows), 512):
        scores = rows[start:start + 512] @ rows.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, 1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, depth: int, seed: int = 3) -> np.ndarray:
    """Cut a neighbour graph into ``2 ** depth`` parts of equal size with few links between them.

    Each half is found by smoothing random values over the links, which brings
    out the slowest-changing pattern, and cutting at the median.
    """
    n = len(graph)
    part = np.zeros(n, np.int64)
    random = np.random.default_rng(seed)
    for _ in range(depth):
        value = random.standard_normal(n)
        inside = part[graph] == part[:, None]
        for _ in range(40):
            size = np.maximum(np.bincount(part), 1)
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / size + 1e-12)[part]
            spread = np.bincount(graph[inside], np.repeat(value, inside.sum(1)), n)
            value = value + ((value[graph] * inside).sum(1) + spread) / np.maximum(1, inside.sum(1) + np.bincount(graph[inside], minlength=n))
        order = np.lexsort((value, part))
        place = np.empty(n, np.int64)
        first = np.concatenate(([0], np.cumsum(np.bincount(part))))[:-1]
        place[order] = np.arange(n) - first[part[order]]
        part = 2 * part + (place >= np.bincount(part)[part] / 2)
    return part


@dataclass
class Router:
    """Softmax classifier of parts, and how many parts a query visits."""

    weights: np.ndarray
    probes: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        rows, weights = widen(rows, self.weights[:, 1:])
        value = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300) @ weights.T + self.weights[:, 0]
        value = np.exp(value - value.max(1, keepdims=True))
        return value / value.sum(1, keepdims=True)


def fit_router(rows: np.ndarray, depth: int = 4, k: int = 20, recall: float = 0.95) -> Router:
    """Fit the classifier, then choose the fewest visits that find ``recall`` of the sample's neighbours."""
    k = min(k, len(rows) - 1)
    if k < 1:
        return Router(np.zeros((1, 1 + (rows.shape[1] if len(rows) else 0))), 1)
    graph = neighbours(rows, k)
    part = balanced_parts(graph, depth)
    target = np.stack([(part[graph] == p).mean(1) for p in range(2 ** depth)], 1)
    unit = np.hstack((np.ones((len(rows), 1)), rows / np.linalg.norm(rows, axis=1, keepdims=True)))
    router = Router(np.zeros((2 ** depth, unit.shape[1])), 1)
    step = np.zeros_like(router.weights)
    for _ in range(300):
        slope = (target - router.probabilities(rows)).T @ unit / len(rows) - 1e-5 * router.weights
        step = 0.9 * step + 20 * slope
        router.weights += step
    chance = router.probabilities(rows)
    order = np.argsort(-chance, 1)
    rank = np.argsort(order, 1)
    visit = rank[np.arange(len(rows))[:, None], chance.argmax(1)[graph]]
    router.probes = int(np.searchsorted(np.bincount(visit.ravel(), minlength=2 ** depth).cumsum() / visit.size, recall) + 1)
    return router


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Places, ids and inner products of each query's ``k`` best rows, ties to the smaller id."""
    out = []
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        scores = part @ rows.T
        scores[query_ids[start:start + 256, None] == ids] = -np.inf
        least = np.partition(scores, len(rows) - k, 1)[:, len(rows) - k] if len(rows) > k else np.full(len(part), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        query, row = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        exact = (part[query] * rows[row]).sum(1)
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        out.append((start + query[nth < k], ids[row[nth < k]], exact[nth < k]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, sample_rows: int = 4000, recall: float = 0.95,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the inner product in double precision; ties go to the smaller
    id.  A row with the query's own id is no candidate.  Vectors that are
    missing, all zero or hold a missing or non-finite component take no part,
    nor do rows without an id.  Rows that repeat an id are separate candidates.

    The parts and the classifier are fitted on at most ``sample_rows`` rows,
    drawn by a hash of the id; every row is then indexed.  A part of any size
    is dealt out in blocks of 8192 rows.
    """
    def sound(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
            usable(F.col("vector")) & F.col("id").isNotNull())

    rows = sound(vectors)
    sample = sorted(sample_by_hash(rows, sample_rows, "id"))
    router = fit_router(matrix(pa.array([r["vector"] for r in sample], pa.list_(pa.float64()))), k=k, recall=recall)

    def parts(count: int):
        @F.arrow_udf("array<int>")
        def route(column: pa.Array) -> pa.Array:
            found = np.argsort(-router.probabilities(matrix(column)), axis=1, kind="stable")[:, :count].astype(np.int32)
            return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.int32()))
        return F.explode(route("vector")).alias("part")

    indexed = write_out(rows.select("id", "vector", parts(1)), "index")
    asked = write_out(sound(queries).select("id", "vector", parts(router.probes)), "queries")
    row_blocks = {r["part"]: -(-r["count"] // TASK_ROWS) for r in indexed.groupBy("part").count().collect()}
    query_blocks = {r["part"]: -(-r["count"] // TASK_QUERIES) for r in asked.groupBy("part").count().collect()}

    def blocks(numbers: dict[int, int]):
        cases = [F.lit(x) for part in range(len(router.weights)) for x in (part, numbers.get(part, 1))]
        return F.create_map(*cases)[F.col("part")]

    def deal(df: DataFrame, own: str, own_blocks: dict[int, int], other: str, other_blocks: dict[int, int]) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), blocks(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), blocks(other_blocks) - 1)))

    def rank(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(asked) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, (a, b) = asked["id"].to_numpy(), widen(matrix(asked["vector"]), matrix(rows["vector"]))
        query, ids, scores = best_of(a, query_ids, b, rows["id"].to_numpy(), k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids, "score": scores})

    keys = ["part", "row_block", "query_block"]
    found = (deal(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
             .cogroup(deal(indexed, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInArrow(rank, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
