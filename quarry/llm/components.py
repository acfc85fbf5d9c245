"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import write_out


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them.

    ``larger`` moves the neighbours above a node, otherwise those below it.
    The smallest neighbours are written first, so that Spark can split the
    join of a node with very many neighbours over several tasks.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = write_out(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
    moved = both.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    pairs = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                              F.struct(F.col("a").alias("a"), F.col("least").alias("b"))))
    return moved.select(pairs.alias("pair")).select("pair.*").where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node of ``edges`` (``a``, ``b``).

    Alternates large-star and small-star steps until nothing changes, which
    takes about as many rounds as the logarithm of the longest path.  Each
    round works on at most as many edges as the one before and ends in a
    written table.  Edges from a node to itself are left out, and so is a node
    with no other edge.
    """
    current = write_out(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    state = None
    while True:
        current = write_out(_star(_star(current, larger=True), larger=False), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
