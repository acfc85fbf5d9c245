"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine c lie sqrt(2 - 2c) apart, so near duplicates are close
in every projection.  Vectors are sorted by the grid cells of their leading
principal dimensions and cut into blocks.  Two blocks are joined by halving
them again and again; parts whose bounding boxes lie too far apart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import write_out
from quarry.llm.vectors import matrix, usable, widen
from quarry.sources.tables import read_table

DIMENSIONS = 4
BLOCK, LEAF = 512, 64


def _unit(column) -> np.ndarray:
    rows = matrix(column)
    rows = rows / np.maximum(np.abs(rows).max(1, keepdims=True), 1e-300)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def principal_dimensions(vectors: DataFrame, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Leading eigenvectors of the second moments of all unit vectors, as columns.

    Each task adds up its own moments; the driver gets one number per pair of
    components.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            rows = _unit(batch.column(0))
            own = rows.T @ rows
            size = max(len(own), len(total))
            total = np.pad(total, (0, size - len(total))) + np.pad(own, (0, size - len(own)))
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    found = vectors.select("vector").mapInArrow(moments, "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value")).collect()
    size = 1 + max((r[0] for r in found), default=-1)
    total = np.zeros((size, size))
    for i, j, value in found:
        total[i, j] = value
    return np.linalg.eigh(total)[1][:, ::-1][:, :dimensions] if size else np.zeros((0, 0))


def _project(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Projection on the axes; it never makes two rows lie further apart."""
    width = min(rows.shape[1], len(axes))
    return rows[:, :width] @ axes[:width]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance between the bounding boxes of two sets of points."""
    return float(np.linalg.norm(np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))))


def join_sequences(a: np.ndarray, b: np.ndarray, points_a: np.ndarray, points_b: np.ndarray, cosine: float,
                   reach: float, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield places in both sequences and the link matrix there, for all parts that can hold links."""
    if not len(a) or not len(b) or _apart(points_a, points_b) > reach:
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        linked = a @ b.T >= cosine
        if linked.any():
            yield *at, linked
        return
    cut_a = len(a) // 2 if len(a) > LEAF else len(a)
    cut_b = len(b) // 2 if len(b) > LEAF else len(b)
    for i, part_a in ((0, slice(0, cut_a)), (cut_a, slice(cut_a, None))):
        for j, part_b in ((0, slice(0, cut_b)), (cut_b, slice(cut_b, None))):
            yield from join_sequences(a[part_a], b[part_b], points_a[part_a], points_b[part_b], cosine, reach, (at[0] + i, at[1] + j))


def _lowest_reached(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread the smallest label over all links between labelled rows and columns."""
    top = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, top).min(1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], top).min(0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def vector_links(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Per vector ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked if their cosine, in double precision, is
    at least ``cosine``.  ``component_id`` is the smallest id reachable over
    links; that vector is kept.  Vectors without a label, missing, all zero or
    with a missing or non-finite component are linked with nothing and stay.
    Rows that repeat an id are separate vectors for ``n_links``.

    Equal vectors are joined first and counted, so a vector that makes up a
    third of the table is compared once.  Blocks meet only if their cells in
    the first dimension touch and their boxes are near; a task holds two
    blocks of 512 vectors and returns sums and connecting links, not pairs.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))
    rows = rows.withColumn("sound", usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit("second"), "vector")})
    classes = write_out(rows.where("sound").groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    axes = principal_dimensions(classes)
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-7)

    @F.arrow_udf("array<bigint>")
    def cells(column: pa.Array) -> pa.Array:
        found = np.floor(_project(_unit(column), axes) / reach).astype(np.int64)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.int64()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            labels = np.array(table["label"].to_pylist(), object)
            edges = np.flatnonzero(np.concatenate(([True], labels[1:] != labels[:-1], [True])))
            for low, high in zip(edges[:-1], edges[1:]):
                for start in range(low, high, BLOCK):
                    part = table.slice(start, min(BLOCK, high - start))
                    points = _project(_unit(part["vector"]), axes)
                    yield pa.RecordBatch.from_pydict({
                        "block": [part["first"][0].as_py()], "label": [labels[start]], "ids": [part["first"].to_pylist()],
                        "copies": [part["copies"].to_pylist()], "rows": [part["vector"].to_pylist()],
                        "low": [points.min(0).tolist()], "high": [points.max(0).tolist()]}, schema=block_schema)

    block_schema = pa.schema([("block", pa.int64()), ("label", pa.string()), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
                              ("rows", pa.list_(pa.list_(pa.float64()))), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])
    order = ["label", "cells", "first"]
    sequence = (classes.select("label", "first", "copies", F.col("vector").cast("array<double>").alias("vector"), cells("vector").alias("cells"))
                .repartitionByRange(*order).sortWithinPartitions(*order))
    stored = write_out(sequence.mapInArrow(blocks, "block bigint, label string, ids array<bigint>, copies array<bigint>, "
                                           "rows array<array<double>>, low array<double>, high array<double>"), "blocks")
    boxes = stored.select("block", "label", "low", "high")
    strip = F.explode(F.sequence(F.floor(F.col("low")[0] / reach), F.floor(F.col("high")[0] / reach)))
    near = F.explode(F.sequence(F.floor(F.col("low")[0] / reach) - 1, F.floor(F.col("high")[0] / reach) + 1))
    left = boxes.select("label", strip.alias("strip"), F.struct("block", "low", "high").alias("a"))
    right = boxes.select("label", near.alias("strip"), F.struct("block", "low", "high").alias("b"))
    gap = F.aggregate(F.zip_with(
        F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y),
        lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), 2)), F.lit(0.0), lambda x, y: x + y)
    pairs = (left.join(right, ["label", "strip"]).where((F.col("a.block") <= F.col("b.block")) & (gap <= reach * reach))
             .select(F.col("a.block").alias("a"), F.col("b.block").alias("b")).distinct())

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (batch.column(name)[row] for name in ("left", "right"))
                ids_a, ids_b = (np.array(x["ids"].as_py()) for x in (a, b))
                count_a, count_b = (np.array(x["copies"].as_py()) for x in (a, b))
                rows_a, rows_b = widen(_unit(a["rows"].values), _unit(b["rows"].values))
                same = ids_a[0] == ids_b[0]
                total_a, total_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
                edges: list[np.ndarray] = []
                for i, j, linked in join_sequences(rows_a, rows_b, _project(rows_a, axes), _project(rows_b, axes), cosine, reach):
                    at_a, at_b = slice(i, i + linked.shape[0]), slice(j, j + linked.shape[1])
                    if same:
                        linked = linked & (ids_a[at_a][:, None] != ids_b[at_b])
                    total_a[at_a] += linked @ count_b[at_b]
                    total_b[at_b] += count_a[at_a] @ linked
                    found = _lowest_reached(linked, ids_a[at_a], ids_b[at_b])
                    edges += [np.stack((ids_a[at_a], found[0])), np.stack((ids_b[at_b], found[1]))]
                if same:
                    total_b[:] = 0
                edge = np.concatenate(edges or [np.zeros((2, 0), np.int64)], 1)
                edge = np.unique(edge[:, edge[0] != edge[1]], axis=1)
                ids, totals = np.concatenate((ids_a, ids_b)), np.concatenate((total_a, total_b))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((ids[totals > 0], edge[0]))),
                    pa.array(np.concatenate((totals[totals > 0], np.zeros(edge.shape[1], np.int64)))),
                    pa.array(np.concatenate((ids[totals > 0], edge[1])))], ["vec_id", "links", "other"])

    content = F.struct("ids", "copies", "rows")
    joined = (pairs.join(stored.select(F.col("block").alias("a"), content.alias("left")), "a")
              .join(stored.select(F.col("block").alias("b"), content.alias("right")), "b").select("left", "right"))
    found = write_out(joined.mapInArrow(link, "vec_id bigint, links bigint, other bigint"), "links")
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    members = rows.where("sound").join(classes.select("label", "h1", "h2", "first", "copies"), ["label", "h1", "h2"])
    edges = found.where("vec_id <> other").select(F.col("vec_id").alias("a"), F.col("other").alias("b"))
    copies = members.select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(edges.unionByName(copies)).withColumnRenamed("node", "vec_id")
    counted = (members.select("vec_id", "first", "copies").join(totals, "first", "left")
               .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    alone = rows.where("NOT sound").select("vec_id", F.lit(0).cast("long").alias("n_links"))
    return counted.unionByName(alone).join(groups, "vec_id", "left").select(
        "vec_id", "n_links", F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("vec_id")), F.lit(True)).alias("kept"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of the same label."""
    return vector_links(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
