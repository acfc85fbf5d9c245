"""Groups of near-duplicate documents by MinHash with tensored banding.

A plain banding scheme needs fresh MinHash values for every table.  Here a few
small *collections* of values are computed, and every pair of collections
makes the key of one table: 12 collections of 3 values give 66 tables from 36
values.  Two documents are compared if two of their collections agree.  There
are as many collections as it takes for documents just similar enough to miss
each other with a probability of about 0.0002: 12 from 0.85 on, 16 for 0.8.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import write_out
from quarry.llm.wordhash import column_chunks, mix, shingle_hashes, text_chunks, word_hashes
from quarry.sources.tables import read_table

#: Fewest collections, and values in each.
COLLECTIONS, VALUES = 12, 3
#: Highest probability that two documents at the threshold are not compared.
MISSED = 0.00025
#: Table keys that one task makes, about.
TASK_KEYS = 1 << 20
#: Documents compared in one task at a time; larger groups are dealt out in such blocks.
BLOCK = 512


def collections_for(percent: int) -> int:
    """How many collections it takes for two of them to agree at ``percent`` similarity, but for ``MISSED``."""
    agree = (percent / 100) ** VALUES
    return next(n for n in itertools.count(COLLECTIONS) if (1 - agree) ** n + n * agree * (1 - agree) ** (n - 1) <= MISSED)


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, one text after another, and their numbers."""
    sets = []
    for part in text_chunks(texts):
        shingles, runs = shingle_hashes(*word_hashes(texts[part]), width)
        sets += map(np.unique, np.split(shingles, np.cumsum(runs)[:-1]))
    return np.concatenate(sets or [np.zeros(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def _sketch(width: int, collections: int):
    factors = np.random.default_rng(7).integers(1, 1 << 63, collections * VALUES, dtype=np.uint64) | np.uint64(1)

    def sketch_part(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, sizes = shingle_sets(texts, width)
        full = sizes > 0
        first = (np.cumsum(sizes) - sizes)[full]
        found = np.zeros((len(sizes), collections), np.uint64)
        sums = np.zeros((2, len(sizes)), np.uint64)
        if len(first):
            sums[0, full] = np.add.reduceat(mix(shingles), first)
            sums[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first)
            for k, factor in enumerate(factors):
                mixed = shingles * factor
                mixed ^= mixed >> np.uint64(32)
                least = np.minimum.reduceat(mixed * factor, first)
                found[full, k // VALUES] = mix(found[full, k // VALUES] * np.uint64(31) + least)
        return sizes, sums, found

    @F.arrow_udf("struct<n_shingles: bigint, set1: bigint, set2: bigint, collections: array<bigint>>")
    def sketch(column: pa.Array) -> pa.Array:
        # Only the shingles of one part are in memory at a time.
        parts = [sketch_part(texts) for texts in column_chunks(column)]
        sizes, sums, found = (np.concatenate(x, axis) for x, axis in zip(zip(*(parts or [sketch_part([])])), (0, 1, 0)))
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * collections
        return pa.StructArray.from_arrays(
            [pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().view(np.int64)))],
            ["n_shingles", "set1", "set2", "collections"])

    return sketch


def link_groups(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Smallest row that each row reaches over links between sets of at least ``percent`` similarity.

    Works off rows, comparing each with all, until those left are in one
    group: then every pair of rows in different groups has been compared.
    """
    n = len(sizes)
    codes = np.unique(shingles, return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    group, waiting = np.arange(n), np.ones(n, bool)
    marked = np.zeros(len(shingles) + 1, bool)
    while waiting.any():
        groups, counts = np.unique(group[waiting], return_counts=True)
        if len(groups) == 1 and not waiting.all():
            break
        row = np.flatnonzero(waiting & (group == groups[np.argmin(counts)]))[0]
        own = codes[starts[row]:starts[row] + sizes[row]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        joined = np.unique(group[100 * common >= percent * (sizes + sizes[row] - common)])
        group[np.isin(group, joined)] = joined.min()
        waiting[row] = False
    return group


def _block_links(dealt: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``leader``, ``a``, ``b``) that connect the documents dealt to the same ``leader``, ``low`` and ``high``."""
    def links(table: pa.Table) -> pa.Table:
        shingles, sizes = shingle_sets(table["text"].to_pylist(), width)
        rows = table.select(["leader", "first"]).filter(pa.array(sizes > 0))
        ids = rows["first"].to_numpy()
        group = link_groups(shingles, sizes[sizes > 0], percent)
        moved = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"leader": rows["leader"].to_numpy()[moved], "a": ids[moved], "b": ids[group[moved]]})

    return (dealt.hint("merge").join(texts, "first").groupBy("leader", "low", "high")
            .applyInArrow(links, "leader bigint, a bigint, b bigint"))


def _group_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar documents (``first``) of each group (``leader``).

    A group is dealt out in blocks of about 512 documents, each with the
    leader's text beside it.  That joins nearly all of a large group of near
    copies, and two documents that are already joined need no comparison.  In
    a second pass, those outside the group's largest part meet every block, so
    no link between different parts is lost, and the work grows with the group
    and not with its square.
    """
    blocks = write_out(members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")
    placed = members.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.when(F.col("first") == F.col("leader"), every_block).otherwise(F.array("block"))
    within = write_out(_block_links(placed.select("leader", "first", F.explode(own_block).alias("low"), F.lit(0).alias("high")),
                                    texts, width, percent), "links")

    large = blocks.where("blocks > 1")
    joined = connected_components(within.join(large, "leader", "left_semi").select("a", "b")).withColumnRenamed("node", "first")
    parts = write_out(placed.where("blocks > 1").join(joined, "first", "left")
                      .withColumn("part", F.coalesce("component", "first")).drop("component"), "parts")
    largest = write_out(parts.groupBy("leader", "part").agg(F.count("*").alias("n")).groupBy("leader").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("rests")).where("rests > 0"), "largest")
    split = parts.join(largest, "leader")
    everyone = split.select("leader", "first", F.col("block").alias("low"),
                            F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("high"))
    outside = split.where("part <> main").select("leader", "first", F.explode(every_block).alias("low"),
                                                 F.pmod(F.xxhash64("first", F.lit(1)), F.col("rests")).cast("int").alias("high"))
    between = _block_links(everyone.unionByName(outside).distinct(), texts, width, percent)
    return within.unionByName(between).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Two documents are linked if ``100 * common >= percent * all`` holds for
    their sets of ``width``-word shingles; ``component_id`` is the smallest id
    that a document reaches over links, and that document is kept.  A text
    shorter than ``width`` words is one shingle.  Documents without words are
    linked with nothing and stay.  Rows without an id are also linked with
    nothing, have no ``component_id`` and stay.  Rows that repeat an id are
    one document with several texts; each row is returned.

    Equal sets are joined first, through a 128-bit hash, so that exact copies
    cost no comparison.  Documents that share a table key go to the group of
    that key's smallest id, where ``_group_links`` finds their links on full
    shingle sets.
    """
    collections = collections_for(percent)
    sketches = write_out(docs.select(F.col(id_col).cast("long").alias("doc_id"), _sketch(width, collections)(text_col).alias("s"))
                         .select("doc_id", "s.*"), "sketches")
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = write_out(known.groupBy("set1", "set2").agg(
        F.min("doc_id").alias("first"), F.first("collections").alias("collections")), "classes")
    pairs = list(itertools.combinations(range(collections), 2))
    dealt = classes.repartition(1 + classes.count() * len(pairs) // TASK_KEYS, "first")
    keys = dealt.select("first", F.explode(F.array(*[
        F.xxhash64(F.lit(t), F.col("collections")[i], F.col("collections")[j]) for t, (i, j) in enumerate(pairs)])).alias("key"))
    leaders = keys.groupBy("key").agg(F.min("first").alias("leader"), F.max("first").alias("last")).where("leader < last")
    members = write_out(keys.join(leaders, "key").select("leader", "first").distinct(), "members")
    texts = docs.select(F.col(id_col).cast("long").alias("first"), F.col(text_col).alias("text"))
    copies = known.join(classes.select("set1", "set2", "first"), ["set1", "set2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(_group_links(members, texts, width, percent).unionByName(copies)).withColumnRenamed("node", "doc_id")
    return sketches.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("doc_id")), F.lit(True)).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on three-word shingles at similarity 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]), width=3, percent=85)
