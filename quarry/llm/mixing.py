"""Interleaving of document sources to target weights by proportionate-fair scheduling.

Time is a row of slots that each hold one block of documents.  A source of
share w may start its k-th block (from 0) at slot floor(k / w) and must have
placed it before slot ceil((k + 1) / w).  Serving the earliest deadline among
the released blocks meets all of them, so at every slot each source has had
its share of the slots to within less than one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Documents of one source shuffled and numbered by one task.
BUCKET_ROWS = 2000
#: Slots that all sources share in proportion to their sizes if no shares are given.
PERIOD = 1000
PHASES = "array<struct<first: bigint, offset: bigint, period: bigint, slots: array<int>>>"


def fair_slots(shares: Mapping[str, int]) -> dict[str, list[int]]:
    """Slots of each source in one period, which has as many slots as the shares add up to."""
    period = sum(shares.values())
    waiting = [(0, -(-period // share), name, 0) for name, share in shares.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {name: [] for name in shares}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, k = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, k))
        _, name, k = heapq.heappop(ready)
        slots[name].append(slot)
        share, k = shares[name], k + 1
        if k < share:
            heapq.heappush(waiting, (k * period // share, -(-(k + 1) * period // share), name, k))
    return slots


def mixing_plan(blocks: Mapping[str, int], shares: Mapping[str, int]) -> dict[str, list[tuple[int, int, int, list[int]]]]:
    """For each source its phases: first block, first slot, period, and slots in a period.

    A phase lasts until a source has no block left; the others then share its
    slots in proportion to their own shares.
    """
    left = {name: n for name, n in blocks.items() if n}
    plan: dict[str, list[tuple[int, int, int, list[int]]]] = {name: [] for name in left}
    offset = 0
    while left:
        slots = fair_slots({name: shares[name] for name in left})
        period = sum(shares[name] for name in left)
        for name in left:
            plan[name].append((blocks[name] - left[name], offset, period, slots[name]))
        length = 1 + min((n - 1) // shares[name] * period + slots[name][(n - 1) % shares[name]] for name, n in left.items())
        whole, rest = divmod(length, period)
        for name in list(left):
            left[name] -= whole * shares[name] + sum(s < rest for s in slots[name])
            if not left[name]:
                del left[name]
        offset += length
    return plan


def _source_key(source: Column) -> Column:
    """Text that tells a missing source from all others."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def mix_sources(docs: DataFrame, shares: Mapping[str, int] | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_rows: int = 16) -> DataFrame:
    """Place every document in an order that mixes its sources to their target shares.

    ``shares`` gives whole-number target shares by source; sources that it
    does not name, a missing source among them, get 1.  Without ``shares`` each
    source gets its part of all documents, in thousandths and at least one, so
    that all last almost to the end and none is left over alone.  Returns one row per
    input row: ``row`` (all input columns), ``source_rank`` (place in the
    shuffled source, from 0), ``slot`` (of its block), ``phase`` (0 while all
    sources last) and ``position``, by which the table is to be read.

    Nothing is dropped or repeated: a source that runs out leaves its slots to
    the others.  Within a source documents are shuffled by a hash of their id;
    repeated ids stay together, in any order.

    The driver handles one number per source, as it does the shares.  A source
    is numbered in buckets of about 2000 documents, so a large one is spread
    over many tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), _source_key(F.col(source_col)).alias("key"),
                       F.xxhash64(F.lit("mix"), id_col).alias("hash"), F.col(id_col).alias("id"))
    counts = {r["key"]: r["count"] for r in rows.groupBy("key").count().collect()}
    blocks = {key: -(-n // block_rows) for key, n in counts.items()}
    if shares is None:
        targets = {key: round(PERIOD * n / sum(counts.values())) for key, n in counts.items()}
    else:
        targets = {f"={name}": int(share) for name, share in shares.items()}
    plan = mixing_plan(blocks, {key: max(1, targets.get(key, 1)) for key in counts})
    sources = docs.sparkSession.createDataFrame(
        [(key, -(-counts[key] // BUCKET_ROWS), phases) for key, phases in plan.items()],
        f"key string, buckets int, phases {PHASES}")
    rows = rows.join(F.broadcast(sources.select("key", "buckets")), "key").withColumn("bucket", F.pmod("hash", "buckets"))
    before = (rows.groupBy("key", "bucket").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("key").orderBy("bucket")) - F.col("count")))
    within = Window.partitionBy("key", "bucket").orderBy("hash", "id")
    ranked = (rows.withColumn("nth", F.row_number().over(within)).join(before.select("key", "bucket", "before"), ["key", "bucket"])
              .withColumn("source_rank", F.col("before") + F.col("nth") - 1).join(F.broadcast(sources.select("key", "phases")), "key"))
    block = F.floor(F.col("source_rank") / block_rows)
    started = F.filter("phases", lambda p: p["first"] <= block)
    phase = F.element_at(started, -1)
    done = block - phase["first"]
    share = F.size(phase["slots"])
    slot = phase["offset"] + F.floor(done / share) * phase["period"] + F.element_at(phase["slots"], (done % share + 1).cast("int"))
    return ranked.select("row", "source_rank", slot.alias("slot"), (F.size(started) - 1).alias("phase")).withColumn(
        "position", F.col("slot") * block_rows + F.col("source_rank") % block_rows)


def source_mix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed order of all documents, each source having its part of all documents as its share."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source"])
    return mix_sources(docs).select("row.*", "source_rank", "phase", "slot", "position")
