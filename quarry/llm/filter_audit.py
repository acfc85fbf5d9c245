"""How filters of a corpus overlap: what each removes, and what of it others remove anyway.

Which filter removes a document depends on their order.  A document's removal
step in an order is the smallest position there of any filter that it fails: a
matrix product with minimum for the sum and plus for the product, of the sets
of failed filters (0 if failed, else never) and each filter's position in each
order.  There are few sets of failed filters, so documents are counted by set
first, and the orders are worked out on those counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import write_out
from quarry.sources.tables import read_table

#: Parts whose orders are worked out in one go; bounds the memory of a task.
PARTS_AT_ONCE = 128
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def min_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product with minimum in place of the sum and plus in place of the product."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


class OrderAudit:
    """Removal steps of every set of failed filters in every order of ``names``."""

    def __init__(self, names: str):
        n = len(names)
        orders = np.array(list(itertools.permutations(range(n))))
        self.names, self.n, self.orders = ["".join(names[f] for f in order) for order in orders], n, orders
        self.fails = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1 == 1
        positions = np.argsort(orders, axis=1).T
        #: By set of failed filters and order; n or more where no filter removes the document.
        self.removed_at = np.minimum(min_plus(np.where(self.fails, 0, n), positions), n)

    def _by_step(self, weights: np.ndarray) -> np.ndarray:
        """Weight removed in each part, order and step, from the weight of each part and set of failed filters."""
        out = np.zeros((len(weights), len(self.orders), self.n + 1), np.int64)
        np.add.at(out, (slice(None), np.arange(len(self.orders)), self.removed_at), weights[:, :, None])
        return out[:, :, :self.n]

    def counts(self, documents: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """All counts by part, order and step; each argument holds a number for each part and set of failed filters."""
        of_step = lambda by_filter: np.take_along_axis(by_filter[:, None], self.orders[None], axis=2)
        removed = self._by_step(documents)
        by_filter = np.zeros((len(documents), self.n), np.int64)
        np.add.at(by_filter, (slice(None), self.orders), removed)
        return {
            "kept": documents.sum(axis=1)[:, None, None] - np.cumsum(removed, axis=2),
            "removed": removed,
            "redundant": of_step(documents @ self.fails) - removed,
            "unique_fails": of_step(documents[:, 1 << np.arange(self.n)]),
            "good_lost": self._by_step(good),
            "toxic_lost": self._by_step(toxic),
            "shapley": of_step(by_filter),
        }


def audit_orders(docs: DataFrame, part: Column, failures: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """Counts of documents per part, order of the filters and step.

    ``failures`` maps a letter for each filter to whether a document fails it;
    a null counts as passed, as it does in ``good`` and ``toxic``.  A null part
    counts as the empty one.  Each step has the documents ``kept`` after it,
    those ``removed`` by it, those that fail its filter but went earlier
    (``redundant``), those that fail no other filter (``unique_fails``), the
    good and toxic ones among the removed, and ``shapley``: what its filter
    removes, summed over all orders.  All steps of a part appear, zeros
    included; no documents give no rows.
    """
    audit = OrderAudit("".join(failures))
    sets, one = 1 << audit.n, F.lit(1).cast("long")
    failed = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(failures.values())), F.lit(0))
    counted = (docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"), good.alias("good"), toxic.alias("toxic"))
               .groupBy("part", "failed").agg(F.count("*").alias("documents"), F.count(F.when(F.col("good"), one)).alias("good"),
                                              F.count(F.when(F.col("toxic"), one)).alias("toxic")))
    parts = counted.groupBy("part").agg(*[F.collect_list(c).alias(c) for c in ("failed", "documents", "good", "toxic")])

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, PARTS_AT_ONCE):
                batch = whole.slice(first, PARTS_AT_ONCE)
                n, steps = batch.num_rows, len(audit.names) * audit.n
                at = (np.repeat(np.arange(n), batch["failed"].value_lengths().to_numpy()), batch["failed"].flatten().to_numpy())
                weights = []
                for name in ("documents", "good", "toxic"):
                    weights.append(np.zeros((n, sets), np.int64))
                    weights[-1][at] = batch[name].flatten().to_numpy()
                columns = [batch["part"].take(pa.array(np.repeat(np.arange(n), steps))),
                           pa.array(np.tile(np.repeat(np.array(audit.names, object), audit.n), n), pa.string()),
                           pa.array(np.tile(np.arange(1, audit.n + 1, dtype=np.int32), n * len(audit.names)))]
                counts = audit.counts(*weights)
                yield pa.RecordBatch.from_arrays(columns + [pa.array(counts[c].ravel()) for c in COUNTS],
                                                 ["part", "filter_order", "step", *COUNTS])

    return parts.mapInArrow(work_out, RESULT)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text: A too few words, B too many repeated words, C too many capitals, D marks of code or tables."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` by source for the four text filters and E, a text that a document with a smaller id has.

    A missing text counts as empty.  Documents without an id never fail E.
    ``labels`` may hold several rows of a document; one that calls it good or
    toxic is enough.
    """
    text = F.coalesce("text", F.lit(""))
    checked = write_out(docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"),
                                    *[c.alias(k) for k, c in text_failures(text).items()]), "filters")
    # Found by id and text, the first of many copies is a row of its own; by text alone, all copies would meet in one task.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    rows = checked.join(first, ["digest", "doc_id"], "left").join(labelled, "doc_id", "left")
    failures = {**{k: F.col(k) for k in "ABCD"}, "E": F.col("doc_id").isNotNull() & F.col("is_first").isNull()}
    return audit_orders(rows, F.col("source"), failures, F.col("good"), F.col("is_toxic"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source of the documents, in every order of the filters."""
    return audit_documents(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]), read_table(spark, data_dir, "labels"))
