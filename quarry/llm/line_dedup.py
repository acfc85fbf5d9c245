"""Removal of lines that several documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import write_out
from quarry.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Stands for a missing document id, so that such rows count as one document after all others.
_NO_ID = 2 ** 63 - 1


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _without(lines: Column, positions: Column) -> Column:
    """``lines`` without the elements at the given ascending positions, joined by line ends."""
    ends = F.concat(F.array(F.lit(-1)), positions, F.array(F.size(lines)))
    between = F.transform(F.sequence(F.lit(1), F.size(ends) - 1), lambda k: F.slice(
        lines, F.element_at(ends, k) + 2, F.element_at(ends, k + 1) - F.element_at(ends, k) - 1))
    return F.array_join(F.flatten(between), "\n")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Keep a line that ``min_docs`` or more documents hold only in the one with the smallest id.

    Returns one row per input row: ``row`` (a struct of all input columns as
    they were), ``text`` (what is left), ``n_lines`` (before dropping) and
    ``n_dropped``.  Lines whose key has fewer than ``min_chars`` characters
    always stay.  Repeats inside one document stay too, if that document keeps
    the line.

    A missing or empty text is one empty line.  Rows with the same id are one
    document; rows without an id are one document that comes last.  An empty
    table gives an empty table.

    Only 128 bits per line are shuffled to count documents, combined before
    the shuffle, so a line found everywhere costs one row per task.  Shared
    lines are written before they meet their places in the documents, which
    lets Spark split the places of a very common line over several tasks.  The
    texts move once, to meet the positions of their dropped lines.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    lines = (rows.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
             .select("doc", "version", "position", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit("second"), "key").alias("h2")))
    if min_docs == 2:
        shared = lines.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    else:
        per_doc = lines.groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one"))
        shared = per_doc.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.sum("one").alias("docs")).where(F.col("docs") >= min_docs)
    shared = write_out(shared.select("h1", "h2", "first"), "shared")
    dropped = (lines.join(shared, ["h1", "h2"]).where("doc > first")
               .groupBy("doc", "version").agg(F.array_sort(F.collect_set("position")).alias("positions")))
    split = F.split("text", "\n")
    return rows.join(dropped, ["doc", "version"], "left").select(
        "row",
        F.when(F.col("positions").isNull(), F.col("text")).otherwise(_without(split, F.col("positions"))).alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of lines, how many were dropped, and the SHA-256 of the rest."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return drop_shared_lines(docs).select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
                                          F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
