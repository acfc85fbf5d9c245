"""From raw documents to mixed, deduplicated token ids.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a table; every step but the last returns the columns of the documents
it was given, so steps can be left out or run alone.  Mixing adds ``position``,
as files are not read in the order in which they were written.  ``run`` applies
all steps and writes each result before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import UNDETERMINED, fit_language_model, fold, least_score, predicted_language
from quarry.llm.line_dedup import drop_shared_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.near_dup import near_duplicate_groups
from quarry.llm.pieces import encode_pieces
from quarry.llm.storage import write_out
from quarry.sources.tables import read_table


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a text in some language; a missing ``lang`` is filled in with the predicted one.

    Texts without any letter go.  Texts without a ``lang`` also go if they
    score lower than every labelled text that was held out from training.  If
    there are no labels to train on, all texts with a letter stay as they are.
    """
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_language_model(docs.where(~held_out))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = least_score(docs.where(held_out & F.col("lang").isNotNull()), model)
    scored = docs.select(F.struct("*").alias("row"), predicted_language(F.col("text"), model).alias("p"))
    known = scored.where((F.col("p.lang_pred") != UNDETERMINED) & (F.col("row.lang").isNotNull() | (F.col("p.score") >= least)))
    new = {"lang": F.coalesce("row.lang", "p.lang_pred")}
    return known.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the lines that several of them share left only in the first.

    Those that lose their whole text go, as earlier documents hold all of it.
    """
    kept = drop_shared_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("row").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    copies = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents and their ``position`` in an order that mixes their sources evenly, by size."""
    mixed = mix_sources(docs.drop("position"))
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("row.*", "position")


def encoded_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, the text they decode to, and its ``position`` if the documents were mixed."""
    kept = [c for c in ("doc_id", "lang", "source", "position") if c in docs.columns]
    return encode_pieces(docs).select(*[F.col("row").getField(c).alias(c) for c in kept],
                                      F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("language", recognised_language),
    ("lines", without_shared_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("pieces", encoded_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; sorted by ``position``, the result is in mixed order."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir), name)
    return docs
