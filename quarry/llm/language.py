"""Language identification with a string kernel.

Two texts are compared by the character n-grams (one to three letters) that
both contain, whatever their frequency: the blended-spectrum presence kernel.
A few labelled landmark texts stand for the whole training set (Nystroem), and
one ridge regression per language is fitted on the kernel values.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.wordhash import column_chunks, text_chunks
from quarry.sources.tables import read_table

UNDETERMINED = "und"
FEATURE_BITS = 14
LONGEST = 3


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A non-zero code for each letter's code point, 0 for every other character."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letter, (points + 1) * np.uint32(0x9E3779B1) | np.uint32(1), np.uint32(0))


def ngram_presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed n-grams each text contains, and whether it has a letter."""
    lengths = np.array([len(t) + 1 for t in texts])
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes, owner = _letters()[points], np.repeat(np.arange(len(texts)), lengths)
    present = np.zeros((len(texts), 1 << FEATURE_BITS), bool)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        gram = gram[:len(codes) - n + 1] * np.uint32(0x01000193) ^ codes[n - 1:]
        mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA77) + np.uint32(n)
        present[owner[:len(gram)], mixed >> np.uint32(32 - FEATURE_BITS)] = True
    has_letter = np.maximum.reduceat(codes, np.cumsum(lengths) - lengths) > 0
    return present, has_letter


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Regression value of each language for each row of n-gram presence."""
        return present.astype(np.float32) @ self.weights / np.sqrt(np.maximum(present.sum(1), 1))[:, None]


def fit_kernel_regression(texts: list[str], labels: list[str], landmarks: int = 256, ridge: float = 1e-2,
                          seed: int = 5) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on a Nystroem feature map."""
    texts, languages = [t.lower() for t in texts], sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32))
    present = np.concatenate([ngram_presence(texts[part])[0] for part in text_chunks(texts, most=256)])
    chosen = np.random.default_rng(seed).permutation(len(texts))[:landmarks]
    unit = present[chosen].astype(np.float32)
    unit /= np.sqrt(np.maximum(unit.sum(1, keepdims=True), 1))
    kernel = np.concatenate([(rows := present[i:i + 256].astype(np.float32)) @ unit.T
                             / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1)) for i in range(0, len(texts), 256)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[chosen])
    use = values > 1e-6 * values.max()
    to_features = vectors[:, use] / np.sqrt(values[use])
    features = kernel @ to_features
    target = np.array([[label == language for language in languages] for label in labels], float)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    # Kernel values with all landmarks, times their weights, are one product with this matrix.
    return LanguageModel(languages, (unit.T @ (to_features @ solved)).astype(np.float32))


def fit_language_model(docs: DataFrame, sample_rows: int = 1600, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang") -> LanguageModel:
    """Fit on at most ``sample_rows`` labelled documents, spread evenly over the languages.

    Rows are drawn by a hash of their id.  Counting the rows of each range of
    hashes first leaves only the lowest ranges of a language to be ranked.
    Rows without a label, text or id are not used.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).dropna()
    drawn = known.select("id", "label", F.xxhash64("id").alias("draw")).withColumn("range", F.shiftright("draw", 52))
    below = F.sum("count").over(Window.partitionBy("label").orderBy("range")) - F.col("count")
    lowest = drawn.groupBy("label", "range").count().withColumn("below", below).where(F.col("below") < sample_rows)
    nth = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    drawn = drawn.join(lowest, ["label", "range"], "left_semi").withColumn("nth", nth)
    ids = [r["id"] for r in drawn.orderBy("nth", "label").limit(sample_rows).collect()]
    rows = known.where(F.col("id").isin(ids)).limit(2 * sample_rows).collect() if ids else []
    rows.sort(key=lambda r: (r["id"], r["label"], r["text"]))
    return fit_kernel_regression([r["text"] for r in rows], [r["label"] for r in rows])


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    A text that is missing or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for texts in (chunk[part] for chunk in column_chunks(column) for part in text_chunks(chunk, most=256)):
            present, has_letter = ngram_presence([t.lower() for t in texts])
            if not model.languages:
                has_letter[:] = False
                value, best = np.zeros(len(has_letter)), np.zeros(len(has_letter), int)
            else:
                value = model.scores(present)
                best = value.argmax(1)
                value = value[np.arange(len(best)), best]
            names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)]
            scores.append(np.where(has_letter, np.clip(value, 0, 1), 0).astype(float))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                          ["lang_pred", "score"])

    # Otherwise Spark predicts a second time for a filter on the result.
    return predict.asNondeterministic()(text)


def least_score(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> float:
    """Lowest score of all texts with a letter; 0 if there is none."""
    scores = docs.select(predicted_language(F.col(text_col), model).alias("p")).where(F.col("p.lang_pred") != UNDETERMINED)
    return scores.agg(F.min("p.score")).first()[0] or 0.0


def fold(id_column: Column, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text; a missing id counts as an empty one."""
    return F.pmod(F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predicted_language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
