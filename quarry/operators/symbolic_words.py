"""Series as words: the low frequencies of each window, rounded to letters.

A window slides over the series.  Its lowest Fourier coefficients, divided by
the window's deviation, are each put into one of a few bins that hold equally
many training values; the bins' numbers are the letters of a word.  A run of
equal words counts once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = 4


@dataclass(frozen=True)
class WordShape:
    """Length of the window and number of letters in a word."""

    window: int
    letters: int

    @property
    def n_words(self) -> int:
        return LETTERS ** self.letters


def word_shapes(length: int, letters: Sequence[int], smallest: int = 8) -> list[WordShape]:
    """Windows from ``smallest`` up to the whole series, each half as long again as the one before."""
    shapes, window = [], min(smallest, length)
    while window <= length:
        shapes += [WordShape(window, n) for n in letters]
        window = max(window + 1, window * 3 // 2)
    return shapes


def coefficients(series: np.ndarray, shape: WordShape) -> np.ndarray:
    """(series, windows, letters): alternately cosine and sine parts of frequencies 1, 2, ..."""
    windows = np.lib.stride_tricks.sliding_window_view(series, shape.window, axis=1)
    angle = 2 * np.pi * np.arange(shape.window)[:, None] * (1 + np.arange(shape.letters) // 2) / shape.window
    basis = np.where(np.arange(shape.letters) % 2 == 0, np.cos(angle), np.sin(angle))
    deviation = windows.std(axis=2)[..., None]
    return np.divide(windows @ basis, deviation, out=np.zeros((*windows.shape[:2], shape.letters)), where=deviation > 1e-9)


def _stack(column: pd.Series) -> np.ndarray:
    """Series of one batch as rows; a missing value counts as zero."""
    return np.nan_to_num(np.stack([np.asarray(v, float) for v in column]))


def learn_bins(series: DataFrame, shapes: Sequence[WordShape], values: str = "observations") -> list[np.ndarray]:
    """Per shape, the bounds (letters, bins - 1) between equally filled bins of each coefficient."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                x = _stack(batch[values].iloc[start:start + 256])
                for i, shape in enumerate(shapes):
                    found = coefficients(x, shape)
                    place = np.broadcast_to(np.arange(shape.letters), found.shape)
                    yield pd.DataFrame({"shape": i, "place": place.ravel(), "value": found.ravel()})

    cuts = [i / LETTERS for i in range(1, LETTERS)]
    rows = series.select(values).mapInPandas(spread, "shape int, place int, value double").groupBy("shape", "place").agg(
        F.percentile_approx("value", cuts).alias("bounds")).collect()
    bounds = {(r["shape"], r["place"]): r["bounds"] for r in rows}
    return [np.array([bounds.get((i, p), [0.0] * len(cuts)) for p in range(s.letters)]) for i, s in enumerate(shapes)]


def words(series: np.ndarray, shape: WordShape, bounds: np.ndarray) -> np.ndarray:
    """(series, windows): number of each window's word."""
    letters = (coefficients(series, shape)[..., None] > bounds).sum(axis=3)
    return letters @ LETTERS ** np.arange(shape.letters)


def _starts_run(found: np.ndarray) -> np.ndarray:
    return np.concatenate((np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]), axis=1)


def histograms(series: np.ndarray, shape: WordShape, bounds: np.ndarray) -> np.ndarray:
    """(series, words): how often each word occurs."""
    found = words(series, shape, bounds)
    row, at = np.nonzero(_starts_run(found))
    return np.bincount(row * shape.n_words + found[row, at], minlength=len(found) * shape.n_words).reshape(len(found), -1).astype(float)


def histogram_distances(queries: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Sum of squared differences over the words that the query has; other words don't count."""
    return (queries ** 2).sum(1)[:, None] - 2 * queries @ references.T + (queries > 0) @ (references ** 2).T


# --------------------------------------------------------------------------- nearest histograms

@dataclass
class HistogramMember:
    shape: WordShape
    bounds: np.ndarray
    references: np.ndarray
    weight: float


def fit_histogram_ensemble(train: DataFrame, length: int, most_references: int = 1000, most_members: int = 8,
                           key: str = "series_id", label: str = "label",
                           values: str = "observations") -> tuple[list[HistogramMember], np.ndarray]:
    """The best word shapes for finding a series' label by its nearest reference, and the references' labels.

    References are at most ``most_references`` labelled series, chosen by a
    hash of their id.  Each shape is judged by how many of them have a nearest
    other reference with their own label; the ``most_members`` best are kept.
    """
    shapes = word_shapes(length, (2, 4))
    bins = learn_bins(train, shapes, values)
    chosen = train.orderBy(F.xxhash64(key), key).limit(most_references).select(key, label, values).toPandas()
    if chosen.empty:
        return [], np.zeros(0, int)
    labels, series = chosen[label].to_numpy(int), _stack(chosen[values])
    members = []
    for shape, bounds in zip(shapes, bins):
        counts = histograms(series, shape, bounds)
        apart = histogram_distances(counts, counts)
        np.fill_diagonal(apart, np.inf)
        members.append(HistogramMember(shape, bounds, counts, float((labels[apart.argmin(1)] == labels).mean())))
    return sorted(members, key=lambda m: -m.weight)[:most_members], labels


def histogram_votes(series: np.ndarray, members: list[HistogramMember], labels: np.ndarray) -> np.ndarray:
    """Label of each series by its nearest references; a member's vote weighs its accuracy to the fourth power."""
    classes, own = np.unique(labels, return_inverse=True)
    votes = np.zeros((len(series), len(classes)))
    for member in members:
        nearest = histogram_distances(histograms(series, member.shape, member.bounds), member.references).argmin(1)
        votes[np.arange(len(series)), own[nearest]] += member.weight ** 4
    return classes[votes.argmax(1)]


def nearest_histogram_labels(train: DataFrame, queries: DataFrame, length: int, key: str = "series_id",
                             values: str = "observations", **options) -> DataFrame:
    """(key, predicted) for each query; no rows if there is nothing to learn from."""
    members, labels = fit_histogram_ensemble(train, length, key=key, values=values, **options)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch) if members else 0, 256):
                part = batch.iloc[start:start + 256]
                yield pd.DataFrame({key: part[key], "predicted": histogram_votes(_stack(part[values]), members, labels)})

    return queries.select(key, values).mapInPandas(predict, f"{key} long, predicted int")


# --------------------------------------------------------------------------- word pairs and a linear model

def with_word_names(series: DataFrame, shapes: Sequence[WordShape], bins: Sequence[np.ndarray], values: str = "observations",
                    keep: Sequence[str] = ("series_id", "label")) -> DataFrame:
    """``keep`` and ``words``: names of all words, and of pairs of words from windows that follow one another."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            named = [[] for _ in range(len(batch))]
            for start in range(0, len(batch), 256):
                x = _stack(batch[values].iloc[start:start + 256])
                for i, (shape, bounds) in enumerate(zip(shapes, bins)):
                    found = words(x, shape, bounds)
                    new, before = _starts_run(found), found[:, :-shape.window]
                    for row, (word, first, earlier) in enumerate(zip(found, new, before), start):
                        named[row] += [f"{i}:{w}" for w in word[first]]
                        named[row] += [f"{i}:{a}>{b}" for a, b in zip(earlier, word[shape.window:])]
            yield batch[list(keep)].assign(words=named)

    types = ", ".join(f"{c} {series.schema[c].dataType.simpleString()}" for c in keep)
    return series.select(*keep, values).mapInPandas(name, f"{types}, words array<string>")


def chi_squared_words(named: DataFrame, most: int, label: str = "label") -> list[str]:
    """The ``most`` words whose counts differ most between labels from what the labels' shares let expect."""
    share = named.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    counts = named.select(label, F.explode("words").alias("word")).groupBy("word", label).agg(F.count(F.lit(1)).alias("seen"))
    # One row per class.  Expected counts sum to the word's total, which leaves one sum over the labels that have the word.
    scored = counts.join(F.broadcast(share), label).groupBy("word").agg(
        (F.sum(F.col("seen") * F.col("seen") / F.col("rows")) * named.count()).alias("squares"), F.sum("seen").alias("seen"))
    chi = F.col("squares") / F.col("seen") - F.col("seen")
    return [r["word"] for r in scored.orderBy(F.desc(F.round(chi, 9)), "word").limit(most).collect()]


def word_pair_labels(train: DataFrame, queries: DataFrame, length: int, most_words: int = 2000, penalty: float = 0.01,
                     key: str = "series_id", label: str = "label", values: str = "observations") -> DataFrame:
    """(key, predicted) for each query by a linear model of the counts of the most telling words and pairs."""
    shapes = word_shapes(length, (4,))
    bins = learn_bins(train, shapes, values)
    named = with_word_names(train, shapes, bins, values, (key, label)).persist()
    chosen = chi_squared_words(named, most_words, label)
    if not chosen:
        named.unpersist()
        return queries.select(F.col(key).cast("long"), F.lit(None).cast("int").alias("predicted")).where("false")
    counter = CountVectorizerModel.from_vocabulary(chosen, inputCol="words", outputCol="features")
    learner = LogisticRegression(labelCol=label, featuresCol="features", regParam=penalty, maxIter=100, family="multinomial")
    model = learner.fit(counter.transform(named))
    named.unpersist()
    scored = model.transform(counter.transform(with_word_names(queries, shapes, bins, values, (key,))))
    return scored.select(key, F.col("prediction").cast("int").alias("predicted"))
