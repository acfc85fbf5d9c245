"""Number of SentencePiece tokens per text, looked up word by word where the texts lie.

Most words of a corpus are few and come again and again.  A compact table of
how many tokens the frequent ones take goes to every task; what it lacks is
encoded by the model's own library once per Python worker and remembered there.
No word leaves its task.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import MODEL_FILE, SPACE
from quarry.llm.wordhash import column_chunks, mix
from quarry.sources.tables import read_table

#: Words longer than this are left to the workers' caches.
KEY_BYTES = 16
SLOT_BITS = 16
#: Words that a worker remembers; beyond it the cache starts anew, which changes no count.
CACHE_LIMIT = 500_000
#: Documents that the frequent words are taken from, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARS = 1_000, 20_000

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_edges(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words start in the bytes of normalised texts, with a space for each space mark.

    A word takes the spaces before it along; a line end stands alone.
    """
    space, line_end = data == 32, data == 10
    edge = line_end.copy()
    edge[1:] |= line_end[:-1] | (space[1:] & ~space[:-1])
    edge[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(edge)


def word_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``KEY_BYTES`` bytes of each word as two integers; with its size they name a short word exactly."""
    padded = np.concatenate((data, np.zeros(KEY_BYTES, np.uint8)))
    eight = np.ndarray((len(data) + 8,), "<u8", padded, strides=(1,))
    return eight[starts] & _MASKS[np.minimum(sizes, 8)], eight[starts + 8] & _MASKS[np.clip(sizes - 8, 0, 8)]


def _slots(low: np.ndarray, high: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (mix(low ^ mix(high + sizes.astype(np.uint64))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass(frozen=True)
class FrequentWords:
    """Token numbers of frequent short words, one word a slot; ``sizes`` is 0 in an empty slot."""

    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, counted: list[tuple[bytes, int]]) -> FrequentWords:
        """From words and their token numbers, the most frequent first; of words that share a slot the first stays."""
        table = cls(*(np.zeros(1 << SLOT_BITS, t) for t in (np.uint64, np.uint64, np.uint8, np.uint8)))
        counted = [(w, n) for w, n in counted if len(w) <= KEY_BYTES and n < 256][::-1]
        if counted:
            sizes = np.array([len(w) for w, _ in counted])
            low, high = word_keys(np.frombuffer(b"".join(w for w, _ in counted), np.uint8), np.cumsum(sizes) - sizes, sizes)
            at = _slots(low, high, sizes)
            table.low[at], table.high[at], table.sizes[at], table.tokens[at] = low, high, sizes, [n for _, n in counted]
        return table

    def look_up(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Number of tokens of each word, -1 where the table does not have it."""
        low, high = word_keys(data, starts, sizes)
        at = _slots(low, high, sizes)
        found = (self.low[at] == low) & (self.high[at] == high) & (self.sizes[at] == sizes)
        return np.where(found, self.tokens[at].astype(np.int64), -1)


class TokenCounter:
    """Counts the tokens that one SentencePiece model makes of texts."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # Words can be encoded apart if no piece spans two of them and a line end before a word changes nothing in it.
        probe = "\n a  b"
        self.apart = (not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
                      and self.library.normalize(probe) == SPACE + probe.replace(" ", SPACE))
        self._before = len(self.library.encode("\n")) if self.apart else 0
        self._known: dict[bytes, int] = {}

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the normalised texts, starts and sizes of their words, and the number of words of each text."""
        raw = [self.library.normalize(t).replace(SPACE, " ").encode() for t in texts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
        starts = word_edges(data, np.concatenate(([0], ends[:-1]))) if len(data) else np.zeros(0, np.int64)
        return data, starts, np.diff(np.append(starts, len(data))), np.diff(np.searchsorted(starts, ends), prepend=0)

    def encoded_sizes(self, words: list[bytes]) -> list[int]:
        """Token numbers of words by the library, which sees each behind a line end and so adds no space to it."""
        if len(self._known) > CACHE_LIMIT:
            self._known.clear()
        if new := list(set(words).difference(self._known)):
            found = self.library.encode(["\n" + w.decode() for w in new], num_threads=1)
            self._known.update(zip(new, (len(ids) - self._before for ids in found)))
        return [self._known[w] for w in words]

    def count(self, texts: list[str], frequent: FrequentWords) -> np.ndarray:
        if not self.apart:
            return np.array([len(self.library.encode(t)) for t in texts], np.int64)
        data, starts, sizes, per_text = self.words(texts)
        tokens = frequent.look_up(data, starts, sizes)
        missed = np.flatnonzero(tokens < 0)
        raw = data.tobytes()
        tokens[missed] = self.encoded_sizes([raw[s:s + n] for s, n in zip(starts[missed].tolist(), sizes[missed].tolist())])
        total = np.concatenate(([0], np.cumsum(tokens)))
        return np.diff(total[np.cumsum(per_text)], prepend=0)

    def frequent_words(self, texts: list[str]) -> FrequentWords:
        if not self.apart:
            return FrequentWords.of([])
        data, starts, sizes, _ = self.words(texts)
        raw, short = data.tobytes(), sizes <= KEY_BYTES
        seen = Counter(raw[s:s + n] for s, n in zip(starts[short].tolist(), sizes[short].tolist()))
        words = [w for w, _ in seen.most_common(1 << SLOT_BITS)]
        return FrequentWords.of(list(zip(words, self.encoded_sizes(words))))


@functools.lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_counts(docs: DataFrame, text: Column, model_path: str | None = None) -> Column:
    """Number of tokens of ``text``, a column of ``docs``, without begin or end tokens.

    The counts are those of the model's own library for whole texts; missing
    and empty texts have none.  Frequent words are taken from up to
    ``SAMPLE_ROWS`` texts that Spark reads first.  They decide only what is
    looked up and what is encoded, never a count.  ``model_path`` defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    sample = docs.select(text.alias("text")).where(F.length("text") <= SAMPLE_CHARS).limit(SAMPLE_ROWS).collect()
    frequent = docs.sparkSession.sparkContext.broadcast(_counter(model).frequent_words([r.text for r in sample]))

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        found = [_counter(model).count(texts, frequent.value) for texts in column_chunks(column)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *found]), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, text_col: str = "text", limit: int = 4096, model_path: str | None = None) -> DataFrame:
    """One row per input row: ``row`` (all input columns), ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Repeated rows stay, each with its own count.
    """
    counted = docs.select(F.struct("*").alias("row"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts(docs, F.col(text_col), model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return counted.select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_tokens", "over_limit")
