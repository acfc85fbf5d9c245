"""Token ids of documents as Parquet list columns that can be read in part.

Ids are delta-encoded, without a dictionary; row groups and pages are small
and carry indexes, and documents lie in ascending id order.  A reader that
wants some documents, or only their lengths, touches few pages.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.segments import SegmentTable
from quarry.llm.storage import new_folder
from quarry.llm.wordhash import column_chunks
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
WRITER_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#token_ids.list.element": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.write-checksum.enabled": "true",
    "compression": "zstd",
}
# The tokenizer starts a new token behind any text that white space follows, and behind a word that a digit or sign follows.
_SEGMENT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_LATIN_SEGMENT = re.compile(rf"\n(?=[{_LATIN}])|[ \t-\r]*[^ \t-\r{_LATIN}]*[{_LATIN}]+|[ \t-\r]*[^ \t-\r{_LATIN}]+|[ \t-\r]+")
_NOT_LATIN = re.compile(rf"[^\t-\r -~{_LATIN}]")
_OTHER_SPACE = re.compile(r"[^\S \t-\r]")
_SPACED_WORD = re.compile(r" \S+")
#: Words encoded as one text.
WORDS_AT_ONCE = 50


class TextEncoder:
    """Ids of texts as the tokenizers library gives them, each distinct word encoded once."""

    def __init__(self, definition: str):
        self.library = tokenizers.Tokenizer.from_str(definition)
        self._special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self._line_end = self._encode(["\n"])[0]
        self._table = SegmentTable(self._encode_segments)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``_encode`` for segments, most of which are words behind a space; these are encoded as lines of longer texts.

        Behind such a word a line feed is a token of its own, which marks where the ids of the word end.
        """
        spaced = np.fromiter((_SPACED_WORD.fullmatch(s) is not None for s in segments), bool, len(segments))
        words = list(itertools.compress(segments, spaced))
        lines = ["\n".join([*words[i:i + WORDS_AT_ONCE], ""]) for i in range(0, len(words), WORDS_AT_ONCE)]
        if len(self._line_end) != 1 or any(token in text for token in self._special for text in lines):
            return self._encode(segments)
        ids, _ = self._encode(lines)
        other_ids, other_counts = self._encode(list(itertools.compress(segments, ~spaced)))
        ends = np.flatnonzero(ids == self._line_end[0])
        counts = np.empty(len(segments), np.int64)
        counts[spaced], counts[~spaced] = np.diff(ends, prepend=-1) - 1, other_counts
        out, of_word = np.empty(counts.sum(), np.int32), np.repeat(spaced, counts)
        out[of_word], out[~of_word] = np.delete(ids, ends), other_ids
        return out, counts

    def _segments(self, text: str) -> list[str]:
        """Parts that can be encoded apart; a text with special tokens or rarer white space stays whole."""
        if any(token in text for token in self._special):
            return [text]
        if not _NOT_LATIN.search(text):
            return _LATIN_SEGMENT.findall(text)
        return [text] if _OTHER_SPACE.search(text) else _SEGMENT.findall(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        return self._table.assemble([self._segments(t) for t in texts])


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition)


def token_ids(text: Column, end_id: int, tokenizer_path: str | None = None) -> Column:
    """Array of token ids of a text column, with ``end_id`` at the end; a missing text counts as empty."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        encoder, values, offset = _encoder(definition), [np.zeros(0, np.int32)], 0
        offsets = [np.zeros(1, np.int64)]
        for texts in column_chunks(column):
            ids, counts = encoder.encode(texts)
            ends = np.cumsum(counts)
            values.append(np.insert(ids, ends, end_id))
            offsets.append(offset + ends + np.arange(1, len(ends) + 1))
            offset = offsets[-1][-1]
        return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)),
                                        pa.array(np.concatenate(values), pa.int32()))

    return encode(text)


def write_token_files(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None) -> None:
    """Write ``doc_id``, ``place`` (file and row order) and ``token_ids`` in ascending id order.

    Rows without an id come first.  Rows that repeat an id lie side by side.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (rows.select("doc_id", F.monotonically_increasing_id().alias("place"),
                 token_ids(F.col("text"), end_id, tokenizer_path).alias("token_ids"))
     .write.options(**WRITER_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written table; select columns and filter on ``doc_id`` to read only what is needed."""
    return spark.read.schema("doc_id bigint, place bigint, token_ids array<int>").parquet(path)


@F.arrow_udf(LongType())
def ids_crc32(column: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(column.flatten().to_numpy().astype("<u4").tobytes())
    ends = np.cumsum(column.value_lengths().to_numpy()) * 4
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1]], ends)], pa.int64())


def token_index(tokens: DataFrame) -> DataFrame:
    """Per document of a token table: ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Running sums are made inside each written file; only one total per file is
    summed up over all.
    """
    rows = cut_lineage(tokens.select("doc_id", "place", F.shiftright("place", 33).alias("file"),
                                     F.size("token_ids").cast("long").alias("n_tokens"), ids_crc32("token_ids").alias("ids_crc32")))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = files.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from what is read back."""
    path = new_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path, end_id=2)
    return token_index(read_token_files(spark, path))
