"""How the tokens of two tokenizers overlap in each text, and which pairs of ids are linked throughout a corpus.

Both token sequences cover the same bytes.  Each is a sparse 0/1 matrix of
tokens by bytes; the product of one with the transpose of the other has an
entry for every two tokens that overlap, and its value is the number of bytes
they share.  Where a token of either sequence ends at the same byte, a group
ends.  The product of the matrices of tokens by groups links each token with
all tokens of the other sequence in its group.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import MODEL_FILE, SPACE, PieceCodec
from quarry.llm.storage import write_out
from quarry.llm.token_files import TOKENIZER_FILE, TextEncoder
from quarry.llm.wordhash import column_chunks, segment_positions
from quarry.sources.tables import read_table

#: Bytes of text whose pairs of ids are gathered before they are counted over the corpus.
BLOCK_BYTES = 4 << 20
#: Bytes of text aligned in one go.
CHUNK_BYTES = 512 << 10
ALIGNED = ("struct<a_ids: array<int>, b_ids: array<int>, links: array<struct<a: int, b: int, n_bytes: int>>, "
           "shared: array<struct<b: int, n_b: int>>>")
LINKED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pairs array<int>, times array<int>, new_pairs array<long>, new_docs array<int>")
REPORT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


@dataclass(frozen=True)
class SparseRows:
    """A 0/1 matrix: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def runs(cls, sizes: np.ndarray) -> SparseRows:
        """Each row holds the next ``sizes[i]`` columns."""
        starts = np.concatenate(([0], np.cumsum(sizes)))
        return cls(starts, np.arange(starts[-1], dtype=np.int32))

    @classmethod
    def transposed_runs(cls, sizes: np.ndarray) -> SparseRows:
        """The transpose of ``runs(sizes)``: one column in each row."""
        return cls(np.arange(int(sizes.sum()) + 1), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes))

    def row_sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def row_product(left: SparseRows, right: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left @ right``, row by row.

    Each entry of a row of ``left`` adds the row of ``right`` that it names.
    Columns must not descend from one such row to the next, so equal ones meet.
    """
    brought = right.row_sizes()[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1, dtype=np.int32), left.row_sizes()), brought)
    columns = right.columns[np.repeat(right.starts[left.columns], brought) + segment_positions(brought)]
    if not len(rows):
        return rows, columns, rows
    new = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))))
    return rows[new], columns[new], np.diff(np.append(new, len(rows)))


class Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._starts = np.cumsum(self.sizes) - self.sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self._bytes[np.repeat(self._starts[ids], sizes) + segment_positions(sizes)]


class PlainTextEncoder(TextEncoder):
    """Takes the strings of special tokens for ordinary text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.library.encode_special_tokens = True
        self._special = []


def byte_level_tokens(encoder: TextEncoder) -> list[bytes]:
    """Tokens of a byte-level vocabulary, which writes printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [encoder.library.id_to_token(i) or "" for i in range(encoder.library.get_vocab_size())]
    return [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens]


def piece_tokens(codec: PieceCodec) -> list[bytes]:
    pieces = codec.library
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(pieces.get_piece_size())]


@dataclass(frozen=True)
class Alignment:
    """Token ids of several texts, one after another, and the entries of both products.

    ``n_a``, ``n_b``, ``n_links`` and ``n_groups`` hold a number for each text.
    Links are places in ``a`` and ``b``; groups are numbered over all texts.
    """

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    n_groups: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_bytes: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token of ``a`` the first token of ``b`` in its group and how many there are.

        A token is in one group, so its row of the product is that group's row
        of ``b``.  It is named by its first column and its size, as writing it
        out for each token would square the size of a long group.
        """
        groups = SparseRows.runs(np.bincount(self.group_b, minlength=int(self.n_groups.sum())))
        return groups.starts[self.group_a], groups.row_sizes()[self.group_a]


def per_text(counts: np.ndarray, keep: np.ndarray) -> np.ndarray:
    return np.where(keep, counts, 0)


class Aligner:
    def __init__(self, tokenizer: str, model: bytes):
        self._encode_a, self._encode_b = PlainTextEncoder(tokenizer), PieceCodec(model)
        self.a, self.b = Vocabulary(byte_level_tokens(self._encode_a)), Vocabulary(piece_tokens(self._encode_b))
        names = [[str(i) for i in range(len(v))] for v in (self.a, self.b)]
        self._names = [n + end for part, ends in zip(names, (",|", ",;")) for end in ends for n in part]

    def _kept(self, raw: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text join to its bytes."""
        total = np.concatenate(([0], np.cumsum(vocabulary.sizes[ids])))
        fits = np.diff(total[np.cumsum(counts)], prepend=0) == sizes
        found, wanted = vocabulary.joined(ids[np.repeat(fits, counts)]), raw[np.repeat(fits, sizes)]
        differ = np.flatnonzero(found != wanted)
        ends = np.cumsum(np.where(fits, sizes, 0))
        fits[np.searchsorted(ends, differ, "right")] = False
        return fits

    def align(self, texts: list[str]) -> Alignment:
        """Texts that are empty, or that the tokens of either side do not spell exactly, get no tokens."""
        spaced = [" " + t for t in texts]
        raw = [t.encode() for t in spaced]
        sizes, data = np.array([len(r) for r in raw], np.int64), np.frombuffer(b"".join(raw), np.uint8)
        a, n_a = self._encode_a.encode(spaced)
        b, n_b = self._encode_b.encode(texts)
        keep = (sizes > 1) & self._kept(data, sizes, self.a, a, n_a) & self._kept(data, sizes, self.b, b, n_b)
        a, b, n_a, n_b = a[np.repeat(keep, n_a)], b[np.repeat(keep, n_b)], per_text(n_a, keep), per_text(n_b, keep)
        size_a, size_b = self.a.sizes[a], self.b.sizes[b]
        link_a, link_b, link_bytes = row_product(SparseRows.runs(size_a), SparseRows.transposed_runs(size_b))
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        at_end = np.zeros((end_a[-1] if len(a) else 0) + 1, np.uint8)
        at_end[end_a] += 1
        at_end[end_b] += 1
        last_a, last_b = at_end[end_a] == 2, at_end[end_b] == 2
        first_link = np.searchsorted(link_a, np.cumsum(n_a))
        groups = np.concatenate(([0], np.cumsum(last_a)))
        return Alignment(a, b, n_a, n_b, np.diff(first_link, prepend=0), np.diff(groups[np.cumsum(n_a)], prepend=0),
                         link_a, link_b, link_bytes, np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b)

    def spelled_groups(self, found: Alignment) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``: ids in order, empty without tokens."""
        if not len(found.a):
            return [""] * len(found.n_a)
        n = int(found.n_groups.sum())
        in_a, in_b = np.bincount(found.group_a, minlength=n), np.bincount(found.group_b, minlength=n)
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (found.group_a, found.group_b))
        codes = np.empty(len(found.a) + len(found.b), np.int64)
        codes[np.arange(len(found.a)) + (np.cumsum(in_b) - in_b)[found.group_a]] = found.a + last_a * len(self.a)
        codes[np.arange(len(found.b)) + np.cumsum(in_a)[found.group_b]] = found.b + last_b * len(self.b) + 2 * len(self.a)
        names, ends = self._names, np.cumsum(found.n_a + found.n_b)
        return ["".join(map(names.__getitem__, codes[s:e].tolist()))[:-1] for s, e in zip([0, *ends[:-1]], ends)]


@functools.lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(tokenizer, model)


def _definitions(tokenizer_dir: str | None) -> tuple[str, bytes]:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as a, open(os.path.join(folder, MODEL_FILE), "rb") as b:
        return a.read(), b.read()


def _lists(counts: np.ndarray, *values: np.ndarray, names: tuple[str, ...] = (), kind: pa.DataType = pa.int32()) -> pa.ListArray:
    """Lists of the given sizes from flat values; of structs if there are names."""
    flat = [pa.array(v, kind) for v in values]
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(flat, list(names)) if names else flat[0])


def align_tokens(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per input row: ``row`` (all input columns) and both token sequences with their links.

    ``a_ids`` are byte-level BPE ids of the text behind a space, ``b_ids`` its
    SentencePiece ids.  ``links`` has the places of every two tokens that
    overlap and the bytes they share; ``shared`` has, for each token of ``a``,
    the first place in ``b`` and the size of the group that both belong to.
    Missing and empty texts, and texts that the ids do not spell exactly, have
    no tokens.
    """
    tokenizer, model = _definitions(tokenizer_dir)

    @F.arrow_udf(ALIGNED)
    def align(column: pa.Array) -> pa.Array:
        parts = []
        for texts in [*column_chunks(column, CHUNK_BYTES)] or [[]]:
            found = _aligner(tokenizer, model).align(texts)
            first_a, first_b = np.cumsum(found.n_a) - found.n_a, np.cumsum(found.n_b) - found.n_b
            shared, width = found.shared_groups()
            parts.append(pa.StructArray.from_arrays([
                _lists(found.n_a, found.a), _lists(found.n_b, found.b),
                _lists(found.n_links, found.link_a - np.repeat(first_a, found.n_links), found.link_b - np.repeat(first_b, found.n_links),
                       found.link_bytes, names=("a", "b", "n_bytes")),
                _lists(found.n_a, shared - np.repeat(first_b, found.n_a), width, names=("b", "n_b"))],
                ["a_ids", "b_ids", "links", "shared"]))
        return pa.concat_arrays(parts)

    return docs.select(F.struct("*").alias("row"), align(text_col).alias("found")).select("row", "found.*")


def _linked_block(block: int, ids: list, parts: list[tuple]) -> pa.RecordBatch:
    """Rows of ``LINKED`` for the documents of one block.

    ``pairs`` are places in the ascending list of the block's distinct pairs.
    Each of those is listed once, by the first document that holds it, with the
    number of documents in the block that do.
    """
    n_a, n_b, n_groups, n_links, digests, codes = (np.concatenate(x) for x in zip(*parts))
    known, place = np.unique(codes, return_inverse=True)
    owner = np.repeat(np.arange(len(n_a)), n_links)
    held, times = np.unique(owner * max(len(known), 1) + place, return_counts=True)
    owner, place = np.divmod(held, max(len(known), 1))
    first = np.full(len(known), len(n_a))
    np.minimum.at(first, place, owner)
    order = np.argsort(first, kind="stable")
    new = np.bincount(first, minlength=len(n_a))
    held_in = np.bincount(place, minlength=len(known))
    n = np.bincount(owner, minlength=len(n_a))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(n_a), block)), pa.array(ids, pa.int64()), *(pa.array(x.astype(np.int64)) for x in (n_a, n_b, n_groups, n_links)),
         pa.array(digests, pa.string()), _lists(n, place), _lists(n, times), _lists(new, known[order], kind=pa.int64()), _lists(new, held_in[order])],
        [c.split()[0] for c in LINKED.split(", ")])


def linked_pairs(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents in blocks with the pairs of ids that are linked in them; see ``LINKED`` and ``_linked_block``."""
    tokenizer, model = _definitions(tokenizer_dir)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(tokenizer, model), TaskContext.get().partitionId() << 33
        ids, parts, size = [], [], 0
        for batch in batches:
            row = 0
            for texts in column_chunks(batch["text"], CHUNK_BYTES):
                found = aligner.align(texts)
                digests = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in aligner.spelled_groups(found)]
                codes = found.a[found.link_a].astype(np.int64) * len(aligner.b) + found.b[found.link_b]
                parts.append((found.n_a, found.n_b, found.n_groups, found.n_links, np.array(digests, object), codes))
                ids += batch["doc_id"].slice(row, len(texts)).to_pylist()
                row, size = row + len(texts), size + sum(map(len, texts))
                if size >= BLOCK_BYTES:
                    yield _linked_block(block, ids, parts)
                    ids, parts, size, block = [], [], 0, block + 1
        if parts:
            yield _linked_block(block, ids, parts)

    return docs.select("doc_id", "text").mapInArrow(link, LINKED)


def _scored_block(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of each document's links, and count those that are the best of their first id."""
    order = np.argsort(pairs["pair"].to_numpy())
    count, best = pairs["n_docs"].to_numpy()[order], pairs["most"].to_numpy()[order]
    held, times = (docs[c].combine_chunks() for c in ("pairs", "times"))
    n, place, times = held.value_lengths().to_numpy(), held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(n)
    add = lambda x: pa.array(np.diff(np.concatenate(([0], np.cumsum(x)))[ends], prepend=0))
    sums = {"n_best": add(times * (count[place] == best[place])), "count_sum": add(times * count[place])}
    return pa.table({c: sums.get(c, docs[c] if c in docs.column_names else None) for c in (x.split()[0] for x in REPORT.split(", "))})


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the sizes of its alignment and how common its links are in all documents.

    A pair of ids counts once for each row that holds it linked.  ``count_sum``
    adds up the counts of a document's links; ``n_best`` is how many of them
    have the highest count among all pairs of their first id.  Repeated rows
    count and appear each; texts without tokens have zeros and no digest.

    Documents are handled in blocks.  Only the distinct pairs of a block are
    exchanged with the counts, so a common pair travels once a block and no
    table of all pairs is ever in one place.
    """
    linked = write_out(linked_pairs(docs, tokenizer_dir), "linked")
    asked = linked.select("block", F.explode(F.arrays_zip("new_pairs", "new_docs")).alias("p")).select(
        "block", F.col("p.new_pairs").alias("pair"), F.col("p.new_docs").alias("held"))
    n_b = _aligner(*_definitions(tokenizer_dir)).b.sizes.size
    counts = asked.groupBy("pair").agg(F.sum("held").alias("n_docs")).withColumn("a", F.floor(F.col("pair") / n_b))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    answers = asked.select("block", "pair").join(counts.join(most, "a"), "pair").select(
        F.col("block").alias("of_block"), "pair", "n_docs", "most")
    rows = linked.drop("new_pairs", "new_docs")
    return rows.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_scored_block, REPORT)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece tokens of every document."""
    return alignment_report(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
