"""SentencePiece byte-pair encoding by vectorised merge rounds, and decoding."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.segments import SegmentTable
from quarry.llm.wordhash import column_chunks
from quarry.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_NEVER = np.int64(1 << 40)
_CODE_POINTS = 0x110000
_SLOT_BITS = 20


class MergeRounds:
    """The merges of a SentencePiece BPE model, applied to many segments at once.

    A symbol is a piece id, or ``n_pieces + code point`` for a character that
    is no piece.  Two neighbours merge if their joined text is a piece; the
    piece with the best score goes first, the leftmost among equals.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        n = model.get_piece_size()
        normal = {model.id_to_piece(i): i for i in range(n)
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.n_pieces, self.unknown = n, model.unk_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.has_bytes = all(model.is_byte(int(i)) for i in self.byte_ids)
        self.char_symbols = np.arange(n, n + _CODE_POINTS, dtype=np.int64)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.char_symbols[ord(piece)] = i
        scores = sorted({model.get_score(i) for i in normal.values()}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        self.base = np.int64(n + _CODE_POINTS)
        table = []
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = (normal.get(p, n + ord(p) if len(p) == 1 else None) for p in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    table.append((left * int(self.base) + right, rank[model.get_score(i)], i))
        keys = np.array(sorted(table), np.int64).reshape(-1, 3)
        self.keys, self.ranks, self.merged = keys[:, 0].copy(), np.append(keys[:, 1], _NEVER), np.append(keys[:, 2], 0)
        # Direct look-up by a hash of the pair; pairs that share a slot are looked up by binary search.
        slots, shared = np.unique(self._slot(self.keys), return_counts=True)
        self.at_slot = np.full(1 << _SLOT_BITS, len(self.keys), np.int32)
        self.at_slot[self._slot(self.keys)] = np.arange(len(self.keys))
        self.at_slot[slots[shared > 1]] = -1

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table; its last row stands for pairs that don't merge."""
        key, none = left * self.base + right, len(self.keys)
        at = self.at_slot[self._slot(key)]
        check = np.flatnonzero(at != none)
        found = at[check]
        if (search := found < 0).any():
            found[search] = np.minimum(np.searchsorted(self.keys, key[check[search]]), none - 1)
        at[check] = np.where(self.keys[found] == key[check], found, none) if none else none
        return at

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        points = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, owner = self.char_symbols[points], np.repeat(np.arange(len(segments)), lengths)
        none = len(self.keys)
        pair = np.full(len(symbols), none, np.int32)
        if len(symbols) > 1:
            pair[:-1] = np.where(owner[1:] == owner[:-1], self._pairs(symbols[:-1], symbols[1:]), none)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            size = np.diff(np.append(first, len(symbols)))
            rank = self.ranks[pair]
            best = np.minimum.reduceat(rank, first)
            if (ended := best == _NEVER).any():
                out = np.repeat(ended, size)
                done.append((owner[out], symbols[out]))
                symbols, owner, pair, rank = (x[~out] for x in (symbols, owner, pair, rank))
                if not len(symbols):
                    break
                best, size = best[~ended], size[~ended]
            symbols, owner, pair = self._merge(symbols, owner, pair, rank, np.repeat(best, size))
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(segments), np.int64)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return self._to_ids(symbols[order], owner[order], len(segments))

    def _merge(self, symbols, owner, pair, rank, best):
        """One round: in each segment merge its best pair wherever it stands, from the left.

        If a merge makes a neighbouring pair that is as good or better, the
        merges to its right wait for the next round, as that pair goes first.
        """
        n, none = len(symbols), len(self.keys)
        hits = np.flatnonzero(rank == best)
        new_run = np.concatenate(([True], np.diff(hits) != 1))
        run_start = np.maximum.accumulate(np.where(new_run, hits, 0))
        at = hits[(hits - run_start) % 2 == 0]
        made = self.merged[pair[at]]
        before = np.maximum(at - 1, 0)
        left = symbols[before]
        joined = np.concatenate(([False], np.diff(at) == 2)) & (owner[before] == owner[at])
        left[joined] = made[np.flatnonzero(joined) - 1]
        after = np.minimum(at + 2, n - 1)
        left_rank = np.where((at > 0) & (owner[before] == owner[at]), self.ranks[self._pairs(left, made)], _NEVER)
        right_rank = np.where((at + 2 < n) & (owner[after] == owner[at]), self.ranks[self._pairs(made, symbols[after])], _NEVER)
        stop = np.minimum(left_rank, right_rank) <= best[at]
        if stop.any():
            earlier = np.cumsum(stop) - stop
            first = np.concatenate(([True], owner[at][1:] != owner[at][:-1]))
            keep = earlier == np.maximum.accumulate(np.where(first, earlier, 0))
            at, made = at[keep], made[keep]
        symbols[at] = made
        stay = np.ones(n, bool)
        stay[at + 1] = False
        place = (np.cumsum(stay) - 1)[at]
        symbols, owner, pair = symbols[stay], owner[stay], pair[stay]
        redo = np.concatenate((place, place[place > 0] - 1))
        follows = np.minimum(redo + 1, len(symbols) - 1)
        pair[redo] = np.where((redo + 1 < len(symbols)) & (owner[follows] == owner[redo]),
                              self._pairs(symbols[redo], symbols[follows]), none)
        return symbols, owner, pair

    def _to_ids(self, symbols: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, with the UTF-8 bytes of characters that are no piece."""
        strange = symbols >= self.n_pieces
        if not strange.any():
            return symbols, np.bincount(owner, minlength=n)
        kinds, kind = np.unique(symbols[strange], return_inverse=True)
        coded = [list(self.byte_ids[list(chr(int(k) - self.n_pieces).encode("utf-8", "replace"))]) if self.has_bytes
                 else [self.unknown] for k in kinds]
        width = np.ones(len(symbols), np.int64)
        width[strange] = np.array([len(c) for c in coded])[kind]
        ids = np.repeat(symbols, width)
        ids[np.repeat(strange, width)] = [b for k in kind for b in coded[k]]
        return ids, np.bincount(np.repeat(owner, width), minlength=n)


class PieceCodec:
    """Encodes and decodes texts with one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        rounds = MergeRounds(self.library)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # If no piece goes on behind a word or holds a line end, words (with the space marks before them) merge alone.
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        self._words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n") if apart else None
        self._table = SegmentTable(rounds.encode)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        normal = [self.library.normalize(t) for t in texts]
        return self._table.assemble([self._words.findall(t) if self._words else [t] * bool(t) for t in normal])

    def forget_words(self) -> None:
        """Free the memory of the words met so far."""
        self._table.clear()

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        ends = np.cumsum(counts)
        return [self.library.decode(ids[e - c:e].tolist()) for e, c in zip(ends, counts)]


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def piece_ids(text: Column, model_path: str | None = None) -> Column:
    """Struct of ``token_ids`` and ``decoded`` for a text column.

    The ids are those of the model's own library, without begin or end ids.
    A missing text counts as empty and has no ids.  ``model_path`` defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; the file is
    read once and travels with the job.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()

    def encode_column(codec: PieceCodec, column: pa.Array) -> pa.Array:
        ids, counts, decoded = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []
        for texts in column_chunks(column):
            found, sizes = codec.encode(texts)
            ids.append(found)
            counts.append(sizes)
            decoded += codec.decode(found, sizes)
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["token_ids", "decoded"])

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        try:
            for column in columns:
                yield encode_column(codec, column)
        finally:
            # The worker process lives on, and later stages need the memory.
            codec.forget_words()

    return encode(text)


def encode_pieces(docs: DataFrame, text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """One row per input row: ``row`` (all input columns), ``token_ids`` and ``decoded``."""
    coded = docs.select(F.struct("*").alias("row"), piece_ids(F.col(text_col), model_path).alias("coded"))
    return coded.select("row", "coded.token_ids", "coded.decoded")


def piece_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return encode_pieces(docs).select(
        F.col("row.doc_id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
