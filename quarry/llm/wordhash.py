"""64-bit hashes of the words of many texts at once, with NumPy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; ``A-Z``
count as ``a-z`` and all other characters stay as they are.  UTF-8 never uses
those bytes inside a longer character, so working on bytes gives the same
words as working on characters.

The hash of a word is a polynomial in random 64-bit values of its bytes,
modulo 2**64, passed through a finishing mix.  It depends on the word alone,
so every task and every run gets the same value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one go; bounds the memory of a task to about fifty times as much.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finishing mix, so that near inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of its words."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    start, end = edge[0::2], edge[1::2]
    values = _BYTE_VALUES[data]
    values *= _powers(_BASE, len(data))
    total = np.cumsum(values, dtype=np.uint64)
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    hashes = mix((total[end - 1] - before) * _powers(_INVERSE, len(data))[start])
    limits = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(start, limits), prepend=0)
    return hashes, counts


def text_chunks(texts: Sequence[str | None], chunk_bytes: int = CHUNK_BYTES,
                most: int = 1 << 20) -> Iterator[slice]:
    """Consecutive slices of at most ``most`` texts and about ``chunk_bytes`` characters; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "") + 1
        if i > first and (size + n > chunk_bytes or i - first == most):
            yield slice(first, i)
            first, size = i, 0
        size += n
    if first < len(texts):
        yield slice(first, len(texts))


def column_chunks(column: pa.Array, chunk_bytes: int | None = None) -> Iterator[list[str]]:
    """The texts of an Arrow column, missing ones as empty, in lists of about ``chunk_bytes`` (``CHUNK_BYTES``) bytes."""
    chunk_bytes = chunk_bytes or CHUNK_BYTES
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + chunk_bytes, "right")))
        yield [t or "" for t in column.slice(first, last - first).to_pylist()]
        first = last


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words inside each text, and the number of runs of each text.

    A text with fewer words, but at least one, gives its whole sequence as one run.
    """
    starts = np.cumsum(counts) - counts
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(starts, runs) + segment_positions(runs)
    owner_end = np.repeat(starts + counts, runs)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        inside = at < owner_end
        word = np.where(inside, words[np.minimum(at, max(len(words) - 1, 0))], np.uint64(k + 1)) if len(words) else out
        out = mix(out * np.uint64(0x2545F4914F6CDD1D) + word)
    return out, runs


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... inside each of the segments of the given lengths."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
