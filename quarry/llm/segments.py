"""Token ids of texts put together from the ids of their segments.

Both tokenizers here treat the parts of a text between certain boundaries
independently.  A table keeps the ids of the segments met so far, so that each
distinct segment is encoded once and texts are assembled by array lookups.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np

#: Segments kept; beyond it the table starts anew, which bounds memory and changes no result.
TABLE_LIMIT = 600_000


class _Numbers(dict):
    """Numbers segments in the order in which they are first looked up."""

    def __missing__(self, segment: str) -> int:
        number = self[segment] = len(self)
        return number


class SegmentTable:
    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` turns segments into their ids, one after another, and the number of ids of each."""
        self._encode = encode
        self.clear()

    def clear(self) -> None:
        self._index = _Numbers()
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Encode the segments that were numbered since the last call."""
        new = list(itertools.islice(self._index, len(self._counts), None))
        if not new:
            return
        try:
            ids, counts = self._encode(new)
        except BaseException:
            self.clear()
            raise
        self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(counts) - counts))
        self._counts = np.concatenate((self._counts, counts))
        self._ids = np.concatenate((self._ids, ids.astype(np.int32)))

    def assemble(self, texts: Sequence[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        if len(self._index) > TABLE_LIMIT:
            self.clear()
        at = np.fromiter(map(self._index.__getitem__, itertools.chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        self._learn()
        counts = self._counts[at]
        done = np.concatenate(([0], np.cumsum(counts)))
        place = np.repeat(self._starts[at] - done[:-1], counts)
        place += np.arange(len(place))
        ids = self._ids[place]
        ends = done[np.cumsum([len(t) for t in texts], dtype=np.int64)]
        return ids, np.diff(ends, prepend=0)
