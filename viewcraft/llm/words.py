"""Words, lines and their hashes for a batch of texts, as numpy arrays.

Operators that look at every word of every document call these helpers inside
``mapInArrow`` tasks.  Words are runs of characters other than the six ASCII
white-space characters.  Two equal words always have equal 64-bit hashes;
different words have different hashes but for a chance of about 2**-50.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, so that the arrays of
#: one piece stay small; a longer text is a piece of its own.
PIECE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def text_pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column of texts into (first row, end row, bytes, row offsets).

    Null texts count as empty.  Each piece holds at most ``limit`` bytes, or
    one longer text.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class Words:
    """Word positions and hashes of one piece of texts.

    ``start`` and ``end`` are byte positions in the piece, ``row`` the text a
    word belongs to, and ``first[r]:first[r + 1]`` the words of text ``r``.
    ``fold`` hashes the letters A-Z as a-z.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold: bool = False):
        self.data, self.offsets, self.rows = data, offsets, len(offsets) - 1
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before = np.empty(len(data), dtype=bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.empty(len(data), dtype=bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(self.rows), np.diff(self.first))
        table = max(PIECE_BYTES, 1 << int(len(data)).bit_length()) + 1
        self._up, self._down = _powers(table)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_BYTE_FOLDED if fold else _BYTE)[data] * self._up[: len(data)], out=self._sums[1:])
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within a text."""
        if len(self.hash) < size:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        total = np.full(len(self.hash) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            total = total * _BASE + self.hash[k : k + len(total)]
        at = np.flatnonzero(self.row[: len(total)] == self.row[size - 1 :])
        return at, mix(total[at])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and hashes of each text's runs of ``size`` words.

        A text with fewer words gives its whole word sequence as one run; a
        text without words gives none.  Repeated runs are repeated here.
        """
        at, hashes = self.windows(size)
        rows = self.row[at]
        count = np.diff(self.first)
        for short in range(1, size):
            which = np.flatnonzero(count == short)
            if len(which):
                total = np.full(len(which), short, dtype=np.uint64)
                for k in range(short):
                    total = total * _BASE + self.hash[self.first[which] + k]
                rows, hashes = np.concatenate([rows, which]), np.concatenate([hashes, mix(total)])
        return rows, hashes


def repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark entries whose hash occurs twice or more in their row, and those
    that have an equal earlier entry in the row."""
    key = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, dtype=bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    again, twice = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    again[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return twice, again
