"""Words of many texts as flat numpy arrays, read straight from an Arrow string column.

A word is a run of characters other than the ASCII white space ``\\x20`` and
``\\x09-\\x0D``.  White space is a single byte in UTF-8, so words are found and
hashed on the bytes of a whole batch at once, without a Python loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text; a longer text comes alone and whole."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
        for b in (base, pow(base, -1, 1 << 64))
    )


def segment_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[first..last]`` for each pair; equal runs have equal hashes wherever they stand."""
    if not len(first):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(base, 1 << max(18, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * inverse[first])


class Words:
    """Every word of a column of texts (null counts as empty).

    ``data`` and ``offsets`` are the texts' bytes; ``start`` and ``end`` place each word in ``data``,
    ``text`` is the index of its text, ``hash`` a 64-bit hash of its bytes, and ``count`` the number
    of words of each text.
    """

    def __init__(self, column: pa.Array):
        column = pc.cast(pc.fill_null(column, ""), pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.offsets = offsets - offsets[0]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~SPACE[self.data]
        cut = np.zeros(len(self.data) + 1, bool)  # before which byte a text begins or ends
        cut[self.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        bounds = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(bounds)
        self.first = bounds[:-1]
        self.text = np.repeat(np.arange(len(self.count)), self.count)

    @cached_property
    def hash(self) -> np.ndarray:
        return segment_hashes(self.data.astype(np.uint64) + np.uint64(1), self.start, self.end - 1, BYTE_BASE)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` consecutive words of one text, and the windows' hashes."""
        first = np.arange(max(0, len(self.text) - size + 1))
        first = first[self.text[first] == self.text[first + size - 1]]
        return first, segment_hashes(self.hash, first, first + size - 1, WORD_BASE)

    def covered(self, first: np.ndarray, size: int) -> np.ndarray:
        """Which words lie in a window of ``size`` words that begins at one of ``first``."""
        edge = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(edge, first, 1)
        np.add.at(edge, first + size, -1)
        return np.cumsum(edge[:-1]) > 0

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.first + self.count] - sums[self.first]

    def kept_text(self, keep: np.ndarray) -> pa.Array:
        """Per text, the kept words joined by one space."""
        word = np.flatnonzero(keep)
        stop = self.end[word] + 1  # with the white space that follows, which stands between two kept words
        last = np.ones(len(word), bool)
        last[:-1] = self.text[word[1:]] != self.text[word[:-1]]
        stop[last] -= 1
        edge = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(edge, self.start[word], 1)
        np.add.at(edge, stop, -1)
        data = np.where(SPACE[self.data], np.uint8(32), self.data)[np.cumsum(edge[:-1], dtype=np.int8) > 0]
        sizes = np.bincount(self.text[word], stop - self.start[word], len(self.count)).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
