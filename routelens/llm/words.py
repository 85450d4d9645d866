"""Whole-batch text helpers: split documents into words and name them by hash.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. All helpers work
on the buffers of an Arrow column at once, so no Python loop runs per word or
per document. Hashes have 64 bits and depend on the content alone: every task
gives equal words the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; temporary arrays take some 40 times as much.
SLICE_BYTES = 2 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20250801).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offsets in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(column: pa.Array, most: int = SLICE_BYTES, rows: int = 8192) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most `most` text bytes, or of one longer row."""
    _, offsets = as_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, first + rows, len(column))
        yield first, last
        first = last


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges ascend and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + SLICE_BYTES, "right")))
        span = int(ends[last - 1] - origin)
        powers, inverse = _powers(span)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(values[data[origin : origin + span]] * powers[:span], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        first = last
    return out


_cached = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _cached
    if len(_cached[0]) >= n:
        return _cached
    made = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(max(n, SLICE_BYTES), base, np.uint64)
        powers[0] = 1
        made.append(np.cumprod(powers, out=powers))
    if n <= SLICE_BYTES:
        _cached = tuple(made)
    return tuple(made)


@dataclass
class Words:
    """The words of some documents: word i spans data[start[i]:end[i]]; document
    d has the words first[d]:first[d + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(column: pa.Array, lower: bool = False, apart: np.ndarray = WHITE) -> Words:
    """The words of each row, which the bytes of `apart` separate; with `lower`, A-Z hash like a-z."""
    data, offsets = as_bytes(column)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~apart[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | begins[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | begins[1:])) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), segment_hashes(data, start, end, lower))


def runs_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every run of n words within one document, and the runs' hashes."""
    total = len(words.hash) - n + 1
    if total <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(total, np.uint64)
    for i in range(n):
        h = h * _BASE + words.hash[i : total + i]
    document = words.document
    inside = np.flatnonzero(document[:total] == document[n - 1 :])
    return inside, mix(h[inside])
