"""Word hashes of whole Arrow text columns, computed in numpy.

A word is a maximal run of bytes other than space and tab to carriage return.
Every word, and every run of consecutive words, gets a 64-bit hash from one
running polynomial sum, so the cost per byte is a few vector operations
whatever the window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, which bounds the working memory of a task.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i in 0..n."""
    if len(_powers[0]) <= n:
        size = 1 << max(12, int(n).bit_length())
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[s:e]`` for every pair of bounds."""
    power, inverse = _power_tables(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes each, one row at least."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends


@dataclass
class Words:
    """Word hashes of a column: row ``r`` holds ``hashes[rows[r]:rows[r + 1]]``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one row."""
        last = np.repeat(self.rows[1:], np.diff(self.rows))
        first = np.flatnonzero(np.arange(len(self.hashes)) + size <= last)
        return first, range_hashes(self.hashes, first, first + size)


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a text column, with A-Z lower-cased on request."""
    data, bounds = text_bytes(column)
    hashes, starts, ends = [], [], []
    fold = _LOWER if lower else _SAME
    for first, last in row_slices(bounds):
        low = bounds[first]
        part = data[low:bounds[last]]
        s, e = word_bounds(part, bounds[first:last + 1] - low)
        hashes.append(range_hashes(fold[part], s, e))
        starts.append(s + low)
        ends.append(e + low)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(starts, bounds), starts,
                 join(ends, np.int64), data)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, one space between them."""
    size = np.where(keep, words.ends - words.starts + 1, 0)
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(words.starts - ends + size, size) + np.arange(total)
    out = np.full(total, 0x20, np.uint8)
    letters = np.ones(total, bool)
    letters[ends[keep] - 1] = False
    out[letters] = words.data[source[letters]]
    bounds = np.concatenate([[0], ends])[words.rows]
    # The space after a row's last word goes.
    closing = bounds[1:][np.diff(bounds) > 0] - 1
    bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
    data = np.delete(out, closing)
    text = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return text.cast(pa.large_string()).cast(pa.string())
