"""Hashes of fixed-length windows over token sequences, in numpy.

Tasks hold texts as one UTF-8 byte array with row offsets, straight from the
Arrow column, and treat slices of whole rows at once, so memory follows the
longest single text and not the size of a partition.

``runs`` is what both repeated-span operators start from.  Each window is
represented by the smallest of the k-token hashes inside it, its anchor.
Neighbouring windows mostly share their anchor, so a sequence falls into few
runs of windows.  An anchor depends on nothing but the window's own tokens:
equal windows, wherever they stand, have equal anchors at equal distances.  A
window can therefore only have a copy under the same anchor, and runs whose
anchor occurs once need no further look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are treated at once, unless one text is longer.
SLICE = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64((1 << 21) - 1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def is_space() -> np.ndarray:
    """Lookup by byte: blank, tab, line feed, vertical tab, form feed, return."""
    table = np.zeros(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the row offsets into them; null reads as empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) \
        else column
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else \
        np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes, so that any bits of them can be used."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _table(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, int(size).bit_length())
    if size not in _powers:
        up = np.full(size, _BASE)
        down = np.full(size, np.uint64(pow(int(_BASE), -1, 1 << 64)))
        up[0] = down[0] = 1
        _powers.clear()
        _powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[size]


class Rolling:
    """Hash of any stretch of a token array (64-bit values) in constant time."""

    def __init__(self, tokens: np.ndarray):
        self.up, self.down = _table(len(tokens) + 1)
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * self.up[:len(tokens)], out=self.sums[1:])

    def fixed(self, size: int) -> np.ndarray:
        """Hash of every stretch of ``size`` tokens."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n]) if n > 0 else \
            np.zeros(0, np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch ``start[i]:end[i]``, its length included."""
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(h + (end - start).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))


def byte_codes() -> np.ndarray:
    """A random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each row's offsets into the words."""
    solid = ~is_space()[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = solid.copy(), solid.copy()
    before[1:] &= ~solid[:-1] | edge[1:-1]
    after[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(before), np.flatnonzero(after) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each word."""
    return Rolling(byte_codes()[data]).of(start, end)


def _sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    n = len(a)
    full = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[:n] = a
    rows = full.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


def runs(tokens: np.ndarray, offsets: np.ndarray, size: int, k: int):
    """Runs of windows of ``size`` tokens that share their anchor of ``k`` tokens.

    ``offsets`` parts the tokens into rows; no window crosses a row.  Returns
    ``(row, start, count, anchor, rolling)``: the row, the first window's start
    in the token array, the number of windows, and the anchor's hash.
    """
    rolling = Rolling(tokens)
    n = max(0, len(tokens) - size + 1)
    h = rolling.fixed(k)
    at = np.zeros(n, np.int64)
    for first in range(0, n, 1 << 20):
        part = h[first:first + (1 << 20) + size - k]
        ranked = (part & ~_LOW) | np.arange(len(part), dtype=np.uint64)
        lowest = (_sliding_min(ranked, size - k + 1) & _LOW).astype(np.int64)
        at[first:first + len(lowest)] = lowest + first
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    new &= np.arange(n) + size <= offsets[row + 1]
    start = np.flatnonzero(new)
    stop = np.minimum(np.append(start, n)[1:], offsets[row[start] + 1] - size + 1)
    return row[start], start, stop - start, h[at[start]], rolling
