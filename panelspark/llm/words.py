"""Hashes of words and word runs for whole Arrow columns of text, without a Python object per word.

A word is a run of characters other than space and the controls U+0009 to U+000D. Hashes have 64
bits; they are sums of random values weighted by powers of an odd number, passed through a mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_LOWER = BYTE.copy()
BYTE_LOWER[65:91] = BYTE[97:123]
BLOCK = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 8 * BLOCK:
            _powers[base] = known
    return known[:n]


def ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, which come in order; equal runs hash alike."""
    out, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        low = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = int(ends[upto - 1])
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * powers(BASE, high - low), out=total[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (total[b] - total[a]) * powers(INVERSE, high - low + 1)[a]
        done = upto
    return mix(out)


class Words:
    """The words of some texts. ``first[i]:first[i + 1]`` are the words of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~SPACE[data]
        step = np.diff(inside)
        cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        cut = np.unique(cut)
        cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]  # two texts meet without a space
        self.starts, self.ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        if len(cut):
            self.starts = np.sort(np.concatenate([self.starts, cut]))
            self.ends = np.sort(np.concatenate([self.ends, cut]))
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; with ``lower``, A-Z count as a-z."""
        return ranges_hash((BYTE_LOWER if lower else BYTE)[self.data], self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``size`` words that lies within one text."""
        if len(hashes) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        fits = np.ones(len(hashes), bool)
        for back in range(1, size):
            late = self.first[1:] - back
            fits[late[late >= self.first[:-1]]] = False
        starts = np.flatnonzero(fits)
        return starts, ranges_hash(hashes, starts, starts + size)


def texts(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, Words]]:
    """Words of the column's texts, for about a megabyte of text at a time; NULL counts as empty.

    Yields the first row, the row after the last, and their words. A text is never divided.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1)
        high = min(high, len(column))
        yield low, high, Words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high
