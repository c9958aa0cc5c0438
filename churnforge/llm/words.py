"""Words and word windows of Arrow text columns, as numpy arrays.

Texts stay in the column's UTF-8 buffer: words are found by a table over byte
values, and any run of bytes or words gets a 64-bit hash from one running sum,
so a window of any width costs the same.  Every byte of a non-ASCII character
is 128 or more, so a byte table can state a class of characters exactly as
long as it holds all of them or none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once (a longer text is taken alone).
SLICE_BYTES = 1 << 20


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words of letters and digits: ASCII digits and letters, and everything beyond ASCII.
LETTERS = _bytes_in((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
VISIBLE = ~_bytes_in((0x09, 0x0D), (0x20, 0x20))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# Odd multiplier of the running sums and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) <= 4 * SLICE_BYTES:  # a very long text doesn't leave its tables behind
            _POWERS[base] = known
    return known[:n]


class RunHashes:
    """Hashes of runs ``values[start:end]`` that depend on nothing outside the run."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._back = _powers(_INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts, in order.

    ``start`` and ``end`` are byte offsets into ``data``; the words of text i
    are ``first[i]`` to ``first[i + 1]`` and its bytes start at ``origin[i]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    origin: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return RunHashes(_BYTE_CODES[self.data]).of(self.start, self.end)

    @cached_property
    def runs(self) -> RunHashes:
        """Hashes of runs of words."""
        return RunHashes(self.hashes)

    def windows(self, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, word after the last) of all windows of ``width`` words.

        With ``short``, a text of fewer words, but not none, is one window.
        """
        n = self.counts
        count = np.where(n >= width, n - width + 1, (n > 0) & short)
        text = np.repeat(np.arange(len(n)), count)
        start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + self.first[:-1][text]
        return text, start, np.minimum(start + width, self.first[1:][text])


def find_words(texts: pa.Array, member: np.ndarray, lower: bool = False) -> Words:
    """Words (longest runs of ``member`` bytes) of a string column; null has none."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        nothing = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), nothing, nothing, np.zeros(1, np.int64), nothing)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets -= offsets[0]
    if lower:
        data = _LOWER[data]
    # edge[i]: whether bytes i - 1 and i are on two sides of a word's edge
    inside = member[data]
    opens, closes = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    opens[1:-1] = inside[1:] & ~inside[:-1]
    closes[1:-1] = inside[:-1] & ~inside[1:]
    borders = np.unique(offsets)
    before, after = borders[borders > 0], borders[borders < len(data)]
    closes[before] = inside[before - 1]
    opens[after] = inside[after]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes), np.searchsorted(start, offsets), offsets[:-1])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    row = 0
    while row < len(lengths):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def signed(hashes: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's signed long."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
