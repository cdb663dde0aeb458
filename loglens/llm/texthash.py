"""64-bit hashes of many substrings of an Arrow text column at once, in numpy.

A running sum of ``value[byte] * base**position`` gives the hash of any
substring from the sums at its two ends, so a whole batch of texts is hashed
without a Python loop.  The hashes depend on the bytes alone, with A to Z
counted as a to z, and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the bounds of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``most`` bytes of text in ``column``, so that numpy arrays over them stay small."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


class SubstringHash:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        letters = np.arange(256, dtype=np.uint64)
        letters[65:91] += np.uint64(32)
        values = mix64(letters + np.uint64(1 + 256 * seed))
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * self._powers(BASE, n), out=self.sums[1:])
        self.back = self._powers(pow(BASE, -1, 1 << 64), n + 1)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(max(n, 1), base, np.uint64)
        out[0] = 1
        return np.cumprod(out, out=out)[:n]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a run of bytes other than ASCII white space inside one row."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACE[data], out=inside[:-1])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    shuts = ~inside
    shuts[edges] = True
    stops = np.flatnonzero(shuts)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1
