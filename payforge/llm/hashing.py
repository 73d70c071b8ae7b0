"""Vectorized 64-bit hashes of byte ranges, words and numbers, for use inside tasks.

A prefix sum of bytes times powers of an odd number gives the hash of any range
of the bytes from two sums: `(sum[end] - sum[start]) * inverse_power[start]`,
in arithmetic modulo 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: True for the bytes of ASCII white space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one-to-one (the finalizer of the SplitMix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        out = np.full(n + 1, factor, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


class RangeHashes:
    """Hashes of any ranges of a byte array."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(12, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by their start."""
        n = len(self.sums) - length
        return mix64((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.zeros(0, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, without a copy, and where each row begins (with the end as last).

    Null is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, held = column.buffers()
    if bounds is None or not bounds.size:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    starts = np.frombuffer(bounds, dtype=np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    if column.null_count and np.diff(starts)[column.is_null().to_numpy(zero_copy_only=False)].any():
        return text_bytes(pa.concat_arrays([column.fill_null(b"" if "binary" in str(column.type) else "")]))
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, dtype=np.uint8)
    return data[starts[0] : starts[-1]], starts.astype(np.int64) - int(starts[0])


def slices(starts: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of rows that hold at most `most` bytes each, or a single row."""
    out, i, n = [], 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + most, side="right")) - 1)
        out.append((i, min(j, n)))
        i = j
    return out


def word_ranges(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (run of bytes other than ASCII white space), and its row."""
    word = np.concatenate(([False], ~SPACE[data], [False]))
    row_start = np.zeros(len(data) + 1, dtype=bool)
    row_start[starts[:-1]] = True
    first = np.flatnonzero(word[1:] & (~word[:-1] | row_start))
    last = np.flatnonzero(word[:-1] & (~word[1:] | np.append(row_start[:-1], True)))
    last = last[last > 0]
    return first, last, np.searchsorted(starts, first, side="right") - 1
