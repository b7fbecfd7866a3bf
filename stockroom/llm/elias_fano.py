"""Elias-Fano coding of non-decreasing whole numbers.

n numbers up to u take about n * (2 + log2(u / n)) bits: the lower bits of each are
stored as they are, the upper ones as a bit vector in which the i-th 1 stands at
position (upper part + i). Counts of ones per block of bits find the i-th 1 without
reading the bits before it, so any number can be read alone.
"""

from __future__ import annotations

import struct

import numpy as np

# Bytes of the upper bits per entry of the table that finds the i-th 1.
SELECT_BYTES = 64

_HEAD = struct.Struct("<QqBQ")  # count, first number, lower bits of each, upper bytes


def encode(values: np.ndarray) -> bytes:
    """``values`` (int64, non-decreasing) as bytes."""
    values = np.asarray(values, np.int64)
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0, 0)
    first = int(values[0])
    rest = values.astype(np.uint64) - np.uint64(first % 2**64)  # wraps around for negative numbers
    width = max(0, (int(rest[-1]) // n).bit_length() - 1) if int(rest[-1]) >= n else 0
    low = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    upper = np.packbits(high, bitorder="little").tobytes()
    lower = np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return _HEAD.pack(n, first, width, len(upper)) + upper + lower


class Numbers:
    """The numbers in ``data`` from byte ``at`` on; ``end`` is the byte after them."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        self.count, self.first, self.width, size = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        self.upper = np.frombuffer(data, np.uint8, size, at)
        self.lower = np.frombuffer(data, np.uint8, (self.count * self.width + 7) // 8, at + size)
        self.end = at + size + len(self.lower)
        ones = np.add.reduceat(np.bitwise_count(self.upper), np.arange(0, size, SELECT_BYTES), dtype=np.int64) if size else np.zeros(0, np.int64)
        self.before = np.cumsum(ones) - ones  # ones before each block of the upper bits

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """The i-th number, from one block of the upper bits and its own lower bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.upper[block * SELECT_BYTES : (block + 1) * SELECT_BYTES], bitorder="little")
        one = block * SELECT_BYTES * 8 + int(np.flatnonzero(bits)[i - int(self.before[block])])
        start = i * self.width
        part = int.from_bytes(self.lower[start // 8 : (start + self.width + 7) // 8].tobytes(), "little")
        low = (part >> start % 8) & ((1 << self.width) - 1)
        return self.first + ((one - i) << self.width) + low

    def all(self) -> np.ndarray:
        """All numbers at once."""
        if not self.count:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)
        if self.width:
            bits = np.unpackbits(self.lower, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
            high |= (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high + np.uint64(self.first % 2**64)).astype(np.int64)
