"""Elias-Fano codes for sorted integers: near-minimal space with direct access."""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BYTES = 64
_HEAD = "<QqBQQ"


class EliasFano:
    """Non-decreasing integers, split into packed low bits and unary-coded high bits.

    The i-th high part is found by selecting the i-th set bit: a count before
    every 64-byte block leads to the block, and only the blocks asked for are searched.
    """

    def __init__(self, count: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.least, self.low_bits, self.low, self.high = count, least, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(
            ones, np.arange(0, len(ones), BLOCK_BYTES)))]) if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, 0, np.empty(0, np.uint8), np.empty(0, np.uint8))
        least = int(values[0])
        above = (values - least).astype(np.uint64)
        low_bits = max(0, (int(above[-1]) // len(values)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((above[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel())
        places = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(len(values), least, low_bits, low, np.packbits(high))

    def __len__(self) -> int:
        return self.count

    def select(self, first: int, last: int) -> np.ndarray:
        """The values from one position up to another, read without unpacking the others."""
        if not 0 <= first <= last <= self.count:
            raise IndexError((first, last))
        if first == last:
            return np.empty(0, np.int64)
        blocks = np.searchsorted(self.before, [first, last - 1], "right") - 1
        bits = np.unpackbits(self.high[blocks[0] * BLOCK_BYTES:(blocks[1] + 1) * BLOCK_BYTES])
        ones = np.flatnonzero(bits)[first - self.before[blocks[0]]:][:last - first]
        high = ones + blocks[0] * BLOCK_BYTES * 8 - np.arange(first, last)
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(end + 7) // 8])[start % 8:][:end - start]
        low = bits.reshape(last - first, -1).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return self.least + (high << self.low_bits) + low

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def to_bytes(self) -> bytes:
        return (struct.pack(_HEAD, self.count, self.least, self.low_bits, len(self.low), len(self.high))
                + self.low.tobytes() + self.high.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, least, low_bits, low, high = struct.unpack_from(_HEAD, data)
        body = np.frombuffer(data, np.uint8, low + high, struct.calcsize(_HEAD))
        return cls(count, least, low_bits, body[:low], body[low:])
