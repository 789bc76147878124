"""Compressed full-text index of a sequence of symbols: backward search over a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A bitmap that counts the set bits before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.blocks), np.int32)
        np.cumsum(np.bitwise_count(self.blocks[:-1]), out=self.before[1:])

    def __call__(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class FmIndex:
    """Finds runs of up to ``depth`` symbols in ``symbols`` (integers from 0).

    Suffixes are sorted by their first ``depth`` symbols, which is all that
    patterns of that length can tell apart.  ``order`` holds their positions.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size, ranks, known = len(symbols), symbols.astype(np.int64), 1
        while known < depth:
            ahead = np.zeros(size, np.int64)
            ahead[:-known] = ranks[known:] + 1
            _, ranks = np.unique(ranks * (size + int(symbols.max()) + 2) + ahead, return_inverse=True)
            known *= 2
        self.order = np.argsort(ranks, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        rest = symbols[self.order - 1]
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), int(size - ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        every = np.arange(len(self.first) - 1)
        self.starts = self._sink(every, np.zeros(len(every), np.int64))

    def _sink(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions down the levels along each symbol's bits."""
        for bit, ranks, zeros in self.levels:
            ones = ranks(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``order`` whose suffixes start with each row of ``patterns``."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for symbols in patterns.T[-2::-1]:
            base = self.first[symbols] - self.starts[symbols]
            low, high = base + self._sink(symbols, low), base + self._sink(symbols, high)
        return low, high
