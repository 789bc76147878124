"""Words of many texts at once, as numpy arrays over Arrow's own text buffer.

The operators of this package read whole documents inside ``mapInArrow``.  A
batch is cut into slices of about a megabyte, so memory does not depend on how
long the texts of a batch are together, and every slice is split and hashed
with a few array operations instead of a loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length-1) modulo 2**64, kept between slices."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        steps = np.full(max(length, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, row = np.cumsum(sizes, dtype=np.int64), 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield row, stop
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a slice: byte ranges, the first word of each text, and 64-bit hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, fold_case: bool = False, letters: bool = False) -> Words:
    """Split and hash the words of a slice; ``fold_case`` hashes A-Z as a-z.

    With ``letters``, ASCII digits and punctuation separate words as well.
    """
    data, bounds = text_bytes(texts)
    word = ~(_NOT_LETTER if letters else _SPACE)[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    opens[heads] = word[heads]
    closes[tails] = word[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = _BYTE_CODES[_FOLD] if fold_case else _BYTE_CODES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])
    return Words(data, starts, ends, np.searchsorted(starts, bounds), hashes)


def word_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the index of its first word."""
    total = len(words.hashes)
    if total < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = np.zeros(total - size + 1, np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k:k + len(grams)]
    left = np.repeat(words.first[1:], words.counts) - np.arange(total)
    at = np.flatnonzero(left[:len(grams)] >= size)
    return mix(grams[at]), at


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds, zero where they are equal."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def byte_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` bytes (8 at most) in words, packed into integers, and each word's bounds.

    A word is padded with zero bytes, so that a run ends at each of its bytes and
    one after its end.
    """
    counts = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first, last = np.repeat(starts, counts), np.repeat(ends, counts)
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts) + first
    codes = np.zeros(len(at), np.int64)
    for back in range(size - 1, -1, -1):
        inside = (at - back >= first) & (at - back < last)
        codes = codes * 256 + np.where(inside, data[np.clip(at - back, 0, len(data) - 1)], 0)
    return codes, bounds


class WordTable:
    """Values of words, worked out once per worker while a word stays in a table of fixed size.

    ``measure(data, starts, ends)`` gives a row of ``width`` numbers for each
    word.  Texts repeat their words, so most lookups are answered by the table.
    """

    def __init__(self, measure, width: int, slots: int = 1 << 18):
        self.measure = measure
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.zeros((slots, width), np.float32)

    def __call__(self, words: Words) -> np.ndarray:
        slot = (words.hashes % np.uint64(len(self.keys))).astype(np.int64)
        found = self.values[slot]
        missing = np.flatnonzero(self.keys[slot] != words.hashes)
        if len(missing):
            new, first, where = np.unique(words.hashes[missing], return_index=True,
                                          return_inverse=True)
            at = missing[first]
            values = self.measure(words.data, words.starts[at], words.ends[at])
            found[missing] = values[where]
            self.keys[slot[at]] = new
            self.values[slot[at]] = values
        return found
