"""Near-duplicate documents, found with MinHash bands and odd sketches.

A document's set holds its distinct word shingles.  Two documents are linked if
the Jaccard similarity of their sets reaches a threshold; linked documents,
directly or through others, form a group.

Each document gets MinHash samples of its set.  Some samples together make a
band; documents that agree on a band are candidates.  The samples are also
folded into an odd sketch: a small bitmap in which each sample flips one bit.
The population count of two sketches' XOR estimates their similarity, which
spares most candidates the comparison of their full sets.  Beside the sketch stands
a bitmap of the set itself, whose differing bits bound the overlap from above: of many
edited copies of one text, most pairs are just below the threshold, where an estimate
can't tell, but the bound can.
:mod:`carepath.llm.set_links` does the rest, and says how odd rows are treated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.scratch import read_table
from carepath.llm.set_links import bitmaps_may_link, differing_bits, linked_groups, parity_bitmap
from carepath.llm.words import mix

SKETCH_BITS = 4096
DEVIATIONS = 6


@dataclass(frozen=True)
class Settings:
    """``threshold_percent`` is the least similarity of a link, in hundredths.

    Of all ``samples``, which the sketch holds, the first ones make the bands.
    With 32 bands of 4 samples a pair at similarity 0.8 shares no band with a
    probability of 5e-8.  ``block`` bounds how many documents of one bucket are
    compared with each other in one place.
    """

    shingle_words: int = 4
    threshold_percent: int = 80
    bands: int = 32
    samples_per_band: int = 4
    samples: int = 512
    block: int = 2000

    @property
    def sketch_limit(self) -> int:
        """Most differing sketch bits of a pair that is worth confirming.

        The expected count at the threshold, with six standard deviations for the
        sampled similarity and for the places that the samples fall on.
        """
        def expected(alike: float) -> float:
            apart = 4 * self.samples * (1 - alike) / SKETCH_BITS
            return SKETCH_BITS / 2 * (1 - math.exp(-apart))

        least = self.threshold_percent / 100
        unlucky = max(0.0, least - DEVIATIONS * math.sqrt(least * (1 - least) / self.samples))
        sampled = expected(unlucky) - expected(least)
        share = expected(unlucky) / SKETCH_BITS
        placed = DEVIATIONS * math.sqrt(SKETCH_BITS * share * (1 - share))
        return math.ceil(expected(least) + math.hypot(sampled, placed))

    def may_link(self) -> Column:
        return (bitmaps_may_link(self.threshold_percent, start=SKETCH_BITS // 64)
                & (differing_bits(SKETCH_BITS // 64) <= self.sketch_limit))

    def signer(self):
        random = np.random.default_rng(7)
        factors = random.integers(0, 1 << 32, (self.samples, 1), dtype=np.uint32) | np.uint32(1)
        banded = self.bands * self.samples_per_band
        band_codes = np.arange(self.bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        sample_codes = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)

        def sign(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            low = (shingles >> np.uint64(32)).astype(np.uint32)
            least = reduce(np.minimum, ((factors * low[k:k + 1024]).min(axis=1)
                                        for k in range(0, len(low), 1024)))
            least = least.astype(np.uint64)
            groups = least[:banded].reshape(self.bands, -1)
            keys = np.zeros(self.bands, np.uint64)
            for k in range(self.samples_per_band):
                keys = mix(keys + groups[:, k] + band_codes)
            flips = mix(least + sample_codes) % np.uint64(SKETCH_BITS)
            odd = np.bincount(flips.astype(np.int64), minlength=SKETCH_BITS) % 2
            sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
            return keys.view(np.int64), np.concatenate([sketch, parity_bitmap(shingles)])

        return sign


def near_duplicate_groups(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group documents (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id of the group; that document is kept.
    """
    return (linked_groups(documents, settings)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
