"""Similarity join of documents on their shingle sets, by size-banded tiles and bitmaps.

Two documents are linked if the Jaccard similarity of their sets reaches a
threshold.  The join finds every link; nothing is estimated.

* Linked sets are of similar size.  Sizes are cut into bands, and a tile holds the
  sets of a band with those smaller sets that one of the band may be linked with.
* In a tile, linked sets differ in at most d elements.  Its sets are cut by hash into
  more than d segments, so two linked sets agree on a whole segment.  Segments are the
  join's keys: a common phrase alone makes no candidates.
* A set's bitmap holds, for each of its bits, whether an odd number of elements falls
  on it.  Two bitmaps can't differ in more bits than the sets do in elements, so
  counting the differing bits bounds the overlap from above.
* Pairs that are left are decided by intersecting the sorted sets.

Segments that are empty in both sets prove nothing.  A tile therefore has some spare
segments more, and a set with more empty segments than that, which chance hardly
makes, also gets a key for them.  :mod:`carepath.llm.set_links` joins the candidates
without forming all pairs of a group, and says how odd rows are treated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from carepath.llm.scratch import read_table
from carepath.llm.set_links import bitmaps_may_link, linked_groups, parity_bitmap
from carepath.llm.words import mix


@dataclass(frozen=True)
class Settings:
    """``threshold_percent`` is the least similarity of a link, in hundredths.

    ``band_growth`` is the ratio of a size band's bounds.  ``block`` bounds how many
    documents of one bucket are compared with each other in one place.
    """

    shingle_words: int = 3
    threshold_percent: int = 90
    band_growth: float = 1.4
    block: int = 2000

    def band(self, size: int) -> int:
        """The size band of a set; band b holds the sizes from ``first_size(b)`` on."""
        band = int(math.log(size, self.band_growth))
        while self.first_size(band + 1) <= size:
            band += 1
        while self.first_size(band) > size:
            band -= 1
        return band

    def first_size(self, band: int) -> int:
        return math.ceil(self.band_growth ** band)

    def most_differing(self, sizes: int) -> int:
        """Most elements that only one of two linked sets has, by the sum of their sizes."""
        return sizes * (100 - self.threshold_percent) // (100 + self.threshold_percent)

    def tiles(self, size: int) -> list[tuple[int, int, int]]:
        """Tiles that a set belongs to, each with its number of segments and the spare ones among them.

        None if only an equal set can be linked.
        """
        largest = size * 100 // self.threshold_percent
        found = []
        for band in range(self.band(size), self.band(largest) + 1):
            differing = self.most_differing(2 * (self.first_size(band + 1) - 1))
            if differing:
                spare = 3 + differing // 50
                found.append((band, differing + 1 + spare, spare))
        return found

    def may_link(self) -> Column:
        return bitmaps_may_link(self.threshold_percent)

    def signer(self):
        def sign(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys = []
            for band, segments, spare in self.tiles(len(shingles)):
                own = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                sums = np.add.reduceat(mix(shingles), first)
                codes = own[first].astype(np.uint64) + np.uint64(band << 32)
                keys.append(mix(sums + mix(codes)))
                if segments - len(first) > spare:
                    keys.append(mix(np.array([band], np.uint64)))
            return (np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)), parity_bitmap(shingles)

        return sign


def similar_document_groups(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Join documents (doc_id, text) with similar ones: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that links lead to, itself included.
    """
    return linked_groups(documents, settings)


def shingle_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of linked documents over the whole ``documents`` table."""
    return similar_document_groups(read_table(spark, folder, "documents"))
