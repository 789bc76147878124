"""Groups of documents linked by the similarity of their shingle sets.

Operators sign each document's set in their own way: with keys, of which linked
documents share one, and with a bitmap that rules most other pairs out.  From
these, links and groups are found without comparing all pairs:

1. Documents with equal sets are represented by one of them.
2. Within the bucket of a key every document is first compared with the bucket's
   centre, the member that shares the most buckets with others, so a group of n
   copies needs about n comparisons.
3. Only buckets that still hold several groups are looked at again.  There, the
   members outside the bucket's largest group are compared with the members of
   other groups.  Bitmaps, set sizes and the triangle inequality over the known
   distances to a common centre rule most of those pairs out.  Most buckets have
   few members: their pairs are named first, and bitmaps are looked up once a pair.
4. Pairs that are left are confirmed on their full sets.

Texts are read whole, null texts are empty, and documents without words are
linked with nothing.  Rows with a null id are ignored; rows that repeat an id
count as one document, whose text is the smallest one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.components import connected_components
from carepath.llm.scratch import one_row_per_id, saved
from carepath.llm.words import mix, split_words, text_slices, word_grams

_SIGNED = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("sum", pa.int64()),
           ("mixed", pa.int64()), ("keys", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))]
_SAME = ["n_shingles", "sum", "mixed"]
#: In buckets of so many members, ids are paired before any bitmap is moved.
FEW_MEMBERS = 16
BITMAP_BITS = 2048


class LinkSettings(Protocol):
    """What a set is, when two of them are linked, and how they are signed.

    ``threshold_percent`` is the least similarity of a link, in hundredths.
    ``block`` bounds how many documents of one bucket are compared with each
    other in one place.  ``signer`` returns a function from a set's hashes to its
    keys, in one order for all sets, and its bitmap.  ``may_link`` says whether
    set sizes (size_a, size_b) and bitmaps (sketch_a, sketch_b) leave room for a link.
    """

    shingle_words: int
    threshold_percent: int
    block: int

    def signer(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]: ...

    def may_link(self) -> Column: ...


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a short text is one shingle."""
    for start, stop in text_slices(texts):
        words = split_words(texts.slice(start, stop - start), fold_case=True)
        grams, at = word_grams(words, size)
        cuts = np.searchsorted(at, words.first)
        for row, count in enumerate(words.counts):
            if count >= size:
                yield np.unique(grams[cuts[row]:cuts[row + 1]])
            else:
                own = words.hashes[words.first[row]:words.first[row + 1]]
                powers = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(count)
                yield mix(np.sum(own * powers, dtype=np.uint64, keepdims=True)) if count else own


def differing_bits(words: int, start: int = 0) -> Column:
    """Bits that differ between sketch_a and sketch_b, over so many 64-bit words from ``start`` on."""
    return reduce(lambda a, b: a + b,
                  [F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k]))
                   for k in range(start, start + words)])


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of a set's elements falls on it, as 64-bit words."""
    bits = np.bincount((shingles % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS)
    return np.packbits((bits % 2).astype(np.uint8)).view(np.int64)


def bitmaps_may_link(threshold_percent: int, start: int = 0) -> Column:
    """Whether the parity bitmaps that begin at word ``start`` leave room for a link.

    Two bitmaps can't differ in more bits than their sets do in elements, so no link is lost.
    """
    both = F.col("size_a") + F.col("size_b")
    overlap_twice = both - differing_bits(BITMAP_BITS // 64, start)
    return (100 + threshold_percent) * overlap_twice >= 2 * threshold_percent * both


def _signed(whole: DataFrame, settings: LinkSettings) -> DataFrame:
    sign = settings.signer()

    def run(batches):
        for batch in batches:
            rows = []
            for doc, shingles in zip(batch.column(0).to_pylist(),
                                     shingle_sets(batch.column(1), settings.shingle_words)):
                keys, sketch = sign(shingles) if len(shingles) else ([], [])
                rows.append((doc, len(shingles), int(np.sum(shingles).view(np.int64)),
                             int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)), keys, sketch))
            columns = list(zip(*rows)) or [[]] * len(_SIGNED)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _SIGNED)],
                                             names=[name for name, _ in _SIGNED])

    return saved(whole.mapInArrow(run, "doc_id long, n_shingles long, sum long, mixed long, "
                                       "keys array<long>, sketch array<long>"), "signatures")


def _compared(pairs: DataFrame, texts: DataFrame, settings: LinkSettings) -> DataFrame:
    """Pairs (a, b) with the similarity of their full shingle sets, and whether it links them."""

    def compare(batches):
        last = None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            heads = [k for k, doc in enumerate(a) if not k or doc != a[k - 1]]
            own = shingle_sets(batch.column(2).take(pa.array(heads, pa.int64())),
                               settings.shingle_words)
            alike, linked = [], []
            for k, other in enumerate(shingle_sets(batch.column(3), settings.shingle_words)):
                if not k or a[k] != a[k - 1]:
                    last = next(own)
                shared = len(np.intersect1d(last, other, assume_unique=True))
                union = len(last) + len(other) - shared
                alike.append(shared / union)
                linked.append(100 * shared >= settings.threshold_percent * union)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(alike, pa.float64()),
                 pa.array(linked, pa.bool_())], names=["a", "b", "alike", "linked"])

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long, alike double, linked boolean"))


def linked_groups(documents: DataFrame, settings: LinkSettings) -> DataFrame:
    """Group documents (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that links lead to, itself included.
    """
    whole = one_row_per_id(documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"))
    signed = _signed(whole, settings)
    unique = saved(signed.where("n_shingles > 0").groupBy(*_SAME)
                   .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"),
                        F.first("sketch").alias("sketch")), "distinct-sets")

    members = unique.select(F.explode("keys").alias("key"), "doc_id")
    buckets = saved(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = saved(members.join(buckets, "key"), "members")
    ranks = saved(members.groupBy("doc_id").agg(F.sum("n").alias("rank")), "ranks")
    profiles = saved(unique.select("doc_id", "n_shingles", "sketch").join(ranks, "doc_id", "semi"), "profiles")
    texts = saved(whole.join(ranks, "doc_id", "semi").select("doc_id", "text"), "texts")

    best = F.struct(F.col("rank"), -F.col("doc_id"))
    centres = saved(members.join(ranks, "doc_id").groupBy("key")
                    .agg(F.max(best).alias("best")), "centres")
    stars = (members.join(centres, "key")
             .select(F.col("doc_id").alias("b"), (-F.col("best.col2")).alias("a"),
                     F.col("best.rank").alias("rank")).where("a <> b").distinct())
    stars = (stars.join(_side(profiles, "b"), "b").join(_side(profiles, "a"), "a")
             .where(_may_link(settings))
             .groupBy("b").agg(F.max_by("a", F.struct(F.col("rank"), -F.col("a"))).alias("a")))
    compared = saved(_compared(stars, texts, settings), "compared")
    links = compared.where("linked").select("a", "b")
    rest = saved(_remaining_pairs(members, connected_components(links), compared, profiles,
                                  settings), "pairs")
    links = links.unionByName(_compared(rest, texts, settings).where("linked").select("a", "b"))

    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    empty = F.col("n_shingles") == 0
    firsts = unique.select(*_SAME, F.col("doc_id").alias("first"))
    return (signed.select("doc_id", *_SAME).join(firsts, _SAME, "left").join(groups, "first", "left")
            .select("doc_id", "n_shingles", F.when(empty, F.col("doc_id"))
                    .otherwise(F.coalesce("component", "first")).alias("component_id")))


def _side(profiles: DataFrame, side: str) -> DataFrame:
    return profiles.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"),
                           F.col("n_shingles").alias(f"size_{side}"))


def _may_link(settings: LinkSettings) -> Column:
    """Whether set sizes and bitmaps leave room for a link between sides a and b."""
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return (100 * small >= settings.threshold_percent * large) & settings.may_link()


def _remaining_pairs(members: DataFrame, groups: DataFrame, compared: DataFrame,
                     profiles: DataFrame, settings: LinkSettings) -> DataFrame:
    """Pairs of different groups that share a bucket and may be linked.

    One side of a pair is outside its bucket's largest group, so a bucket of many
    linked documents and a few others costs little.  Large buckets are cut into
    blocks and each pair of blocks is compared in its own place; the join's
    condition decides, so it puts out likely pairs only, each in the first bucket
    that the two share.  Jaccard distance is a metric: documents whose distances
    to one centre differ by more than a link's greatest distance can't be linked.
    """
    named = saved(members.join(groups.select(F.col("node").alias("doc_id"), "component"),
                               "doc_id", "left")
                  .select("key", "n", "doc_id",
                          F.coalesce("component", "doc_id").alias("component")), "named")
    mixed = saved(named.groupBy("key", "component").agg(F.count("*").alias("size"))
                  .groupBy("key").agg(F.count("*").alias("groups"), F.max_by(
                      "component", F.struct("size", "component")).alias("main"))
                  .where("groups > 1").select("key", "main"), "mixed")
    centre = compared.select(F.col("b").alias("doc_id"), F.col("a").alias("centre"), "alike")
    facts = profiles.join(centre, "doc_id", "left")
    members = named.join(mixed, "key")
    pairs = (_pairs_of_few(members.where(F.col("n") <= FEW_MEMBERS), facts, settings)
             .unionByName(_pairs_of_many(members.where(F.col("n") > FEW_MEMBERS), facts, settings)))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _facts_of(facts: DataFrame, side: str) -> DataFrame:
    names = {"doc_id": side, "sketch": f"sketch_{side}", "n_shingles": f"size_{side}",
             "centre": f"centre_{side}", "alike": f"alike_{side}"}
    return facts.select(*(F.col(c).alias(n) for c, n in names.items()))


def _undecided(settings: LinkSettings) -> Column:
    """Whether what is known of sides a and b leaves room for a link that wasn't looked at yet."""
    reach = 1 - settings.threshold_percent / 100 + 1e-9
    apart = F.coalesce((F.col("centre_a") == F.col("centre_b"))
                       & (F.abs(F.col("alike_a") - F.col("alike_b")) > reach), F.lit(False))
    known = F.coalesce((F.col("centre_a") == F.col("b")) | (F.col("centre_b") == F.col("a")),
                       F.lit(False))
    return ~known & ~apart & _may_link(settings)


def _pairs_of_few(members: DataFrame, facts: DataFrame, settings: LinkSettings) -> DataFrame:
    """Likely pairs in small buckets; two documents often share many, and are looked at once."""
    a, b = (members.select("key", F.col("doc_id").alias(side), F.col("component").alias(f"group_{side}"))
            for side in "ab")
    pairs = a.join(b, "key").where("a < b and group_a <> group_b").select("a", "b").distinct()
    return (pairs.join(_facts_of(facts, "b"), "b").join(_facts_of(facts, "a"), "a")
            .where(_undecided(settings)).select("a", "b"))


def _pairs_of_many(members: DataFrame, facts: DataFrame, settings: LinkSettings) -> DataFrame:
    """Likely pairs in large buckets, cut into blocks."""
    blocks = F.ceil(F.col("n") / settings.block).cast("int")
    keys = members.groupBy("doc_id").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    placed = (members.join(keys, "doc_id").join(facts, "doc_id")
              .withColumn("own", F.pmod(F.hash("doc_id"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))

    def side(name: str, i: str, j: str) -> DataFrame:
        columns = {"doc_id": name, "component": f"group_{name}", "sketch": f"sketch_{name}",
                   "n_shingles": f"size_{name}", "keys": f"keys_{name}",
                   "centre": f"centre_{name}", "alike": f"alike_{name}", "main": f"main_{name}"}
        return placed.select("key", F.col(i).alias("i"), F.col(j).alias("j"),
                             *(F.col(c).alias(n) for c, n in columns.items()))

    other_group = (F.col("group_b") == F.col("main_b")) | (F.col("group_a") < F.col("group_b"))
    first_shared = F.array_intersect("keys_a", "keys_b")[0] == F.col("key")
    outside = side("a", "own", "other").where("group_a <> main_a")
    return (outside.join(side("b", "other", "own"), ["key", "i", "j"])
            .where(other_group & (F.col("group_a") != F.col("group_b")) & _undecided(settings) & first_shared)
            .select("a", "b"))
