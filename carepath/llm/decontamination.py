"""Find passages of test items in documents, also edited ones.

Runs of three words that are unlikely to occur by chance are an item's seeds, and
so is the rarest of every few runs, however common: the words of an item that
many documents contain are frequent for that reason.
Documents that contain a seed are aligned with its item around it by the
Smith-Waterman algorithm over words, which rewards matches and forgives
replaced, added and missing words.  The score is the alignment's part of a
perfect one, so a paraphrase that keeps most words still stands out.

Words are lower-case and consist of letters; digits and punctuation separate
them.  Null texts are empty.  An item of fewer than three words has no seeds
and is never found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.scratch import read_table, saved
from carepath.llm.words import Words, split_words, text_slices, word_grams

SEED_WORDS = 3
SEED_SPREAD = 4
FILTER_BITS = 1 << 24
# Cells of the tables in which pairs are aligned together.
ALIGNED_CELLS = 1 << 18


@dataclass(frozen=True)
class Settings:
    """``seed_chance`` bounds the product of a seed's word frequencies: how often it
    occurs by chance at a given place.  The rarest of each SEED_SPREAD runs is a
    seed whatever its chance.  ``least_score`` is the part of a perfect
    alignment from which a document counts as containing the item.
    """

    seed_chance: float = 1e-7
    least_score: float = 0.5


def _split(texts: pa.Array):
    for start, stop in text_slices(texts):
        yield start, split_words(pc.utf8_lower(texts.slice(start, stop - start)), letters=True)


def _item_words(batches):
    """(item_id, words): hashed words of each item."""
    for batch in batches:
        for start, words in _split(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()),
                                             pa.array(words.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(lists)), lists],
                                             names=["item_id", "words"])


class _Filter:
    """A bitmap of fixed size that lets all wanted hashes pass, and few others."""

    def __init__(self, hashes: DataFrame):
        bit = F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS))
        table = (hashes.select(bit.alias("bit"))
                 .selectExpr("shiftright(bit, 3) as at", "shiftleft(1, int(bit & 7)) as bits")
                 .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        self.bits[table["at"].to_numpy()] = table["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _word_rates(documents: DataFrame, wanted: _Filter) -> DataFrame:
    """(word, rate): how frequent the items' words are among all words of the corpus."""

    def count(batches):
        for batch in batches:
            for _, words in _split(batch.column(0)):
                own = words.hashes[wanted.passes(words.hashes)]
                found, counts = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(found.view(np.int64), 0)),
                     pa.array(np.append(counts, 0)),
                     pa.array(np.append(np.zeros(len(found), np.int64), len(words.hashes)))],
                    names=["word", "n", "total"])

    counts = saved(documents.select("text").mapInArrow(count, "word long, n long, total long")
                   .groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")),
                   "word-counts")
    total = counts.agg(F.sum("total")).first()[0] or 1
    return counts.select("word", (F.col("n") / total).alias("rate"))


def _seeds(items: DataFrame, rates: DataFrame, chance: float) -> DataFrame:
    """(gram, item_id) of the items' runs of words that hardly occur by chance, and the rarest others.

    A run with a word that no document has can't be found, so it doesn't count as the rarest.
    """
    places = (items.select("item_id", F.posexplode("words").alias("at", "word"))
              .join(rates, "word", "left").fillna(0.0, ["rate"])
              .groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("at", "word", "rate")))
                                      .alias("words")))

    def pick(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.array([w["word"] for w in row["words"]], np.int64).view(np.uint64)
                rate = np.array([w["rate"] for w in row["words"]])
                grams = seed_hashes(hashes)
                by_chance = np.ones(len(grams))
                for k in range(SEED_WORDS):
                    by_chance *= rate[k:k + len(grams)]
                seeds, present = by_chance <= chance, np.where(by_chance > 0, by_chance, np.inf)
                for k in range(0, len(grams), SEED_SPREAD):
                    seeds[k + present[k:k + SEED_SPREAD].argmin()] = True
                grams = np.unique(grams[seeds]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams), pa.array([row["item_id"]] * len(grams), pa.int64())],
                    names=["gram", "item_id"])

    return places.mapInArrow(pick, "gram long, item_id long")


def seed_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of SEED_WORDS words of one text."""
    none = np.empty(0, np.int64)
    return word_grams(Words(none, none, none, np.array([0, len(hashes)]), hashes), SEED_WORDS)[0]


def _passages(documents: DataFrame, seeds: _Filter, reach: int) -> DataFrame:
    """Stretches of documents around seeds: doc_id, start, grams, words.

    A stretch goes ``reach`` words beyond its first and last seed; seeds further
    apart than that make separate stretches.
    """

    def cut(batches):
        for batch in batches:
            for row, words in _split(batch.column(1)):
                grams, at = word_grams(words, SEED_WORDS)
                hits = np.flatnonzero(seeds.passes(grams))
                if not len(hits):
                    continue
                places, owners = at[hits], words.rows[at[hits]]
                heads = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1])
                                                 | (np.diff(places) > reach)))
                tails = np.append(heads[1:], len(hits)) - 1
                firsts = np.maximum(places[heads] - reach, words.first[owners[heads]])
                lasts = np.minimum(places[tails] + SEED_WORDS + reach, words.first[owners[heads] + 1])
                docs = batch.column(0).take(pa.array(owners[heads] + row))
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(firsts - words.first[owners[heads]]),
                     pa.array([grams[hits[a:b + 1]].view(np.int64) for a, b in zip(heads, tails)],
                              pa.list_(pa.int64())),
                     pa.array([words.hashes[a:b].view(np.int64) for a, b in zip(firsts, lasts)],
                              pa.list_(pa.int64()))],
                    names=["doc_id", "start", "grams", "words"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, start long, grams array<long>, words array<long>"))


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each pair of word lists, as a part of a perfect one.

    A match counts 1; a replaced, added or missing word costs 1/2.  All pairs
    advance together by one item word at a time.
    """
    cost, best = 0.5, np.zeros(len(items))
    if not items:
        return best
    own = _padded(items, 1)
    others = _padded(passages, 2)
    slope = cost * np.arange(others.shape[1] + 1)
    row = np.zeros((len(items), others.shape[1] + 1))
    for k in range(own.shape[1]):
        inside = np.array([k < len(i) for i in items])
        step = np.zeros_like(row)
        step[:, 1:] = np.maximum(row[:, :-1] + np.where(own[:, k:k + 1] == others, 1.0, -cost),
                                 row[:, 1:] - cost)
        step = np.maximum(np.maximum.accumulate(np.maximum(step, 0) + slope, axis=1) - slope, 0)
        best = np.where(inside, np.maximum(best, step.max(axis=1)), best)
        row = step
    return best / np.maximum([len(i) for i in items], 1)


def _padded(lists: list[np.ndarray], filler: int) -> np.ndarray:
    table = np.full((len(lists), max(1, max(map(len, lists)))), filler, np.int64)
    for row, values in zip(table, lists):
        row[:len(values)] = values
    return table


def _align(batches):
    """Align pairs of similar length together, so that none is padded to a much longer one."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("words")).to_numpy()
        order, scores, start = np.argsort(-lengths, kind="stable"), np.zeros(len(batch)), 0
        while start < len(batch):
            rows = order[start:start + max(1, ALIGNED_CELLS // max(1, int(lengths[order[start]])))]
            scores[rows] = alignment_scores(
                *([batch.column(name)[int(k)].values.to_numpy() for k in rows] for name in ("item", "words")))
            start += len(rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)],
                                         names=["doc_id", "item_id", "score"])


def contaminated_documents(documents: DataFrame, items: DataFrame,
                           settings: Settings = Settings()) -> DataFrame:
    """(doc_id, item_id, score) for each document that contains an item (item_id, text)."""
    known = saved(items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
                  .mapInArrow(_item_words, "item_id long, words array<long>")
                  .groupBy("item_id").agg(F.max("words").alias("words")), "items")
    vocabulary = known.select(F.explode("words").alias("word")).distinct()
    rates = _word_rates(documents, _Filter(vocabulary))
    seeds = saved(_seeds(known, rates, settings.seed_chance), "seeds")
    reach = known.agg(F.max(F.size("words"))).first()[0] or 0
    passages = saved(_passages(documents, _Filter(seeds.select("gram").distinct()), reach), "passages")
    pairs = (passages.select("doc_id", "start", F.explode(F.array_distinct("grams")).alias("gram"))
             .join(seeds, "gram").select("doc_id", "start", "item_id").distinct())
    return (pairs.join(passages.select("doc_id", "start", "words"), ["doc_id", "start"])
            .join(known.withColumnRenamed("words", "item"), "item_id")
            .select("doc_id", "item_id", "item", "words")
            .mapInArrow(_align, "doc_id long, item_id long, score double")
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
            .where(F.col("score") >= settings.least_score))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of ``benchmark``."""
    return contaminated_documents(read_table(spark, folder, "documents"),
                                  read_table(spark, folder, "benchmark"))
