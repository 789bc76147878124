"""Language identification with a bit-sliced Bloom filter of byte n-grams.

One table serves all languages: bit l of a slot belongs to language l's Bloom
filter, and a slot has a 64-bit word for each 64 languages.  Combining an n-gram's slots with AND gives the set of all languages that
contain it.  For each text the n-grams of every language are counted, the count
that false positives alone would give is taken off, and the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.learning import fold, labelled_sample
from carepath.llm.scratch import read_table
from carepath.llm.words import WordTable, byte_grams, mix, split_words, sums_by_row, text_slices

SIZE = 4
UNDETERMINED = "und"
SLOTS = 1 << 20
PROBES = 3


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    grams = grams.astype(np.uint64)
    return [(mix(grams + np.uint64(k << 56)) % np.uint64(SLOTS)).astype(np.int64)
            for k in range(PROBES)]


@dataclass
class LanguageModel:
    """``filters`` holds a bit for each of ``languages`` in every slot, 64 to a row."""

    languages: list[str]
    filters: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageModel:
        """Put each gram into the filter of the language at position ``owners``."""
        filters = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
        for slots in _slots(grams):
            np.bitwise_or.at(filters, (owners >> 6, slots), np.uint64(1) << (owners & 63).astype(np.uint64))
        return cls(languages, filters)

    def _bits(self, rows: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """For each language its bit in every column of ``rows``."""
        return (rows[k >> 6] >> np.uint64(k & 63) & np.uint64(1) for k in range(len(self.languages)))

    @property
    def false_positives(self) -> np.ndarray:
        """How often a foreign n-gram passes each language's filter."""
        return np.array([np.mean(bits) ** PROBES for bits in self._bits(self.filters)])

    def word_counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per word: n-grams that each language contains, and n-grams in all."""
        codes, bounds = byte_grams(data, starts, ends, SIZE)
        slots = _slots(codes)
        found = [np.bitwise_and.reduce([row[at] for at in slots]) for row in self.filters]
        each = [np.add.reduceat(bits.astype(np.int64), bounds[:-1]) for bits in self._bits(found)]
        return np.column_stack([*each, np.diff(bounds)])


def _gram_counts(batches):
    """(gram, label, n): byte runs of labelled texts, summed within each batch."""
    for batch in batches:
        for label in pc.unique(batch.column(1)).to_pylist():
            texts = batch.filter(pc.equal(batch.column(1), label)).column(0)
            for start, stop in text_slices(texts):
                words = split_words(pc.utf8_lower(texts.slice(start, stop - start)), letters=True)
                codes, _ = byte_grams(words.data, words.starts, words.ends, SIZE)
                grams, counts = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams), pa.array([label] * len(grams), pa.string()),
                     pa.array(counts)], names=["gram", "label", "n"])


def fit_languages(documents: DataFrame, labels: DataFrame, rows_per_language: int = 2000,
                  grams_per_language: int = 20000, share: float = 0.25) -> LanguageModel:
    """Learn from ``labels`` (doc_id, lang) and the texts of ``documents``.

    At most ``rows_per_language`` texts of each language are read.  A language's
    filter holds its ``grams_per_language`` most frequent n-grams, without those
    whose frequency is under ``share`` of that in another language: stray foreign
    words are in every sample.
    """
    labels = labels.where("lang is not null")
    languages = [r[0] for r in labels.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    if not languages:
        return LanguageModel([], np.zeros((0, SLOTS), np.uint64))
    sample = labelled_sample(documents, labels, "lang", languages, rows_per_language)
    counts = (sample.select("text", "label").mapInArrow(_gram_counts, "gram long, label string, n long")
              .groupBy("gram", "label").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    most = F.max("rate").over(Window.partitionBy("gram"))
    order = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    table = (counts.join(F.broadcast(totals), "label").withColumn("rate", rate)
             .withColumn("most", most).where(F.col("rate") >= share * F.col("most"))
             .withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= grams_per_language).select("gram", "label").toArrow())
    owners = pc.index_in(table["label"], pa.array(languages)).to_numpy()
    return LanguageModel.of(languages, table["gram"].to_numpy(), owners)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score).

    ``score`` is the chosen language's part of all corrected counts.  A text
    without any letter, or null, is undetermined with score 0; so is every text
    if the model knows no language.  Ties go to the language with more examples.
    """

    def identify(batches):
        table = WordTable(model.word_counts, len(model.languages) + 1)
        chance = model.false_positives
        for batch in batches:
            texts, names, scores = batch.column(1), [], []
            for start, stop in text_slices(texts):
                part = texts.slice(start, stop - start)
                words = split_words(pc.utf8_lower(part), letters=True)
                counts = table(words)
                sums = np.column_stack([sums_by_row(counts[:, k], words.first)
                                        for k in range(counts.shape[1])])
                own = np.maximum(sums[:, :-1] - chance * sums[:, -1:], 0) / (1 - chance)
                best = own.argmax(axis=1) if len(model.languages) else np.zeros(len(part), int)
                for row, k in enumerate(best):
                    if not model.languages or not _has_letter(words, part, row):
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                    else:
                        names.append(model.languages[k])
                        scores.append(float(own[row, k] / max(own[row].sum(), 1e-9)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(identify, "doc_id long, lang_pred string, score double"))


def _has_letter(words, texts: pa.Array, row: int) -> bool:
    """Words may be made of non-ASCII signs; then the text itself is looked at."""
    first, last = words.first[row], words.first[row + 1]
    if first == last:
        return False
    return bool(words.data[words.starts[first]] < 128) or any(map(str.isalpha, texts[row].as_py()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of all ``documents``; a fifth is held out from learning."""
    documents = read_table(spark, folder, "documents")
    model = fit_languages(documents, documents.select("doc_id", "lang").where(fold(5) != 0))
    return (identify_languages(documents, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score"))
