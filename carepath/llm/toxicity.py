"""Toxicity scores from two class-conditional Kneser-Ney language models.

Both models predict the next byte of a word from the seven before it.  Their
counts come from labelled documents, toxic ones for one model and ordinary ones
for the other.  Where a class has seen little, both fall back on the same
continuation counts: in how many different places of the whole corpus a run of
five bytes goes on that way.  So a rare form of an expression is judged by what
it shares with known ones, and text that neither class knows favours neither.

Log-likelihoods are compared per byte over the whole text, and for each word.  A
document's score rests on the text's ratio and on those of its most telling words,
so a long document isn't acquitted by its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.learning import fit_logistic, fold, labelled_sample, sigmoid
from carepath.llm.scratch import read_table, saved
from carepath.llm.words import WordTable, byte_grams, split_words, sums_by_row, text_slices

ORDER = 8
BACKOFF = 6
DISCOUNT = 0.75
PREDICTED_FROM = 0.3


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of byte runs, and how they turn into a probability.

    ``grams`` and ``contexts`` are sorted.  A run that is in neither adds nothing.
    """

    grams: np.ndarray
    gram_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def word_ratios(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How much likelier each word is in toxic text than in ordinary text."""
        codes, bounds = byte_grams(data, starts, ends, ORDER)
        ratios = _lookup(self.contexts, self.context_ratios, codes >> 8, 0.0)
        ratios = _lookup(self.grams, self.gram_ratios, codes, ratios)
        return np.add.reduceat(ratios, bounds[:-1])[:, None]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted)) + default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _words_of(texts: pa.Array):
    """Lower-case words of each slice of a text column."""
    for start, stop in text_slices(texts):
        yield split_words(pc.utf8_lower(texts.slice(start, stop - start)), letters=True)


def _class_counts(batches):
    """(gram, label, n) of labelled texts, summed within each batch."""
    for batch in batches:
        for label in pc.unique(batch.column(1)).to_pylist():
            own = batch.filter(pc.equal(batch.column(1), label))
            for words in _words_of(own.column(0)):
                codes, _ = byte_grams(words.data, words.starts, words.ends, ORDER)
                grams, counts = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams), pa.array(np.full(len(grams), label, np.int32)),
                     pa.array(counts)], names=["gram", "label", "n"])


def _distinct_grams(batches):
    """Runs of bytes that occur in a task's texts; rarely one of them twice."""
    known, seen_words = np.empty(0, np.int64), np.zeros(1 << 20, np.uint64)
    for batch in batches:
        for words in _words_of(batch.column(0)):
            slot = (words.hashes % np.uint64(len(seen_words))).astype(np.int64)
            new = np.flatnonzero(seen_words[slot] != words.hashes)
            seen_words[slot] = words.hashes
            codes, _ = byte_grams(words.data, words.starts[new], words.ends[new], BACKOFF)
            codes = np.setdiff1d(codes, known)
            known = np.union1d(known if len(known) < 1 << 21 else known[:0], codes)
            yield pa.RecordBatch.from_arrays([pa.array(codes)], names=["gram"])


def _continuations(documents: DataFrame) -> DataFrame:
    """How many different bytes precede each shorter run in the corpus: (short, before)."""
    grams = documents.select("text").mapInArrow(_distinct_grams, "gram long").distinct()
    short = F.col("gram").bitwiseAND((1 << 8 * (BACKOFF - 1)) - 1)
    return grams.groupBy(short.alias("short")).agg(F.count("*").alias("before"))


def _ratios(table: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Sorted grams and contexts with the log ratio of their Kneser-Ney estimates."""
    contexts, where = np.unique(table["gram"] >> 8, return_inverse=True)
    shared, logs, spare = table["shared"], [], []
    for counts in (table["toxic"], table["ordinary"]):
        total = np.bincount(where, counts, len(contexts))
        kinds = np.bincount(where, counts > 0, len(contexts))
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        seen = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[where], 1)
        logs.append(np.log(seen + left[where] * shared))
        spare.append(np.log(left))
    return table["gram"], logs[0] - logs[1], contexts, spare[0] - spare[1]


def _evidence(model: ToxicityModel):
    """For each text: its highest word ratio, the mean of its two highest, and its own per byte."""
    table = WordTable(model.word_ratios, 1)

    def measure(texts: pa.Array) -> np.ndarray:
        found = [np.zeros((0, 3))]
        for words in _words_of(texts):
            ratios, rows = table(words)[:, 0].astype(np.float64), words.rows
            best = np.zeros((len(words.counts), 3))
            length = sums_by_row(words.ends - words.starts + 1, words.first)
            whole = sums_by_row(ratios, words.first) / np.maximum(length, 1)
            filled = words.counts > 0
            if filled.any():
                best[filled, 0] = np.maximum.reduceat(ratios, words.first[:-1][filled])
                top = np.flatnonzero(ratios == best[rows, 0])
                ratios[top[np.unique(rows[top], return_index=True)[1]]] = -np.inf
                best[filled, 1] = np.maximum.reduceat(ratios, words.first[:-1][filled])
            best = np.maximum(best, 0)
            best[:, 1] = best[:, :2].mean(axis=1)
            best[:, 2] = whole
            found.append(best)
        return np.concatenate(found)

    return measure


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 rows_per_class: int = 5000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) and the texts of ``documents``.

    At most ``rows_per_class`` labelled documents of each class are read; a
    quarter of them sets how evidence turns into a probability and the rest
    gives the counts.  Continuation counts come from all documents.  Scores
    follow the share of toxic ones among all labels, however many are read.  With
    labels of one class only, every text gets that class's probability.
    """
    sample = labelled_sample(documents, labels, "toxic", [0, 1], rows_per_class)
    held = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(4)) == 0
    counts = (sample.where(~held).select("text", F.col("label").cast("int"))
              .mapInArrow(_class_counts, "gram long, label int, n long").groupBy("gram")
              .agg(F.sum(F.col("n") * F.col("label")).alias("toxic"),
                   F.sum(F.col("n") * (1 - F.col("label"))).alias("ordinary")))
    continuations = saved(_continuations(documents), "continuations")
    context = F.shiftright("short", 8).alias("context")
    totals = continuations.groupBy(context).agg(F.sum("before").alias("all_before"))
    short = F.col("gram").bitwiseAND((1 << 8 * (BACKOFF - 1)) - 1)
    table = (counts.withColumn("short", short).join(continuations, "short")
             .withColumn("context", F.shiftright("short", 8)).join(totals, "context")
             .select("gram", "toxic", "ordinary",
                     (F.col("before") / F.col("all_before")).alias("shared"))
             .orderBy("gram").toArrow())
    columns = {n: table[n].to_numpy() for n in table.column_names}
    model = ToxicityModel(*_ratios(columns), np.zeros(3), 0.0)

    def examples(batches):
        measure = _evidence(model)
        for batch in batches:
            values = measure(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, values.T), batch.column(1)], names=["best", "two", "whole", "label"])

    held_rows = (sample.where(held).select("text", F.col("label").cast("double"))
                 .mapInArrow(examples, "best double, two double, whole double, label double").toArrow())
    truth = held_rows["label"].to_numpy()
    known = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0] or 0.0
    if len(np.unique(truth)) < 2:
        model.intercept = float(np.log((known + 1e-4) / (1 - known + 1e-4)))
        return model
    evidence = np.column_stack([held_rows[name].to_numpy() for name in ("best", "two", "whole")])
    model.weights, model.intercept = fit_logistic(evidence, truth, l2=1e-4, steps=3000)
    model.intercept += float(np.log(known / (1 - known)) - np.log(truth.sum() / (1 - truth).sum()))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score): the probability that a text is toxic; null texts are empty."""

    def score(batches):
        measure = _evidence(model)
        for batch in batches:
            scores = sigmoid(measure(batch.column(1)) @ model.weights + model.intercept)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)],
                                             names=["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double"))


def without_toxic(documents: DataFrame, model: ToxicityModel, rejected_from: float = 0.5) -> DataFrame:
    """Documents, with all their columns, whose score is under ``rejected_from``."""
    place = documents.columns.index("text")

    def keep(batches):
        measure = _evidence(model)
        for batch in batches:
            scores = sigmoid(measure(batch.column(place)) @ model.weights + model.intercept)
            yield batch.filter(pa.array(scores < rejected_from))

    return documents.mapInArrow(keep, documents.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a quarter of the labels is held out from learning."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = fit_toxicity(documents, labels.where(fold(4) != 2))
    return (score_toxicity(documents, model)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                    (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted")))
