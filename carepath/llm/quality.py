"""Text quality scores from a sparse ensemble of rules.

Each text is described by a few statistics.  Small regression trees, each fitted
to what the ones before left over, propose rules: the way from a tree's root to
a node is a conjunction of comparisons.  A logistic regression with a lasso
penalty keeps the rules that matter, and those become one Spark column
expression over the statistics, which a reader can print and check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.learning import fit_logistic, fold, labelled_sample, sigmoid
from carepath.llm.scratch import read_table
from carepath.llm.words import Words, split_words, sums_by_row, text_slices

PREDICTED_FROM = 0.3

STATISTICS = ["words", "word_length", "upper", "digits", "symbols", "stops", "lines",
              "distinct_words", "symbol_words", "upper_words", "top_word"]


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _is("0123456789")
_STOP = _is(".,;:")
_SYMBOL = _is("!\"#$%&()*+/<=>?@[\\]^_`{|}~")
_LINE = _is("\n")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all are zero for an empty or null one.

    Lengths and counts are in bytes.  Shares are of bytes, but of words for the
    distinct ones, those that end with a symbol or two capitals, and copies of
    the most frequent word.
    """
    found = [np.zeros((0, len(STATISTICS)))]
    for start, stop in text_slices(texts):
        words = split_words(texts.slice(start, stop - start), fold_case=True)
        found.append(_measure(words, texts.slice(start, stop - start)))
    return np.concatenate(found)


def _measure(words: Words, texts: pa.Array) -> np.ndarray:
    counts, rows = words.counts, words.rows
    some = np.maximum(counts, 1)
    sizes = sums_by_row(words.ends - words.starts, words.first)

    def share(table: np.ndarray) -> np.ndarray:
        per_word = np.concatenate([[0], np.cumsum(table[words.data])])
        inside = per_word[words.ends] - per_word[words.starts]
        return sums_by_row(inside, words.first) / np.maximum(sizes, 1)

    lines = np.concatenate([[0], np.cumsum(_LINE[words.data])])
    text_ends = np.append(words.starts, len(words.data))[words.first]
    order = np.lexsort((words.hashes, rows))
    hashes, owners = words.hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    firsts = np.flatnonzero(new)
    copies = np.diff(np.append(firsts, len(hashes)))
    top = np.zeros(len(counts))
    np.maximum.at(top, owners[firsts], copies)
    tails = words.data[words.ends - 1]
    before = words.data[np.maximum(words.ends - 2, words.starts)]
    return np.column_stack([
        counts, sizes / some, share(_UPPER), share(_DIGIT), share(_SYMBOL), share(_STOP),
        np.diff(lines[text_ends]) / some,
        np.bincount(owners[firsts], minlength=len(counts)) / some,
        sums_by_row(_SYMBOL[tails], words.first) / some,
        sums_by_row(_UPPER[tails] & _UPPER[before], words.first) / some, top / some])


@dataclass(frozen=True)
class Rule:
    """Comparisons (statistic, is_above, bound) that all have to hold."""

    terms: tuple[tuple[int, bool, float], ...]

    def holds(self, statistics: np.ndarray) -> np.ndarray:
        return reduce(np.logical_and, ((statistics[:, k] > bound) == above
                                       for k, above, bound in self.terms))

    def column(self) -> Column:
        return reduce(Column.__and__, ((F.col(STATISTICS[k]) > bound) if above
                                       else (F.col(STATISTICS[k]) <= bound)
                                       for k, above, bound in self.terms))


@dataclass
class RuleModel:
    rules: list[Rule] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    intercept: float = 0.0

    def column(self) -> Column:
        """The probability of good quality, as an expression over STATISTICS."""
        total = reduce(Column.__add__, (F.when(r.column(), w).otherwise(0.0)
                                        for r, w in zip(self.rules, self.weights)),
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _grow(statistics: np.ndarray, target: np.ndarray, rows: np.ndarray, cuts: list[np.ndarray],
          terms: tuple, depth: int, least: int, rules: set, fitted: np.ndarray) -> None:
    """Split ``rows`` where the squared error falls most; note each node as a rule."""
    if terms:
        rules.add(Rule(terms))
    fitted[rows] = target[rows].mean()
    if depth == 0 or len(rows) < 2 * least:
        return
    values, total, best = target[rows], target[rows].sum(), (1e-9, None, None)
    for k, bounds in enumerate(cuts):
        below = np.searchsorted(bounds, statistics[rows, k])
        n = np.cumsum(np.bincount(below, minlength=len(bounds) + 1))[:-1]
        s = np.cumsum(np.bincount(below, values, len(bounds) + 1))[:-1]
        fits = (n >= least) & (len(rows) - n >= least)
        gain = np.where(fits, s ** 2 / np.maximum(n, 1)
                        + (total - s) ** 2 / np.maximum(len(rows) - n, 1) - total ** 2 / len(rows), 0)
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), k, bounds[gain.argmax()])
    _, k, bound = best
    if k is None:
        return
    above = statistics[rows, k] > bound
    for side in (False, True):
        _grow(statistics, target, rows[above == side], cuts, (*terms, (k, side, float(bound))),
              depth - 1, least, rules, fitted)


def fit_rules(statistics: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3,
              penalty: float = 0.001) -> RuleModel:
    """Fit the ensemble; with one class only, or too few rows to split, the model is one probability."""
    known = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = RuleModel(intercept=float(np.log(known / (1 - known))))
    if len(np.unique(labels)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 65)[1:-1])) for c in statistics.T]
    least = max(3, len(labels) // 500)
    rules: set[Rule] = set()
    scores = np.full(len(labels), model.intercept)
    for _ in range(trees):
        fitted = np.zeros(len(labels))
        _grow(statistics, labels - sigmoid(scores), np.arange(len(labels)), cuts, (), depth,
              least, rules, fitted)
        scores += 2 * fitted
    if not rules:
        return model
    ordered = sorted(rules, key=lambda rule: rule.terms)
    matrix = np.column_stack([rule.holds(statistics) for rule in ordered]).astype(np.float64)
    weights, intercept = fit_logistic(matrix, labels, l1=penalty)
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return RuleModel([ordered[k] for k in kept], [float(weights[k]) for k in kept], intercept)


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, STATISTICS...) of every whole text."""

    def measure(batches):
        for batch in batches:
            table = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in table.astype(np.float64).T)],
                names=["doc_id", *STATISTICS])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(measure, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])))


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = 10000) -> RuleModel:
    """Learn from ``labels`` (doc_id, quality 0/1), at most ``rows_per_class`` texts of each class."""
    sample = labelled_sample(documents, labels, "quality", [0, 1], rows_per_class)
    rates = {r[0]: r[1] for r in labels.groupBy("quality").count().collect() if r[0] in (0, 1)}
    table = (with_statistics(sample).join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
             .orderBy("doc_id").toArrow())
    statistics = np.column_stack([table[s].to_numpy() for s in STATISTICS])
    truth = table["label"].to_numpy().astype(np.float64)
    model = fit_rules(statistics, truth)
    if len(rates) == 2 and 0 < truth.sum() < len(truth):
        model.intercept += float(np.log(rates[1] / rates[0]) - np.log(truth.sum() / (1 - truth).sum()))
    return model


def score_quality(documents: DataFrame, model: RuleModel) -> DataFrame:
    """Return (doc_id, score): the probability that a text is good; null texts are empty."""
    return with_statistics(documents).select("doc_id", model.column().alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a fifth of the labels is held out from learning."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = fit_quality(documents, labels.where(fold(5) != 0))
    return (score_quality(documents, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted")))
