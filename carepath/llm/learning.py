"""Small models for the scoring operators, and the bounded samples they learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The part of 0..parts-1 that a document falls into by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    values: list, rows_per_value: int) -> DataFrame:
    """Texts with their label, at most ``rows_per_value`` for each of ``values``.

    The rows are those whose hashed ids are smallest, so the choice is the same
    on every run.  Returns (doc_id, text, label).  Ids are few enough to be
    broadcast because of the bound.
    """
    chosen = None
    for value in values:
        rows = (labels.where(F.col(label) == F.lit(value))
                .select("doc_id", F.col(label).alias("label"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_value))
        chosen = rows if chosen is None else chosen.unionByName(rows)
    return (documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
            .select("doc_id", "text", "label"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, l1: float = 0.0, l2: float = 0.0,
                 steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated proximal gradient steps: weights and intercept.

    ``l1`` is the lasso penalty, which sets weights that don't help to zero.
    """
    design = np.column_stack([features, np.ones(len(features))])
    rate = 1 / (np.linalg.eigvalsh(design.T @ design / len(design))[-1] / 4 + l2)
    weights = ahead = np.zeros(design.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = design.T @ (sigmoid(design @ ahead) - labels) / len(design)
        slope[:-1] += l2 * ahead[:-1]
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * l1, 0)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / grown * (new - weights)
        weights, momentum = new, grown
    return weights[:-1], float(weights[-1])
