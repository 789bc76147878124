"""Approximate nearest neighbours by stable projections and kd-trees.

Vectors are projected onto a few random directions.  The squared projected
distance of two vectors, over their squared true distance, follows a chi-square
distribution.  So neighbours are taken in the order of their projected distance
and verified on the original vectors until a nearer one, were there any, would
almost surely have come up already.

A kd-tree over a sample's projections cuts the table into cells.  A query first
searches its own cell, which bounds the distance of its k-th neighbour; then only
those other cells that the same test can't rule out.  Cells with many vectors,
such as copies of one, are searched in parts, each with a kd-tree of its own.

Vectors that are null, zero, of another length than most, or that hold a null or
a non-finite component take no part.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.scratch import read_table, saved

_FOUND = "query_id long, vec_id long, distance double"


@dataclass(frozen=True)
class Settings:
    """``certainty`` is the chance that a true neighbour comes up before a search stops.

    ``sample_rows`` bounds the sample that places the cells.  ``directions`` has
    to be even.
    """

    neighbours: int = 10
    directions: int = 8
    certainty: float = 0.98
    part_rows: int = 20000
    query_rows: int = 5000
    sample_rows: int = 50000
    leaf_rows: int = 64


def chi_square(values: np.ndarray, freedom: int) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.asarray(values, np.float64) / 2
    terms = sum(half ** k / math.factorial(k) for k in range(freedom // 2))
    return np.where(half > 700, 1.0, 1 - np.exp(-np.minimum(half, 700)) * terms)


class Boxes:
    """Leaves of a kd-tree: bounds of each, and how points fall into them."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.splits: list[tuple[int, float, int, int]] = []  # dimension, value, below, above
        self.members: list[np.ndarray] = []
        self.root = self._split(points, np.arange(len(points)), max(1, leaf_rows))
        self.low = np.array([points[m].min(axis=0) for m in self.members])
        self.high = np.array([points[m].max(axis=0) for m in self.members])

    def _split(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> int:
        """Place of a split, or the leaf's place as a negative number less one."""
        spread = np.ptp(points[rows], axis=0)
        widest = int(spread.argmax())
        middle = float(np.median(points[rows, widest]))
        above = points[rows, widest] > middle
        if len(rows) <= leaf_rows or not above.any():
            self.members.append(rows)
            return -len(self.members)
        place = len(self.splits)
        self.splits.append((widest, middle, 0, 0))
        self.splits[place] = (widest, middle, self._split(points, rows[~above], leaf_rows),
                              self._split(points, rows[above], leaf_rows))
        return place

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        found = np.zeros(len(points), np.int64)
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            place, rows = waiting.pop()
            if place < 0:
                found[rows] = -place - 1
                continue
            dimension, value, below, above = self.splits[place]
            far = points[rows, dimension] > value
            waiting += [(below, rows[~far]), (above, rows[far])]
        return found

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The whole space cut at the splits, so that any point lies in its leaf's bounds."""
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        waiting = [(self.root, low[0].copy(), high[0].copy())]
        while waiting:
            place, a, b = waiting.pop()
            if place < 0:
                low[-place - 1], high[-place - 1] = a, b
                continue
            dimension, value, below, above = self.splits[place]
            cut_b, cut_a = b.copy(), a.copy()
            cut_b[dimension] = cut_a[dimension] = value
            waiting += [(below, a, cut_b), (above, cut_a, b)]
        return low, high


def _squared_gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


def _directions(length: int, count: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((length, count))


def search_part(queries: dict, points: dict, settings: Settings) -> list[tuple[int, int, float]]:
    """Nearest points of one part for each query: (query_id, vec_id, distance).

    Both hold arrays: ids, vectors and their projections; queries also hold the
    distance beyond which a neighbour is of no use.
    """
    boxes, found = Boxes(points["projected"], settings.leaf_rows), []
    for own, vector, projected, reach in zip(queries["id"], queries["vector"],
                                             queries["projected"], queries["reach"]):
        gaps = _squared_gaps(projected, boxes.low, boxes.high)
        order = np.argsort(gaps, kind="stable")
        ids, distances = np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(order), 8):
            kth = min(reach, distances[settings.neighbours - 1]
                      if len(distances) >= settings.neighbours else np.inf)
            if gaps[order[start]] > 0 and np.isfinite(kth) and chi_square(
                    gaps[order[start]] / max(kth ** 2, 1e-300), settings.directions) >= settings.certainty:
                break
            rows = np.concatenate([boxes.members[k] for k in order[start:start + 8]])
            rows = rows[points["id"][rows] != own]
            apart = np.sqrt(((points["vector"][rows] - vector) ** 2).sum(axis=1))
            ids, distances = np.append(ids, points["id"][rows]), np.append(distances, apart)
            nearest = np.lexsort((ids, distances))[:settings.neighbours]
            ids, distances = ids[nearest], distances[nearest]
        found += [(own, i, d) for i, d in zip(ids.tolist(), distances.tolist())]
    return found


def _arrays(table: pa.Table, matrix: np.ndarray) -> dict:
    vectors = np.array(table["vector"].combine_chunks().to_pylist(), np.float64).reshape(-1, len(matrix))
    return {"id": table["id"].to_numpy(), "vector": vectors, "projected": vectors @ matrix}


def nearest_vectors(vectors: DataFrame, queries: DataFrame,
                    settings: Settings = Settings()) -> DataFrame:
    """(query_id, rank, vec_id, score) for ``queries`` among ``vectors``, both (vec_id, embedding).

    ``score`` is the Euclidean distance; ties go to the smaller id.  A vector is
    no neighbour of the query with its own id.
    """
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0), F.lit(False))

    def read(table: DataFrame) -> DataFrame:
        return table.where("vec_id is not null").select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("embedding").cast("array<double>").alias("vector")).where(sound)

    points, wanted = read(vectors), read(queries)
    usual = points.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return wanted.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"),
                             F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).where("false")
    matrix = _directions(usual["length"], settings.directions)
    points, wanted = (t.where(F.size("vector") == usual["length"]) for t in (points, wanted))
    sample = _arrays(points.orderBy(F.xxhash64("id"), "id").limit(settings.sample_rows).toArrow(), matrix)
    cells = Boxes(sample["projected"], max(1, settings.part_rows * len(sample["id"]) // usual["count"]))
    low, high = cells.bounds()

    def place(batches):
        for batch in batches:
            own = _arrays(pa.Table.from_batches([batch]), matrix)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.leaf_of(own["projected"]))],
                names=[*batch.schema.names, "cell"])

    points = saved(points.mapInArrow(place, "id long, vector array<double>, cell long"), "points")
    wanted = saved(wanted.mapInArrow(place, "id long, vector array<double>, cell long"), "queries")
    sizes = saved(points.groupBy("cell").agg(F.ceil(F.count("*") / settings.part_rows).alias("parts")),
                  "cells")

    def search(asked: DataFrame) -> DataFrame:
        """Search for (id, vector, reach, cell) in blocks of queries against parts of cells."""
        blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / settings.query_rows).alias("blocks"))
        plan = saved(sizes.join(blocks, "cell"), "plan")
        left = (asked.join(plan, "cell")
                .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
        right = (points.join(plan, "cell")
                 .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

        def find(one: pa.Table, many: pa.Table) -> pa.Table:
            rows = []
            if len(one) and len(many):
                rows = search_part(_arrays(one, matrix) | {"reach": one["reach"].to_numpy()},
                                   _arrays(many, matrix), settings)
            columns = list(zip(*rows)) or [[], [], []]
            return pa.table([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "distance"])

        key = ["cell", "part", "block"]
        return (left.select("id", "vector", "reach", *key).groupBy(*key)
                .cogroup(right.select("id", "vector", *key).groupBy(*key)).applyInArrow(find, _FOUND))

    def nearest(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
        return (found.withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") <= settings.neighbours))

    at_home = saved(search(wanted.withColumn("reach", F.lit(float("inf")))), "at-home")
    reach = (nearest(at_home).groupBy("query_id")
             .agg(F.max("distance").alias("reach"), F.count("*").alias("n"))
             .select(F.col("query_id").alias("id"),
                     F.when(F.col("n") >= settings.neighbours, F.col("reach")).alias("reach")))

    def elsewhere(batches):
        """Queries with each further cell that may hold a nearer neighbour."""
        for batch in batches:
            own = _arrays(pa.Table.from_batches([batch]), matrix)["projected"]
            for row, (point, home, far) in enumerate(zip(own, batch.column(2).to_pylist(),
                                                         batch.column(3).to_pylist())):
                gaps = _squared_gaps(point, low, high)
                ruled_out = (gaps > 0) & (chi_square(gaps / max(far ** 2, 1e-300), settings.directions)
                                          >= settings.certainty)
                others = np.setdiff1d(np.flatnonzero(~ruled_out), [home])
                one = batch.take(pa.array(np.full(len(others), row)))
                yield pa.RecordBatch.from_arrays(
                    [one.column(0), one.column(1), one.column(3), pa.array(others)],
                    names=["id", "vector", "reach", "cell"])

    further = saved(wanted.join(reach, "id", "left")
                    .withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
                    .select("id", "vector", "cell", "reach")
                    .mapInArrow(elsewhere, "id long, vector array<double>, reach double, cell long"),
                    "further")
    return (nearest(at_home.unionByName(search(further)))
            .select("query_id", "rank", "vec_id", F.col("distance").alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten neighbours in ``embeddings`` of every vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
