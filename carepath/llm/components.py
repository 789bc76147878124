"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, component), one row per node that has an edge.  In each round
    every node points to its smallest neighbour if that is smaller than itself;
    following the pointers gives trees, each tree becomes one node, and edges
    inside it vanish.  Most nodes disappear in each round.
    """
    edges = saved(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        trees = _roots(both.groupBy(F.col("a").alias("node"))
                       .agg(F.min("b").alias("low"))
                       .select("node", F.least("node", "low").alias("component")))
        labels = trees if labels is None else saved(_relabel(labels, "component", trees), "labels")
        edges = saved(_relabel(_relabel(edges, "a", trees), "b", trees)
                      .where("a <> b").distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow each node's pointer to the root of its tree, twice as far each time."""
    while True:
        pointers = saved(pointers, "pointers")
        ahead = pointers.where("node <> component").select(
            F.col("node").alias("component"), F.col("component").alias("next"))
        further = pointers.join(ahead, "component")
        if further.isEmpty():
            return pointers
        pointers = pointers.join(ahead, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"))


def _relabel(table: DataFrame, column: str, trees: DataFrame) -> DataFrame:
    names = trees.select(F.col("node").alias(column), F.col("component").alias("_root"))
    return (table.join(names, column, "left")
            .withColumn(column, F.coalesce("_root", column)).select(*table.columns))
