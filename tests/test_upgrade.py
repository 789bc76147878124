"""Comparison of stored cells before and after a merge, on cells made up for the test."""

from __future__ import annotations

from carepath.plans.upgrade import differing_cells

CELL = "programstageinstanceid long, dataelementid long, value string"


def test_nulls_and_missing_cells_differ(spark):
    old = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 3, None), (1, 4, None), (1, 5, "a"), (1, 6, None)], CELL)
    new = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, None), (1, 4, "a"), (2, 1, None), (1, 5, None)], CELL)
    assert sorted(tuple(r) for r in differing_cells(old, new).collect()) == [
        (1, 2, "a", "b", "changed"), (1, 4, None, "a", "changed"), (1, 5, "a", None, "changed"),
        (1, 6, None, None, "removed"), (2, 1, None, None, "added")]
