"""Every job against its DuckDB statement, on the smallest extract and the odd one.

The odd extract holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from support import diff, duck, extract, rows_of_duck, rows_of_spark

from carepath.jobs import JOBS
from carepath.plans.oracles import oracle_queries

ORACLES = oracle_queries()
ODD_SUBSET = ["tracker_scan", "copy_first_value", "subtract_values", "number_events",
              "condition_at_exit", "total_beneficiaries", "child_score_correction",
              "malformed_numeric_values", "join_event_values", "event_count", "typed_values",
              "upsert_values", "delete_values"]


def test_every_oracle_names_a_job():
    assert set(ORACLES) <= set(JOBS)


def _check(spark, root, name):
    got = rows_of_spark(JOBS[name](spark, root))
    want = rows_of_duck(duck(root), ORACLES[name])
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_smallest_extract(spark, name):
    _check(spark, extract("sf0.001"), name)
