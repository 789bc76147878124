"""Physical plans: no Python UDF, no cartesian product, no single-partition window."""

from __future__ import annotations

import pytest
from support import extract

from carepath.jobs import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]
READ_ONLY = ["mental_health_program", "number_events", "condition_at_exit", "stage_max_stamp",
             "join_event_values", "tracker_scan", "first_event", "child_score_correction",
             "legacy_copy_value", "malformed_numeric_values"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_slow_or_unbounded_operator(spark, name):
    text = plan_text(JOBS[name](spark, extract("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan uses {word}"
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate's final step may gather to one task, after
            # every task has reduced its rows to one (partial aggregation).
            assert "partial_" in lines[i + 1], f"{name} gathers rows into one task"


def test_filters_reach_the_value_scan(spark):
    text = plan_text(JOBS["value_max"](spark, extract("sf0.001")))
    assert "PushedFilters: [In(dataelementid" in text or "PushedFilters: [IsNotNull(dataelementid), EqualTo(dataelementid" in text
