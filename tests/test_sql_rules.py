"""The generic rules called from SQL statements, on cases made up for the tests."""

from __future__ import annotations

import pytest
from builder import C, STAGE_UIDS, TrackerBuilder, day
from pyspark.errors import PySparkException

from carepath.functions.numbers import canonical_text
from carepath.functions.sql_rules import register_rules
from carepath.sources.tracker import Tracker

STAGE = STAGE_UIDS[C]


@pytest.fixture()
def cases(spark, scratch_dir):
    b = TrackerBuilder()
    for case in (1, 2, 3):
        b.enrollment(case)
    b.event(11, 1, C, day(3))
    b.event(12, 1, C, None)
    b.event(13, 1, C, day(2))
    b.event(14, 1, C, day(1), deleted=True)
    b.event(21, 2, C, day(5))
    for event, value in ((11, "4"), (12, "2.50"), (14, "9")):
        b.value(event, 40, value)
    for event, value in ((11, "7"), (12, None), (13, "5"), (14, "100"), (21, None)):
        b.value(event, 41, value)
    b.value(21, 40, "many")
    b.programstageinstance.append(b.programstageinstance[0])
    b.trackedentitydatavalue.append(b.trackedentitydatavalue[0])
    register_rules(Tracker.load(spark, b.write(spark, f"{scratch_dir}/extract")))


def rows(spark, statement):
    return sorted(tuple(r) for r in spark.sql(statement, {"stage": STAGE}).collect())


def test_functions_join_like_tables(spark, cases):
    found = rows(spark, """
        SELECT programinstanceid, visits, a.value, z.value, total
        FROM visit_counts(:stage) LEFT JOIN first_visit_values(:stage, 'TK_MH40') a USING (programinstanceid)
        LEFT JOIN last_visit_values(:stage, 'TK_MH40') z USING (programinstanceid)
        LEFT JOIN visit_value_sums(:stage, 'TK_MH41') USING (programinstanceid)""")
    assert found == [(1, 3, None, "2.50", 12), (2, 1, "many", "many", None)]


def test_matches_are_exact_text(spark, cases):
    count = "SELECT programinstanceid, matches FROM visit_value_matches(:stage, 'TK_MH40', '{}')"
    assert rows(spark, count.format("4")) == [(1, 1)]
    assert rows(spark, count.format("2.5")) == []


def test_unknown_names_give_no_rows(spark, cases):
    assert rows(spark, "SELECT * FROM visit_values(:stage, 'TK_MH999')") == []
    assert rows(spark, "SELECT * FROM visit_counts('no such stage')") == []


def test_text_that_is_no_number_fails(spark, cases):
    with pytest.raises(PySparkException, match="not an integer: many"):
        rows(spark, "SELECT total FROM visit_value_sums(:stage, 'TK_MH40') WHERE programinstanceid = 2")
    with pytest.raises(PySparkException, match="not a number: many"):
        rows(spark, "SELECT number_of(value) FROM last_visit_values(:stage, 'TK_MH40')")


def test_number_text_is_the_rules_own(spark, cases):
    numbers = spark.sql("SELECT CAST(x AS DECIMAL(18, 6)) AS x FROM VALUES "
                        "('0'), ('-0.000'), ('10'), ('100.50'), ('-2.5'), ('0.000001'), (NULL) AS t(x)")
    both = numbers.selectExpr("x", "number_text(x) AS text").withColumn("expected", canonical_text("x")).collect()
    assert all(r.text == r.expected for r in both), both


def test_elements_are_picked_before_copies_are_collapsed(spark, cases):
    found = spark.sql("SELECT value FROM visit_values(:stage, 'TK_MH40')", {"stage": STAGE})
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan
    code = plan.index("= TK_MH40")
    assert plan.rindex("Aggregate", 0, code) < plan.rindex("Join", 0, code), plan
