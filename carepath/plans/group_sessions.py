"""Figures of group sessions, for which no program is written: one SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.functions.sql_rules import register_rules
from carepath.sources.tracker import Tracker

PROGRAM = 82
SESSION = "Fg6hJk8LmNp"

STATEMENT = """
SELECT programinstanceid, coalesce(n.visits, 0) AS sessions, n.newest,
       a.value AS first_value, z.value AS last_value,
       number_text(number_of(a.value) - number_of(z.value)) AS difference, t.total
FROM tracker_enrollments
LEFT JOIN visit_counts(:session) n USING (programinstanceid)
LEFT JOIN first_visit_values(:session, 'TK_MH40') a USING (programinstanceid)
LEFT JOIN last_visit_values(:session, 'TK_MH40') z USING (programinstanceid)
LEFT JOIN visit_value_sums(:session, 'TK_MH41') t USING (programinstanceid)
WHERE programid = :program
"""


def group_session_figures(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per case, first and last score and their difference, and a total, from SQL."""
    register_rules(Tracker.load(spark, root))
    return spark.sql(STATEMENT, {"session": SESSION, "program": PROGRAM})
