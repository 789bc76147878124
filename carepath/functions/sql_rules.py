"""The generic rules as functions that any SQL statement can call.

:func:`register_rules` makes views of a tracker's tables and, from
``rule_functions.sql``, functions over them in the session::

    SELECT * FROM first_visit_values('Mn7pQr2StUv', 'TK_MH13')

Spark replaces a call by the function's query, so filters and column choices reach the
Parquet scans as if the analyst had written it out, and no Python runs for it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from carepath.operators.events import visit_key
from carepath.sources.tracker import DE, PI, PSI, Tracker

FUNCTIONS = Path(__file__).with_name("rule_functions.sql")


def register_rules(tracker: Tracker) -> None:
    """Define the views and functions in the tracker's session, in place of earlier ones.

    ``tracker_visits`` has the live events, ``tracker_stage_visits`` their number, newest
    stamp, first and last visit per case and stage, ``tracker_cells`` the recorded values
    and ``tracker_enrollments`` the cases.  Exact copies count once.
    """
    # Names are joined before copies are collapsed: picking a stage or element comes first then.
    stages = tracker.programstage.select("programstageid", F.col("uid").alias("stage_uid"))
    elements = tracker.dataelement.select(DE, "code")
    visits = (tracker.programstageinstance.where("not deleted").join(stages, "programstageid")
              .select(PSI, PI, "stage_uid", "executiondate", "lastupdated").distinct())
    views = {
        "tracker_visits": visits,
        "tracker_stage_visits": visits.groupBy(PI, "stage_uid").agg(
            F.count("*").alias("visits"), F.max("lastupdated").alias("newest"),
            F.min(visit_key()).alias("first_visit"), F.max(visit_key()).alias("last_visit")),
        "tracker_cells": (tracker.trackedentitydatavalue.join(elements, DE)
                          .select(PSI, "code", "value", "lastupdated").distinct()),
        "tracker_enrollments": tracker.programinstance.select(PI, "programid").distinct(),
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    for statement in FUNCTIONS.read_text(encoding="utf-8").split(";\n"):
        if statement.strip():
            tracker.spark.sql(statement)
