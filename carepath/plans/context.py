"""Shared setup of the shipped jobs: the tracker, resolved ids and run time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession

from carepath.functions.stamps import ts_literal
from carepath.operators import metadata as md
from carepath.plans.mental_health import DEFAULT_IDS, MentalHealthIds
from carepath.session import STORE_CONF, apply_recommended_conf
from carepath.sources.tracker import Tracker

# As-of time of a single extract: the run time of a job over it unless the session
# sets ``carepath.run_ts`` or keeps its state between runs, which needs the clock.
EXTRACT_AS_OF = "2025-04-01 00:00:00"
RUN_TS_CONF = "carepath.run_ts"


def run_time(spark: SparkSession) -> str:
    kept = spark.conf.get(STORE_CONF, None)
    return spark.conf.get(RUN_TS_CONF, None) or (now_wall_clock() if kept else EXTRACT_AS_OF)


def now_wall_clock() -> str:
    return dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")


@dataclass
class JobContext:
    """The tracker of one extract plus the individual program's resolved ids."""

    tracker: Tracker
    ids: MentalHealthIds
    program_id: int
    first_visit: int
    consultation: int
    closure: int
    run_ts_text: str
    _elements: dict[str, int | None] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.tracker.spark

    @property
    def run_ts(self) -> Column:
        return ts_literal(self.run_ts_text)

    def elements(self, codes: Iterable[str]) -> dict[str, int | None]:
        missing = [c for c in codes if c not in self._elements]
        if missing:
            self._elements.update(md.element_ids(self.tracker, missing))
        return {c: self._elements[c] for c in codes}

    def element(self, code: str) -> int:
        return md.require(self.elements([code]), code, "element code")


def open_context(spark: SparkSession, root: str, ids: MentalHealthIds = DEFAULT_IDS,
                 tracker: Tracker | None = None) -> JobContext:
    apply_recommended_conf(spark)
    tracker = tracker or Tracker.load(spark, root)
    program = md.require(md.program_ids(tracker, [ids.program]), ids.program, "program uid")
    stages = md.stage_ids(tracker, [ids.first_visit, ids.consultation, ids.closure])
    return JobContext(
        tracker=tracker, ids=ids, program_id=program,
        first_visit=md.require(stages, ids.first_visit, "stage uid"),
        consultation=md.require(stages, ids.consultation, "stage uid"),
        closure=md.require(stages, ids.closure, "stage uid"),
        run_ts_text=run_time(spark),
    )
