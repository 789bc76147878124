"""A user composes generic rules and a rule of their own into a new program."""

from __future__ import annotations

from dataclasses import dataclass

from builder import C, X, TrackerBuilder, day, de
from pyspark.sql import functions as F

from carepath.operators.rules import (
    Needs,
    NumberEvents,
    Pick,
    Rule,
    SaveEventCount,
    first,
    last,
)
from carepath.plans.community_health import custom_program
from carepath.plans.program import Program, evaluate
from carepath.sources.tracker import Tracker

CONSULTATION, CLOSURE = "Mn7pQr2StUv", "Wx9yZa4BcDe"


@dataclass(frozen=True)
class LastVisitDay(Rule):
    """A user's rule: the last visit's date as text on the target event."""

    source: Pick
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.source, self.target}, {(self.target, self.target_code)})

    def apply(self, state):
        when = state.event(self.source).getField("executiondate")
        upsert = state.event(self.target).isNotNull() & when.isNotNull()
        return [self._write(state, self.target, self.target_code, upsert,
                            F.date_format(when, "yyyy-MM-dd"), state.event_stamp(self.source))]


def test_custom_program(spark, tmp_path):
    b = TrackerBuilder()
    b.enrollment(1)
    b.event(1, 1, C, day(3))
    b.event(2, 1, C, day(9))
    b.event(3, 1, X, day(12))
    root = b.write(spark, str(tmp_path / "extract"))
    program = Program("follow_up", "Wk2pQx7Lr4e", (
        SaveEventCount((CONSULTATION,), first(CLOSURE), "TK_MH58"),
        LastVisitDay(last(CONSULTATION), first(CLOSURE), "TK_MH90"),
        NumberEvents(CONSULTATION, "TK_MH76"),
    ))
    rows = {(r.programstageinstanceid, r.dataelementid): r.value
            for r in evaluate(Tracker.load(spark, root), program, "2025-04-01").collect()}
    assert rows == {(3, de(58)): "2", (3, de(90)): "2024-01-09", (1, de(76)): "1",
                    (2, de(76)): "2"}


def test_community_health_program(spark, tmp_path):
    screening, visit = 521, 522
    b = TrackerBuilder()
    b.program.append((83, "Ry5uHd1Ka9z", "Community health", "WITH_REGISTRATION"))
    b.programstage += [(screening, "Qr1sTu3VwXy", "Screening", 83, False),
                       (visit, "Za5bCd7EfGh", "Home visit", 83, True)]
    b.dataelement += [(1, "uid-ch-1", "CH_01", "Item 1", "NUMBER"), (3, "uid-ch-3", "CH_03", "Item 3", "TEXT")]
    for case, answer in ((1, " Yes\t"), (2, "yes, later")):
        b.enrollment(case, 83)
        b.event(10 * case, case, screening, day(1))
        b.event(10 * case + 1, case, visit, day(2))
        b.event(10 * case + 2, case, visit, day(5))
        for event, element, value in ((1, 1, "9"), (2, 1, "4"), (2, 3, answer)):
            b.trackedentitydatavalue.append((10 * case + event, element, value, False, "nurse", day(5), day(5)))
    found = {(r.programstageinstanceid, r.dataelementid): (r.value, r.lastupdated)
             for r in custom_program(spark, b.write(spark, str(tmp_path / "extract"))).collect()}
    assert {k: v for k, (v, _) in found.items() if k[0] < 20} == {
        (10, de(58)): "2", (10, de(38)): "5", (10, de(23)): "2.5", (10, de(73)): "true",
        (11, de(76)): "1", (12, de(76)): "2"}
    assert found[10, de(73)] == ("true", day(5)) and found[20, de(73)] == ("false", None)
