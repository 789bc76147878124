"""Incremental selection by the run log's mark, on a made-up extract."""

from __future__ import annotations

import datetime as dt

from builder import C, X, TrackerBuilder, day, de

from carepath.plans import mental_health as MH
from carepath.plans.context import open_context
from carepath.plans.kept import KeptState
from carepath.plans.runs import refresh

MARK = dt.datetime(2023, 12, 31, 0, 0, 0)


def test_mark_selection(spark, tmp_path):
    b = TrackerBuilder()
    # 1: an event stamped exactly at the mark is not selected
    b.enrollment(1)
    b.event(10, 1, C, day(2), lastupdated=MARK)
    # 2: a value edited after the mark on an event stamped before it is not seen
    b.enrollment(2)
    b.event(20, 2, C, day(2), created=dt.datetime(2023, 6, 1), lastupdated=dt.datetime(2023, 6, 1))
    b.value(20, 12, "5", stamp=day(20))
    # 3: changed after the mark, with a soft-deleted consultation that keeps its number
    b.enrollment(3)
    b.event(30, 3, C, day(2))
    b.event(31, 3, C, day(3), deleted=True)
    b.value(31, 76, "2", stamp=day(3))
    b.event(32, 3, C, day(4))
    b.event(33, 3, X, day(9))
    root = b.write(spark, str(tmp_path / "extract"))

    state, ctx = KeptState(spark, str(tmp_path / "store")), open_context(spark, root)
    result = refresh(state, ctx, MH.mental_health_program())
    assert sorted(r[0] for r in result.processed.collect()) == [3]
    rows = {(r.programstageinstanceid, r.dataelementid): r.value
            for r in result.changes.collect()}
    assert rows[(30, de(76))] == "1" and rows[(32, de(76))] == "2"
    assert (31, de(76)) not in rows
    cells = {(r[0], r[1]): r[2] for r in
             state.over(ctx.tracker).values().select("programstageinstanceid", "dataelementid",
                                             "value").collect()}
    assert cells[(31, de(76))] == "2"
    runs = state.over(ctx.tracker).rule_runs.orderBy("id").collect()
    assert [r.id for r in runs] == [1, 2]


def test_no_change_means_no_log_row(spark, tmp_path):
    b = TrackerBuilder()
    b.enrollment(1)
    b.event(10, 1, C, day(2), lastupdated=MARK)
    root = b.write(spark, str(tmp_path / "extract"))
    state, ctx = KeptState(spark, str(tmp_path / "store")), open_context(spark, root)
    result = refresh(state, ctx, MH.mental_health_program())
    assert not result.logged and result.processed.count() == 0
    assert state.runs() == []
