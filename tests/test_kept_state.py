"""Runs that keep their state see what arrives at the source between them."""

from __future__ import annotations

import datetime as dt

from builder import C, F, X, TrackerBuilder, day, de

from carepath.functions.stamps import DEFAULT_MARK
from carepath.plans import mental_health as MH
from carepath.plans.context import open_context
from carepath.plans.kept import KeptState, apply_changes
from carepath.plans.runs import refresh
from carepath.sources.schemas import CHANGE_SET
from carepath.sources.tracker import Tracker, table_path
from carepath.streaming.refresh import event_stream, finished, newest_stamp, start_refresh

COUNTING_RULES = (9, 12, 20)
LATER = dt.datetime(2025, 6, 1)


def _case(late: bool) -> TrackerBuilder:
    """A closed case; ``late`` adds a back-dated visit and edits the closure afterwards."""
    b = TrackerBuilder()
    b.enrollment(1)
    b.event(10, 1, F, day(1))
    b.event(11, 1, C, day(5))
    b.value(11, 12, "9", stamp=day(5))
    if late:
        b.event(12, 1, C, day(3), created=LATER, lastupdated=LATER)
        b.value(12, 12, "4", stamp=LATER)
    b.event(13, 1, X, day(30 if late else 20), lastupdated=LATER if late else day(20))
    return b


def _values(spark, root, folder):
    tracker = KeptState(spark, folder).over(Tracker.load(spark, root))
    return {(r[0], r[1]): r[2] for r in tracker.values().select(
        "programstageinstanceid", "dataelementid", "value").collect()}


def _refresh(spark, root, folder, program=None, mark=None):
    """The enrollments that a run over a kept state processes."""
    result = refresh(KeptState(spark, folder), open_context(spark, root), program or MH.mental_health_program(), mark)
    return [r[0] for r in result.processed.collect()]


def test_incremental_run_sees_new_source_rows(spark, tmp_path):
    first = _case(False).write(spark, str(tmp_path / "first"))
    second = _case(True).write(spark, str(tmp_path / "second"))
    store, full = str(tmp_path / "store"), str(tmp_path / "full")
    program = MH.mental_health_program().subset(*COUNTING_RULES)
    assert _refresh(spark, first, store, program) == [1]
    assert _refresh(spark, first, store, program) == []
    assert _refresh(spark, second, store, program) == [1]
    _refresh(spark, second, full, program, DEFAULT_MARK)
    assert _values(spark, second, store) == _values(spark, second, full)


def _corrected(score: str, length: str, stamp: dt.datetime) -> TrackerBuilder:
    b = TrackerBuilder()
    b.enrollment(1)
    b.event(11, 1, C, day(5), lastupdated=stamp)
    b.value(11, 12, score, stamp=stamp)
    b.event(13, 1, X, day(20), lastupdated=stamp)
    b.value(13, 24, length, stamp=stamp)
    return b


def test_source_edits_win_over_what_a_run_wrote(spark, tmp_path):
    first = _corrected("9", "8", day(20)).write(spark, str(tmp_path / "first"))
    second = _corrected("40", "25", LATER).write(spark, str(tmp_path / "second"))
    folder = str(tmp_path / "store")
    state, source = KeptState(spark, folder), Tracker.load(spark, first)
    run = state.begin("corrections")
    rows = [(11, de(12), "upsert", "3", "x", LATER, LATER), (13, de(24), "upsert", "19", "x", LATER, LATER)]
    apply_changes(run, source, spark.createDataFrame(rows, CHANGE_SET))
    run.finish()
    written = _values(spark, first, folder)
    assert (written[11, de(12)], written[13, de(24)]) == ("3", "19")
    assert _refresh(spark, second, folder) == [1]
    now = _values(spark, second, folder)
    assert (now[11, de(12)], now[13, de(24)]) == ("40", "25")


def test_results_that_no_longer_hold_are_released(spark, tmp_path):
    first, second = _case(False), TrackerBuilder()
    second.enrollment(1)
    second.event(10, 1, F, None, lastupdated=LATER)
    second.event(11, 1, C, day(5))
    second.value(11, 12, "9", stamp=day(5))
    second.event(13, 1, X, day(20))
    roots = [b.write(spark, str(tmp_path / name)) for b, name in ((first, "first"), (second, "second"))]
    folder = str(tmp_path / "store")
    for root in roots:
        assert _refresh(spark, root, folder) == [1]
    _refresh(spark, roots[1], str(tmp_path / "full"), mark=DEFAULT_MARK)
    assert _values(spark, roots[1], folder) == _values(spark, roots[1], str(tmp_path / "full"))


def test_restarted_stream_sees_new_files(spark, tmp_path):
    first = _case(False).write(spark, str(tmp_path / "first"))
    second = _case(True).write(spark, str(tmp_path / "second"))
    feed, store = str(tmp_path / "feed"), str(tmp_path / "store")
    for root in (first, second):
        spark.read.parquet(table_path(root, "programstageinstance")).write.mode("append").parquet(feed)
        finished(start_refresh(event_stream(spark, feed), newest_stamp(), KeptState(spark, store), root,
                               str(tmp_path / "checkpoint")))
    full = str(tmp_path / "full")
    _refresh(spark, second, full, mark=DEFAULT_MARK)
    assert _values(spark, second, store) == _values(spark, second, full)
