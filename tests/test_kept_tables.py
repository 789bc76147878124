"""Tables that jobs keep between runs count only once their run is logged."""

from __future__ import annotations

from pyspark.sql import functions as F
from support import extract

from carepath.plans import kept
from carepath.plans.kept import KeptState, apply_changes, narrowed
from carepath.sources.tracker import Tracker

KEY = ["programstageinstanceid", "dataelementid"]


def _change(cells, value, op="upsert"):
    return cells.select(*KEY, F.lit(op).alias("op"), F.lit(value).alias("value"), "storedby", "created", "lastupdated")


def _texts(tracker):
    return {(r[0], r[1]): r[2] for r in tracker.values().select(*KEY, "value").collect()}


def test_unfinished_run_changes_nothing(spark, tmp_path):
    source = Tracker.load(spark, extract("sf0.001"))
    state, before = KeptState(spark, str(tmp_path)), _texts(source)
    cells = source.values().orderBy(*KEY).limit(3)
    stopped = state.begin("job")
    apply_changes(stopped, source, _change(cells, "stopped"))
    assert _texts(KeptState(spark, str(tmp_path)).over(source)) == before
    run = state.begin("job")
    applied = apply_changes(run, source, _change(cells, "42"))
    run.finish("2025-04-01 00:00:00", logged=True)
    assert {r.action for r in applied.collect()} == {"update"}
    after = _texts(KeptState(spark, str(tmp_path)).over(source))
    assert {k for k in after if after[k] != before[k]} == {(r[0], r[1]) for r in cells.collect()}
    assert set(after) == set(before)


def test_all_cells_are_written_anew_from_time_to_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kept, "WHOLE_AFTER", 2)
    source = Tracker.load(spark, extract("sf0.001"))
    state, cells = KeptState(spark, str(tmp_path)), source.values().orderBy(*KEY).limit(5).collect()
    for k, cell in enumerate(cells):
        run = state.begin(f"job {k % 2}")
        changed = source.values().where((F.col(KEY[0]) == cell[0]) & (F.col(KEY[1]) == cell[1]))
        apply_changes(run, source, _change(changed, f"new {k}"))
        run.finish()
    assert [r.whole for r in state.runs()] == [False, False, True, False, True]
    assert state.rows("cells").select("run").distinct().count() == 1
    found = _texts(state.over(source))
    assert [found[c[0], c[1]] for c in cells] == [f"new {k}" for k in range(5)]


def test_merge_leaves_out_kept_cells_of_other_events(spark, tmp_path, monkeypatch):
    read, cells_of = [], KeptState.cells
    monkeypatch.setattr(KeptState, "cells", lambda *args, **named: read.append(cells_of(*args, **named)) or read[-1])
    source = Tracker.load(spark, extract("sf0.001"))
    state, events = KeptState(spark, str(tmp_path)), source.values().select(KEY[0]).distinct().limit(2).collect()
    for event in events:
        run = state.begin("job")
        apply_changes(run, source, _change(source.values().where(F.col(KEY[0]) == event[0]), "new"), keep_stamps=True)
        run.finish()
    assert read[0] is None and read[1].isEmpty()
    assert {r[0] for r in state.cells().select(KEY[0]).collect()} == {event[0] for event in events}


def test_only_cells_of_written_elements_are_compared_with_kept_ones(spark, tmp_path):
    source = Tracker.load(spark, extract("sf0.001"))
    state = KeptState(spark, str(tmp_path))
    run = state.begin("job")
    ours, other = (r[0] for r in source.values().select(KEY[1]).distinct().orderBy(KEY[1]).limit(2).collect())
    apply_changes(run, source, _change(source.values([ours]), "new"))
    run.finish()
    whole = _texts(state.over(source))
    for element in (ours, other):
        part = state.over(source, elements=[element])
        assert _texts(part) == {key: text for key, text in whole.items() if key[1] == element}
        plan = part.trackedentitydatavalue._jdf.queryExecution().optimizedPlan().toString()
        assert ("Join" in plan) == (element == ours)
    assert {text for key, text in whole.items() if key[1] == ours} == {"new"}


def test_few_cases_are_read_without_shuffling_whole_tables(spark, tmp_path):
    source = Tracker.load(spark, extract("sf0.001"))
    state = KeptState(spark, str(tmp_path))
    run = state.begin("job")
    cases = run.write("cases", source.programinstance.select("programinstanceid").limit(3))
    small, _ = narrowed(run, source, cases)
    plan = small.trackedentitydatavalue._jdf.queryExecution().executedPlan().toString()
    # The join stands on the scan: no row of the value table is moved before it.
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_events_of_a_few_cases_are_read_from_their_folders(spark, tmp_path):
    source = Tracker.load(spark, extract("sf0.001"))
    state = KeptState(spark, str(tmp_path))
    run = state.begin("job")
    kept.keep_events(run, source.programstageinstance, F.lit(1))
    run.finish()
    case = spark.createDataFrame(source.programinstance.select("programinstanceid").limit(1).collect())
    plan = state.event_states(case)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    got = state.event_states(case).count()
    assert got == source.events().join(case, "programinstanceid").count()
