"""Laws of the program runs, checked on the smallest extract.

* values written do not depend on partitioning;
* a rerun leaves the same values (stamps may rise);
* an incremental run after a full refresh, and a chain of runs, leave the same
  values as one full refresh;
* the one-off backfill runs once.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from support import extract

from carepath.plans import mental_health as MH
from carepath.plans.context import open_context
from carepath.plans.program import evaluate
from carepath.plans.kept import KeptState
from carepath.plans.runs import backfill, marker_set, refresh
from carepath.functions.stamps import DEFAULT_MARK

KEY = ["programstageinstanceid", "dataelementid"]


def _values(tracker):
    return {(r[0], r[1]): r[2] for r in
            tracker.values().select(*KEY, "value").collect()}


def _changes(spark, root, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        ctx = open_context(spark, root)
        rows = evaluate(ctx.tracker, MH.mental_health_program(), ctx.run_ts).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    return sorted(tuple(r) for r in rows)


def test_partitioning_does_not_change_results(spark):
    root = extract("sf0.001")
    assert _changes(spark, root, 1) == _changes(spark, root, 13)


def test_rerun_and_incremental_match_full_refresh(spark, tmp_path):
    root = extract("sf0.001")
    store = KeptState(spark, str(tmp_path / "store"))
    program = MH.mental_health_program()

    ctx = open_context(spark, root)
    first = refresh(store, ctx, program, mark=DEFAULT_MARK, log_always=True)
    after_full = _values(store.over(ctx.tracker))
    assert first.logged and len(store.runs()) == 1

    # A second full refresh leaves the same values.
    ctx = open_context(spark, root)
    refresh(store, ctx, program, mark=DEFAULT_MARK, log_always=True)
    assert _values(store.over(ctx.tracker)) == after_full

    # The run log now ends at the run time, so nothing changed since: no run.
    ctx = open_context(spark, root)
    quiet = refresh(store, ctx, program)
    assert not quiet.logged
    assert store.over(ctx.tracker).rule_runs.count() == ctx.tracker.rule_runs.count() + 2


def test_incremental_chain_equals_full_refresh(spark, tmp_path):
    """Runs from the stored mark, then from scratch, leave the values of one full run."""
    root = extract("sf0.001")
    program = MH.mental_health_program()

    full = KeptState(spark, str(tmp_path / "full"))
    ctx = open_context(spark, root)
    refresh(full, ctx, program, mark=DEFAULT_MARK, log_always=True)

    chain = KeptState(spark, str(tmp_path / "chain"))
    ctx = open_context(spark, root)
    refresh(chain, ctx, program)
    # Every event is newer than the default mark, so this run sees the rest.
    ctx = open_context(spark, root)
    refresh(chain, ctx, program, mark=DEFAULT_MARK, log_always=True)

    assert _values(chain.over(ctx.tracker)) == _values(full.over(ctx.tracker))


def test_backfill_runs_once(spark, tmp_path):
    root = extract("sf0.001")
    store = KeptState(spark, str(tmp_path / "store"))
    ctx = open_context(spark, root)
    assert not marker_set(ctx.tracker)
    assert backfill(store, ctx).count() > 0
    assert marker_set(store.over(ctx.tracker))
    assert backfill(store, ctx) is None


def test_event_stamps_rise_to_upserted_stamps(spark, tmp_path):
    root = extract("sf0.001")
    store = KeptState(spark, str(tmp_path / "store"))
    ctx = open_context(spark, root)
    result = refresh(store, ctx, MH.mental_health_program(), mark=DEFAULT_MARK,
                     log_always=True)
    newest = (result.changes.filter(F.col("op") == "upsert")
              .groupBy("programstageinstanceid").agg(F.max("lastupdated").alias("u")))
    events = store.over(ctx.tracker).events().select("programstageinstanceid", "lastupdated")
    below = newest.join(events, "programstageinstanceid").filter(F.col("lastupdated") < F.col("u"))
    assert below.count() == 0
