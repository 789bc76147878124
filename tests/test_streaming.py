"""Streaming jobs: several micro-batches, a restart, a replayed batch.

The event table of the smallest extract is split into several parquet files
in a landing folder, standing in for a feed of event changes.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from support import extract

from carepath.functions.stamps import DEFAULT_MARK
from carepath.plans import mental_health as MH
from carepath.plans.case_frame import program_enrollments
from carepath.plans.context import open_context
from carepath.plans.kept import KeptState
from carepath.plans.runs import refresh
from carepath.sources.tracker import Tracker, table_path
from carepath.streaming.refresh import (
    event_stream,
    feed_stream,
    feed_summary,
    finished,
    newest_stamp,
    program_results,
    refresh_batch,
    run_change_feed,
    start_refresh,
)

KEY = ["programstageinstanceid", "dataelementid"]


def _land(spark, root, folder, parts):
    """Write the event table as ``parts`` files, with some rows delivered twice."""
    events = spark.read.parquet(table_path(root, "programstageinstance"))
    again = events.filter(F.col("programstageinstanceid") % 7 == 0)
    split = events.withColumn("_part", F.abs(F.hash("programstageinstanceid")) % parts)
    for p in range(parts):
        split.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            f"{folder}/part={p}")
    again.coalesce(1).write.parquet(f"{folder}/part=repeat")
    return folder


def _flat(spark, folder, out):
    """Move the partitioned landing files into one flat folder of parquet files."""
    df = spark.read.parquet(folder).drop("part")
    df.repartition(4).write.parquet(out)
    return out


def test_change_feed_counts_copies_once(spark, tmp_path):
    root = extract("sf0.001")
    landing = _flat(spark, _land(spark, root, str(tmp_path / "landing"), 3),
                    str(tmp_path / "feed"))
    out, ckpt = str(tmp_path / "rows"), str(tmp_path / "ckpt")
    q = run_change_feed(spark, landing, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # A restart from the checkpoint finds nothing new and adds nothing.
    q = run_change_feed(spark, landing, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    t = Tracker.load(spark, root)
    ctx = open_context(spark, root, tracker=t)
    got = {r[0]: (r[1], r[2]) for r in
           feed_summary(spark, out, program_enrollments(t, ctx.program_id)).collect()}
    ev = t.events().join(program_enrollments(t, ctx.program_id), "programinstanceid",
                         "left_semi")
    want = {r[0]: (r[1], r[2]) for r in ev.groupBy("programinstanceid").agg(
        F.count(F.lit(1)), F.max("lastupdated")).collect()}
    assert got == want


def _texts(state, ctx):
    return sorted(tuple(r) for r in state.over(ctx.tracker).values().select(*KEY, "value").collect())


def test_streaming_refresh_matches_full_refresh(spark, tmp_path):
    root = extract("sf0.001")
    landing = _flat(spark, _land(spark, root, str(tmp_path / "landing"), 2), str(tmp_path / "feed"))
    state, ctx = KeptState(spark, str(tmp_path / "store")), open_context(spark, root)
    finished(start_refresh(event_stream(spark, landing, max_files_per_trigger=2), newest_stamp(), state, root,
                           str(tmp_path / "ckpt")))
    batches = [r.batch for r in state.runs()]
    assert len(batches) >= 2

    # Replaying a batch changes nothing.
    feed = spark.read.parquet(landing)
    assert not refresh_batch(state, root, MH.mental_health_program(), feed, newest_stamp(), batches[0])
    assert len(state.runs()) == len(batches)

    full = KeptState(spark, str(tmp_path / "full"))
    refresh(full, ctx, MH.mental_health_program(), mark=DEFAULT_MARK, log_always=True)
    assert _texts(state, ctx) == _texts(full, ctx)
    expected = ctx.tracker.events().select("programinstanceid").distinct().join(
        program_enrollments(ctx.tracker, ctx.program_id), "programinstanceid", "left_semi")
    assert {r.programinstanceid for r in state.rows("processed").collect()} == {r[0] for r in expected.collect()}


def test_change_files_in_any_order_with_a_restart(spark, tmp_path):
    root, ctx = extract("sf0.001"), open_context(spark, extract("sf0.001"))
    feed = spark.read.parquet(table_path(root, "event_feed"))
    once = KeptState(spark, str(tmp_path / "once"))
    finished(start_refresh(feed_stream(spark, table_path(root, "event_feed")), F.col("changeid"), once, root,
                           str(tmp_path / "checkpoint-once")))

    # Newest changes first, in three files of which the last comes after a stop; some rows twice.
    split, landing = KeptState(spark, str(tmp_path / "split")), str(tmp_path / "files")
    parts = [feed.where("changeid % 3 = 2"), feed.where("changeid % 3 = 1"), feed.where("changeid % 3 = 0 or changeid % 7 = 0")]
    for some in (parts[:2], parts[2:]):
        for part in some:
            part.orderBy(F.desc("changeid")).coalesce(1).write.mode("append").parquet(landing)
        finished(start_refresh(feed_stream(spark, landing, 1), F.col("changeid"), split, root,
                               str(tmp_path / "checkpoint-split")))
    assert len(split.runs()) == 3
    results = [sorted(map(tuple, program_results(s, ctx).collect())) for s in (once, split)]
    assert results[0] == results[1] and results[0]
