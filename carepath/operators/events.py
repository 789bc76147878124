"""Event operators: ordering, first/last picks, counts and numbering.

Visit order is ``executiondate`` ascending with undated (NULL) events after
every dated one.  The *first* event of a stage is the smallest
``(date is null, date, id)``; the *last* is the largest, so an undated event
counts as the latest and ties go to the larger id.

Picks are aggregates (``min``/``max`` over a struct), not windows: they are
combined map-side before the shuffle, so an enrollment holding a large share
of all events does not end up as one huge sort in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.stamps import plus_millis

PSI = "programstageinstanceid"
PI = "programinstanceid"


def visit_key(date: str | Column = "executiondate", ident: str | Column = PSI,
              *payload: Column) -> Column:
    """Struct ordered by visit: (undated, date, id, payload...)."""
    d = F.col(date) if isinstance(date, str) else date
    i = F.col(ident) if isinstance(ident, str) else ident
    return F.struct(d.isNull().alias("undated"), d.alias("date"), i.alias("id"), *payload)


def pick_events(events: DataFrame, which: str, group: str = PI,
                payload: tuple[str, ...] = ("executiondate", "lastupdated", "created")) -> DataFrame:
    """One row per group: its first (``which='first'``) or last event.

    Returns ``group, programstageinstanceid`` and the payload columns.
    """
    key = visit_key("executiondate", PSI, *[F.col(c).alias(f"p_{c}") for c in payload])
    agg = F.min(key) if which == "first" else F.max(key)
    picked = events.groupBy(group).agg(agg.alias("k"))
    return picked.select(group, F.col("k.id").alias(PSI),
                         *[F.col(f"k.p_{c}").alias(c) for c in payload])


def count_events(events: DataFrame, group: str = PI) -> DataFrame:
    """Number of distinct events and their newest stamp, per group."""
    return events.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                     F.max("lastupdated").alias("newest"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str = PI, how: str = "inner") -> DataFrame:
    """Join a table in which some keys are very frequent to one that has a row per key.

    Adaptive execution splits a frequent key over several tasks only if both sides of
    the join come straight from a shuffle.  A side that was just grouped or deduplicated
    on the same key does not.  The key's hash as a second join column makes Spark shuffle
    that side, which is small, once more.
    """
    tag = F.hash(key).alias("key_hash")
    return rows.select("*", tag).join(groups.select("*", tag), [key, "key_hash"], how).drop("key_hash")


def newest_in_group(events: DataFrame, group: str = PI, name: str = "case_newest") -> DataFrame:
    """Attach to each event the newest stamp of all events of its group.

    Computed as a grouped maximum joined back on the group key instead of an
    unordered window, so the group's rows are never sorted in one task; the
    join splits a hot group (see :func:`join_groups`).
    """
    newest = events.groupBy(group).agg(F.max("lastupdated").alias(name))
    return join_groups(events, newest, group)


def number_events(events: DataFrame, group: str = PI,
                  groups: DataFrame | None = None) -> DataFrame:
    """Rank events by ``(executiondate, created)``; ties share a rank with gaps.

    ``rank`` is 1 + the number of the group's events that sort strictly
    before the event, with undated events after dated ones.  ``stamp`` is
    the group's newest ``lastupdated`` plus ``rank`` milliseconds.

    The rank is computed in two levels so a group with very many events is
    still spread over many tasks: events are bucketed by calendar day (the
    visit day, or for undated events the day they were entered), a running
    count over the small per-day table of each group gives the offset of
    every day, and the rank inside a day is a window over that day only.

    ``groups`` (optional, one column named like ``group``) keeps only those
    groups; it is applied to the small per-day table, not to the events.
    """
    undated = F.col("executiondate").isNull()
    day = F.when(undated, F.to_date("created")).otherwise(F.to_date("executiondate"))
    keyed = events.select(group, PSI, "executiondate", "created", "lastupdated",
                          undated.alias("_undated"), day.alias("_day"))

    buckets = keyed.groupBy(group, "_undated", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.max("lastupdated").alias("_newest"))
    ordered = Window.partitionBy(group).orderBy("_undated", "_day")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        group, "_undated", "_day",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.max("_newest").over(Window.partitionBy(group)).alias("_group_newest"))
    if groups is not None:
        offsets = offsets.join(groups.select(group), group, "left_semi")

    in_day = Window.partitionBy(group, "_undated", "_day").orderBy(
        F.col("executiondate").asc_nulls_last(), F.col("created").asc())
    local = keyed.withColumn("_local_rank", F.rank().over(in_day))

    ranked = local.join(offsets, [group, "_undated", "_day"], "inner")
    rank = (F.col("_offset") + F.col("_local_rank")).cast("int")
    return ranked.select(
        group, PSI, "executiondate", "created", "lastupdated",
        rank.alias("rank"),
        F.col("_group_newest").alias("group_newest"),
        plus_millis(F.col("_group_newest"), rank).alias("stamp"))
