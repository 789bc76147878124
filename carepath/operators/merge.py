"""What a change set does to stored cells and event stamps.

* An upsert of a stored cell changes its ``value`` and ``lastupdated``, even to NULL or
  an older time; author, creation time and flag stay.
* An upsert of a missing cell inserts it whole, with ``providedelsewhere`` false.
* A delete removes the stored cell.
* An event's ``lastupdated`` rises to the newest stamp upserted into it; deletes and
  NULL stamps do not touch it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.operators.rules import DELETE, UPSERT
from carepath.sources.tracker import DE, PSI

KEYS = [PSI, DE]
VALUE_COLUMNS = [PSI, DE, "value", "providedelsewhere", "storedby", "created", "lastupdated"]


def changed_cells(changes: DataFrame, stored: DataFrame, keep_stamps: bool = False) -> DataFrame:
    """Each changed cell after the merge, with ``action`` insert, update or delete.

    ``stored`` holds the cells that the change set names, as they are before.  A deleted
    cell is given as it was stored.  ``keep_stamps`` is the archived behaviour: an update
    changes only the value.
    """
    before = stored.select(*KEYS, F.struct(*VALUE_COLUMNS[2:]).alias("before"))
    known, deleted = F.col("before").isNotNull(), F.col("op") == DELETE

    def own(column: str, new: Column) -> Column:
        return F.when(known, F.col(f"before.{column}")).otherwise(new)

    stamp = own("lastupdated", F.col("lastupdated")) if keep_stamps else F.col("lastupdated")
    return changes.join(before, KEYS, "left").select(
        *KEYS, F.when(deleted, F.col("before.value")).otherwise(F.col("value")).alias("value"),
        own("providedelsewhere", F.lit(False)).alias("providedelsewhere"),
        own("storedby", F.col("storedby")).alias("storedby"), own("created", F.col("created")).alias("created"),
        F.when(deleted, F.col("before.lastupdated")).otherwise(stamp).alias("lastupdated"),
        F.when(deleted, "delete").when(known, "update").otherwise("insert").alias("action"))


def event_touches(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Events whose stamp rises: ``programstageinstanceid, old_lastupdated,
    new_lastupdated`` for every event with an upserted stamp newer than its own."""
    newest = (changes.filter((F.col("op") == UPSERT) & F.col("lastupdated").isNotNull())
              .groupBy(PSI).agg(F.max("lastupdated").alias("new_lastupdated")))
    return (events.select(PSI, F.col("lastupdated").alias("old_lastupdated")).join(newest, PSI)
            .where("new_lastupdated > old_lastupdated").select(PSI, "old_lastupdated", "new_lastupdated").distinct())


def action_counts(cells: DataFrame, elements: DataFrame) -> DataFrame:
    """Rows that a merge inserted, updated or deleted, per target element code."""
    codes = elements.select(DE, "code").dropDuplicates([DE])
    return (cells.groupBy(DE, "action").agg(F.count("*").alias("rows"))
            .join(codes, DE, "left").select("code", "action", "rows"))
