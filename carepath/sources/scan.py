"""Load report of the tracker extracts.

For every table: rows read, rows left after collapsing exact copies, rows
with a NULL key, distinct rows whose reference is missing (orphans), and keys
held by two or more distinct rows (conflicts).  The whole report is one lazy
DataFrame, and nothing but its eight rows reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.sources.schemas import KEYS, TABLES
from carepath.sources.tracker import Tracker

METRICS = ["rows", "distinct_rows", "key_nulls", "orphans", "conflicts"]

# Table -> list of (column, referenced table, referenced key).
REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "programstage": [("programid", "program", "programid")],
    "programinstance": [("programid", "program", "programid")],
    "programstageinstance": [("programinstanceid", "programinstance", "programinstanceid"),
                             ("programstageid", "programstage", "programstageid")],
    "trackedentitydatavalue": [("programstageinstanceid", "programstageinstance",
                                "programstageinstanceid"),
                               ("dataelementid", "dataelement", "dataelementid")],
}


def with_missing(rows: DataFrame, tracker: Tracker, refs: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``missing``: whether any of a row's references names nothing."""
    missing = F.lit(False)
    for column, table, key in refs:
        keys = (tracker.table(table).select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
                .withColumn(f"found_{column}", F.lit(True)))
        rows = rows.join(keys, column, "left")
        missing = missing | F.col(f"found_{column}").isNull()
    return rows.withColumn("missing", missing)


def table_report(tracker: Tracker, table: str) -> list[DataFrame]:
    """A table's metrics as one or two rows to add up.

    Rows are sent to tasks by the first key column once; copies, keys and, where these
    are the key itself, references are counted there.  Other references are counted per
    parent before they are looked up, so that a frequent parent is one row.
    """
    rows, key, refs = tracker.table(table), KEYS[table], REFERENCES.get(table, [])
    copies = rows.repartition(key[0]).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    per_key = copies.groupBy(*key).agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
    orphans = F.sum(F.when(F.col("missing"), F.col("versions")))
    in_key = bool(refs) and {column for column, _, _ in refs} <= set(key)
    if in_key:
        per_key = with_missing(per_key, tracker, refs)
    found = [per_key.agg(
        F.sum("copies").alias("rows"), F.sum("versions").alias("distinct_rows"),
        F.sum(F.when(F.col(rows.columns[0]).isNull(), F.col("copies"))).alias("key_nulls"),
        (orphans if in_key else F.lit(0)).alias("orphans"), F.count(F.when(F.col("versions") > 1, 1)).alias("conflicts"))]
    if refs and not in_key:
        parents = rows.distinct().groupBy(*(column for column, _, _ in refs)).agg(F.count("*").alias("versions"))
        found.append(with_missing(parents, tracker, refs).agg(orphans.alias("orphans")))
    return [part.withColumn("table", F.lit(table)) for part in found]


def scan_report(tracker: Tracker) -> DataFrame:
    """One row per table: ``table, rows, distinct_rows, key_nulls, orphans, conflicts``."""
    parts = [part for table in TABLES for part in table_report(tracker, table)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    sums = union.groupBy("table").agg(*(F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in METRICS))
    place = F.array_position(F.array(*map(F.lit, TABLES)), F.col("table"))
    return sums.orderBy(place).select("table", *METRICS)


def tracker_scan(spark, root: str) -> DataFrame:
    """Read the eight extracts with their declared schemas and report on them."""
    return scan_report(Tracker.load(spark, root))
