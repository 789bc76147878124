"""What jobs keep between runs: derived cells, event stamps, event versions and a run log.

These are ordinary Parquet tables in one folder, partitioned by run:

    <folder>/<table>/run=<run>/
    <folder>/run_log/

A run writes its rows under a name of its own, and its row in the log last.  Only
logged runs are read.  So a run that stops early leaves everything as it was, and
repeating it gives the same values.  One job writes to a folder at a time.

Events and entered values stay at the source.  A kept cell says what the source held
when it was written.  It stands as long as the source still holds that; if someone has
edited, added or removed the cell there since, the source wins.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from carepath.operators.merge import KEYS, VALUE_COLUMNS, changed_cells, event_touches
from carepath.sources.schemas import PROGRAMSTAGEINSTANCE
from carepath.sources.tracker import DE, PI, PSI, Tracker

RUN_LOG = ("run string, number long, job string, started timestamp_ntz, logged boolean, "
           "marker string, batch string, tables array<string>, whole boolean")
CELLS = ("programstageinstanceid long, dataelementid long, value string, providedelsewhere boolean, "
         "storedby string, created timestamp_ntz, lastupdated timestamp_ntz, action string, job string, "
         "source_known boolean, source_value string, source_stamp timestamp_ntz")
STAMPS = "programstageinstanceid long, old_lastupdated timestamp_ntz, new_lastupdated timestamp_ntz"
EVENTS = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PROGRAMSTAGEINSTANCE)}, version long"
PROCESSED = "programinstanceid long, events long"
SCHEMAS = {"cells": CELLS, "stamps": STAMPS, "events": EVENTS, "processed": PROCESSED}
#: A cell that its job no longer writes: the source shows through again.
RELEASED = "released"
BUCKETS = 16
#: After so many runs, one writes all kept cells anew, so that reads stay cheap.
WHOLE_AFTER = 32


def bucket() -> Column:
    """Folder of an enrollment's events, so that a few cases are read without the others."""
    return F.pmod(F.xxhash64(PI), F.lit(BUCKETS)).cast("int")


class Run:
    """One run's tables; nothing of it counts before ``finish``."""

    def __init__(self, state: KeptState, job: str):
        self.state, self.job = state, job
        self.number = max((r.number for r in state.runs()), default=0) + 1
        self.name = f"{self.number:08d}-{uuid.uuid4().hex[:12]}"
        self.tables: list[str] = []
        self.whole = False

    def write(self, table: str, rows: DataFrame, *partitions: str) -> DataFrame:
        """Write rows of this run and read them back, which also cuts their lineage."""
        path = f"{self.state.folder}/{table}/run={self.name}"
        rows.write.mode("errorifexists").partitionBy(*partitions).parquet(path)
        self.tables.append(table)
        return self.state.spark.read.schema(rows.schema).parquet(path)

    def finish(self, started: str | None = None, logged: bool = False, marker: str | None = None,
               batch: str | None = None) -> None:
        """Make the run's tables current; ``logged`` runs move the incremental mark to their start."""
        when = dt.datetime.fromisoformat(started) if started else None
        row = (self.name, self.number, self.job, when, logged, marker, batch, self.tables, self.whole)
        (self.state.spark.createDataFrame([row], RUN_LOG).coalesce(1)
         .write.mode("append").parquet(f"{self.state.folder}/run_log"))
        self.state.known_runs = self.state.known_elements = None


class KeptState:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.known_runs: list[Row] | None = None
        self.known_elements: list[Row] | None = None

    def begin(self, job: str) -> Run:
        return Run(self, job)

    def runs(self) -> list[Row]:
        """Finished runs, oldest first: one small row each."""
        if self.known_runs is None:
            try:
                log = self.spark.read.schema(RUN_LOG).parquet(f"{self.folder}/run_log")
                self.known_runs = log.orderBy("number").collect()
            except AnalysisException as problem:
                if problem.getCondition() != "PATH_NOT_FOUND":
                    raise
                self.known_runs = []
        return self.known_runs

    def rows(self, table: str) -> DataFrame | None:
        """A table's rows with their ``run``; None before any.

        Cells are read from the last run on that wrote all of them.
        """
        runs = self.runs()
        start = max((k for k, r in enumerate(runs) if r.whole), default=0) if table == "cells" else 0
        paths = [f"{self.folder}/{table}/run={r.run}" for r in runs[start:] if table in r.tables]
        if not paths:
            return None
        more = ", bucket int" if table == "events" else ""
        return (self.spark.read.schema(f"{SCHEMAS[table]}, run string{more}")
                .option("basePath", f"{self.folder}/{table}").parquet(*paths))

    # ------------------------------------------------------------- reading
    def cells(self, without: str | None = None, events: DataFrame | None = None) -> DataFrame | None:
        """The valid kept cells, of some ``events`` only if given, and not those of the job ``without``."""
        rows = self.rows("cells")
        if rows is None:
            return None
        if without is not None:
            rows = rows.where(F.col("job") != without)
        if events is not None:
            rows = rows.join(events.select(PSI), PSI, "left_semi")
        rest = [c for c in rows.columns if c not in (*KEYS, "job", "run")]
        newest = (rows.groupBy(*KEYS, "job").agg(F.max_by(F.struct("run", *rest), "run").alias("row"))
                  .where(F.col("row.action") != RELEASED))
        return (newest.groupBy(*KEYS).agg(F.max_by(F.struct("job", "row"), "row.run").alias("newest"))
                .select(*KEYS, "newest.job", *(F.col(f"newest.row.{c}").alias(c) for c in rest)))

    def written_elements(self, without: str | None = None) -> set[int]:
        """Elements of the kept cells, at most as many as are defined, and not those of the job ``without``."""
        if self.known_elements is None:
            rows = self.rows("cells")
            self.known_elements = [] if rows is None else rows.select("job", DE).distinct().collect()
        return {r[DE] for r in self.known_elements if r.job != without}

    def laid_over(self, values: DataFrame, kept: DataFrame | None) -> DataFrame:
        """Source cells with the kept ones in their place, and what the source holds now."""
        source = [F.lit(True).alias("source_known"), F.col("value").alias("source_value"),
                  F.col("lastupdated").alias("source_stamp")]
        if kept is None:
            return values.select(*VALUE_COLUMNS, *source)
        both = values.select(*VALUE_COLUMNS, F.lit(True).alias("here")).join(
            kept.select(*KEYS, F.struct(*(c for c in kept.columns if c not in KEYS)).alias("kept")), KEYS, "full_outer")
        here = F.coalesce("here", F.lit(False))
        stands = (F.col("kept").isNotNull() & (F.col("kept.source_known") == here)
                  & F.col("value").eqNullSafe(F.col("kept.source_value"))
                  & F.col("lastupdated").eqNullSafe(F.col("kept.source_stamp")))
        return (both.withColumn("stands", stands)
                .where((F.col("stands") & (F.col("kept.action") != "delete")) | (~F.col("stands") & here))
                .select(*KEYS, *(F.when(F.col("stands"), F.col(f"kept.{c}")).otherwise(F.col(c)).alias(c)
                                 for c in VALUE_COLUMNS if c not in KEYS),
                        here.alias("source_known"), F.col("value").alias("source_value"),
                        F.col("lastupdated").alias("source_stamp")))

    def over(self, source: Tracker, without: str | None = None, events: DataFrame | None = None,
             elements: Collection[int] | None = None) -> Tracker:
        """The source's tables with the kept cells, stamps, log rows and markers.

        ``events`` are the only ones in ``source``, if it was narrowed.  With ``elements``,
        the values are those of these elements only.
        """
        stored, values = source.programstageinstance, source.trackedentitydatavalue
        kept, stamps = self.cells(without, events), self.rows("stamps")
        written = self.written_elements(without)
        if elements is not None:
            values, written = values.where(F.col(DE).isin(list(elements))), written & set(elements)
        if written:
            # Cells of elements that no job wrote need no comparison with kept ones.
            ours = F.col(DE).isin(sorted(written))
            merged = self.laid_over(values.where(ours), kept.where(ours)).select(*VALUE_COLUMNS)
            values = values.where(~F.coalesce(ours, F.lit(False))).select(*VALUE_COLUMNS).unionByName(merged)
        if stamps is not None:
            raised = stamps.groupBy(PSI).agg(F.max("new_lastupdated").alias("raised"))
            stored = (stored.join(raised, PSI, "left").withColumn("lastupdated", F.greatest("lastupdated", "raised"))
                      .select(stored.columns))
        log, settings, runs = source.rule_runs, source.rule_settings, self.runs()
        starts = [r.started for r in runs if r.logged]
        if starts:
            first = (log.agg(F.max("id")).first()[0] or 0) + 1
            log = log.unionByName(self.spark.createDataFrame(list(enumerate(starts, first)), log.schema))
        markers = [(r.marker, "Done") for r in runs if r.marker]
        if markers:
            settings = settings.unionByName(self.spark.createDataFrame(markers, settings.schema))
        return source.with_tables(programstageinstance=stored, trackedentitydatavalue=values,
                                  rule_runs=log, rule_settings=settings)

    def event_versions(self, new: DataFrame | None = None) -> DataFrame:
        """All kept versions of events, with the ``new`` ones of the present run."""
        rows = self.rows("events")
        return new if rows is None else rows.drop("run") if new is None else rows.drop("run").unionByName(new)

    def event_states(self, cases: DataFrame, new: DataFrame | None = None) -> DataFrame:
        """Each event of some cases in its newest version, whenever that arrived.

        Only the folders that hold these cases are read.
        """
        touched = [r[0] for r in cases.select(bucket()).distinct().collect()]
        rows = self.event_versions(new).where(F.col("bucket").isin(touched)).join(cases.select(PI), PI, "left_semi")
        columns = [name for name in PROGRAMSTAGEINSTANCE.fieldNames() if name != PSI]
        return (rows.groupBy(PSI).agg(F.max_by(F.struct(*columns), "version").alias("row"))
                .select(PSI, "row.*").select(PROGRAMSTAGEINSTANCE.fieldNames()))


def keep_events(run: Run, changes: DataFrame, version: Column) -> DataFrame:
    """Write changed events with a number that is larger for newer versions of an event."""
    known = [F.col(f.name) if f.name in changes.columns else F.lit(None).cast(f.dataType).alias(f.name)
             for f in PROGRAMSTAGEINSTANCE]
    return run.write("events", changes.select(*known, version.cast("long").alias("version"), bucket().alias("bucket")),
                     "bucket")


def narrowed(run: Run, source: Tracker, cases: DataFrame) -> tuple[Tracker, DataFrame]:
    """The source with the events and values of some cases only, and those events.

    Rows are picked out before anything else happens to them.  The cases and their
    events are written first, so Spark knows how few they are and can send them to
    the scans instead of shuffling whole tables.
    """
    events = run.write("case_events", source.programstageinstance.join(cases.select(PI), PI, "left_semi").distinct())
    values = source.trackedentitydatavalue.join(events.select(PSI), PSI, "left_semi")
    return source.with_tables(programstageinstance=events, trackedentitydatavalue=values), events


def apply_changes(run: Run, source: Tracker, changes: DataFrame, keep_stamps: bool = False,
                  replaces: DataFrame | None = None, everything: bool = False) -> DataFrame:
    """Write what a change set does to cells and event stamps; returns the changed cells.

    An upsert of a stored cell changes its value and stamp and nothing else; with
    ``keep_stamps``, as archived rules have it, only the value, and event stamps stay too.
    Cells that the same job wrote earlier on the events ``replaces``, or on all with
    ``everything``, and doesn't write now, are released.
    """
    state, keys = run.state, changes.select(*KEYS)
    # Kept cells of other events are left out before they are grouped.
    kept, earlier = state.cells(events=changes), state.rows("cells")
    # A change set names few elements, so most cells are left out as they are read.
    elements = [r[DE] for r in changes.select(DE).distinct().collect()]
    named = source.trackedentitydatavalue.where(F.col(DE).isin(elements)).join(keys, KEYS, "left_semi").distinct()
    stored = state.laid_over(named, None if kept is None else kept.join(keys, KEYS, "left_semi"))
    now = named.select(*KEYS, F.col("value").alias("source_value"), F.col("lastupdated").alias("source_stamp"),
                       F.lit(True).alias("known"))
    cells = (changed_cells(changes, stored, keep_stamps).join(now, KEYS, "left")
             .withColumns({"job": F.lit(run.job), "source_known": F.coalesce("known", F.lit(False))}).drop("known"))
    if earlier is not None and (everything or replaces is not None):
        own = earlier.where(F.col("job") == run.job)
        if replaces is not None:
            own = own.join(replaces.select(PSI), PSI, "left_semi")
        released = own.select(*KEYS).distinct().join(keys, KEYS, "left_anti")
        cells = cells.unionByName(released.withColumns({"action": F.lit(RELEASED), "job": F.lit(run.job)}), True)
    run.whole = earlier is not None and len(state.runs()) % WHOLE_AFTER == 0
    if run.whole:
        cells = cells.unionByName(_unchanged(state, cells))
    written = run.write("cells", cells)
    if not keep_stamps:
        run.write("stamps", event_touches(state.over(source).programstageinstance, changes))
    return written.where((F.col("job") == run.job) & (F.col("action") != RELEASED))


def _unchanged(state: KeptState, cells: DataFrame) -> DataFrame:
    """Newest kept rows of every job that this run doesn't write itself."""
    rows = state.rows("cells")
    newest = Window.partitionBy(*KEYS, "job").orderBy(F.desc("run"))
    return (rows.withColumn("place", F.row_number().over(newest)).where(f"place = 1 and action <> '{RELEASED}'")
            .join(cells.select(*KEYS, "job"), [*KEYS, "job"], "left_anti").select(cells.columns))
