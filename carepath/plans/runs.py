"""Batch runs that write: full refresh, incremental run, one-off backfill.

Every run follows the same shape:

1. find the enrollments to process (all, or those with an event stamped after the
   run log's high-water mark) and write that list;
2. read the source's events and values of these cases, with what other jobs keep;
3. evaluate the program into a change set and write it, which cuts lineage;
4. merge it: keep the changed cells and the raised event stamps;
5. log the run, last.

A run that stops before step 5 leaves everything as it was, and repeating it gives the
same values.  A program reads its own results as the source has them, never as an
earlier run left them.  So any chain of runs ends in the values of one full refresh.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.stamps import DEFAULT_MARK, ts_literal
from carepath.operators.merge import action_counts
from carepath.operators.rules import UPSERT, rules_needs
from carepath.plans import mental_health as MH
from carepath.plans.case_frame import program_enrollments
from carepath.plans.context import JobContext, open_context
from carepath.plans.kept import KeptState, Run, apply_changes, narrowed
from carepath.plans.program import Program, evaluate
from carepath.plans.reports import changed_since, mark_value
from carepath.plans.rule_jobs import child_score_for, legacy_program_changes
from carepath.session import job_store_dir
from carepath.sources.schemas import CHANGE_SET
from carepath.sources.tracker import DE, PI, PSI, Tracker, read_table, table_path

# Name of the marker that records the one-off score correction as done.
BACKFILL_MARKER = "MHOS_correction"
CORRECTION = "score_correction"


@dataclass
class RunResult:
    """What a run did; ``logged`` is false if it found nothing to do."""

    processed: DataFrame
    changes: DataFrame
    logged: bool


def open_job(spark: SparkSession, root: str, label: str) -> tuple[KeptState, JobContext]:
    """The kept state of a job and its context over the source's tables."""
    return KeptState(spark, job_store_dir(spark, label)), open_context(spark, root)


def recompute(run: Run, ctx: JobContext, program: Program, cases: DataFrame | None = None) -> DataFrame:
    """Evaluate a program for some cases, or all, and merge the results; returns the change set."""
    if cases is None:
        source, events = ctx.tracker, None
    else:
        source, events = narrowed(run, ctx.tracker, cases)
    read = [e for e in ctx.elements(rules_needs(program.rules).codes).values() if e is not None]
    tracker = run.state.over(source, without=program.name, events=events, elements=read)
    changes = run.write("changes", evaluate(tracker, program, ctx.run_ts, scope=cases, scope_early=False))
    # The changes name their cells, so these are looked up without picking out the cases' cells first.
    source = source.with_tables(trackedentitydatavalue=ctx.tracker.trackedentitydatavalue)
    apply_changes(run, source, changes, replaces=events, everything=cases is None)
    return changes


def refresh(state: KeptState, ctx: JobContext, program: Program, mark=None,
            log_always: bool = False) -> RunResult:
    """Recompute ``program`` for the enrollments changed at the source since ``mark``.

    ``mark=None`` reads the mark from the run log.  The run's start is logged when at
    least one enrollment was processed, or always with ``log_always``.
    """
    mark = mark_value(state.over(ctx.tracker)) if mark is None else mark
    run = state.begin(program.name)
    processed = run.write("processed", changed_since(ctx, mark))
    if processed.isEmpty() and not log_always:
        return RunResult(processed, state.spark.createDataFrame([], CHANGE_SET), False)
    changes = recompute(run, ctx, program, None if mark == DEFAULT_MARK else processed)
    run.finish(ctx.run_ts_text, logged=True)
    return RunResult(processed, changes, True)


# ----------------------------------------------------------------- jobs
def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every derived value of the individual program and log the run."""
    state, ctx = open_job(spark, root, "full_refresh")
    return refresh(state, ctx, MH.mental_health_program(ctx.ids), DEFAULT_MARK, log_always=True).processed


def incremental_run(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the enrollments changed since the run log's mark."""
    state, ctx = open_job(spark, root, "incremental_run")
    return refresh(state, ctx, MH.mental_health_program(ctx.ids)).processed


def marker_set(tracker: Tracker, name: str = BACKFILL_MARKER) -> bool:
    """Whether the settings hold a row with exactly this name."""
    return not tracker.rule_settings.filter(F.col("name") == F.lit(name)).isEmpty()


def backfill(state: KeptState, ctx: JobContext, logged: bool = False) -> DataFrame | None:
    """The one-off child score correction, with its marker; None if that is set already."""
    current = state.over(ctx.tracker, without=CORRECTION)
    if marker_set(current):
        return None
    run = state.begin(CORRECTION)
    changes = run.write("changes", child_score_for(ctx, changed_since(ctx, DEFAULT_MARK)))
    apply_changes(run, ctx.tracker, changes)
    run.finish(ctx.run_ts_text, logged=logged, marker=BACKFILL_MARKER)
    return changes


def backfill_once(spark: SparkSession, root: str) -> DataFrame:
    """Run the child score correction once; no rows when its marker is set."""
    changes = backfill(*open_job(spark, root, "backfill_once"))
    return spark.createDataFrame([], CHANGE_SET) if changes is None else changes


def correct_and_refresh(state: KeptState, ctx: JobContext, logged: bool = False) -> DataFrame | None:
    """Correct child scores, then recompute the cases that this touched; None if done before."""
    changes = backfill(state, ctx, logged)
    if changes is None:
        return None
    run = state.begin(MH.mental_health_program(ctx.ids).name)
    events = ctx.tracker.programstageinstance.select(PSI, PI)
    touched = run.write("processed", changes.select(PSI).join(events, PSI).select(PI).distinct())
    recompute(run, ctx, MH.mental_health_program(ctx.ids), touched)
    run.finish(ctx.run_ts_text)
    return touched


def backfill_then_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Correct child scores, then recompute the enrollments the correction touched."""
    touched = correct_and_refresh(*open_job(spark, root, "backfill_then_refresh"))
    return spark.createDataFrame([], "programinstanceid bigint") if touched is None else touched


# ------------------------------------------------- merge steps on their own
def _first_value_run(spark: SparkSession, root: str, label: str, op: str | None = None,
                     keep_stamps: bool = False) -> tuple[Run, DataFrame]:
    """Merge the first-value copies, or those of one kind, and return the changed cells."""
    state, ctx = open_job(spark, root, label)
    run = state.begin(label)
    program = MH.mental_health_program(ctx.ids).subset(1, 2, 3, 4, 5, 6, 7)
    changes = run.write("changes", evaluate(state.over(ctx.tracker, without=label), program, ctx.run_ts))
    if op is not None:
        changes = changes.where(F.col("op") == op)
    cells = apply_changes(run, ctx.tracker, changes, keep_stamps)
    run.finish(ctx.run_ts_text)
    return run, cells


_CELL = [PSI, DE, "value", "providedelsewhere", "storedby", "created", "lastupdated", "action"]


def upsert_values(spark: SparkSession, root: str) -> DataFrame:
    """Merge the first-value copies' upserts; return each upserted cell after the merge."""
    return _first_value_run(spark, root, "upsert_values", UPSERT)[1].select(_CELL)


def legacy_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Archived merge: values only, stamps kept, events untouched."""
    return _first_value_run(spark, root, "legacy_upsert", UPSERT, keep_stamps=True)[1].select(_CELL)


def delete_values(spark: SparkSession, root: str) -> DataFrame:
    """Remove the cells the first-value copies delete; return them as stored."""
    return (_first_value_run(spark, root, "delete_values", "delete")[1]
            .select(PSI, DE, "value", "storedby", "created", "lastupdated"))


def touch_events(spark: SparkSession, root: str) -> DataFrame:
    """Raise event stamps to the newest upserted stamp of the first-value copies."""
    run, _ = _first_value_run(spark, root, "touch_events")
    return run.state.rows("stamps").where(F.col("run") == run.name).drop("run")


def change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated and deleted rows per element, as the score correction merged them."""
    state, ctx = open_job(spark, root, "change_audit")
    backfill(state, ctx)
    return action_counts(state.rows("cells").where(F.col("job") == CORRECTION), ctx.tracker.dataelement)


def archived_tracker(spark: SparkSession, root: str, tracker: Tracker) -> Tracker:
    """The tracker with an older site's events and values in place of its own."""
    return tracker.with_tables(
        programstageinstance=read_table(spark, table_path(root, "archived_event"), "programstageinstance"),
        trackedentitydatavalue=read_table(spark, table_path(root, "archived_value"), "trackedentitydatavalue"))


def merge_legacy_program(state: KeptState, ctx: JobContext, archive: Tracker) -> DataFrame:
    """Merge the archived rules' results into an older site's values; returns the written cells."""
    run = state.begin("legacy_program")
    changes = run.write("changes", legacy_program_changes(ctx, state.over(archive, without=run.job)))
    cells = apply_changes(run, archive, changes, keep_stamps=True)
    run.finish(ctx.run_ts_text)
    return cells


def legacy_program(spark: SparkSession, root: str) -> DataFrame:
    """Archived four-rule refresh of an older site's events and values.

    Reads ``archived_event`` and ``archived_value`` and returns each written cell as it
    stands after the merge.  Stored cells take only the new value, and nothing is deleted.
    Fails, before anything counts, if a closed case has several first visits or closures.
    """
    ctx = open_context(spark, root)
    state = KeptState(spark, f"{job_store_dir(spark, 'legacy_program')}/archived-site")
    return merge_legacy_program(state, ctx, archived_tracker(spark, root, ctx.tracker)).select(_CELL)


# ------------------------------------------------------- edits without a stamp
def missed_edits(ctx: JobContext, mark) -> DataFrame:
    """Cases that no incremental run picks up although a value was edited since.

    An edit that leaves its event's stamp alone is invisible to a run that looks for
    events stamped after ``mark``.  Returns, per case without such an event, the number
    of live cells newer than all of the case's events and their newest stamp.
    """
    t = ctx.tracker
    quiet = (t.programstageinstance.groupBy(PI).agg(F.max("lastupdated").alias("newest_event"))
             .where(F.col("newest_event") <= ts_literal(mark))
             .join(program_enrollments(t, ctx.program_id), PI, "left_semi"))
    events = t.events(live=True).select(PSI, PI).join(quiet, PI)
    # Copies are collapsed after the filter, when few cells are left.
    return (t.trackedentitydatavalue.select(PSI, DE, "lastupdated").join(events, PSI)
            .where("lastupdated > newest_event").select(PI, PSI, DE, "lastupdated").distinct()
            .groupBy(PI).agg(F.count(F.lit(1)).alias("cells"), F.max("lastupdated").alias("newest")))


def missed_edits_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the cases whose newest value edit never raised an event stamp.

    The run doesn't move the mark, which must stay where it is for the incremental runs.
    """
    state, ctx = open_job(spark, root, "missed_edits_refresh")
    program = MH.mental_health_program(ctx.ids)
    run = state.begin(program.name)
    found = run.write("processed", missed_edits(ctx, mark_value(state.over(ctx.tracker))))
    recompute(run, ctx, program, found)
    run.finish(ctx.run_ts_text)
    return found


# ------------------------------------------------------------ results for analysts
#: Column of the summary, element and type; all cells are on the closure.
SUMMARY = [
    ("diagnosis", MH.DIAGNOSIS, "string"), ("category", MH.EVENT_CATEGORY, "string"),
    ("symptoms", MH.SYMPTOM_CATEGORY, "string"), ("age", MH.AGE, "bigint"),
    ("improvement", MH.IMPROVEMENT, "bigint"), ("days", MH.LENGTH_OF_INTERVENTION, "bigint"),
    ("consultations", MH.CONSULTATIONS, "bigint"), ("followups", MH.FOLLOWUPS, "bigint"),
    ("mean_gap", MH.MEAN_DAYS_BETWEEN, "double"), ("severity_change", MH.SEVERITY_CHANGE, "double"),
    ("score_change", MH.SCORE_CHANGE, "double"), ("session_mode", MH.SESSION_MODE, "string"),
    ("psychotropics", MH.UNDER_PSYCHOTROPICS, "boolean"), ("referred", MH.REFERRED, "boolean"),
    ("referred_internally", MH.REFERRED_INTERNAL, "boolean"), ("beneficiaries", MH.TOTAL_BENEFICIARIES, "bigint"),
    ("outcome", MH.CONDITION_AT_EXIT, "string"),
]


def first_closures(ctx: JobContext, tracker: Tracker) -> DataFrame:
    """(programinstanceid, programstageinstanceid, executiondate) of each case's first live closure."""
    visit = F.struct(F.col("executiondate").isNull().alias("undated"), "executiondate", PSI)
    return (tracker.events([ctx.closure], live=True)
            .join(program_enrollments(tracker, ctx.program_id), PI, "left_semi")
            .groupBy(PI).agg(F.min(visit).alias("visit")).select(PI, f"visit.{PSI}", "visit.executiondate"))


def closure_summary(spark: SparkSession, root: str) -> DataFrame:
    """One wide, typed row per closed case with all results of a fresh run of the program."""
    state, ctx = open_job(spark, root, "closure_summary")
    refresh(state, ctx, MH.mental_health_program(ctx.ids), DEFAULT_MARK, log_always=True)
    elements = ctx.elements([code for _, code, _ in SUMMARY])
    shown = [e for e in elements.values() if e is not None]
    closures = first_closures(ctx, ctx.tracker)
    cells = state.over(ctx.tracker, elements=shown).values()
    wide = (cells.join(closures.select(PSI), PSI, "left_semi").groupBy(PSI)
            .agg(*(F.max(F.when(F.col(DE) == elements[code], F.col("value"))).alias(name) for name, code, _ in SUMMARY)))
    return closures.join(wide, PSI, "left").select(
        PI, F.to_date("executiondate").alias("closed"), *(F.col(name).cast(kind) for name, _, kind in SUMMARY))
