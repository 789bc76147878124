"""Read-only report jobs over a tracker extract.

Each job takes ``(spark, root)`` -- ``root`` is the folder holding the
``<table>.parquet`` extracts -- and returns a DataFrame; nothing is written.
They expose the building blocks of the rule programs (lookups, event picks,
aggregates, typed reads) on the individual program's data so that each can
be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from carepath.functions import classify as CL
from carepath.functions.numbers import (
    DECIMAL,
    canonical_text,
    floor_zero,
    matches_decimal_text,
    matches_integer_text,
    rounded_quotient,
    strict_decimal,
    strict_integer,
)
from carepath.functions.stamps import DEFAULT_MARK, calendar_days, newest, plus_millis, ts_literal
from carepath.operators import events as EV
from carepath.operators import metadata as md
from carepath.plans import mental_health as MH
from carepath.plans.case_frame import (
    Resolved,
    numbered_events,
    program_enrollments,
    program_enrollments_in,
)
from carepath.plans.context import JobContext, open_context
from carepath.plans.program import number_changes
from carepath.sources.tracker import DE, PI, PSI, Tracker

# Child questionnaire items; item nine (TK_MH95) is scored against the rest.
CHILD_ITEMS = [f"TK_MH{n}" for n in range(87, 101)]
CHILD_ITEM_NINE = "TK_MH95"
CHILD_ITEMS_SUMMED = [c for c in CHILD_ITEMS if c != CHILD_ITEM_NINE]

# Elements the program reads as numbers: integers, and decimals.
INTEGER_CODES = ["TK_MH36", "TK_MH58", "TK_MH67"] + CHILD_ITEMS
DECIMAL_CODES = ["TK_MH12", "TK_MH13", "TK_MH14", "TK_MH23", "TK_MH24", "TK_MH39", "TK_MH52"]

# Target codes of the individual program, plus one that is never defined.
PROGRAM_TARGET_CODES = [
    "TK_MH1", "TK_MH5", "TK_MH6", "TK_MH10", "TK_MH11", "TK_MH12", "TK_MH13", "TK_MH14",
    "TK_MH21", "TK_MH23", "TK_MH24", "TK_MH38", "TK_MH39", "TK_MH52", "TK_MH54", "TK_MH58",
    "TK_MH61", "TK_MH68", "TK_MH72", "TK_MH73", "TK_MH74", "TK_MH75", "TK_MH76", "TK_MH77",
    "tk_mh999",
]


# ------------------------------------------------------------------ helpers
def cells_of(ctx: JobContext, code: str) -> DataFrame:
    """Distinct cells of one element (none when the code is not defined)."""
    de = ctx.elements([code])[code]
    return ctx.tracker.values([de] if de is not None else [])


def live(ctx: JobContext, stage_id: int) -> DataFrame:
    return ctx.tracker.events([stage_id], live=True)


def last_mark(tracker: Tracker) -> DataFrame:
    """One row: ``mark`` (newest dated run, or the default) and ``runs``."""
    return tracker.rule_runs.agg(
        F.coalesce(F.max("executiondate"), ts_literal(DEFAULT_MARK)).alias("mark"),
        F.count(F.lit(1)).alias("runs"))


def mark_value(tracker: Tracker):
    """The high-water mark as a Python datetime (one scalar to the driver)."""
    return last_mark(tracker).first()["mark"]


def changed_since(ctx: JobContext, mark) -> DataFrame:
    """Program enrollments with any event stamped strictly after ``mark``.

    Deleted events count; value stamps are not looked at.
    """
    stamped = ctx.tracker.programstageinstance.filter(
        F.col("lastupdated") > ts_literal(mark)).select(PI).distinct()
    return program_enrollments_in(ctx.tracker, ctx.program_id, stamped)


# ------------------------------------------------------------------ lookups
def last_run_mark(spark: SparkSession, root: str) -> DataFrame:
    """The incremental high-water mark and the number of logged runs."""
    return last_mark(Tracker.load(spark, root))


def changed_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Individual-program enrollments with an event stamped after the last mark."""
    ctx = open_context(spark, root)
    return changed_since(ctx, mark_value(ctx.tracker))


def resolve_element_codes(spark: SparkSession, root: str) -> DataFrame:
    """The program's target codes as element ids (NULL when unknown)."""
    return md.resolve_codes_frame(Tracker.load(spark, root), PROGRAM_TARGET_CODES)


def event_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Each event's enrollment and that enrollment's program."""
    t = Tracker.load(spark, root)
    ev = t.events().select(PSI, PI)
    return EV.join_groups(ev, t.enrollments().select(PI, "programid"), how="left") \
        .select(PSI, PI, "programid")


# ------------------------------------------------------- events and values
def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Live consultations with their dates and stamps."""
    ctx = open_context(spark, root)
    return live(ctx, ctx.consultation).select(PSI, PI, "executiondate", "created", "lastupdated")


def legacy_stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Every consultation event, soft-deleted ones included."""
    ctx = open_context(spark, root)
    return ctx.tracker.events([ctx.consultation]).select(
        PSI, PI, "executiondate", "lastupdated", "deleted")


def stage_values(spark: SparkSession, root: str) -> DataFrame:
    """Age cells on live consultations and closures."""
    ctx = open_context(spark, root)
    ev = ctx.tracker.events([ctx.consultation, ctx.closure], live=True) \
        .select(PSI, PI, "programstageid")
    return cells_of(ctx, MH.AGE).join(ev, PSI, "inner") \
        .select(PI, PSI, "programstageid", "value", "lastupdated")


def legacy_stage_values(spark: SparkSession, root: str) -> DataFrame:
    """Outcome-score cells on every consultation, deleted ones included."""
    ctx = open_context(spark, root)
    ev = ctx.tracker.events([ctx.consultation]).select(PSI, PI, "deleted")
    return cells_of(ctx, MH.OUTCOME_SCORE).join(ev, PSI, "inner") \
        .select(PI, PSI, "value", "storedby", "lastupdated", "deleted")


def event_values(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen child questionnaire items on every consultation."""
    ctx = open_context(spark, root)
    ids = {c: i for c, i in ctx.elements(CHILD_ITEMS).items() if i is not None}
    code_of = F.create_map(*[x for c, i in ids.items() for x in (F.lit(i), F.lit(c))])
    ev = ctx.tracker.events([ctx.consultation]).select(PSI)
    return ctx.tracker.values(list(ids.values())).join(ev, PSI, "left_semi") \
        .select(PSI, code_of[F.col(DE)].alias("code"), "value", "lastupdated")


def values_matching(spark: SparkSession, root: str) -> DataFrame:
    """Face-to-face flags equal to exactly 'true'."""
    ctx = open_context(spark, root)
    de = ctx.element(MH.FACE_TO_FACE)
    return ctx.tracker.values([de], where=F.col("value") == F.lit("true")) \
        .select(PSI, "lastupdated")


def join_event_values(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded cell of the individual program with its event and code."""
    ctx = open_context(spark, root)
    t = ctx.tracker
    ev = t.events().select(PSI, PI, "programstageid", "executiondate", "deleted")
    elements = t.dataelement.dropDuplicates([DE]).select(DE, "code")
    return (EV.join_groups(t.values().join(ev, PSI, "inner"), program_enrollments(t, ctx.program_id))
            .join(elements, DE, "inner")
            .select(PI, PSI, "programstageid", "executiondate", "deleted", DE, "code",
                    "value", "lastupdated"))


def semi_join_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Live consultations holding a psychiatric-referral cell."""
    t = Tracker.load(spark, root)
    stage = md.require(md.stage_ids(t, [MH.DEFAULT_IDS.consultation]),
                       MH.DEFAULT_IDS.consultation, "stage uid")
    de = md.element_ids(t, [MH.PSYCHIATRIC_REFERRAL])[MH.PSYCHIATRIC_REFERRAL]
    ev = t.events([stage], live=True).select(PSI, PI)
    cells = t.values([de] if de is not None else []).select(PSI)
    return ev.join(cells, PSI, "left_semi")


def first_event(spark: SparkSession, root: str) -> DataFrame:
    """Each enrollment's first live consultation (undated visits last)."""
    ctx = open_context(spark, root)
    return EV.pick_events(live(ctx, ctx.consultation), "first") \
        .select(PI, PSI, "executiondate")


def last_event(spark: SparkSession, root: str) -> DataFrame:
    """Each enrollment's last live consultation (an undated visit is last)."""
    ctx = open_context(spark, root)
    return EV.pick_events(live(ctx, ctx.consultation), "last") \
        .select(PI, PSI, "executiondate")


def _picked_cell(ctx: JobContext, which: str, code: str) -> DataFrame:
    picked = EV.pick_events(live(ctx, ctx.consultation), which).select(PI, PSI)
    return picked.join(cells_of(ctx, code), PSI, "inner") \
        .select(PI, PSI, "value", "storedby", "created", "lastupdated")


def first_event_value(spark: SparkSession, root: str) -> DataFrame:
    """Severity recorded on each enrollment's first live consultation."""
    return _picked_cell(open_context(spark, root), "first", MH.SEVERITY)


def last_event_value(spark: SparkSession, root: str) -> DataFrame:
    """Improvement recorded on each enrollment's last live consultation."""
    return _picked_cell(open_context(spark, root), "last", MH.IMPROVEMENT)


def stage_max_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each live consultation with the newest stamp of its enrollment's consultations."""
    ctx = open_context(spark, root)
    ev = live(ctx, ctx.consultation).select(PSI, PI, "lastupdated")
    return EV.newest_in_group(ev).select(PSI, PI, "case_newest")


def stage_event_date(spark: SparkSession, root: str) -> DataFrame:
    """Date of a case's single first visit and single closure, flagging several."""
    ctx = open_context(spark, root)
    ev = ctx.tracker.events([ctx.first_visit, ctx.closure]).select(
        PI, "programstageid", "executiondate")
    per = ev.groupBy(PI, "programstageid").agg(
        F.count(F.lit(1)).alias("events"), F.max("executiondate").alias("_date"))
    per = per.join(program_enrollments(ctx.tracker, ctx.program_id), PI, "left_semi")
    return per.select(PI, "programstageid", "events",
                      F.when(F.col("events") == 1, F.col("_date")).alias("executiondate"),
                      (F.col("events") > 1).alias("ambiguous"))


def calendar_days_report(spark: SparkSession, root: str) -> DataFrame:
    """Days between each live consultation's visit date and its entry."""
    ctx = open_context(spark, root)
    return live(ctx, ctx.consultation).select(
        PSI, calendar_days(F.col("created"), F.col("executiondate"))
        .cast(IntegerType()).alias("delay_days"))


# --------------------------------------------------------------- aggregates
def _per_enrollment(ctx: JobContext, agg: DataFrame, defaults: dict) -> DataFrame:
    """Left-join a per-enrollment aggregate onto every program enrollment."""
    base = program_enrollments(ctx.tracker, ctx.program_id)
    out = base.join(agg, PI, "left")
    for col, value in defaults.items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def _live_consultation_cells(ctx: JobContext, code: str) -> DataFrame:
    ev = live(ctx, ctx.consultation).select(PSI, PI)
    return cells_of(ctx, code).join(ev, PSI, "inner")


def event_count(spark: SparkSession, root: str) -> DataFrame:
    """Live consultations per enrollment with their newest stamp (0 and NULL if none)."""
    ctx = open_context(spark, root)
    counts = EV.count_events(live(ctx, ctx.consultation))
    return _per_enrollment(ctx, counts, {"n": 0}).select(PI, "n", "newest")


def closed_case_consultations(spark: SparkSession, root: str) -> DataFrame:
    """Live consultations of each closed case and their newest stamp."""
    ctx = open_context(spark, root)
    closed = live(ctx, ctx.closure).select(PI).distinct()
    counts = EV.count_events(live(ctx, ctx.consultation))
    out = _per_enrollment(ctx, counts, {"n": 0}).join(closed, PI, "left_semi")
    return out.select(PI, F.col("n").alias("consultations"), "newest")


def legacy_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Consultations, and consultations plus first visits, deleted ones included."""
    ctx = open_context(spark, root)
    ev = ctx.tracker.events([ctx.consultation, ctx.first_visit]).select(PI, "programstageid")
    counts = ev.groupBy(PI).agg(
        F.count(F.when(F.col("programstageid") == ctx.consultation, 1)).alias("consultations"),
        F.count(F.lit(1)).alias("with_first_visits"))
    return _per_enrollment(ctx, counts, {"consultations": 0, "with_first_visits": 0}) \
        .select(PI, F.col("consultations").cast(LongType()),
                F.col("with_first_visits").cast(LongType()))


def value_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of new-beneficiary counts over each case's live consultations."""
    ctx = open_context(spark, root)
    cells = _live_consultation_cells(ctx, MH.NEW_BENEFICIARIES)
    agg = cells.groupBy(PI).agg(
        F.sum(strict_integer(F.col("value"), MH.NEW_BENEFICIARIES)).alias("total"),
        F.max("lastupdated").alias("newest"))
    return _per_enrollment(ctx, agg, {}).select(PI, F.col("total").cast(LongType()), "newest")


def value_count(spark: SparkSession, root: str) -> DataFrame:
    """Face-to-face consultations ('true' exactly) per case with the newest stamp."""
    ctx = open_context(spark, root)
    cells = _live_consultation_cells(ctx, MH.FACE_TO_FACE).filter(F.col("value") == "true")
    agg = cells.groupBy(PI).agg(F.count(F.lit(1)).alias("matching"),
                                F.max("lastupdated").alias("newest"))
    return _per_enrollment(ctx, agg, {"matching": 0}).select(PI, "matching", "newest")


def value_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest outcome score on each case's live consultations, as a number."""
    ctx = open_context(spark, root)
    cells = _live_consultation_cells(ctx, MH.OUTCOME_SCORE)
    agg = cells.groupBy(PI).agg(
        F.max(strict_decimal(F.col("value"), MH.OUTCOME_SCORE)).alias("mhos"))
    return _per_enrollment(ctx, agg, {}).select(PI, F.col("mhos").cast(DECIMAL))


def item_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per consultation: the thirteen child items (not item nine), floored at 0."""
    ctx = open_context(spark, root)
    ids = [i for i in ctx.elements(CHILD_ITEMS_SUMMED).values() if i is not None]
    ev = ctx.tracker.events([ctx.consultation]).select(PSI)
    cells = ctx.tracker.values(ids).join(ev, PSI, "left_semi")
    agg = cells.groupBy(PSI).agg(
        F.sum(strict_decimal(F.col("value"), "child items")).alias("_sum"),
        F.max("lastupdated").alias("_newest"))
    out = ev.join(agg, PSI, "left")
    score = floor_zero(F.coalesce(F.col("_sum"), F.lit(0))).cast(DECIMAL)
    return out.select(PSI, score.alias("score"),
                      F.coalesce(F.col("_newest"), ctx.run_ts).alias("stamp"))


# ------------------------------------------------------------ typed values
def typed_values(spark: SparkSession, root: str) -> DataFrame:
    """Outcome scores read as numbers and written back as canonical text."""
    ctx = open_context(spark, root)
    cells = cells_of(ctx, MH.OUTCOME_SCORE).filter(F.col("value").isNotNull())
    number = strict_decimal(F.col("value"), MH.OUTCOME_SCORE)
    return cells.select(PSI, "value", number.alias("number"),
                        canonical_text(number).alias("canonical"))


def _closure_cells(ctx: JobContext, codes: list[str]) -> DataFrame:
    """One row per live closure with one struct column per requested code."""
    ids = ctx.elements(codes)
    ev = live(ctx, ctx.closure).select(PSI)
    wanted = [i for i in ids.values() if i is not None]
    cells = ctx.tracker.values(wanted).join(ev, PSI, "left_semi")
    per = cells.groupBy(PSI).agg(*[
        F.max(F.when(F.col(DE) == i, F.struct("value", "lastupdated"))).alias(c)
        for c, i in ids.items() if i is not None])
    out = ev.join(per, PSI, "left")
    for c, i in ids.items():
        if i is None:
            out = out.withColumn(c, F.lit(None).cast("struct<value:string,lastupdated:timestamp_ntz>"))
    return out


def value_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Follow-ups and mean days between sessions from a closure's stored cells."""
    ctx = open_context(spark, root)
    codes = [MH.CONSULTATIONS, MH.LENGTH_OF_INTERVENTION, MH.FOLLOWUPS]
    cc = _closure_cells(ctx, codes)
    n = strict_decimal(F.col(MH.CONSULTATIONS).getField("value"), MH.CONSULTATIONS)
    length = strict_decimal(F.col(MH.LENGTH_OF_INTERVENTION).getField("value"),
                            MH.LENGTH_OF_INTERVENTION)
    f = strict_decimal(F.col(MH.FOLLOWUPS).getField("value"), MH.FOLLOWUPS)
    followups = floor_zero(n - 1)
    return cc.select(PSI, canonical_text(followups.cast(DECIMAL)).alias("followups"),
                     canonical_text(rounded_quotient(length, f)).alias("mean_gap"))


def stamp_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Newest of two input stamps, plus 100 ms, and the run time as default."""
    ctx = open_context(spark, root)
    cc = _closure_cells(ctx, [MH.SCORE_CHANGE, MH.IMPROVEMENT])
    stamp = newest(F.col(MH.SCORE_CHANGE).getField("lastupdated"),
                   F.col(MH.IMPROVEMENT).getField("lastupdated"))
    return cc.select(PSI, stamp.alias("newest"), plus_millis(stamp, 100).alias("plus_100ms"),
                     F.coalesce(stamp, ctx.run_ts).alias("or_run"))


def classify_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each live closure's score change is a gain for the patient's age."""
    ctx = open_context(spark, root)
    cc = _closure_cells(ctx, [MH.SCORE_CHANGE, MH.AGE])
    var = strict_decimal(F.col(MH.SCORE_CHANGE).getField("value"), MH.SCORE_CHANGE)
    age = strict_integer(F.col(MH.AGE).getField("value"), MH.AGE)
    return cc.select(PSI, CL.score_gain(var, age).alias("gain"))


def malformed_numeric_values(spark: SparkSession, root: str) -> DataFrame:
    """Cells the program reads as numbers that would not parse."""
    ctx = open_context(spark, root)
    t = ctx.tracker
    ints = {i for i in ctx.elements(INTEGER_CODES).values() if i is not None}
    decs = {i for i in ctx.elements(DECIMAL_CODES).values() if i is not None}
    codes = {**ctx.elements(INTEGER_CODES), **ctx.elements(DECIMAL_CODES)}
    code_of = F.create_map(*[x for c, i in codes.items() if i is not None
                             for x in (F.lit(i), F.lit(c))])
    cells = t.values(sorted(ints | decs), where=F.col("value").isNotNull())
    ok = F.when(F.col(DE).isin(sorted(ints)), matches_integer_text("value")) \
        .otherwise(matches_decimal_text("value"))
    bad = cells.filter(~ok)
    ev = t.events().select(PSI, PI)
    scoped = bad.join(ev, PSI, "inner").join(program_enrollments(t, ctx.program_id), PI,
                                             "left_semi")
    return scoped.select(PSI, DE, code_of[F.col(DE)].alias("code"), "value")


# ------------------------------------------------------------ pairings
def align_stages(spark: SparkSession, root: str) -> DataFrame:
    """First visit paired with the first closure, with the diagnosis cell."""
    ctx = open_context(spark, root)
    fv = EV.pick_events(live(ctx, ctx.first_visit), "first").select(
        PI, F.col(PSI).alias("source_event"))
    cl = EV.pick_events(live(ctx, ctx.closure), "first").select(
        PI, F.col(PSI).alias("target_event"))
    pairs = fv.join(cl, PI, "inner").join(program_enrollments(ctx.tracker, ctx.program_id),
                                          PI, "left_semi")
    dx = cells_of(ctx, MH.DIAGNOSIS).select(F.col(PSI).alias("source_event"),
                                            F.col("value").alias("diagnosis"))
    return pairs.join(dx, "source_event", "left").select(PI, "source_event", "target_event",
                                                         "diagnosis")


def days_between_stages(spark: SparkSession, root: str) -> DataFrame:
    """Days from the first visit to the first closure, with the newer event stamp."""
    ctx = open_context(spark, root)
    fv = EV.pick_events(live(ctx, ctx.first_visit), "first").select(
        PI, F.col("executiondate").alias("_start"), F.col("lastupdated").alias("_start_lu"))
    cl = EV.pick_events(live(ctx, ctx.closure), "first").select(
        PI, F.col("executiondate").alias("_end"), F.col("lastupdated").alias("_end_lu"))
    pairs = fv.join(cl, PI, "inner").join(program_enrollments(ctx.tracker, ctx.program_id),
                                          PI, "left_semi")
    return pairs.select(PI, calendar_days(F.col("_end"), F.col("_start"))
                        .cast(IntegerType()).alias("days"),
                        newest(F.col("_start_lu"), F.col("_end_lu")).alias("stamp"))


def number_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Visit numbers of each case's live consultations, as change rows."""
    ctx = open_context(spark, root)
    res = Resolved(ctx.program_id, {ctx.ids.consultation: ctx.consultation},
                   ctx.elements([MH.CONSULTATION_NUMBER]))
    ranked = numbered_events(ctx.tracker, res, ctx.ids.consultation)
    return number_changes(ranked, ctx.element(MH.CONSULTATION_NUMBER))


def outcome_report(spark: SparkSession, root: str) -> DataFrame:
    """Closed cases by closing month and condition at exit, with mean length and visits.

    Each case counts once, by its first live closure, with the results stored there.
    """
    ctx = open_context(spark, root)
    closures = EV.pick_events(
        live(ctx, ctx.closure).join(program_enrollments(ctx.tracker, ctx.program_id), PI, "left_semi"),
        "first").select(PSI, F.trunc("executiondate", "month").alias("month"))
    ids = ctx.elements([MH.CONDITION_AT_EXIT, MH.LENGTH_OF_INTERVENTION, MH.CONSULTATIONS])
    outcome, length, visits = (F.max(F.when(F.col(DE) == F.lit(de), F.col("value"))) for de in ids.values())
    results = ctx.tracker.values([de for de in ids.values() if de is not None]).groupBy(PSI).agg(
        outcome.alias("outcome"), length.alias("days"), visits.alias("visits"))
    return closures.join(results, PSI, "left").groupBy("month", "outcome").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(strict_decimal("days", "length of intervention").cast("double")).alias("mean_days"),
        F.avg(strict_decimal("visits", "consultations").cast("double")).alias("mean_consultations"))
