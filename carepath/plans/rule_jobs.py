"""Change-set jobs: single rules of the individual program over an extract.

Each job takes ``(spark, root)`` and returns the change set one rule (or a
group of related rules) would write, computed from the stored cells --
useful to review a rule's effect before a run.  Columns are always
``programstageinstanceid, dataelementid, op, value, storedby, created,
lastupdated``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.operators import legacy as LG
from carepath.operators.events import join_groups
from carepath.operators.scores import child_score_changes
from carepath.plans import mental_health as MH
from carepath.plans.case_frame import program_enrollments
from carepath.plans.context import JobContext, open_context
from carepath.plans.program import Program, evaluate
from carepath.plans.reports import CHILD_ITEM_NINE, CHILD_ITEMS_SUMMED
from carepath.sources.tracker import PI, PSI, Tracker


def program_of(ctx: JobContext) -> Program:
    return MH.mental_health_program(ctx.ids)


def mental_health_program(spark: SparkSession, root: str) -> DataFrame:
    """Change set of the whole individual program over every enrollment, unwritten."""
    ctx = open_context(spark, root)
    return evaluate(ctx.tracker, program_of(ctx), ctx.run_ts)


def _rules(spark: SparkSession, root: str, *steps: int) -> DataFrame:
    ctx = open_context(spark, root)
    return evaluate(ctx.tracker, program_of(ctx).subset(*steps), ctx.run_ts)


def copy_first_value(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis and categories to the closure, first assessment to the first visit."""
    return _rules(spark, root, 1, 2, 3, 4, 5, 6, 7)


def copy_last_value(spark: SparkSession, root: str) -> DataFrame:
    """Improvement from the last consultation to the closure."""
    return _rules(spark, root, 8)


def length_of_intervention(spark: SparkSession, root: str) -> DataFrame:
    """Length of intervention in days on the closure."""
    return _rules(spark, root, 9)


def subtract_values(spark: SparkSession, root: str) -> DataFrame:
    """Severity change and outcome-score change, first minus last consultation."""
    return _rules(spark, root, 10, 11)


def save_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of live consultations on the closure."""
    return _rules(spark, root, 12)


def followup_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored consultation count minus one, never below zero."""
    return _rules(spark, root, 13)


def divide_values(spark: SparkSession, root: str) -> DataFrame:
    """Mean days between sessions: stored length over stored follow-ups."""
    return _rules(spark, root, 14)


def consultations_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Face-to-face and remote consultation counts on the closure."""
    return _rules(spark, root, 15, 16)


def session_mode(spark: SparkSession, root: str) -> DataFrame:
    """Session mode from the stored face-to-face and remote counts."""
    return _rules(spark, root, 17)


def psychotropics_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether any consultation recorded psychotropic treatment."""
    return _rules(spark, root, 18)


def referred_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether any consultation recorded a psychiatric referral."""
    return _rules(spark, root, 19)


def number_events(spark: SparkSession, root: str) -> DataFrame:
    """Visit numbers of the live consultations."""
    return _rules(spark, root, 20)


def referred_internal_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether any consultation recorded a referral within the organisation."""
    return _rules(spark, root, 21)


def total_beneficiaries(spark: SparkSession, root: str) -> DataFrame:
    """New beneficiaries over consultations plus one (two when none recorded)."""
    return _rules(spark, root, 22)


def condition_at_exit(spark: SparkSession, root: str) -> DataFrame:
    """Outcome class of each closed case from its stored cells."""
    return _rules(spark, root, 23)


def subtract_single_stages(spark: SparkSession, root: str) -> DataFrame:
    """Age at the first consultation minus age at the first closure."""
    ctx = open_context(spark, root)
    prog = Program("age_difference", ctx.ids.program, (MH.age_difference_rule(ctx.ids),))
    return evaluate(ctx.tracker, prog, ctx.run_ts)


# ----------------------------------------------------------------- scores
def child_score_for(ctx: JobContext, scope: DataFrame | None = None) -> DataFrame:
    """Child outcome-score corrections on the program's consultations.

    Every consultation of a program enrollment counts, deleted ones too;
    ``scope`` (``programinstanceid``) limits the enrollments.
    """
    t = ctx.tracker
    enrollments = program_enrollments(t, ctx.program_id)
    if scope is not None:
        enrollments = enrollments.join(scope.select(PI), PI, "left_semi")
    events = join_groups(t.events([ctx.consultation]).select(PSI, PI), enrollments).select(PSI, PI)
    items = [i for i in ctx.elements(CHILD_ITEMS_SUMMED).values() if i is not None]
    known = ctx.elements([MH.AGE, CHILD_ITEM_NINE])
    return child_score_changes(
        events, t.values(), known[MH.AGE], items, known[CHILD_ITEM_NINE],
        ctx.element(MH.OUTCOME_SCORE), ctx.run_ts)


def child_score_correction(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed outcome score of each consultation of a child under 15."""
    return child_score_for(open_context(spark, root))


# ----------------------------------------------------------------- legacy
def legacy_copy_value(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis copied to every closure, deleted ones included, never deleting."""
    ctx = open_context(spark, root)
    t = ctx.tracker
    enrollments = program_enrollments(t, ctx.program_id)
    fv = t.events([ctx.first_visit]).select(PSI, PI).join(enrollments, PI, "left_semi")
    cl = t.events([ctx.closure]).select(PSI, PI).join(enrollments, PI, "left_semi")
    de = ctx.element(MH.DIAGNOSIS)
    return LG.copy_to_every_target(t.values([de]), fv, cl, de)


def legacy_copy_count(spark: SparkSession, root: str) -> DataFrame:
    """Archived counts on every closure: follow-ups and consultations."""
    ctx = open_context(spark, root)
    t = ctx.tracker
    enrollments = program_enrollments(t, ctx.program_id)
    ev = join_groups(t.events([ctx.consultation, ctx.first_visit]).select(PI, "programstageid"), enrollments)
    cl = t.events([ctx.closure]).select(PSI, PI).join(enrollments, PI, "left_semi")
    counts = {ctx.element(MH.FOLLOWUPS): [ctx.consultation],
              ctx.element(MH.CONSULTATIONS): [ctx.consultation, ctx.first_visit]}
    return LG.count_to_every_target(ev, cl, counts, ctx.run_ts)


def legacy_days_between(spark: SparkSession, root: str) -> DataFrame:
    """Archived length of intervention on every closure; fails on ambiguous cases."""
    ctx = open_context(spark, root)
    t = ctx.tracker
    enrollments = program_enrollments(t, ctx.program_id)
    fv = t.events([ctx.first_visit]).select(PSI, PI, "executiondate") \
        .join(enrollments, PI, "left_semi")
    cl = t.events([ctx.closure]).select(PSI, PI, "executiondate") \
        .join(enrollments, PI, "left_semi")
    return LG.days_to_every_target(fv, cl, ctx.element(MH.LENGTH_OF_INTERVENTION), ctx.run_ts)



def legacy_program_changes(ctx: JobContext, t: Tracker) -> DataFrame:
    """Change set of the archived program: diagnosis copy, two counts, length.

    ``t`` holds the archived site's events and values; its cases are those with
    events of the program's stages.  It fails, like the archived length rule, when
    a closed case has several first visits or closures.
    """
    fv = t.events([ctx.first_visit]).select(PSI, PI, "executiondate")
    cl = t.events([ctx.closure]).select(PSI, PI, "executiondate")
    counted = t.events([ctx.consultation, ctx.first_visit]).select(PI, "programstageid")
    dx = ctx.element(MH.DIAGNOSIS)
    counts = {ctx.element(MH.FOLLOWUPS): [ctx.consultation],
              ctx.element(MH.CONSULTATIONS): [ctx.consultation, ctx.first_visit]}
    return (LG.copy_to_every_target(t.values([dx]), fv, cl, dx)
            .unionByName(LG.count_to_every_target(counted, cl, counts, ctx.run_ts))
            .unionByName(LG.days_to_every_target(fv, cl, ctx.element(MH.LENGTH_OF_INTERVENTION),
                                                 ctx.run_ts)))
