"""Results that depend on edited values, recomputed without the rest of the program.

A rule reads cells of some stages and writes one of another.  Following reads and writes
from an element that staff enter leads to all results that rest on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.stamps import ts_literal
from carepath.operators import metadata as md
from carepath.operators.rules import NumberEvents, Rule
from carepath.plans import mental_health as MH
from carepath.plans.context import JobContext, open_context
from carepath.plans.program import Program, evaluate
from carepath.plans.reports import mark_value
from carepath.sources.tracker import DE, PI, PSI

#: A stage's uid and an element's code.
Cell = tuple[str, str]


def writes(rule: Rule) -> Cell:
    return (rule.stage if isinstance(rule, NumberEvents) else rule.target.stage), rule.target_code


def reads(rule: Rule) -> set[Cell]:
    """Cells that a rule's result rests on; it also looks at its target, to know if there is one."""
    needs = rule.needs()
    found = {(pick.stage, code) for pick, code in needs.cells}
    found |= {(stage, agg.code) for agg in needs.aggs if agg.code for stage in agg.stages}
    return found - {writes(rule)}


def dependants(program: Program) -> dict[Cell, set[Cell]]:
    """For each entered cell that the program reads: the results that rest on it, also through others."""
    rests_on: dict[Cell, set[Cell]] = {}
    for rule in program.rules:
        direct = reads(rule)
        rests_on[writes(rule)] = direct.union(*(rests_on.get(cell, set()) for cell in direct))
    inputs = set().union(*rests_on.values()) - set(rests_on)
    return {cell: {result for result, below in rests_on.items() if cell in below} for cell in inputs}


def rules_behind(program: Program, results: set[Cell]) -> Program:
    """The program's rules that write some results, and those whose results they read."""
    needed, kept = set(results), []
    for rule in reversed(program.rules):
        if writes(rule) in needed:
            kept.insert(0, rule)
            needed |= reads(rule)
    return Program(program.name, program.program_uid, tuple(kept))


def edited_cells(ctx: JobContext, inputs: list[Cell], mark) -> DataFrame:
    """(programinstanceid, stage, dataelementid, cells): edits of live events' cells since the mark."""
    elements, stages = ctx.elements([code for _, code in inputs]), md.stage_ids(ctx.tracker, {s for s, _ in inputs})
    pairs = [F.struct(F.lit(stages[s]).cast("long"), F.lit(elements[c]).cast("long"))
             for s, c in inputs if elements[c] is not None]
    # Edited values are few: they are picked out before copies are collapsed and events are joined.
    edited = (ctx.tracker.trackedentitydatavalue.where(F.col("lastupdated") > ts_literal(mark))
              .where(F.col(DE).isin([e for e in elements.values() if e is not None])).select(PSI, DE).distinct())
    events = ctx.tracker.programstageinstance.where("not deleted").select(PSI, PI, "programstageid")
    return (events.join(edited, PSI).distinct()
            .where(F.struct(F.col("programstageid"), F.col(DE)).isin(pairs))
            .groupBy(PI, F.col("programstageid").alias("stage"), DE).agg(F.count("*").alias("cells")))


def affected_results(spark: SparkSession, root: str) -> DataFrame:
    """Results that value edits since the last run affect, with the number of edits behind each.

    Only the cases with edits are read, and only the rules behind those results run.
    """
    ctx = open_context(spark, root)
    program = MH.mental_health_program(ctx.ids)
    below = dependants(program)
    edits = edited_cells(ctx, sorted(below), mark_value(ctx.tracker))
    stages = md.stage_ids(ctx.tracker, {s for s, _ in below})
    codes = ctx.elements({code for cell, results in below.items() for _, code in {cell, *results}})
    seen = {tuple(r) for r in edits.select("stage", DE).distinct().collect()}
    touched = {cell: results for cell, results in below.items() if (stages[cell[0]], codes[cell[1]]) in seen}
    links = spark.createDataFrame(
        [(stages[s], codes[c], codes[result]) for (s, c), results in touched.items() for _, result in results],
        "stage long, dataelementid long, result long")
    counts = (edits.join(F.broadcast(links), ["stage", DE]).groupBy(PI, F.col("result").alias(DE))
              .agg(F.sum("cells").alias("edits")))
    if not touched:
        return counts.select(F.lit(0).cast("long").alias(PSI), DE, F.lit("").alias("op"), F.lit("").alias("value"), "edits")
    cases = edits.select(PI).distinct()
    changes = evaluate(ctx.tracker, rules_behind(program, set().union(*touched.values())), ctx.run_ts, scope=cases)
    events = ctx.tracker.programstageinstance.join(cases, PI, "left_semi").select(PSI, PI).distinct()
    return (changes.join(events, PSI).join(counts, [PI, DE]).select(PSI, DE, "op", "value", "edits"))
