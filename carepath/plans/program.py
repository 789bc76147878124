"""Rule programs and their evaluation into one change set.

A :class:`Program` is configuration: the program uid and an ordered list of
rules.  Running it builds the case rows once, applies the rules in order to
the case state (a later rule reads the cells and stamps an earlier one wrote,
as Column expressions), and explodes the per-case change entries into the
change set in a single projection.
Numbering rules contribute one change row per numbered event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.stamps import ts_literal
from carepath.operators.rules import AUTO, UPSERT, NumberEvents, Rule, rules_needs
from carepath.plans.case_frame import Resolved, build_case_frame, case_state
from carepath.sources.schemas import CHANGE_COLUMNS, CHANGE_SET
from carepath.sources.tracker import DE, PSI, Tracker

#: Column of the case rows that holds the run's time.
RUN_TS = "run_ts"


@dataclass(frozen=True)
class Program:
    """An ordered rule set applied to the enrollments of one program."""

    name: str
    program_uid: str
    rules: tuple[Rule, ...]

    def subset(self, *indexes: int) -> Program:
        """A program made of some of this program's rules (1-based, in order)."""
        return Program(self.name, self.program_uid, tuple(self.rules[i - 1] for i in indexes))


def empty_change_set(spark) -> DataFrame:
    return spark.createDataFrame([], CHANGE_SET)


def evaluate(tracker: Tracker, program: Program, run_ts: Column | str | None = None,
             scope: DataFrame | None = None, scope_early: bool = True) -> DataFrame:
    """The change set of ``program`` over the tracker (optionally a scope).

    One row per target cell: ``op`` is ``'upsert'`` or ``'delete'``; cells a
    rule leaves alone have no row.  ``scope`` limits the enrollments (see
    :func:`carepath.plans.case_frame.build_case_frame` for ``scope_early``).
    """
    if not isinstance(run_ts, Column):
        run_ts = ts_literal(run_ts)
    frame, _, res, ranks = build_case_frame(tracker, program.program_uid,
                                            program.rules, run_ts, scope,
                                            scope_early=scope_early)
    steps, entries = change_entries(program.rules, tuple(res.stage_ids.items()),
                                    tuple(res.element_ids.items()))

    parts: list[DataFrame] = []
    if entries:
        kept = F.filter(F.array(*entries), lambda x: x.isNotNull())
        parts.append(frame.withColumn(RUN_TS, run_ts).select("*", *steps).select(F.explode(kept).alias("c"))
                     .select(*[F.col(f"c.{n}").alias(n) for n in CHANGE_COLUMNS]))
    for rule in program.rules:
        if isinstance(rule, NumberEvents):
            de = res.element_ids.get(rule.target_code)
            if de is None:
                raise KeyError(f"element code {rule.target_code!r} is not defined")
            parts.append(number_changes(ranks[rule.stage], de))
    if not parts:
        return empty_change_set(tracker.spark)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@lru_cache(maxsize=32)
def change_entries(rules: tuple[Rule, ...], stage_ids: tuple, element_ids: tuple
                   ) -> tuple[list[Column], list[Column]]:
    """The steps that rules compute over one case row, and the change entries made of them.

    They take thousands of calls to build and depend on nothing but the arguments, so
    jobs that evaluate a program again and again share them.
    """
    needs = rules_needs(rules)
    state = case_state(needs, Resolved(0, dict(stage_ids), dict(element_ids)), F.col(RUN_TS))
    entries = [entry for rule in rules for entry in rule.apply(state)]
    return state.definitions, entries


def number_changes(ranked: DataFrame, de_id: int) -> DataFrame:
    """Change rows writing each event's visit number, stamped just after the newest."""
    return ranked.select(
        F.col(PSI).cast("bigint").alias(PSI),
        F.lit(de_id).cast("bigint").alias(DE),
        F.lit(UPSERT).alias("op"),
        F.col("rank").cast("string").alias("value"),
        F.lit(AUTO).alias("storedby"),
        F.col("stamp").alias("created"),
        F.col("stamp").alias("lastupdated"),
    )


def evaluate_rules(tracker: Tracker, program_uid: str, rules: Sequence[Rule],
                   run_ts: Column | str | None = None,
                   scope: DataFrame | None = None) -> DataFrame:
    """Change set of an ad-hoc rule list (a one-off program)."""
    return evaluate(tracker, Program("adhoc", program_uid, tuple(rules)), run_ts, scope)
