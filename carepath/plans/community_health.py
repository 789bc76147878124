"""A site's own program for community health cases.

It shows how a program is put together outside the shipped one: generic rules with
the site's stages and element codes, and :class:`AnsweredFlag`, a rule that the site
wrote itself from the public parts of :mod:`carepath.operators.rules`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.rules import (
    Agg,
    CaseState,
    DivideValues,
    Needs,
    NumberEvents,
    Pick,
    Rule,
    SaveEventCount,
    SubtractValues,
    first,
    last,
)
from carepath.plans.context import open_context
from carepath.plans.program import Program, evaluate

PROGRAM = "Ry5uHd1Ka9z"
SCREENING = "Qr1sTu3VwXy"
HOME_VISIT = "Za5bCd7EfGh"


def folded(value: Column) -> Column:
    """Text in lower case without surrounding white space."""
    return F.regexp_replace(F.lower(value), r"^\s+|\s+$", "")


@dataclass(frozen=True)
class AnsweredFlag(Rule):
    """``'true'`` if any cell of the stage gives the answer, however it is spelled.

    The stamp is the newest matching cell's; NULL for ``'false'``.
    """

    code: str
    stage: str
    answer: str
    target: Pick
    target_code: str

    def matches(self) -> Agg:
        return Agg("match", (self.stage,), self.code, self.answer, folded)

    def needs(self) -> Needs:
        return Needs({self.target}, {(self.target, self.target_code)}, {self.matches()})

    def apply(self, state: CaseState) -> list[Column]:
        found = state.agg(self.matches())
        value = F.when(found.getField("count") > 0, "true").otherwise("false")
        return [self._write(state, self.target, self.target_code, state.event(self.target).isNotNull(),
                            value, found.getField("newest"))]


COMMUNITY_HEALTH = Program("community_health", PROGRAM, (
    SaveEventCount((HOME_VISIT,), first(SCREENING), "TK_MH58"),
    SubtractValues(first(HOME_VISIT), "CH_01", last(HOME_VISIT), "CH_01", first(SCREENING), "TK_MH38"),
    DivideValues(first(SCREENING), "TK_MH38", first(SCREENING), "TK_MH58", first(SCREENING), "TK_MH23"),
    AnsweredFlag("CH_03", HOME_VISIT, "yes", first(SCREENING), "TK_MH73"),
    NumberEvents(HOME_VISIT, "TK_MH76"),
))


def custom_program(spark: SparkSession, root: str) -> DataFrame:
    """Change set of the community health program over every enrollment, unwritten."""
    ctx = open_context(spark, root)
    return evaluate(ctx.tracker, COMMUNITY_HEALTH, ctx.run_ts)
