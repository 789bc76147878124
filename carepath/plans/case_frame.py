"""One row per enrollment with everything a rule program reads.

Events of the program's stages and the cells of the elements the rules read
are unioned into one long DataFrame and reduced with a single
``groupBy(programinstanceid)`` aggregate:

* first/last event of a stage -> ``min``/``max`` of a visit-ordered struct;
* the cell on a picked event -> ``min``/``max`` of the same struct over the
  stage's cells of that element, kept only when its event *is* the picked
  event (a later event's cell is never used when the picked one lacks it);
* counts, sums, maxima and newest stamps -> conditional aggregates.

All of these combine map-side, so an enrollment that holds a large share of
the data is reduced in every task before the shuffle instead of being sorted
in one task.  The program filter is applied after the aggregate, as a join
of two tables that hold one row per enrollment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.numbers import bad_decimal, bad_integer, try_decimal, try_integer
from carepath.operators import metadata as md
from carepath.operators.events import number_events
from carepath.operators.rules import Agg, CaseState, Needs, NumberEvents, Pick, Rule, rules_needs
from carepath.sources.tracker import DE, PI, PSI, Tracker


@dataclass
class Resolved:
    program_id: int
    stage_ids: dict[str, int | None]
    element_ids: dict[str, int | None]


def resolve(tracker: Tracker, program_uid: str, needs: Needs,
            extra_codes: Sequence[str] = ()) -> Resolved:
    program = md.require(md.program_ids(tracker, [program_uid]), program_uid, "program uid")
    stages = md.stage_ids(tracker, needs.stages)
    for uid in needs.stages:
        md.require(stages, uid, "stage uid")
    codes = set(needs.codes) | set(extra_codes)
    elements = md.element_ids(tracker, codes)
    return Resolved(program, stages, elements)


def _pick_col(p: Pick) -> str:
    return f"ev_{p.which}_{_safe(p.stage)}"


def _cell_col(p: Pick, code: str) -> str:
    return f"cell_{p.which}_{_safe(p.stage)}_{_safe(code)}"


def _safe(text: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in text)


def program_enrollments(tracker: Tracker, program_id: int) -> DataFrame:
    """Distinct enrollment ids of one program."""
    return tracker.enrollments([program_id]).select(PI)


def program_enrollments_in(tracker: Tracker, program_id: int, ids: DataFrame) -> DataFrame:
    """The enrollment ids among ``ids`` that belong to the program.

    The enrollment table is streamed and ``ids`` (usually small: the
    enrollments changed since the last run) is the side a join can build on,
    so no shuffle of the whole enrollment table is needed.
    """
    pis = tracker.programinstance.filter(F.col("programid") == program_id).select(PI)
    return pis.join(ids.select(PI), PI, "left_semi").distinct()


def long_rows(tracker: Tracker, stage_ids: list[int], element_ids: list[int],
              scope: DataFrame | None = None) -> DataFrame:
    """Live events and their cells as one long table (``kind`` 0 and 1)."""
    events = tracker.events(stage_ids, live=True).select(
        PI, PSI, "programstageid", "executiondate", "lastupdated", "created")
    if scope is not None:
        events = events.join(scope.select(PI).distinct(), PI, "left_semi")
    ev_struct = F.struct(
        F.col("executiondate").isNull().alias("undated"),
        F.col("executiondate").alias("date"),
        F.col(PSI).alias("id"),
        F.col("executiondate").alias("executiondate"),
        F.col("lastupdated").alias("lastupdated"),
        F.col("created").alias("created"),
    )
    null_cell = F.lit(None).cast(
        "struct<value:string,storedby:string,created:timestamp_ntz,lastupdated:timestamp_ntz>")
    event_rows = events.select(PI, F.col("programstageid").alias("stage"), F.lit(0).alias("kind"),
                               ev_struct.alias("ev"), F.lit(None).cast("bigint").alias(DE),
                               null_cell.alias("cell"))
    if not element_ids:
        return event_rows
    values = tracker.values(element_ids).select(
        PSI, DE, "value", F.col("storedby").alias("v_storedby"),
        F.col("created").alias("v_created"), F.col("lastupdated").alias("v_lastupdated"))
    cells = values.join(events, PSI, "inner")
    value_rows = cells.select(
        PI, F.col("programstageid").alias("stage"), F.lit(1).alias("kind"), ev_struct.alias("ev"),
        F.col(DE),
        F.struct(F.col("value").alias("value"), F.col("v_storedby").alias("storedby"),
                 F.col("v_created").alias("created"),
                 F.col("v_lastupdated").alias("lastupdated")).alias("cell"))
    return event_rows.unionByName(value_rows)


def _agg_exprs(needs: Needs, res: Resolved) -> list[Column]:
    return _aggregates(frozenset(needs.picks), frozenset(needs.cells), frozenset(needs.aggs),
                       tuple(res.stage_ids.items()), tuple(res.element_ids.items()))


@lru_cache(maxsize=32)
def _aggregates(picks: frozenset, cells: frozenset, aggs: frozenset, stage_ids: tuple,
                element_ids: tuple) -> list[Column]:
    """The aggregates of a case row; kept, since building them takes many calls."""
    needs, res = Needs(picks, cells, aggs), Resolved(0, dict(stage_ids), dict(element_ids))
    kind, stage, de = F.col("kind"), F.col("stage"), F.col(DE)
    ev, cell = F.col("ev"), F.col("cell")
    value = cell.getField("value")
    exprs: list[Column] = []
    for p in sorted(needs.picks, key=lambda p: (p.stage, p.which)):
        sid = res.stage_ids[p.stage]
        cond = (kind == 0) & (stage == sid)
        fn = F.min if p.which == "first" else F.max
        exprs.append(fn(F.when(cond, ev)).alias(_pick_col(p)))
    for p, code in sorted(needs.cells, key=lambda x: (x[0].stage, x[0].which, x[1])):
        sid = res.stage_ids[p.stage]
        did = res.element_ids.get(code)
        fn = F.min if p.which == "first" else F.max
        if did is None:
            exprs.append(F.lit(None).alias("cand_" + _cell_col(p, code)))
            continue
        cond = (kind == 1) & (stage == sid) & (de == did)
        cand = F.struct(ev.getField("undated").alias("undated"), ev.getField("date").alias("date"),
                        ev.getField("id").alias("id"), cell.alias("cell"))
        exprs.append(fn(F.when(cond, cand)).alias("cand_" + _cell_col(p, code)))
    for a in sorted(needs.aggs, key=lambda a: a.name):
        if a.kind == "max_rank":
            continue
        sids = [res.stage_ids[s] for s in a.stages]
        in_stages = stage.isin(sids)
        if a.kind == "events":
            cond = (kind == 0) & in_stages
            exprs.append(F.struct(F.count(F.when(cond, 1)).alias("count"),
                                  F.max(F.when(cond, ev.getField("lastupdated"))).alias("newest"))
                         .alias(a.name))
            continue
        did = res.element_ids.get(a.code)
        cond = (kind == 1) & in_stages & (de == did) if did is not None else F.lit(False)
        if a.kind == "match":
            if a.literal is not None:
                compared = a.normalise(value) if a.normalise is not None else value
                cond = cond & (compared == F.lit(a.literal))
            exprs.append(F.struct(F.count(F.when(cond, 1)).alias("count"),
                                  F.max(F.when(cond, cell.getField("lastupdated"))).alias("newest"))
                         .alias(a.name))
        elif a.kind == "int_sum":
            exprs.append(F.struct(
                F.sum(F.when(cond, try_integer(value))).alias("total"),
                F.max(F.when(cond, cell.getField("lastupdated"))).alias("newest"),
                F.count(F.when(cond & bad_integer(value), 1)).alias("bad")).alias(a.name))
        elif a.kind == "dec_max":
            exprs.append(F.struct(
                F.max(F.when(cond, try_decimal(value))).alias("max"),
                F.count(F.when(cond & bad_decimal(value), 1)).alias("bad")).alias(a.name))
        else:
            raise ValueError(f"unknown aggregate kind {a.kind!r}")
    return exprs


def build_case_frame(tracker: Tracker, program_uid: str, rules: Sequence[Rule],
                     run_ts: Column, scope: DataFrame | None = None,
                     extra_codes: Sequence[str] = (), scope_early: bool = True
                     ) -> tuple[DataFrame, CaseState, Resolved, dict[str, DataFrame]]:
    """Build the case rows and the initial :class:`CaseState` for ``rules``.

    ``scope`` (a DataFrame with ``programinstanceid``) limits the run to some
    enrollments.  With ``scope_early`` (for small scopes, such as the
    enrollments changed since the last run) events are filtered to it before
    anything is aggregated; otherwise the per-enrollment rows are filtered
    after the aggregate, which avoids shuffling every event for a scope that
    holds nearly all enrollments.  Returns the frame, the state, the resolved ids and the numbering
    DataFrames of the program's numbering rules (by stage uid).
    """
    needs = rules_needs(rules)
    numbering = [r for r in rules if isinstance(r, NumberEvents)]
    return build_frame(tracker, program_uid, needs, run_ts, scope,
                       list(extra_codes) + [r.target_code for r in numbering],
                       [r.stage for r in numbering], scope_early)


def build_frame(tracker: Tracker, program_uid: str, needs: Needs, run_ts: Column,
                scope: DataFrame | None = None, extra_codes: Sequence[str] = (),
                numbered_stages: Sequence[str] = (), scope_early: bool = True
                ) -> tuple[DataFrame, CaseState, Resolved, dict[str, DataFrame]]:
    """Case rows for explicitly declared needs (see :func:`build_case_frame`)."""
    res = resolve(tracker, program_uid, needs, list(extra_codes))
    early = scope if scope_early else None
    if scope is None:
        groups = program_enrollments(tracker, res.program_id)
    else:
        groups = program_enrollments_in(tracker, res.program_id, scope)
    stage_list = sorted({res.stage_ids[s] for s in needs.stages})
    element_list = sorted({res.element_ids[c] for c in needs.codes
                           if res.element_ids.get(c) is not None})
    rows = long_rows(tracker, stage_list, element_list, early)
    agg = rows.groupBy(PI).agg(*_agg_exprs(needs, res))
    frame = agg.join(groups, PI, "left_semi")

    ranks: dict[str, DataFrame] = {}
    for stage in numbered_stages:
        ranked = numbered_events(tracker, res, stage, early, groups)
        ranks[stage] = ranked
        top = ranked.groupBy(PI).agg(F.max("rank").alias(Agg("max_rank", (stage,)).name))
        frame = frame.join(top, PI, "left")

    # cells on the picked event only
    post = []
    for p, code in needs.cells:
        cand = F.col("cand_" + _cell_col(p, code))
        if res.element_ids.get(code) is None:
            post.append(F.lit(None).cast(
                "struct<value:string,storedby:string,created:timestamp_ntz,"
                "lastupdated:timestamp_ntz>").alias(_cell_col(p, code)))
            continue
        pick_id = F.col(_pick_col(p)).getField("id")
        post.append(F.when(cand.getField("id") == pick_id, cand.getField("cell"))
                    .alias(_cell_col(p, code)))
    keep = [c for c in frame.columns if not c.startswith("cand_")]
    frame = frame.select(*keep, *post)

    return frame, case_state(needs, res, run_ts), res, ranks


def case_state(needs: Needs, res: Resolved, run_ts: Column) -> CaseState:
    """What rules read, as columns of the case rows."""
    return CaseState(
        events={p: F.col(_pick_col(p)) for p in needs.picks},
        cells={(p, c): F.col(_cell_col(p, c)) for p, c in needs.cells},
        aggs={a: F.col(a.name) for a in needs.aggs},
        element_ids=res.element_ids,
        stage_ids=res.stage_ids,
        run_ts=run_ts,
    )


def numbered_events(tracker: Tracker, res: Resolved, stage_uid: str,
                    scope: DataFrame | None = None,
                    groups: DataFrame | None = None) -> DataFrame:
    """Visit numbers of the live events of one stage, program enrollments only.

    ``scope`` filters the events first; ``groups`` (default: the program's
    enrollments) filters the small per-day table.
    """
    sid = res.stage_ids[stage_uid]
    events = tracker.events([sid], live=True).select(
        PI, PSI, "executiondate", "created", "lastupdated")
    if scope is not None:
        events = events.join(scope.select(PI).distinct(), PI, "left_semi")
    if groups is None:
        groups = program_enrollments(tracker, res.program_id)
    return number_events(events, groups=groups)
