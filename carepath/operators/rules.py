"""Rules over a per-enrollment case row.

A program run first reduces every enrollment to one *case row* (see
:mod:`carepath.plans.case_frame`): the picked events (first or last event of
a stage), the cells recorded on those events, and aggregates over the
enrollment's cells.  A rule is a small Python object that turns the current
case row into new Column expressions:

* change entries -- one struct per target cell with the change-set columns
  ``(programstageinstanceid, dataelementid, op, value, storedby, created,
  lastupdated)``, or NULL when the rule leaves the cell alone;
* overlays -- the cells and event stamps as they are *after* the rule, so a
  later rule reads what an earlier one wrote (an upsert replaces the value, a
  delete removes the cell, a skip keeps the stored cell).

Rules never see a Python value of the data: everything stays a Column
expression, and a whole program's change entries are evaluated by Spark in
one projection over the case rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from carepath.functions import classify as C
from carepath.functions.numbers import (
    DECIMAL,
    canonical_text,
    rounded_quotient,
    strict_decimal,
    strict_integer,
)
from carepath.functions.stamps import calendar_days, newest, plus_millis

PSI = "programstageinstanceid"
DE = "dataelementid"
AUTO = "auto-generated"
UPSERT = "upsert"
DELETE = "delete"


# --------------------------------------------------------------------------
# What a rule reads
# --------------------------------------------------------------------------
@dataclass(frozen=True)
class Pick:
    """The first or last live event of a stage (by stage uid)."""

    which: str
    stage: str

    def __post_init__(self):
        if self.which not in ("first", "last"):
            raise ValueError(f"pick must be 'first' or 'last', not {self.which!r}")


def first(stage: str) -> Pick:
    return Pick("first", stage)


def last(stage: str) -> Pick:
    return Pick("last", stage)


@dataclass(frozen=True)
class Agg:
    """An aggregate over an enrollment's live events or cells.

    kind:
      ``events``    number of events in ``stages`` (``count``) and their
                    newest stamp (``newest``)
      ``match``     number of ``code`` cells in ``stages`` whose value equals
                    ``literal`` exactly (any cell when ``literal`` is None),
                    and the newest stamp among them; ``normalise``, a
                    function of the value column, is applied before comparing
      ``int_sum``   integer sum of ``code`` values, the newest cell stamp and
                    the number of values that are not integers (``bad``)
      ``dec_max``   numeric maximum of ``code`` values and ``bad``
      ``max_rank``  highest rank given by a numbering rule on ``stages``
    """

    kind: str
    stages: tuple[str, ...]
    code: str | None = None
    literal: str | None = None
    normalise: Callable[[Column], Column] | None = None

    @property
    def name(self) -> str:
        parts = [self.kind, "-".join(self.stages), self.code or "", self.literal or "*"]
        if self.normalise is not None:
            parts.append(self.normalise.__name__)
        return "agg_" + "_".join(_clean(p) for p in parts)


def _clean(text: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in text)


@dataclass
class Needs:
    picks: set[Pick] = field(default_factory=set)
    cells: set[tuple[Pick, str]] = field(default_factory=set)
    aggs: set[Agg] = field(default_factory=set)

    def merge(self, other: Needs) -> Needs:
        self.picks |= other.picks
        self.cells |= other.cells
        self.aggs |= other.aggs
        return self

    @property
    def stages(self) -> set[str]:
        out = {p.stage for p in self.picks} | {p.stage for p, _ in self.cells}
        for a in self.aggs:
            out |= set(a.stages)
        return out

    @property
    def codes(self) -> set[str]:
        return {c for _, c in self.cells} | {a.code for a in self.aggs if a.code}


# --------------------------------------------------------------------------
# The case row while a program runs
# --------------------------------------------------------------------------
class CaseState:
    """Current Column expressions of one case row, keyed by what they mean.

    Expressions that later ones repeat are given names with ``define``; ``definitions``
    lists them in order, each as a column that may use those before it.

    ``event(pick)`` is a struct ``(id, executiondate, lastupdated, created)``
    or NULL when the enrollment has no live event in the stage.
    ``cell(pick, code)`` is a struct ``(value, storedby, created,
    lastupdated)`` or NULL when the picked event holds no such cell.
    """

    def __init__(self, events: dict[Pick, Column], cells: dict[tuple[Pick, str], Column],
                 aggs: dict[Agg, Column], element_ids: dict[str, int | None],
                 stage_ids: dict[str, int | None], run_ts: Column):
        self.events = dict(events)
        self.raises: dict[Pick, list[Column]] = {p: [] for p in events}
        self.cells = dict(cells)
        self.aggs = dict(aggs)
        self.element_ids = element_ids
        self.stage_ids = stage_ids
        self.run_ts = run_ts
        self.definitions: list[Column] = []

    def define(self, expression: Column) -> Column:
        """Name an expression, so that it is planned and computed once."""
        name = f"step_{len(self.definitions)}"
        self.definitions.append(expression.alias(name))
        return F.col(name)

    # -- reads
    def event(self, pick: Pick) -> Column:
        """The picked event as read (its id and date never change in a run)."""
        return self.events[pick]

    def event_stamp(self, pick: Pick) -> Column:
        """The picked event's ``lastupdated`` after the writes so far."""
        return newest(self.events[pick].getField("lastupdated"), *self.raises[pick])

    def cell(self, pick: Pick, code: str) -> Column:
        return self.cells[(pick, code)]

    def agg(self, agg: Agg) -> Column:
        return self.aggs[agg]

    def element(self, code: str) -> int:
        de = self.element_ids.get(code)
        if de is None:
            raise KeyError(f"element code {code!r} is not defined")
        return de

    # -- writes
    def apply_write(self, target: Pick, code: str, upsert: Column, value: Column,
                    storedby: Column, created: Column, stamp: Column,
                    delete: Column | None) -> None:
        """Overlay the effect of one write on every pick of the target's stage."""
        target_id = self.event(target).getField("id")
        for pick in list(self.events):
            if pick.stage != target.stage:
                continue
            same = self.events[pick].getField("id") == target_id
            # Kept as a list of terms so every read is one greatest() over
            # them, instead of a struct rebuilt (and nested) per write.
            self.raises[pick].append(F.when(upsert & same, stamp))
        for (pick, c) in list(self.cells):
            if pick.stage != target.stage or c != code:
                continue
            old = self.cells[(pick, c)]
            same = self.event(pick).getField("id") == target_id
            new_cell = F.when(
                old.isNotNull(),
                F.struct(value.cast(StringType()).alias("value"),
                         old.getField("storedby").alias("storedby"),
                         old.getField("created").alias("created"),
                         stamp.cast(TimestampNTZType()).alias("lastupdated")),
            ).otherwise(
                F.struct(value.cast(StringType()).alias("value"),
                         storedby.cast(StringType()).alias("storedby"),
                         created.cast(TimestampNTZType()).alias("created"),
                         stamp.cast(TimestampNTZType()).alias("lastupdated")))
            expr = F.when(upsert & same, new_cell)
            if delete is not None:
                expr = expr.when(delete & same, F.lit(None))
            self.cells[(pick, c)] = self.define(expr.otherwise(old))


def change_entry(target_id: Column, de_id: int, upsert: Column, value: Column,
                 storedby: Column, created: Column, stamp: Column,
                 delete: Column | None = None) -> Column:
    """A change-set struct, or NULL when the rule leaves the cell alone."""
    def row(op: str, v, s, c, lu):
        return F.struct(
            target_id.cast(LongType()).alias(PSI),
            F.lit(de_id).cast(LongType()).alias(DE),
            F.lit(op).alias("op"),
            v.cast(StringType()).alias("value"),
            s.cast(StringType()).alias("storedby"),
            c.cast(TimestampNTZType()).alias("created"),
            lu.cast(TimestampNTZType()).alias("lastupdated"),
        )
    null = F.lit(None)
    expr = F.when(upsert, row(UPSERT, value, storedby, created, stamp))
    if delete is not None:
        expr = expr.when(delete, row(DELETE, null, null, null, null))
    return expr


# --------------------------------------------------------------------------
# Rules
# --------------------------------------------------------------------------
class Rule:
    """Base class: declare what is read, then emit change entries.

    ``needs`` lists the picked events, cells (including the target cell, for
    delete checks) and aggregates the rule reads; ``apply`` returns the
    change entries and records the rule's writes on the state.
    """

    def needs(self) -> Needs:
        raise NotImplementedError

    def apply(self, state: CaseState) -> list[Column]:
        raise NotImplementedError

    # helper shared by rules writing one cell on a picked target
    def _write(self, state: CaseState, target: Pick, code: str, upsert: Column,
               value: Column, stamp: Column, delete: Column | None = None,
               storedby: Column | None = None, created: Column | None = None) -> Column:
        storedby = storedby if storedby is not None else F.lit(AUTO)
        upsert = state.define(upsert)
        # Only where it is written: reading a malformed number fails the run.
        value, stamp = (state.define(F.when(upsert, c)) for c in (value, stamp))
        created = created if created is not None else stamp
        delete = state.define(delete) if delete is not None else None
        de = state.element(code)
        entry = change_entry(state.event(target).getField("id"), de, upsert, value,
                             storedby, created, stamp, delete)
        state.apply_write(target, code, upsert, value, storedby, created, stamp, delete)
        return entry


def _present(c: Column) -> Column:
    """A cell exists and holds a non-NULL value."""
    return c.isNotNull() & c.getField("value").isNotNull()


@dataclass(frozen=True)
class CopyValue(Rule):
    """Copy a cell from the first/last event of one stage to another event.

    Upsert with the source cell's value, author and stamps when the source
    cell holds a value; delete the target cell (where stored) when it does
    not; do nothing when either stage has no live event.
    """

    source: Pick
    source_code: str
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.source, self.target},
                     {(self.source, self.source_code), (self.target, self.target_code)})

    def apply(self, state: CaseState) -> list[Column]:
        guard = state.event(self.source).isNotNull() & state.event(self.target).isNotNull()
        src = state.cell(self.source, self.source_code)
        upsert = guard & _present(src)
        delete = guard & ~_present(src) & state.cell(self.target, self.target_code).isNotNull()
        return [self._write(state, self.target, self.target_code, upsert,
                            src.getField("value"), src.getField("lastupdated"), delete,
                            storedby=src.getField("storedby"), created=src.getField("created"))]


@dataclass(frozen=True)
class DaysBetween(Rule):
    """Calendar days from the start event to the end event, written to a target.

    The stamp is the newer of the two events' stamps as they are at this
    point of the run.  An unknown length leaves the stored value alone.
    """

    start: Pick
    end: Pick
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.start, self.end, self.target}, {(self.target, self.target_code)})

    def apply(self, state: CaseState) -> list[Column]:
        s, e = state.event(self.start), state.event(self.end)
        days = calendar_days(e.getField("executiondate"), s.getField("executiondate"))
        stamp = newest(state.event_stamp(self.start), state.event_stamp(self.end))
        upsert = s.isNotNull() & e.isNotNull() & state.event(self.target).isNotNull() \
            & days.isNotNull()
        return [self._write(state, self.target, self.target_code, upsert,
                            days.cast(StringType()), stamp)]


@dataclass(frozen=True)
class SubtractValues(Rule):
    """Value on one picked event minus value on another, as number text.

    Both values present: upsert the difference, stamped with the newer cell
    stamp.  Either missing: delete the target cell where stored.  Any
    source stage or the target missing: do nothing.
    """

    minuend: Pick
    minuend_code: str
    subtrahend: Pick
    subtrahend_code: str
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.minuend, self.subtrahend, self.target},
                     {(self.minuend, self.minuend_code),
                      (self.subtrahend, self.subtrahend_code),
                      (self.target, self.target_code)})

    def apply(self, state: CaseState) -> list[Column]:
        guard = (state.event(self.minuend).isNotNull()
                 & state.event(self.subtrahend).isNotNull()
                 & state.event(self.target).isNotNull())
        a = state.cell(self.minuend, self.minuend_code)
        b = state.cell(self.subtrahend, self.subtrahend_code)
        both = _present(a) & _present(b)
        upsert = guard & both
        delete = guard & ~both & state.cell(self.target, self.target_code).isNotNull()
        diff = strict_decimal(a.getField("value"), self.minuend_code) \
            - strict_decimal(b.getField("value"), self.subtrahend_code)
        value = F.when(upsert, canonical_text(diff.cast(DECIMAL)))
        stamp = newest(a.getField("lastupdated"), b.getField("lastupdated"))
        return [self._write(state, self.target, self.target_code, upsert, value, stamp, delete)]


@dataclass(frozen=True)
class DivideValues(Rule):
    """Value on one picked event over value on another, rounded to 6 places.

    A zero denominator gives ``'0'``; decimal denominators are accepted.
    Either value missing: delete the target cell where stored.
    """

    numerator: Pick
    numerator_code: str
    denominator: Pick
    denominator_code: str
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.numerator, self.denominator, self.target},
                     {(self.numerator, self.numerator_code),
                      (self.denominator, self.denominator_code),
                      (self.target, self.target_code)})

    def apply(self, state: CaseState) -> list[Column]:
        guard = (state.event(self.numerator).isNotNull()
                 & state.event(self.denominator).isNotNull()
                 & state.event(self.target).isNotNull())
        n = state.cell(self.numerator, self.numerator_code)
        d = state.cell(self.denominator, self.denominator_code)
        both = _present(n) & _present(d)
        upsert = guard & both
        delete = guard & ~both & state.cell(self.target, self.target_code).isNotNull()
        q = rounded_quotient(strict_decimal(n.getField("value"), self.numerator_code),
                             strict_decimal(d.getField("value"), self.denominator_code))
        value = F.when(upsert, canonical_text(q))
        stamp = newest(n.getField("lastupdated"), d.getField("lastupdated"))
        return [self._write(state, self.target, self.target_code, upsert, value, stamp, delete)]


@dataclass(frozen=True)
class SaveEventCount(Rule):
    """Number of live events in some stages, zero included, on a target event.

    Stamped with the newest of those events' stamps (NULL when none).
    """

    stages: tuple[str, ...]
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.target}, {(self.target, self.target_code)},
                     {Agg("events", self.stages)})

    def apply(self, state: CaseState) -> list[Column]:
        a = state.agg(Agg("events", self.stages))
        upsert = state.event(self.target).isNotNull()
        return [self._write(state, self.target, self.target_code, upsert,
                            a.getField("count").cast(StringType()), a.getField("newest"))]


@dataclass(frozen=True)
class FollowupCount(Rule):
    """Stored count on the target minus one, never below zero.

    Missing or NULL count: no write and no delete.
    """

    target: Pick
    count_code: str
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.target}, {(self.target, self.count_code),
                                     (self.target, self.target_code)})

    def apply(self, state: CaseState) -> list[Column]:
        n = state.cell(self.target, self.count_code)
        upsert = state.event(self.target).isNotNull() & _present(n)
        count = strict_integer(n.getField("value"), self.count_code)
        value = F.when(upsert, F.greatest(count - 1, F.lit(0)).cast(StringType()))
        return [self._write(state, self.target, self.target_code, upsert, value,
                            n.getField("lastupdated"))]


@dataclass(frozen=True)
class CountMatching(Rule):
    """Number of cells in some stages whose value equals a literal exactly.

    Written as text, ``'0'`` included, stamped with the newest matching
    cell (NULL when none match).
    """

    code: str
    stages: tuple[str, ...]
    literal: str
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.target}, {(self.target, self.target_code)},
                     {Agg("match", self.stages, self.code, self.literal)})

    def apply(self, state: CaseState) -> list[Column]:
        a = state.agg(Agg("match", self.stages, self.code, self.literal))
        upsert = state.event(self.target).isNotNull()
        return [self._write(state, self.target, self.target_code, upsert,
                            a.getField("count").cast(StringType()), a.getField("newest"))]


@dataclass(frozen=True)
class AnyMatchingFlag(Rule):
    """``'true'`` when any cell in the stages matches, else ``'false'``.

    ``literal=None`` counts every cell of the element whatever its value.
    The stamp is the newest matching cell's; NULL for ``'false'``.
    """

    code: str
    stages: tuple[str, ...]
    literal: str | None
    target: Pick
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.target}, {(self.target, self.target_code)},
                     {Agg("match", self.stages, self.code, self.literal)})

    def apply(self, state: CaseState) -> list[Column]:
        a = state.agg(Agg("match", self.stages, self.code, self.literal))
        hit = a.getField("count") > 0
        value = F.when(hit, F.lit("true")).otherwise(F.lit("false"))
        stamp = F.when(hit, a.getField("newest"))
        upsert = state.event(self.target).isNotNull()
        return [self._write(state, self.target, self.target_code, upsert, value, stamp)]


@dataclass(frozen=True)
class SessionMode(Rule):
    """Session mode from stored face-to-face and remote counts on the target.

    ``'1'`` face to face only, ``'2'`` both, ``'3'`` remote only; otherwise
    the target cell is deleted where stored.
    """

    target: Pick
    face_to_face_code: str
    remote_code: str
    target_code: str

    def needs(self) -> Needs:
        return Needs({self.target}, {(self.target, self.face_to_face_code),
                                     (self.target, self.remote_code),
                                     (self.target, self.target_code)})

    def apply(self, state: CaseState) -> list[Column]:
        t = state.cell(self.target, self.face_to_face_code)
        r = state.cell(self.target, self.remote_code)
        mode = C.session_mode(t.getField("value"), r.getField("value"))
        exists = state.event(self.target).isNotNull()
        upsert = exists & mode.isNotNull()
        delete = exists & mode.isNull() & state.cell(self.target, self.target_code).isNotNull()
        stamp = newest(t.getField("lastupdated"), r.getField("lastupdated"))
        return [self._write(state, self.target, self.target_code, upsert, mode, stamp, delete)]


@dataclass(frozen=True)
class TotalBeneficiaries(Rule):
    """Integer sum of a count element over some stages, plus one.

    With no value at all the result is ``fallback + 1`` stamped with the
    newest event of ``count_stages`` plus 100 ms (that newest stamp as it is
    at this point of the run).
    """

    code: str
    stages: tuple[str, ...]
    target: Pick
    target_code: str
    fallback: int = 1
    fallback_offset_ms: int = 100

    def needs(self) -> Needs:
        return Needs({self.target}, {(self.target, self.target_code)},
                     {Agg("int_sum", self.stages, self.code), Agg("events", self.stages)})

    def apply(self, state: CaseState) -> list[Column]:
        s = state.agg(Agg("int_sum", self.stages, self.code))
        ev = state.agg(Agg("events", self.stages))
        exists = state.event(self.target).isNotNull()
        upsert = F.when(exists & (s.getField("bad") > 0),
                        F.raise_error(F.lit(f"not an integer in {self.code}")).cast("boolean")) \
            .otherwise(exists)
        total = s.getField("total")
        value = F.when(total.isNotNull(), (total + 1).cast(StringType())) \
            .otherwise(F.lit(str(self.fallback + 1)))
        stamp = F.when(total.isNotNull(), s.getField("newest")) \
            .otherwise(plus_millis(ev.getField("newest"), self.fallback_offset_ms))
        return [self._write(state, self.target, self.target_code, upsert, value, stamp)]


@dataclass(frozen=True)
class ConditionAtExit(Rule):
    """Outcome class of a closed case (see :mod:`carepath.functions.classify`).

    Reads the highest score over ``score_stages`` and, on the target, the
    improvement rating, score change, age and consultation count.  The stamp
    is the newer of the score-change and improvement cells' stamps.
    """

    score_code: str
    score_stages: tuple[str, ...]
    target: Pick
    improvement_code: str
    change_code: str
    age_code: str
    count_code: str
    target_code: str

    def needs(self) -> Needs:
        cells = {(self.target, c) for c in (self.improvement_code, self.change_code,
                                           self.age_code, self.count_code, self.target_code)}
        return Needs({self.target}, cells, {Agg("dec_max", self.score_stages, self.score_code)})

    def apply(self, state: CaseState) -> list[Column]:
        m = state.agg(Agg("dec_max", self.score_stages, self.score_code))
        cgi_cell = state.cell(self.target, self.improvement_code)
        var_cell = state.cell(self.target, self.change_code)
        age_cell = state.cell(self.target, self.age_code)
        n_cell = state.cell(self.target, self.count_code)
        exists = state.event(self.target).isNotNull()
        upsert = F.when(m.getField("bad") > 0,
                        F.raise_error(F.lit(f"not a number in {self.score_code}")).cast("boolean")) \
            .otherwise(exists)
        result = C.condition_at_exit(
            n=strict_decimal(n_cell.getField("value"), self.count_code),
            mhos=m.getField("max"),
            cgi=strict_decimal(cgi_cell.getField("value"), self.improvement_code),
            var=strict_decimal(var_cell.getField("value"), self.change_code),
            age=strict_integer(age_cell.getField("value"), self.age_code),
        )
        value = F.when(upsert, result)
        stamp = newest(var_cell.getField("lastupdated"), cgi_cell.getField("lastupdated"))
        return [self._write(state, self.target, self.target_code, upsert, value, stamp)]


@dataclass(frozen=True)
class NumberEvents(Rule):
    """Number every live event of a stage by visit order (see ``number_events``).

    Its change rows come per event, not per case; on the case row it raises
    the stage's newest event stamp to the stamp of the highest number, as the
    numbered events' stamps are raised by the write.
    """

    stage: str
    target_code: str

    def needs(self) -> Needs:
        return Needs(aggs={Agg("events", (self.stage,)), Agg("max_rank", (self.stage,))})

    def apply(self, state: CaseState) -> list[Column]:
        key = Agg("events", (self.stage,))
        ev = state.agg(key)
        top = state.agg(Agg("max_rank", (self.stage,)))
        raised = plus_millis(ev.getField("newest"), top)
        state.aggs[key] = ev.withField("newest", F.when(top.isNotNull(), raised)
                                       .otherwise(ev.getField("newest")))
        return []


def rules_needs(rules: Iterable[Rule]) -> Needs:
    out = Needs()
    for r in rules:
        out.merge(r.needs())
    return out


def numbering_rules(rules: Sequence[Rule]) -> list[NumberEvents]:
    return [r for r in rules if isinstance(r, NumberEvents)]
