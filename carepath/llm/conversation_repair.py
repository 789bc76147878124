"""Repair conversations with the fewest edits, so that user and assistant take turns.

A repaired conversation is empty, or it may open with a system turn and then has
pairs of a user and an assistant turn.  Edits are: keep a turn (free), give it the
role user or assistant (2), delete it (3), insert an empty turn (2).  A turn that is
blank, or whose role and text occurred earlier, has to go; one that breaks off, without
a closing mark at its end, costs 1 more if it stays.

What a turn may cost depends on where the conversation stands: at its start, after a
system, a user or an assistant turn.  So a turn is a min-plus matrix over these four
places, whose cells hold the least cost and the edits as a rope.  Matrices of
neighbouring turns multiply to that of both.  Conversations are alike in their
structure: Re-Pair replaces the most frequent pair of neighbouring symbols by a new
one until none repeats, and each of these rules needs its matrix only once for all
conversations at hand.

Turns are ordered by their number, null first, then by role and text.  Null texts are
empty, null roles are neither user, assistant nor system, and turns without a
conversation id form a conversation of their own.  Faults are found and texts are put
in order by Spark, outside of Python's memory; a conversation's structure takes a few
bytes a turn in one task, like the list of edits that it ends in.
"""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.scratch import saved

KEEP, GIVE_ROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: One letter a turn: its role's initial (o for others), in capitals if it breaks off; x has to go.
SYMBOLS = "xsuaoSUAO"
WHITE = " \t\n\v\f\r"
PIECE = 4096


# ---------------------------------------------------------------- ropes and matrices
# A rope is a string, or a tuple of two ropes and their joint length.
def rope_length(rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[2]


def joined(left, right):
    size = rope_length(left) + rope_length(right)
    if size <= 16:
        return rope_text(left) + rope_text(right)
    return left, right, size


def rope_text(rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(parts)


def precedes(a, b) -> bool:
    """Whether rope ``a`` spells a smaller text than ``b``; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            size = min(len(x), len(y))
            if x[:size] != y[:size]:
                return x < y
            left += [x[size:]] if len(x) > size else []
            right += [y[size:]] if len(y) > size else []
        elif isinstance(x, str) or (not isinstance(y, str) and y[2] > x[2]):
            left.append(x)
            right += (y[1], y[0])
        else:
            left += (x[1], x[0])
            right.append(y)
    return bool(right)


def times(first: dict, second: dict) -> dict:
    """Min-plus product of matrices {(from, to): (cost, rope)}; ties go to the smaller text.

    Edits of equal cost between the same places are never the beginning of one another,
    as they differ in more than insertions at the end.  So the smaller text stays smaller
    whatever follows.
    """
    found: dict = {}
    for ((a, b), (cost, rope)), c in product(first.items(), range(4)):
        if (b, c) not in second:
            continue
        more, rest = second[b, c]
        old = found.get((a, c))
        if old is None or cost + more < old[0]:
            found[a, c] = cost + more, joined(rope, rest)
        elif cost + more == old[0]:
            rope_here = joined(rope, rest)
            if precedes(rope_here, old[1]):
                found[a, c] = old[0], rope_here
    return found


def _after(place: int) -> int:
    """Where an added user or assistant turn leads."""
    return ASSISTANT if place == USER else USER


def _insertions() -> dict:
    none = {(p, p): (0, "") for p in range(4)}
    one = none | {(p, _after(p)): (INSERT, "I") for p in range(4)}
    return times(one, one)


def _turn(symbol: str) -> dict:
    """Matrix of one turn, with what may be inserted before it."""
    edits = {(p, p): (DELETE, "D") for p in range(4)}
    if symbol != "x":
        extra = CUT_SHORT if symbol.isupper() else 0
        for p in range(4):
            edits[p, _after(p)] = GIVE_ROLE + extra, "R"
        keeps = {"s": [(START, SYSTEM)], "a": [(USER, ASSISTANT)],
                 "u": [(p, USER) for p in (START, SYSTEM, ASSISTANT)]}
        for step in keeps.get(symbol.lower(), []):
            edits[step] = KEEP + extra, "K"
    return times(_insertions(), edits)


TURNS = [_turn(symbol) for symbol in SYMBOLS]


# ---------------------------------------------------------------- shared structure
def re_pair(pieces: list[np.ndarray]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Shorten sequences of symbols by rules; rule k stands for a pair and is symbol ``len(SYMBOLS) + k``."""
    ends = np.cumsum([len(p) + 1 for p in pieces])
    text = np.full(ends[-1] if len(ends) else 0, -1, np.int64)
    for piece, end in zip(pieces, ends):
        text[end - 1 - len(piece):end - 1] = piece
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        codes = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] << 32 | text[1:], -1)
        pairs, counts = np.unique(codes[codes >= 0], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        best = pairs[counts.argmax()]
        at = np.flatnonzero(codes == best)
        # In a run of one symbol every other pair counts, so that none overlap.
        runs = np.flatnonzero(np.append(True, np.diff(at) > 1))
        at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))) % 2 == 0]
        text[at] = len(SYMBOLS) + len(rules)
        rules.append((int(best >> 32), int(best & 0xFFFFFFFF)))
        text = np.delete(text, at + 1)
    cuts = np.flatnonzero(text < 0)
    return [text[a:b] for a, b in zip(np.append(0, cuts[:-1] + 1), cuts)], rules


def matrices(pieces: list[bytes]) -> dict[bytes, dict]:
    """The matrix of every distinct sequence of symbols."""
    distinct = list(set(pieces))
    symbols = np.zeros(256, np.int64)
    symbols[list(SYMBOLS.encode())] = range(len(SYMBOLS))
    short, rules = re_pair([symbols[np.frombuffer(p, np.uint8)] for p in distinct])
    known = list(TURNS)
    for left, right in rules:
        known.append(times(known[left], known[right]))
    found = {}
    for piece, rest in zip(distinct, short):
        whole = known[rest[0]]
        for symbol in rest[1:]:
            whole = times(whole, known[symbol])
        found[piece] = whole
    return found


def cheapest(whole: dict) -> tuple[int, str]:
    """Cost and edits of a conversation, given the product of its turns."""
    ends = times(whole, _insertions())
    return min((cost, rope_text(rope)) for (a, b), (cost, rope) in ends.items()
               if a == START and b in (START, ASSISTANT))


_SOLVED = "conv_id long, symbols string, cost long, audit string"


def _solve(batches):
    """Rows (conv_id, symbol) in order to one row a conversation; long ones go on over batches."""
    open_id, parts, whole = None, [], None

    def row():
        cost, audit = cheapest(whole)
        return open_id, b"".join(parts).decode(), cost, audit

    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column(0).to_pylist()
        text = "".join(batch.column(1).to_pylist()).encode()
        heads = [k for k in range(len(ids)) if not k or ids[k] != ids[k - 1]] + [len(ids)]
        cuts = [(k, min(k + PIECE, b)) for a, b in zip(heads, heads[1:]) for k in range(a, b, PIECE)]
        found, rows = matrices([text[a:b] for a, b in cuts]), []
        for a, b in cuts:
            own = found[text[a:b]]
            if whole is not None and ids[a] == open_id:
                parts.append(text[a:b])
                whole = times(whole, own)
                continue
            if whole is not None:
                rows.append(row())
            open_id, parts, whole = ids[a], [text[a:b]], own
        yield _batch(rows)
    if whole is not None:
        yield _batch([row()])


def _batch(rows) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "symbols": pa.string(), "cost": pa.int64(), "audit": pa.string()}
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def edit_steps(symbols: str, audit: str):
    """(place, turn, role) of every turn that stays: its turn's place in the input, and its new role.

    Inserted turns have no place in the input, kept ones no new role.
    """
    place, turn, out = START, 0, 0
    for edit in audit:
        if edit == "K":
            place = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[symbols[turn].lower()]
        elif edit != "D":
            place = _after(place)
        if edit != "D":
            out += 1
            yield out, None if edit == "I" else turn + 1, None if edit == "K" else ROLES[place]
        turn += edit != "I"


def _steps(batches):
    for batch in batches:
        for conversation, symbols, audit in zip(*(c.to_pylist() for c in batch.columns)):
            steps = edit_steps(symbols, audit)
            while rows := [step for _, step in zip(range(PIECE), steps)]:
                out, turn, role = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conversation] * len(rows), pa.int64()), pa.array(out, pa.int64()),
                     pa.array(turn, pa.int64()), pa.array(role, pa.string())],
                    ["conv_id", "place", "at", "new_role"])


# ---------------------------------------------------------------- the jobs
def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) in order, with their first fault.

    Adds ``at`` (from 1), ``fault`` ('blank', 'duplicate', 'truncated' or null), ``symbol``,
    ``illegal`` (the turn may not follow the one before) and ``new_turn`` (its number is a new one).
    """
    # All windows use one partitioning, so texts are shuffled once.
    own = Window.partitionBy("conv_id")
    order = own.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim("text", F.lit(WHITE))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    pair = F.concat(F.lag("initial").over(order), "initial")
    fault = (F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role",
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("copy", F.row_number().over(seen))
            .withColumn("fault", fault).withColumn("initial", known)
            .withColumn("at", F.row_number().over(order).cast("long"))
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .withColumn("new_turn", F.coalesce(F.col("turn") != F.lag("turn").over(order),
                                               F.col("turn").isNotNull()))
            .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                        .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
            .select("conv_id", "turn", "role", "text", "at", "fault", "symbol", "illegal", "new_turn"))


def cheapest_edits(marked: DataFrame) -> DataFrame:
    """(conv_id, symbols, cost, audit) of every conversation of marked turns."""
    return (marked.select("conv_id", "symbol", "at").repartition("conv_id")
            .sortWithinPartitions("conv_id", "at").select("conv_id", "symbol").mapInArrow(_solve, _SOLVED))


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the conversations after their edits."""
    steps = edits.select("conv_id", "symbols", "audit").mapInArrow(
        _steps, "conv_id long, place long, at long, new_role string")
    texts = marked.where("symbol <> 'x'").select(F.col("conv_id").alias("_conv"), F.col("at").alias("_at"),
                                                 "role", "text")
    return (steps.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at")), "left")
            .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def _digests(batches):
    """SHA-256 of each conversation's lines, one line in memory at a time."""
    current, digest = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()),
                                           pa.array([digest.hexdigest()], pa.string())], ["conv_id", "sha256"])

    for batch in batches:
        for conversation, place, line in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 1:
                if digest is not None:
                    yield done()
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
    if digest is not None:
        yield done()


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by line feeds."""
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), "text")
    return (repaired.select("conv_id", "place", line.alias("line")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "place").mapInArrow(_digests, "conv_id long, sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits, and a digest of the result.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256, also for ``conversations`` (conv_id) that have no turns.
    ``gaps`` counts the numbers between a conversation's first and last that no turn has.
    """
    marked = saved(marked_turns(turns), "marked-turns")
    edits = saved(cheapest_edits(marked), "edits")
    faults = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"))
    digests = transcript_digests(repaired_turns(marked, edits))
    parts = (conversations.select(F.col("conv_id").cast("long")).distinct()
             .unionByName(faults, True).unionByName(edits.drop("symbols"), True).unionByName(digests, True))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = hashlib.sha256().hexdigest()
    return parts.groupBy("conv_id").agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counts),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("sha256"), F.lit(nothing)).alias("repaired_sha256"))
