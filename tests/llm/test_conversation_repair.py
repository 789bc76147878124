"""Cheapest edits against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
from itertools import product

import pytest

from carepath.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, symbol string, cost string"


def by_search(symbols: str) -> tuple[int, str]:
    """Least (cost, edits) of all ways to reach an allowed conversation."""
    best = {"": (0, "")}

    def inserted(reached):
        for _ in range(3):
            for roles, (cost, edits) in list(reached.items()):
                more = (roles + ("a" if roles[-1:] == "u" else "u"))[-1:]
                reached[more] = min(reached.get(more, (10 ** 9, "")), (cost + 2, edits + "I"))
        return reached

    for symbol in symbols:
        new: dict = {}
        for role, (cost, edits) in inserted(dict(best)).items():
            follows, late = "a" if role == "u" else "u", symbol.isupper()
            options = [(role, cost + 3, "D")]
            if symbol != "x":
                options.append((follows, cost + 2 + late, "R"))
            if symbol.lower() == follows or (symbol.lower() == "s" and role == ""):
                options.append((symbol.lower(), cost + late, "K"))
            for to, total, edit in options:
                new[to] = min(new.get(to, (10 ** 9, "")), (total, edits + edit))
        best = new
    ends = inserted(dict(best))
    return min(ends[role] for role in ("", "a") if role in ends)


def test_every_short_conversation():
    texts = ["".join(t) for size in range(1, 5) for t in product("xsuaUo", repeat=size)]
    found = repair.matrices([t.encode() for t in texts])
    assert {t: repair.cheapest(found[t.encode()]) for t in texts} == {t: by_search(t) for t in texts}


def test_long_conversation_goes_on_over_batches(monkeypatch):
    symbols = "s" + "uaauUAxoua" * 60
    monkeypatch.setattr(repair, "PIECE", 64)
    rows = [([7] * len(part), list(part)) for part in (symbols[:250], symbols[250:])]
    batches = [repair.pa.RecordBatch.from_arrays(
        [repair.pa.array(ids, repair.pa.int64()), repair.pa.array(part)], ["conv_id", "symbol"]) for ids, part in rows]
    found = [row for batch in repair._solve(batches) for row in batch.to_pylist()]
    assert len(found) == 1 and found[0]["symbols"] == symbols
    assert (found[0]["cost"], found[0]["audit"]) == by_search(symbols)


@pytest.mark.parametrize("text", ["abab", "aaaaaaa", "abcabcab", "a", "aabbaabb"])
def test_rules_spell_the_text(text):
    symbols = repair.np.array([repair.SYMBOLS.index(c) for c in text.translate(str.maketrans("abc", "sua"))])
    (short,), rules = repair.re_pair([symbols])

    def spell(symbol):
        k = symbol - len(repair.SYMBOLS)
        return [symbol] if k < 0 else spell(rules[k][0]) + spell(rules[k][1])

    assert [s for symbol in short for s in spell(int(symbol))] == symbols.tolist()


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Good day!"),
            (2, 0, "user", "Is it late?"), (2, 2, "user", "Is it late?"), (2, 5, "assistant", "It is not"),
            (3, None, "assistant", "  "), (3, None, None, None), (None, 1, "user", "Who?"), (4, 1, "tool", "42.")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 9)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:8] for r in repair.repair_report(turns, ids).collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 4, "KDK"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                     9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "KI"), 4: (0, 0, 0, 0, 0, 3, "D")}
    marked = repair.marked_turns(turns)
    repaired = repair.repaired_turns(marked, repair.cheapest_edits(marked))
    assert [(r.role, r.text) for r in repaired.where("conv_id is null").orderBy("place").collect()] == [
        ("user", "Who?"), ("assistant", "")]
    digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(repaired).collect()}
    assert digests[2] == hashlib.sha256(b"user:Is it late?\nassistant:It is not").hexdigest()
    assert repair.repair_report(turns.where("false"), ids.where("false")).count() == 0
