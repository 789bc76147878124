"""Hand-traced cases of the individual program.

All cases live in one made-up extract (each under its own enrollment and
event ids) so the program is evaluated once for the whole module.  Dates are
in January 2024; unless a case says otherwise, every event and cell is
created and stamped at 12:00 on its event's day.
"""

from __future__ import annotations

import datetime as dt

import pytest
from builder import C, F, X, TrackerBuilder, day

from carepath.plans import mental_health as MH
from carepath.plans.program import evaluate
from carepath.sources.tracker import Tracker

RUN_TS = "2025-04-01 00:00:00"
MS = dt.timedelta(milliseconds=1)


def golden(b: TrackerBuilder) -> None:
    b.enrollment(1000)
    b.event(11, 1000, F, day(1))
    b.value(11, 5, "F32")
    b.value(11, 6, "2")
    b.event(12, 1000, C, day(1))
    for n, v in ((10, "1"), (11, "1"), (12, "20"), (13, "5"), (53, "true")):
        b.value(12, n, v)
    b.event(13, 1000, C, day(8))
    for n, v in ((12, "16"), (17, "true"), (53, "false"), (61, "2.1"), (67, "2")):
        b.value(13, n, v)
    b.event(14, 1000, C, day(10), deleted=True)
    for n, v in ((12, "99"), (53, "true"), (67, "9")):
        b.value(14, n, v)
    b.event(15, 1000, C, day(15))
    for n, v in ((12, "11"), (13, "2"), (14, "2"), (53, "true")):
        b.value(15, n, v)
    b.event(16, 1000, X, day(22))
    b.value(16, 1, "stale")
    b.value(16, 36, "30")


GOLDEN_EXPECTED = {
    (11, 10): ("upsert", "1", day(1)), (11, 11): ("upsert", "1", day(1)),
    (11, 13): ("upsert", "5", day(1)),
    (12, 76): ("upsert", "1", day(15) + MS), (13, 76): ("upsert", "2", day(15) + 2 * MS),
    (15, 76): ("upsert", "3", day(15) + 3 * MS),
    (16, 5): ("upsert", "F32", day(1)), (16, 6): ("upsert", "2", day(1)),
    (16, 68): ("upsert", "3", day(8)), (16, 72): ("upsert", "true", day(8)),
    (16, 73): ("upsert", "true", day(8)), (16, 74): ("upsert", "1", day(8)),
    (16, 77): ("upsert", "true", day(8)),
    (16, 14): ("upsert", "2", day(15)), (16, 21): ("upsert", "2", day(15)),
    (16, 38): ("upsert", "3", day(15)), (16, 39): ("upsert", "9", day(15)),
    (16, 52): ("upsert", "2", day(15)), (16, 54): ("upsert", "2", day(15)),
    (16, 58): ("upsert", "3", day(15)), (16, 75): ("upsert", "2", day(15)),
    (16, 23): ("upsert", "10.5", day(22)), (16, 24): ("upsert", "21", day(22)),
    (16, 1): ("delete", None, None),
}


def edge_cases(b: TrackerBuilder) -> None:
    # 2000: an undated consultation without a score counts as last
    b.enrollment(2000)
    b.event(2001, 2000, C, day(2))
    b.value(2001, 12, "20")
    b.event(2002, 2000, C, None, created=day(3))
    b.event(2003, 2000, X, day(9))
    b.value(2003, 39, "99")
    # 2100: tied consultations share a number
    b.enrollment(2100)
    b.event(2101, 2100, C, day(2), created=day(2))
    b.event(2102, 2100, C, day(2), created=day(2))
    b.event(2103, 2100, C, day(5))
    # 2200: one consultation with a first visit and a closure
    b.enrollment(2200)
    b.event(2201, 2200, F, day(1))
    b.event(2202, 2200, C, day(2))
    b.value(2202, 12, "10")
    b.event(2203, 2200, X, day(5))
    # 2300: a closure with no consultation
    b.enrollment(2300)
    b.event(2301, 2300, F, day(1))
    b.event(2302, 2300, X, day(5))
    b.value(2302, 54, "1")
    # 2400: no first visit, stored length 99, four consultations
    b.enrollment(2400)
    for i, d in enumerate((1, 3, 5, 7), start=1):
        b.event(2400 + i, 2400, C, day(d))
    b.event(2409, 2400, X, day(10))
    b.value(2409, 24, "99")
    # 2500: two live closures
    b.enrollment(2500)
    b.event(2501, 2500, F, day(1))
    b.event(2502, 2500, X, day(9))
    b.event(2503, 2500, X, day(7))
    # 2600: a deleted closure and a live one
    b.enrollment(2600)
    b.event(2601, 2600, F, day(1))
    b.event(2602, 2600, C, day(2))
    b.event(2603, 2600, X, day(3), deleted=True)
    b.event(2604, 2600, X, day(8))
    # 2700: no closure
    b.enrollment(2700)
    b.event(2701, 2700, F, day(1))
    b.event(2702, 2700, C, day(2))
    for n, v in ((10, "1"), (11, "2"), (13, "4"), (61, "1")):
        b.value(2702, n, v)
    # 2800: closure dated before the first visit
    b.enrollment(2800)
    b.event(2801, 2800, F, day(10))
    b.event(2802, 2800, X, day(4))
    # 2900 and 2950: no outcome score at all / scores of 0, last improvement 2
    for base, scores in ((2900, (None, None)), (2950, ("0", "0"))):
        b.enrollment(base)
        b.event(base + 1, base, C, day(2))
        b.event(base + 2, base, C, day(3))
        b.value(base + 2, 14, "2")
        for psi, s in zip((base + 1, base + 2), scores):
            if s is not None:
                b.value(psi, 12, s)
        b.event(base + 3, base, X, day(9))
    # 3000..3300: score change and age around the gain thresholds
    for base, change, age in ((3000, "3", "15"), (3100, "4", "15"), (3200, "6", "14"),
                              (3300, "7", "14")):
        b.enrollment(base)
        b.event(base + 1, base, C, day(2))
        b.value(base + 1, 12, change)
        b.event(base + 2, base, C, day(3))
        b.value(base + 2, 12, "0")
        b.event(base + 3, base, X, day(9))
        b.value(base + 3, 36, age)
    # 3400: length 10 over 3 follow-ups
    b.enrollment(3400)
    b.event(3401, 3400, F, day(1))
    for i, d in enumerate((2, 4, 6, 8), start=2):
        b.event(3400 + i, 3400, C, day(d))
    b.event(3409, 3400, X, day(11))
    # 3500: an enrollment of another program is ignored
    b.enrollment(3500, program=82)
    b.event(3501, 3500, 511, day(2))


@pytest.fixture(scope="module")
def changes(spark, tmp_path_factory):
    b = TrackerBuilder()
    golden(b)
    edge_cases(b)
    root = str(tmp_path_factory.mktemp("golden"))
    b.write(spark, root)
    rows = evaluate(Tracker.load(spark, root), MH.mental_health_program(), RUN_TS).collect()
    out = {}
    for r in rows:
        key = (r.programstageinstanceid, (r.dataelementid - 30000) // 37)
        assert key not in out, f"cell written twice: {key}"
        out[key] = (r.op, r.value, r.lastupdated)
    return out


def of(changes, lo, hi):
    return {k: v for k, v in changes.items() if lo <= k[0] < hi}


def test_golden_enrollment(changes):
    assert of(changes, 11, 17) == GOLDEN_EXPECTED


def test_undated_last_consultation_without_score(changes):
    assert changes[(2003, 39)] == ("delete", None, None)


def test_tied_consultations_share_a_number(changes):
    assert [changes[(i, 76)][1] for i in (2101, 2102, 2103)] == ["1", "1", "3"]


def test_single_consultation_case(changes):
    assert changes[(2203, 52)][1] == "0"
    assert changes[(2203, 23)][1] == "0"
    assert changes[(2203, 21)][1] == "3"


def test_closure_without_consultation(changes):
    assert changes[(2302, 58)] == ("upsert", "0", None)
    assert changes[(2302, 68)] == ("upsert", "2", None)
    assert changes[(2302, 54)] == ("delete", None, None)
    assert changes[(2302, 21)][1] == "1"


def test_no_first_visit_keeps_stored_length(changes):
    assert (2409, 24) not in changes
    assert changes[(2409, 23)][1] == "33"


def test_two_live_closures_write_the_earlier(changes):
    assert {psi for psi, _ in of(changes, 2500, 2600)} == {2503}


def test_deleted_closure_is_not_a_target(changes):
    assert changes[(2604, 23)][0] == "upsert"
    assert not of(changes, 2603, 2604)


def test_no_closure_writes_only_first_visit_and_numbers(changes):
    assert set(of(changes, 2700, 2800)) == {(2701, 10), (2701, 11), (2701, 13), (2701, 61),
                                             (2702, 76)}


def test_closure_before_first_visit_gives_negative_length(changes):
    assert changes[(2802, 24)][1] == "-6"


def test_missing_scores_miss_the_improvement_branch(changes):
    assert changes[(2903, 21)][1] == "1"
    assert changes[(2953, 21)][1] == "2"


@pytest.mark.parametrize("base, expected", [(3000, "1"), (3100, "2"), (3200, "1"), (3300, "2")])
def test_age_thresholds_of_the_gain(changes, base, expected):
    assert changes[(base + 3, 21)][1] == expected


def test_mean_gap_rounds_to_six_places(changes):
    assert changes[(3409, 24)][1] == "10"
    assert changes[(3409, 23)][1] == "3.333333"


def test_other_programs_are_ignored(changes):
    assert not of(changes, 3500, 3600)


def test_malformed_number_fails_the_run(spark, tmp_path):
    # 'abc' is a deliberately malformed count, made up for the test.
    b = TrackerBuilder()
    b.enrollment(1)
    b.event(1, 1, C, day(2))
    b.value(1, 67, "abc")
    b.event(2, 1, X, day(9))
    b.write(spark, str(tmp_path))
    with pytest.raises(Exception, match="not an integer"):
        evaluate(Tracker.load(spark, str(tmp_path)), MH.mental_health_program(), RUN_TS).collect()
