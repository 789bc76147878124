"""Only results that rest on edited values are recomputed, and they equal the whole program's."""

from __future__ import annotations

from pathlib import Path

from support import duck, extract

from carepath.plans import affected
from carepath.plans import mental_health as MH
from carepath.plans.rule_jobs import mental_health_program


def test_equals_the_whole_program(spark):
    root = extract("sf0.001")
    con = duck(root)
    edits = {(case, element): n for case, element, n in con.sql(
        Path(affected.__file__).with_name("affected_edits.sql").read_text(encoding="utf-8")).fetchall()}
    cases = dict(con.sql("SELECT programstageinstanceid, programinstanceid FROM programstageinstance").fetchall())
    wanted = {(r[0], r[1], r[2], r[3], edits[cases[r[0]], r[1]]) for r in mental_health_program(spark, root).collect()
              if (cases[r[0]], r[1]) in edits}
    found = [tuple(r) for r in affected.affected_results(spark, root).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_one_edit_runs_only_the_rules_behind_it():
    program, ids = MH.mental_health_program(), MH.DEFAULT_IDS
    results = affected.dependants(program)[ids.consultation, MH.SEVERITY]
    assert results == {(ids.first_visit, MH.SEVERITY), (ids.closure, MH.SEVERITY_CHANGE)}
    assert len(affected.rules_behind(program, results).rules) == 2
