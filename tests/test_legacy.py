"""The archived program on a made-up extract without ambiguous cases."""

from __future__ import annotations

from builder import C, F, X, TrackerBuilder, day

from carepath.plans.runs import legacy_program
from carepath.sources.tracker import table_path


def test_archived_program_writes_every_closure(spark, tmp_path):
    b = TrackerBuilder()
    b.enrollment(1)
    b.event(1, 1, F, day(1), deleted=True)
    b.value(1, 5, "F20")
    b.event(2, 1, C, day(3))
    b.event(3, 1, C, day(4), deleted=True)
    b.event(4, 1, X, day(11))
    b.value(4, 24, "5", stamp=day(20))
    b.enrollment(2)
    b.event(5, 2, X, None)
    root = b.write(spark, str(tmp_path / "extract"))
    for archived, table in (("archived_event", "programstageinstance"),
                            ("archived_value", "trackedentitydatavalue")):
        spark.read.parquet(table_path(root, table)).write.parquet(table_path(root, archived))
    found = {(r.programstageinstanceid, (r.dataelementid - 30000) // 37): r
             for r in legacy_program(spark, root).collect()}
    rows = {key: r.value for key, r in found.items()}
    assert rows == {(4, 5): "F20", (4, 52): "2", (4, 58): "3", (4, 24): "10",
                    (5, 52): "0", (5, 58): "0", (5, 24): None}
    updated = [key for key, r in found.items() if r.action == "update"]
    assert updated == [(4, 24)] and found[4, 24].lastupdated == day(20)
