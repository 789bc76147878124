"""Small tracker extracts built inside tests.

Every row here is made up for the tests.  Metadata mirrors the shape of the
shipped extract: program 81 with stages 501 (first visit), 502
(consultation) and 503 (closure), and elements ``TK_MH<n>`` with id
``30000 + 37 * n``.
"""

from __future__ import annotations

import datetime as dt
import itertools

from carepath.sources.schemas import TABLES
from carepath.sources.tracker import table_path

PROGRAM = 81
F, C, X = 501, 502, 503
STAGE_UIDS = {F: "Ab3dEf5GhJk", C: "Mn7pQr2StUv", X: "Wx9yZa4BcDe"}


def de(n: int) -> int:
    """Element id of code TK_MH<n>."""
    return 30000 + 37 * n


def day(d: int, hour: int = 12, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, d, hour, 0, 0)


class TrackerBuilder:
    def __init__(self):
        self.program = [(81, "Wk2pQx7Lr4e", "Individual care", "WITH_REGISTRATION"),
                        (82, "Jt8cVb3Nm0s", "Group sessions", "WITH_REGISTRATION")]
        self.programstage = [(F, STAGE_UIDS[F], "First visit", 81, False),
                             (C, STAGE_UIDS[C], "Consultation", 81, True),
                             (X, STAGE_UIDS[X], "Closure", 81, False),
                             (511, "Fg6hJk8LmNp", "Group session", 82, True)]
        self.dataelement = [(de(n), f"uid{n:08d}", f"TK_MH{n}", f"Item {n}", "NUMBER")
                            for n in range(1, 101)]
        self.programinstance = []
        self.programstageinstance = []
        self.trackedentitydatavalue = []
        self.rule_runs = [(1, dt.datetime(2023, 12, 31, 0, 0, 0))]
        self.rule_settings = [("report_locale", "fr")]
        self._ids = itertools.count(1)

    def enrollment(self, pi: int, program: int = PROGRAM, deleted: bool = False) -> int:
        self.programinstance.append((pi, f"pi{pi}", program, day(1), "ACTIVE", day(1), day(1),
                                     deleted))
        return pi

    def event(self, psi: int, pi: int, stage: int, when: dt.datetime | None,
              deleted: bool = False, created: dt.datetime | None = None,
              lastupdated: dt.datetime | None = None) -> int:
        created = created or when or day(1)
        lastupdated = lastupdated or created
        self.programstageinstance.append((psi, f"ev{psi}", pi, stage, when, "COMPLETED", "nurse",
                                          created, lastupdated, deleted))
        return psi

    def value(self, psi: int, n: int, value: str | None, stamp: dt.datetime | None = None,
              storedby: str = "clinician", created: dt.datetime | None = None) -> None:
        ev = next(e for e in self.programstageinstance if e[0] == psi)
        stamp = stamp or ev[8]
        self.trackedentitydatavalue.append((psi, de(n), value, False, storedby,
                                            created or stamp, stamp))

    def write(self, spark, root: str) -> str:
        for table, schema in TABLES.items():
            rows = getattr(self, table)
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists") \
                .parquet(table_path(root, table))
        return root
