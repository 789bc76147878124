"""Helpers shared by the tests: extract folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ["program", "programstage", "dataelement", "programinstance", "programstageinstance",
          "trackedentitydatavalue", "rule_runs", "rule_settings", "archived_event", "archived_value",
          "event_feed"]


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def extract(name: str) -> str:
    return str(data_dir() / name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is getattr(__import__("pandas"), "NaT", None):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(float(v)) if not v.is_integer() else str(int(v))
    return str(v)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in rows]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, x or "") for x in row)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets), else a report."""
    s_cols, s = spark_rows
    d_cols, d = duck_rows
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    s_sorted, d_sorted = sorted(s, key=_key), sorted(d, key=_key)
    if s_sorted == d_sorted:
        return None
    from collections import Counter
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return (f"{len(s)} spark rows vs {len(d)} duckdb rows\n"
            f"  only in spark: {only_s}\n  only in duckdb: {only_d}")
