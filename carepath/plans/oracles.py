"""DuckDB statements of what the jobs return.

Each ``sql/<job>.sql`` file states, in plain SQL over the extract tables
(registered as views under their table names), the rows one job must
return.  They are an independent second implementation used to check the
Spark jobs; they are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
