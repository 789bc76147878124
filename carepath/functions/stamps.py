"""Stamps (``lastupdated`` timestamps) and calendar arithmetic.

A computed cell is stamped with the newest stamp among the inputs it was
derived from, so readers can tell which results are newer than their sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# High-water mark used when the run log holds no dated run yet.
DEFAULT_MARK = dt.datetime(2000, 1, 1, 0, 0, 0)


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal."""
    if value is None:
        return F.lit(None).cast(TimestampNTZType())
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TimestampNTZType())


def newest(*stamps: Column) -> Column:
    """The newest non-NULL stamp; NULL only when every stamp is NULL."""
    if len(stamps) == 1:
        return stamps[0]
    return F.greatest(*stamps)


def plus_millis(stamp: Column, millis: Column | int) -> Column:
    """stamp + millis milliseconds (NULL stamp stays NULL)."""
    amount = millis if isinstance(millis, Column) else F.lit(millis)
    return F.timestamp_add("MILLISECOND", amount, stamp)


def or_default(stamp: Column, default: Column) -> Column:
    return F.coalesce(stamp, default)


def calendar_days(later: Column, earlier: Column) -> Column:
    """Signed difference in calendar days; time of day is ignored."""
    return F.datediff(F.to_date(later), F.to_date(earlier))
