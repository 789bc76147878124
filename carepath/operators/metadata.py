"""Metadata lookups: programs, stages and data elements.

Rules name stages by uid and elements by code, as a user of the tracker does.
Before a plan is built the names are resolved to ids with one small aggregate
per table; the result is bounded by the number of names asked for, so
collecting it to the driver is safe.  Resolved ids then become literal
``IN`` filters that Catalyst pushes into the Parquet scans of the fact tables.
"""

from __future__ import annotations

import weakref
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carepath.sources.tracker import Tracker


class AmbiguousName(ValueError):
    """Two metadata rows carry the same name."""


class UnknownName(KeyError):
    """A name that a rule needs is not in the metadata."""


# Names already resolved against a loaded metadata table (the table object is
# the key, so a reload resolves again).
_RESOLVED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _resolve(df: DataFrame, name_col: str, id_col: str, names: Iterable[str],
             what: str) -> dict[str, int | None]:
    wanted = sorted({n for n in names if n is not None})
    if not wanted:
        return {}
    known = _RESOLVED.setdefault(df, {})
    missing = [n for n in wanted if n not in known]
    if missing:
        rows = (df.filter(F.col(name_col).isin(missing))
                .groupBy(name_col)
                .agg(F.countDistinct(id_col).alias("n"), F.min(id_col).alias("id"))
                .collect())
        found: dict[str, int | None] = {n: None for n in missing}
        for row in rows:
            if row["n"] > 1:
                raise AmbiguousName(f"{what} {row[name_col]!r} names {row['n']} rows")
            found[row[name_col]] = row["id"]
        known.update(found)
    return {n: known[n] for n in wanted}


def element_ids(tracker: Tracker, codes: Iterable[str]) -> dict[str, int | None]:
    """Element code -> id; NULL (None) for unknown codes, error when ambiguous.

    Codes match exactly (case and white space matter); elements without a
    code never match.
    """
    return _resolve(tracker.dataelement, "code", "dataelementid", codes, "element code")


def stage_ids(tracker: Tracker, uids: Iterable[str]) -> dict[str, int | None]:
    return _resolve(tracker.programstage, "uid", "programstageid", uids, "stage uid")


def program_ids(tracker: Tracker, uids: Iterable[str]) -> dict[str, int | None]:
    return _resolve(tracker.program, "uid", "programid", uids, "program uid")


def require(mapping: dict[str, int | None], name: str, what: str) -> int:
    value = mapping.get(name)
    if value is None:
        raise UnknownName(f"{what} {name!r} is not defined")
    return value


def resolve_codes_frame(tracker: Tracker, codes: list[str]) -> DataFrame:
    """One row per requested code with its element id, NULL when unknown.

    The job fails when two elements carry one of the codes.  Runs as a
    distributed left join so it can also resolve long code lists.
    """
    spark = tracker.spark
    wanted = spark.createDataFrame(
        [(c,) for c in codes], StructType([StructField("code", StringType(), True)]))
    per_code = (tracker.dataelement
                .filter(F.col("code").isin(codes))
                .groupBy("code")
                .agg(F.countDistinct("dataelementid").alias("n"),
                     F.min("dataelementid").alias("dataelementid")))
    joined = wanted.join(per_code, "code", "left")
    return joined.select(
        "code",
        F.when(F.col("n") > 1,
               F.raise_error(F.concat(F.lit("ambiguous element code: "), F.col("code")))
               .cast(LongType()))
        .otherwise(F.col("dataelementid")).alias("dataelementid"),
    )
