"""Loading the tracker extracts.

A :class:`Tracker` bundles the eight tables of a case tracker as DataFrames.
Tables are read with their declared schemas (see :mod:`carepath.sources.schemas`)
and checked against the file footers.  Fact tables may hold exact repeated
rows; the accessors here filter first (so Catalyst pushes the predicates into
the Parquet scan) and then collapse copies on the table key, partitioned so
that the usual join on ``programstageinstanceid`` needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepath.session import apply_recommended_conf
from carepath.sources.schemas import TABLES

PSI = "programstageinstanceid"
PI = "programinstanceid"
DE = "dataelementid"


class SchemaMismatch(ValueError):
    """An extract's columns differ from the declared schema."""


def _same_type(found, declared) -> bool:
    return found.simpleString() == declared.simpleString()


def check_schema(found: StructType, declared: StructType, table: str) -> None:
    """Fail when a file's column names or types differ from the declaration."""
    found_fields = [(f.name, f.dataType) for f in found.fields]
    declared_fields = [(f.name, f.dataType) for f in declared.fields]
    names_found = [n for n, _ in found_fields]
    names_declared = [n for n, _ in declared_fields]
    if sorted(names_found) != sorted(names_declared):
        raise SchemaMismatch(
            f"{table}: columns {names_found} differ from declared {names_declared}")
    by_name = dict(found_fields)
    bad = [(n, by_name[n].simpleString(), t.simpleString())
           for n, t in declared_fields if not _same_type(by_name[n], t)]
    if bad:
        raise SchemaMismatch(f"{table}: column types differ (name, found, declared): {bad}")


def read_table(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read one table with its declared schema after checking the footer.

    ``path`` may be a list of folders (the buckets of one table version); an
    empty list is an empty table.
    """
    apply_recommended_conf(spark)
    declared = TABLES[table]
    paths = [path] if isinstance(path, str) else list(path)
    if not paths:
        return spark.createDataFrame([], declared)
    found = spark.read.parquet(paths[0]).schema
    check_schema(found, declared, table)
    return spark.read.schema(declared).parquet(*paths).select(*declared.fieldNames())


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


@dataclass(frozen=True)
class Tracker:
    """The eight tracker tables, as read (exact copies not yet collapsed)."""

    program: DataFrame
    programstage: DataFrame
    dataelement: DataFrame
    programinstance: DataFrame
    programstageinstance: DataFrame
    trackedentitydatavalue: DataFrame
    rule_runs: DataFrame
    rule_settings: DataFrame

    # ------------------------------------------------------------------ load
    @classmethod
    def load(cls, spark: SparkSession, root: str,
             overrides: Mapping[str, str] | None = None) -> Tracker:
        """Read ``<root>/<table>.parquet`` for every table.

        ``overrides`` maps a table name to another path (for example a table
        version written by an earlier run).
        """
        overrides = dict(overrides or {})
        frames = {}
        for table in TABLES:
            path = overrides.get(table, table_path(root, table))
            frames[table] = read_table(spark, path, table)
        return cls(**frames)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> Tracker:
        return cls(**{t: read_table(spark, paths[t], t) for t in TABLES})

    def with_tables(self, **frames: DataFrame) -> Tracker:
        return replace(self, **frames)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def spark(self) -> SparkSession:
        return self.programstageinstance.sparkSession

    # ------------------------------------------------------------- accessors
    def enrollments(self, program_ids: Iterable[int] | None = None) -> DataFrame:
        """Distinct enrollments, optionally of some programs."""
        df = self.programinstance
        if program_ids is not None:
            df = df.filter(F.col("programid").isin(list(program_ids)))
        return df.dropDuplicates([PI])

    def events(self, stage_ids: Iterable[int] | None = None,
               live: bool | None = None, where: Column | None = None) -> DataFrame:
        """Distinct events, optionally of some stages and by deleted flag."""
        df = self.programstageinstance
        if stage_ids is not None:
            df = df.filter(F.col("programstageid").isin(list(stage_ids)))
        if live is True:
            df = df.filter(~F.col("deleted"))
        elif live is False:
            df = df.filter(F.col("deleted"))
        if where is not None:
            df = df.filter(where)
        return df.dropDuplicates([PSI])

    def values(self, element_ids: Iterable[int] | None = None,
               where: Column | None = None) -> DataFrame:
        """Distinct value cells, optionally of some elements.

        Rows equal in (event, element) are exact copies, so copies are
        collapsed with a hash ``distinct`` after hashing on the event: one
        shuffle, no sort, and a later join to events on
        ``programstageinstanceid`` is co-partitioned.
        """
        df = self.trackedentitydatavalue
        if element_ids is not None:
            df = df.filter(F.col(DE).isin(list(element_ids)))
        if where is not None:
            df = df.filter(where)
        return df.repartition(PSI).distinct()
