"""Reading the tracker tables straight from the tracker's database over JDBC.

Fact tables are read in parallel, split into ranges of their id column (the
bounds come from one ``min``/``max`` query, a single row); metadata tables
are read in one partition.  Columns are cast to the declared schemas so the
rest of carepath sees the same types as with Parquet extracts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.schemas import TABLES
from carepath.sources.tracker import SchemaMismatch, Tracker

# Column used to split each large table into parallel range reads.
SPLIT_COLUMNS = {
    "programinstance": "programinstanceid",
    "programstageinstance": "programstageinstanceid",
    "trackedentitydatavalue": "programstageinstanceid",
}


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    db_table: str | None = None, partitions: int = 64) -> DataFrame:
    """Read one tracker table with its declared column names and types."""
    source = db_table or table
    props = dict(properties)
    split = SPLIT_COLUMNS.get(table)
    if split and partitions > 1:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {source}) bounds",
            properties=props).first()
        if bounds is not None and bounds["lo"] is not None:
            df = spark.read.jdbc(url, source, column=split, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                                 properties=props)
        else:
            df = spark.read.jdbc(url, source, properties=props)
    else:
        df = spark.read.jdbc(url, source, properties=props)
    declared = TABLES[table]
    found = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{table}: columns {missing} are missing")
    return df.select(*[F.col(found[f.name]).cast(f.dataType).alias(f.name)
                       for f in declared.fields])


def load_tracker_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str],
                      table_names: Mapping[str, str] | None = None,
                      partitions: int = 64) -> Tracker:
    """All eight tables from the database; ``table_names`` maps to other names."""
    names = dict(table_names or {})
    return Tracker(**{t: read_jdbc_table(spark, url, t, properties, names.get(t), partitions)
                      for t in TABLES})
