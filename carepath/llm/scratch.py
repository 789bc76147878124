"""Intermediate tables on storage that every executor reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.session import checkpoint_root


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, for operators that get whole texts in Arrow batches.

    Batches are counted in rows, so the session's are made small enough that one
    of long texts fits beside the others in an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    This cuts the lineage, so a lost executor costs only the running stage, and
    gives joins on the table a shuffle of their own that Spark can split where
    a key is frequent.
    """
    spark = frame.sparkSession
    path = shared_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """Keep one of the rows that share a doc_id, the one with the smallest text (null is empty).

    Rows without an id all stay.
    """
    repeated = saved(documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
                     .where("n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return documents
    row = F.struct(*(F.col(name) for name in documents.columns))
    first = (documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min_by(row, F.coalesce("text", F.lit(""))).alias("first")).select("first.*"))
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns).unionByName(first)
