"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every carepath job relies on: UTC wall clock for TIMESTAMP values,
# ANSI casts so a malformed number fails the job, adaptive execution for
# partition coalescing and skewed-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# How much one task reads, unless the session says otherwise. Rows of cases and cells take
# up to 40 times as much memory in a sort as in a compressed file or shuffle, so with
# Spark's own sizes (128 and 64 MB) a task on a large extract needs gigabytes.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Parts of a shuffle are merged up to that size, but those of a grouping are never split.
# So there are many at first, unless the session says otherwise.
SHUFFLE_PARTS = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}


# A folder that keeps derived cells, the run log and stream progress between runs.
STORE_CONF = "carepath.store.dir"


def build_session(master: str | None = None, app_name: str = "carepath",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with carepath's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings carepath needs on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change at runtime; they were set at build.
            pass
    for key, value in (TASK_SIZES | SHUFFLE_PARTS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir`` when the cluster names one.
    Only when it is unset (local runs and tests) a fresh local folder is made
    and registered on the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir has to name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="carepath-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their table versions.

    ``carepath.output.dir`` names it explicitly; otherwise a folder inside the
    shared checkpoint folder is used.
    """
    configured = spark.conf.get("carepath.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/carepath-output"


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{output_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def job_store_dir(spark: SparkSession, label: str) -> str:
    """Where a job keeps its tables: ``carepath.store.dir`` if set, so that the next
    run continues from them, else a new folder."""
    return spark.conf.get(STORE_CONF, None) or fresh_output_dir(spark, label)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file (not a folder)."""
    if is_local_path(path):
        return os.path.isfile(local_fs_path(path))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())
