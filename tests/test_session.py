"""Settings that a session gets, and those that it keeps."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepath.session import SHUFFLE_PARTS, TASK_SIZES, apply_recommended_conf


def test_tasks_are_small_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    files, shuffles = TASK_SIZES
    session.conf.set(files, "1m")
    apply_recommended_conf(session)
    assert session.conf.get(files) == "1m"
    assert session.conf.get(shuffles) == TASK_SIZES[shuffles]


def test_large_shuffles_are_cut_into_small_parts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    apply_recommended_conf(session)
    assert {session.conf.get(key) for key in SHUFFLE_PARTS} == {"1000"}
    groups = session.range(200_000).groupBy(F.xxhash64("id").alias("key")).count()
    sizes = groups.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 2
