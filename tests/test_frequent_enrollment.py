"""Joins on the enrollment split one that holds most of the events over several tasks."""

from __future__ import annotations

import pytest
from builder import C, X, TrackerBuilder, day
from pyspark.sql import functions as F

from carepath.plans import reports

SETTINGS = {
    # A partition is split by the tasks that wrote it, so these few rows need several.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def small_partitions(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


@pytest.fixture(scope="module")
def skewed_extract(spark, tmp_path_factory):
    """Made-up events, of which one enrollment holds three fifths."""
    b = TrackerBuilder()
    for case in range(400):
        b.enrollment(case)
        b.event(case, case, X, day(9))
    root = b.write(spark, str(tmp_path_factory.mktemp("skewed") / "extract"))
    events = spark.read.parquet(f"{root}/programstageinstance.parquet")
    more = (spark.range(1000, 41000, numPartitions=8).crossJoin(events.where("programstageinstanceid = 0"))
            .withColumn("programstageinstanceid", F.col("id")).withColumn("programstageid", F.lit(C).cast("long"))
            .withColumn("programinstanceid", F.when(F.col("id") % 5 < 3, 7).otherwise(F.col("id") % 400)))
    more.select(events.columns).write.mode("append").parquet(f"{root}/programstageinstance.parquet")
    return root


@pytest.mark.parametrize("job", [reports.stage_max_stamp, reports.event_enrollment])
def test_join_is_split(spark, small_partitions, skewed_extract, job):
    found = job(spark, skewed_extract)
    assert len(found.collect()) == (40000 if job is reports.stage_max_stamp else 40400)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan, plan
