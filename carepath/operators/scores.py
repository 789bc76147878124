"""Per-event questionnaire scoring.

The child outcome score of a consultation is recomputed from its own
questionnaire items: the sum of the items (floored at zero) minus item nine
(floored at zero).  Only events whose own age cell says the patient is under
the age limit are scored.  Everything is one aggregate by event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.numbers import (
    DECIMAL,
    canonical_text,
    floor_zero,
    strict_integer,
    try_decimal,
)
from carepath.operators.rules import AUTO, UPSERT
from carepath.sources.schemas import CHANGE_COLUMNS
from carepath.sources.tracker import DE, PSI


def child_score_changes(events: DataFrame, cells: DataFrame, age_de: int | None,
                        item_des: Sequence[int], subtracted_de: int | None, target_de: int,
                        run_ts: Column, age_limit: int = 15) -> DataFrame:
    """Change rows replacing the score of every event of a child under ``age_limit``.

    ``events`` holds the events to score (``programstageinstanceid``);
    ``cells`` the value table.  The new score is stamped with the subtracted
    item's stamp, or ``run_ts`` when it is missing.  An age that is not an
    integer, or an item of a scored event that is not a number, fails the job.
    An element that is not defined (``None``) has no cells.
    """
    wanted = [d for d in (age_de, subtracted_de, *item_des) if d is not None]
    scoped = cells.filter(F.col(DE).isin(wanted)).join(events.select(PSI), PSI, "left_semi")
    de, value = F.col(DE), F.col("value")
    is_age = de == F.lit(age_de).cast("bigint")
    is_nine = de == F.lit(subtracted_de).cast("bigint")
    per = scoped.groupBy(PSI).agg(
        F.max(F.when(is_age, F.struct(value.alias("v")))).alias("_age"),
        F.sum(F.when(de.isin(list(item_des)), try_decimal(value))).alias("_items"),
        F.count(F.when(de.isin(list(item_des)) & value.isNotNull()
                       & try_decimal(value).isNull(), 1)).alias("_bad_items"),
        F.max(F.when(is_nine, F.struct(try_decimal(value).alias("v"), value.alias("text"),
                                       F.col("lastupdated").alias("lu")))).alias("_nine"),
    )
    age = strict_integer(F.col("_age").getField("v"), "age")
    child = per.filter(age < age_limit)
    bad = (F.col("_bad_items") > 0) | (F.col("_nine.text").isNotNull() & F.col("_nine.v").isNull())
    checked = child.filter(F.when(bad, F.raise_error(F.lit("not a number in a questionnaire item")))
                           .otherwise(F.lit(True)).cast("boolean"))
    a = floor_zero(F.coalesce(F.col("_items"), F.lit(0)))
    b = floor_zero(F.coalesce(F.col("_nine.v"), F.lit(0)))
    stamp = F.coalesce(F.col("_nine.lu"), run_ts)
    return checked.select(
        F.col(PSI).cast("bigint").alias(PSI), F.lit(target_de).cast("bigint").alias(DE),
        F.lit(UPSERT).alias("op"), canonical_text((a - b).cast(DECIMAL)).alias("value"),
        F.lit(AUTO).alias("storedby"), stamp.alias("created"), stamp.alias("lastupdated"),
    ).select(*CHANGE_COLUMNS)
