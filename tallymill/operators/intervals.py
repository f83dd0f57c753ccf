"""Merging of overlapping or nearby time intervals (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merge_intervals_within_gap(
    stretches: DataFrame, keys: Sequence[str], count: str, gap: timedelta
):
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn("_opens", F.col("started_at") > prev_max_end + F.lit(gap))
        .withColumn("_stretch", F.count_if("_opens").over(window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum(count).alias(count),
        )
        .drop("_stretch")
    )


def join_stretches(
    stretches: DataFrame, key: str, count: str, gap: timedelta
) -> DataFrame:
    """Merge each key's ``(started_at, ended_at)`` intervals that are at most ``gap`` apart.

    The ``count`` column is summed. To avoid skew on hot keys, intervals are first merged within each
    day; only those that cross midnight, at most two per day, are then merged in a single task.
    """
    first_day = F.col("started_at").cast("date")
    last_day = (F.col("ended_at") + F.lit(gap)).cast("date")
    by_day = stretches.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    by_day = by_day.withColumn(
        count, F.when(F.col("_day") == first_day, F.col(count)).otherwise(0)
    )
    merged = _merge_intervals_within_gap(by_day, [key, "_day"], count, gap)
    merged = merged.withColumn("_day", F.when(first_day == last_day, F.col("_day")))
    return _merge_intervals_within_gap(merged, [key, "_day"], count, gap).drop("_day")
