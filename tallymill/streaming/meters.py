"""Streaming jobs that compute running statistics, hourly load and outages from meter readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators import statistics
from tallymill.operators.cleaning import drop_unparsed
from tallymill.operators.intervals import join_stretches
from tallymill.plans import meters
from tallymill.sources.merge_table import MergeTable
from tallymill.streaming.runner import (
    AggregateTable,
    Schedule,
    merge_batch,
    start_foreach_batch,
)

OUTAGE_GAP_THRESHOLD = timedelta(minutes=5)


def profile_table(spark: SparkSession, folder: str) -> AggregateTable:
    """Return the table of min, max, count, mean and standard deviation per meter and measure."""
    schema = (
        "meter_id bigint, measure string, min_value double, max_value double, "
        "value_count bigint, mean_value double, std_dev double"
    )
    return AggregateTable(spark, folder, schema, ["meter_id", "measure"])


def track_profile(
    readings: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Incrementally update :func:`profile_table`. The state store holds one row per meter."""
    profile_df = statistics.profile_measures(
        meters.clean_readings(readings), meters.MEASURES, ["meter_id"]
    )
    non_empty_df = profile_df.filter(F.col("value_count") > 0)
    return profile_table(readings.sparkSession, folder).follow(non_empty_df, schedule)


def hourly_load_table(spark: SparkSession, folder: str) -> AggregateTable:
    """Return the table of mean and peak power per meter and clock hour."""
    schema = (
        "meter_id bigint, hour_start timestamp_ntz, reading_count bigint, "
        "mean_power double, max_power double"
    )
    return AggregateTable(spark, folder, schema, ["meter_id", "hour_start"])


def track_hourly_load(
    readings: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Incrementally update :func:`hourly_load_table` from deduplicated readings.

    The deduplication key is meter, timestamp and power, which spreads a hot meter across all tasks.
    """
    read_at = F.col("read_at")
    hour_start = F.timestamp_add(
        "HOUR", F.hour(read_at), read_at.cast("date").cast("timestamp_ntz")
    )
    hourly_df = (
        drop_unparsed(meters.parse_power_readings(readings))
        .dropDuplicates()
        .groupBy("meter_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("power").alias("mean_power"),
            F.max("power").alias("max_power"),
        )
    )
    return hourly_load_table(readings.sparkSession, folder).follow(hourly_df, schedule)


def outage_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of outages: intervals of a meter's missing-power readings at most five minutes apart."""
    schema = "meter_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, missing_count bigint"
    merge_fn = partial(
        join_stretches, key="meter_id", count="missing_count", gap=OUTAGE_GAP_THRESHOLD
    )
    return MergeTable(spark, f"{folder}/table", schema, merge_fn)


def track_outages(
    readings: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Incrementally update :func:`outage_table`. A late reading can extend an outage or merge two."""
    table = outage_table(readings.sparkSession, folder)
    point_intervals_df = (
        meters.find_missing_power_timestamps(readings)
        .dropDuplicates()
        .select(
            "meter_id",
            F.col("read_at").alias("started_at"),
            F.col("read_at").alias("ended_at"),
            F.lit(1).cast("bigint").alias("missing_count"),
        )
    )
    return start_foreach_batch(
        point_intervals_df,
        lambda batch_df, batch_id: merge_batch(table, batch_id, batch_df),
        folder,
        schedule,
    )
