"""Household power readings: cleaning, validation and load profiles."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.clock import (
    MINUTES_PER_DAY,
    to_epoch_minutes,
    from_epoch_minutes,
)
from tallymill.functions.parsing import (
    parse_day_first_timestamp,
    parse_decimal,
    parse_integer,
)
from tallymill.operators import statistics
from tallymill.operators.cleaning import (
    MISSING_SENTINEL,
    drop_incomplete,
    drop_unparsed,
    is_present,
)
from tallymill.operators.medians import describe_groups

READING_KEY = ("meter_id", "reading_date", "reading_time")
MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
)
CIRCUITS = ("sub_metering_1", "sub_metering_2", "sub_metering_3")
TEXT_COLUMNS = ("reading_date", "reading_time", *MEASURES, *CIRCUITS)

# Header names and field separator of a raw export.
FILE_MEASURES = tuple(name.capitalize() for name in MEASURES)
FILE_COLUMNS = (
    "Meter_id",
    "Date",
    "Time",
    *FILE_MEASURES,
    *map(str.capitalize, CIRCUITS),
)
FILE_SEPARATOR = ";"


def parse_measure(raw_value: Column) -> Column:
    """Parse a measure at the meters' native 32-bit precision; unparseable values become null."""
    return parse_decimal(raw_value, "float", padded=True)


def clean_readings(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    keep: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Drop rows with a missing value in any column, then parse the measures as doubles.

    An unparseable measure becomes null without affecting the rest of the row.
    """
    parsed_measures = (
        parse_measure(F.col(name)).cast("double").alias(name) for name in measures
    )
    return drop_incomplete(readings).select(*keep, *parsed_measures)


def normalize(
    cleaned_readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Min-max scale each measure to 0..1 across all meters, as ``normalized_<measure>``."""
    return statistics.minmax_normalize(cleaned_readings, measures, prefix="normalized_")


def _parse_reading_timestamp() -> Column:
    return parse_day_first_timestamp(
        F.col("reading_date"), F.col("reading_time")
    ).alias("read_at")


def parse_power_readings(readings: DataFrame) -> DataFrame:
    """Return ``(meter_id, read_at, power)``; invalid timestamps and power values become null."""
    power = parse_decimal(F.col("global_active_power"), padded=True).alias("power")
    return readings.select("meter_id", _parse_reading_timestamp(), power)


def find_missing_power_timestamps(readings: DataFrame) -> DataFrame:
    """Return ``(meter_id, read_at)`` for rows with a valid timestamp and no power value."""
    missing_power = readings.filter(~is_present(F.col("global_active_power")))
    return drop_unparsed(missing_power.select("meter_id", _parse_reading_timestamp()))


def compute_load_profile(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean, exact median and peak power by hour, for weekdays and weekends."""
    hourly = parse_power_readings(readings).select(
        "meter_id",
        (F.weekday("read_at") >= 5).alias("weekend"),
        F.hour("read_at").alias("hour_of_day"),
        "power",
    )
    keys = ["meter_id", "weekend", "hour_of_day"]
    power_stats = describe_groups(hourly, keys, "power")
    return power_stats.toDF(
        *keys, "reading_count", "mean_power", "median_power", "max_power"
    )


def compute_daily_energy(readings: DataFrame) -> DataFrame:
    """Compute each meter's daily watt-hours: total, per circuit and unmetered.

    Fully parsed readings are averaged per minute before summing, so duplicates and meters that
    report more often do not inflate the totals. ``minute_count`` shows the day's coverage.
    """
    energy_cols = {
        "total_wh": parse_decimal(F.col("global_active_power"), padded=True)
        * 1000
        / 60,
        **{f"{name}_wh": parse_decimal(F.col(name), padded=True) for name in CIRCUITS},
    }
    parsed = drop_unparsed(
        readings.withColumns(energy_cols).select(
            "meter_id", _parse_reading_timestamp(), *energy_cols
        )
    )
    day = F.col("read_at").cast("date").alias("reading_day")
    daily_totals = (
        parsed.groupBy("meter_id", day, F.hour("read_at"), F.minute("read_at"))
        .agg(*(F.avg(name).alias(name) for name in energy_cols))
        .groupBy("meter_id", "reading_day")
        .agg(
            F.count("*").alias("minute_count"),
            *(F.sum(name).alias(name) for name in energy_cols),
        )
    )
    return daily_totals.withColumn("unmetered_wh", reduce(sub, map(F.col, energy_cols)))


def resample_to_minutes(readings: DataFrame, max_gap: int = 60) -> DataFrame:
    """Return ``(meter_id, minute_start, power, reading_count)`` with mean power per minute and short gaps filled.

    Gaps between measured minutes at most ``max_gap`` apart are linearly interpolated, with a count of 0.
    Each window partition holds one day of one meter, plus the start of the next day for gaps across midnight.
    """
    partition_minutes = max(MINUTES_PER_DAY, max_gap)
    minute = F.col("minute")
    step = F.col("step")
    gap = F.col("gap")
    per_minute = drop_unparsed(parse_power_readings(readings)).groupBy(
        "meter_id", to_epoch_minutes(F.col("read_at")).alias("minute")
    )
    per_minute = per_minute.agg(
        F.avg("power").alias("power"), F.count("*").alias("readings")
    )
    partition_days = F.array_distinct(
        F.array(
            F.floor(minute / partition_minutes),
            F.floor((minute - max_gap) / partition_minutes),
        )
    )
    window = Window.partitionBy("meter_id", "day").orderBy("minute")
    lead_cols = {
        "gap": F.lead("minute").over(window) - minute,
        "next_power": F.lead("power").over(window),
    }
    with_gaps = per_minute.withColumn("day", F.explode(partition_days)).withColumns(
        lead_cols
    )
    steps = F.sequence(F.lit(0), F.when(gap <= max_gap, gap - 1).otherwise(0))
    interpolated_power = (
        F.col("power") * (gap - step) + F.col("next_power") * step
    ) / gap
    return (
        with_gaps.filter(F.col("day") == F.floor(minute / partition_minutes))
        .withColumn("step", F.explode(steps))
        .select(
            "meter_id",
            from_epoch_minutes(minute + step).alias("minute_start"),
            F.when(step == 0, F.col("power"))
            .otherwise(interpolated_power)
            .alias("power"),
            F.when(step == 0, F.col("readings")).otherwise(0).alias("reading_count"),
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each raw ``line``, and the typed reading if the status is 'ok'.

    The first matching status applies: 'malformed' for the wrong number of fields, 'incomplete' for
    an empty field or missing-value sentinel, and 'invalid' for a field that cannot be parsed as its type.
    """
    fields = F.col("fields")
    raw_cols = {
        name: F.get(fields, index)
        for index, name in enumerate(("meter_id", *TEXT_COLUMNS))
    }
    reading_cols = {
        "meter_id": parse_integer(raw_cols["meter_id"], padded=True),
        "read_at": parse_day_first_timestamp(
            raw_cols["reading_date"], raw_cols["reading_time"]
        ),
        **{name: parse_measure(raw_cols[name]) for name in MEASURES},
    }
    parsed_cols = reading_cols | {
        name: parse_decimal(raw_cols[name], padded=True) for name in CIRCUITS
    }
    status = (
        F.when(F.array_size(fields) != len(raw_cols), "malformed")
        .when(
            F.array_contains(fields, "") | F.array_contains(fields, MISSING_SENTINEL),
            "incomplete",
        )
        .when(reduce(and_, (F.col(name).isNotNull() for name in parsed_cols)), "ok")
        .otherwise("invalid")
    )
    return (
        lines.withColumn("fields", F.split("line", FILE_SEPARATOR))
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            *(
                F.when(F.col("status") == "ok", F.col(name)).alias(name)
                for name in reading_cols
            ),
        )
    )
