"""Meter reports: summary statistics and min-max scaled readings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.formatting import join_fields
from tallymill.operators import statistics
from tallymill.plans import meters
from tallymill.session import run_concurrently
from tallymill.sources.delimited import read_unquoted_csv
from tallymill.sources.sinks import write_lines
from tallymill.workspace import materialize

# Maps each text report to its line template and the statistics columns that fill it.
REPORT_LINE_FORMATS = {
    "extents": (
        "%s: Min: %s, Max: %s, Count: %d",
        "min_value",
        "max_value",
        "value_count",
    ),
    "moments": ("%s: Mean: %s, Std Dev: %s", "mean_value", "std_dev"),
}


def write_profile(
    cleaned: DataFrame, output: str, measures: Sequence[str] = meters.MEASURES
) -> DataFrame:
    """Write the ``extents`` and ``moments`` reports, one line per measure, and return the statistics."""
    profile = materialize(statistics.profile_measures(cleaned, measures), "profile")
    for name, (template, *stat_columns) in REPORT_LINE_FORMATS.items():
        write_lines(
            profile,
            F.format_string(template, "measure", *stat_columns),
            f"{output}/{name}",
        )
    return profile


def write_scaled(
    cleaned: DataFrame, output: str, measures: Sequence[str] = meters.MEASURES
) -> DataFrame:
    """Write ``scaled``, one comma-separated line of scaled measures per reading, and return the scaled readings.

    ``cleaned`` should be materialized because it is scanned twice: once for the min and max, and once to write.
    """
    scaled = meters.normalize(cleaned, measures)
    write_lines(
        scaled, join_fields(",", *scaled.columns[-len(measures) :]), f"{output}/scaled"
    )
    return scaled


def run_meter_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write both statistics reports and the scaled readings for a folder of raw meter exports.

    Returns each measure's statistics and, as a sanity check, the mean of the scaled values read
    back from the output.
    """
    measures = meters.FILE_MEASURES
    raw = read_unquoted_csv(spark, source, meters.FILE_COLUMNS, meters.FILE_SEPARATOR)
    cleaned = materialize(meters.clean_readings(raw, measures, keep=()), "readings")
    profile, _ = run_concurrently(
        spark,
        partial(write_profile, cleaned, output, measures),
        partial(write_scaled, cleaned, output, measures),
    )
    scaled = spark.read.schema(cleaned.schema).csv(f"{output}/scaled")
    scaled_means = statistics.summarize(
        scaled, measures, lambda value: [F.avg(value).alias("scaled_mean")]
    )
    return profile.join(scaled_means, "measure")
