"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.workspace import materialize

BINS_PER_LOG_UNIT = 256


def describe_groups(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``value_count``, ``mean``, exact ``median`` and ``maximum`` of ``value_col`` per group.

    Spark's ``median`` collects all of a group's values in one task. This instead counts each distinct
    value, locates the two middle ranks in a histogram of narrow logarithmic bins, and sorts only
    the distinct values in those bins. Rows with a null key or value are excluded.
    """
    value = F.col("_value")
    bin_no = (
        F.signum(value) * F.floor(F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    ).cast("int")
    # Drop nulls via count(value_col); a pushed-down null filter would re-evaluate the column's expression.
    value_counts = df.groupBy(*keys, F.col(value_col).alias("_value")).agg(
        F.count(value_col).alias("_n")
    )
    value_counts = materialize(
        value_counts.filter(F.col("_n") > 0).withColumn("_bin", bin_no), "tallies"
    )

    bins = value_counts.groupBy(*keys, "_bin").agg(
        F.sum("_n").alias("_held"),
        F.sum(value * F.col("_n")).alias("_sum"),
        F.max(value).alias("_max"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("_bin")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = bins.withColumns(
        {
            "_before": F.sum("_held").over(cumulative_window) - F.col("_held"),
            "value_count": F.sum("_held").over(group_window),
            "_total": F.sum("_sum").over(group_window),
            "maximum": F.max("_max").over(group_window),
        }
    )

    def contains_median(count_before, count):
        return (2 * count_before <= F.col("value_count")) & (
            2 * (count_before + count) >= F.col("value_count")
        )

    median_bins = bins.filter(contains_median(F.col("_before"), F.col("_held")))
    within_bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    ranked = value_counts.join(median_bins, [*keys, "_bin"]).withColumn(
        "_below", F.col("_before") + F.sum("_n").over(within_bin_window) - F.col("_n")
    )
    return (
        ranked.filter(contains_median(F.col("_below"), F.col("_n")))
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            F.max(F.col("_total") / F.col("value_count")).alias("mean"),
            F.avg(value).alias("median"),
            F.max("maximum").alias("maximum"),
        )
    )
