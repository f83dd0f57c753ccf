"""Measure distribution drift between a stored baseline sample and an incoming sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize

BINS_PER_LOG_UNIT = 256

_SIDES = ("stored", "delivered")


def _with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
    """Add each sample's cumulative count up to each ``value``, and its total count.

    Running totals are computed within narrow value bins, then offset by the totals of the preceding bins.
    """
    binned_df = counts_df.withColumn(
        "range",
        F.signum("value") * F.floor(BINS_PER_LOG_UNIT * F.log1p(F.abs("value"))),
    )
    measure_window = Window.partitionBy("measure")
    bin_window = Window.partitionBy("measure", "range").orderBy("value")
    bin_totals_df = binned_df.groupBy("measure", "range").agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )
    offsets_df = bin_totals_df.select(
        "measure",
        "range",
        *(
            (F.sum(side).over(measure_window.orderBy("range")) - F.col(side)).alias(
                f"{side}_so_far"
            )
            for side in _SIDES
        ),
        *(F.sum(side).over(measure_window).alias(f"{side}_total") for side in _SIDES),
    )
    running_totals = {
        f"{side}_so_far": F.col(f"{side}_so_far") + F.sum(side).over(bin_window)
        for side in _SIDES
    }
    return binned_df.join(offsets_df, ["measure", "range"]).withColumns(running_totals)


def compare_samples(
    baseline_df: DataFrame, incoming_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return ``(measure, stored_count, delivered_count, below_range, above_range, distance)`` per measure.

    The range is the baseline's minimum to maximum, and ``distance`` is the exact Kolmogorov-Smirnov statistic.
    The last three columns are null unless both samples have values.
    """
    combined_df = baseline_df.select(F.lit(True).alias("old"), *measures).union(
        incoming_df.select(F.lit(False), *measures)
    )
    grouped = combined_df.unpivot("old", list(measures), "measure", "value").groupBy(
        "measure", "value"
    )
    counts_df = grouped.agg(
        F.count_if("old").alias("stored"), F.count_if(~F.col("old")).alias("delivered")
    )
    all_measures_df = create_local_df(
        baseline_df.sparkSession, [(name,) for name in measures], "measure string"
    )
    cumulative_df = _with_cumulative_counts(
        materialize(counts_df, "value-counts").dropna()
    )
    metric_exprs = {
        "below_range": "sum(if(stored_so_far = 0, delivered, 0))",
        "above_range": "sum(if(stored_so_far - stored = stored_total, delivered, 0))",
        "distance": "max(abs(try_divide(stored_so_far, stored_total) - try_divide(delivered_so_far, delivered_total)))",
    }
    has_both_samples = (F.sum("stored") > 0) & (F.sum("delivered") > 0)
    return (
        cumulative_df.unionByName(all_measures_df, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            *(
                F.coalesce(F.sum(side), F.lit(0)).alias(f"{side}_count")
                for side in _SIDES
            ),
            *(
                F.when(has_both_samples, F.expr(expr)).alias(name)
                for name, expr in metric_exprs.items()
            ),
        )
    )
