"""Statistics for numeric columns, each computed in a single pass regardless of column count."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def extents(value: Column) -> list[Column]:
    """Return aggregates for the minimum, maximum and count of the non-null values."""
    return [
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count(value).alias("value_count"),
    ]


def moments(value: Column) -> list[Column]:
    """Return aggregates for the mean and sample standard deviation of the non-null values."""
    return [F.avg(value).alias("mean_value"), F.stddev_samp(value).alias("std_dev")]


def summarize(
    df: DataFrame,
    measures: Sequence[str],
    build_aggs: Callable[[Column], list[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``measure``, with the aggregates from ``build_aggs``."""
    structs = (
        F.struct(F.lit(name).alias("measure"), *build_aggs(F.col(name)))
        for name in measures
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("rows"))
        .select(*by, F.inline("rows"))
    )


def profile_measures(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum, maximum, count, mean and standard deviation of each measure."""
    return summarize(df, measures, lambda value: extents(value) + moments(value), by)


def minmax_scale(value: Column, summary: Row) -> Column:
    """Scale a value to 0..1 using its measure's minimum and maximum; a constant measure maps to 0.5."""
    if summary.min_value == summary.max_value:
        return F.when(value.isNotNull(), 0.5)
    return (value - summary.min_value) / (summary.max_value - summary.min_value)


def minmax_normalize(
    df: DataFrame, measures: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Replace each measure with its value scaled to 0..1, prepending ``prefix`` to the column name."""
    summaries = {row.measure: row for row in summarize(df, measures, extents).collect()}
    return df.select(
        *(name for name in df.columns if name not in measures),
        *(
            minmax_scale(F.col(name), summaries[name]).alias(prefix + name)
            for name in measures
        ),
    )


def find_outliers(
    df: DataFrame, measures: Sequence[str], z_threshold: float = 3.0
) -> DataFrame:
    """Return the values more than ``z_threshold`` standard deviations from their measure's mean.

    Each output row has the non-measure columns plus ``measure``, ``measured_value`` and ``z_score``.
    """

    def build_z_score_struct(summary: Row) -> Column:
        value = F.col(summary.measure)
        std_dev = None if summary.min_value == summary.max_value else summary.std_dev
        return F.struct(
            F.lit(summary.measure).alias("measure"),
            value.alias("measured_value"),
            F.try_divide(value - F.lit(summary.mean_value), F.lit(std_dev)).alias(
                "z_score"
            ),
        )

    z_scores = F.array(
        *map(build_z_score_struct, profile_measures(df, measures).collect())
    )
    other_cols = [name for name in df.columns if name not in measures]
    return df.select(*other_cols, F.inline(z_scores)).filter(
        F.abs("z_score") > z_threshold
    )


def pearson_corr(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over rows with both values; null if either is constant on them."""
    left, right = F.when(right.isNotNull(), left), F.when(left.isNotNull(), right)
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(has_variance, F.try_divide(F.covar_pop(left, right), stddev_product))


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``(measure1, measure2, pair_count, correlation)`` for each pair of distinct measures."""
    structs = (
        F.struct(
            F.lit(first).alias("measure1"),
            F.lit(second).alias("measure2"),
            F.regr_count(first, second).alias("pair_count"),
            pearson_corr(F.col(first), F.col(second)).alias("correlation"),
        )
        for first, second in combinations(sorted(measures), 2)
    )
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
