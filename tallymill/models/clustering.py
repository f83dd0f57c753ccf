"""K-means clustering of meter operating states and popularity growth curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import series
from tallymill.models.kmeans import fit_kmeans
from tallymill.operators.statistics import minmax_normalize
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize


def cluster_operating_states(
    cleaned_df: DataFrame, measures: Sequence[str], k: int = 4
) -> DataFrame:
    """Return ``k`` cluster centers of the readings, min-max scaled to 0..1, each with its ``point_count``."""
    complete_df = materialize(cleaned_df.select(*measures), "readings").dropna()
    points_df = minmax_normalize(complete_df, measures).select(
        F.array(*measures).alias("point")
    )
    rows = [
        (cluster_no, size, *center)
        for cluster_no, (center, size) in enumerate(fit_kmeans(points_df, k), 1)
    ]
    schema = ", ".join(
        ["cluster_no int, point_count bigint", *(f"{m} double" for m in measures)]
    )
    return create_local_df(cleaned_df.sparkSession, rows, schema)


def cluster_growth_curves(popularity_df: DataFrame, k: int = 3) -> DataFrame:
    """Return ``k`` cluster centers of story growth curves, as the fraction of the peak reached after each hour.

    Series with a missing value or a non-positive final value are excluded.
    """
    slot_columns = series.get_slot_columns(popularity_df.columns)
    hourly_columns = slot_columns[series.SLOTS_PER_HOUR - 1 :: series.SLOTS_PER_HOUR]
    slot_values = F.col("slots")
    peak = F.when(
        F.array_size(F.array_compact(slot_values)) == len(slot_columns),
        F.array_max(slot_values),
    )
    point = F.transform(
        "hours", lambda shares: F.greatest(shares, F.lit(0.0)) / F.col("peak")
    )
    curves_df = (
        popularity_df.filter(F.col(slot_columns[-1]) > 0)
        .select(
            series.slot_array(slot_columns).alias("slots"),
            series.slot_array(hourly_columns).alias("hours"),
        )
        .select("hours", F.explode(F.array_compact(F.array(peak))).alias("peak"))
    )
    points_df = materialize(curves_df.select(point.alias("point")), "curves")
    rows = [
        (cluster_no, hour, value, size)
        for cluster_no, (center, size) in enumerate(fit_kmeans(points_df, k), 1)
        for hour, value in enumerate(center, 1)
    ]
    schema = "cluster_no int, hour_no int, center_value double, series_count bigint"
    return create_local_df(popularity_df.sparkSession, rows, schema)
