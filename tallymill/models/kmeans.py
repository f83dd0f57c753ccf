"""Deterministic k-means in which every step, including initialization, aggregates over all points.

The algorithm starts with one cluster. Whenever there are fewer than ``k``, initially or because a cluster
became empty, the cluster with the largest squared error is split along its highest-variance dimension (Su
and Dy, 2007). Lloyd's iterations then run until the centers converge. No sampling or randomness is used.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 4e-3


def find_nearest_center(centers: Sequence[Sequence[float]]) -> Column:
    """Return the index of the center nearest to ``point``, breaking ties by lowest index."""

    def squared_distance_sql(center: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(center)
        )

    entries = (
        f"({squared_distance_sql(center)}, {index})"
        for index, center in enumerate(centers)
    )
    return F.expr(f"array_min(array({', '.join(entries)})).col2")


def _compute_cluster_stats(
    points_df: DataFrame, centers: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the size and mean of each cluster, omitting empty clusters."""
    mean = F.expr(
        f"array({', '.join(f'avg(point[{axis}])' for axis in range(centers.shape[1]))})"
    )
    _, sizes, means = zip(
        *sorted(
            points_df.groupBy(find_nearest_center(centers))
            .agg(F.count("*"), mean)
            .collect()
        )
    )
    return list(sizes), np.array(means)


def _split_worst_cluster(
    points_df: DataFrame, centers: np.ndarray
) -> np.ndarray | None:
    """Return the centers after splitting the highest-error cluster, or None if no cluster has two distinct points."""
    coordinates_df = points_df.withColumn(
        "cluster", find_nearest_center(centers)
    ).select("cluster", F.posexplode("point").alias("axis", "x"))
    stats_df = coordinates_df.groupBy("cluster", "axis").agg(
        F.avg("x"),
        F.when(F.min("x") < F.max("x"), F.stddev_pop("x")).otherwise(0),
        F.count("*"),
    )
    means = centers.copy()
    stddevs = np.zeros_like(centers)
    squared_errors = np.zeros(len(centers))
    for cluster, axis, mean, stddev, size in stats_df.collect():
        means[cluster, axis], stddevs[cluster, axis] = mean, stddev
        squared_errors[cluster] += size * stddev**2
    if not squared_errors.any():
        return None
    worst = squared_errors.argmax()
    offset = (
        np.eye(centers.shape[1])[stddevs[worst].argmax()] * stddevs[worst].max() / 2
    )
    return np.vstack(
        [
            means[:worst],
            means[worst] - offset,
            means[worst] + offset,
            means[worst + 1 :],
        ]
    )


def fit_kmeans(points_df: DataFrame, k: int) -> list[tuple[list[float], int]]:
    """Cluster the ``point`` column and return ``(center, size)`` for each of ``k`` non-empty clusters.

    The result is empty if there are fewer than ``k`` distinct points. ``points_df`` is scanned once per step.
    """
    if k < 2:
        raise ValueError(f"clustering needs at least two centers, not {k}")
    first_row = points_df.select("point").first()
    centers = first_row and np.array([first_row.point])
    while centers is not None:
        if len(centers) < k:
            centers = _split_worst_cluster(points_df, centers)
            if centers is not None:
                _, centers = _compute_cluster_stats(points_df, centers)
            continue
        sizes, means = _compute_cluster_stats(points_df, centers)
        if len(sizes) == k and np.abs(means - centers).max() < TOLERANCE:
            return list(zip(centers.tolist(), sizes))
        centers = means
    return []
