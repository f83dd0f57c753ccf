"""K-means clustering of embeddings in exact integer arithmetic, using bisecting hyperplanes for assignment.

A point x is closer to centroid b than to a if ``2 * dot(b - a, x) > |b|^2 - |a|^2``. These normals and
thresholds are precomputed for all centroid pairs once per iteration. Each point starts at centroid 0, and
every later centroid is tested against the nearest so far, so k - 1 tests find the nearest centroid and only
its distance is computed. Integer arithmetic makes the result independent of row order, partitioning and retries.

Each iteration is one scan. Tasks emit one partial sum per centroid, so skewed cluster sizes add no cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.words import Batches, Ragged, from_binary
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize

# Below this squared norm, bisector tests and distances cannot overflow 64 bits.
MAX_SQUARED_LENGTH = 1 << 60
# Every task holds all normals in memory, so limit their total number of components (128 MB).
MAX_NORMAL_COMPONENTS = 1 << 24

_COMPONENTS_PER_BATCH = 1 << 16


class Bisectors:
    """The ``normals`` and ``thresholds`` of the hyperplanes between each centroid and all lower-indexed ones."""

    def __init__(self, centroids: np.ndarray):
        squared_norms = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        self.normals = [
            2 * (centroid - centroids[:i]) for i, centroid in enumerate(centroids)
        ]
        self.thresholds = [
            squared_norm - squared_norms[:i]
            for i, squared_norm in enumerate(squared_norms)
        ]

    def champions(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by the lower index."""
        nearest = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            dot_products = np.einsum(
                "ij,ij->i", points, self.normals[candidate][nearest]
            )
            nearest[dot_products > self.thresholds[candidate][nearest]] = candidate
        return nearest

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each point to its assigned centroid."""
        diffs = points - self.centroids[labels]
        return np.einsum("ij,ij->i", diffs, diffs)


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output: ``assignments`` and ``clusters``.

    Their columns are ``(vec_id, cluster, distance)`` and ``(cluster, centroid, size, inertia)`` respectively.
    Distances are squared. A cluster's inertia is the sum of its distances, or null on 64-bit overflow.
    """

    assignments: DataFrame
    clusters: DataFrame


def _quantize(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    scaled = np.floor(scale * vectors.flatten().to_numpy()).reshape(-1, dimensions)
    if (np.einsum("ij,ij->i", scaled, scaled) >= MAX_SQUARED_LENGTH).any():
        raise ValueError(
            f"at a scale of {scale}, a vector is too long for exact 64-bit distances"
        )
    return scaled.astype(np.int64)


def _pack_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Quantize vectors to ``(vec_id, point)`` using the narrowest integer type per batch (int8 for unit vectors)."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            points = _quantize(batch["vector"], dimensions, scale)
            downcast_points = points.astype(
                np.min_scalar_type(-1 - np.abs(points).max(initial=0))
            )
            rows = Ragged(
                downcast_points.ravel(), dimensions * np.arange(len(points) + 1)
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "point": rows.to_binary()}
            )

    return vectors.mapInArrow(pack, "vec_id bigint, point binary")


def _unpack_points(
    batches: Batches, dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunk_size = max(_COMPONENTS_PER_BATCH // dimensions, 1)
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        byte_widths = pc.binary_length(chunk["point"]).to_numpy() // dimensions
        for width in np.unique(byte_widths):
            rows = chunk.filter(byte_widths == width)
            yield rows, from_binary(rows["point"], f"<i{width}").values.reshape(
                -1, dimensions
            ).astype(np.int64)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    num_clusters, dimensions = centroids.shape

    def compute_partial_sums(batches: Batches) -> Batches:
        bisectors = Bisectors(centroids)
        sizes = np.zeros(num_clusters, np.int64)
        sums = np.zeros_like(centroids)
        for _, block in _unpack_points(batches, dimensions):
            labels = bisectors.champions(block)
            sizes += np.bincount(labels, minlength=num_clusters)
            for cluster in np.unique(labels):
                sums[cluster] += block[labels == cluster].sum(axis=0)
        yield pa.record_batch(
            {"cluster": np.arange(num_clusters), "size": sizes, "sums": sums.tolist()}
        ).filter(sizes > 0)

    partial_sums = points.select("point").mapInArrow(
        compute_partial_sums, "cluster bigint, size bigint, sums array<bigint>"
    )
    components = partial_sums.select(
        "cluster", "size", F.posexplode("sums").alias("axis", "sum")
    )
    totals = components.groupBy("cluster", "axis").agg(
        F.sum(F.col("sum").cast("decimal(38, 0)")), F.sum("size")
    )
    new_centroids = centroids.copy()
    for cluster, axis, total, size in totals.collect():
        new_centroids[cluster, axis] = int(total) // size
    return new_centroids


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Batches) -> Batches:
        bisectors = Bisectors(centroids)
        for rows, block in _unpack_points(batches, centroids.shape[1]):
            labels = bisectors.champions(block)
            distances = bisectors.distances(block, labels)
            yield pa.record_batch(
                {"vec_id": rows["vec_id"], "cluster": labels, "distance": distances}
            )

    return points.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    k: int = 16,
    num_iterations: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Cluster the ``embedding`` column of a stored table with an integer ``vec_id``; other columns are ignored.

    A vector is valid if it has exactly ``dimensions`` components, all non-null and finite. Each component x
    is quantized to ``floor(scale * x)``. The initial centroids are the ``k`` vectors with the smallest SHA-256
    of ``"<seed>:<vec_id>"``; ties are broken by vector components, and null ids sort last. Each iteration moves
    a centroid to the floored mean of its points, or leaves it unchanged if its cluster is empty. A final pass
    assigns every point to a cluster.

    Rows are not deduplicated. With fewer than ``k`` vectors there is one centroid per vector, so an empty table
    has none. A point with a norm of 2^30 or more is rejected, since its distances would not be exact.
    """
    if (
        min(dimensions, k, scale) < 1
        or k * (k - 1) // 2 * dimensions > MAX_NORMAL_COMPONENTS
    ):
        raise ValueError(
            f"dimensions, k and scale must be positive, and the normals fit in {MAX_NORMAL_COMPONENTS}"
        )
    vector = F.col("embedding").cast("array<double>")
    is_valid = (F.array_size(vector) == dimensions) & F.forall(
        vector, lambda x: F.abs(x) < float("inf")
    )
    vectors = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_vectors = (
        vectors.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).toArrow()
    )
    centroids = _quantize(initial_vectors["vector"].combine_chunks(), dimensions, scale)
    points = materialize(_pack_points(vectors, dimensions, scale), "points")
    for _ in range(num_iterations if len(centroids) else 0):
        centroids = _update_centroids(points, centroids)

    assignments = materialize(_assign_clusters(points, centroids), "assignments")
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*"), F.try_sum("distance")
    )
    totals = {cluster: stats for cluster, *stats in cluster_stats.collect()}
    rows = [
        (cluster, centroid, *totals.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<bigint>, size bigint, inertia bigint"
    return ClusteringResult(
        assignments, create_local_df(embeddings.sparkSession, rows, schema)
    )
