"""Test nearest-centroid search and clustering against a pure-Python integer k-means."""

import math
import random
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.centroids import Bisectors, cluster_embeddings
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def find_nearest_centroid(point, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
        for n, centroid in enumerate(centroids)
    )[::-1]


def reference_k_means(rows, dimensions, k, iterations=3):
    def is_valid(vector):
        return (
            vector
            and len(vector) == dimensions
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    def sort_key(row):
        return row[0] is None, sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]

    valid_rows = sorted((row for row in rows if is_valid(row[1])), key=sort_key)
    points = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    centroids = [point for _, point in points[:k]]
    for _ in range(iterations):
        labels = [find_nearest_centroid(point, centroids)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [sum(axis) // len(members) for axis in zip(*members)]
    return [
        (vec_id, *find_nearest_centroid(point, centroids)) for vec_id, point in points
    ], centroids


def assert_clusters_match_reference(spark, rows, dimensions, k):
    df = documents(spark, rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(["vector", "point", "cluster"], F.lit("mine"))
    )
    result = cluster_embeddings(df, dimensions, k)
    assignments, centroids = reference_k_means(rows, dimensions, k)
    assert_same_rows(result.assignments, assignments)
    distances = [
        [row[2] for row in assignments if row[1] == cluster]
        for cluster in range(len(centroids))
    ]
    assert_same_rows(
        result.clusters,
        [
            (n, centroids[n], len(dists), sum(dists))
            for n, dists in enumerate(distances)
        ],
    )


@pytest.mark.parametrize("reach", [2, 1 << 29])
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(reach):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-reach, reach, (12, 3))
    points = rng.integers(-reach, reach, (500, 3))
    centroids[7] = centroids[2]
    bisectors = Bisectors(centroids)
    nearest = bisectors.champions(points)
    actual = list(zip(nearest.tolist(), bisectors.distances(points, nearest).tolist()))
    assert actual == [
        find_nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]


def test_handles_ties_negative_means_and_skewed_vectors(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            (
                [rng.randrange(-4, 3) / 64 for _ in range(3)]
                if n % 3
                else [0.5, -0.01, 0.0]
            ),
        )
        for n in range(600)
    ]
    assert_clusters_match_reference(spark, rows, 3, 9)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (1, [-2.0, 2.0]),
        (None, [1e7, -1e-9]),
        (-7, [600.0, -0.0]),
    ]
    for k in (2, 16):
        assert_clusters_match_reference(
            spark, rows + list(enumerate(invalid_vectors, 10)), 2, k
        )
    assert_clusters_match_reference(spark, list(enumerate(invalid_vectors)), 2, 16)
    assert_clusters_match_reference(spark, [], 2, 16)


def test_rejects_overflowing_vectors_and_non_positive_k(spark):
    df = documents(spark, [(1, [1e30, 0.0])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="too long"):
        cluster_embeddings(df, 2)
    with pytest.raises(ValueError, match="positive"):
        cluster_embeddings(df, 2, k=0)


def test_embedding_clusters_query_matches_reference(spark, training_tables):
    embeddings = pq.read_table(
        f"{training_tables}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    assignments, centroids = reference_k_means(
        zip(*embeddings.to_pydict().values()), 64, 16
    )
    inertia = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    assert_same_rows(queries.embedding_clusters(spark, training_tables), expected)
