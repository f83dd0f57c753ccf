"""Verification step of the Jaccard join: compare candidate pairs exactly, in tiles of bounded size.

``seats`` assigns sets to pivots as ``(pivot, node, size, probes)``, and ``nodes`` holds their texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.segments import SimilarityScheme
from tallymill.operators.components import label_components
from tallymill.operators.layout import get_shuffle_partitions
from tallymill.operators.skew import explode_salts, assign_salt, salted_join
from tallymill.workspace import materialize

# Target size of each side of a tile, in sets and in shingles. Whichever limit is reached first applies.
TILE_SETS = 128
TILE_SHINGLES = 100_000
_MATRIX_COLUMNS = 4096


def _compute_match_matrix(
    shingle_sets: Iterator[set], left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """Return a boolean left-by-right matrix of the pairs with a Jaccard similarity of at least ``percent``.

    Intersection sizes are computed by multiplying binary incidence matrices.
    """
    vocabulary: dict = {}
    encoded_sets = [
        np.array(
            [vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles]
        )
        for shingles in shingle_sets
    ]
    sizes = np.array([len(encoded) for encoded in encoded_sets])
    shingle_ids = np.concatenate(encoded_sets)
    is_shared = np.bincount(shingle_ids) > 1
    row_indices = np.repeat(np.arange(len(encoded_sets)), sizes)
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids]
    row_indices = row_indices[is_shared[shingle_ids]]
    col_indices = col_indices[is_shared[shingle_ids]]
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        in_chunk = (start <= col_indices) & (col_indices < start + _MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(encoded_sets), col_indices[in_chunk].max() - start + 1), np.float32
        )
        matrix[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersections += (matrix[left] @ matrix[right].T).astype(np.int64)
    return 100 * intersections >= percent * (
        sizes[left, None] + sizes[right] - intersections
    )


def _verify(
    seats: DataFrame,
    nodes: DataFrame,
    scheme: SimilarityScheme,
    every_link: bool = False,
) -> DataFrame:
    """Return the edges ``(one, other)`` between matching ``left`` and ``right`` sets in each tile of ``seats``.

    Unless ``every_link`` is set, each tile emits only a spanning forest of its edges.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        shingle_sets = (scheme.word_set(text.as_py()) for text in tile["text"])
        match_matrix = _compute_match_matrix(shingle_sets, left, right, scheme.percent)
        node_ids = tile["node"].to_numpy()
        labels = np.arange(len(tile))
        edges = []
        for src, is_match in zip(left, match_matrix):
            neighbors = right[is_match]
            if not every_link:
                neighbor_labels, first_indices = np.unique(
                    labels[neighbors], return_index=True
                )
                neighbors = neighbors[first_indices[neighbor_labels != labels[src]]]
                labels[np.isin(labels, neighbor_labels)] = labels[src]
            edges += [
                (node_ids[src], dst_id)
                for dst_id in node_ids[neighbors]
                if dst_id != node_ids[src]
            ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    # A node appears in one tile per ``TILE_SETS`` candidates. Adaptive query execution can split any resulting skew.
    with_text = seats.join(nodes.select("node", F.col("text").cast("binary")), "node")
    tile_keys = ["pivot", "row", "column"]
    partitioned = with_text.repartition(
        get_shuffle_partitions(nodes.sparkSession), *tile_keys
    )
    return materialize(
        partitioned.groupBy(tile_keys).applyInArrow(
            verify_tile, "one bigint, other bigint"
        ),
        "verified",
    )


def _block_count(condition: Column) -> Column:
    num_sets = F.count_if(condition)
    num_shingles = F.sum(F.when(condition, F.col("size")))
    return F.least(
        num_sets,
        F.greatest(F.ceil(num_sets / TILE_SETS), F.ceil(num_shingles / TILE_SHINGLES)),
    )


def _assign_to_tile(
    seats: DataFrame, row: Column, column: Column, is_left: bool, is_right: bool
) -> DataFrame:
    side_flags = F.lit(is_left).alias("left"), F.lit(is_right).alias("right")
    return seats.select(
        "pivot", "node", row.alias("row"), column.alias("column"), *side_flags
    )


def _build_heuristic_tiles(seats: DataFrame) -> DataFrame:
    """Hash each set into up to two blocks of its most-probed pivot, and replicate the pivot to all its blocks."""
    top_pivot = F.max_by("pivot", F.struct("probes", -seats.pivot)).alias("pivot")
    members = seats.groupBy("node", "size").agg(top_pivot).filter("node != pivot")
    members = materialize(members, "followers")
    grid = members.groupBy("pivot").agg(
        F.count("*").alias("count"), _block_count(F.lit(True)).alias("blocks")
    )
    grid = materialize(grid, "grid")
    block_ids = F.array_distinct(
        F.array(
            assign_salt("node", "blocks"), assign_salt(F.bitwise_not("node"), "blocks")
        )
    )
    with_grid = salted_join(members, grid, ["pivot"], "count", "node")
    member_tiles = _assign_to_tile(
        with_grid, F.explode(block_ids), F.lit(0), True, True
    )
    return member_tiles.union(
        _assign_to_tile(
            grid.withColumn("node", grid.pivot),
            explode_salts("blocks"),
            F.lit(0),
            True,
            True,
        )
    )


def _build_exhaustive_tiles(seats: DataFrame) -> DataFrame:
    """Build tiles that pair each probe set (flagged by ``seeks``) with every set of the same pivot."""
    grid = seats.groupBy("pivot").agg(
        F.count("*").alias("count"),
        _block_count(seats.seeks).alias("rows"),
        _block_count(F.lit(True)).alias("columns"),
    )
    with_grid = salted_join(
        seats, materialize(grid.filter("rows > 0"), "grid"), ["pivot"], "count", "node"
    )
    probe_side = _assign_to_tile(
        with_grid.filter("seeks"),
        assign_salt("node", "rows"),
        explode_salts("columns"),
        True,
        False,
    )
    return probe_side.union(
        _assign_to_tile(
            with_grid,
            explode_salts("rows"),
            assign_salt("node", "columns"),
            False,
            True,
        )
    )


def find_spanning_edges(
    seats: DataFrame, nodes: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return a subset of the edges that yields the same connected components as the full edge set.

    A matching pair can be found from either side, so the exhaustive pass skips the probes of each
    pivot's largest component: any edge into it is found by a probe from a smaller component.
    """
    heuristic_edges = _verify(_build_heuristic_tiles(seats), nodes, scheme)
    components = label_components(nodes.select("node"), heuristic_edges, "one", "other")
    component_rank = F.struct("component_size", "component").alias("standing")
    ranked = materialize(
        seats.join(components.select("node", component_rank), "node"), "standings"
    )
    pivot_stats = ranked.groupBy("pivot").agg(
        F.max("standing").alias("leader"),
        F.min("standing").alias("last"),
        F.count("*").alias("seats"),
    )
    unresolved = salted_join(
        ranked,
        materialize(pivot_stats.filter("last < leader"), "leaders"),
        ["pivot"],
        "seats",
        "node",
    )
    unresolved = materialize(
        unresolved.withColumn("seeks", F.expr("probes > 0 AND standing < leader")),
        "contested",
    )
    return heuristic_edges.union(
        _verify(_build_exhaustive_tiles(unresolved), nodes, scheme)
    )


def find_all_edges(
    seats: DataFrame, nodes: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return all distinct edges, with ``one < other``."""
    tiles = _build_exhaustive_tiles(seats.withColumn("seeks", seats.probes > 0))
    return (
        _verify(tiles, nodes, scheme, every_link=True).filter("one < other").distinct()
    )
