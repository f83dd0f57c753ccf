"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.layout import coalesce_scan
from tallymill.operators.skew import salted_join
from tallymill.workspace import RollingCheckpoint

LINKS_PER_CONTRACTION = 2_000_000


def _contract_locally(links: DataFrame) -> DataFrame:
    """Replace the edges in each partition with star graphs over the same nodes.

    This preserves the components while shortening paths and removing duplicate edges before the shuffle.
    """

    def build_stars(batches: list) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        endpoints = np.concatenate([table["node"].to_numpy(), table["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (src != dst).any():
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            src, dst = parent[src], parent[dst]
        is_non_root = nodes != nodes[parent]
        return pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[parent][is_non_root]}
        )

    def contract_partition(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= LINKS_PER_CONTRACTION:
                yield build_stars(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield build_stars(buffer)

    return links.mapInArrow(contract_partition, "node bigint, root bigint")


def _find_min_neighbors(links: DataFrame) -> DataFrame:
    """Return the nodes that violate the star structure, with their ``lowest`` neighbor and ``degree``."""
    endpoints_df = links.select("node", "root").union(links.select("root", F.lit(None)))
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes_df.filter(F.col("lowest").isNotNull() & (F.col("degree") > 1))


def _large_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor."""
    roots_df = unsettled.withColumnRenamed("node", "root")
    joined_df = salted_join(links, roots_df, ["root"], "degree", "node", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbors to its minimum neighbor."""
    joined_df = salted_join(links, unsettled, ["node"], "degree", "root", "left")
    node = F.when(F.col("lowest") < F.col("root"), F.col("root")).otherwise(
        F.col("node")
    )
    return joined_df.select(
        node.alias("node"), F.coalesce("lowest", "root").alias("root")
    )


def find_component_roots(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the minimum id in its component.

    The number of iterations is logarithmic in the path length, and the edge count never grows.
    """
    endpoints = F.col(src_col).cast("bigint"), F.col(dst_col).cast("bigint")
    links = coalesce_scan(edges_df).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    step, next_step = _large_star, _small_star
    link_checkpoint = RollingCheckpoint("links")
    node_checkpoint = RollingCheckpoint("nodes")
    while True:
        links = link_checkpoint.follow_with(_contract_locally(links))
        unsettled = node_checkpoint.follow_with(_find_min_neighbors(links))
        if unsettled.isEmpty():
            return links
        links = step(links, unsettled).distinct()
        step, next_step = next_step, step


def label_components(
    nodes_df: DataFrame, edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``(node, component, component_size)`` for each of the distinct nodes, including isolated ones."""
    roots_df = find_component_roots(edges_df, src_col, dst_col)
    sizes_df = roots_df.groupBy("root").agg((F.count("*") + 1).alias("component_size"))
    members_df = salted_join(roots_df, sizes_df, ["root"], "component_size", "node")
    connected_df = members_df.unionByName(sizes_df.withColumn("node", F.col("root")))
    return nodes_df.join(connected_df, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
