"""Centrality in weighted, undirected word graphs, one graph per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators import skew
from tallymill.workspace import RollingCheckpoint, materialize

STEPS_PER_CHECKPOINT = 5


class WordGraph:
    """Per-group word graphs built from ``(group, word1, word2, weight)`` rows, one row per edge.

    Words are assigned integer ids, and nodes and edges are materialized before iterating.
    """

    def __init__(self, pairs: DataFrame, group: str):
        self._group = group
        pairs = materialize(pairs, "pairs")
        endpoints = pairs.select(
            group, F.explode(F.array("word1", "word2")).alias("word"), "weight"
        )
        nodes = endpoints.groupBy(group, "word").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
        self._nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        self._has_hubs = not self._nodes.filter(
            F.col("degree") > skew.ROWS_PER_SALT
        ).isEmpty()
        self._links = materialize(self._directed(pairs), "links")

    def _directed(self, pairs: DataFrame) -> DataFrame:
        """Return each edge in both directions, with its normalized weight (``share``) and salt (``part``)."""
        node_cols = ["word", "node", "degree", "strength"]
        directions = [("1", "2"), ("2", "1")]
        for src, dst in directions:
            nodes = self._nodes.select(
                self._group, *(F.col(name).alias(name + src) for name in node_cols)
            )
            join_keys = [self._group, f"word{src}"]
            pairs = skew.salted_join(
                pairs, nodes, join_keys, f"degree{src}", f"word{dst}"
            )
        edge_structs = (
            F.struct(
                F.col(f"node{src}").alias("node"),
                F.col(f"node{dst}").alias("neighbor"),
                (F.col("weight") / F.col(f"strength{src}")).alias("share"),
                F.ceil(F.col(f"degree{src}") / skew.ROWS_PER_SALT).alias("parts"),
            )
            for src, dst in directions
        )
        edges = pairs.select(F.inline(F.array(*edge_structs)))
        return edges.withColumn("part", skew.assign_salt("neighbor", "parts")).drop(
            "parts"
        )

    def _send(self, node_values: DataFrame) -> DataFrame:
        """Join ``node_values``, which must include ``degree``, to each node's outgoing edges.

        Values aggregated by node are already partitioned on the join key, so an iteration costs
        one shuffle. Rows for high-degree nodes (hubs), if any, are replicated once per salt.
        """
        join_keys = ["node"]
        if self._has_hubs:
            with_salt_counts = node_values.withColumn(
                "parts", F.ceil(F.col("degree") / skew.ROWS_PER_SALT)
            )
            node_values = with_salt_counts.withColumn(
                "part", skew.explode_salts("parts")
            )
            join_keys.append("part")
        return self._links.join(node_values.hint("shuffle_hash"), join_keys)

    def rank(self, steps: int = 20, damping: float = 0.85) -> DataFrame:
        """Return ``(group, word, neighbor_count, score)`` after ``steps`` iterations of weighted PageRank.

        Scores start at 1 and are normalized by their graph's node count at the end, so one query plan
        handles all graphs without knowing their sizes in advance.
        """
        group = self._group
        scores = self._nodes.select("node", "degree", F.lit(1.0).alias("score"))
        score = (1 - damping + damping * F.sum(F.col("score") * F.col("share"))).alias(
            "score"
        )
        dst_node = F.col("neighbor").alias("node")
        degree = F.count("*").alias("degree")
        checkpoint = RollingCheckpoint("scores")
        for step in range(1, steps + 1):
            scores = self._send(scores).groupBy(dst_node).agg(degree, score)
            if step % STEPS_PER_CHECKPOINT == 0:
                scores = checkpoint.follow_with(scores)
        graph_sizes = self._nodes.groupBy(group).agg(F.count("*").alias("size"))
        nodes_with_size = skew.salted_join(
            self._nodes, graph_sizes, [group], "size", "word"
        )
        return nodes_with_size.join(scores.drop("degree"), "node").select(
            group,
            "word",
            F.col("degree").alias("neighbor_count"),
            (F.col("score") / F.col("size")).alias("score"),
        )
