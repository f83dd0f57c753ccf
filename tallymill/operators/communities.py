"""Community detection on per-group weighted word graphs by greedy modularity merging (Clauset et al., 2004).

In each pass, a community picks the higher-strength neighbor with the largest modularity gain and merges
into it, unless it is itself a merge target. The graph is then contracted, so later passes are cheaper.
Every pass performs at least one merge, and iteration stops only when no merge increases modularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.components import find_component_roots
from tallymill.operators.ranking import with_global_row_number, top_k_per_group
from tallymill.operators.skew import salted_join
from tallymill.workspace import RollingCheckpoint, materialize

TOP_WORD_COUNT = 5

_EDGE_DIRECTIONS = (("1", "2"), ("2", "1"))


def _join_edge_endpoints(
    edges_df: DataFrame, nodes_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``nodes_df``, which must include ``degree``, to both endpoints of each edge, with suffixes 1 and 2.

    The last of ``join_keys`` identifies the endpoint; the others are shared by both endpoints.
    """
    *shared_keys, node_key = join_keys
    for suffix, other_suffix in _EDGE_DIRECTIONS:
        renamed_df = nodes_df.toDF(
            *(
                name if name in shared_keys else name + suffix
                for name in nodes_df.columns
            )
        )
        edges_df = salted_join(
            edges_df,
            renamed_df,
            [*shared_keys, node_key + suffix],
            f"degree{suffix}",
            node_key + other_suffix,
            how,
        )
    return edges_df


def _choose_merge_targets(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add the ``target`` that each node merges into in this pass, or null if it has none."""
    left, right = (
        F.expr(f"(strength{suffix} AS strength, node{suffix} AS node)")
        for suffix in "12"
    )
    gain = F.col("weight") - F.col("strength1") / F.col("total1") * F.col("strength2")
    candidates_df = _join_edge_endpoints(edges_df, nodes_df, ["node"]).select(
        F.least(left, right).node.alias("node"),
        F.greatest(left, right).node.alias("target"),
        gain.alias("gain"),
    )
    best_merges_df = (
        candidates_df.filter("gain > 0")
        .groupBy("node")
        .agg(F.max(F.struct("gain", "target")).target.alias("target"))
    )
    targets_df = best_merges_df.select(F.col("target").alias("node")).distinct()
    return nodes_df.join(
        best_merges_df.join(targets_df, "node", "left_anti"), "node", "left"
    )


def _run_merge_passes(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Merge communities until convergence and return ``(node, target)`` for every merge."""
    checkpoint = RollingCheckpoint("links")
    merges_df = nodes_df.select("node", F.col("node").alias("target")).limit(0)
    while True:
        nodes_df = materialize(_choose_merge_targets(edges_df, nodes_df), "merges")
        merging_df = nodes_df.filter("target IS NOT NULL")
        if merging_df.isEmpty():
            return merges_df
        merges_df = merges_df.union(merging_df.select("node", "target"))
        left, right = (
            F.coalesce(f"target{suffix}", f"node{suffix}") for suffix in "12"
        )
        remapped_df = _join_edge_endpoints(
            edges_df, merging_df.select("node", "target", "degree"), ["node"], "left"
        ).filter(left != right)
        endpoints = F.least(left, right).alias("node1"), F.greatest(left, right).alias(
            "node2"
        )
        edges_df = checkpoint.follow_with(
            remapped_df.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))
        )
        nodes_df = nodes_df.groupBy(
            F.coalesce("target", "node").alias("node"), "total"
        ).agg(F.sum("strength").alias("strength"), F.sum("degree").alias("degree"))


def _with_community_z_score(labelled_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``distinction``, the z-score of a word's intra-community weight against the weight expected by chance.

    A word that co-occurs with everything, such as "the", has high strength but a low z-score.
    """
    internal_edges_df = _join_edge_endpoints(
        edges_df, labelled_df.select("node", "root", "degree"), ["node"]
    ).filter("root1 = root2")
    internal_weights_df = (
        internal_edges_df.select(
            F.explode(F.array("node1", "node2")).alias("node"), "weight"
        )
        .groupBy("node")
        .sum("weight")
    )
    shares_df = labelled_df.groupBy("root").agg(
        F.expr("try_divide(sum(strength), max(total)) AS share"), F.count("*")
    )
    joined_df = salted_join(
        labelled_df,
        shares_df.toDF("root", "share", "members"),
        ["root"],
        "members",
        "word",
    )
    expected_weight = F.col("strength") * F.col("share")
    z_score = F.try_divide(F.col("inside") - expected_weight, F.sqrt(expected_weight))
    return joined_df.join(
        internal_weights_df.toDF("node", "inside"), "node", "left"
    ).withColumn("distinction", z_score)


def detect_communities(
    words_df: DataFrame, pairs_df: DataFrame, group_col: str
) -> DataFrame:
    """Return one ``(group_col, community, community_size, word, strength)`` row per group and word.

    ``pairs_df`` lists each edge once, as ``(group_col, word1, word2, weight)`` with an integer weight. An
    isolated word forms its own community. Each community is named after its five most distinctive words.
    """
    pairs_df = materialize(pairs_df, "pairs")
    endpoints_df = pairs_df.select(
        group_col, F.explode(F.array("word1", "word2")).alias("word"), "weight"
    )
    word_stats = endpoints_df.unionByName(words_df, allowMissingColumns=True).groupBy(
        group_col, "word"
    )
    word_stats = word_stats.agg(
        F.count("weight").alias("degree"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("strength"),
    )
    nodes_df, _ = with_global_row_number(word_stats, [group_col, "word"], "node")
    totals_df = nodes_df.groupBy(group_col).agg(
        F.sum("strength").alias("total"), F.count("*").alias("words")
    )
    node_totals_df = salted_join(nodes_df, totals_df, [group_col], "words", "word")
    edges_df = materialize(
        _join_edge_endpoints(pairs_df, nodes_df, [group_col, "word"]).select(
            "node1", "node2", "weight"
        ),
        "links",
    )
    roots_df = find_component_roots(
        _run_merge_passes(
            edges_df, node_totals_df.select("node", "total", "strength", "degree")
        ),
        "node",
        "target",
    )

    labelled_df = materialize(
        node_totals_df.join(roots_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        "labelled",
    )
    order_by = [F.desc("distinction"), "word"]
    top_words_df = top_k_per_group(
        _with_community_z_score(labelled_df, edges_df),
        ["root"],
        order_by,
        TOP_WORD_COUNT,
        "place",
        ties=False,
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    names_df = top_words_df.groupBy("root").agg(
        F.array_join(ranked_words, " ").alias("community")
    )
    sizes_df = labelled_df.groupBy("root").agg(F.count("*").alias("community_size"))
    communities_df = materialize(names_df.join(sizes_df, "root"), "communities")
    members_df = salted_join(
        labelled_df, communities_df, ["root"], "community_size", "word"
    )
    return members_df.select(
        group_col, "community", "community_size", "word", "strength"
    )
