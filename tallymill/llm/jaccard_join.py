"""Exact Jaccard similarity self-join on word shingles, using the pigeonhole filter in :mod:`.segments`.

1. Documents with identical shingle sets are collapsed into one node.
2. All non-empty segments are indexed. A set with more unshared segments than its slack has a probe
   allocation that returns no candidates, so it cannot have a match. This prunes most of a corpus.
3. The remaining sets index their segments and one-deletion neighborhoods. Each set allocates its probes
   using the posting list lengths as costs.
4. Each posting list is assigned to a pivot, its set with the fewest unshared segments. The sets that probe
   or appear in a pivot's lists are grouped into tiles of bounded size, where their words are compared exactly.

The pairs within a cluster are never enumerated. A first pass sends each set to one or two tiles, which
connects most of each cluster. A second, exhaustive pass compares only sets still in different components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    wrap_documents,
    join_findings,
    select_keyed_texts,
    small_batches,
)
from tallymill.llm.jaccard_candidates import (
    SET_DIGEST_COLUMNS,
    document_sort_key,
    build_pivot_neighborhoods,
    profile_sets,
    find_candidate_sets,
)
from tallymill.llm.jaccard_tiles import find_all_edges, find_spanning_edges
from tallymill.llm.segments import SimilarityScheme
from tallymill.operators.components import find_component_roots
from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize_and_cleanup, materialize


def _prepare_candidates(
    documents: DataFrame, scheme: SimilarityScheme
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row profile, the nodes (sets that may have a match) and their pivot neighborhoods."""
    texts = select_keyed_texts(documents)
    with small_batches(documents.sparkSession):
        profile = materialize(profile_sets(texts, scheme), "profile")
        nodes = join_findings(
            texts, find_candidate_sets(texts, profile, scheme), "inner"
        ).dropDuplicates(["node"])
        nodes = materialize(nodes, "nodes")
        return (
            profile.drop("placements"),
            nodes,
            materialize_and_cleanup(
                lambda: build_pivot_neighborhoods(nodes, scheme), "seats"
            ),
        )


def _find_duplicate_groups(documents: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return ``(doc_id, doc_key, size, first)`` per row; ``first`` is its cluster's first document, null for singletons."""
    profile, nodes, neighborhoods = _prepare_candidates(documents, scheme)
    roots = find_component_roots(
        find_spanning_edges(neighborhoods, nodes, scheme), "one", "other"
    )
    set_roots = nodes.join(roots, "node", "left").select(
        *SET_DIGEST_COLUMNS, F.coalesce("root", "node").alias("root")
    )
    sets = (
        profile.filter("size > 0")
        .groupBy(SET_DIGEST_COLUMNS)
        .agg(F.min(document_sort_key()).alias("first"), F.count("*").alias("copies"))
    )
    sets = materialize(
        sets.join(set_roots, SET_DIGEST_COLUMNS, "left").filter(
            "copies > 1 OR root IS NOT NULL"
        ),
        "sets",
    )
    component_sets = sets.filter("root IS NOT NULL")
    representatives = component_sets.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("rows")
    )
    representatives = materialize(representatives.filter("rows > 1"), "firsts")
    component_sets = salted_join(
        component_sets.drop("first"), representatives, ["root"], "rows", "set_low"
    )
    clusters = component_sets.drop("rows").unionByName(sets.filter("root IS NULL"))
    joined = salted_join(
        profile,
        materialize(clusters, "families"),
        SET_DIGEST_COLUMNS,
        "copies",
        "doc_key",
        "left",
    )
    return joined.select(*DOCUMENT_KEY_COLUMNS, "size", "first")


def find_near_duplicate_components(
    documents: DataFrame, scheme: SimilarityScheme = SimilarityScheme()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labeling each connected component by its smallest id.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size
    forms a single shingle. A null text or one without words has no shingles and matches nothing, not even
    other such texts. The similarity threshold is inclusive. ``component_id`` is null only if every id in
    the component is null.
    """
    return _find_duplicate_groups(documents, scheme).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: SimilarityScheme = SimilarityScheme()
) -> DataFrame:
    """Keep one row, with the smallest id, per :func:`find_near_duplicate_components` component, preserving all columns."""
    members = _find_duplicate_groups(documents, scheme).filter("first IS NOT NULL")
    keep_flags = members.select(
        *DOCUMENT_KEY_COLUMNS, (document_sort_key() == F.col("first")).alias("stays")
    )
    keep_flags = materialize(
        keep_flags.groupBy(*DOCUMENT_KEY_COLUMNS, "stays")
        .count()
        .filter("count > 1 OR NOT stays"),
        "fates",
    )
    wrapped = wrap_documents(documents)
    deduplicated = join_findings(
        wrapped, keep_flags.select(DOCUMENT_KEY_COLUMNS), "left_anti"
    )
    repeated_survivors = keep_flags.filter("stays")
    if not repeated_survivors.isEmpty():
        deduplicated = deduplicated.union(
            join_findings(
                wrapped, repeated_survivors.select(DOCUMENT_KEY_COLUMNS), "inner"
            ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
        )
    return deduplicated.select("document.*")


def similar_pairs(
    documents: DataFrame, scheme: SimilarityScheme = SimilarityScheme()
) -> DataFrame:
    """Return ``(doc_id, other_id)`` for every similar pair of distinct sets, each identified by its smallest id.

    Unlike the components, this result is quadratic in the size of a near-duplicate cluster; it is computed in tiles.
    """
    _, nodes, neighborhoods = _prepare_candidates(documents, scheme)
    edges = find_all_edges(neighborhoods, nodes, scheme)
    for endpoint in ("one", "other"):
        edges = edges.join(
            nodes.select(
                nodes.node.alias(endpoint), nodes.doc_id.alias(f"{endpoint}_name")
            ),
            endpoint,
        )
    sorted_ids = F.array_sort(F.array("one_name", "other_name"))
    return edges.select(sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"))
