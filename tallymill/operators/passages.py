"""Shared passage detection: maximal exact word matches between documents, found from their boundaries.

Two occurrences of a shingle start a match if their preceding words differ, and end one if their
following words differ. A shingle with the same context everywhere can only be interior to a match and
is never paired, so a set of duplicates is paired only on its first and last shingles.

The remaining occurrences are split into context groups (the ``camp`` column), within which no pair can start
or end a match: either they have the same context word, found in several documents, or they come from one
document and have context words found in no other. Only different groups are paired, so the cost scales with
the number of passages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.arrays import indices, let
from tallymill.operators.skew import many_to_many_join, salted_join, tiled_self_join
from tallymill.workspace import materialize


def _make_sentinel_token() -> Column:
    """Return a token that is unique to the document and cannot occur in tokenized text."""
    return F.concat(F.lit(" "), "doc_id")


def _explode_shingles_with_context(documents: DataFrame, size: int) -> DataFrame:
    """Return ``(shingle, doc_id, start, before, after)``, padding document boundaries with a sentinel token."""

    def build_shingles(words: Column) -> Column:
        return F.transform(
            indices(F.array_size(words) - (size - 1)),
            lambda pos: F.struct(
                F.array_join(F.slice(words, pos + 1, size), " ").alias("shingle"),
                (pos + 1).alias("start"),
                F.coalesce(F.get(words, pos - 1), _make_sentinel_token()).alias(
                    "before"
                ),
                F.coalesce(F.get(words, pos + size), _make_sentinel_token()).alias(
                    "after"
                ),
            ),
        )

    return documents.select("doc_id", F.inline(let(F.col("words"), build_shingles)))


def _group_by_context_word(occurrences: DataFrame) -> DataFrame:
    """Return ``(shingle, opens, camp, doc_id, starts)``, grouped by the previous word if ``opens``, else the next."""
    stacked_context = F.expr(
        "stack(2, true, before, false, after) AS (opens, neighbor)"
    )
    context_keys = ["shingle", "opens", "neighbor"]
    doc_groups = occurrences.select(
        "shingle", "doc_id", "start", stacked_context
    ).groupBy(*context_keys, "doc_id")
    doc_groups = materialize(
        doc_groups.agg(F.collect_list("start").alias("starts")), "groups"
    )
    shared_contexts = materialize(
        doc_groups.groupBy(context_keys).count().filter("count > 1"), "shared-neighbors"
    )
    group_key = F.when(F.isnotnull("count"), F.col("neighbor")).otherwise(
        _make_sentinel_token()
    )
    joined = salted_join(
        doc_groups, shared_contexts, context_keys, "count", "doc_id", "left"
    )
    return materialize(
        joined.select("shingle", "opens", group_key.alias("camp"), "doc_id", "starts"),
        "camps",
    )


def _find_match_boundaries(context_groups: DataFrame) -> DataFrame:
    """Return ``(opens, doc1, doc2, start1, start2)`` for the first and last shingle of every match."""
    keys = ["shingle", "opens"]
    pairs = tiled_self_join(
        context_groups.select(*keys, "camp").distinct(), keys, "camp"
    )
    for side, other_side in (("first", "second"), ("second", "first")):
        members = context_groups.select(
            *keys,
            F.col("camp").alias(side),
            F.struct("doc_id", "starts").alias("member")
        )
        pairs = many_to_many_join(pairs, members, [*keys, side], other_side, "member")
        pairs = pairs.select(*keys, other_side, F.col("member").alias(side))
    cross_doc_pairs = pairs.filter("first.doc_id != second.doc_id")
    ordered = cross_doc_pairs.selectExpr(
        "opens", "least(first, second) AS one", "greatest(first, second) AS other"
    )
    boundaries = ordered.selectExpr("*", "explode(one.starts) AS start1")
    boundaries = boundaries.selectExpr("*", "explode(other.starts) AS start2")
    return boundaries.selectExpr(
        "opens", "one.doc_id AS doc1", "other.doc_id AS doc2", "start1", "start2"
    )


def find_shared_passages(documents: DataFrame, min_words: int) -> DataFrame:
    """Return ``(doc1, doc2, start1, start2, word_count)`` for maximal matches between ``(doc_id, words)`` rows.

    Start positions are 1-based. A passage repeated within a document yields one row per pair of positions.
    """
    occurrences = _explode_shingles_with_context(documents, min_words)
    context = F.struct("before", "after")
    boundary_shingles = occurrences.groupBy("shingle").agg(
        F.count("*").alias("count"),
        ((F.min(context) < F.max(context)) & (F.min("doc_id") < F.max("doc_id"))).alias(
            "turns"
        ),
    )
    boundary_shingles = materialize(boundary_shingles.filter("turns"), "turning-points")
    candidates = salted_join(
        occurrences, boundary_shingles, ["shingle"], "count", "doc_id"
    )
    # Matches at the same offset between two documents never overlap, so start and end boundaries alternate.
    window = Window.partitionBy(
        "doc1", "doc2", F.col("start1") - F.col("start2")
    ).orderBy("start1", F.desc("opens"))
    word_count = F.lead("start1").over(window) - F.col("start1") + min_words
    return (
        _find_match_boundaries(_group_by_context_word(candidates))
        .withColumn("word_count", word_count)
        .filter("opens")
        .drop("opens")
    )
