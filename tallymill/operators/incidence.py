"""Sparse representations of the binary feature-by-document incidence matrix.

Like the other similarity operators, these take *feature sets*: rows with a unique ``doc_id`` and an
array of distinct ``features``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ranking import with_global_row_number
from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize

TILE_WIDTH = 64
ID_RANGE_BITS = 20


def build_incidence(feature_sets: DataFrame) -> DataFrame:
    """Return the nonzero matrix entries as ``(doc_id, feature)`` rows."""
    # explode_outer stops Catalyst from inferring a non-empty filter that would repeat the tokenization.
    incidence = feature_sets.select(
        "doc_id", F.explode_outer("features").alias("feature")
    )
    return incidence.filter(F.col("feature").isNotNull())


def build_vocabulary(feature_sets: DataFrame) -> DataFrame:
    """Return each distinct ``feature`` with its ``document_count``."""
    return (
        build_incidence(feature_sets)
        .groupBy("feature")
        .agg(F.count("*").alias("document_count"))
    )


def build_indexed_incidence(feature_sets: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(doc_id, feature, feature_id)`` and the vocabulary size; ids are 0-based, in code point order."""
    vocab, vocab_size = with_global_row_number(
        build_vocabulary(feature_sets), ["feature"], "feature_id"
    )
    incidence = salted_join(
        build_incidence(feature_sets), vocab, ["feature"], "document_count", "doc_id"
    )
    return incidence.select("doc_id", "feature", "feature_id"), vocab_size


def build_posting_lists(feature_sets: DataFrame) -> DataFrame:
    """Return one posting list per feature: ``(feature, row_no, document_count, doc_ids)``.

    Features are numbered without their ids. Ids are collected and sorted per id range in separate tasks,
    and only concatenated in the last step. Row size still grows with document frequency: if a feature can
    occur in many millions of documents, use :func:`build_matrix_tiles`, whose rows have a fixed size.
    """
    ranges = build_incidence(feature_sets).groupBy(
        "feature", F.shiftright("doc_id", ID_RANGE_BITS).alias("range_no")
    )
    ranges = materialize(
        ranges.agg(F.sort_array(F.collect_list("doc_id")).alias("ids")), "id-ranges"
    )
    feature_index, _ = with_global_row_number(
        ranges.select("feature").distinct(), ["feature"], "row_no"
    )
    doc_ids = F.flatten(F.sort_array(F.collect_list(F.struct("range_no", "ids"))).ids)
    postings = (
        ranges.groupBy("feature")
        .agg(doc_ids.alias("doc_ids"))
        .join(feature_index, "feature")
    )
    document_count = F.array_size("doc_ids").cast("bigint").alias("document_count")
    return postings.select("feature", "row_no", document_count, "doc_ids")


def build_matrix_tiles(feature_sets: DataFrame) -> DataFrame:
    """Return the dense matrix as tiles of one feature by 64 consecutive document ids, omitting empty tiles.

    ``cells`` is a bit string with one character per document, starting at ``first_doc``.
    """
    offset = F.pmod("doc_id", F.lit(TILE_WIDTH))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset.cast("int"))
    tiles = build_incidence(feature_sets).groupBy(
        "feature", (F.col("doc_id") - offset).alias("first_doc")
    )
    return tiles.agg(
        F.reverse(F.lpad(F.bin(F.bit_or(bit)), TILE_WIDTH, "0")).alias("cells")
    )


def pivot_incidence(feature_sets: DataFrame, doc_ids: Sequence[int]) -> DataFrame:
    """Pivot the matrix into a wide table with a row per feature and a 0/1 column for each of ``doc_ids``."""
    return (
        build_incidence(feature_sets)
        .groupBy("feature")
        .pivot("doc_id", list(doc_ids))
        .count()
        .fillna(0)
    )
