"""Locality-sensitive hashing: documents whose signatures match in at least one band are candidate pairs.

Signature tables have a unique ``doc_id`` and a ``signature`` array.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.copies import CopyGroups, group_copies
from tallymill.operators.skew import tiled_self_join_with_sizes, salted_join
from tallymill.workspace import materialize

BUCKET_KEY = ["band_no", "band"]


@dataclass(frozen=True)
class Banding:
    """An LSH banding scheme that splits signatures of ``length`` values into ``bands`` equal, contiguous bands."""

    length: int
    bands: int

    def __post_init__(self):
        if self.length < 1 or self.bands < 1 or self.length % self.bands:
            raise ValueError(
                f"{self.bands} bands do not divide a signature of {self.length}"
            )

    @property
    def width(self) -> int:
        """The number of values in a band."""
        return self.length // self.bands

    def cut(self, signatures: DataFrame) -> DataFrame:
        """Explode each signature into ``(doc_id, band_no, band)`` rows, with bands numbered from 0."""
        band_no = F.explode(F.sequence(F.lit(0), F.lit(self.bands - 1))).alias(
            "band_no"
        )
        band = F.slice(
            "signature", F.col("band_no") * self.width + 1, self.width
        ).alias("band")
        return signatures.select("doc_id", "signature", band_no).select(
            "doc_id", "band_no", band
        )


def find_shared_buckets(bands: DataFrame) -> DataFrame:
    """Return the buckets with two or more documents, with their ``document_count`` and ``first_doc``."""
    buckets = bands.groupBy(*BUCKET_KEY).agg(
        F.count("*").alias("document_count"), F.min("doc_id").alias("first_doc")
    )
    return buckets.filter(F.col("document_count") > 1)


def build_bucket_edges(bands: DataFrame) -> DataFrame:
    """Return ``(doc_id, first_doc)`` edges to each bucket's lowest id from its other members.

    They yield the same connected components as the full set of candidate pairs, with one row per bucket
    member instead of one per pair. An edge is repeated for each band that produces it.
    """
    buckets = materialize(find_shared_buckets(bands), "buckets")
    edges = salted_join(bands, buckets, BUCKET_KEY, "document_count", "doc_id")
    return edges.filter(F.col("doc_id") != F.col("first_doc")).select(
        "doc_id", "first_doc"
    )


def find_distinct_bucket_pairs(bands: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each pair ``doc1 < doc2`` that shares a bucket, exactly once per ``by`` group.

    Each document carries its shared bucket ids from earlier bands, and a pair is emitted only for the first
    band in which it collides. This avoids a shuffle to deduplicate the pairs.
    """
    bucket_keys = [*by, *BUCKET_KEY]
    shared_buckets = bands.groupBy(bucket_keys).count().filter(F.col("count") > 1)
    shared_buckets = materialize(
        shared_buckets.withColumn("bucket", F.monotonically_increasing_id()), "buckets"
    )
    prior_bands = (
        Window.partitionBy("doc_id", *by)
        .orderBy("band_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    member = F.struct(
        "doc_id", F.collect_list("bucket").over(prior_bands).alias("earlier")
    ).alias("member")
    members = salted_join(bands, shared_buckets, bucket_keys, "count", "doc_id").select(
        *by, "bucket", "count", member
    )
    collisions = tiled_self_join_with_sizes(members, [*by, "bucket"], "member", "count")
    first_collisions = collisions.filter(
        ~F.arrays_overlap("first.earlier", "second.earlier")
    )
    return first_collisions.select(*by, "first.doc_id", "second.doc_id").toDF(
        *by, "doc1", "doc2"
    )


def find_representative_candidates(groups: CopyGroups, banding: Banding) -> DataFrame:
    """Return candidate pairs among duplicate-group representatives with signatures, plus within-group pairs."""
    return find_distinct_bucket_pairs(banding.cut(groups.leaders)).union(
        groups.inner_pairs()
    )


def find_candidate_pairs(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Return the distinct pairs ``doc1 < doc2`` that match in any band. ``signatures`` must be materialized."""
    groups = group_copies(signatures.select("doc_id", "signature"), "signature")
    return groups.expand(find_representative_candidates(groups, banding))


def compare_bandings(
    groups: CopyGroups, similar_pairs: DataFrame, bandings: Sequence[Banding]
) -> DataFrame:
    """Compute each banding's precision and recall against the ground-truth ``similar_pairs`` of representatives.

    Pairs involving duplicates are counted from group sizes rather than enumerated.
    """
    # "evidence" is a bitmask: the lowest bit marks a similar pair, and each higher bit a banding that finds it.
    bandings_by_bit = {2 << index: banding for index, banding in enumerate(bandings)}
    band_dfs = (
        banding.cut(groups.leaders).withColumn("bit", F.lit(bit))
        for bit, banding in bandings_by_bit.items()
    )
    candidates = find_distinct_bucket_pairs(reduce(DataFrame.union, band_dfs), ["bit"])
    similar_bits = F.when(
        F.col("doc1") == F.col("doc2"), 1 + sum(bandings_by_bit)
    ).otherwise(1)
    flagged_pairs = candidates.union(similar_pairs.select(similar_bits, "doc1", "doc2"))
    pairs = flagged_pairs.groupBy("doc1", "doc2").agg(F.bit_or("bit").alias("evidence"))

    def count_pairs(mask: int) -> Column:
        matching_count = F.when(
            F.col("evidence").bitwiseAND(mask) == mask, F.col("pair_count")
        )
        return F.coalesce(F.sum(matching_count), F.lit(0))

    metric_structs = (
        F.struct(
            F.lit(banding.bands).alias("band_count"),
            count_pairs(bit).alias("candidate_pairs"),
            count_pairs(1).alias("similar_pairs"),
            count_pairs(bit + 1).alias("found_pairs"),
        )
        for bit, banding in bandings_by_bit.items()
    )
    totals = (
        groups.weigh(pairs)
        .agg(F.array(*metric_structs).alias("rows"))
        .select(F.inline("rows"))
    )
    return totals.withColumns(
        {
            "pair_precision": F.try_divide("found_pairs", "candidate_pairs"),
            "pair_recall": F.try_divide("found_pairs", "similar_pairs"),
        }
    )
