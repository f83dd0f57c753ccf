"""Candidate generation for the Jaccard join: prune sets that cannot match and group the rest by pivot."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.collisions import Entries, find_colliding_entries
from tallymill.llm.documents import DOCUMENT_KEY_COLUMNS
from tallymill.llm.segments import SimilarityScheme, compute_set_digests
from tallymill.llm.words import Batches, chunk_text_batches
from tallymill.llm.workers import releases_memory
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.ranking import with_global_row_number
from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize

SET_DIGEST_COLUMNS = ["set_high", "set_low"]


def profile_sets(texts: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Compute each row's shingle set digest, size and ``placements`` (band, non-empty segment count, slack)."""

    @releases_memory
    def profile_batches(batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            sets = scheme.sets(batch["text"])
            segments = scheme.cut(sets)
            filled_counts = np.bincount(
                segments.placement[segments.filled], minlength=len(segments.row)
            )
            placements = pa.StructArray.from_arrays(
                [segments.band, filled_counts, segments.slack],
                ["band", "filled", "slack"],
            )
            offsets = pa.array(
                np.searchsorted(segments.row, np.arange(len(batch) + 1)), pa.int32()
            )
            columns = [
                *compute_set_digests(sets),
                sets.sizes,
                pa.ListArray.from_arrays(offsets, placements),
            ]
            yield pa.record_batch(
                [*batch.select(DOCUMENT_KEY_COLUMNS).columns, *columns],
                [*DOCUMENT_KEY_COLUMNS, *SET_DIGEST_COLUMNS, "size", "placements"],
            )

    return texts.mapInArrow(
        profile_batches,
        "doc_id bigint, doc_key bigint, set_high bigint, set_low bigint, size bigint, "
        "placements array<struct<band: bigint, filled: bigint, slack: bigint>>",
    )


def document_sort_key() -> Column:
    """Return the document key as a struct that sorts by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)


def find_candidate_sets(
    texts: DataFrame, profile: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return the distinct sets that may have a match, numbered as ``node`` with the fewest unshared segments first."""

    def emit_filled_segments(batches: Batches) -> Iterator[Entries]:
        seen: set[int] = set()
        for batch in chunk_text_batches(batches):
            sets = scheme.sets(batch["text"])
            segments, digests = scheme.cut(sets), compute_set_digests(sets)[0]
            is_new = np.array(
                [
                    digest not in seen and not seen.add(digest)
                    for digest in digests.tolist()
                ]
            )
            mask = segments.filled & is_new[segments.row][segments.placement]
            owners = digests[segments.row] ^ segments.band
            yield {
                "key": segments.signature[mask].view(np.int64),
                "owner": owners[segments.placement[mask]],
            }

    placements = profile.select(
        *DOCUMENT_KEY_COLUMNS, *SET_DIGEST_COLUMNS, "size", F.inline("placements")
    )
    num_entries = placements.agg(F.sum("filled")).first()[0] or 0
    collisions = find_colliding_entries(
        texts.select("text"),
        emit_filled_segments,
        "key bigint, owner bigint",
        num_entries,
    )
    distinct_placements = placements.groupBy(
        *SET_DIGEST_COLUMNS, "size", "band", "filled", "slack"
    ).agg(F.min(document_sort_key()).alias("holder"))
    distinct_placements = distinct_placements.withColumn(
        "owner", F.col("set_high").bitwiseXOR(F.col("band"))
    )
    segment_counts = distinct_placements.join(
        collisions.groupBy("owner").count(), "owner", "left"
    )
    segment_counts = segment_counts.withColumn(
        "private", F.col("filled") - F.coalesce("count", F.lit(0))
    )
    candidates = segment_counts.filter("private <= slack").groupBy(
        *SET_DIGEST_COLUMNS, "size", "holder.doc_id", "holder.doc_key"
    )
    candidates = materialize(
        candidates.agg(F.min("private").alias("private")), "unsettled"
    )
    return with_global_row_number(candidates, ["private", *SET_DIGEST_COLUMNS], "node")[
        0
    ].drop("private")


def _build_inverted_index(nodes: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return the colliding entries, each with its posting list's ``wholes``, ``deletions`` and ``pivot``.

    An entry is a ``whole`` segment or a one-deletion neighbor. Neighbors only need to match whole
    segments, so a Bloom filter of those keeps most neighbors out of the shuffle. ``spare`` is the number
    of probe units the set may skip, out of two per segment.
    """

    def build_entries(whole: bool) -> DataFrame:
        @releases_memory
        def emit(batches: Batches) -> Batches:
            for batch in chunk_text_batches(batches):
                segments = scheme.cut(scheme.sets(batch["text"]))
                segment_idx = slice(None) if whole else segments.segment
                signature = (
                    segments.signature
                    if whole
                    else segments.signature[segment_idx] - segments.shingle
                )
                placement_idx = segments.placement[segment_idx]
                yield pa.record_batch(
                    {
                        "signature": signature.view(np.int64),
                        "node": batch["node"].to_numpy()[segments.row][placement_idx],
                        "band": segments.band[placement_idx],
                        "segment": segments.number[segment_idx],
                        "spare": (
                            2 * np.bincount(segments.placement) - segments.slack - 1
                        )[placement_idx],
                    }
                )

        schema = (
            "signature bigint, node bigint, band bigint, segment bigint, spare bigint"
        )
        return (
            nodes.select("node", "text")
            .mapInArrow(emit, schema)
            .withColumn("whole", F.lit(whole))
        )

    signature = F.col("signature")
    whole_segments = materialize(build_entries(whole=True), "segments")
    _, neighbors = BloomFilter.of_keys(whole_segments, signature).split(
        build_entries(whole=False), signature
    )
    entries = whole_segments.unionByName(materialize(neighbors, "neighbors"))
    posting_stats = entries.groupBy("signature").agg(
        F.count("*").alias("length"),
        F.count_if("whole").alias("wholes"),
        F.min("node").alias("pivot"),
    )
    posting_stats = materialize(
        posting_stats.filter("length > 1 AND wholes > 0"), "lists"
    )
    index = salted_join(entries, posting_stats, ["signature"], "length", "node")
    return materialize(
        index.withColumn("deletions", index.length - index.wholes).drop("length"),
        "index",
    )


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Return ``(node, signature, whole, cost, pivot)`` for the posting lists each set must probe.

    A segment's first probe unit finds equal segments, and its second finds those one deletion away in
    either direction. Each set skips its ``spare`` most expensive units; units with no matches cost nothing.
    """

    def build_lookup(unit: int, whole: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(unit).alias("unit"), F.lit(whole).alias("whole"), cost.alias("cost")
        )

    segment_lookups = F.array(
        build_lookup(1, True, index.wholes - 1), build_lookup(2, False, index.deletions)
    )
    neighbor_lookups = F.array(build_lookup(2, True, index.wholes))
    lookups = index.repartition("node").select(
        "node",
        "band",
        "segment",
        "spare",
        "signature",
        "pivot",
        F.inline(F.when(index.whole, segment_lookups).otherwise(neighbor_lookups)),
    )
    running_cost_window = Window.partitionBy("node", "band", "segment").orderBy("unit")
    cost_rank_window = Window.partitionBy("node", "band").orderBy(
        F.desc("price"), "segment", F.desc("unit")
    )
    ranked = lookups.withColumn("price", F.sum("cost").over(running_cost_window))
    ranked = ranked.withColumn("rank", F.dense_rank().over(cost_rank_window))
    return ranked.filter("rank > spare AND cost > 0").select(
        "node", "signature", "whole", "cost", "pivot"
    )


def build_pivot_neighborhoods(nodes: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return ``(pivot, node, size, probes)`` for each node that probes, or is in, a pivot's probed posting lists.

    ``probes`` is the node's number of probes into those lists. Both sets of a matching pair find each
    other, so sets with no probes at all are dropped.
    """
    index = _build_inverted_index(nodes, scheme)
    probes = materialize(_allocate_probes(index), "probes")
    probed_lists = materialize(
        probes.groupBy("signature", "whole").agg(F.max("cost").alias("cost")), "probed"
    )
    postings = salted_join(index, probed_lists, ["signature", "whole"], "cost", "node")
    memberships = probes.select("pivot", "node", F.lit(1).alias("probes")).union(
        postings.select("pivot", "node", F.lit(0))
    )
    probing_nodes = nodes.select("node", "size").join(
        probes.select("node").distinct(), "node"
    )
    return (
        memberships.groupBy("pivot", "node")
        .agg(F.sum("probes").alias("probes"))
        .join(probing_nodes, "node")
    )
