"""Second pass of the duplicate passage search: match against every earlier window, not only the earliest.

Two windows with the same min-hash also have the same earliest window, so its position can serve as their join
key. Nearby positions are bucketed into one *site*. A document emits the words around its windows at a site once,
as a *context*, regardless of how many min-hashes they have. Identical contexts are deduplicated, and the query
contexts (those that still need a source) are compared with the source contexts in tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.collisions import Entries, find_colliding_entries
from tallymill.llm.compact_windows import count_interval_coverage, find_true_runs
from tallymill.llm.documents import MAX_DOC_ID, join_findings
from tallymill.llm.passage_search import PassageSearchConfig
from tallymill.llm.passage_tiles import find_tile_matches
from tallymill.llm.words import (
    Batches,
    Ragged,
    sizes_to_offsets,
    split_batches,
    from_binary,
    concat_ranges,
    shingles,
    hash_whitespace_tokens,
    chunk_text_batches,
    rebatch_by_key,
)
from tallymill.operators.layout import get_shuffle_partitions
from tallymill.operators.skew import TILE_COLUMNS, assign_tiles, salted_join
from tallymill.workspace import materialize

SITE_SHINGLES = 128
CONTEXTS_PER_TILE_SIDE = 4_096
_CONTEXTS_PER_BATCH = 1_024

ALIGNMENT_COLUMNS = ["rank", "doc_key", "source_rank", "source_key", "shift"]
PASSAGE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in [*ALIGNMENT_COLUMNS, "start", "end"])
    + ", similarity double"
)


def rank_to_doc_id(rank: str) -> Column:
    """Convert a rank column to a document id, mapping ``MAX_DOC_ID`` to null."""
    return F.nullif(rank, F.lit(MAX_DOC_ID))


def _build_document_spans(
    candidates_df: DataFrame, passages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Collect each document's ``cut`` (removed) words, ``recurring`` spans and ``open`` spans.

    A span is open if it has enough votes but is not fully removed yet. Each column is a list of
    ``[start, end)`` ranges.
    """
    span_kinds = ["cut", "recurring", "voted"]

    def compute_open_ranges(batches: Batches) -> Batches:
        for batch in batches:
            open_ranges = []
            for cut_ranges, voted_ranges in zip(
                batch["cut"].to_pylist(), batch["voted"].to_pylist()
            ):
                is_open = np.zeros(
                    max((end for _, end in voted_ranges), default=0), bool
                )
                for start, end in voted_ranges:
                    is_open[start:end] = True
                for start, end in cut_ranges:
                    is_open[start : max(end - search.min_words + 1, 0)] = False
                open_ranges.append(find_true_runs(is_open))
            yield batch.drop_columns("voted").append_column(
                "open", pa.array(open_ranges, pa.list_(pa.list_(pa.int64())))
            )

    columns = ["doc_key", F.array("start", "end").alias("run")]
    ranges_df = candidates_df.select(*columns, "kind").union(
        passages.select(*columns, F.lit("cut"))
    )
    grouped_df = ranges_df.groupBy("doc_key").agg(
        *(
            F.collect_list(F.when(F.col("kind") == kind, F.col("run"))).alias(kind)
            for kind in span_kinds
        )
    )
    ranges_schema = ", ".join(
        f"{name} array<array<bigint>>" for name in ("cut", "recurring", "open")
    )
    return grouped_df.mapInArrow(
        compute_open_ranges, f"doc_key bigint, {ranges_schema}"
    )


def contested_windows(
    windows: DataFrame,
    earliest: DataFrame,
    votes: DataFrame,
    passages: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return each document's ``cut`` words and its ``windows`` that are open or could be the source of an open one.

    Windows with the same site and alignment are merged. Their ``anchor`` is the position in this document that
    aligns with the start of the site.
    """
    first_start = F.col("center") - F.col("lead")
    last_start = F.col("center") - F.col("lag")

    def overlaps_any(ranges_column: str) -> Column:
        return F.exists(
            ranges_column,
            lambda interval: (interval[0] <= last_start) & (first_start < interval[1]),
        )

    spans_df = materialize(_build_document_spans(votes, passages, search), "marks")
    open_spans_df = spans_df.filter(F.size("open") > 0).select("doc_key", "open")
    open_keys_df = (
        windows.join(open_spans_df, "doc_key")
        .filter(overlaps_any("open"))
        .select("key")
        .distinct()
    )
    open_earliest_df = materialize(earliest.join(open_keys_df, "key"), "open-keys")
    matched_df = salted_join(
        windows, open_earliest_df, ["key"], "count", "doc_key"
    ).join(spans_df.drop("cut"), "doc_key")
    site = F.xxhash64(
        "source.doc_key", F.floor(F.col("source.center") / SITE_SHINGLES)
    ).alias("site")
    anchor = (F.col("center") - F.col("source.center") % SITE_SHINGLES).alias("anchor")
    merged_df = (
        matched_df.filter(overlaps_any("recurring"))
        .groupBy("doc_key", "rank", site, anchor)
        .agg(
            F.min(first_start).alias("first"),
            F.max(last_start).alias("last"),
            F.max(overlaps_any("open")).alias("is_open"),
        )
    )
    by_document = merged_df.groupBy(rank_to_doc_id("rank").alias("doc_id"), "doc_key")
    window_struct = F.struct("site", "anchor", "first", "last", "is_open")
    return by_document.agg(F.collect_list(window_struct).alias("windows")).join(
        spans_df.select("doc_key", "cut"), "doc_key"
    )


def cut_contexts(
    texts: DataFrame, contested: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Extract the hashed ``words`` around each window, starting at ``first_word``.

    For open windows, ``uncut`` is a mask of the shingles that contain a word not yet removed.
    """

    def extract_contexts(batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            words = hash_whitespace_tokens(batch["text"])
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["windows"].value_lengths().to_numpy()
            )
            window_fields = batch["windows"].flatten().flatten()
            site, center, first, last, is_open = (
                field.to_numpy(zero_copy_only=False) for field in window_fields
            )
            first = np.maximum(first - search.length, 0)
            end = np.minimum(
                last + search.min_words + search.length, words.sizes[doc_indices]
            )
            starts = words.bounds[doc_indices] + first
            sizes = end - first

            cut_ranges = batch["cut"].flatten().flatten().to_numpy().reshape(-1, 2)
            cut_ranges = (
                cut_ranges
                + np.repeat(words.bounds[:-1], batch["cut"].value_lengths().to_numpy())[
                    :, None
                ]
            )
            uncut_prefix = sizes_to_offsets(
                count_interval_coverage(*cut_ranges.T, len(words.values)) == 0
            )
            mask_sizes = (sizes - search.shingle_words + 1) * is_open
            positions = concat_ranges(starts, mask_sizes)
            yield pa.record_batch(
                {
                    "site": site,
                    "rank": batch["rank"].take(doc_indices),
                    "doc_key": batch["doc_key"].take(doc_indices),
                    "first_word": first,
                    "center": center - first,
                    "words": Ragged(
                        words.values[concat_ranges(starts, sizes)].astype(np.int32),
                        sizes_to_offsets(sizes),
                    ).to_binary(),
                    "uncut": Ragged(
                        uncut_prefix[positions + search.shingle_words]
                        > uncut_prefix[positions],
                        sizes_to_offsets(mask_sizes),
                    ).to_binary(),
                }
            )

    schema = "site bigint, rank bigint, doc_key bigint, first_word int, center int, words binary, uncut binary"
    return join_findings(texts, contested, "inner").mapInArrow(extract_contexts, schema)


def _prune_isolated_contexts(
    contexts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Drop unmatchable contexts from hot sites that need several tiles, e.g. a line in a third of all documents.

    Most shingles of a duplicate passage occur at least twice. A context with too few shingles that recur at its
    site, such as one that shares only that line, can neither have a source nor be one. Identical contexts count
    once, unless a later copy is open.
    """

    def generate_shingle_entries(batches: Batches) -> Iterator[Entries]:
        for batch in split_batches(batches):
            tokens = shingles(
                from_binary(batch["words"], np.int32), search.shingle_words
            )
            site, digest = (
                np.repeat(batch[name].to_numpy(), tokens.sizes)
                for name in ("site", "digest")
            )
            yield {"key": tokens.values.view(np.int64) ^ site, "owner": digest}

    hot_sites_df = materialize(
        contexts.groupBy("site")
        .count()
        .filter(F.col("count") > CONTEXTS_PER_TILE_SIDE),
        "crowded",
    )
    if hot_sites_df.isEmpty():
        return contexts
    doc_order = F.struct("rank", "doc_key")
    distinct_df = (
        salted_join(contexts, hot_sites_df, ["site"], "count", "doc_key")
        .groupBy("site", "digest")
        .agg(
            F.first("words").alias("words"),
            F.count("*").alias("copies"),
            (F.max(F.when(F.octet_length("uncut") > 0, doc_order)) > F.min(doc_order))
            .eqNullSafe(True)
            .alias("repeated"),
        )
    )
    distinct_df = materialize(distinct_df, "crowded-contexts")
    word_count = distinct_df.agg(F.sum(F.octet_length("words"))).first()[0] // 4
    collision_counts_df = (
        find_colliding_entries(
            distinct_df,
            generate_shingle_entries,
            "key bigint, owner bigint",
            word_count,
        )
        .groupBy("owner")
        .count()
    )
    matchable_df = collision_counts_df.filter(
        F.col("count") >= int(search.threshold * search.length)
    ).selectExpr("owner AS digest")
    isolated_df = (
        distinct_df.filter("NOT repeated")
        .select("digest", "copies")
        .join(matchable_df, "digest", "left_anti")
    )
    isolated_df = materialize(isolated_df, "loners")
    pruned_df = salted_join(
        contexts, isolated_df, ["digest"], "copies", "doc_key", "left"
    ).filter("copies IS NULL")
    return materialize(pruned_df.drop("copies"), "contexts")


def match_contexts(contexts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Find the passages that open windows share with any earlier window at the same site."""

    def match_tiles(batches: Batches) -> Batches:
        for tiles in rebatch_by_key(
            split_batches(batches, _CONTEXTS_PER_BATCH), "tile"
        ):
            tiles = tiles.sort_by(
                [
                    (name, "ascending")
                    for name in ("rank", "doc_key", "first_word", "center")
                ]
            )
            tile, rank, doc_key, first_word, center = (
                tiles[name].to_numpy().astype(np.int64)
                for name in ("tile", "rank", "doc_key", "first_word", "center")
            )
            tokens = shingles(
                from_binary(tiles["words"], np.int32), search.shingle_words
            )
            # Small tiles are batched together, so XOR in the tile id to keep shingles from matching across tiles.
            tokens = Ragged(
                tokens.values ^ np.repeat(tile.view(np.uint64), tokens.sizes),
                tokens.bounds,
            )
            doc_indices = sizes_to_offsets(doc_key[1:] != doc_key[:-1])
            uncut = from_binary(tiles["uncut"], np.bool_)
            matches = []
            for row, source, passage in find_tile_matches(
                tokens, center, doc_indices, uncut, search
            ):
                start = first_word[row] + passage.start
                end = first_word[row] + passage.end
                shift = first_word[source] + passage.source_start - start
                matches.append(
                    (
                        rank[row],
                        doc_key[row],
                        rank[source],
                        doc_key[source],
                        shift,
                        start,
                        end,
                        passage.similarity,
                    )
                )
            if matches:
                yield pa.record_batch(
                    list(map(pa.array, zip(*matches))),
                    [*ALIGNMENT_COLUMNS, "start", "end", "similarity"],
                )

    contexts = _prune_isolated_contexts(
        contexts.withColumn("digest", F.xxhash64("site", "center", "words")), search
    )
    first_occurrence = F.min(
        F.struct("rank", "doc_key", "first_word", "site", "center", "words")
    ).alias("holder")
    sources_df = contexts.groupBy("digest").agg(first_occurrence).select("holder.*")
    join_sides = contexts.filter(F.octet_length("uncut") > 0).drop(
        "digest"
    ), materialize(sources_df, "sources")
    join_sides = (
        side_df.withColumn("place", F.xxhash64("doc_key", "first_word"))
        for side_df in join_sides
    )
    query_tiles_df, source_tiles_df = assign_tiles(
        *join_sides, ["site"], "place", "place", (CONTEXTS_PER_TILE_SIDE,) * 2
    )
    tiled_df = query_tiles_df.unionByName(source_tiles_df, allowMissingColumns=True)
    tiled_df = tiled_df.withColumn("tile", F.xxhash64("site", *TILE_COLUMNS)).drop(
        "site", "place", *TILE_COLUMNS
    )
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(contexts.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(match_tiles, PASSAGE_SCHEMA).distinct()
