"""Detect and remove passages that are near-duplicates of an earlier passage.

Tokens are word shingles. For each of several hash functions, :mod:`.compact_windows` groups all
fixed-length spans of a text by their min-hash, and each window is joined to the earliest window in the corpus
with the same min-hash. The joined windows of a document are then intersected as intervals: a span
covered by enough of them is a candidate, and is verified against each source they point to,
both on its own and as part of a longer passage that may contain word insertions and deletions.

Deduplication needs only one earlier copy, so a passage that appears in a third of all documents costs
one comparison per copy. However, the earliest window may come from a different context, as happens with common
lines and clusters of variants. The windows of candidates that still have unmatched words are therefore compared
with all earlier windows that share their min-hash, in :mod:`.other_sources`. The resulting seed matches are then
extended along both texts as far as possible.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.collisions import Entries, find_colliding_entries
from tallymill.llm.compact_windows import (
    build_compact_windows,
    count_interval_coverage,
    find_true_runs,
)
from tallymill.llm.documents import (
    ASCII_WHITESPACE,
    DOCUMENT_KEY_COLUMNS,
    MAX_DOC_ID,
    wrap_documents,
    join_findings,
    select_keyed_texts,
    small_batches,
)
from tallymill.llm.other_sources import (
    ALIGNMENT_COLUMNS,
    PASSAGE_SCHEMA,
    contested_windows,
    cut_contexts,
    rank_to_doc_id,
    match_contexts,
)
from tallymill.llm.passage_matching import (
    find_intra_document_matches,
    find_pair_matches,
)
from tallymill.llm.passage_search import MAX_HASHES, PassageSearchConfig
from tallymill.llm.words import (
    Batches,
    Ragged,
    sizes_to_offsets,
    from_lists,
    find_run_offsets,
    shingles,
    hash_whitespace_tokens,
    chunk_text_batches,
    rebatch_by_key,
)
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.skew import salted_join, salted_lookup_join
from tallymill.workspace import RollingCheckpoint, materialize_and_cleanup, materialize

_BYTES_PER_WORD = 6
# A seed match is first extended by this many span lengths; the margin grows by this factor while the match continues.
_EXPANSION_FACTOR = 32

# A window's spans start from ``lead`` to ``lag`` tokens before its center. ``rank`` is the document id, nulls last.
_WINDOW_SCHEMA = (
    "key bigint, owner bigint, rank bigint, center int, lead smallint, lag smallint"
)
_INTERVAL_SORT_COLUMNS = [
    "doc_key",
    "source_key",
    "source_center",
    "function",
    "center",
]
_RANGE_COLUMNS = ["rank", "doc_key", "source_rank", "source_key", "start", "end"]


def _find_colliding_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the compact windows whose min-hash occurs more than once. Rows are deduplicated within each task."""

    def generate_windows(batches: Batches) -> Iterator[Entries]:
        seen_keys: set[int] = set()
        for batch in chunk_text_batches(batches):
            batch = batch.filter(
                [
                    key not in seen_keys and not seen_keys.add(key)
                    for key in batch["doc_key"].to_pylist()
                ]
            )
            tokens = shingles(
                hash_whitespace_tokens(batch["text"]), search.shingle_words
            )
            hash_index, text_index, left, center, right = build_compact_windows(
                tokens, search.length, search.hash_count
            )
            yield {
                "key": tokens.values[tokens.bounds[text_index] + center].view(np.int64)
                ^ hash_index,
                "owner": batch["doc_key"].to_numpy()[text_index],
                "rank": batch["rank"].to_numpy()[text_index],
                "center": center,
                "lead": np.minimum(center - left, search.length - 1),
                "lag": np.maximum(center + search.length - right, 0),
            }

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected_windows = (
        2 * search.hash_count * total_bytes // (_BYTES_PER_WORD * search.length)
    )
    return find_colliding_entries(
        texts, generate_windows, _WINDOW_SCHEMA, expected_windows
    )


def _get_earliest_windows(windows: DataFrame) -> DataFrame:
    """Return the earliest window (``source``) and the window ``count`` for each min-hash."""
    return windows.groupBy("key").agg(
        F.min(F.struct("rank", "doc_key", "center")).alias("source"),
        F.count("*").alias("count"),
    )


def _join_to_earliest(windows: DataFrame, earliest: DataFrame) -> DataFrame:
    """Join each window, as an interval of span starts, to its source. Partitioned and sorted by ``doc_key``."""
    intervals = salted_join(windows, earliest, ["key"], "count", "doc_key").selectExpr(
        "rank",
        "doc_key",
        "source.rank AS source_rank",
        "source.doc_key AS source_key",
        "source.center AS source_center",
        # Keeps votes from different hash functions distinct when their windows coincide.
        f"key & {MAX_HASHES - 1} AS function",
        "center",
        "center - lead AS start",
        "center - lag + 1 AS end",
    )
    return intervals.repartition("doc_key").sortWithinPartitions("doc_key")


def _merge_ranges(intervals: list[list[int]], max_gap: int) -> list[list]:
    """Merge ``(source_rank, source_key, start, end, shift)`` intervals within ``max_gap`` in position and shift.

    Instead of a single shift, each merged range has a sorted list of ``[shift, start, end]`` alignments.
    """
    merged: list[list] = []
    active: list[list] = []
    for *source, start, end, shift in sorted(intervals):
        active = [
            group
            for group in active
            if group[:2] == source and start <= group[3] + max_gap
        ]
        for group in active:
            if shift in group[4] or any(
                abs(shift - other_shift) <= max_gap
                for other_shift in reversed(group[4])
            ):
                group[3] = max(group[3], end)
                alignment = group[4].setdefault(shift, [shift, start, end])
                alignment[2] = max(alignment[2], end)
                break
        else:
            active.append([*source, start, end, {shift: [shift, start, end]}])
            merged.append(active[-1])
    return [
        [*range_fields, sorted(alignments.values())]
        for *range_fields, alignments in merged
    ]


def _find_candidate_ranges(joined: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the ranges of span starts that match at least ``min_votes`` earlier windows.

    Ranges merged per source have ``kind`` "sourced" and list their alignments in ``lineups``. A source is an earlier
    document, or the same document where it repeats a min-hash. Ranges with enough votes are also returned without
    alignments: as "voted" when counting votes from earlier documents, and as "recurring" when counting all votes.
    """
    min_votes = search.min_votes

    def find_document_ranges(
        rank: int, doc_key: int, intervals: np.ndarray
    ) -> list[list]:
        source_rank, source_key, source_center, _, center, start, end = intervals

        def has_min_votes(selection: np.ndarray | slice) -> np.ndarray:
            return (
                count_interval_coverage(start[selection], end[selection], end.max())
                >= min_votes
            )

        def merge_by_source(
            selection: np.ndarray, vote_mask: np.ndarray, *fields: np.ndarray
        ) -> list[list]:
            prefix_sums = sizes_to_offsets(vote_mask)
            overlapping = np.array(fields).T[
                selection & (prefix_sums[end] > prefix_sums[start])
            ]
            return [
                [*merged, "sourced"]
                for merged in _merge_ranges(overlapping.tolist(), 2 * search.length)
            ]

        ranges = [
            [rank, doc_key, *run, [], "recurring"]
            for run in find_true_runs(has_min_votes(slice(None)))
        ]
        if ranges and (is_earlier_doc := source_key != doc_key).sum() >= min_votes:
            vote_mask = has_min_votes(is_earlier_doc)
            ranges += [
                [rank, doc_key, *run, [], "voted"] for run in find_true_runs(vote_mask)
            ]
            ranges += merge_by_source(
                is_earlier_doc,
                vote_mask,
                source_rank,
                source_key,
                start,
                end,
                source_center - center,
            )
        if (
            ranges
            and (
                is_repeat := (intervals[1:4, 1:] == intervals[1:4, :-1]).all(axis=0)
            ).sum()
            >= min_votes
        ):
            shift = (
                center[
                    np.maximum.accumulate(
                        np.arange(len(center)) * np.append(True, ~is_repeat)
                    )
                ]
                - center
            )
            is_intra_doc = shift <= -search.min_words
            self_source = (np.full(len(shift), value) for value in (rank, doc_key))
            ranges += merge_by_source(
                is_intra_doc,
                has_min_votes(is_intra_doc),
                *self_source,
                start,
                end,
                shift,
            )
        return ranges

    def intersect_intervals(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "doc_key"):
            sorted_batch = batch.sort_by(
                [(name, "ascending") for name in _INTERVAL_SORT_COLUMNS]
            )
            fields = np.array([column.to_numpy() for column in sorted_batch.columns])
            # Deduplicate windows: a duplicate row read by several tasks emits its windows once per task.
            fields = fields[
                :, np.append(True, (fields[:, 1:] != fields[:, :-1]).any(axis=0))
            ]
            (ranks, doc_keys), intervals = fields[:2].tolist(), fields[2:]
            candidates = [
                (ranks[start], doc_keys[start], *candidate)
                for start, end in pairwise(find_run_offsets(fields[1]).tolist())
                if end - start >= min_votes
                for candidate in find_document_ranges(
                    ranks[start], doc_keys[start], intervals[:, start:end]
                )
            ]
            if candidates:
                *range_columns, alignments, kinds = zip(*candidates)
                columns = [
                    *map(pa.array, range_columns),
                    pa.array(alignments, pa.list_(pa.list_(pa.int64()))),
                    pa.array(kinds),
                ]
                yield pa.record_batch(columns, [*_RANGE_COLUMNS, "lineups", "kind"])

    range_schema = ", ".join(f"{name} bigint" for name in _RANGE_COLUMNS)
    return joined.mapInArrow(
        intersect_intervals,
        f"{range_schema}, lineups array<array<bigint>>, kind string",
    )


def _add_word_hashes(
    candidates: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add each candidate's hashed ``words`` and ``source_words``. Unreferenced texts are not shuffled.

    Both arrays include one extra span length on each side, and start at ``first_word`` and ``source_first_word``.
    """

    def hash_words(batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            words = hash_whitespace_tokens(batch["text"])
            short_hashes = Ragged(words.values.astype(np.int32), words.bounds)
            yield pa.record_batch(
                {"holder": batch["doc_key"], "words": short_hashes.to_lists()}
            )

    def get_slice_bounds(min_shift: Column, max_shift: Column) -> tuple[Column, Column]:
        first_word = F.greatest(F.col("start") + min_shift - search.length, F.lit(0))
        word_count = (
            F.col("end")
            + max_shift
            + (search.min_words - 1 + search.length)
            - first_word
        )
        return first_word.cast("int").alias("first_word"), word_count.cast("int").alias(
            "word_count"
        )

    def get_side_words(side: int) -> Column:
        return F.first(F.when(F.col("side") == side, F.col("words")), ignorenulls=True)

    doc_bounds = get_slice_bounds(F.lit(0), F.lit(0))
    source_bounds = get_slice_bounds(
        F.array_min("lineups")[0], F.array_max("lineups")[0]
    )
    sides = F.array(
        F.struct(F.col("doc_key").alias("holder"), *doc_bounds),
        F.struct(F.col("source_key").alias("holder"), *source_bounds),
    )
    requests = candidates.select(
        F.struct("*").alias("candidate"), F.posexplode(sides).alias("side", "request")
    )
    requests = requests.select("candidate", "side", "request.*")
    _, referenced_texts = BloomFilter.of_keys(requests, F.col("holder")).split(
        texts, F.col("doc_key")
    )
    word_hashes = referenced_texts.mapInArrow(
        hash_words, "holder bigint, words array<int>"
    )
    word_slices = salted_lookup_join(
        requests, word_hashes, ["holder"], "candidate"
    ).select(
        "candidate",
        "side",
        F.slice("words", F.col("first_word") + 1, F.col("word_count")).alias("words"),
    )
    paired = word_slices.groupBy("candidate").agg(
        get_side_words(0).alias("words"), get_side_words(1).alias("source_words")
    )
    offset_columns = {
        "first_word": doc_bounds[0],
        "source_first_word": source_bounds[0],
    }
    return paired.select("candidate.*", "words", "source_words").withColumns(
        offset_columns
    )


def _verify(candidates: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the candidates' passages that meet the similarity threshold."""

    def match_passages(batch: pa.RecordBatch, intra_document: bool) -> Batches:
        doc_tokens, source_tokens = (
            shingles(from_lists(batch[name]), search.shingle_words)
            for name in ("words", "source_words")
        )
        doc_offset, source_offset = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("first_word", "source_first_word")
        )
        alignment_counts = batch["lineups"].value_lengths().to_numpy()
        # Make the alignments relative to the word slices, and pad them by one span length on each side.
        origins = np.stack(
            [
                source_offset - doc_offset,
                doc_offset + search.length,
                doc_offset - search.length,
            ],
            axis=1,
        )
        flat_alignments = batch["lineups"].flatten().flatten().to_numpy().reshape(-1, 3)
        alignments = Ragged(
            flat_alignments - origins.repeat(alignment_counts, axis=0),
            sizes_to_offsets(alignment_counts),
        )
        if intra_document:
            matches = find_intra_document_matches(
                doc_tokens,
                source_tokens,
                doc_offset - source_offset,
                alignments,
                search,
            )
        else:
            matches = find_pair_matches(doc_tokens, source_tokens, alignments, search)
        if flat_matches := [
            (row, *match)
            for row, row_matches in enumerate(matches)
            for match in row_matches
        ]:
            rows, start, end, source_start, similarity = map(
                np.array, zip(*flat_matches)
            )
            start = doc_offset[rows] + start
            end = doc_offset[rows] + end
            match_columns = map(
                pa.array,
                (source_offset[rows] + source_start - start, start, end, similarity),
            )
            columns = [
                *batch.select(ALIGNMENT_COLUMNS[:-1]).take(rows).columns,
                *match_columns,
            ]
            yield pa.record_batch(
                columns, [*ALIGNMENT_COLUMNS, "start", "end", "similarity"]
            )

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            is_intra_doc = batch["doc_key"].to_numpy() == batch["source_key"].to_numpy()
            yield from match_passages(batch.filter(~is_intra_doc), intra_document=False)
            yield from match_passages(batch.filter(is_intra_doc), intra_document=True)

    return candidates.mapInArrow(verify_batches, PASSAGE_SCHEMA)


def _expand_candidates(seeds: DataFrame, margin: int) -> DataFrame:
    """Build candidates by extending the seed passages ``margin`` words in each direction, merging nearby ones."""
    start = F.greatest(F.min("start") - margin, F.lit(0))
    end = F.max("end") + margin
    alignments = F.sort_array(F.collect_set(F.array("shift", "start", "end")))
    grouped = seeds.groupBy(
        *ALIGNMENT_COLUMNS[:-1],
        F.floor(F.col("start") / margin),
        F.round(F.col("shift") / margin),
    )
    return grouped.agg(
        start.alias("start"), end.alias("end"), alignments.alias("lineups")
    ).select(*_RANGE_COLUMNS, "lineups")


def find_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find passages that are near-duplicates of an earlier passage.

    Returns ``(doc_id, doc_key, start, end, source_doc_id, source_key, source_start, similarity)``.

    Text is split into words on ASCII whitespace, with A-Z lowercased; positions are zero-based word offsets, and
    ``end`` is exclusive. The source is earlier by id, or earlier in the same document, so a passage's
    first occurrence is never returned, and duplicate rows do not match each other. Passages in one document
    may overlap. Null texts and texts shorter than ``min_words`` produce no passages.
    """
    texts = select_keyed_texts(documents).withColumn(
        "rank", F.coalesce("doc_id", F.lit(MAX_DOC_ID))
    )
    has_source = F.col("kind") == "sourced"

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return materialize_and_cleanup(
            lambda: _verify(_add_word_hashes(candidates, texts, search), search),
            "passages",
        )

    def run_search() -> DataFrame:
        checkpoint = RollingCheckpoint("windows")
        windows = checkpoint.advance(
            _find_colliding_windows, texts, search
        ).withColumnRenamed("owner", "doc_key")
        earliest = materialize(_get_earliest_windows(windows), "earliest")
        candidates = materialize_and_cleanup(
            lambda: _find_candidate_ranges(
                _join_to_earliest(windows, earliest), search
            ),
            "candidates",
        )
        initial_matches = verify_candidates(candidates.filter(has_source).drop("kind"))
        unresolved_windows = checkpoint.advance(
            contested_windows,
            windows,
            earliest,
            candidates.filter(~has_source),
            initial_matches,
            search,
        )
        contexts = checkpoint.advance(cut_contexts, texts, unresolved_windows, search)
        seeds = checkpoint.advance(match_contexts, contexts, search)
        matches = initial_matches.union(seeds)
        margin = search.length
        while not seeds.isEmpty():
            margin *= _EXPANSION_FACTOR
            extended = verify_candidates(
                materialize(_expand_candidates(seeds, margin), "widened")
            )
            matches = matches.union(extended)
            seeds = extended.filter(F.col("end") - F.col("start") > margin // 2)
        return matches.distinct()

    with small_batches(documents.sparkSession):
        passages = materialize_and_cleanup(run_search, "repeats")
    return passages.select(
        rank_to_doc_id("rank").alias("doc_id"),
        "doc_key",
        "start",
        "end",
        rank_to_doc_id("source_rank").alias("source_doc_id"),
        "source_key",
        (F.col("start") + F.col("shift")).alias("source_start"),
        "similarity",
    )


def _remove_word_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int]:
    """Remove the word spans and their trailing whitespace. Return the remaining text and the removed word count."""
    data = np.frombuffer(text, np.uint8)
    is_space = np.isin(np.arange(256), list(ASCII_WHITESPACE.encode()))[data]
    word_starts = np.flatnonzero(~is_space & np.append(True, is_space[:-1]))
    is_removed = count_interval_coverage(starts, ends, len(word_starts)) > 0
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(word_starts, prepend=0, append=len(data))
    )
    return data[keep_mask].tobytes(), is_removed.sum()


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages and return ``(document, repeated, passages, removed_words, kept_text)`` for every row.

    ``passages`` is the output of :func:`find_repeated_passages`, and ``document`` is the input row as a struct.
    ``repeated`` is true if the document contains a passage or is the source of one. ``kept_text`` is empty for null text.
    """
    result_type = pa.struct([("text", pa.string()), ("words", pa.int64())])

    @F.arrow_udf("text string, words bigint")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        span_starts = from_lists(starts)
        span_ends = from_lists(ends)
        rows = enumerate(texts.to_pylist())
        return pa.array(
            [
                text
                and _remove_word_spans(text, span_starts.row(row), span_ends.row(row))
                for row, text in rows
            ],
            result_type,
        )

    passage = F.struct(
        "start", "end", "source_doc_id", "source_start", "similarity"
    ).alias("passage")
    matched_docs = passages.select(*DOCUMENT_KEY_COLUMNS, passage).union(
        passages.select("source_doc_id", "source_key", F.lit(None))
    )
    passages_by_doc = matched_docs.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("passage")).alias("passages")
    )
    text = F.coalesce(F.make_valid_utf8("document.text"), F.lit(""))
    removal_result = remove_spans_udf(
        F.when(F.size("passages") > 0, text).cast("binary"),
        "passages.start",
        "passages.end",
    )
    return (
        join_findings(wrap_documents(documents), passages_by_doc)
        .withColumn("cut", removal_result)
        .select(
            "document",
            F.isnotnull("passages").alias("repeated"),
            F.coalesce("passages", F.array()).alias("passages"),
            F.coalesce("cut.words", F.lit(0)).alias("removed_words"),
            F.coalesce("cut.text", text).alias("kept_text"),
        )
    )
