"""Find near-duplicate passages by comparing the shingles of (query, source) text pairs in batches.

Whole passages are matched first, then exact spans, and finally similar spans. Each step only considers what the
previous steps left unmatched. Every pair has one or more *alignments* ``(shift, start, end)``, sorted by shift:
query spans that start in ``[start, end)`` may duplicate the source spans that start ``shift`` positions later.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.compact_windows import sliding_jaccard_similarities
from tallymill.llm.passage_search import (
    TOLERANCE,
    PassageSearchConfig,
    filter_candidate_spans,
    count_flags_per_span,
)
from tallymill.llm.shingle_pairs import SHINGLES_PER_BATCH, Passages, ShinglePairs
from tallymill.llm.whole_passages import find_whole_passages
from tallymill.llm.words import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    split_by_cost,
    sort_hashes,
)


class PassageMatch(NamedTuple):
    """A duplicate passage, as word offsets from its first shared shingle to its last."""

    start: int
    end: int
    source_start: int
    similarity: float


def _find_exact_spans(
    pairs: ShinglePairs,
    candidates: np.ndarray,
    max_shifts: np.ndarray,
    search: PassageSearchConfig,
) -> Passages:
    """Find the candidate spans with the same shingles as a source span at most ``max_shifts`` positions later.

    Spans are compared by the sum of their shingle hashes.
    """

    def sum_span_hashes(side: Ragged, starts: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(np.append(np.uint64(0), side.values))
        return prefix_sums[starts + search.length] - prefix_sums[starts]

    query_positions = candidates[
        count_flags_per_span(pairs.occurrences > 0, search)[candidates] == search.length
    ]
    rows = np.flatnonzero(np.bincount(pairs.rows[query_positions]))
    source_spans = concat_ranges(
        pairs.source.bounds[rows],
        np.maximum(pairs.source.sizes[rows] - search.length + 1, 0),
    )
    query_sums, (order, source_sums) = sum_span_hashes(
        pairs.own, query_positions
    ), sort_hashes(sum_span_hashes(pairs.source, source_spans))
    indices = np.searchsorted(source_sums, query_sums)
    has_match = np.searchsorted(source_sums, query_sums, "right") > indices
    query_positions = query_positions[has_match]
    source_positions = source_spans[order[indices[has_match]]]
    within_limit = (
        source_positions - query_positions
        <= (max_shifts + pairs.offsets)[pairs.rows[query_positions]]
    )
    starts, source_starts, sizes = pairs.runs(
        query_positions[within_limit], source_positions[within_limit]
    )
    return Passages(
        starts, starts + sizes + search.length - 1, source_starts, np.ones(len(starts))
    )


def _distance_to_shared_shingle(
    pairs: ShinglePairs,
    positions: np.ndarray,
    step: int,
    source_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Count the steps from each query position to the first shingle that also occurs in its source span."""
    source_codes = pairs.source_codes[source_starts[:, None] + np.arange(length)]
    distances = np.zeros_like(positions)
    pending = np.arange(len(positions))
    while len(pending):
        query_codes = pairs.own_codes[positions[pending] + step * distances[pending]]
        pending = pending[(source_codes[pending] != query_codes[:, None]).all(axis=1)]
        distances[pending] += 1
    return distances


def _find_similar_spans(
    pairs: ShinglePairs,
    candidates: np.ndarray,
    alignments: Ragged,
    search: PassageSearchConfig,
) -> Passages:
    """Find the runs of candidate spans that reach the similarity threshold in at least one alignment."""
    query = pairs.own
    source = pairs.source
    length = search.length
    rows, (shifts, range_starts, ends) = (
        np.arange(len(query.sizes)).repeat(alignments.sizes),
        alignments.values.T,
    )
    range_starts = np.maximum(np.maximum(range_starts, -shifts), 0)
    ends = np.minimum(
        ends, np.minimum(query.sizes[rows], source.sizes[rows] - shifts) - length + 1
    )
    range_starts, ends = (
        np.searchsorted(candidates, query.bounds[rows] + positions)
        for positions in (range_starts, ends)
    )
    counts = np.maximum(ends - range_starts, 0)
    query_positions = candidates[concat_ranges(range_starts, counts)]
    source_positions = query_positions + np.repeat(shifts + pairs.offsets[rows], counts)

    starts, source_starts, sizes = pairs.runs(query_positions, source_positions)
    shingle_counts = sizes + length - 1
    query_runs = query.spans(starts, shingle_counts)
    source_runs = source.spans(source_starts, shingle_counts)
    similarities = sliding_jaccard_similarities(
        query_runs.values, source_runs.values, length
    )[concat_ranges(query_runs.bounds[:-1], sizes)]
    is_similar = similarities >= search.threshold

    starts, source_starts, sizes = pairs.runs(
        query_positions[is_similar], source_positions[is_similar]
    )
    max_similarities, ends = (
        np.maximum.reduceat(similarities[is_similar], sizes_to_offsets(sizes)[:-1]),
        starts + sizes + length - 1,
    )
    left_trim = _distance_to_shared_shingle(pairs, starts, 1, source_starts, length)
    right_trim = _distance_to_shared_shingle(
        pairs, ends - 1, -1, source_starts + sizes - 1, length
    )
    return Passages(
        starts + left_trim,
        ends - right_trim,
        source_starts + left_trim,
        max_similarities,
    )


def _drop_contained_passages(passages: Passages) -> Passages:
    """Drop passages that are contained in another, and return the rest sorted by start."""
    order = np.lexsort((-passages.similarities, -passages.ends, passages.starts))
    ends = passages.ends[order]
    order = order[ends > np.maximum.accumulate(np.append(0, ends))[:-1]]
    return Passages(*(values[order] for values in passages))


def _add_matching_spans(
    passages: Passages,
    pairs: ShinglePairs,
    is_shared: np.ndarray,
    alignments: Ragged,
    max_shifts: np.ndarray,
    search: PassageSearchConfig,
) -> Passages:
    """Add the exact span matches, and then the similar ones, that cover additional shared shingles."""

    def filter_uncovered(span_starts: np.ndarray) -> np.ndarray:
        starts, ends, _, _ = _drop_contained_passages(passages)
        gap_starts = np.append(0, ends)
        uncut = np.zeros(len(is_shared), bool)
        uncut[
            concat_ranges(
                gap_starts,
                np.maximum(np.append(starts, len(is_shared)) - gap_starts, 0),
            )
        ] = True
        return filter_candidate_spans(span_starts, is_shared, uncut, search)

    unshared_counts = count_flags_per_span(~is_shared & pairs.is_new, search)
    candidates = np.flatnonzero(
        unshared_counts <= (1 - search.threshold) * search.length + TOLERANCE
    )
    candidates = filter_uncovered(
        candidates[pairs.rows[candidates] == pairs.rows[candidates + search.length - 1]]
    )
    if len(candidates):
        passages = passages.extended(
            _find_exact_spans(pairs, candidates, max_shifts, search)
        )
        passages = passages.extended(
            _find_similar_spans(pairs, filter_uncovered(candidates), alignments, search)
        )
    return passages


def _minimal_cover_by_pair(
    passages: Passages, pairs: ShinglePairs, search: PassageSearchConfig
) -> list[list[PassageMatch]]:
    """For each pair, return the smallest subset of its passages that covers the same words."""
    starts, ends, source_starts, similarities = _drop_contained_passages(passages)
    rows = pairs.rows[starts]
    query_offsets = pairs.own.bounds[rows]
    source_offsets = pairs.source.bounds[rows]
    fields = (
        starts - query_offsets,
        ends - query_offsets + search.shingle_words - 1,
        source_starts - source_offsets,
        similarities,
    )
    matches: list[list[PassageMatch]] = [[] for _ in range(len(pairs.own.sizes))]
    for row, match in zip(
        rows.tolist(), map(PassageMatch, *(field.tolist() for field in fields))
    ):
        if len(row_matches := matches[row]) > 1 and row_matches[-2].end >= match.start:
            row_matches.pop()
        row_matches.append(match)
    return matches


def _median_shifts(alignments: Ragged) -> np.ndarray:
    return alignments.values[alignments.bounds[:-1] + alignments.sizes // 2, 0]


def _find_identical_pairs(
    query: Ragged, source: Ragged, search: PassageSearchConfig
) -> np.ndarray:
    is_identical = (query.sizes == source.sizes) & (query.sizes >= search.length)
    for row in np.flatnonzero(is_identical).tolist():
        is_identical[row] = query.row(row).tobytes() == source.row(row).tobytes()
    return is_identical


def find_pair_matches(
    query: Ragged, source: Ragged, alignments: Ragged, search: PassageSearchConfig
) -> list[list[PassageMatch]]:
    """For each row of ``query`` shingles, find the passages that duplicate one in the same row of ``source``."""
    matches = [
        [PassageMatch(0, size + search.shingle_words - 1, 0, 1.0)]
        for size in query.sizes.tolist()
    ]
    differing_rows = np.flatnonzero(~_find_identical_pairs(query, source, search))
    for batch_slice in split_by_cost(
        (query.sizes + source.sizes)[differing_rows], SHINGLES_PER_BATCH
    ):
        rows = differing_rows[batch_slice]
        pairs = ShinglePairs(query.take(rows), source.take(rows))
        batch_alignments = alignments.take(rows)
        whole_passages = find_whole_passages(
            pairs, _median_shifts(batch_alignments), search
        )
        passages = _add_matching_spans(
            whole_passages,
            pairs,
            pairs.occurrences > 0,
            batch_alignments,
            pairs.source.sizes,
            search,
        )
        for row, row_matches in zip(
            rows.tolist(), _minimal_cover_by_pair(passages, pairs, search)
        ):
            matches[row] = row_matches
    return matches


def _find_intra_document_passages(
    pairs: ShinglePairs,
    distances: np.ndarray,
    alignments: Ragged,
    search: PassageSearchConfig,
) -> Passages:
    """Find the whole passages after each pair's split point whose source ends before that point.

    The split point is one span length after the earliest start of the pair's alignments.
    """
    query, source = pairs.own, pairs.source
    split_points = np.clip(
        np.minimum.reduceat(alignments.values[:, 1], alignments.bounds[:-1])
        + search.length,
        0,
        query.sizes,
    )
    query_suffixes = query.spans(
        query.bounds[:-1] + split_points, query.sizes - split_points
    )
    source_prefixes = source.spans(
        source.bounds[:-1],
        np.clip(distances + split_points - search.shingle_words + 1, 0, source.sizes),
    )
    disjoint_pairs = ShinglePairs(query_suffixes, source_prefixes)
    starts, ends, source_starts, similarities = find_whole_passages(
        disjoint_pairs, _median_shifts(alignments) + split_points, search
    )
    rows = disjoint_pairs.rows[starts]
    query_offsets = (query.bounds - query_suffixes.bounds)[rows + 1]
    source_offsets = (source.bounds - source_prefixes.bounds)[rows]
    return Passages(
        starts + query_offsets,
        ends + query_offsets,
        source_starts + source_offsets,
        similarities,
    )


def find_intra_document_matches(
    query: Ragged,
    source: Ragged,
    distances: np.ndarray,
    alignments: Ragged,
    search: PassageSearchConfig,
) -> list[list[PassageMatch]]:
    """Like :func:`find_pair_matches`, for sources that start ``distances`` shingles before ``query`` in the same text.

    The query and source may overlap, but a span or whole passage only matches one that ends before it starts.
    """
    matches = []
    for batch_slice in split_by_cost(query.sizes + source.sizes, SHINGLES_PER_BATCH):
        rows = np.arange(batch_slice.start, batch_slice.stop)
        batch_distances = distances[batch_slice]
        pairs = ShinglePairs(query.take(rows), source.take(rows))
        batch_alignments = alignments.take(rows)
        whole_passages = _find_intra_document_passages(
            pairs, batch_distances, batch_alignments, search
        )
        seen_before = ~pairs.is_new | pairs.within_first(batch_distances)
        passages = _add_matching_spans(
            whole_passages,
            pairs,
            seen_before,
            batch_alignments,
            batch_distances - search.min_words,
            search,
        )
        matches += _minimal_cover_by_pair(passages, pairs, search)
    return matches
