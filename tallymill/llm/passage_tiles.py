"""Match query contexts against the source contexts of a tile without an all-pairs comparison.

Only :func:`.find_pair_matches` confirms a match. Before it is called, four upper bounds prune candidate sources.
Each overestimates the similarity, so there are no false negatives. With t as the threshold:

1. A duplicate has at least a fraction t of its shingles in its source, and therefore in the union of all sources.
2. Two sets of sizes a and b must share t * (a + b) / (1 + t) shingles, and every passage of a context has at
   least as many distinct shingles as the context's span with the fewest.
3. A passage needs (1 + t) * shared - t * (its length + the source's length) >= 0. This is a prefix sum at its
   end (*end score*) minus one at its start (*start score*), so a running minimum tests all passages at once.
4. A span shares no more shingles with the aligned source span than with that entire source.

Sources that have the same shingles of a query at the same offsets from their centers, such as copies of one
passage, form a single *group* for the last two bounds. The remaining sources are verified most similar first,
and only while they could remove another word. Every step is vectorized over many contexts.
"""

from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

from tallymill.llm.compact_windows import count_interval_coverage
from tallymill.llm.passage_matching import PassageMatch, find_pair_matches
from tallymill.llm.passage_search import (
    TOLERANCE,
    PassageSearchConfig,
    filter_candidate_spans,
    count_flags_per_span,
)
from tallymill.llm.words import (
    Ragged,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
    split_by_cost,
    sort_hashes,
)

_POSTINGS_PER_BATCH = 1 << 18
# Number of query contexts verified together. Also caps the sources tried per query in a round, which grows from one.
_CONTEXTS_PER_BATCH = 128


class _SearchTargets(NamedTuple):
    """Sorted positions of the query rows' ``uncut`` shingles and of their spans (``stretches``) that pass bound 1."""

    uncut: np.ndarray
    stretches: np.ndarray

    def last_uncut(self, positions: np.ndarray) -> np.ndarray:
        """Return the last uncut position at or before each position, or -1 if there is none."""
        count = np.searchsorted(self.uncut, positions, "right")
        return np.where(count > 0, self.uncut[count - 1], -1)


class _QueryRows(NamedTuple):
    """Concatenated copies of query ``rows``, one per group, delimited by ``bounds``.

    A *cell* is an index into the concatenation, and ``shared`` lists the cells whose shingle occurs in a source.
    A cell's position in the tile is its index plus its group's entry in ``offsets``.
    """

    rows: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    shared: np.ndarray

    def of(self, cells: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, cells, "right") - 1

    def runs(self, *parallel_arrays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index into ``shared`` of each run of consecutive cells within a group.

        A run also ends wherever one of ``parallel_arrays`` does not increase by exactly one.
        """
        is_boundary = np.zeros(len(self.shared) + 1, bool)
        is_boundary[np.searchsorted(self.shared, self.bounds)] = True
        for values in (self.shared, *parallel_arrays):
            is_boundary[1:-1] |= np.diff(values) != 1
        bounds = np.flatnonzero(is_boundary)
        return bounds[:-1], bounds[1:] - 1

    def rising(
        self,
        runs: tuple,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
        targets: _SearchTargets,
        length: int,
    ) -> np.ndarray:
        """Return whether each group has a passage over an uncut shingle whose end score is at least its start score.

        Both scores increase along a run, so only passages from a run's start to a run's end need to be tested.
        """
        starts, ends = (self.shared[indices] for indices in runs)
        group_ids = self.of(starts)
        # Lower each successive group's scores enough that no passage spanning two groups can pass.
        penalty = group_ids * (
            end_scores.max(initial=0) - start_scores.min(initial=0) + 1
        )
        last_uncut = (
            targets.last_uncut(ends + self.offsets[group_ids]) - self.offsets[group_ids]
        )
        num_valid_starts = np.searchsorted(
            starts, np.minimum(last_uncut, ends - length + 1), "right"
        )
        min_start_scores = np.minimum.accumulate(
            np.append(np.inf, start_scores - penalty)
        )[num_valid_starts]
        return (
            np.bincount(
                group_ids[end_scores - penalty >= min_start_scores - TOLERANCE],
                minlength=len(self.rows),
            )
            > 0
        )


class _TileIndex:
    """An inverted index of the source shingles, used to compute similarity upper bounds for many sources at once."""

    def __init__(
        self,
        tokens: Ragged,
        centers: np.ndarray,
        doc_indices: np.ndarray,
        uncut: Ragged,
        search: PassageSearchConfig,
    ):
        self.tokens = tokens
        self.centers = centers
        self.search = search
        self.lengths = tokens.sizes
        self.rows = np.repeat(np.arange(len(doc_indices), dtype=np.int32), self.lengths)
        is_query = uncut.sizes > 0
        self.uncut = np.zeros(len(self.rows), bool)
        self.uncut[concat_ranges(tokens.bounds[:-1], uncut.sizes)] = uncut.values
        order, sorted_tokens = sort_hashes(tokens.values)
        token_rows = self.rows[order]
        is_new_token = np.append(True, sorted_tokens[1:] != sorted_tokens[:-1])
        is_first_in_row = is_new_token | np.append(
            True, token_rows[1:] != token_rows[:-1]
        )
        is_first_in_doc = is_new_token | np.append(
            True, np.diff(doc_indices[token_rows]) > 0
        )
        is_source = ~is_query[token_rows]
        positions = (order - tokens.bounds[token_rows]).astype(np.int32)
        is_posting = is_first_in_row & is_source
        self.postings = token_rows[is_posting]
        self.first_places = positions[is_posting]
        self.last_places = positions[np.append(is_first_in_row[1:], True) & is_source]
        # ``marks`` fingerprints each posting by its shingle and position. Sums of fingerprints identify the groups.
        extent = (self.first_places - centers[self.postings] << 32) + (
            self.last_places - self.first_places
        )
        self.marks = (
            mix64(sorted_tokens[is_posting] ^ extent.view(np.uint64)) >> 16
        ).astype(np.float64)

        def restore_order(values: np.ndarray) -> np.ndarray:
            restored = np.empty_like(values)
            restored[order] = values
            return restored

        # Per shingle: its postings from earlier documents, and the number of spans in which it is the first occurrence.
        posting_offsets = (np.cumsum(is_posting) - is_posting).astype(np.int32)
        self.starts = restore_order(
            np.maximum.accumulate(posting_offsets * is_new_token)
        )
        self.sizes = (
            restore_order(np.maximum.accumulate(posting_offsets * is_first_in_doc))
            - self.starts
        )
        repeats = np.flatnonzero(~is_first_in_row)
        self.is_new = restore_order(is_first_in_row)
        self.counted = np.full(len(order), search.length, np.int32)
        self.counted[order[repeats]] = np.minimum(
            order[repeats] - order[repeats - 1], search.length
        )
        self.close_repeats = np.flatnonzero(self.counted < search.length)
        ends = np.arange(1, len(order) + 1)
        self.distinct = count_interval_coverage(
            np.maximum(ends - self.counted, 0), ends, len(order)
        )
        # The minimum distinct shingle count over each row's spans, which is a lower bound for all of its passages.
        span_bounds = np.stack(
            [tokens.bounds[:-1], tokens.bounds[1:] - search.length + 1], axis=1
        ).ravel()
        self.fewest = np.minimum.reduceat(np.append(self.distinct, 0), span_bounds)[::2]
        shared_counts = np.bincount(
            self.rows[(self.sizes > 0) & self.is_new], minlength=len(doc_indices)
        )
        self.hopeful = np.flatnonzero(
            is_query
            & (
                shared_counts
                >= np.maximum(search.threshold * self.fewest - TOLERANCE, 1)
            )
        )

    def _lines(self, rows: np.ndarray, is_shared: np.ndarray) -> _QueryRows:
        bounds = sizes_to_offsets(self.lengths[rows])
        return _QueryRows(
            rows,
            bounds,
            self.tokens.bounds[rows] - bounds[:-1],
            np.flatnonzero(is_shared),
        )

    def _places(self, rows: np.ndarray) -> np.ndarray:
        return concat_ranges(self.tokens.bounds[rows], self.lengths[rows])

    def _cells(
        self, groups: _QueryRows, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and tile position of every copy of the sorted ``positions`` in ``groups``."""
        start, end = (
            np.searchsorted(positions, self.tokens.bounds[rows])
            for rows in (groups.rows, groups.rows + 1)
        )
        copied_positions = positions[concat_ranges(start, end - start)]
        return copied_positions - groups.offsets.repeat(end - start), copied_positions

    def _covered(self, rows: np.ndarray) -> tuple[np.ndarray, _SearchTargets]:
        """Apply bound 1: keep the rows in which the union of all sources could match an uncut word."""
        search = self.search
        positions = self._places(rows)
        is_shared = self.sizes[positions] > 0
        uncut = self.uncut[positions]
        token_rows = self.rows[positions]
        unshared_counts = count_flags_per_span(
            ~is_shared & self.is_new[positions], search
        )
        starts = np.flatnonzero(
            unshared_counts
            <= (1 - search.threshold) * self.distinct[positions[: len(unshared_counts)]]
            + TOLERANCE
        )
        starts = starts[token_rows[starts] == token_rows[starts + search.length - 1]]
        targets = _SearchTargets(
            positions[uncut],
            positions[filter_candidate_spans(starts, is_shared, uncut, search)],
        )
        if not uncut.any():
            return rows[:0], targets
        groups = self._lines(rows, is_shared)
        runs = first, last = groups.runs()
        start_scores = first - search.threshold * groups.shared[first]
        end_scores = last + 1 - search.threshold * (groups.shared[last] + 1)
        passes_bound = groups.rising(
            runs, start_scores, end_scores, targets, search.length
        )
        return np.union1d(rows[passes_bound], self.rows[targets.stretches]), targets

    def _sources(
        self, rows: np.ndarray, targets: _SearchTargets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query row, source row) pairs that pass bounds 2 to 4, sorted by query and most similar first."""
        num_rows = len(self.lengths)
        positions = self._places(rows)
        key_offsets = np.repeat(np.arange(len(rows)) * num_rows, self.lengths[rows])
        # Sort repeated shingles within a row last so that they are excluded from the overlap counts.
        order = np.argsort(~self.is_new[positions], kind="stable")
        positions, key_offsets, sizes = (
            positions[order],
            key_offsets[order],
            self.sizes[positions[order]],
        )
        posting_indices = concat_ranges(self.starts[positions], sizes)
        pair_keys = key_offsets.repeat(sizes) + self.postings[posting_indices]
        overlap_counts = np.bincount(pair_keys[: sizes[self.is_new[positions]].sum()])

        # Bound 2: filter by the number of distinct shingles shared with each source.
        candidates = np.flatnonzero(overlap_counts > 0)
        candidates = candidates[
            overlap_counts[candidates]
            >= self.search.least_shared(
                self.fewest[rows[candidates // num_rows]]
                + self.fewest[candidates % num_rows]
            )
        ]
        queries = rows[candidates // num_rows]
        sources = candidates % num_rows
        if not len(candidates):
            return queries, sources

        fingerprints = np.bincount(pair_keys, self.marks[posting_indices])[
            candidates
        ].view(np.uint64) ^ mix64(queries.view(np.uint64))
        _, representatives, group_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        bounds = sizes_to_offsets(self.lengths[queries[representatives]])
        is_representative = np.zeros(len(overlap_counts), bool)
        is_representative[candidates[representatives]] = True
        offsets = np.empty_like(overlap_counts)
        selected = np.flatnonzero(is_representative[pair_keys])
        offsets[candidates[representatives]] = (
            self.tokens.bounds[queries[representatives]] - bounds[:-1]
        )
        postings = np.full(bounds[-1], -1)
        postings[positions.repeat(sizes)[selected] - offsets[pair_keys[selected]]] = (
            posting_indices[selected]
        )
        groups = self._lines(queries[representatives], postings >= 0)

        passes_bounds = self._rising(groups, postings[groups.shared], targets)[
            group_ids
        ]
        remaining = np.flatnonzero(~passes_bounds)
        passes_bounds[remaining] = self._lining_up(
            groups, group_ids[remaining], sources[remaining], targets
        )
        order = np.flatnonzero(passes_bounds)[
            np.lexsort(
                (-overlap_counts[candidates[passes_bounds]], queries[passes_bounds])
            )
        ]
        return queries[order], sources[order]

    def _rising(
        self, groups: _QueryRows, postings: np.ndarray, targets: _SearchTargets
    ) -> np.ndarray:
        """Apply bound 3 to whole passages, using each shared shingle's first and last position in a group's sources."""
        threshold = self.search.threshold
        length = self.search.length
        earliest = self.first_places[postings]
        latest = self.last_places[postings]
        runs = first, last = groups.runs(earliest, latest)
        start_scores = (1 + threshold) * first - threshold * (
            groups.shared[first] + latest[first]
        )
        end_scores = (1 + threshold) * (last + 1) - threshold * (
            groups.shared[last] + earliest[last] + 2
        )
        group_starts = np.searchsorted(groups.shared[first], groups.bounds[:-1])
        extents = (
            np.maximum.reduceat(latest[last], group_starts)
            - np.minimum.reduceat(earliest[first], group_starts)
            + 1
        )
        return (extents >= length) & groups.rising(
            runs, start_scores, end_scores, targets, length
        )

    def _stretches(self, groups: _QueryRows, targets: _SearchTargets) -> Ragged:
        """For each group, return the position and distinct shared shingle count of each span it could match."""
        length, (cells, positions) = self.search.length, self._cells(
            groups, targets.stretches
        )
        first, end = np.searchsorted(groups.shared, cells), np.searchsorted(
            groups.shared, cells + length
        )
        # A repeated shingle is not counted in spans that also contain its previous occurrence.
        repeats, repeat_positions = self._cells(groups, self.close_repeats)
        is_shared = (
            groups.shared.take(np.searchsorted(groups.shared, repeats), mode="clip")
            == repeats
        )
        repeats, previous_cells = repeats[is_shared], np.sort(
            (repeats - self.counted[repeat_positions])[is_shared]
        )
        overlap_counts = (
            end
            - first
            - np.searchsorted(repeats, cells + length)
            + np.searchsorted(previous_cells, cells)
        )
        first, last = (
            groups.shared.take(indices, mode="clip") + positions - cells
            for indices in (first, end - 1)
        )
        is_candidate = (
            overlap_counts
            >= self.search.least_shared(self.distinct[positions] + overlap_counts)
        ) & (targets.last_uncut(last) >= first)
        return Ragged(
            np.stack([positions[is_candidate], overlap_counts[is_candidate]], axis=1),
            np.searchsorted(cells[is_candidate], groups.bounds),
        )

    def _lining_up(
        self,
        groups: _QueryRows,
        group_ids: np.ndarray,
        sources: np.ndarray,
        targets: _SearchTargets,
    ) -> np.ndarray:
        """Apply bound 4: return whether each source has an aligned span that could match a query span of its group."""
        search = self.search
        bounds = self.tokens.bounds
        spans = self._stretches(groups, targets).take(group_ids)
        pair_indices = np.arange(len(sources)).repeat(spans.sizes)
        centers = bounds[:-1] + self.centers
        (query_positions, overlap_counts), source_rows = (
            spans.values.T,
            sources[pair_indices],
        )
        source_positions = (
            query_positions + centers[source_rows] - centers[self.rows[query_positions]]
        )
        source_distinct = self.distinct.take(source_positions, mode="clip")
        is_candidate = np.minimum(
            overlap_counts, source_distinct
        ) >= search.least_shared(self.distinct[query_positions] + source_distinct)
        is_candidate &= (source_positions >= bounds[source_rows]) & (
            source_positions + search.length <= bounds[source_rows + 1]
        )
        return np.bincount(pair_indices[is_candidate], minlength=len(sources)) > 0

    def shortlists(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, candidate sources)`` for each row in which a source could still match an uncut word."""
        if not len(rows):
            return
        rows, targets = self._covered(np.sort(rows))
        posting_counts = np.add.reduceat(
            self.sizes[self._places(rows)],
            sizes_to_offsets(self.lengths[rows])[:-1],
            dtype=np.int64,
        )
        for batch_slice in split_by_cost(
            posting_counts + len(self.lengths) // 4, _POSTINGS_PER_BATCH
        ):
            queries, sources = self._sources(rows[batch_slice], targets)
            for start, end in pairwise(find_run_offsets(queries).tolist()):
                yield int(queries[start]), sources[start:end]

    def cut(
        self, sources_by_row: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, int, PassageMatch]]:
        """Compare each row with its sources in order, yielding matches that cover uncut words and marking those cut."""
        rows = np.repeat(list(sources_by_row), list(map(len, sources_by_row.values())))
        sources = np.concatenate(list(sources_by_row.values()))
        alignments = np.stack(
            [
                self.centers[sources] - self.centers[rows],
                np.zeros_like(rows),
                self.lengths[rows],
            ],
            1,
        )
        query = self.tokens.take(rows)
        source = self.tokens.take(sources)
        pair_matches = find_pair_matches(
            query, source, Ragged(alignments, np.arange(len(rows) + 1)), self.search
        )
        uncut = Ragged(self.uncut, self.tokens.bounds)
        for row, source, matches in zip(rows.tolist(), sources.tolist(), pair_matches):
            for match in matches:
                uncut_in_match = uncut.row(row)[
                    match.start : match.end - self.search.shingle_words + 1
                ]
                if uncut_in_match.any():
                    uncut_in_match[:] = False
                    yield row, source, match


def find_tile_matches(
    tokens: Ragged,
    centers: np.ndarray,
    doc_indices: np.ndarray,
    uncut: Ragged,
    search: PassageSearchConfig,
) -> Iterator[tuple[int, int, PassageMatch]]:
    """Yield ``(row, source row, match)`` until no source in an earlier document could remove more words from a row.

    Rows must be sorted by ``doc_indices`` and are aligned at their ``centers``. Query rows have an ``uncut`` mask
    of the shingles that contain a word not yet removed. Rows without a mask are the sources.
    """
    index = _TileIndex(tokens, centers, doc_indices, uncut, search)
    candidates = index.shortlists(index.hopeful)
    while pending := dict(islice(candidates, _CONTEXTS_PER_BATCH)):
        sources_per_round = 1
        while pending:
            matches = list(
                index.cut(
                    {
                        row: sources[:sources_per_round]
                        for row, sources in pending.items()
                    }
                )
            )
            yield from matches
            pending = {
                row: sources[sources_per_round:]
                for row, sources in pending.items()
                if len(sources) > sources_per_round
            }
            changed = {row: pending.pop(row) for row, _, _ in matches if row in pending}
            for row, sources in index.shortlists(np.fromiter(changed, np.int64)):
                if len(remaining_sources := sources[np.isin(sources, changed[row])]):
                    pending[row] = remaining_sources
            sources_per_round = min(4 * sources_per_round, _CONTEXTS_PER_BATCH)
