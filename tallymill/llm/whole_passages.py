"""Find the longest passages whose overall similarity meets the threshold, allowing inserted or deleted words.

A passage extends from a *first* run of shared shingles to a *last* run, and its source span covers the sources
of all runs in between. Each first run is paired with the furthest last run that meets the threshold, and the
passage is kept only if no earlier one extends as far. A long gap with no shingle in the source is treated as
original text, which no passage may cross.
"""

import numpy as np

from tallymill.llm.passage_search import (
    TOLERANCE,
    PassageSearchConfig,
    last_flagged_index,
)
from tallymill.llm.shingle_pairs import (
    SHINGLES_PER_BATCH,
    Passages,
    DiagonalRuns,
    ShinglePairs,
)
from tallymill.llm.words import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    split_by_cost,
)

# After a first run fails, the number of subsequent candidates evaluated together doubles, up to this limit.
_CANDIDATE_BATCH_SIZE = 32


def _exclusive_running_max(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.append(-1, values))[:-1]


def _compute_incremental_jaccard(
    pairs: ShinglePairs,
    starts: np.ndarray,
    ends: np.ndarray,
    source_starts: np.ndarray,
    source_ends: np.ndarray,
) -> np.ndarray:
    """Compute the set Jaccard similarity of ``own[start:end]`` and ``source[source_start:source_end]`` per step.

    Among steps with the same start, each must contain the previous one; only the added shingles are processed.
    """
    is_group_start = np.append(True, starts[1:] != starts[:-1])
    step_bits = len(starts).bit_length()
    group_starts = last_flagged_index(is_group_start)

    def lag(values: np.ndarray, defaults: np.ndarray) -> np.ndarray:
        return np.where(is_group_start, defaults, np.append(0, values[:-1]))

    def pack_keys(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return codes[concat_ranges(start, end - start)] << step_bits | np.arange(
            len(starts)
        ).repeat(end - start)

    def count_distinct(keys: np.ndarray) -> np.ndarray:
        keys = np.sort(keys)
        steps = keys & (1 << step_bits) - 1
        first_seen_steps = steps[
            find_run_offsets(keys - steps + group_starts[steps])[:-1]
        ]
        cumulative_counts = sizes_to_offsets(
            np.bincount(first_seen_steps, minlength=len(starts))
        )
        return cumulative_counts[1:] - cumulative_counts[group_starts]

    own_keys = pack_keys(pairs.own_codes, lag(ends, starts), ends)
    left_keys = pack_keys(
        pairs.source_codes, source_starts, lag(source_starts, source_starts)
    )
    source_keys = np.append(
        left_keys,
        pack_keys(pairs.source_codes, lag(source_ends, source_starts), source_ends),
    )
    union_sizes = count_distinct(np.append(own_keys, source_keys))
    return (
        count_distinct(own_keys) + count_distinct(source_keys) - union_sizes
    ) / union_sizes


class _ReachBounds:
    """Upper bound on the last run reachable from each first run, or -1. :meth:`settle` computes the exact value."""

    def __init__(
        self, pairs: ShinglePairs, runs: DiagonalRuns, config: PassageSearchConfig
    ):
        self.pairs = pairs
        self.search = config
        self.common = sizes_to_offsets(runs.sizes)
        self.starts = runs.starts
        self.ends = runs.starts + runs.sizes
        self.source_starts = runs.source_starts
        self.source_ends = runs.source_starts + runs.sizes
        last_runs = (
            np.minimum(self._stops_by_length(), self._stops_by_foreign_shingles()) - 1
        )
        self.lasts = np.where(
            self.ends[last_runs] - self.starts >= config.length, last_runs, -1
        )
        self.settled = np.zeros(len(last_runs), bool)
        self.lows = np.zeros_like(last_runs)
        self.similarities = np.zeros(len(last_runs))

    def _stops_by_length(self) -> np.ndarray:
        """Return an exclusive upper bound on each passage's last run, based on span lengths.

        For threshold t, a passage requires (1 + t) * shared - t * (passage length + source length) >= 0. This is
        the difference between prefix sums at its end and its start. A large penalty is subtracted from the sums
        at each gap that no passage may cross.
        """
        threshold = self.search.threshold
        rows = self.pairs.rows[self.starts]
        is_gap = (self.starts[1:] - self.ends[:-1] >= self.search.length) | (
            rows[1:] != rows[:-1]
        )
        gap_penalty = (
            sizes_to_offsets(is_gap)
            * 4
            * (len(self.pairs.own_codes) + len(self.pairs.source_codes))
        )
        start_scores = (
            (1 + threshold) * self.common[:-1]
            - threshold * (self.starts + self.source_starts)
            - gap_penalty
        )
        end_scores = (
            (1 + threshold) * self.common[1:]
            - threshold * (self.ends + self.source_ends)
            - gap_penalty
        )
        return np.searchsorted(
            -np.maximum.accumulate(end_scores[::-1])[::-1],
            TOLERANCE - start_scores,
            "right",
        )

    def _stops_by_foreign_shingles(self) -> np.ndarray:
        """Return an exclusive upper bound on each passage's last run, based on unmatched shingles.

        A passage can contain at most (1 / threshold - 1) new unmatched shingles per distinct shared shingle in its pair.
        """
        cumulative_new = sizes_to_offsets(self.pairs.is_new)
        rows = self.pairs.rows[self.starts]
        cumulative_unmatched = sizes_to_offsets(
            cumulative_new[self.starts[1:]] - cumulative_new[self.ends[:-1]]
        )
        shared_counts = np.bincount(
            rows, cumulative_new[self.ends] - cumulative_new[self.starts]
        )[rows]
        return np.searchsorted(
            cumulative_unmatched,
            cumulative_unmatched
            + (1 / self.search.threshold - 1) * shared_counts
            + TOLERANCE,
            "right",
        )

    def _likely(
        self, first_runs: np.ndarray, covered_until: np.ndarray
    ) -> list[np.ndarray]:
        """Return the first run, last run and source bounds of candidates past ``covered_until`` that pass the length filter."""
        counts = self.lasts[first_runs] - first_runs + 1
        config = self.search
        first = first_runs.repeat(counts)
        last = concat_ranges(first_runs, counts)
        group_offset = first * (len(self.pairs.source_codes) + 1)
        source_start = (
            np.minimum.accumulate(self.source_starts[last] - group_offset)
            + group_offset
        )
        source_end = (
            np.maximum.accumulate(self.source_ends[last] + group_offset) - group_offset
        )
        shared = self.common[last + 1] - self.common[first]
        span = self.ends[last] - self.starts[first]
        is_candidate = (
            (last > covered_until.repeat(counts))
            & (span >= config.length)
            & (source_end - source_start >= config.length)
        )
        is_candidate &= (
            shared
            >= config.threshold * (span + source_end - source_start - shared)
            - TOLERANCE
        )
        return [
            values[is_candidate] for values in (first, last, source_start, source_end)
        ]

    def settle(self, first_runs: np.ndarray, covered_until: np.ndarray) -> None:
        """Find the longest passage starting at each of ``first_runs``, if it extends past run ``covered_until``."""
        candidates = first, last, _, _ = self._likely(first_runs, covered_until)
        self.lasts[first_runs], self.settled[first_runs] = -1, True
        is_longest = first != np.append(first, -1)[1:]
        for batch in split_by_cost(
            (self.ends[last] - self.starts[first]) * is_longest, SHINGLES_PER_BATCH
        ):
            first, last, source_start, source_end = (
                values[batch] for values in candidates
            )
            similarities = _compute_incremental_jaccard(
                self.pairs,
                self.starts[first],
                self.ends[last],
                source_start,
                source_end,
            )
            matches = np.flatnonzero(similarities >= self.search.threshold)
            best = matches[find_run_offsets(first[matches])[1:] - 1]
            matched_runs = first[best]
            (
                self.lasts[matched_runs],
                self.lows[matched_runs],
                self.similarities[matched_runs],
            ) = (last[best], source_start[best], similarities[best])


def find_whole_passages(
    pairs: ShinglePairs, shifts: np.ndarray, config: PassageSearchConfig
) -> Passages:
    """Find the passages in all pairs, given the approximate offsets of their sources in ``shifts``.

    A matching first run makes most later ones redundant, so each iteration evaluates only those that could
    extend further than all earlier ones.
    """
    runs = pairs.common_runs(shifts)
    if not len(runs.starts):
        return Passages(*runs, np.empty(0))
    bounds, first_runs, batch_size = (
        _ReachBounds(pairs, runs, config),
        np.arange(len(runs.starts)),
        1,
    )
    while True:
        last_runs = bounds.lasts[first_runs]
        covered_until = _exclusive_running_max(
            np.where(bounds.settled[first_runs], last_runs, -1)
        )
        first_runs, last_runs, covered_until = [
            values[last_runs > covered_until]
            for values in (first_runs, last_runs, covered_until)
        ]
        if bounds.settled[first_runs].all():
            return Passages(
                bounds.starts[first_runs],
                bounds.ends[last_runs],
                bounds.lows[first_runs],
                bounds.similarities[first_runs],
            )
        offset_from_max = np.arange(len(first_runs)) - last_flagged_index(
            last_runs > _exclusive_running_max(last_runs)
        )
        selected = np.flatnonzero(
            (offset_from_max < batch_size) & ~bounds.settled[first_runs]
        )
        for batch in split_by_cost(
            (last_runs - first_runs + 1)[selected], SHINGLES_PER_BATCH
        ):
            bounds.settle(first_runs[selected[batch]], covered_until[selected[batch]])
        batch_size = min(2 * batch_size, _CANDIDATE_BATCH_SIZE)
