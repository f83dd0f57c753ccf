"""Pairs of shingle sequences, concatenated so that a whole batch is processed in one vectorized pass.

Positions are global to a batch: the target texts (checked for repeats) form one array, and their sources another.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.words import Ragged, mix64, find_run_offsets, sort_hashes

# Sized so that a batch's working arrays fit in the CPU cache.
SHINGLES_PER_BATCH = 1 << 17


class DiagonalRuns(NamedTuple):
    """Runs of positions that are consecutive in both a target text and its source."""

    starts: np.ndarray
    source_starts: np.ndarray
    sizes: np.ndarray


class Passages(NamedTuple):
    """Repeated passages, as half-open ranges spanning their first to last shared shingle."""

    starts: np.ndarray
    ends: np.ndarray
    source_starts: np.ndarray
    similarities: np.ndarray

    def extended(self, other: "Passages") -> "Passages":
        return Passages(*map(np.append, self, other))


class ShinglePairs:
    """Pairs each row of ``target`` (stored as ``own``) with the same row of ``source``.

    Two shingles share a code if they are equal and belong to the same pair. For each target shingle, ``rows`` holds
    its pair index, ``occurrences`` its count in the source, and ``is_new`` whether it is its text's first occurrence.
    """

    def __init__(self, target: Ragged, source: Ragged):
        pair_ids = np.arange(len(target.sizes))
        source_size = len(source.values)
        salts = mix64(pair_ids.view(np.uint64))
        self.own, self.source = (
            side._replace(values=side.values + salts.repeat(side.sizes))
            for side in (target, source)
        )
        self.rows = pair_ids.repeat(target.sizes)
        # A shingle's code is the index of its first occurrence in sorted order; source occurrences sort first.
        self._places, sorted_hashes = sort_hashes(
            np.append(self.source.values, self.own.values)
        )
        run_offsets = find_run_offsets(sorted_hashes)
        self._slot_codes, codes = run_offsets[:-1].repeat(
            np.diff(run_offsets)
        ), np.empty_like(self._places)
        codes[self._places] = self._slot_codes
        self.source_codes = codes[:source_size]
        self.own_codes = codes[source_size:]
        self.occurrences = np.bincount(self.source_codes, minlength=len(codes))[
            self.own_codes
        ]
        self.is_new = self._places[self.own_codes + self.occurrences] == np.arange(
            source_size, len(codes)
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start position of each source relative to that of its target."""
        return self.source.bounds[:-1] - self.own.bounds[:-1]

    def within_first(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return whether each target shingle occurs in the first ``prefix_lengths`` shingles of its source."""
        prefix_ends = self.source.bounds[:-1] + np.minimum(
            prefix_lengths, self.source.sizes
        )
        return self._places[self.own_codes] < prefix_ends[self.rows]

    def runs(self, target_pos: np.ndarray, source_pos: np.ndarray) -> DiagonalRuns:
        """Group matched target and source positions into diagonal runs. Runs never cross pair boundaries."""
        rows = self.rows[target_pos]
        is_run_start = np.ones(len(target_pos) + 1, bool)
        is_run_start[1:-1] = (
            (target_pos[1:] != target_pos[:-1] + 1)
            | (source_pos[1:] != source_pos[:-1] + 1)
            | (rows[1:] != rows[:-1])
        )
        run_offsets = np.flatnonzero(is_run_start)
        return DiagonalRuns(
            target_pos[run_offsets[:-1]],
            source_pos[run_offsets[:-1]],
            np.diff(run_offsets),
        )

    def common_runs(self, shifts: np.ndarray) -> DiagonalRuns:
        """Return the runs of shingles shared by target and source, in target order.

        If a shingle occurs more than once in the source, use the occurrence closest to the pair's shift.
        """
        target_pos = np.flatnonzero(self.occurrences > 0)
        source_pos = self._places[self.own_codes[target_pos]]
        if len(ambiguous := np.flatnonzero(self.occurrences[target_pos] > 1)):
            ambiguous_pos = target_pos[ambiguous]
            total_size = len(self._places)
            first_slot = self.own_codes[ambiguous_pos]
            expected_pos = (
                ambiguous_pos + (shifts + self.offsets)[self.rows[ambiguous_pos]]
            )
            last_slot = first_slot + self.occurrences[ambiguous_pos] - 1
            next_slot = np.searchsorted(
                self._slot_codes * total_size + self._places,
                first_slot * total_size + expected_pos,
            )
            below, above = (
                self._places[np.clip(slot, first_slot, last_slot)]
                for slot in (next_slot - 1, next_slot)
            )
            source_pos[ambiguous] = np.where(
                abs(below - expected_pos) <= abs(above - expected_pos), below, above
            )
        return self.runs(target_pos, source_pos)
