"""Partition shingle sets into segments so that similar sets nearly match in at least one (Deng et al., 2015).

Sets are grouped into power-of-two size bands. Within a band, shingles are hash-partitioned into a fixed
number of segments. Two sets that meet the similarity threshold differ in at most ``slack`` shingles.
If each segment is allocated a budget of 0, 1 or 2 and the budgets sum to more than the slack, then by the
pigeonhole principle some segment differs by less than its budget: it is equal, or equal after one deletion.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.words import (
    Ragged,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    shingles,
    hash_whitespace_tokens,
)

# Using more segments than the slack requires makes it possible to skip those shared by many sets.
SEGMENTS_PER_SLACK = 1.2


class SegmentedSets(NamedTuple):
    """A batch of sets partitioned into segments, once per band in which they may have a match."""

    # One entry per placement, i.e. per (set, band) pair:
    row: np.ndarray
    band: np.ndarray
    slack: np.ndarray
    # One entry per segment of each placement:
    placement: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    filled: np.ndarray
    # One entry per shingle of each placement:
    segment: np.ndarray
    shingle: np.ndarray


@dataclass(frozen=True)
class SimilarityScheme:
    """Compares sets of ``width``-word shingles, which match at a Jaccard similarity of at least ``percent``."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text."""
        hashes = shingles(hash_whitespace_tokens(texts), self.width)
        for row in range(len(texts)):
            hashes.row(row).sort()
        is_first = np.ones(len(hashes.values) + 1, bool)
        is_first[1:-1] = hashes.values[1:] != hashes.values[:-1]
        is_first[hashes.bounds] = True
        unique_indices = np.flatnonzero(is_first)
        return Ragged(
            hashes.values[unique_indices[:-1]],
            np.searchsorted(unique_indices, hashes.bounds),
        )

    def word_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingles of one text as tuples of words rather than hashes."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def _slack(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def cut(self, sets: Ragged) -> SegmentedSets:
        """Segment each non-empty set in its own band and in every higher band that could contain a match.

        A segment's signature is a sum over its shingles, so subtracting one gives a one-deletion neighbor.
        """
        nonempty_rows = np.flatnonzero(sets.sizes)
        min_band, max_band = (
            np.frexp(size - 1)[1]
            for size in (
                sets.sizes[nonempty_rows],
                sets.sizes[nonempty_rows] * 100 // self.percent,
            )
        )
        row = np.repeat(nonempty_rows, max_band - min_band + 1)
        band = concat_ranges(min_band, max_band - min_band + 1)
        size, max_size = sets.sizes[row], 1 << band
        segment_counts = (
            np.ceil(SEGMENTS_PER_SLACK * (self._slack(max_size, max_size) + 1)).astype(
                np.int64
            )
            + 2
        )

        placement = np.repeat(np.arange(len(row)), segment_counts)
        number = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        shingle = sets.values[concat_ranges(sets.bounds[row], size)]
        segment = (shingle >> 34).view(np.int64) * np.repeat(segment_counts, size) >> 30
        segment += np.repeat(sizes_to_offsets(segment_counts)[:-1], size)
        signature = mix64((band[placement] << 40 | number).view(np.uint64))
        filled = np.zeros(len(number), bool)
        np.add.at(signature, segment, shingle)
        filled[segment] = True
        slack = self._slack(size, np.minimum(max_size, size * 100 // self.percent))
        return SegmentedSets(
            row, band, slack, placement, number, signature, filled, segment, shingle
        )


def compute_set_digests(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit hash of each set as two 64-bit halves."""

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(np.uint64(0), np.cumsum(values))[sets.bounds]).view(
            np.int64
        )

    return sum_per_set(sets.values), sum_per_set(mix64(sets.values))
