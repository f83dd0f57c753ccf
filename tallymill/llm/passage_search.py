"""Configuration for the duplicate passage search, and span filters shared by all of its stages."""

from dataclasses import dataclass

import numpy as np

from tallymill.llm.words import sizes_to_offsets

MAX_HASHES = 256
# Prevents rounding errors from rejecting a passage that is exactly at the threshold.
TOLERANCE = 1e-2


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters that define a duplicate passage and control candidate selection.

    Passages of at least ``min_words`` words are duplicates if the Jaccard similarity of their shingle sets
    reaches ``threshold``.

    A *span* has exactly ``min_words`` words, and is a candidate if at least ``min_votes`` of its ``hash_count``
    min-hashes occur earlier. With the defaults, this holds for every exact duplicate and for 98% of isolated
    spans exactly at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hash_count: int = 6
    min_votes: int = 3

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words < 1 << 15:
            raise ValueError(
                "a stretch must hold a shingle, and fewer than 32,768 words"
            )
        if not (
            0 < self.threshold <= 1
            and 1 <= self.min_votes <= self.hash_count <= MAX_HASHES
        ):
            raise ValueError(
                f"threshold must be in (0, 1], and 1 <= min_votes <= hash_count <= {MAX_HASHES}"
            )

    @property
    def length(self) -> int:
        """The number of shingles in a span."""
        return self.min_words - self.shingle_words + 1

    def least_shared(self, total_sizes: int | np.ndarray) -> float | np.ndarray:
        """Return the minimum overlap for two sets whose sizes sum to ``total_sizes`` to reach the threshold."""
        return self.threshold / (1 + self.threshold) * total_sizes - TOLERANCE


def count_flags_per_span(flags: np.ndarray, search: PassageSearchConfig) -> np.ndarray:
    """Count the set flags in each span."""
    prefix_sums = sizes_to_offsets(flags)
    return prefix_sums[search.length :] - prefix_sums[: -search.length]


def last_flagged_index(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last set flag at or before each position, or -1 if there is none."""
    return (
        np.maximum.accumulate(flags * np.arange(1, len(flags) + 1, dtype=np.int32)) - 1
    )


def filter_candidate_spans(
    starts: np.ndarray,
    is_shared: np.ndarray,
    uncut: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Keep the ``starts`` whose span has an ``uncut`` shingle between its first and last shared ones, inclusive."""
    if not len(starts):
        return starts
    shared_positions = np.flatnonzero(is_shared)
    shared_prefix = sizes_to_offsets(is_shared)
    uncut_prefix = sizes_to_offsets(uncut)
    starts = starts[shared_prefix[starts + search.length] > shared_prefix[starts]]
    first_shared = shared_positions[shared_prefix[starts]]
    last_shared = shared_positions[shared_prefix[starts + search.length] - 1]
    return starts[uncut_prefix[last_shared + 1] > uncut_prefix[first_shared]]
