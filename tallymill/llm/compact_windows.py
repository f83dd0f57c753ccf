"""Compact windows: all sufficiently long spans of a sequence, grouped by MinHash (Peng et al., 2023).

The root of a Cartesian tree over token hashes is the minimum hash, and its two subtrees are built
recursively from the tokens on either side. A node ``center`` whose subtree covers ``left`` to ``right``
gives the MinHash of every span within these bounds that contains it. Only subtrees of at least
``min_length`` tokens are needed, and a text of n tokens has about ``2 n / min_length`` of them.
"""

import numpy as np

from tallymill.llm.words import Ragged, mix64, concat_ranges, sort_hashes

# Multiplying by an odd number is an invertible permutation of 32-bit positions.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)


def _find_large_subtrees(
    priority: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return an array with rows ``text_idx, left, center, right`` for subtrees of at least ``min_length`` tokens.

    Each ``priority`` holds a token's hash in its upper 32 bits and its permuted position in the lower 32.
    The trees of all texts are built together, level by level. Positions are relative to the start of the
    text, and ``right`` is exclusive.
    """
    padded = np.append(priority, np.uint64(0))
    text_idx, left, right = np.arange(len(offsets) - 1), offsets[:-1], offsets[1:]
    levels = [np.empty((4, 0), np.int64)]
    while (is_large := right - left >= min_length).any():
        text_idx, left, right = text_idx[is_large], left[is_large], right[is_large]
        min_priority = np.minimum.reduceat(
            padded[: right[-1] + 1], np.stack([left, right], axis=1).ravel()
        )[::2]
        text_start = offsets[text_idx]
        center = text_start + min_priority.astype(np.uint32) * np.uint32(
            _INVERSE_MULTIPLIER
        )
        levels.append(
            np.stack(
                [text_idx, left - text_start, center - text_start, right - text_start]
            )
        )
        text_idx = np.repeat(text_idx, 2)
        left, right = (
            np.stack(bounds, axis=1).ravel()
            for bounds in ([left, center + 1], [center, right])
        )
    return np.concatenate(levels, axis=1)


def build_compact_windows(
    tokens: Ragged, min_length: int, hash_count: int
) -> np.ndarray:
    """Return each hash function's windows as rows ``hash_idx, text_idx, left, center, right``, sorted by text."""
    # Break ties between equal tokens by permuted position, so that a run of them produces a shallow tree.
    tiebreakers = concat_ranges(np.zeros_like(tokens.sizes), tokens.sizes).astype(
        np.uint32
    ) * np.uint32(_PERMUTATION_MULTIPLIER)
    windows_by_hash = []
    for hash_idx, multiplier in enumerate(
        mix64(np.arange(1, hash_count + 1, dtype=np.uint64)) | 1
    ):
        priority = tokens.values * multiplier
        priority.view("<u4")[::2] = tiebreakers
        windows_by_hash.append(
            np.insert(
                _find_large_subtrees(priority, tokens.bounds, min_length),
                0,
                hash_idx,
                axis=0,
            )
        )
    windows = np.concatenate(windows_by_hash, axis=1)
    return windows[:, np.argsort(windows[1], kind="stable")]


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position below ``size``."""
    return np.cumsum(
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(ends, minlength=size)[:size]
    )


def find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of every run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def sliding_jaccard_similarities(
    left: np.ndarray, right: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the Jaccard similarity of ``left[s:s + window_size]`` and ``right[s:s + window_size]`` for every s."""
    num_windows = max(len(left) - window_size + 1, 0)
    if np.array_equal(left, right):
        return np.ones(num_windows)

    def count_duplicates(
        sorted_hashes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        # A token is a duplicate in every window that also contains its previous occurrence.
        repeats = np.flatnonzero(
            (sorted_hashes[1:] == sorted_hashes[:-1])
            & (np.diff(positions) < window_size)
        )
        return count_interval_coverage(
            np.maximum(positions[repeats + 1] - window_size + 1, 0),
            positions[repeats] + 1,
            num_windows,
        )

    order, sorted_hashes = sort_hashes(
        np.stack([left, right], axis=1).ravel().view(np.uint64)
    )
    positions = order >> 1
    is_right = (order & 1).astype(bool)
    union_size = 2 * window_size - count_duplicates(sorted_hashes, positions)
    set_size_sum = 2 * window_size - sum(
        count_duplicates(sorted_hashes[mask], positions[mask])
        for mask in (is_right, ~is_right)
    )
    return (set_size_sum - union_size) / union_size
