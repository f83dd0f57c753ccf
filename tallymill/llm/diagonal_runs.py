"""Align two tokenizations of the same bytes using a galloping search along diagonals.

Where two tokenizers agree, token ``i`` of A ends at the same offset as token ``i + shift`` of B. Such a run
is skipped by comparing blocks of the two end-offset arrays, doubling the block size each time. Every element
of a block is compared, because a split and a merge can cancel out between two matching ends. At the first
mismatch, the irregular group is scanned until both sides end at the same offset, which gives the new shift.

The search is vectorized over many cursors, each starting at a known shared token boundary.
"""

import numpy as np

# Step types in an alignment path, indicating which side's token ends at that step.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3


def diagonal_run_lengths(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Count the tokens that align one-to-one from each position in A, at its shift and before its stop."""
    lengths = (a_ends[positions] == b_ends[positions + shifts]).astype(np.int64)
    active, block_size = np.flatnonzero(lengths), 2
    while len(active):
        block = (positions[active] + lengths[active])[:, None] + np.arange(block_size)
        matches = a_ends.take(block, mode="clip") == b_ends.take(
            block + shifts[active, None], mode="clip"
        )
        matches &= block < stops[active, None]
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, block_size, matches.argmin(axis=1))
        active = active[all_match]
        block_size = 2 * block_size
    return lengths


def _advance_past_irregular_groups(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    inner_counts: np.ndarray,
    step_types: np.ndarray,
) -> None:
    """Advance each cursor past its irregular group, in place.

    For each A token, ``inner_counts`` records how many B tokens end strictly inside it, and ``step_types``
    records the type of the step at which it ends.
    """
    active = np.arange(len(positions))
    a = positions.copy()
    b = positions + shifts
    while len(active):
        end_diff = a_ends[a] - b_ends[b]
        inner_counts[a[end_diff > 0]] += 1
        step_types[a[end_diff < 0]] = A_ENDS
        a, b = a + (end_diff <= 0), b + (end_diff >= 0)
        positions[active], shifts[active] = a, b - a
        unaligned = np.flatnonzero(end_diff)
        active = active[unaligned]
        a = a[unaligned]
        b = b[unaligned]


def trace_alignment_path(
    a_ends: np.ndarray, b_ends: np.ndarray, a_anchors: np.ndarray, b_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the alignment path, and the number of steps before each token of A and after the last.

    The path has one step for every offset at which a token ends. The ends are increasing offsets with the
    same final value. The anchors are token indices, from 0 to the token count, at which both sides align.
    """
    inner_counts = np.zeros(len(a_ends), np.int64)
    step_types = np.full(len(a_ends), BOTH_END, np.uint8)
    cursors = np.stack([a_anchors[:-1], b_anchors[:-1] - a_anchors[:-1], a_anchors[1:]])

    def get_active_cursors() -> np.ndarray:
        return cursors.compress(cursors[0] < cursors[2], axis=1)

    while (cursors := get_active_cursors()).size:
        cursors[0] += diagonal_run_lengths(a_ends, b_ends, *cursors)
        cursors = get_active_cursors()
        _advance_past_irregular_groups(
            a_ends, b_ends, cursors[0], cursors[1], inner_counts, step_types
        )

    step_offsets = np.concatenate([[0], np.cumsum(inner_counts + 1)])
    path = np.full(step_offsets[-1], B_ENDS, np.uint8)
    path[step_offsets[1:] - 1] = step_types
    return path, step_offsets


def linked_token_indices(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A token and the B token that overlap at each step."""
    a_ended, b_ended = path != B_ENDS, path != A_ENDS
    return np.cumsum(a_ended) - a_ended, np.cumsum(b_ended) - b_ended
