"""Minimal word-level diff of two texts, based on their longest common subsequence (LCS).

The common prefix and suffix are skipped. The rest is split with Hirschberg's algorithm, with each row of the
LCS table stored as a bit vector in an integer, so memory use is linear in the length of the texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of LCS table columns processed at a time.
STRIP_WORDS = 8_192


def _compute_lcs_lengths(rows: list, columns: list) -> np.ndarray:
    """Return the length of the longest common subsequence of ``rows`` with each prefix of ``columns``."""
    carries, increments = [0] * len(rows), [[0]]
    for start in range(0, len(columns), STRIP_WORDS):
        strip = columns[start : start + STRIP_WORDS]
        match_masks = {}
        for position, word in enumerate(strip):
            match_masks[word] = match_masks.get(word, 0) | 1 << position
        row_bits = full_mask = (1 << len(strip)) - 1
        for row, word in enumerate(rows):
            matched = row_bits & match_masks.get(word, 0)
            total = row_bits + matched + carries[row]
            carries[row], row_bits = (
                total >> len(strip),
                (total | row_bits - matched) & full_mask,
            )
        packed_bits = np.frombuffer(
            (full_mask ^ row_bits).to_bytes(len(strip) // 8 + 1, "little"), np.uint8
        )
        increments.append(
            np.unpackbits(packed_bits, count=len(strip), bitorder="little")
        )
    return np.concatenate(increments).cumsum()


def diff_sequences(old: list, new: list) -> tuple[list[int], list[int]]:
    """Return the ascending 1-based positions of the items removed from ``old`` and added in ``new``, based on an LCS."""
    removed = []
    added = []
    stack = [(0, len(old), 0, len(new))]
    while stack:
        old_start, old_end, new_start, new_end = stack.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            old_start = old_start + 1
            new_start = new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
        rows = old[old_start:old_end]
        columns = new[new_start:new_end]
        if set(rows).isdisjoint(columns):
            removed += range(old_start + 1, old_end + 1)
            added += range(new_start + 1, new_end + 1)
            continue
        mid = len(rows) // 2
        if mid:
            suffix_lengths = _compute_lcs_lengths(rows[mid:][::-1], columns[::-1])
            split = int(
                np.argmax(
                    _compute_lcs_lengths(rows[:mid], columns) + suffix_lengths[::-1]
                )
            )
        else:
            split = columns.index(rows[0])
        stack += [
            (old_start + mid, old_end, new_start + split, new_end),
            (old_start, old_start + mid, new_start, new_start + split),
        ]
    return removed, added


def diff_words(old: Column, new: Column) -> Column:
    """Apply :func:`diff_sequences` to two whitespace-delimited texts, returning a ``(removed_at, added_at)`` struct."""
    result_type = pa.struct(
        [(name, pa.list_(pa.int32())) for name in ("removed_at", "added_at")]
    )

    @F.arrow_udf("removed_at array<int>, added_at array<int>")
    def compare(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        text_pairs = zip(old_texts.to_pylist(), new_texts.to_pylist())
        return pa.array(
            [
                diff_sequences(old_text.split(), new_text.split())
                for old_text, new_text in text_pairs
            ],
            result_type,
        )

    # Most pairs are exact duplicates, so pass empty strings to avoid serializing their texts to Python.
    return compare(*(F.when(old != new, text).otherwise("") for text in (old, new)))
