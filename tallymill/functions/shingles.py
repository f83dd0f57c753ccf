"""Word shingles (n-grams). Null input or too few words yields an empty array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.arrays import indices, let


def _map_sliding_windows(
    words: Column, size: int, combine: Callable[..., Column]
) -> Column:
    if size < 1:
        raise ValueError(f"a shingle needs at least one word, not {size}")
    return let(
        words,
        lambda tokens: F.transform(
            indices(F.array_size(tokens) - (size - 1)),
            lambda start: combine(*(tokens[start + offset] for offset in range(size))),
        ),
    )


def ordered_shingles(words: Column, size: int = 3) -> Column:
    """Return all space-joined shingles of ``size`` words, in text order and including duplicates."""
    return _map_sliding_windows(words, size, lambda *ngram: F.concat_ws(" ", *ngram))


def sorted_shingles(words: Column, size: int = 3) -> Column:
    """Return the distinct shingles of ``size`` words, with each shingle's words sorted by code point."""
    shingles = _map_sliding_windows(
        words, size, lambda *ngram: F.concat_ws(" ", F.sort_array(F.array(*ngram)))
    )
    return F.array_distinct(shingles)


def hashed_shingles(words: Column, size: int = 3) -> Column:
    """Return a 64-bit hash of each shingle of ``size`` words, for estimates that do not need the text."""
    return _map_sliding_windows(words, size, F.xxhash64)


def format_shingle(shingle: Column) -> Column:
    """Format the shingle "a b c" as "(a, b, c)"."""
    return F.concat(F.lit("("), F.replace(shingle, F.lit(" "), F.lit(", ")), F.lit(")"))
