"""Set and multiset operations on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Catalyst may inline a column into an array lambda, where it is re-evaluated for every element.
    Inlining a tokenizer this way makes it quadratic in the length of the text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def sorted_distinct(items: Column) -> Column:
    """Return the distinct items in ascending order (code point order for strings)."""
    return F.sort_array(F.array_distinct(items))


def longest_word(words: Column) -> Column:
    """Return the longest word by byte length, or null if there are no words."""
    words_with_length = F.transform(
        words, lambda word: F.struct(F.octet_length(word), word.alias("word"))
    )
    return F.array_max(words_with_length)["word"]


def contains_all(items: Column, required_items: Column) -> Column:
    """Return true if ``items`` contains every element of ``required_items``, in any order."""
    return F.forall(required_items, lambda item: F.array_contains(items, item))


def intersection_size(left: Column, right: Column) -> Column:
    """Count the distinct items present in both arrays."""
    return F.array_size(F.array_intersect(left, right)).cast("bigint")


def union_size(left: Column, right: Column) -> Column:
    """Count the distinct items present in either array."""
    return F.array_size(F.array_union(left, right)).cast("bigint")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the intersection over union of two arrays treated as sets, or null if both are empty."""
    return F.try_divide(intersection_size(left, right), union_size(left, right))


def positional_match_ratio(left: Column, right: Column) -> Column:
    """Return the fraction of positions at which two equal-length arrays match."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.array_size(F.array_remove(matches, False)) / F.array_size(left)


def tally(items: Column) -> Column:
    """Return an array of ``(item, occurrences)`` structs, counted within each row to avoid a shuffle."""

    def run_length_encode(sorted_items: Column) -> Column:
        boundaries = F.filter(
            indices(F.array_size(sorted_items) + 1),
            lambda i: ~F.get(sorted_items, i).eqNullSafe(F.get(sorted_items, i - 1)),
        )
        return let(
            boundaries,
            lambda offsets: F.transform(
                indices(F.array_size(offsets) - 1),
                lambda i: F.struct(
                    sorted_items[offsets[i]].alias("item"),
                    (offsets[i + 1] - offsets[i]).alias("occurrences"),
                ),
            ),
        )

    return let(F.sort_array(items), run_length_encode)
