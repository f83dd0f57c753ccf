"""Word co-occurrence: pair counts, matrices and lift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import sorted_distinct
from tallymill.operators.layout import get_shuffle_partitions
from tallymill.operators.ranking import with_group_row_number
from tallymill.operators.skew import salted_join, tiled_join
from tallymill.operators.vocabulary import filter_by_vocabulary
from tallymill.workspace import materialize

MATRIX_LABEL = "word1_word2"
PIVOT_COLUMN_LIMIT = 2_000
# A matrix is built and written in blocks of this many rows.
MATRIX_BLOCK_ROWS = 512


def count_pairs(
    df: DataFrame, word_set: Column, by: Sequence[str] = (), diagonal: bool = False
) -> DataFrame:
    """Count the rows per group whose sorted ``word_set`` contains each pair ``word1 < word2``, as ``pair_count``.

    With ``diagonal``, each word is also paired with itself, giving its document frequency. Pairs are
    generated per row and aggregated map-side, which avoids a self-join.
    """
    words = F.col("_words")
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would repeat the tokenization.
    exploded_df = df.select(*by, word_set.alias("_words")).select(
        "*", F.posexplode_outer(words).alias("_at", "word1")
    )
    remaining_words = F.slice(
        words, F.col("_at") + (1 if diagonal else 2), F.array_size(words)
    )
    pairs_df = exploded_df.select(
        *by, "word1", F.explode(remaining_words).alias("word2")
    )
    return pairs_df.groupBy(*by, "word1", "word2").agg(F.count("*").alias("pair_count"))


def symmetrize_pairs(pairs_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each pair in both orders; a pair of equal values is not duplicated."""
    orderings = F.array_distinct(
        F.array(
            F.struct(
                F.col(left_col).alias(left_col), F.col(right_col).alias(right_col)
            ),
            F.struct(
                F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)
            ),
        )
    )
    other_cols = [
        name for name in pairs_df.columns if name not in (left_col, right_col)
    ]
    return pairs_df.select(*other_cols, F.inline(orderings)).select(*pairs_df.columns)


def count_pairs_by_word_list(
    df: DataFrame,
    words: Column,
    word_lists_df: DataFrame,
    list_name_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each word list, count the rows of ``df`` that contain each pair of its words.

    ``word_lists_df`` has the ``by`` columns, ``list_name_col`` and ``word``. The result is symmetric and
    includes the diagonal. All lists are counted in a single pass over the texts.
    """
    baskets_df = filter_by_vocabulary(df, words, word_lists_df, list(by))
    counts_df = count_pairs(baskets_df, F.col("words"), by, diagonal=True)
    word1_df = word_lists_df.select(*by, list_name_col, F.col("word").alias("word1"))
    word2_df = word_lists_df.select(*by, list_name_col, F.col("word").alias("word2"))
    matched_df = counts_df.join(word1_df, [*by, "word1"]).join(
        word2_df, [*by, list_name_col, "word2"], "left_semi"
    )
    return symmetrize_pairs(
        matched_df.select(*by, list_name_col, "word1", "word2", "pair_count"),
        "word1",
        "word2",
    )


def build_lower_triangle(word_lists_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every pair ``word1 >= word2`` in each word list, including pairs that never co-occur."""
    word1_df = word_lists_df.select(*by, F.col("word").alias("word1"))
    word2_df = word_lists_df.select(*by, F.col("word").alias("word2"))
    return tiled_join(word1_df, word2_df, by, "word1", "word2").filter(
        F.col("word1") >= F.col("word2")
    )


def build_matrix_rows(
    counts_df: DataFrame, word_lists_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Convert symmetric pair counts to one square matrix per word list, sorted by list and row.

    Each row has ``word``, its 1-based ``word_no`` in code point order, and ``cells`` in that order with 0 for
    missing pairs. Ties can make a list arbitrarily long, so its rows are range-partitioned in blocks. Only the
    first row of a block has the list's words as ``header``, and rows stay sparse until after the last shuffle.
    """
    by = list(by)
    word_index_df = with_group_row_number(
        word_lists_df.select(*by, "word"), by, ["word"], "word_no", "width"
    )
    column_index_df = word_index_df.select(
        *by, F.col("word").alias("word2"), F.col("word_no").alias("place")
    )
    entries_df = (
        counts_df.join(column_index_df, [*by, "word2"])
        .groupBy(*by, F.col("word1").alias("word"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "pair_count"))).alias(
                "filled"
            )
        )
    )
    header = F.sort_array(F.collect_list("word")).alias("header")
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("header"), F.lit(MATRIX_BLOCK_ROWS))
    ).alias("word_no")
    headers_df = word_index_df.groupBy(by).agg(header).select("*", block_starts)

    sparse_df = word_index_df.join(entries_df, [*by, "word"], "left").join(
        headers_df, [*by, "word_no"], "left"
    )
    block_index = F.floor((F.col("word_no") - 1) / MATRIX_BLOCK_ROWS)
    partitioned_df = sparse_df.repartitionByRange(
        get_shuffle_partitions(counts_df.sparkSession), *by, block_index
    )
    cells = _densify_row(F.coalesce("filled", F.array()), F.col("width")).alias("cells")
    return partitioned_df.sortWithinPartitions(*by, "word_no").select(
        *by, "word", "word_no", "header", cells
    )


def _densify_row(entries: Column, width: Column) -> Column:
    """Expand sparse ``entries``, which must be sorted by ``place``, into a dense array of length ``width``."""

    def build_zeros(prev_entry: Column, end_position: Column) -> Column:
        return F.array_repeat(
            F.lit(0).cast("bigint"),
            (end_position - F.coalesce(prev_entry.place, F.lit(0))).cast("int"),
        )

    def pad_entry(entry: Column, index: Column) -> Column:
        return F.array_append(
            build_zeros(F.get(entries, index - 1), entry.place - 1), entry.pair_count
        )

    return F.concat(
        F.flatten(F.transform(entries, pad_entry)),
        build_zeros(F.get(entries, F.size(entries) - 1), width),
    )


def pivot_matrix(counts_df: DataFrame) -> DataFrame:
    """Pivot one list's symmetric pair counts into a wide table with one column per word.

    Words that differ only by case are separate columns, which Spark cannot select by name, so this
    should be the last step before showing or collecting the table.
    """
    word_rows = (
        counts_df.select("word2").distinct().limit(PIVOT_COLUMN_LIMIT + 1).collect()
    )
    if len(word_rows) > PIVOT_COLUMN_LIMIT:
        raise ValueError(
            f"more than {PIVOT_COLUMN_LIMIT} columns; use matrix_rows instead"
        )
    words = sorted(row.word2 for row in word_rows)
    grouped = counts_df.groupBy(F.col("word1").alias(MATRIX_LABEL))
    return grouped.pivot("word2", words).sum("pair_count").fillna(0)


def compute_lift(
    df: DataFrame, words: Column, group_col: str, min_count: int
) -> DataFrame:
    """Compute ``lift`` for each word pair that co-occurs in at least ``min_count`` rows of a group.

    Lift is the ratio of observed co-occurrences to those expected under independence, over the group's
    rows with at least one word. ``count1`` and ``count2`` are the document frequencies of the two words.
    """
    baskets_df = materialize(
        df.select(group_col, sorted_distinct(words).alias("words")), "baskets"
    )
    totals_df = (
        baskets_df.filter(F.array_size("words") > 0)
        .groupBy(group_col)
        .agg(F.count("*").alias("_rows"))
    )
    doc_freq_df = (
        baskets_df.select(group_col, F.explode("words").alias("word"))
        .groupBy(group_col, "word")
        .count()
    )
    doc_freq_df = materialize(
        salted_join(doc_freq_df, totals_df, [group_col], "_rows", "word"), "holders"
    )
    word1_df = doc_freq_df.withColumnsRenamed({"word": "word1", "count": "count1"})
    word2_df = doc_freq_df.withColumnsRenamed(
        {"word": "word2", "count": "count2"}
    ).drop("_rows")

    pairs_df = count_pairs(baskets_df, F.col("words"), [group_col]).filter(
        F.col("pair_count") >= min_count
    )
    pairs_df = salted_join(pairs_df, word1_df, [group_col, "word1"], "count1", "word2")
    pairs_df = salted_join(pairs_df, word2_df, [group_col, "word2"], "count2", "word1")
    numerator = F.col("pair_count").cast("double") * F.col("_rows")
    lift = numerator / (F.col("count1").cast("double") * F.col("count2"))
    return pairs_df.select(
        group_col,
        "word1",
        "word2",
        "count1",
        "count2",
        "pair_count",
        lift.alias("lift"),
    )
