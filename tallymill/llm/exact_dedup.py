"""Exact deduplication with a two-pass Bloom filter, using only native Spark expressions.

The first pass adds every digest to a counting Bloom filter and keeps the cells hit at least twice. The
second probes that filter: possible duplicates are shuffled and deduplicated exactly, and all other rows
bypass the shuffle as groups of one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import ASCII_WHITESPACE, sanitized_text
from tallymill.operators.bloom import (
    BloomFilter,
    block_count,
    get_block_index,
    get_cell_offsets,
)
from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize

_COUNTER_LIMIT = 15
_COUNTER_LOW_BITS_MASK = 0x0111_1111_1111_1111


def build_duplicate_key_filter(df: DataFrame, key: Column) -> BloomFilter:
    """Build a Bloom filter of the cells hit by two or more rows, which matches every duplicate key.

    Cells are 4-bit counters packed into a 64-bit sum per block. Each task aggregates map-side first, so
    even a hot key present in a third of all rows shuffles only one block per task.
    """
    num_blocks = block_count(df.count())
    keys = df.select(key.alias("key"))
    hits = keys.select(
        get_block_index(keys.key, num_blocks).alias("block"),
        get_cell_offsets(keys.key).alias("cells"),
    )
    twos, fours, eights = (
        F.shiftright(F.try_sum("cells"), shift) for shift in (1, 2, 3)
    )
    at_least_twice = (
        twos.bitwiseOR(fours).bitwiseOR(eights).bitwiseAND(_COUNTER_LOW_BITS_MASK)
    )
    # If a counter may have overflowed, treat every cell that was hit in the block as a duplicate.
    duplicate_cells = F.when(F.count("*") <= _COUNTER_LIMIT, at_least_twice).otherwise(
        F.bit_or("cells")
    )
    blocks = hits.groupBy("block").agg(duplicate_cells.alias("cells"))
    return BloomFilter.of_blocks(blocks.filter(F.bit_count("cells") >= 3), num_blocks)


def select_survivors(df: DataFrame, digest_col: str, sort_key: Column) -> DataFrame:
    """Add ``kept``, ``keeper`` and ``group_size`` columns to ``df``, which is read three times.

    Exactly one row is kept per ``digest_col`` value: the one with the smallest ``sort_key``. That minimum
    is stored as ``keeper`` on every row of the group. Groups are aggregated map-side before the shuffle
    and joined back with a salted join, so they can be of any size.
    """
    key = F.xxhash64(digest_col)
    unique_df, candidates_df = build_duplicate_key_filter(df, key).split(df, key)
    # Materialize the tie-breaking row id so that a task retry cannot change it.
    rank = F.struct(
        sort_key.alias("preference"), F.monotonically_increasing_id().alias("row")
    )
    candidates_df = materialize(candidates_df.withColumn("_rank", rank), "suspects")
    groups_df = candidates_df.groupBy(digest_col).agg(
        F.min("_rank").alias("_best"), F.count("*").alias("group_size")
    )
    joined_df = salted_join(
        candidates_df,
        materialize(groups_df, "groups"),
        [digest_col],
        "group_size",
        "_rank.row",
    )
    return joined_df.select(
        *df.columns,
        (F.col("_rank.row") == F.col("_best.row")).alias("kept"),
        F.col("_best.preference").alias("keeper"),
        "group_size",
    ).union(unique_df.select(*df.columns, F.lit(True), sort_key, F.lit(1)))


def _fingerprint_columns() -> list[Column]:
    text = sanitized_text()
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text
    )
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.length(text).alias("length"),
        F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
    ]


def _survivor_sort_key() -> Column:
    return F.struct(
        (-F.col("length")).alias("brevity"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )


def mark_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are duplicates if they are identical after removing all ASCII whitespace, so null, empty and
    blank texts form one group. The longest original text is kept, with ties broken by smallest id, nulls
    last. Fully identical rows each count towards ``group_size``, and at most one of them is ``kept``.
    Texts are read once; both passes run over their fingerprints.
    """
    fingerprints = materialize(documents.select(_fingerprint_columns()), "fingerprints")
    return select_survivors(fingerprints, "digest", _survivor_sort_key()).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with all columns. Unique texts are not shuffled."""
    fingerprinted_df = documents.select(
        *_fingerprint_columns(), F.struct("*").alias("document")
    )
    return (
        select_survivors(fingerprinted_df, "digest", _survivor_sort_key())
        .filter("kept")
        .select("document.*")
    )
