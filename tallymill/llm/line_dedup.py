"""Corpus-wide line deduplication by sorting line hashes, using only built-in Spark expressions.

Only 128-bit hashes of the lines are shuffled. They are range-partitioned and sorted by document and
position, so a task reads each line's first occurrence before its duplicates. The result is a keep bitmap
per document, which can be stored and applied to the texts the next time they are read.

A bitmap maps a word index ``w`` to 64 bits, where bit ``b`` is set if line ``64 * w + b`` is kept.
It is compressed by omitting the words whose lines are all kept.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    ASCII_WHITESPACE,
    DOCUMENT_KEY_COLUMNS,
    MAX_DOC_ID,
    wrap_documents,
    join_findings,
    select_keyed_texts,
)
from tallymill.operators.layout import get_shuffle_partitions
from tallymill.workspace import materialize

LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

# A line is a hot key if it would fill this fraction of a partition, estimated from this many samples per partition.
HOT_SHARE = 0.25
DRAWS_PER_PARTITION = 200


def _normalize_line(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace and lowercase A-Z."""
    is_ascii = F.octet_length(line) == F.length(line)
    # ``lower`` and ``translate`` are equivalent on ASCII input, where ``lower`` is many times faster.
    lowercased = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.btrim(lowercased, F.lit(ASCII_WHITESPACE))


def _explode_line_occurrences(documents: DataFrame) -> DataFrame:
    lines_df = select_keyed_texts(documents).select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    normalized_df = lines_df.select(
        *DOCUMENT_KEY_COLUMNS, "position", _normalize_line(F.col("line")).alias("key")
    )
    return normalized_df.select(
        F.xxhash64("key").alias("hash_high"),
        F.xxhash64(F.lit(1), "key").alias("hash_low"),
        *DOCUMENT_KEY_COLUMNS,
        "position",
        F.length("key").alias("key_length"),
    )


def _occurrence_order_columns() -> list[Column]:
    return [
        F.coalesce("doc_id", F.lit(MAX_DOC_ID)).alias("doc_order"),
        F.col("doc_key"),
        F.col("position"),
    ]


def _aggregate_hot_lines(occurrences_df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute the exact document count (``hot_documents``) and first occurrence (``hot_first``) of hot lines.

    Hot lines are too frequent for one task. Sampling only selects which lines are aggregated here instead of
    in the sort. There are at most ``num_partitions / HOT_SHARE`` of them, which bounds the broadcast size.
    """
    row_count = occurrences_df.count()
    fraction = min(1.0, DRAWS_PER_PARTITION * num_partitions / max(row_count, 1))
    sample_counts_df = (
        occurrences_df.sample(fraction, seed=0).groupBy(LINE_HASH_COLUMNS).count()
    )
    hot_keys_df = sample_counts_df.filter(
        F.col("count") > HOT_SHARE * fraction * row_count / num_partitions
    )
    hot_keys_df = hot_keys_df.orderBy(F.desc("count"), *LINE_HASH_COLUMNS).limit(
        int(num_partitions / HOT_SHARE)
    )
    per_document_df = (
        occurrences_df.join(F.broadcast(hot_keys_df), LINE_HASH_COLUMNS, "left_semi")
        .groupBy(*LINE_HASH_COLUMNS, *DOCUMENT_KEY_COLUMNS)
        .agg(F.min("position").alias("position"))
    )
    hot_stats_df = per_document_df.groupBy(LINE_HASH_COLUMNS).agg(
        F.count("*").alias("hot_documents"),
        F.min(F.struct(*_occurrence_order_columns())).alias("hot_first"),
    )
    return materialize(hot_stats_df, "hot-lines")


def _add_occurrence_stats(occurrences_df: DataFrame) -> DataFrame:
    """Add ``is_first`` (first occurrence in the corpus) and ``documents`` (number of documents with the line)."""
    num_partitions = get_shuffle_partitions(occurrences_df.sparkSession)
    joined_df = occurrences_df.join(
        F.broadcast(_aggregate_hot_lines(occurrences_df, num_partitions)),
        LINE_HASH_COLUMNS,
        "left",
    )
    # Salt hot lines with the document key so that range partitioning can split them across partitions.
    partition_columns = [*LINE_HASH_COLUMNS, "stripe"]
    salted_df = joined_df.withColumn(
        "stripe", F.when(F.isnotnull("hot_documents"), F.col("doc_key"))
    )
    ordered_window = Window.partitionBy(partition_columns).orderBy(
        *_occurrence_order_columns()
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = salted_df.repartitionByRange(
        num_partitions, *partition_columns
    ).withColumns(
        {
            "previous": F.lag("doc_key").over(ordered_window),
            "rank": F.rank().over(ordered_window),
        }
    )
    is_new_document = ~F.col("previous").eqNullSafe(F.col("doc_key"))
    return ranked_df.withColumns(
        {
            "is_first": F.coalesce(
                F.struct(*_occurrence_order_columns()) == F.col("hot_first"),
                F.col("rank") == 1,
            ),
            "documents": F.coalesce(
                "hot_documents", F.count_if(is_new_document).over(unbounded_window)
            ),
        }
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return ``(doc_id, doc_key, n_dropped, keep_bitmap)`` for each document with at least one dropped line.

    Texts are split on line feeds; a null or empty text is one empty line. Lines are compared after trimming
    ASCII whitespace and lowercasing A-Z. A line is dropped if its normalized form has at least ``min_length``
    characters and occurs in at least ``min_documents`` documents, with duplicate rows counted as one
    document. With ``keep_first``, its first occurrence by id and position is kept.
    """
    occurrences_df = materialize(_explode_line_occurrences(documents), "line-hashes")
    eligible_df = occurrences_df.filter(F.col("key_length") >= min_length).drop(
        "key_length"
    )
    dropped_df = _add_occurrence_stats(eligible_df).filter(
        (F.col("documents") >= min_documents) & ~(F.col("is_first") & F.lit(keep_first))
    )
    drop_masks_df = dropped_df.groupBy(
        *DOCUMENT_KEY_COLUMNS, F.shiftright("position", 6).alias("word")
    ).agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("gone"))
    bitmap_entries = F.sort_array(
        F.collect_list(F.struct("word", F.bitwise_not("gone")))
    )
    return drop_masks_df.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"),
        F.map_from_entries(bitmap_entries).alias("keep_bitmap"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return ``(document, n_lines, n_dropped, kept_text)`` per row, with the input row as the ``document`` struct.

    Kept lines are joined with line feeds. Only documents with dropped lines are shuffled.
    """
    text = F.coalesce("document.text", F.lit(""))
    joined_df = join_findings(wrap_documents(documents), bitmaps_df).withColumn(
        "lines", F.split(text, "\n")
    )

    def select_kept_lines(word_index: Column) -> Column:
        lines = F.slice("lines", 64 * word_index + 1, 64)
        bits = F.try_element_at("keep_bitmap", word_index)
        # ``transform`` over a one-element array binds the mask, so it is looked up once rather than per line.
        return F.transform(
            F.array(F.coalesce(bits, F.lit(-1))),
            lambda keep_mask: F.filter(
                lines, lambda _, bit: F.bit_get(keep_mask, bit) == 1
            ),
        )[0]

    word_indices = F.sequence(F.lit(0), F.shiftright(F.size("lines") - 1, 6))
    filtered_text = F.array_join(
        F.flatten(F.transform(word_indices, select_kept_lines)), "\n"
    )
    return joined_df.select(
        "document",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(F.isnull("keep_bitmap"), text)
        .otherwise(filtered_text)
        .alias("kept_text"),
    )


def drop_duplicate_lines(
    documents: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Remove the lines that :func:`build_keep_bitmaps` drops from each text, preserving all rows and columns."""
    cleaned_df = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first)
    )
    return cleaned_df.select(
        F.col("document").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")
