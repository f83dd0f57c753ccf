"""Readers that load raw files whole, by line, or split on a closing tag."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill.functions.markup import decode_utf8, split_records
from tallymill.functions.text import strip_carriage_return
from tallymill.sources.listing import list_files
from tallymill.sources.splits import (
    RecordFormat,
    read_split_records,
    build_large_file_filter,
    source_file_name,
)

Reader = DataFrameReader | DataStreamReader


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``(file_name, content)`` for every file under a directory, including empty files.

    Spark's scans skip empty files, so those come from a file listing. Nothing is shuffled or collected.
    """
    scan_df = spark.read.format("binaryFile").load(directory, recursiveFileLookup=True)
    empty_files_df = (
        list_files(spark, directory)
        .filter("byte_count = 0")
        .select("file_name", F.lit(b""))
    )
    return scan_df.select(source_file_name(), "content").union(empty_files_df)


def read_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Decode every file as UTF-8 and return ``(file_name, file_text, byte_count, dropped_bytes)``."""
    decoded_df = read_whole_files(spark, directory).select(
        "file_name",
        decode_utf8(F.col("content")).alias("file_text"),
        F.octet_length("content").cast("bigint").alias("byte_count"),
    )
    return decoded_df.withColumn(
        "dropped_bytes", F.col("byte_count") - F.octet_length("file_text")
    )


def read_lines(reader: Reader, directory: str) -> DataFrame:
    """Return ``(file_name, line)`` for files with LF or CRLF line endings."""
    scan_df = reader.text(directory, lineSep="\n")
    return scan_df.select(
        source_file_name(), strip_carriage_return(F.col("value")).alias("line")
    )


def tagged_record_format(tag: str) -> RecordFormat:
    """Return the format of chunks that end in a closing ``tag`` (case-insensitive). Each holds at most one record."""

    def ends_with_closing_tag(piece: Column) -> Column:
        return decode_utf8(piece).rlike(rf"(?i)</{tag}\s*\z")

    return RecordFormat(">", ends_with_closing_tag, ends_with_closing_tag)


def read_tagged_records(
    reader: Reader, directory: str, tag: str, ordered: bool = False
) -> DataFrame:
    """Return ``(file_name, record)`` for every ``<tag>`` element in a directory of markup files.

    Batch reads split large files across tasks and never load them whole, regardless of tag case. Small files
    and streaming input are first split on the exact closing tag; records closed by a variant of that tag are
    separated afterwards. With ``ordered`` (batch only), the result includes a ``position`` column that sorts
    each file's records in their original order.
    """
    scan_df = reader.text(directory, lineSep=f"</{tag}>")
    order_columns = map(
        F.expr,
        [
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS record_no",
        ],
    )
    columns = [
        source_file_name(),
        F.col("value").cast("binary").alias("content"),
        *(order_columns if ordered else []),
    ]
    is_large = (
        None if scan_df.isStreaming else build_large_file_filter(scan_df, directory)
    )
    chunks_df = (scan_df if is_large is None else scan_df.filter(~is_large)).select(
        columns
    )
    if is_large is not None:
        large_file_chunks_df = read_split_records(
            scan_df.sparkSession, directory, tagged_record_format(tag), is_large
        )
        chunks_df = chunks_df.union(large_file_chunks_df.select(chunks_df.columns))

    records = F.posexplode(split_records(decode_utf8(F.col("content")), tag)).alias(
        "inner_no", "record"
    )
    position = (
        [F.struct("split_start", "record_no", "inner_no").alias("position")]
        if ordered
        else []
    )
    return chunks_df.select("*", records).select("file_name", *position, "record")
