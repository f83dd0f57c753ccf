"""Incremental ingestion of raw files from a landing directory.

The checkpoint tracks every ingested file, so a rerun reads only new files. A backlog is processed
in micro-batches of ``files_per_batch`` files or, if that is not set, of as many bytes as the
cluster can cache.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallymill.functions.formatting import to_json_line
from tallymill.functions.parsing import parse_integer
from tallymill.operators.layout import get_core_count
from tallymill.plans import meters, news
from tallymill.plans.archive import ArchiveFormat, extract_documents
from tallymill.sources.delimited import MALFORMED_RECORD_COLUMN, read_csv_records
from tallymill.sources.files import read_lines, read_tagged_records
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.runner import (
    Schedule,
    start_parquet_append,
    start_foreach_batch,
)

BATCH_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class IngestTables:
    """Output tables of an ingestion job: valid typed rows and quarantined raw records."""

    accepted: MergeTable
    quarantine: MergeTable


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger", get_core_count(spark) * BATCH_BYTES_PER_CORE
    )


def get_meter_ingest_tables(spark: SparkSession, folder: str) -> IngestTables:
    """Return the tables for typed readings and for rejected lines with their rejection reason."""
    line_schema = "file_name string, line string, status string"
    measure_schema = ", ".join(f"{name} float" for name in meters.MEASURES)
    reading_schema = (
        f"{line_schema}, meter_id bigint, read_at timestamp_ntz, {measure_schema}"
    )
    return IngestTables(
        MergeTable(spark, f"{folder}/readings", reading_schema),
        MergeTable(spark, f"{folder}/quarantine", line_schema),
    )


def load_meter_files(
    spark: SparkSession,
    source: str,
    folder: str,
    schedule: Schedule = Schedule(),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Validate each line of new meter exports and write it to ``readings`` or ``quarantine``.

    Files are split across tasks, so a task cannot identify a file's first line. Instead, one header
    line is dropped from each file's rejected lines, and any repeated headers are quarantined.
    """
    tables = get_meter_ingest_tables(spark, folder)
    lines_df = read_lines(_build_stream_reader(spark, files_per_batch), source).filter(
        F.col("line") != ""
    )
    is_header = F.col("line") == meters.FILE_SEPARATOR.join(meters.FILE_COLUMNS)
    is_valid = F.col("status") == "ok"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = (
            batch_df.persist().filter(~is_valid).select("file_name", "line", "status")
        )
        headers_df = rejected_df.filter(is_header)
        duplicate_headers_df = headers_df.exceptAll(headers_df.distinct())
        try:
            tables.accepted.apply(batch_id, batch_df.filter(is_valid))
            tables.quarantine.apply(
                batch_id, rejected_df.filter(~is_header).union(duplicate_headers_df)
            )
        finally:
            batch_df.unpersist()

    return start_foreach_batch(
        meters.classify_lines(lines_df), write_batch, folder, schedule
    )


def get_news_ingest_tables(spark: SparkSession, folder: str) -> IngestTables:
    """Return the tables for typed stories and for rejected records with their rejection reason."""
    story_schema = (
        "file_name string, id_link bigint, title string, headline string, source_name string, "
        "topic string, publish_date timestamp_ntz, sentiment_title double, sentiment_headline double"
    )
    return IngestTables(
        MergeTable(spark, f"{folder}/stories", story_schema),
        MergeTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, record string, reason string",
        ),
    )


def load_news_files(
    spark: SparkSession,
    source: str,
    folder: str,
    schedule: Schedule = Schedule(),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load new CSV files into ``stories``, quarantining records that lack eight fields or a valid id."""
    tables = get_news_ingest_tables(spark, folder)
    columns = list(news.FILE_COLUMNS.values())
    records_df = read_csv_records(
        _build_stream_reader(spark, files_per_batch), source, list(news.FILE_COLUMNS)
    )
    rejection_reason = F.when(
        F.col(MALFORMED_RECORD_COLUMN).isNotNull(), "wrong number of fields"
    ).when(parse_integer(F.col("id_link")).isNull(), "no id")
    raw_record = F.coalesce(MALFORMED_RECORD_COLUMN, to_json_line(*columns)).alias(
        "record"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = (
            batch_df.persist()
            .filter(F.col("reason").isNull())
            .select("file_name", *columns)
        )
        rejected_df = batch_df.filter(F.col("reason").isNotNull()).select(
            "file_name", raw_record, "reason"
        )
        try:
            tables.accepted.apply(batch_id, news.cast_story_columns(valid_df))
            tables.quarantine.apply(batch_id, rejected_df)
        finally:
            batch_df.unpersist()

    classified_df = records_df.withColumnsRenamed(news.FILE_COLUMNS).withColumn(
        "reason", rejection_reason
    )
    return start_foreach_batch(classified_df, write_batch, folder, schedule)


def read_loaded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents written by :func:`load_archive_files`, including their ``file_name``."""
    reader = spark.read.schema(f"file_name string, {SCHEMAS['wire_documents']}")
    return reader.parquet(f"{folder}/documents")


def load_archive_files(
    spark: SparkSession,
    source: str,
    folder: str,
    schedule: Schedule = Schedule(),
    files_per_batch: int | None = None,
    layout: ArchiveFormat = ArchiveFormat(),
) -> StreamingQuery:
    """Append the records from new tagged archive files to the ``documents`` table."""
    records_df = read_tagged_records(
        _build_stream_reader(spark, files_per_batch), source, layout.record_tag
    )
    return start_parquet_append(
        extract_documents(records_df, layout), folder, "documents", schedule
    )
