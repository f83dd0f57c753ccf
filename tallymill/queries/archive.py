"""Queries over the tagged newswire files and the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.jobs import archive as jobs
from tallymill.jobs.repack import repack_deliveries
from tallymill.plans import archive
from tallymill.sources.files import read_tagged_records, read_text_files
from tallymill.sources.listing import list_files
from tallymill.sources.replay import stage_as_csv, stage_as_files
from tallymill.sources.tables import load_corpus, load_table
from tallymill.workspace import create_scratch_dir


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "wire_documents")


def _stage_archive_files(spark: SparkSession, sf_dir: str) -> str:
    return stage_as_files(load_table(spark, sf_dir, "archive_files"))


def archive_extract_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract documents from the tagged files to CSV, with letters-only bodies."""
    return jobs.run_archive_extract(
        spark, _stage_archive_files(spark, sf_dir), create_scratch_dir(spark, "archive")
    )


def document_clean_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the titles and bodies of the stored documents, reading and writing CSV."""
    input_path = stage_as_csv(_load_documents(spark, sf_dir), escape=jobs.BACKSLASH)
    return jobs.run_document_clean(
        spark, input_path, create_scratch_dir(spark, "archive")
    )


def archive_file_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each tagged file as UTF-8, dropping and counting invalid bytes."""
    return read_text_files(spark, _stage_archive_files(spark, sf_dir))


def archive_document_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the tagged records into the document store and return each document's merge outcome."""
    store = jobs.DocumentStore(spark, create_scratch_dir(spark, "store"))
    store.seed(_load_documents(spark, sf_dir))
    records = archive.split_into_records(load_corpus(spark, sf_dir, "archive_files"))
    store.merge(1, archive.extract_documents(records))
    return store.outcomes(1)


def archive_file_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the tagged files and their sizes, including empty files, without opening them."""
    return list_files(spark, _stage_archive_files(spark, sf_dir)).drop("folder")


def delivery_repack_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repack the CSV and tagged input files into 1 MiB files and return each record's lineage."""
    news_dir = stage_as_files(load_table(spark, sf_dir, "news_files"))
    return repack_deliveries(
        spark,
        news_dir,
        _stage_archive_files(spark, sf_dir),
        create_scratch_dir(spark, "packs"),
    )


def scan_csv_quoted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents from CSV with quoted fields, backslash escapes and multiline values."""
    input_path = stage_as_csv(_load_documents(spark, sf_dir), escape=jobs.BACKSLASH)
    return jobs.read_documents(spark, input_path, jobs.BACKSLASH)


def scan_text_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the name and full text of each tagged file."""
    return read_text_files(spark, _stage_archive_files(spark, sf_dir)).select(
        "file_name", "file_text"
    )


def extract_tagged_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each record's file name, IDs, train/test label, title and body, without cleaning the text."""
    record_tag = archive.ArchiveFormat.record_tag
    return archive.extract_fields(
        read_tagged_records(spark.read, _stage_archive_files(spark, sf_dir), record_tag)
    )


def collapse_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document body as one line, with whitespace collapsed to single spaces."""
    body = text.collapse_whitespace(F.col("body")).alias("body")
    return _load_documents(spark, sf_dir).select("new_id", body)


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored documents with end-of-text (ETX) characters removed and whitespace trimmed."""
    return archive.clean_documents(_load_documents(spark, sf_dir))
