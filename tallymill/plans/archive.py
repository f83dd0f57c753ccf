"""Parse tagged newswire deliveries from raw records into documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import markup
from tallymill.functions.parsing import parse_integer
from tallymill.functions.text import (
    clean_text,
    collapse_whitespace,
    tokenize_letters,
    replace_non_letters,
)

# Maps each document column to its header name in a CSV export.
DOCUMENT_COLUMNS = {
    "new_id": "New_ID",
    "old_id": "Old_ID",
    "train_test": "Train_Test",
    "title": "Title",
    "body": "Body",
}


@dataclass(frozen=True)
class ArchiveFormat:
    """Archive-specific markup names: the record tag and its train/test split attribute."""

    record_tag: str = "REC"
    split_attribute: str = "SPLIT"


def split_into_records(
    files: DataFrame, archive_format: ArchiveFormat = ArchiveFormat()
) -> DataFrame:
    """Split the whole files in the ``content`` column into ``(file_name, position, record)`` rows."""
    records = markup.split_records(
        markup.decode_utf8(F.col("content")), archive_format.record_tag
    )
    return files.select("file_name", F.posexplode(records).alias("position", "record"))


def extract_fields(
    records: DataFrame, archive_format: ArchiveFormat = ArchiveFormat()
) -> DataFrame:
    """Replace each ``record`` with its ids, train/test label and the text of its first title and body."""
    record = F.col("record")
    fields = {
        "new_id": parse_integer(markup.extract_attribute(record, "NEWID")),
        "old_id": parse_integer(markup.extract_attribute(record, "OLDID")),
        "train_test": markup.extract_attribute(record, archive_format.split_attribute),
        "title": markup.extract_element_text(record, "TITLE"),
        "body": markup.extract_element_text(record, "BODY"),
    }
    return records.withColumns(fields).drop("record")


def extract_documents(
    records: DataFrame, archive_format: ArchiveFormat = ArchiveFormat()
) -> DataFrame:
    """Apply :func:`extract_fields` and normalize each body to one line of letters, spaces and +."""
    body = replace_non_letters(collapse_whitespace(F.col("body")), " ")
    return extract_fields(records, archive_format).withColumn("body", body)


def clean_documents(documents: DataFrame) -> DataFrame:
    """Remove end-of-text markers from title and body and trim whitespace; the results are never null."""
    return documents.withColumns(
        {name: clean_text(F.col(name)) for name in ("title", "body")}
    )


def summarize_files(documents: DataFrame) -> DataFrame:
    """Count the records, missing ids, missing titles and body words in each file."""
    return documents.groupBy("file_name").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("new_id").isNull()).alias("without_id"),
        F.count_if(F.col("title") == "").alias("without_title"),
        F.sum(F.array_size(tokenize_letters(F.col("body")))).alias("body_words"),
    )
