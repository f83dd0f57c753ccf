"""Document keys and helpers for joining per-document results back to the input rows.

Every operator in this package follows these rules:

* It reads an integer ``doc_id`` and ``text``. Other columns, whatever their names, are ignored, or passed
  through unchanged when documents are returned.
* Null text is treated as empty, and long texts are never truncated.
* A document is identified by its id and its text. Rows with the same id but different texts are separate
  documents. A null id is a valid id and sorts last.
* Per-document results have one row per input row, so duplicate rows are preserved.
* Empty input produces an empty result with the usual schema.
* The input may be read several times, and a retried task must see its rows in the same order. It
  should therefore be a file scan with at most filters and projections applied.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.bloom import BloomFilter
from tallymill.operators.layout import fits_broadcast
from tallymill.workspace import materialize

DOCUMENT_KEY_COLUMNS = ["doc_id", "doc_key"]

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

MAX_DOC_ID = (1 << 63) - 1

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to 2 MB for jobs run inside this context.

    The executor and its Python worker hold several off-heap copies of each batch, and the operators
    split batches into smaller chunks anyway.
    """
    previous_size = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_size)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def _document_key_exprs() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, F.coalesce("text", F.lit(""))).alias("doc_key"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``(doc_id, doc_key, text)``, where ``doc_key`` distinguishes texts that share an id."""
    return documents.select(*_document_key_exprs(), sanitized_text().alias("text"))


def join_by_document(
    df: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on ``DOCUMENT_KEY_COLUMNS``, using null-safe equality for ``doc_id``."""
    findings = findings.withColumnsRenamed({"doc_id": "_doc_id", "doc_key": "_doc_key"})
    join_condition = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (
        F.col("doc_key") == F.col("_doc_key")
    )
    return df.join(findings, join_condition, how).drop("_doc_id", "_doc_key")


def join_findings(df: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Apply :func:`join_by_document` to a wide ``df``, shuffling only the rows that may have a match.

    ``how`` is left, inner or left_anti. ``findings`` is broadcast if it is small enough. Otherwise a Bloom filter
    on its keys lets non-matching rows bypass the join, at the cost of a second scan unless the join is inner.
    """
    findings = materialize(findings, "findings")
    if fits_broadcast(findings):
        return join_by_document(df, F.broadcast(findings), how)
    key = F.col("doc_key")
    unmatched_df, candidates_df = BloomFilter.of_keys(findings, key).split(df, key)
    joined_df = join_by_document(candidates_df, findings, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, doc_key, document)``, nesting each row in a struct to avoid column name collisions."""
    return documents.select(*_document_key_exprs(), F.struct("*").alias("document"))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``DOCUMENT_KEY_COLUMNS``, preserving all columns."""
    return join_findings(
        wrap_documents(documents), excluded.select(DOCUMENT_KEY_COLUMNS), "left_anti"
    ).select("document.*")
