"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
Every stage's output is checkpointed to Parquet before the next reads it, so losing an executor only
recomputes part of one stage. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    piece_codec,
)
from tallymill.llm.documents import ASCII_WHITESPACE, small_batches
from tallymill.llm.queries import BOILERPLATE_MIN_DOCUMENTS
from tallymill.llm.tables import load_default_sentencepiece_model, load_table
from tallymill.workspace import RollingCheckpoint, materialize


def _materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` eagerly, since evaluating it later would send Python up to 64 MB of text per batch."""
    with small_batches(df.sparkSession):
        return materialize(df, "stage")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and keep those whose language it can identify.

    Texts that are null or contain no letters are dropped. Unlabelled documents are scored like any other,
    but if no document has a label, the result is empty. Duplicate rows are kept or dropped together.
    """
    with small_batches(spark):
        model = language_id.fit_language_model(docs)
    return _materialize_in_small_batches(
        language_id.filter_by_language_score(docs, model)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line that appears in ten or more documents.

    Documents left blank are dropped, and ``n_chars`` is updated to match the new text. A document with no
    lines removed is returned unchanged, even if its text is null or empty. Duplicate rows count as one
    document and receive the same edits.
    """
    cleaned = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, BOILERPLATE_MIN_DOCUMENTS)
    )
    edited = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        edited = edited.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_dropped") == 0
    has_words = F.col("kept_text").rlike(f"[^{ASCII_WHITESPACE}]")
    # Inline an array of at most one row; a filter would be pushed down and rebuild every text twice.
    rows = F.when(is_unchanged, F.array("document")).when(has_words, F.array(edited))
    return cleaned.select(F.inline(rows))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact duplicates, near duplicates and repeated rows, keeping the lowest id per group.

    Texts without words are never treated as duplicates and are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase an item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``(doc_id, lang, source, token_ids, n_tokens, lossless)``.

    Token ids are packed as little-endian 32-bit integers between the BOS and EOS ids; null or empty
    text yields only those two. ``lossless`` is true if the ids decode to exactly the input text.
    """
    text = F.coalesce("text", F.lit(""))
    encoded = docs.withColumn(
        "trip", piece_codec.round_trip(text, load_default_sentencepiece_model())
    ).select(
        "doc_id",
        "lang",
        "source",
        F.col("trip.ids").alias("token_ids"),
        piece_codec.count_ids(F.col("trip.ids")).alias("n_tokens"),
        (F.col("trip.decoded") == text).alias("lossless"),
    )
    return _materialize_in_small_batches(encoded)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs
