"""Permutation signatures shuffle far less data than the 160 bytes of keys per shingle."""

import pytest
from pyspark.sql import functions as F
from tallymill.plans.duplicates import compute_permutation_signatures
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize
from tests.helpers import measure_shuffle_bytes


def test_vocabulary_keys_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    words = F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 501).cast(
        "array<string>"
    )
    documents = spark.range(40).select(
        F.col("id").alias("new_id"), F.array_join(words, " ").alias("body")
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: compute_permutation_signatures(documents).collect()
        )
        < 80 * 40 * 500
    )


def create_vocabulary_and_single_set(spark):
    shingle = F.md5(F.col("id").cast("string"))
    vocabulary = materialize(
        spark.range(20_000).select(shingle.alias("shingle")), "vocabulary"
    )
    return vocabulary, spark.range(1).select(
        F.col("id").alias("doc_id"), F.array(shingle).alias("features")
    )


def generate_edge_case_documents(spark):
    """Return synthetic documents of varying length, including null, empty and duplicate ones, and their ``(id, shingle)`` pairs."""
    rows = [
        (n, " ".join(f"w{n * position % 97}" for position in range(n % 40)))
        for n in range(80)
    ]
    rows += [
        (80, None),
        (81, ""),
        (82, " \t"),
        (None, "a b c d"),
        (7, "é 語 z"),
        rows[9],
        (83, rows[30][1]),
    ]
    tokenized = ((new_id, (body or "").split()) for new_id, body in rows)
    doc_shingles = [
        (new_id, " ".join(sorted(trigram)))
        for new_id, words in tokenized
        for trigram in zip(words, words[1:], words[2:])
    ]
    return create_local_df(spark, rows, "new_id bigint, body string"), doc_shingles
