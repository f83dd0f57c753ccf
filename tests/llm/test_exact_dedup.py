"""Test exact deduplication and its Bloom filter against a brute-force reference."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallymill.llm import exact_dedup
from tallymill.operators import bloom
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import assert_columns_preserved, by_id, documents

ROWS = [
    *((n, f"text {n}") for n in range(100, 200)),
    *((n, "a crowd" + " " * (n % 3)) for n in range(200, 260)),
    *[
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Case"),
        (5, "case"),
        (6, "no\xa0break"),
        (7, "nobreak"),
    ],
    *[(8, "twice"), (8, "twice"), (None, "twice"), (8, "other"), (None, "nameless")],
    *[(9, "é😀 " * 300_000), (10, "é😀" * 300_000), (11, "é😀" * 300_000 + "!")],
]


def compute_expected_rows():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[sha256(re.sub(r"[ \t-\r]", "", text or "").encode()).hexdigest()].append(
            (doc_id, text)
        )
    for digest, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), by_id(row)))
        for rank, (doc_id, text) in enumerate(members):
            yield (doc_id, members[0][0], len(members), rank == 0, digest), text


@pytest.mark.parametrize("filter_words", [bloom.MAX_WORDS, bloom.PAGE_WORDS])
def test_marking_matches_brute_force_for_any_filter_size(
    spark, as_if_large, monkeypatch, stored_plans, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    marked_df = exact_dedup.mark_exact_duplicates(documents(spark, ROWS))
    assert_same_rows(marked_df, [row for row, _ in compute_expected_rows()])
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*stored_plans, get_physical_plan(marked_df)])
    )


def test_drops_duplicates_and_preserves_columns(spark):
    df = documents(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(df)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(row[0], text) for row, text in compute_expected_rows() if row[3]],
    )
    assert_columns_preserved(deduped_df, df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    duplicates_df = spark.range(2, 40).select(
        F.explode(F.array_repeat("id", F.col("id").cast("int"))).alias("id")
    )
    keys_df = spark.range(100, 30_100).union(duplicates_df)
    unique_df, candidates_df = exact_dedup.build_duplicate_key_filter(
        keys_df, F.col("id")
    ).split(keys_df, F.col("id"))
    assert unique_df.agg(F.min("id")).first()[0] >= 100
    assert (
        duplicates_df.count()
        <= candidates_df.count()
        < duplicates_df.count() + 0.03 * 30_000
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_handles_empty_input(spark):
    assert exact_dedup.mark_exact_duplicates(documents(spark, [])).collect() == []
