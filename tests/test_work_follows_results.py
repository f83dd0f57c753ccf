"""Test that operators with large outputs do work proportional to output size and distribute it across tasks."""

import csv
import random
from itertools import accumulate, combinations

from pyspark.sql import functions as F

from tallymill.jobs import news as news_jobs
from tallymill.operators import cooccurrence, lsh, ranking
from tallymill.operators.passages import find_shared_passages
from tallymill.plans import news
from tallymill.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    count_joined_rows,
    count_rows_per_task,
    count_shuffled_rows,
)


def test_lsh_pairs_matching_in_all_bands_are_generated_once_and_not_shuffled(spark):
    signatures_df = spark.range(200).select(
        F.col("id").alias("doc_id"), F.array_repeat(F.lit(7), 20).alias("signature")
    )
    pairs_df = lsh.find_distinct_bucket_pairs(lsh.Banding(20, 10).cut(signatures_df))
    num_pairs = 200 * 199 // 2
    assert (
        count_joined_rows(pairs_df) < 1.3 * num_pairs
        and count_shuffled_rows(pairs_df) < 0.5 * num_pairs
    )
    assert_same_rows(pairs_df, combinations(range(200), 2))


def create_documents_df(spark, texts):
    return create_local_df(
        spark, list(enumerate(texts)), "doc_id bigint, words array<string>"
    )


def test_shared_passages_match_brute_force_on_repetitive_texts(spark, as_if_large):
    rng = random.Random(1)
    texts = [rng.choices("aaab", k=rng.randrange(25)) for _ in range(10)] + [
        list("abaab")
    ] * 6
    texts += [[word for i in range(8) for word in (f"own{i}", *"aaa")]]
    expected = []
    for (doc1, words1), (doc2, words2) in combinations(enumerate(texts), 2):
        for i, j in ((i, j) for i in range(len(words1)) for j in range(len(words2))):
            match_length = [
                a == b for a, b in zip([*words1[i:], 1], [*words2[j:], 2])
            ].index(False)
            if match_length >= 3 and (not i or not j or words1[i - 1] != words2[j - 1]):
                expected.append((doc1, doc2, i + 1, j + 1, match_length))
    assert_same_rows(
        find_shared_passages(create_documents_df(spark, texts), 3), expected
    )


def test_joined_row_count_scales_linearly_with_repeated_word_run_length(spark):
    def count_joined_rows_for_length(run_length):
        varied_words = [
            word
            for i in range(run_length // 4)
            for word in (f"own{i}", "la", "la", "la")
        ]
        return count_joined_rows(
            find_shared_passages(
                create_documents_df(
                    spark, [["la"] * run_length + varied_words, ["la"] * 5]
                ),
                3,
            )
        )

    short_run_count = count_joined_rows_for_length(1_000)
    long_run_count = count_joined_rows_for_length(2_000)
    assert long_run_count <= 2.1 * short_run_count and long_run_count < 20 * 2_000


def test_large_cooccurrence_matrix_of_tied_words_is_built_and_written_by_multiple_tasks(
    spark, tmp_path
):
    words = sorted(
        a + b + c
        for a in "aAbcdefghijkl"
        for b in "abcdefghijklm"
        for c in "abcdefghijkl"
    )
    rows = [
        ("t", f"{word} {words[-1 - i]}", None)
        for i, word in enumerate(words[: len(words) // 2])
    ]
    stories_df = create_local_df(
        spark, rows, "topic string, title string, headline string"
    )
    counts_df = news_jobs.write_cooccurrence(
        stories_df, news.count_words_by_topic(stories_df), str(tmp_path)
    )

    csv_parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(tmp_path.rglob("part-*"))
    ]
    assert [part[0] for part in csv_parts] == [[cooccurrence.MATRIX_LABEL, *words]] * 4
    data_rows = (row for part in csv_parts for row in part[1:])
    actual = [
        (word, len(cells), {j for j, cell in enumerate(cells) if cell != "0"})
        for word, *cells in data_rows
    ]
    assert actual == [
        (word, len(words), {i, len(words) - 1 - i}) for i, word in enumerate(words)
    ]

    matrix_df = cooccurrence.build_matrix_rows(
        counts_df, counts_df.selectExpr("topic", "word1 AS word").distinct(), ["topic"]
    )
    assert (
        len(count_rows_per_task(matrix_df)) > 1
        and matrix_df.filter("header IS NOT NULL").count() == 4
    )


def test_row_numbers_and_prefix_sums_continue_across_partitions_of_skewed_group(
    spark, as_if_large, uncoalesced
):
    rows = sorted(("large" if n % 10 else f"small{n % 30}", n) for n in range(600))
    df = create_local_df(spark, rows, "name string, n bigint").repartition(4)
    names = [name for name, _ in rows]
    expected = [
        (*row, i - names.index(row[0]) + 1, names.count(row[0]))
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        ranking.with_group_row_number(df, ["name"], ["n"], "no", "size"), expected
    )
    prefix_sums = accumulate((n for _, n in rows), initial=0)
    expected = [(*row, prefix_sum) for row, prefix_sum in zip(rows, prefix_sums)]
    assert_same_rows(
        ranking.with_exclusive_prefix_sum(df, ["name", "n"], "n", "sum"), expected
    )
