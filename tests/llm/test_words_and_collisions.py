"""Tests for the word hashing and packed shuffle shared by several operators."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tallymill.llm import collisions, words


def test_shingle_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "é",
        "É",
        "\0",
        "\xa0",
        "abcdefg",
        "x" * 15,
        " ",
        " ",
        "\n",
        "\x0b",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)),
    ]
    shingle_hashes = words.shingles(words.hash_whitespace_tokens(pa.array(texts)), 2)
    pairs = set()
    for row, text in enumerate(texts):
        tokens = (text or "").encode().lower().split()
        expected = (
            [tuple(tokens)] if len(tokens) == 1 else list(zip(tokens, tokens[1:]))
        )
        pairs.update(zip(expected, shingle_hashes.row(row).tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_text_normalization_is_independent_of_other_texts_in_the_batch():
    texts = ["L'ÉTÉ, 2×", "Straße_Я", "«山水»—x", None]
    normalized = words.normalize_texts(pa.array(texts))
    assert normalized == [
        words.normalize_texts(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert [text.decode().split() for text in normalized] == [
        ["l", "été", "2"],
        ["straße", "я"],
        ["山", "水", "x"],
        [],
    ]


def test_finds_all_collisions_and_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(collisions, "BUFFERED_ENTRIES", 1000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 9_000)
    input_df = spark.range(10_000, numPartitions=4).select(
        key.alias("key"), F.col("id").alias("owner")
    )

    def extract_entries(batches):
        return (
            {name: batch[name].to_numpy() for name in ("key", "owner")}
            for batch in batches
        )

    collisions_df = collisions.find_colliding_entries(
        input_df, extract_entries, "key bigint, owner bigint", 10_000
    )
    owners, partition_ids = zip(
        *collisions_df.select("owner", F.spark_partition_id()).collect()
    )
    assert sorted(owners) == [
        n for n in range(10_000) if n % 3 == 0 or n % 9_000 < 1_000
    ]
    assert max(Counter(partition_ids).values()) < len(owners) / 7
