"""Check that scratch tables are cleaned up at the right time and Bloom filters have no false negatives."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallymill.operators import bloom
from tallymill.workspace import (
    RollingCheckpoint,
    materialize_and_cleanup,
    materialize,
    scratch_scope,
)


def input_files_exist(df):
    return all(Path(urlparse(path).path).exists() for path in df.inputFiles())


def test_rolling_checkpoint_keeps_only_latest_table(spark):
    with scratch_scope():
        checkpoint = RollingCheckpoint("passes")
        first_df = checkpoint.follow_with(spark.range(3))
        second_df = checkpoint.follow_with(first_df.filter("id > 0"))
        assert (input_files_exist(first_df), second_df.count()) == (False, 2)
    assert not input_files_exist(second_df)


def test_materialize_and_cleanup_deletes_only_intermediate_tables(spark):
    source_df = materialize(spark.range(3), "source")
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(source_df, "interim"))
        return intermediate_dfs[0]

    assert materialize_and_cleanup(build, "result").count() == 3
    assert input_files_exist(source_df) and not input_files_exist(intermediate_dfs[0])


@pytest.mark.parametrize(
    "words, fewest, most",
    [(bloom.MAX_WORDS, 0, 300), (256, 300, 4000), (32, 10_000, 10_000)],
)
def test_smaller_bloom_filter_has_more_false_positives_but_no_false_negatives(
    spark, monkeypatch, words, fewest, most
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    key = F.col("id")
    absent_df, maybe_present_df = bloom.BloomFilter.of_keys(
        spark.range(4000), key
    ).split(spark.range(14_000), key)
    assert (
        absent_df.filter(key < 4000).isEmpty()
        and absent_df.count() + maybe_present_df.count() == 14_000
    )
    assert fewest <= maybe_present_df.filter(key >= 4000).count() <= most
