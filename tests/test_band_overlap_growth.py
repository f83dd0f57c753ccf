"""Test that candidate pairs with overlapping LSH bands are generated once, where their documents are co-located."""

import re

from pyspark.sql import DataFrameWriter
from tallymill.operators.lsh import Banding
from tallymill.queries import duplicates, duplicates_sql
from tests.helpers import assert_matches_sql, get_physical_plan


def test_pairing_edge_case_documents_hashes_vocabulary_once_per_permutation(
    spark, awkward_tables, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    pairs_df = duplicates.band_jaccard_pairs(spark, awkward_tables)
    assert_matches_sql(
        pairs_df, duplicates_sql.HIGH_THRESHOLD_BAND_OVERLAPS, awkward_tables
    )
    permutation_ids = ",".join(
        re.findall(r"explode\(\[([\d,]+)\]\), \[shingle#", "".join(plans))
    )
    assert sorted(map(int, permutation_ids.split(","))) == list(range(20))
