"""Check the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.operators import layout
from tallymill.plans import news as news_plans
from tallymill.queries import archive, articles, duplicates, meters, news, popularity
from tallymill.sources.delimited import read_csv
from tallymill.sources.tables import load_table
from tests.helpers import get_physical_plan


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", get_physical_plan(df))
    return {
        field.split(":")[0]
        for schema in schemas
        for field in schema.split(",")
        if field
    }


@pytest.mark.parametrize(
    "query",
    [popularity.popularity_hourly, popularity.popularity_daily, archive.clean_text],
)
def test_row_wise_queries_do_not_shuffle(spark, stored_tables, query):
    assert "Exchange" not in get_physical_plan(query(spark, stored_tables))


def test_only_small_scans_are_repartitioned(spark, stored_tables, monkeypatch):
    scan_df = load_table(spark, stored_tables, "articles")
    assert "Exchange" in get_physical_plan(layout.repartition_scan(scan_df))
    monkeypatch.setattr(layout, "BYTES_PER_TASK", 1)
    assert "Exchange" not in get_physical_plan(layout.repartition_scan(scan_df))


def test_large_unsplittable_file_is_repartitioned(spark, tmp_path, monkeypatch):
    (tmp_path / "all.csv").write_text("n\n" + "12345\n" * 2000)
    monkeypatch.setattr(layout, "BYTES_PER_TASK", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert (
            layout.repartition_scan(
                spark.read.csv(str(tmp_path), "n int", multiLine=True)
            ).rdd.getNumPartitions()
            == 13
        )
        assert "RoundRobin" not in get_physical_plan(
            layout.repartition_scan(read_csv(spark, str(tmp_path), "n int"))
        )
        assert "Exchange" not in get_physical_plan(
            layout.repartition_scan(spark.read.text(str(tmp_path)))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "query", [duplicates.permutation_minhash, duplicates.shingle_containment]
)
def test_intermediate_and_final_plans_use_no_python_udfs(
    spark, stored_tables, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(get_physical_plan(query(spark, stored_tables)))
    assert len(plans) > 2 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_top_words_use_partial_aggregation_and_limit_before_shuffle(
    spark, stored_tables
):
    plan = get_physical_plan(
        news_plans.get_top_words_by_topic(
            load_table(spark, stored_tables, "topic_news")
        )
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan) and "partial_count" in plan
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2


def test_scans_prune_unused_columns(spark, stored_tables):
    assert get_scanned_columns(articles.share_by_day(spark, stored_tables)) == {
        "date_text"
    }
    columns = get_scanned_columns(
        popularity.sentiment_popularity_correlation(spark, stored_tables)
    )
    assert columns == {"id_link", "platform", "topic", "ts144", "sentiment_title"}


def test_filters_are_pushed_down_to_scan(spark, stored_tables):
    assert "EqualTo(topic,markets)" in get_physical_plan(
        news.filter_rows(spark, stored_tables)
    )
    assert "PushedFilters: [IsNotNull" in get_physical_plan(
        meters.column_moments(spark, stored_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        duplicates.sorted_shingle_vocabulary,
        duplicates.lsh_band_buckets,
        duplicates.incidence_matrix,
    ],
)
def test_text_is_tokenized_once(spark, stored_tables, query):
    assert (
        len(re.findall(r"\(body#", get_physical_plan(query(spark, stored_tables)))) == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        articles.share_by_day,
        meters.minmax_normalize,
        news.word_pairs,
        duplicates.lsh_bucket_pairs,
    ],
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(spark, stored_tables, query):
    plan = get_physical_plan(query(spark, stored_tables))
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
