"""Schemas and loaders for the stored Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.layout import repartition_scan

SLOT_COUNT = 144

SCHEMAS = {
    "meter_readings": (
        "meter_id bigint, reading_date string, reading_time string, global_active_power string, "
        "global_reactive_power string, voltage string, global_intensity string, "
        "sub_metering_1 string, sub_metering_2 string, sub_metering_3 string"
    ),
    "meter_files": "file_name string, content string",
    "articles": (
        "article_id bigint, title string, content string, postexcerpt string, author string, "
        "date_text string"
    ),
    "topic_news": (
        "id_link bigint, title string, headline string, source_name string, topic string, "
        "publish_date timestamp_ntz, sentiment_title double, sentiment_headline double, "
        "collected_at timestamp_ntz"
    ),
    "news_files": "file_name string, content string",
    "popularity": "id_link bigint, platform string, topic string, "
    + ", ".join(f"ts{slot} double" for slot in range(1, SLOT_COUNT + 1)),
    "wire_documents": "new_id bigint, old_id bigint, train_test string, title string, body string",
    "archive_files": "file_name string, content binary",
    "saved_searches": "search_id bigint, words array<string>",
    "hash_params": "hash_no bigint, coef_a bigint, coef_b bigint",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioned to use all cores."""
    return repartition_scan(load_table(spark, data_dir, table_name))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients, without using Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
