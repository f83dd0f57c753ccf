"""Schema inference for CSV with a header row. A single aggregation checks every value, without sampling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import parsing
from tallymill.sources.delimited import (
    MALFORMED_RECORD_COLUMN,
    read_csv,
    read_csv_records,
    read_header,
    build_string_schema,
)
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize

Parsers = dict[str, Callable[[Column], Column]]

# Candidate types in priority order: narrower types precede wider ones that accept the same values.
ALL_TYPE_PARSERS: Parsers = {
    "bigint": parsing.parse_integer,
    "decimal(38,0)": parsing.parse_wide_integer,
    "double": parsing.parse_decimal,
    "boolean": parsing.parse_boolean,
    "date": parsing.parse_iso_date,
    "timestamp_ntz": parsing.parse_iso_time,
    "timestamp": parsing.parse_iso_instant,
}
# Candidate types for ingested news files.
INGEST_TYPE_PARSERS: Parsers = {
    "bigint": parsing.parse_integer,
    "double": parsing.parse_decimal,
    "timestamp": parsing.parse_timestamp,
}


def infer_type(col: Column, parsers: Parsers) -> Column:
    """Aggregate to the first type that parses every non-null value, or string if none does or there are no values."""
    value_count = F.count(col)
    candidates = (
        F.when((value_count > 0) & (F.count(parse(col)) == value_count), dtype)
        for dtype, parse in parsers.items()
    )
    return F.coalesce(*candidates, F.lit("string"))


def cast_to_inferred_types(
    df: DataFrame, column_names: Sequence[str], parsers: Parsers = ALL_TYPE_PARSERS
) -> DataFrame:
    """Cast the given string columns of a materialized DataFrame to their inferred types without losing values."""
    columns = {name: df[f"`{name}`"] for name in column_names}
    inferred_types = df.agg(
        F.array(*(infer_type(col, parsers) for col in columns.values()))
    ).first()[0]
    typed_columns = {
        name: parsers[dtype](columns[name])
        for name, dtype in zip(column_names, inferred_types)
        if dtype in parsers
    }
    return df.withColumns(typed_columns)


def read_csv_inferred(
    spark: SparkSession, path: str, string_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV with a header row and infer its schema. Files are parsed once, large ones in parallel.

    Columns whose lowercased names are in ``string_columns`` remain strings even if all their values look like
    numbers or dates. Integer types are at least 64 bits wide, so the schema stays stable as IDs grow.
    """
    header = read_header(spark, path)
    if not header:
        raise ValueError(f"{path} has no CSV file to take column names from")
    raw_df = materialize(read_csv(spark, path, build_string_schema(header)), "cells")
    return cast_to_inferred_types(
        raw_df, [name for name in header if name.lower() not in string_columns]
    )


def infer_column_types(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``(column_no, column_name, value_count, inferred_type)`` for a directory of CSV files.

    The inferred type is the first of bigint, double and timestamp that parses all of a column's non-empty
    values in well-formed records, falling back to string. Values are not trimmed.
    """
    header = read_header(spark, directory)
    if not header:
        return create_local_df(
            spark,
            [],
            "column_no int, column_name string, value_count bigint, inferred_type string",
        )
    aliases = [f"cell_{column_no}" for column_no in range(len(header))]
    valid_df = read_csv_records(spark.read, directory, aliases).filter(
        F.col(MALFORMED_RECORD_COLUMN).isNull()
    )
    column_stats = (
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.count(alias).alias("value_count"),
            infer_type(F.col(alias), INGEST_TYPE_PARSERS).alias("inferred_type"),
        )
        for column_no, (name, alias) in enumerate(zip(header, aliases), 1)
    )
    return valid_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
