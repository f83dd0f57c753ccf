"""Detect, drop and audit missing values in tables of string columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse_decimal

MISSING_SENTINEL = "?"

_PRESENT, _BLANK, _MARKED = range(3)


def is_present(value: Column, sentinel: str = MISSING_SENTINEL) -> Column:
    """Return true unless a string value is null, empty or equal to the missing-value sentinel."""
    return value.isNotNull() & (value != "") & (value != sentinel)


def replace_sentinel_with_null(
    df: DataFrame, sentinel: str = MISSING_SENTINEL
) -> DataFrame:
    """Replace ``sentinel`` with null in every string column."""
    return df.replace({sentinel: None})


def drop_incomplete(df: DataFrame, sentinel: str = MISSING_SENTINEL) -> DataFrame:
    """Drop rows with a missing value in any column. The filter supports Parquet predicate pushdown."""
    predicates = (
        is_present(df[name], sentinel) if dtype == "string" else df[name].isNotNull()
        for name, dtype in df.dtypes
    )
    return df.filter(reduce(and_, predicates))


def drop_unparsed(df: DataFrame) -> DataFrame:
    """Drop rows in which any parsed column is null, without parsing twice.

    Catalyst would inline the parsing expressions into a plain filter; the generator blocks that pushdown.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns)))).dropna()


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to their target types; values that cannot be cast become null.

    A string is cast to float or double only if it is a finite decimal number.
    """
    source_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        if source_types[name] == "string" and dtype in ("float", "double"):
            return parse_decimal(df[name], dtype, padded=True)
        return df[name].try_cast(dtype)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in target_types.items()}
    )


def audit_missing(
    df: DataFrame, columns: Sequence[str], sentinel: str = MISSING_SENTINEL
) -> DataFrame:
    """Count each column's blank and sentinel values, and the rows missing only that column, in one pass.

    Rows are pre-aggregated by their pattern of missing values, which has low cardinality.
    ``complete_rows`` is the same in every output row: the number of rows :func:`drop_incomplete` would keep.
    """
    statuses = (
        F.when(F.col(name) == sentinel, _MARKED)
        .when(F.col(name) != "", _PRESENT)
        .otherwise(_BLANK)
        for name in columns
    )
    patterns_df = df.groupBy(F.array(*statuses).alias("kinds")).agg(
        F.count("*").alias("rows")
    )
    missing_count = F.array_size(F.array_remove("kinds", _PRESENT))
    exploded_df = patterns_df.select(
        "rows",
        missing_count.alias("gaps"),
        F.posexplode("kinds").alias("place", "kind"),
    )
    all_columns_df = df.sparkSession.range(len(columns), numPartitions=1).toDF("place")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        exploded_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(F.lit(list(columns))[F.col("place")].alias("column_name"))
        .agg(
            count_rows_where(F.col("kind") == _BLANK).alias("blank_count"),
            count_rows_where(F.col("kind") == _MARKED).alias("marked_count"),
            count_rows_where((F.col("kind") != _PRESENT) & (F.col("gaps") == 1)).alias(
                "sole_cause_count"
            ),
            count_rows_where(F.col("gaps") == 0).alias("complete_rows"),
        )
    )
