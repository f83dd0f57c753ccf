"""Shared test helpers for comparing results, reading output and inspecting query plans."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a canonical order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls, comparing floats last and rounded to six significant digits."""

    def sort_key(row: tuple):
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return (
            exact_values,
            [float(f"{value:.6g}") for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(query, folder)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def read_output_text(folder) -> str:
    """Return the concatenated contents of an output directory's part files, in file name order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the DataFrame's final stage."""
    return list(
        Counter(
            partition_id
            for (partition_id,) in df.select(F.spark_partition_id()).collect()
        ).values()
    )


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_match = node.nodeName().endswith(operator) and node.metrics().contains(
            metric
        )
        child_totals = (
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )
        return sum(
            child_totals, node.metrics().apply(metric).value() if is_match else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def measure_shuffle_bytes(spark, action) -> int:
    """Call ``action`` and return the shuffle bytes written by all of its jobs."""

    def get_total_shuffle_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_joined_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows output by its joins."""
    return _sum_plan_metric(df, "Join", "numOutputRows")


def count_generated_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows output by its Generate (explode) nodes."""
    return _sum_plan_metric(df, "Generate", "numOutputRows")
