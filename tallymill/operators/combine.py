"""Union shards, join tables on a key, and compute shares of a total."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import salted_join


def union_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicate rows."""
    return reduce(DataFrame.union, shards)


def line_up(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner join DataFrames on ``key``. Each is expected to have one row per key."""
    return reduce(lambda joined_df, df: joined_df.join(df, key), dfs)


def percentage(numerator: str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, aliased to ``percentage``."""
    return F.try_divide(100.0 * F.col(numerator), denominator).alias("percentage")


def compute_share_of_total(df: DataFrame, key: str, count: str) -> DataFrame:
    """Return each key's row count, in the column named by ``count``, and its ``percentage`` of all rows."""
    counts_df = df.groupBy(key).agg(F.count("*").alias(count))
    return counts_df.select("*", percentage(count, df.agg(F.count("*")).scalar()))


def with_group_totals(
    df: DataFrame, group_col: str, member_col: str, count: str, total_col: str
) -> DataFrame:
    """Count rows per group and member, and add the group's total as ``total_col``.

    Rows with a null group are dropped; a null member is counted like any other value.
    """
    counts_df = df.groupBy(group_col, member_col).agg(F.count("*").alias(count))
    totals_df = counts_df.groupBy(group_col).agg(
        F.sum(count).alias(total_col), F.count("*").alias("_members")
    )
    return salted_join(counts_df, totals_df, [group_col], "_members", member_col).drop(
        "_members"
    )
