"""Top-k, consecutive row numbers and prefix sums, without shuffling a whole group or table to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.layout import fits_broadcast
from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
ROW_BITS = 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str,
    ties: bool = True,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``rank_col``.

    With ``ties``, tied rows share a rank and are all kept, so a group can have more than ``k`` rows.
    Rows are pruned before the final shuffle: Spark plans a partial window group limit when ``k`` is
    within its threshold, and above the threshold a salted top-k pass does the pruning explicitly.
    """
    rank = F.rank() if ties else F.row_number()
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k > int(threshold):
        salted_window = Window.partitionBy(
            *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(1024))
        )
        partially_ranked = df.withColumn(
            rank_col, rank.over(salted_window.orderBy(*order_by))
        )
        df = partially_ranked.filter(F.col(rank_col) <= k).drop(rank_col)
    ranked = df.withColumn(
        rank_col, rank.over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def top_k_rows(
    df: DataFrame, order_by: SortOrder, count: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(count).select(row_number.alias(rank_col), "*")


def _range_partition_with_offsets(
    df: DataFrame, order_by: SortOrder, weight: Column
) -> tuple[DataFrame, Column, int]:
    """Return the sorted rows with a ``_slot`` id, a column of partition offsets, and the total weight.

    A partition's offset is the total weight of earlier partitions; only one integer per partition is collected.
    The sorted rows are materialized first, because range boundaries are sampled and would change on recomputation.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id()),
        "numbered",
    )
    weights = dict(
        sorted_df.groupBy(_extract_partition_id()).agg(F.sum(weight)).collect()
    )
    offsets = [
        0,
        *accumulate(
            weights.get(index, 0) for index in range(max(weights, default=0) + 1)
        ),
    ]
    return (
        sorted_df,
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
            _extract_partition_id()
        ],
        offsets[-1],
    )


def _extract_partition_id() -> Column:
    return F.shiftright("_slot", ROW_BITS).cast("int")


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive 0-based row numbers ordered by a unique sort key; also return the row count.

    Each range partition numbers its rows locally, then adds the total row count of the preceding
    partitions as an offset.
    """
    sorted_df, offset, count = _range_partition_with_offsets(df, order_by, F.lit(1))
    return (
        sorted_df.withColumn(
            output_col, offset + F.col("_slot").bitwiseAND((1 << ROW_BITS) - 1)
        ).drop("_slot"),
        count,
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    size: str,
) -> DataFrame:
    """Add 1-based row numbers per group, ordered by a unique sort key, and the group's row count as ``size``.

    Large groups are distributed across tasks; a window is used only for a materialized ``df`` small enough
    to broadcast. The ``group_cols`` columns must not be null.
    """
    if fits_broadcast(df):
        window = Window.partitionBy(*group_cols)
        row_number = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
        return df.withColumns({output_col: row_number, size: F.count("*").over(window)})
    numbered, _ = with_global_row_number(df, [*group_cols, *order_by], output_col)
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("_first"), F.count("*").alias(size)
    )
    joined = salted_join(
        numbered, materialize(group_stats, "groups"), group_cols, size, output_col
    )
    return joined.select(
        *df.columns, (F.col(output_col) - F.col("_first") + 1).alias(output_col), size
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the non-null integer ``value_col`` over all preceding rows, ordered by a unique sort key."""
    sorted_df, offset, _ = _range_partition_with_offsets(df, order_by, F.col(value_col))
    running_sum = F.sum(value_col).over(
        Window.partitionBy(_extract_partition_id()).orderBy("_slot")
    )
    return sorted_df.withColumn(
        output_col, offset + running_sum - F.col(value_col)
    ).drop("_slot")
