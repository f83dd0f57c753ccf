"""Partitioning and broadcast heuristics based on a table's size on disk."""

import math

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_TASK = 32 << 20


def get_scan_bytes(scan: DataFrame) -> int:
    """Return the size in bytes of the files that ``scan`` reads."""
    return int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(scan: DataFrame) -> int:
    """Estimate the input split size, in bytes, that Spark uses for ``scan``."""
    sql_conf = scan.sparkSession._jsparkSession.sessionState().conf()
    bytes_per_core = get_scan_bytes(scan) // get_core_count(scan.sparkSession)
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )


def estimate_task_count(scan: DataFrame) -> int:
    """Return a task count for ``scan``: one per core, or more if tasks would exceed ``BYTES_PER_TASK``."""
    return max(
        get_core_count(scan.sparkSession),
        math.ceil(get_scan_bytes(scan) / BYTES_PER_TASK),
    )


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits; otherwise return it without a shuffle.

    A few megabytes of compressed text form a single split but take many seconds to tokenize, and a
    non-splittable file, such as a gzipped one, is a single split regardless of its size.
    """
    scan_bytes = get_scan_bytes(scan)
    num_tasks = estimate_task_count(scan)
    if scan_bytes < get_core_count(scan.sparkSession) * BYTES_PER_TASK:
        return scan.repartition(num_tasks)
    if scan._jdf.queryExecution().optimizedPlan().collectLeaves().size() > 1:
        # Files split into records are already distributed, and Spark's size estimate for that join is unreliable.
        return scan
    max_partition_bytes = (
        scan.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_splits = scan._jdf.queryExecution().toRdd().getNumPartitions()
    return (
        scan.repartition(num_tasks)
        if scan_bytes > 2 * num_splits * max_partition_bytes
        else scan
    )


def coalesce_scan(scan: DataFrame) -> DataFrame:
    """Coalesce a scan to about ``BYTES_PER_TASK`` per task, for work that benefits from larger partitions."""
    return scan.coalesce(min(get_scan_bytes(scan) // BYTES_PER_TASK + 1, 2**31 - 1))


def fits_broadcast(scan: DataFrame) -> bool:
    """Return whether the files that ``scan`` reads fit within the session's broadcast threshold."""
    sql_conf = scan.sparkSession._jsparkSession.sessionState().conf()
    return get_scan_bytes(scan) <= sql_conf.autoBroadcastJoinThreshold()
