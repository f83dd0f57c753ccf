"""Helpers for starting checkpointed streaming queries that write each batch exactly once.

No job sets a watermark, so late data is never dropped. State therefore grows with the number of
keys. It is stored in RocksDB, or in the output table itself where a merge function can replace it.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.sources.merge_table import MergeTable, keep_latest_by_key
from tallymill.workspace import scratch_scope

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger and state partitioning settings for a streaming query.

    With an ``interval`` such as "1 minute", the query uses a processing-time trigger; without one,
    it processes the available data and stops. ``state_partitions`` takes effect only on the first
    start, and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Start a streaming query checkpointed under ``folder``, leaving the session config unchanged."""
    query_conf = dict(_STATE_STORE_CONF)
    if schedule.state_partitions:
        query_conf["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    # A query copies the session config on start, so the overrides can be reverted right afterwards.
    with _query_start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in query_conf}
        try:
            _apply_spark_conf(spark, query_conf)
            return writer.start()
        finally:
            _apply_spark_conf(spark, original_conf)


def _apply_spark_conf(spark: SparkSession, conf: dict[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    folder: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each batch's new and updated rows and its batch id."""

    def run_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        run_in_scratch_scope
    )
    return start(stream_df.sparkSession, writer, folder, schedule)


def start_parquet_append(
    stream_df: DataFrame, folder: str, table_name: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that appends to the Parquet table ``table_name`` under ``folder``."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{folder}/{table_name}"
    )
    return start(stream_df.sparkSession, writer, folder, schedule)


def merge_batch(
    table: MergeTable, batch_id: int, batch_df: DataFrame, merged: bool = False
) -> None:
    """Merge a batch into a table. A replayed batch is written to the noop sink to rebuild its state."""
    if not table.apply(batch_id, batch_df, merged):
        batch_df.write.format("noop").mode("append").save()


class AggregateTable:
    """A table under ``folder`` that holds the latest row for each key of a streaming aggregation."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._folder = folder
        self._rows = MergeTable(
            spark,
            f"{folder}/table",
            f"{schema}, batch bigint",
            keep_latest_by_key(keys, ["batch"]),
        )

    def follow(self, aggregate_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that upserts the rows updated by each batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            versioned_df = batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
            merge_batch(self._rows, batch_id, versioned_df, merged=True)

        return start_foreach_batch(aggregate_df, upsert_batch, self._folder, schedule)

    def read(self) -> DataFrame:
        """Return the aggregate as of the last committed batch."""
        return self._rows.read().drop("batch")
