"""Replay stored tables, unchanged, as input directories and streams.

Used to backfill historical Parquet data through file-based or streaming jobs.
"""

import math
from collections.abc import Sequence

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.layout import repartition_scan, estimate_task_count
from tallymill.sources import filesystem
from tallymill.sources.sinks import write_csv
from tallymill.workspace import materialize, create_scratch_dir

REPLAY_BATCHES = 3


def stage_as_files(files_df: DataFrame) -> str:
    """Write each ``(file_name, content)`` row as a file and return the staging directory.

    Executors write the content directly, byte for byte, so task retries are idempotent.
    """
    spark = files_df.sparkSession
    staging_dir = create_scratch_dir(spark, "files")
    staging_uri = filesystem.to_arrow_uri(spark, staging_dir)

    def write_files(batches):
        fs, root = FileSystem.from_uri(staging_uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name[:1] in ("", ".", "_"):
                    raise ValueError(f"not a file name that Spark would read: {name!r}")
                with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_name"])

    binary_df = repartition_scan(files_df).select(
        "file_name", F.col("content").cast("binary")
    )
    binary_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    return staging_dir


def stage_as_csv(
    df: DataFrame, partition_by: Sequence[str] = (), escape: str = '"'
) -> str:
    """Export a DataFrame as CSV with a header row and return the staging directory."""
    staging_dir = f"{create_scratch_dir(df.sparkSession, 'csv')}/rows"
    write_csv(repartition_scan(df), staging_dir, partition_by, escape)
    return staging_dir


def split_into_batches(
    df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Hash-partition all rows into ``num_batches`` DataFrames, with no ordering guarantee."""
    bucketed_df = materialize(
        df.withColumn("_load", F.pmod(F.xxhash64("*"), F.lit(num_batches))), "loads"
    )
    return [
        bucketed_df.filter(F.col("_load") == batch_id).drop("_load")
        for batch_id in range(num_batches)
    ]


def compute_files_per_batch(file_count: int, num_batches: int = REPLAY_BATCHES) -> int:
    """Return the number of files per micro-batch needed to process ``file_count`` files in ``num_batches``."""
    return max(1, math.ceil(file_count / num_batches))


def replay_as_stream(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Return a file stream that replays ``df`` over ``num_batches`` micro-batches, with no ordering guarantee."""
    spark = df.sparkSession
    staging_dir = f"{create_scratch_dir(spark, 'stream')}/rows"
    files_per_batch = compute_files_per_batch(estimate_task_count(df), num_batches)
    df.repartition(files_per_batch * num_batches).write.parquet(staging_dir)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(staging_dir)
