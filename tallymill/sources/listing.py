"""Distributed recursive file listing.

Each directory level is listed by one Spark job, so wide trees are listed in parallel and no paths are collected
to the driver. Tasks use Arrow file systems, which support local paths, HDFS, S3, GCS and Azure.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.layout import repartition_scan
from tallymill.session import register_pickle_by_value
from tallymill.sources import filesystem
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize

register_pickle_by_value(__name__)

_LISTING_BATCH_SIZE = 10_000


def _list_dir_entries(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(root_uri)
    for directory in (
        directory for batch in batches for directory in batch["folder"].to_pylist()
    ):
        entries = fs.get_file_info(FileSelector(f"{root}/{directory}"))
        entries = [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]
        for offset in range(0, len(entries), _LISTING_BATCH_SIZE):
            chunk = entries[offset : offset + _LISTING_BATCH_SIZE]
            yield pa.record_batch(
                {
                    "folder": [directory] * len(chunk),
                    "file_name": [entry.base_name for entry in chunk],
                    "byte_count": pa.array([entry.size for entry in chunk], pa.int64()),
                    "is_folder": [entry.type == FileType.Directory for entry in chunk],
                }
            )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(folder, file_name, byte_count)`` for every file under ``root``, including empty files.

    ``folder`` is the file's directory relative to ``root``, e.g. ``2024/05/``. As in Spark's readers, names that
    start with ``_`` or ``.`` are skipped. Fails if ``root`` does not exist.
    """
    root_uri = filesystem.to_arrow_uri(spark, root)
    schema = "folder string, file_name string, byte_count bigint, is_folder boolean"
    dirs_df = create_local_df(spark, [("",)], "folder string")
    level_dfs = []
    while True:
        level_dfs.append(
            materialize(
                dirs_df.mapInArrow(
                    lambda batches: _list_dir_entries(root_uri, batches), schema
                ),
                "listing",
            )
        )
        dirs_df = (
            level_dfs[-1]
            .filter("is_folder")
            .selectExpr("concat(folder, file_name, '/') AS folder")
        )
        if dirs_df.isEmpty():
            return (
                reduce(DataFrame.union, level_dfs)
                .filter("NOT is_folder")
                .drop("is_folder")
            )
        dirs_df = repartition_scan(dirs_df)
