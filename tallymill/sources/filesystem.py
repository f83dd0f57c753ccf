"""File and directory helpers built on the Hadoop FileSystem API, so they support any URI scheme Spark reads."""

import uuid
from collections.abc import Callable
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that Arrow file systems can resolve on executors."""
    return quote(qualify_path(spark, path).replace("s3a://", "s3://", 1), safe=":/@")


def list_dir_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_temp_dir(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create a directory that is deleted when the application exits; fail if it already exists.

    Return a cleanup callback that deletes the directory early.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.cancelDeleteOnExit(hadoop_path) and fs.delete(hadoop_path, True)


def create_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Atomically create a marker file containing ``note``; fail if another writer created it first."""
    parent, _, name = path.rpartition("/")
    write_path = f"{parent}/.{name}.{uuid.uuid4().hex}" if note else path
    fs, hadoop_path = _resolve_hadoop_path(spark, write_path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(bytearray(note.encode()))
    if note:
        rename(spark, write_path, path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file; fail if the destination already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, new_hadoop_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(new_hadoop_path) or not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"cannot rename {path} to {new_path}")
