"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Only a local-mode session may fall back to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


@contextmanager
def _use_scope(folders: ExitStack) -> Iterator[None]:
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch directories that this thread created inside the block.

    Use it around work whose result is written elsewhere, such as a pipeline stage or a micro-batch.
    """
    with ExitStack() as scope, _use_scope(scope):
        yield


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory that lasts until its scope exits or the application ends."""
    path = f"{get_checkpoint_root(spark)}/tallymill-{label}-{uuid.uuid4().hex}"
    cleanup = filesystem.create_temp_dir(spark, path)
    if (scope := _current_scope.get()) is not None:
        scope.callback(cleanup)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back.

    This truncates the lineage, so nothing is recomputed after executor loss. It also enables column
    pruning for each consumer and gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_cleanup(build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``build_fn``, then clean up the intermediate tables it created."""
    with ExitStack() as build_scope:
        with _use_scope(build_scope):
            df = build_fn()
        return materialize(df, label)


class RollingCheckpoint:
    """A checkpoint that retains only the latest scratch table across loop iterations or pipeline stages."""

    def __init__(self, label: str):
        self._label = label
        self._latest = ExitStack()
        if (scope := _current_scope.get()) is not None:
            scope.push(self._latest)

    def advance(self, build_fn: Callable[..., DataFrame], *args) -> DataFrame:
        """Materialize ``build_fn(*args)``, then clean up its intermediate tables and the previous checkpoint."""
        with self._latest.pop_all(), _use_scope(self._latest):
            return materialize_and_cleanup(lambda: build_fn(*args), self._label)

    def follow_with(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as the next checkpoint, then clean up the previous one."""
        return self.advance(lambda: df)
