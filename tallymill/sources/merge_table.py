"""A merge-on-read Parquet table that applies numbered batches exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import filesystem
from tallymill.sources.versions import Version

MergeRule = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(keys: Sequence[str], order_by: Sequence[str]) -> MergeRule:
    """Return a merge rule that deduplicates by key, keeping the last row by ``order_by`` (nulls sort first).

    Uses an aggregate instead of a window, so skewed keys are partially aggregated before the shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
        latest_df = df.groupBy(*keys).agg(
            F.max(F.struct(*order_by, *value_columns)).alias("winner")
        )
        return latest_df.select(*keys, "winner.*").select(*df.columns)

    return deduplicate


class MergeTable:
    """A table whose content is the result of applying ``merge`` to the rows of all committed batches.

    Each batch is written to its own directory and becomes visible once its commit marker exists, so
    commits are atomic and replayed batches are ignored. Most batches write only a delta, which is
    merged on read; every ``fold_every``-th batch compacts the table by rewriting it in full.
    ``merge`` must give the same result when part of its input has already been merged. Without a
    merge rule, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeRule | None = None,
        fold_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._fold_every = fold_every

    def loads(self) -> list[int]:
        """Return the IDs of the committed batches, in commit order."""
        return [
            batch_id
            for start, end in self._latest().runs
            for batch_id in range(start, end)
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        live_dirs = self._latest().live
        df = self._scan(live_dirs)
        return self._merge(df) if self._merge and len(live_dirs) > 1 else df

    def apply(self, batch_id: int, df: DataFrame, merged: bool = False) -> bool:
        """Merge ``df`` into the table as batch ``batch_id``; return False if it was already committed.

        Set ``merged`` if the rows of ``df`` are already merged with each other, which avoids a shuffle.
        """
        version = self._latest()
        if self._merge and len(version.live) >= self._fold_every:
            return self._commit(
                version,
                batch_id,
                self._merge(self._scan(version.live).unionByName(df)),
                [],
            )
        delta_df = self._merge(df) if self._merge and not merged else df
        return self._commit(version, batch_id, delta_df, version.live)

    def replace(self, batch_id: int, df: DataFrame) -> bool:
        """Overwrite the table with ``df`` as batch ``batch_id``; return False if it was already committed."""
        return self._commit(self._latest(), batch_id, df, [])

    def superseded(self) -> list[str]:
        """Return the directories of superseded and aborted batches, for a retention policy to expire."""
        version = self._latest()
        unreferenced = set(filesystem.list_dir_names(self._spark, self._path)) - set(
            version.live
        )
        obsolete = (
            name
            for name in unreferenced
            if name[0].isdigit() and int(name[:10]) <= version.number
        )
        return [f"{self._path}/{name}" for name in sorted(obsolete)]

    def _latest(self) -> Version:
        return Version.latest(self._spark, self._path)

    def _commit(
        self,
        version: Version,
        batch_id: int,
        df: DataFrame,
        retained_dirs: Sequence[str],
    ) -> bool:
        if version.has_taken(batch_id):
            return False
        dir_name = version.draft_name(batch_id)
        df.write.parquet(f"{self._path}/{dir_name}")
        version.commit_next(
            self._spark, self._path, batch_id, [*retained_dirs, dir_name]
        )
        return True

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in dir_names]
        return self._spark.read.schema(self._schema).parquet(*paths)
