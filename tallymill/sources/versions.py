"""A commit log of numbered marker files that tracks the versions of a table directory."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallymill.sources import filesystem


def _commit_marker_path(table_dir: str, version_number: int) -> str:
    return f"{table_dir}/_commits/{version_number:010d}"


class Version(NamedTuple):
    """A table snapshot: its ``live`` subdirectories, and its committed batch IDs as half-open ranges in ``runs``.

    Commit markers are named by ``number`` alone, so if two writers start from the same version, the second
    commit fails (optimistic concurrency). Each marker holds the full state, so only the latest is read.
    """

    number: int = 0
    runs: Sequence[Sequence[int]] = ()
    live: Sequence[str] = ()

    @classmethod
    def latest(cls, spark: SparkSession, table_dir: str) -> "Version":
        """Return the latest version, using binary search to avoid listing every commit marker."""

        def is_missing(version_number: int) -> bool:
            return not filesystem.exists(
                spark, _commit_marker_path(table_dir, version_number)
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            cls(
                *json.loads(
                    filesystem.read_marker(
                        spark, _commit_marker_path(table_dir, latest_number)
                    )
                )
            )
            if latest_number
            else cls()
        )

    def has_taken(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return any(start <= batch_id < end for start, end in self.runs)

    def draft_name(self, batch_id: int) -> str:
        """Return a unique subdirectory name for the data added by the next version."""
        return f"{self.number + 1:010d}_{batch_id}_{uuid.uuid4().hex[:8]}"

    def commit_next(
        self,
        spark: SparkSession,
        table_dir: str,
        batch_id: int,
        live_dirs: Sequence[str],
    ) -> None:
        """Commit the next version, recording ``batch_id`` and the already written ``live_dirs``."""
        extends_last_run = self.runs and self.runs[-1][1] == batch_id
        runs = (
            [*self.runs[:-1], (self.runs[-1][0], batch_id + 1)]
            if extends_last_run
            else [*self.runs, (batch_id, batch_id + 1)]
        )
        next_version = Version(self.number + 1, runs, live_dirs)
        filesystem.create_marker(
            spark,
            _commit_marker_path(table_dir, next_version.number),
            json.dumps(next_version),
        )
