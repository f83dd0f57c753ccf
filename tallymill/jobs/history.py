"""Story version history with validity intervals (SCD Type 2), updated incrementally with each load."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ranking import with_group_row_number
from tallymill.sources.merge_table import MergeTable, keep_latest_by_key
from tallymill.sources.tables import SCHEMAS
from tallymill.workspace import materialize, scratch_scope

# Columns tracked for changes, in tie-breaking order for rows with the same collection timestamp.
CONTENT_COLUMNS = (
    "title",
    "headline",
    "source_name",
    "topic",
    "publish_date",
    "sentiment_title",
    "sentiment_headline",
)

_STATE_KEY = ["id_link", "collected_at"]


def _add_version_columns(states: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` to states that differ from the previous one; other states get nulls.

    Adjacent rows are matched by a self-join on row number rather than a window, to avoid skew from stories
    with very many states.
    """

    def add_row_number(df: DataFrame, output_col: str) -> DataFrame:
        return with_group_row_number(
            df, ["id_link"], ["collected_at"], output_col, "count"
        ).drop("count")

    states = add_row_number(states, "state_no")
    previous_states = states.select(
        "id_link",
        F.expr("state_no + 1 AS state_no"),
        F.struct(*CONTENT_COLUMNS).alias("before"),
    )
    has_changed = ~F.struct(*CONTENT_COLUMNS).eqNullSafe(F.col("before"))
    changes = states.join(previous_states, ["id_link", "state_no"], "left").filter(
        has_changed
    )
    version_starts = add_row_number(
        materialize(changes.select(_STATE_KEY), "openings"), "version_no"
    )
    version_ends = version_starts.selectExpr(
        "id_link", "version_no - 1 AS version_no", "collected_at AS valid_to"
    )
    versions = version_starts.join(version_ends, ["id_link", "version_no"], "left")
    versions = versions.withColumn("version_no", F.col("version_no").cast("int"))
    return states.drop("state_no").join(versions, _STATE_KEY, "left")


class StoryHistory:
    """Version history of all stories. It depends only on the rows ingested, not on their batching or order.

    A story has one *state* per collection timestamp: the greatest row by ``CONTENT_COLUMNS``, with nulls ordered
    lowest. A state that differs from the previous one starts a new version. Unchanged states are stored too,
    because a late-arriving row between two equal states can turn the second into a new version.

    Each load recomputes only the stories it contains and upserts only the states that changed. Loads are
    atomic and idempotent: a replayed load is ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SCHEMAS['topic_news']}, version_no int, valid_to timestamp_ntz, revision int"
        self._table = MergeTable(
            spark,
            f"{folder}/history",
            schema,
            keep_latest_by_key(_STATE_KEY, ["revision"]),
        )

    def apply(self, load: int, stories: DataFrame) -> None:
        """Merge a stored table of stories as load ``load``; raise ``ValueError`` on a null id or collection time."""
        applied_loads = self._table.loads()
        if load in applied_loads:
            return
        if not stories.filter("id_link IS NULL OR collected_at IS NULL").isEmpty():
            raise ValueError("every story needs an id_link and a collected_at")
        with scratch_scope():
            affected_ids = materialize(
                stories.select("id_link").distinct(), "named-stories"
            )
            existing = materialize(
                self._table.read()
                .join(affected_ids, "id_link", "left_semi")
                .drop("revision"),
                "known",
            )
            combined = existing.select(*_STATE_KEY, *CONTENT_COLUMNS).union(
                stories.select(*_STATE_KEY, *CONTENT_COLUMNS)
            )
            states = _add_version_columns(
                materialize(
                    keep_latest_by_key(_STATE_KEY, CONTENT_COLUMNS)(combined), "states"
                )
            )
            changed = states.select(existing.columns).exceptAll(existing)
            self._table.apply(
                load,
                changed.withColumn("revision", F.lit(len(applied_loads))),
                merged=True,
            )

    def versions(self) -> DataFrame:
        """Return ``(id_link, version_no, valid_from, valid_to)`` and the content columns for every version.

        ``valid_to`` is exclusive, and null for the current version.
        """
        version_starts = self._table.read().filter("version_no IS NOT NULL")
        return version_starts.select(
            "id_link",
            "version_no",
            F.col("collected_at").alias("valid_from"),
            "valid_to",
            *CONTENT_COLUMNS,
        )

    def as_of(self, timestamp: datetime.datetime) -> DataFrame:
        """Return the version of each story that was current at the wall-clock time ``timestamp``."""
        as_of_time = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        not_expired = F.isnull("valid_to") | (as_of_time < F.col("valid_to"))
        return self.versions().filter((F.col("valid_from") <= as_of_time) & not_expired)


def run_news_history(
    spark: SparkSession, source: str, output: str, load: int
) -> DataFrame:
    """Merge a Parquet folder of collected stories into the version history under the given load number."""
    history = StoryHistory(spark, output)
    history.apply(load, spark.read.schema(SCHEMAS["topic_news"]).parquet(source))
    return history.versions()
