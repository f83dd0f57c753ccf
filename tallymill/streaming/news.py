"""Streaming jobs that maintain tables and alerts from stories, articles and popularity series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions import series
from tallymill.operators import frequency
from tallymill.operators.layout import fits_broadcast
from tallymill.plans import articles, news
from tallymill.sources.merge_table import MergeTable, keep_latest_by_key
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.runner import (
    AggregateTable,
    Schedule,
    start_parquet_append,
    start_foreach_batch,
)
from tallymill.workspace import materialize

MILESTONE_SHARE_THRESHOLD = 100

# Sort columns that determine the latest version of a story, in order of precedence.
VERSION_ORDER_COLUMNS = (
    "collected_at",
    "title",
    "headline",
    "source_name",
    "topic",
    "publish_date",
    "sentiment_title",
    "sentiment_headline",
)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by :func:`raise_keyword_alerts`."""
    reader = spark.read.schema("article_id bigint, title string, publish_day date")
    return reader.parquet(f"{folder}/alerts")


def raise_keyword_alerts(
    arrivals: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
    keyword: str = articles.KEYWORD,
) -> StreamingQuery:
    """Emit one alert per article matching ``keyword``, and another if its title or publish day changes."""
    matches_df = articles.keyword_matches(arrivals, keyword)
    alerts_df = matches_df.select("article_id", "title", "publish_day").dropDuplicates()
    return start_parquet_append(alerts_df, folder, "alerts", schedule)


def get_weekly_word_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of title word counts per topic and week."""
    merge_fn = partial(frequency.add_up, by=["topic", "week_start"])
    schema = "topic string, week_start date, word string, word_count bigint"
    return MergeTable(spark, f"{folder}/table", schema, merge_fn)


def read_weekly_top_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` title words per topic and week, including ties."""
    counts_df = get_weekly_word_table(spark, folder).read()
    return frequency.leading_words(counts_df, ["topic", "week_start"], k)


def track_weekly_words(
    stories: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Add each batch's word counts to :func:`get_weekly_word_table`. Weeks start on Monday."""
    table = get_weekly_word_table(stories.sparkSession, folder)
    week_start = F.trunc(F.col("publish_date").cast("date"), "week")
    dated_df = stories.dropna(subset="publish_date").withColumn(
        "week_start", week_start
    )

    def merge_word_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = frequency.count_words(
            batch_df, news.words("title"), ["topic", "week_start"]
        )
        table.apply(batch_id, counts_df, merged=True)

    return start_foreach_batch(
        dated_df.select("topic", "week_start", "title"),
        merge_word_counts,
        folder,
        schedule,
    )


def sentiment_window_table(spark: SparkSession, folder: str) -> AggregateTable:
    """Return the table of mean sentiment per topic over 24-hour publish-time windows sliding every six hours."""
    schema = (
        "topic string, window_start timestamp_ntz, story_count bigint, "
        "title_mean double, headline_mean double"
    )
    return AggregateTable(spark, folder, schema, ["topic", "window_start"])


def track_sentiment_windows(
    stories: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Incrementally update :func:`sentiment_window_table`. A late story updates all four of its windows."""
    windowed_df = stories.groupBy(
        "topic", F.window("publish_date", "24 hours", "6 hours")
    ).agg(
        F.count("*").alias("story_count"),
        F.avg("sentiment_title").alias("title_mean"),
        F.avg("sentiment_headline").alias("headline_mean"),
    )
    sentiment_df = windowed_df.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )
    return sentiment_window_table(stories.sparkSession, folder).follow(
        sentiment_df, schedule
    )


def latest_story_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table that holds the latest version of each story."""
    merge_fn = keep_latest_by_key(["id_link"], VERSION_ORDER_COLUMNS)
    return MergeTable(spark, f"{folder}/table", SCHEMAS["topic_news"], merge_fn)


def track_latest_stories(
    stories: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert each batch into :func:`latest_story_table`. An older version never overwrites a newer one."""
    table = latest_story_table(stories.sparkSession, folder)
    return start_foreach_batch(
        stories,
        lambda batch_df, batch_id: table.apply(batch_id, batch_df),
        folder,
        schedule,
    )


def get_milestone_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of the first slot and time at which each story reached the share threshold per platform."""

    def keep_earliest(df: DataFrame) -> DataFrame:
        time_columns = ("slot_no", "published_at", "reached_at")
        return df.groupBy("platform", "id_link").agg(
            *(F.min(name).alias(name) for name in time_columns)
        )

    schema = (
        "platform string, id_link bigint, slot_no int, "
        "published_at timestamp_ntz, reached_at timestamp_ntz"
    )
    return MergeTable(spark, f"{folder}/table", schema, keep_earliest)


def track_milestones(
    popularity: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
    *,
    stories: DataFrame,
    shares: float = MILESTONE_SHARE_THRESHOLD,
) -> StreamingQuery:
    """Upsert each batch's milestones into :func:`get_milestone_table`.

    Publish times come from a snapshot of the static ``stories`` table taken when the stream starts.
    A story that is missing from it or has no publish date keeps its slot and gets null timestamps.
    """
    table = get_milestone_table(popularity.sparkSession, folder)
    publish_times_df = stories.groupBy("id_link").agg(
        F.min("publish_date").alias("published_at")
    )
    publish_times_df = materialize(publish_times_df, "published")
    slot_no = series.first_slot_reaching(
        series.get_slot_columns(popularity.columns), shares
    )
    reached_at = F.timestamp_add(
        "MINUTE", F.col("slot_no") * series.SLOT_MINUTES, "published_at"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_slots_df = (
            batch_df.dropna()
            .groupBy("platform", "id_link")
            .agg(F.min("slot_no").alias("slot_no"))
        )
        lookup_df = publish_times_df
        if not fits_broadcast(publish_times_df):
            # A materialized batch has a known size, so Spark can broadcast it to filter the stories before a shuffle.
            first_slots_df = materialize(first_slots_df, "milestones")
            lookup_df = publish_times_df.join(first_slots_df, "id_link", "left_semi")
        milestones_df = first_slots_df.join(lookup_df, "id_link", "left").withColumn(
            "reached_at", reached_at
        )
        table.apply(batch_id, milestones_df, merged=True)

    slots_df = popularity.select("platform", "id_link", slot_no.alias("slot_no"))
    return start_foreach_batch(slots_df, upsert_batch, folder, schedule)
