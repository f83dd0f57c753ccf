"""Queries that replay a stored table through a streaming job and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.layout import estimate_task_count
from tallymill.operators.minhash import LinearHashes
from tallymill.plans.archive import summarize_files
from tallymill.sources.replay import (
    compute_files_per_batch,
    stage_as_files,
    replay_as_stream,
)
from tallymill.sources.tables import load_table
from tallymill.streaming import duplicates, ingest, meters, news
from tallymill.streaming.runner import Schedule
from tallymill.workspace import create_scratch_dir


def _run_backfill(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    job: Callable[..., StreamingQuery],
    **settings
) -> str:
    """Replay the full table ``name`` through ``job`` and return the job's output directory."""
    source_df = load_table(spark, sf_dir, name)
    output_dir = create_scratch_dir(spark, "stream")
    config = Schedule(state_partitions=estimate_task_count(source_df))
    job(replay_as_stream(source_df), output_dir, config, **settings).awaitTermination()
    return output_dir


def stream_meter_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the running range, mean and dispersion of every measure per meter."""
    output_dir = _run_backfill(spark, sf_dir, "meter_readings", meters.track_profile)
    return meters.profile_table(spark, output_dir).read()


def stream_meter_hourly_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly power per meter, handling late and duplicate readings."""
    output_dir = _run_backfill(
        spark, sf_dir, "meter_readings", meters.track_hourly_load
    )
    return meters.hourly_load_table(spark, output_dir).read()


def stream_meter_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the intervals in which a meter reports no power value."""
    output_dir = _run_backfill(spark, sf_dir, "meter_readings", meters.track_outages)
    return meters.outage_table(spark, output_dir).read()


def stream_article_keyword_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert for each article that mentions "space" in both title and excerpt."""
    return news.read_alerts(
        spark, _run_backfill(spark, sf_dir, "articles", news.raise_keyword_alerts)
    )


def stream_news_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the five most frequent title words per topic and week."""
    output_dir = _run_backfill(spark, sf_dir, "topic_news", news.track_weekly_words)
    return news.read_weekly_top_words(spark, output_dir)


def stream_news_sentiment_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain mean sentiment per topic over sliding 24-hour windows of publish time."""
    output_dir = _run_backfill(
        spark, sf_dir, "topic_news", news.track_sentiment_windows
    )
    return news.sentiment_window_table(spark, output_dir).read()


def stream_news_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest version of each story as updates and duplicates arrive."""
    output_dir = _run_backfill(spark, sf_dir, "topic_news", news.track_latest_stories)
    return news.latest_story_table(spark, output_dir).read()


def stream_popularity_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record when each story first reaches 100 shares on a platform."""
    stories = load_table(spark, sf_dir, "topic_news")
    output_dir = _run_backfill(
        spark, sf_dir, "popularity", news.track_milestones, stories=stories
    )
    return news.get_milestone_table(spark, output_dir).read()


def stream_archive_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract documents from tagged archive files as they arrive and return a per-file summary."""
    files = load_table(spark, sf_dir, "archive_files")
    input_dir = stage_as_files(files)
    output_dir = create_scratch_dir(spark, "stream")
    files_per_batch = compute_files_per_batch(files.count())
    ingest.load_archive_files(
        spark, input_dir, output_dir, files_per_batch=files_per_batch
    ).awaitTermination()
    return summarize_files(ingest.read_loaded_documents(spark, output_dir))


def stream_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each document that is a near-duplicate of one with a lower ID, across all batches."""
    hashes = LinearHashes.from_table(load_table(spark, sf_dir, "hash_params"))
    job = duplicates.track_near_duplicates
    output_dir = _run_backfill(spark, sf_dir, "wire_documents", job, hashes=hashes)
    return duplicates.get_duplicate_flag_table(spark, output_dir).read()
