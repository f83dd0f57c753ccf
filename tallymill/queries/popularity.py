"""Queries over the share counts of stories on social platforms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import news as jobs
from tallymill.models.clustering import cluster_growth_curves
from tallymill.models.stories import forecast_shares
from tallymill.operators.combine import line_up
from tallymill.plans import popularity
from tallymill.sources.replay import stage_as_csv
from tallymill.sources.tables import load_corpus, load_table
from tallymill.workspace import create_scratch_dir


def _load_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "popularity")


def _load_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "topic_news")


def popularity_hourly_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report of each series' mean popularity per hour since publication."""
    series = _load_popularity(spark, sf_dir)
    jobs.write_hourly_popularity(series, create_scratch_dir(spark, "popularity"))
    return popularity.compute_long_means(series, "hour")


def popularity_daily_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report of each series' mean popularity on its first and second day."""
    return jobs.write_daily_popularity(
        _load_popularity(spark, sf_dir), create_scratch_dir(spark, "popularity")
    )


def popularity_timeline_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert cumulative share counts into increments per clock hour and write the time series."""
    return jobs.write_timeline(
        _load_popularity(spark, sf_dir),
        _load_stories(spark, sf_dir),
        create_scratch_dir(spark, "popularity"),
    )


def popularity_shard_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each platform's shards for duplicates, missing values and unknown story IDs."""
    return popularity.audit_shards(
        _load_popularity(spark, sf_dir), _load_stories(spark, sf_dir)
    )


def popularity_platform_lineup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot daily mean popularity by platform for stories present on all three platforms."""
    return popularity.compare_platforms(_load_popularity(spark, sf_dir))


def popularity_topic_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly popularity growth curves per platform and topic."""
    return popularity.compute_topic_curves(load_corpus(spark, sf_dir, "popularity"))


def popularity_half_life(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the time stories take to reach half their final share count, per platform and topic."""
    return popularity.compute_half_lives(_load_popularity(spark, sf_dir))


def popularity_top_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most shared stories per platform and topic, with their titles."""
    return popularity.get_top_stories(
        _load_popularity(spark, sf_dir), _load_stories(spark, sf_dir)
    )


def sentiment_popularity_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation between title sentiment and log share count, per platform and topic."""
    return popularity.compute_sentiment_correlation(
        _load_popularity(spark, sf_dir), _load_stories(spark, sf_dir)
    )


def news_source_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize story count, mean sentiment and total shares per outlet."""
    return popularity.build_source_scorecard(
        _load_popularity(spark, sf_dir), _load_stories(spark, sf_dir)
    )


def popularity_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each story's shares after two days from its first six hours."""
    return forecast_shares(_load_popularity(spark, sf_dir))


def popularity_curve_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group popularity growth curves into three clusters by shape."""
    return cluster_growth_curves(_load_popularity(spark, sf_dir))


def union_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage one CSV shard per platform and topic, then union the shards, keeping duplicates."""
    series = _load_popularity(spark, sf_dir)
    shards_dir = stage_as_csv(series, ["platform", "topic"])
    return jobs.read_shards(spark, shards_dir).select(*series.columns)


def join_on_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join the final share counts from all three platforms on story ID."""
    series = _load_popularity(spark, sf_dir)
    platform_dfs = [
        popularity.final_shares(series.filter(F.col("platform") == platform), []).toDF(
            "id_link", platform
        )
        for platform in popularity.PLATFORMS
    ]
    return line_up(platform_dfs, "id_link")


def popularity_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' hourly mean popularity in long format, without writing a report."""
    return popularity.compute_long_means(_load_popularity(spark, sf_dir), "hour")


def popularity_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' daily mean popularity in long format, without writing a report."""
    return popularity.compute_long_means(_load_popularity(spark, sf_dir), "day")
