"""Time series of story share counts on social platforms, in 20-minute slots since publication.

A slot value of -1 means the story had not been observed yet. Either table may contain duplicate IDs,
so both sides are reduced to one row per join key before any join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import series
from tallymill.functions.clock import (
    MINUTES_PER_HOUR,
    to_epoch_minutes,
    from_epoch_minutes,
)
from tallymill.functions.text import replace_non_letters
from tallymill.operators.medians import describe_groups
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.statistics import pearson_corr
from tallymill.workspace import materialize

PLATFORMS = ("friends", "circles", "careers")
SLOTS_PER_UNIT = {"hour": series.SLOTS_PER_HOUR, "day": series.SLOTS_PER_DAY}


def compute_wide_means(popularity: DataFrame, unit: str) -> DataFrame:
    """Compute each row's hourly or daily mean popularity in wide format (e.g. ``day_1``), without a shuffle."""
    means = series.bucket_means(
        series.get_slot_columns(popularity.columns), SLOTS_PER_UNIT[unit]
    )
    column_names = (f"{unit}_{bucket_no}" for bucket_no in range(1, len(means) + 1))
    return popularity.select("platform", "id_link", *means).toDF(
        "platform", "id_link", *column_names
    )


def compute_long_means(popularity: DataFrame, unit: str) -> DataFrame:
    """Compute ``mean_popularity`` in long format, with one row per series and ``hour_no`` or ``day_no``."""
    means = series.bucket_means(
        series.get_slot_columns(popularity.columns), SLOTS_PER_UNIT[unit]
    )
    exploded_means = F.posexplode(F.array(*means)).alias(
        f"{unit}_no", "mean_popularity"
    )
    long_means = popularity.select("platform", "id_link", exploded_means)
    return long_means.withColumn(f"{unit}_no", F.col(f"{unit}_no") + 1)


def compare_platforms(
    popularity: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Pivot the maximum daily means by platform for stories present on all ``platforms``."""
    daily_means = compute_wide_means(
        popularity.filter(F.col("platform").isin(*platforms)), "day"
    )
    day_cols = daily_means.columns[2:]
    pivoted = daily_means.groupBy("id_link").agg(
        F.array(
            *(F.bool_or(F.col("platform") == platform) for platform in platforms)
        ).alias("present"),
        *(
            F.max(F.when(F.col("platform") == platform, F.col(day_col))).alias(
                f"{platform}_{day_col}"
            )
            for platform in platforms
            for day_col in day_cols
        ),
    )
    return pivoted.filter(~F.array_contains("present", False)).drop("present")


def compute_topic_curves(popularity: DataFrame) -> DataFrame:
    """Compute mean, exact median and max popularity per platform, topic and hour, over observed series only."""
    means = series.observed_bucket_means(
        series.get_slot_columns(popularity.columns), series.SLOTS_PER_HOUR
    )
    hourly_means = popularity.select(
        "platform",
        "topic",
        F.posexplode(F.array(*means)).alias("hour_no", "popularity"),
    )
    group_keys = ["platform", "topic", "hour_no"]
    stats = describe_groups(
        hourly_means.withColumn("hour_no", F.col("hour_no") + 1),
        group_keys,
        "popularity",
    )
    return stats.toDF(
        *group_keys,
        "series_count",
        "mean_popularity",
        "median_popularity",
        "max_popularity",
    )


def compute_half_lives(popularity: DataFrame) -> DataFrame:
    """Summarize the hours a series takes to reach half its final share count, per platform and topic."""
    slot_cols = series.get_slot_columns(popularity.columns)
    final_count = F.col(slot_cols[-1])
    half_life_hours = (
        series.first_slot_reaching(slot_cols, final_count / 2) / series.SLOTS_PER_HOUR
    )
    group_keys = ["platform", "topic"]
    stats = describe_groups(
        popularity.filter(final_count > 0).withColumn("hours", half_life_hours),
        group_keys,
        "hours",
    )
    return stats.toDF(
        *group_keys, "series_count", "mean_hours", "median_hours", "max_hours"
    )


def audit_shards(popularity: DataFrame, stories: DataFrame) -> DataFrame:
    """Count each platform's topic shards, duplicate stories, rows with gaps, unobserved series and orphan rows."""
    slot_values = series.slot_array(series.get_slot_columns(popularity.columns))
    flagged = popularity.select(
        "platform",
        "id_link",
        F.exists(slot_values, lambda slot: slot.isNull()).alias("has_gap"),
        F.forall(slot_values, lambda slot: slot.eqNullSafe(-1.0)).alias("never_seen"),
    )
    story_stats = flagged.groupBy("platform", "id_link").agg(
        F.count("*").alias("rows"),
        F.count_if("has_gap").alias("gaps"),
        F.count_if("never_seen").alias("unseen"),
    )
    known_ids = stories.select("id_link").distinct().withColumn("known", F.lit(True))
    orphan_row_count = F.when(F.col("known"), 0).otherwise(F.col("rows"))
    platform_totals = (
        story_stats.join(known_ids, "id_link", "left")
        .groupBy("platform")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("story_count"),
            F.count_if(F.col("rows") > 1).alias("repeated_stories"),
            F.sum("gaps").alias("rows_with_gaps"),
            F.sum("unseen").alias("never_seen_rows"),
            F.sum(orphan_row_count).alias("unknown_story_rows"),
        )
    )
    shard_counts = popularity.groupBy("platform").agg(
        F.count_distinct("topic").alias("shard_count")
    )
    return shard_counts.join(platform_totals, "platform")


def final_shares(popularity: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the maximum last-slot value as ``shares`` per group and story, skipping unobserved values."""
    final_count = F.col(series.get_slot_columns(popularity.columns)[-1])
    return (
        popularity.filter(final_count >= 0)
        .groupBy(*by, "id_link")
        .agg(F.max(final_count).alias("shares"))
    )


def get_top_stories(
    popularity: DataFrame, stories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most shared stories per platform and topic, with their latest titles."""
    group_keys = ["platform", "topic"]
    top_stories = top_k_per_group(
        final_shares(popularity, group_keys),
        group_keys,
        [F.desc("shares")],
        k,
        "story_rank",
    )
    top_stories = materialize(
        top_stories.withColumn("story_rank", F.col("story_rank").cast("bigint")), "best"
    )
    latest_titles = (
        stories.filter(F.col("title").isNotNull())
        .join(top_stories, "id_link", "left_semi")
        .groupBy("id_link")
        .agg(F.max(F.struct("collected_at", "title"))["title"].alias("title"))
    )
    return top_stories.join(latest_titles, "id_link", "left").select(
        *top_stories.columns, "title"
    )


def compute_sentiment_correlation(
    popularity: DataFrame, stories: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between title sentiment and ln(1 + shares), per platform and topic."""
    scores = stories.select("id_link", "sentiment_title").dropna().distinct()
    mean_sentiment = scores.groupBy("id_link").agg(
        F.avg("sentiment_title").alias("sentiment")
    )
    return (
        final_shares(popularity, ["platform", "topic"])
        .join(mean_sentiment, "id_link")
        .groupBy("platform", "topic")
        .agg(
            F.count("*").alias("story_count"),
            F.avg("shares").alias("mean_shares"),
            pearson_corr(F.col("sentiment"), F.log1p("shares")).alias("correlation"),
        )
    )


def build_source_scorecard(popularity: DataFrame, stories: DataFrame) -> DataFrame:
    """Compute each outlet's story count, topic count, mean title sentiment and total shares across platforms."""
    platform_shares = final_shares(popularity, ["platform"])
    story_shares = platform_shares.groupBy("id_link").agg(
        F.sum("shares").alias("shares")
    )
    with_outlet = stories.withColumn(
        "outlet", replace_non_letters(F.col("source_name"))
    )
    story_sentiment = with_outlet.groupBy("outlet", "id_link").agg(
        F.sum("sentiment_title").alias("score_sum"),
        F.count("sentiment_title").alias("scores"),
    )
    outlet_topics = with_outlet.select("outlet", "topic").distinct()
    facts = story_sentiment.join(story_shares, "id_link", "left").unionByName(
        outlet_topics, allowMissingColumns=True
    )
    return facts.groupBy("outlet").agg(
        F.count("id_link").alias("story_count"),
        F.count("topic").alias("topic_count"),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_sentiment"),
        F.coalesce(F.sum("shares"), F.lit(0.0)).alias("total_shares"),
    )


def build_share_timeline(popularity: DataFrame, stories: DataFrame) -> DataFrame:
    """Return ``(platform, topic, hour_start, shares_won, story_count)`` for each clock hour with new shares.

    Gains are increases in a series' running maximum across all of its rows, so gaps and falling counts never
    yield negative gains. A slot's gain is assigned to the hour in which the slot begins, based on the story's
    earliest publication time; the hour is null if that is unknown. Hourly deltas are computed within each row.
    """
    slot_cols = series.get_slot_columns(popularity.columns)
    group_keys = ["platform", "topic"]
    merged_series = popularity.groupBy(*group_keys, "id_link").agg(
        F.array(*map(F.max, slot_cols)).alias("counts")
    )
    publish_times = stories.groupBy("id_link").agg(
        to_epoch_minutes(F.min("publish_date")).alias("minute")
    )

    def running_max(slot_count: Column) -> Column:
        return F.greatest(
            F.array_max(F.slice("counts", 1, F.greatest(slot_count, F.lit(0)))),
            F.lit(0.0),
        )

    # A series with no publication time forms one bucket. Otherwise, the first hour omits the slots before publication.
    bucket_size = F.when(F.isnull("minute"), len(slot_cols)).otherwise(
        series.SLOTS_PER_HOUR
    )
    minute_of_hour = F.pmod("minute", F.lit(MINUTES_PER_HOUR))
    slot_offset = F.coalesce(
        (minute_of_hour * series.SLOTS_PER_HOUR / MINUTES_PER_HOUR).cast("int"),
        F.lit(0),
    )
    last_hour = ((slot_offset + len(slot_cols) - 1) / bucket_size).cast("int")
    hourly = merged_series.join(publish_times, "id_link", "left").withColumn(
        "hour", F.explode(F.sequence(F.lit(0), last_hour))
    )
    slots_before = F.col("hour") * bucket_size - slot_offset
    gains = hourly.select(
        *group_keys,
        from_epoch_minutes(
            F.col("minute") - minute_of_hour + MINUTES_PER_HOUR * F.col("hour")
        ).alias("hour_start"),
        (running_max(slots_before + bucket_size) - running_max(slots_before)).alias(
            "gain"
        ),
    )
    totals = gains.groupBy(*group_keys, "hour_start").agg(
        F.sum("gain").alias("shares_won"),
        F.count_if(F.col("gain") > 0).alias("story_count"),
    )
    return totals.filter("story_count > 0")
