"""Queries over the long-form articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse_long_date
from tallymill.functions.text import all_contain_keyword, split_words
from tallymill.jobs import articles as jobs
from tallymill.models import related_words, themes
from tallymill.operators import frequency, sketches
from tallymill.plans import articles
from tallymill.sources.delimited import read_csv
from tallymill.sources.replay import stage_as_csv
from tallymill.sources.sinks import read_output_lines
from tallymill.sources.tables import SCHEMAS, load_corpus, load_table
from tallymill.workspace import create_scratch_dir


def _load_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "articles")


def _load_article_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_corpus(spark, sf_dir, "articles")


def _create_output_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "articles")


def article_report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the article job end to end, reading CSV and writing seven text reports."""
    return jobs.run_article_report(
        spark, stage_as_csv(_load_articles(spark, sf_dir)), _create_output_dir(spark)
    )


def article_word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the total word count reports for titles and content."""
    return jobs.write_word_totals(
        articles.count_words_by_field(_load_article_corpus(spark, sf_dir)),
        _create_output_dir(spark),
    )


def article_daily_word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily word count reports for titles and content."""
    return jobs.write_daily_word_counts(
        articles.count_daily_words(_load_article_corpus(spark, sf_dir)),
        _create_output_dir(spark),
    )


def article_day_share_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report of each day's percentage of all articles."""
    return jobs.write_day_shares(
        _load_articles(spark, sf_dir), _create_output_dir(spark)
    )


def article_author_share_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report of each author's percentage of each day's articles."""
    return jobs.write_author_shares(
        _load_articles(spark, sf_dir), _create_output_dir(spark)
    )


def article_keyword_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report of the articles that contain "space" in both title and excerpt."""
    return jobs.write_keyword_matches(
        _load_articles(spark, sf_dir), _create_output_dir(spark)
    )


def article_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the articles through CSV; the only change is that empty strings become null."""
    return read_csv(
        spark, stage_as_csv(_load_articles(spark, sf_dir)), SCHEMAS["articles"]
    )


def article_keywords_tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each article's top five keywords by TF-IDF score."""
    return frequency.extract_tfidf_keywords(
        _load_article_corpus(spark, sf_dir),
        "article_id",
        articles.tokenize_content(),
        5,
    )


def article_keyword_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the articles per month that contain "space" in both title and excerpt."""
    return articles.compute_keyword_trend(_load_articles(spark, sf_dir))


def approx_vocabulary_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct word count per day, per month and overall."""
    return articles.vocabulary_by_period(_load_article_corpus(spark, sf_dir))


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of all content tokens), with estimated counts."""
    tokens = articles.tokenize_content()
    return sketches.find_heavy_hitters(
        _load_article_corpus(spark, sf_dir), tokens, share=0.001, error=0.0002
    )


def approx_similar_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate articles, with an estimated similarity for each pair."""
    return articles.find_near_duplicates(_load_article_corpus(spark, sf_dir))


def article_topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a six-topic model and return each article's topic mixture with each topic's top words."""
    return themes.infer_topic_mixtures(
        _load_article_corpus(spark, sf_dir),
        "article_id",
        articles.tokenize_content(),
        6,
    )


def article_related_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word's five nearest neighbors, i.e. words that occur in similar articles."""
    return related_words.closest_relatives(
        _load_article_corpus(spark, sf_dir), articles.tokenize_content(), 5
    )


def scan_csv_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a CSV export of the articles with schema inference."""
    return jobs.read_articles(spark, stage_as_csv(_load_articles(spark, sf_dir)))


def sink_report_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the author share report and return its lines."""
    output_dir = _create_output_dir(spark)
    jobs.write_author_shares(_load_articles(spark, sf_dir), output_dir)
    return read_output_lines(spark, f"{output_dir}/author_share")


def filter_keyword(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the article rows that contain "space" in both title and excerpt."""
    matches_keyword = all_contain_keyword(
        articles.KEYWORD, F.col("title"), F.col("postexcerpt")
    )
    return _load_articles(spark, sf_dir).filter(matches_keyword)


def join_group_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the article count per author and day, along with that day's total."""
    return articles.count_articles_by_author(_load_articles(spark, sf_dir))


def share_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each day's percentage of all articles, without writing a report."""
    return articles.compute_daily_shares(_load_articles(spark, sf_dir))


def share_by_author_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each author's percentage of each day's articles, without writing a report."""
    return articles.compute_author_shares(_load_articles(spark, sf_dir))


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count word occurrences in the article content."""
    return frequency.count_words(
        _load_article_corpus(spark, sf_dir), split_words(F.col("content"))
    )


def word_count_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count word occurrences in the article content per publication day."""
    articles_with_day = articles.with_publish_day(_load_article_corpus(spark, sf_dir))
    return frequency.count_words(
        articles_with_day, split_words(F.col("content")), ["publish_day"]
    )


def sort_by_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the content word counts sorted by descending count, then word."""
    return word_count(spark, sf_dir).orderBy(F.desc("word_count"), "word")


def sort_multi_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily content word counts sorted by day, descending count, then word."""
    return word_count_by_day(spark, sf_dir).orderBy(
        "publish_day", F.desc("word_count"), "word"
    )


def parse_date_or_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's raw ``date_text`` and parsed ``publish_day``."""
    publish_day = parse_long_date(F.col("date_text")).alias("publish_day")
    return _load_articles(spark, sf_dir).select("article_id", "date_text", publish_day)


def tokenize_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each article's content into lowercase words, keeping empty leading and trailing tokens."""
    return _load_article_corpus(spark, sf_dir).select(
        "article_id", split_words(F.col("content")).alias("words")
    )


def explode_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the titles into one row per token, with the article ID and publication day."""
    articles_with_day = articles.with_publish_day(_load_articles(spark, sf_dir))
    return frequency.explode_words(
        articles_with_day, split_words(F.col("title")), ["article_id", "publish_day"]
    )
