"""Queries over the topic-tagged news stories and their raw source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import arrays, formatting
from tallymill.functions.text import whitespace_words
from tallymill.jobs import news as jobs
from tallymill.jobs.history import StoryHistory
from tallymill.models import stories as models
from tallymill.operators import cooccurrence, frequency
from tallymill.operators.ranking import top_k_rows
from tallymill.plans import news
from tallymill.session import run_concurrently
from tallymill.sources.delimited import read_csv
from tallymill.sources.inference import infer_column_types
from tallymill.sources.replay import stage_as_csv, stage_as_files, split_into_batches
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import load_corpus, load_table
from tallymill.streaming import ingest
from tallymill.workspace import create_scratch_dir


def _load_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "topic_news")


def _load_news_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_corpus(spark, sf_dir, "topic_news")


def _stage_news_files(spark: SparkSession, sf_dir: str) -> str:
    return stage_as_files(load_table(spark, sf_dir, "news_files"))


def _create_output_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "news")


def news_report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the stories and popularity shards as CSV and run the news report job end to end."""
    input_dir = create_scratch_dir(spark, "news-input")
    stories = (
        _load_news_corpus(spark, sf_dir)
        .select(*news.FILE_COLUMNS.values())
        .toDF(*news.FILE_COLUMNS)
    )
    shards = load_corpus(spark, sf_dir, "popularity")
    run_concurrently(
        spark,
        lambda: write_csv(stories, f"{input_dir}/stories"),
        lambda: write_csv(shards, f"{input_dir}/popularity", ["platform", "topic"]),
    )
    return jobs.run_news_report(spark, input_dir, _create_output_dir(spark))


def news_word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the word count reports for titles and headlines."""
    return jobs.write_word_counts(
        news.count_words_by_field(_load_news_corpus(spark, sf_dir)),
        _create_output_dir(spark),
    )


def news_top_word_by_day_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write reports of the most frequent title word and headline word per day."""
    return jobs.write_top_word_by_day(
        _load_news_corpus(spark, sf_dir), _create_output_dir(spark)
    )


def news_top_word_by_topic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write reports of the most frequent title word and headline word per topic."""
    return jobs.write_top_word_by_topic(
        news.count_words_by_topic(_load_news_corpus(spark, sf_dir)),
        _create_output_dir(spark),
    )


def news_sentiment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report of the sum and mean of title and headline sentiment per topic."""
    return jobs.write_sentiment(_load_stories(spark, sf_dir), _create_output_dir(spark))


def news_cooccurrence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write title and headline co-occurrence reports for each topic's top 100 words."""
    stories = _load_news_corpus(spark, sf_dir)
    counts = jobs.write_cooccurrence(
        stories, news.count_words_by_topic(stories), _create_output_dir(spark)
    )
    return counts.withColumnRenamed("pair_count", "story_count")


def news_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw news files into a typed story table, quarantining malformed records."""
    output_dir = _create_output_dir(spark)
    ingest.load_news_files(
        spark, _stage_news_files(spark, sf_dir), output_dir
    ).awaitTermination()
    return ingest.get_news_ingest_tables(spark, output_dir).accepted.read()


def news_file_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of the raw news files from a full scan of their values."""
    return infer_column_types(spark, _stage_news_files(spark, sf_dir))


def news_word_count_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build headline word counts per topic incrementally by merging monthly batches."""
    return jobs.merge_monthly_word_counts(
        _load_news_corpus(spark, sf_dir), _create_output_dir(spark)
    )


def news_history_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 story history from batches that may arrive out of order."""
    history = StoryHistory(spark, _create_output_dir(spark))
    for batch_id, batch_df in enumerate(
        split_into_batches(_load_stories(spark, sf_dir))
    ):
        history.apply(batch_id, batch_df)
    return history.versions()


def news_saved_search_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the stories whose headline contains every term of a saved search."""
    searches = load_table(spark, sf_dir, "saved_searches")
    return news.match_saved_searches(_load_news_corpus(spark, sf_dir), searches)


def news_search_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an inverted index of the latest stories and rank each saved search's results by BM25."""
    index = jobs.write_word_index(
        _load_stories(spark, sf_dir), _create_output_dir(spark)
    )
    return jobs.search_word_index(index, load_table(spark, sf_dir, "saved_searches"))


def news_top_words_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent headline words."""
    counts = frequency.count_words(
        _load_news_corpus(spark, sf_dir), news.words("headline")
    )
    return top_k_rows(counts, [F.desc("word_count"), "word"], 20)


def news_top_words_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each topic's 100 most frequent words in titles and in headlines, keeping ties."""
    return news.get_top_words_by_topic(_load_news_corpus(spark, sf_dir))


def news_cooccurrence_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each topic's dense title co-occurrence matrix, with rows as comma-separated strings."""
    matrix_rows = news.build_cooccurrence_matrices(
        _load_news_corpus(spark, sf_dir), "title"
    )
    return matrix_rows.withColumn(
        "cells", F.array_join(F.col("cells").cast("array<string>"), ",")
    )


def news_title_headline_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the word overlap and Jaccard similarity of each story's title and headline."""
    return news.compute_title_headline_overlap(_load_news_corpus(spark, sf_dir))


def news_syndication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find headlines published by multiple sources, with their first and last publish times."""
    return news.find_syndicated_headlines(_load_news_corpus(spark, sf_dir))


def news_scoops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how often each source publishes a syndicated headline first, and its mean lag."""
    return news.summarize_scoops(_load_news_corpus(spark, sf_dir))


def news_sentiment_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily headline sentiment per topic, with a trailing 7-day mean."""
    return news.compute_sentiment_trend(_load_stories(spark, sf_dir))


def news_word_associations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the lift of word pairs that co-occur in titles, per topic."""
    return news.compute_word_associations(_load_news_corpus(spark, sf_dir))


def news_trending_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find headline words whose daily count spikes relative to the previous seven days."""
    return news.find_trending_headline_words(_load_news_corpus(spark, sf_dir))


def word_graph_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the PageRank of each word in its topic's title co-occurrence graph."""
    return news.compute_word_pagerank(_load_news_corpus(spark, sf_dir))


def word_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities in each topic's word graph to identify subtopics."""
    return news.detect_word_communities(_load_news_corpus(spark, sf_dir))


def frequent_word_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four title words with at least 0.2% support."""
    return news.find_frequent_title_itemsets(_load_news_corpus(spark, sf_dir))


def title_association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules from frequent title itemsets, with confidence and lift."""
    return news.mine_title_association_rules(_load_news_corpus(spark, sf_dir))


def approx_frequent_word_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find word pairs that co-occur in at least 1% of headlines."""
    return news.find_frequent_headline_pairs(_load_news_corpus(spark, sf_dir))


def news_topic_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a text classifier and predict the topic of every story."""
    return models.predict_topics(_load_news_corpus(spark, sf_dir))


def news_sentiment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model to predict the feed's title sentiment from title words, and score every story."""
    return models.predict_sentiment(_load_stories(spark, sf_dir))


def sink_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stories as UTF-8 CSV with a header and read them back."""
    stories = _load_stories(spark, sf_dir)
    return read_csv(spark, stage_as_csv(stories), stories.schema)


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each story's outlet and its title sentiment minus its headline sentiment."""
    sentiment_gap = (F.col("sentiment_title") - F.col("sentiment_headline")).alias(
        "sentiment_gap"
    )
    return _load_stories(spark, sf_dir).select(
        "id_link", F.col("source_name").alias("outlet"), sentiment_gap
    )


def filter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stories in the "markets" topic that have a non-null headline."""
    return _load_stories(spark, sf_dir).filter(
        (F.col("topic") == "markets") & F.col("headline").isNotNull()
    )


def filter_all_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stories whose headline contains both of the words "said" and "year"."""
    has_all_tokens = arrays.contains_all(
        news.words("headline"), F.lit(["said", "year"])
    )
    return _load_stories(spark, sf_dir).filter(has_all_tokens)


def word_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lower triangle, including the diagonal, of each topic's matrix of top title words."""
    top_word_lists = news.build_top_word_lists(
        news.count_words_by_topic(_load_news_corpus(spark, sf_dir), ["title"])
    )
    return cooccurrence.build_lower_triangle(top_word_lists, ["topic"])


def word_count_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count title and headline words per topic."""
    return news.count_words_by_topic(_load_news_corpus(spark, sf_dir))


def sentiment_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sum and mean of sentiment scores per topic, without writing a report."""
    return news.aggregate_sentiment_by_topic(_load_stories(spark, sf_dir))


def cooccurrence_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the titles containing each pair of a topic's top title words."""
    stories = _load_news_corpus(spark, sf_dir)
    top_word_lists = news.build_top_word_lists(
        news.count_words_by_topic(stories, ["title"])
    )
    return news.count_top_word_cooccurrences(stories, top_word_lists, ["title"]).drop(
        "text_field"
    )


def cooccurrence_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each topic's dense headline co-occurrence matrix, with rows as arrays."""
    return news.build_cooccurrence_matrices(
        _load_news_corpus(spark, sf_dir), "headline"
    )


def top_word_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent title word per day, newest day first."""
    top_words = news.get_top_word_by_day(_load_news_corpus(spark, sf_dir), ["title"])
    return top_words.drop("text_field").orderBy(F.desc("publish_day"), "word")


def top_word_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent title word per topic."""
    top_words = news.get_top_words_by_topic(
        _load_news_corpus(spark, sf_dir), 1, ["title"]
    )
    return top_words.drop("text_field", "word_rank")


def top_words_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each topic's 100 most frequent title words, keeping ties."""
    return news.get_top_words_by_topic(
        _load_news_corpus(spark, sf_dir), fields=["title"]
    ).drop("text_field")


def preview_top(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent title words."""
    counts = frequency.count_words(
        _load_news_corpus(spark, sf_dir), news.words("title")
    )
    return top_k_rows(counts, [F.desc("word_count"), "word"], 20)


def day_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each story's publish date as a yyyy-MM-dd string."""
    publish_day = formatting.day_key(F.col("publish_date")).alias("publish_day")
    return _load_stories(spark, sf_dir).select("id_link", publish_day)


def tokenize_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each headline on whitespace, preserving case and punctuation."""
    words = whitespace_words(F.col("headline")).alias("words")
    return _load_stories(spark, sf_dir).select("id_link", words)


def strip_non_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each story's title, headline and source so they contain only letters, spaces and +."""
    return news.clean_story_text(_load_stories(spark, sf_dir))


def jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Jaccard similarity of each story's title and headline, or null if either is null."""
    similarity = arrays.jaccard_similarity(
        news.words("title"), news.words("headline")
    ).alias("jaccard")
    return _load_news_corpus(spark, sf_dir).select("id_link", similarity)
