"""Write the news reports as CSV with headers and maintain the cumulative headline word count table.

Reports that are split by text field, platform or topic are partitioned into ``column=value``
directories. Every writer returns the rows that it wrote.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import cooccurrence, frequency, search
from tallymill.operators.layout import repartition_scan
from tallymill.plans import news, popularity
from tallymill.session import run_concurrently
from tallymill.sources import filesystem
from tallymill.sources.delimited import read_csv, read_header
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.sinks import write_csv, write_lines, write_table
from tallymill.sources.splits import source_file_name
from tallymill.sources.tables import SCHEMAS, create_local_df
from tallymill.workspace import materialize

STORY_FILE_SCHEMA = (
    "IDLink bigint, Title string, Headline string, Source string, Topic string, "
    "PublishDate timestamp_ntz, SentimentTitle double, SentimentHeadline double"
)


def read_stories(spark: SparkSession, path: str) -> DataFrame:
    """Read stories from quoted CSV with a header, treating ``""`` as an empty string rather than null."""
    return read_csv(
        spark, path, STORY_FILE_SCHEMA, keep_quoted_empty=True
    ).withColumnsRenamed(news.FILE_COLUMNS)


def read_shards(spark: SparkSession, directory: str) -> DataFrame:
    """Read all popularity shards in a directory in a single scan, without deduplicating.

    A shard is CSV with a header, an id column and time slot columns. It is either a file named
    ``<platform>_<topic>.csv`` or a partition directory ``platform=<platform>/topic=<topic>``.
    """
    header = read_header(spark, directory)
    if not header:
        return create_local_df(spark, [], SCHEMAS["popularity"])
    id_col, *slot_cols = header
    schema = ", ".join(
        [f"`{id_col}` bigint", *(f"`{slot}` double" for slot in slot_cols)]
    )
    if any(
        name.startswith("platform=")
        for name in filesystem.list_dir_names(spark, directory)
    ):
        schema += ", platform string, topic string"
        shard_cols = {
            name: F.coalesce(name, F.lit("")) for name in ("platform", "topic")
        }
    else:
        extract_group = partial(
            F.regexp_extract, source_file_name(), r"([^_]*)_(.*)\.csv"
        )
        shard_cols = {"platform": extract_group(1), "topic": extract_group(2)}
    raw_df = spark.read.schema(schema).csv(directory, header=True)
    return raw_df.withColumns(shard_cols).withColumnRenamed(id_col, "id_link")


def write_word_counts(counts: DataFrame, output: str) -> DataFrame:
    """Write ``word_count``: word counts per text field, in descending order of frequency."""
    counts = materialize(counts, "word-counts")
    sorted_df = counts.orderBy("text_field", F.desc("word_count"), "word")
    write_csv(sorted_df, f"{output}/word_count", ["text_field"])
    return counts


def write_top_word_by_day(stories: DataFrame, output: str) -> DataFrame:
    """Write ``top_word_by_day``: the most frequent word per text field and day, latest day first."""
    top_words = materialize(news.get_top_word_by_day(stories), "day-leaders")
    sorted_df = top_words.orderBy("text_field", F.desc("publish_day"), "word")
    write_csv(sorted_df, f"{output}/top_word_by_day", ["text_field"])
    return top_words


def write_top_word_by_topic(topic_counts: DataFrame, output: str) -> DataFrame:
    """Write ``top_word_by_topic``: the most frequent word per text field and topic."""
    top_words = frequency.leading_words(topic_counts, ["text_field", "topic"], 1)
    top_words = materialize(top_words.drop("word_rank"), "topic-leaders")
    write_csv(top_words, f"{output}/top_word_by_topic", ["text_field"])
    return top_words


def write_sentiment(stories: DataFrame, output: str) -> DataFrame:
    """Write ``sentiment``: the sum and mean of the sentiment scores per topic."""
    sentiment_df = materialize(news.aggregate_sentiment_by_topic(stories), "sentiment")
    write_csv(sentiment_df, f"{output}/sentiment")
    return sentiment_df


def write_hourly_popularity(series: DataFrame, output: str) -> DataFrame:
    """Write ``popularity_hourly``: mean popularity with one column per hour, partitioned by platform."""
    means = popularity.compute_wide_means(series, "hour")
    write_csv(means, f"{output}/popularity_hourly", ["platform"])
    return means


def write_daily_popularity(series: DataFrame, output: str) -> DataFrame:
    """Write ``popularity_daily``: mean popularity with one column per day, partitioned by platform."""
    means = popularity.compute_wide_means(series, "day")
    write_csv(means, f"{output}/popularity_daily", ["platform"])
    return means


def write_timeline(series: DataFrame, stories: DataFrame, output: str) -> DataFrame:
    """Write the ``popularity_timeline`` table: new shares per clock hour, platform and topic."""
    return write_table(
        popularity.build_share_timeline(series, stories),
        f"{output}/popularity_timeline",
    )


def write_cooccurrence(
    stories: DataFrame, topic_counts: DataFrame, output: str
) -> DataFrame:
    """Write ``cooccurrence``, a square matrix per text field and topic, and return its non-zero cells.

    Each matrix has its own header, in which words may differ only by case, so the CSV lines are built
    as text. Words contain only letters and +, so they need no quoting. Spark would write an empty topic
    to the null partition, so empty topics and topics that start with a quote are quoted in the directory
    name. If ties make a matrix longer than one row block, each block gets its own part file and header.
    """
    partition_cols = ["text_field", "topic"]
    top_word_lists = news.build_top_word_lists(topic_counts)
    counts = materialize(
        news.count_top_word_cooccurrences(stories, top_word_lists), "cooccurrence"
    )
    rows = cooccurrence.build_matrix_rows(counts, top_word_lists, partition_cols)
    header = F.concat_ws(",", F.lit(cooccurrence.MATRIX_LABEL), "header")
    record = F.concat_ws(",", "word", F.col("cells").cast("array<string>"))
    lines = F.when(F.isnotnull("header"), F.concat_ws("\n", header, record)).otherwise(
        record
    )
    topic = F.regexp_replace("topic", r'(?s)\A(|".*)\z', '"$1"').alias("topic")
    sorted_df = rows.select(
        "text_field", topic, "word_no", lines.alias("lines")
    ).sortWithinPartitions(*partition_cols, "word_no")
    write_lines(
        sorted_df,
        F.col("lines"),
        f"{output}/cooccurrence",
        partition_cols,
        cooccurrence.MATRIX_BLOCK_ROWS,
    )
    return counts


def _count_report_records(
    df: DataFrame, output: str, report_name: str, subject_col: str | None
) -> DataFrame:
    written_df = read_csv(df.sparkSession, f"{output}/{report_name}", df.schema)
    if subject_col is None:
        return written_df.agg(F.lit(report_name), F.lit("all"), F.count("*"))
    return written_df.groupBy(
        F.lit(report_name), F.coalesce(subject_col, F.lit(""))
    ).count()


def _count_matrix_rows(spark: SparkSession, output: str) -> DataFrame:
    reader = spark.read.schema(
        f"{cooccurrence.MATRIX_LABEL} string, text_field string, topic string"
    )
    written_df = reader.csv(f"{output}/cooccurrence", header=True)
    report_name = F.concat(F.lit("cooccurrence_"), "text_field")
    return written_df.groupBy(
        report_name, F.regexp_replace("topic", r'(?s)\A"(.*)"\z', "$1")
    ).count()


def run_news_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Generate all news reports from the ``stories`` and ``popularity`` subdirectories of ``source``.

    Return ``(report, subject, record_count)`` for each CSV, counted by reading the output back.
    """

    def load_stories() -> tuple[DataFrame, DataFrame]:
        cleaned_df = news.clean_story_text(
            repartition_scan(read_stories(spark, f"{source}/stories"))
        )
        materialized_df = materialize(cleaned_df, "stories")
        return materialized_df, materialize(
            news.count_words_by_topic(materialized_df), "topic-counts"
        )

    (stories, topic_counts), series = run_concurrently(
        spark,
        load_stories,
        lambda: materialize(read_shards(spark, f"{source}/popularity"), "series"),
    )
    reports = {
        "word_count": (
            write_word_counts,
            frequency.add_up(topic_counts, ["text_field"]),
            "text_field",
        ),
        "top_word_by_day": (write_top_word_by_day, stories, "text_field"),
        "top_word_by_topic": (write_top_word_by_topic, topic_counts, "text_field"),
        "sentiment": (write_sentiment, stories, None),
        "popularity_hourly": (write_hourly_popularity, series, "platform"),
        "popularity_daily": (write_daily_popularity, series, "platform"),
    }

    def write_report(report_name: str) -> DataFrame:
        writer, input_df, subject_col = reports[report_name]
        return _count_report_records(
            writer(input_df, output), output, report_name, subject_col
        )

    def write_matrices() -> DataFrame:
        write_cooccurrence(stories, topic_counts, output)
        return _count_matrix_rows(spark, output)

    record_counts = run_concurrently(
        spark, write_matrices, *(partial(write_report, name) for name in reports)
    )
    return reduce(DataFrame.union, record_counts).toDF(
        "report", "subject", "record_count"
    )


def write_word_index(stories: DataFrame, output: str) -> DataFrame:
    """Write the inverted index ``word_index``, sorted by word so that searches benefit from data skipping."""
    postings = materialize(news.build_inverted_index(stories), "entries")
    return write_table(postings.orderBy("word", "id_link"), f"{output}/word_index")


def search_word_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stories per query, ranked by BM25, as ``(search_id, place, id_link, score)``."""
    return search.rank_by_bm25(index, news.extract_search_terms(queries), "id_link", k)


def word_count_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of headline word counts per topic, with each count's first and last monthly load."""

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "word").agg(
            F.sum("word_count").alias("word_count"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )

    schema = "topic string, word string, word_count bigint, first_load string, last_load string"
    return MergeTable(spark, path, schema, merge_counts, fold_every=1)


def merge_monthly_word_counts(stories: DataFrame, path: str) -> DataFrame:
    """Merge each ``collected_at`` month that is not yet loaded, oldest first, and return the table.

    Each month is loaded only once, so ``stories`` should contain only complete months. The text of all
    pending months is read in a single pass.
    """
    table = word_count_table(stories.sparkSession, path)
    load_id_col = F.year("collected_at") * 100 + F.month("collected_at")
    pending_df = stories.withColumn("load", load_id_col).filter(
        ~F.col("load").isin(table.loads())
    )
    counts = frequency.count_words(
        pending_df, news.words("headline"), ["load", "topic"]
    )
    month = F.format_string(
        "%04d-%02d", F.floor(F.col("load") / 100), F.col("load") % 100
    )
    counts = materialize(
        counts.withColumns({"first_load": month, "last_load": month}), "loads"
    )
    for (load_id,) in sorted(counts.select("load").distinct().collect()):
        table.apply(
            load_id, counts.filter(F.col("load") == load_id).drop("load"), merged=True
        )
    return table.read()
