"""Writers for the seven article reports. Each writer returns the rows it wrote."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.formatting import join_fields, format_percent, to_json_line
from tallymill.operators import frequency
from tallymill.operators.layout import repartition_scan
from tallymill.plans import articles as plans
from tallymill.session import run_concurrently
from tallymill.sources.inference import read_csv_inferred
from tallymill.sources.sinks import read_output_lines, write_lines
from tallymill.workspace import materialize

COUNT_REPORTS = ("title_total", "content_total", "title_daily", "content_daily")
SHARE_REPORTS = ("day_share", "author_share")
_TEXT_COLUMNS = ("title", "content", "postexcerpt", "author", "date", "date_text")


def _write_counts(
    counts: DataFrame, by: list[str], output: str, suffix: str
) -> DataFrame:
    counts = materialize(counts, "word-counts")

    def write_field_counts(field: str) -> None:
        sorted_counts = counts.filter(F.col("text_field") == field).orderBy(
            *by, F.desc("word_count"), "word"
        )
        write_lines(
            sorted_counts,
            join_fields(" ", *by, "word", "word_count"),
            f"{output}/{field}_{suffix}",
        )

    run_concurrently(
        counts.sparkSession,
        *(partial(write_field_counts, field) for field in plans.TEXT_FIELDS),
    )
    return counts


def write_word_totals(counts: DataFrame, output: str) -> DataFrame:
    """Write ``title_total`` and ``content_total`` as 'WORD COUNT' lines, most frequent first."""
    return _write_counts(counts, [], output, "total")


def write_daily_word_counts(counts: DataFrame, output: str) -> DataFrame:
    """Write ``title_daily`` and ``content_daily`` as 'DAY WORD COUNT' lines, sorted by day and frequency."""
    return _write_counts(counts, ["publish_day"], output, "daily")


def write_day_shares(articles: DataFrame, output: str) -> DataFrame:
    """Write ``day_share`` as 'DAY P%' lines, sorted by day."""
    shares = materialize(plans.compute_daily_shares(articles), "day-shares")
    percent = format_percent(
        F.col("article_count"), shares.agg(F.sum("article_count")).scalar()
    )
    line = join_fields(" ", "publish_day", percent)
    write_lines(shares.orderBy("publish_day"), line, f"{output}/day_share")
    return shares


def write_author_shares(articles: DataFrame, output: str) -> DataFrame:
    """Write ``author_share`` as 'DAY AUTHOR P%' lines, sorted by day and author; null authors appear as 'None'."""
    shares = materialize(plans.compute_author_shares(articles), "author-shares")
    percent = format_percent(F.col("article_count"), F.col("day_total"))
    line = join_fields(" ", "publish_day", "author", percent, null="None")
    write_lines(shares.orderBy("publish_day", "author"), line, f"{output}/author_share")
    return shares


def write_keyword_matches(
    articles: DataFrame, output: str, keyword: str = plans.KEYWORD
) -> DataFrame:
    """Write ``keyword_matches`` as JSON Lines, with one full record per matching article."""
    matches = plans.keyword_matches(articles, keyword)
    write_lines(matches, to_json_line(*matches.columns), f"{output}/keyword_matches")
    return matches


def read_articles(spark: SparkSession, source: str) -> DataFrame:
    """Read articles from CSV files with headers; the publication date column may be ``date`` or ``date_text``."""
    return read_csv_inferred(spark, source, _TEXT_COLUMNS).withColumnRenamed(
        "date", "date_text"
    )


def run_article_report(
    spark: SparkSession, source: str, output: str, keyword: str = plans.KEYWORD
) -> DataFrame:
    """Write word counts, publication shares and keyword matches for a folder of article CSV files.

    Returns ``(report, line)`` for every line of the count and share reports. Author names are not
    escaped, so a line break in a name (LF, CR or CRLF) starts a new report line.
    """
    articles = materialize(repartition_scan(read_articles(spark, source)), "articles")

    def write_count_reports() -> None:
        daily_counts = write_daily_word_counts(
            plans.count_daily_words(articles), output
        )
        write_word_totals(frequency.add_up(daily_counts, ["text_field"]), output)

    run_concurrently(
        spark,
        write_count_reports,
        partial(write_day_shares, articles, output),
        partial(write_author_shares, articles, output),
        partial(write_keyword_matches, articles, output, keyword),
    )
    reports = (
        read_output_lines(spark, f"{output}/{name}", line_end=None).select(
            F.lit(name).alias("report"), "line"
        )
        for name in (*COUNT_REPORTS, *SHARE_REPORTS)
    )
    return reduce(DataFrame.union, reports)
