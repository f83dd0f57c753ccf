"""Long-form articles: word counts, publication shares, keyword search and near-duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import positional_match_ratio
from tallymill.functions.formatting import day_key, month_key
from tallymill.functions.parsing import parse_long_date
from tallymill.functions.shingles import hashed_shingles
from tallymill.functions.text import (
    tokenize_lowercase,
    all_contain_keyword,
    split_words,
)
from tallymill.operators import combine, frequency, lsh, minhash, sketches
from tallymill.operators.copies import group_copies
from tallymill.operators.similarity import with_documents
from tallymill.workspace import materialize

TEXT_FIELDS = ("title", "content")
KEYWORD = "space"

# A pair with similarity 0.8 misses all 32 bands about three times in a million, and the estimate
# from 160 MinHash values has a standard error below 0.04.
NEAR_DUPLICATE_BANDING = lsh.Banding(length=160, bands=32)
NEAR_DUPLICATE_THRESHOLD = 0.64


def with_publish_day(articles: DataFrame) -> DataFrame:
    """Replace ``date_text`` with ``publish_day``, defaulting to 1970-01-01 if it cannot be parsed."""
    day = parse_long_date(F.col("date_text"))
    return articles.withColumn("publish_day", day).drop("date_text")


def tokenize_content() -> Column:
    """Split an article's content into lowercase words."""
    return tokenize_lowercase(F.col("content"))


def count_words_by_field(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each word per text field; an empty leading or trailing token counts as the word ''."""
    texts = frequency.unpivot_text_fields(articles, TEXT_FIELDS, by)
    return frequency.count_words(texts, split_words(F.col("text")), ["text_field", *by])


def count_daily_words(articles: DataFrame) -> DataFrame:
    """Apply :func:`count_words_by_field` per publication day."""
    return count_words_by_field(with_publish_day(articles), ["publish_day"])


def compute_daily_shares(articles: DataFrame) -> DataFrame:
    """Return each day's ``article_count`` and its ``percentage`` of all articles."""
    return combine.compute_share_of_total(
        with_publish_day(articles), "publish_day", "article_count"
    )


def count_articles_by_author(articles: DataFrame) -> DataFrame:
    """Return each author's daily ``article_count`` along with the ``day_total``."""
    dated_articles = with_publish_day(articles)
    return combine.with_group_totals(
        dated_articles, "publish_day", "author", "article_count", "day_total"
    )


def compute_author_shares(articles: DataFrame) -> DataFrame:
    """Extend :func:`count_articles_by_author` with each author's ``percentage`` of the daily total."""
    return count_articles_by_author(articles).select(
        "*", combine.percentage("article_count", "day_total")
    )


def _matches_keyword(keyword: str) -> Column:
    return all_contain_keyword(keyword, F.col("title"), F.col("postexcerpt"))


def keyword_matches(articles: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Return the articles whose title and excerpt both contain ``keyword``, ignoring case."""
    return with_publish_day(articles.filter(_matches_keyword(keyword)))


def compute_keyword_trend(articles: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Count the articles matching ``keyword``, and their distinct authors, per month."""
    flagged = with_publish_day(articles).select(
        F.trunc("publish_day", "month").alias("month_start"),
        _matches_keyword(keyword).alias("matches"),
        "author",
    )
    monthly_counts = flagged.groupBy("month_start").agg(
        F.count("*").alias("article_count"),
        F.count_if("matches").alias("match_count"),
        F.count_distinct(F.when(F.col("matches"), F.col("author"))).alias(
            "matching_authors"
        ),
    )
    match_pct = combine.percentage("match_count", "article_count")
    return monthly_counts.select(
        "month_start", "article_count", "match_count", match_pct, "matching_authors"
    )


def vocabulary_by_period(articles: DataFrame) -> DataFrame:
    """Return total and approximate distinct word counts per day, per month and overall."""
    day = F.col("publish_day")
    periods = F.array(day_key(day), month_key(day), F.lit("all"))
    dated_articles = with_publish_day(articles)
    return sketches.estimate_vocabulary_by_period(
        dated_articles, tokenize_content(), "publish_day", periods
    )


def find_near_duplicates(articles: DataFrame) -> DataFrame:
    """Return ``(article1, article2, similarity)`` for articles that share most of their word trigrams.

    Only MinHash signatures are shuffled, never text, so cost after the first pass is independent of
    article length. ``similarity`` is the MinHash estimate. Rows with the same id form one article.
    """
    banding = NEAR_DUPLICATE_BANDING
    hashes = minhash.LinearHashes.from_seed(banding.length, limit=minhash.PRIME)
    shingle_hashes = F.transform(
        hashed_shingles(tokenize_content()),
        lambda shingle: F.shiftrightunsigned(shingle, 32),
    )
    shingled = articles.select(
        F.col("article_id").alias("doc_id"), shingle_hashes.alias("numbers")
    )
    row_signatures = shingled.select(
        "doc_id", hashes.signature(F.col("numbers")).alias("signature")
    )
    signatures = minhash.merge_signatures(row_signatures, len(hashes))
    groups = group_copies(materialize(signatures, "signatures"), "signature")
    candidates = lsh.find_representative_candidates(groups, banding)
    scored_pairs = with_documents(
        candidates, groups.leaders, groups.leaders, "signature"
    ).select(
        "doc1",
        "doc2",
        positional_match_ratio(F.col("signature1"), F.col("signature2")).alias(
            "similarity"
        ),
    )
    pairs = groups.expand(
        scored_pairs.filter(F.col("similarity") >= NEAR_DUPLICATE_THRESHOLD)
    )
    return pairs.toDF("article1", "article2", "similarity")
