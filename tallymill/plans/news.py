"""Word frequency, co-occurrence, sentiment and outlet analytics for topic-tagged news stories.

Tokenization is case-sensitive and first removes every character except ASCII letters, spaces and +.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import arrays
from tallymill.functions.formatting import day_key
from tallymill.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from tallymill.functions.text import fused_words, tokenize_letters, replace_non_letters
from tallymill.operators import cooccurrence, frequency, itemsets
from tallymill.operators.communities import detect_communities
from tallymill.operators.graph import WordGraph
from tallymill.operators.search import match_word_lists
from tallymill.operators.skew import salted_join
from tallymill.operators.vocabulary import filter_by_vocabulary
from tallymill.workspace import materialize

TEXT_FIELDS = ("title", "headline")
TOP_WORD_COUNT = 100
MIN_ITEMSET_SUPPORT = Fraction(1, 500)
MIN_ITEMSET_COUNT = 3
MAX_ITEMSET_SIZE = 4
EVIDENCE_WEIGHT = 10

# Maps raw file headers to table column names.
FILE_COLUMNS = {
    "IDLink": "id_link",
    "Title": "title",
    "Headline": "headline",
    "Source": "source_name",
    "Topic": "topic",
    "PublishDate": "publish_date",
    "SentimentTitle": "sentiment_title",
    "SentimentHeadline": "sentiment_headline",
}


def words(field: str) -> Column:
    """Tokenize a text column into an array of words."""
    return fused_words(F.col(field))


def cast_story_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the ID, timestamp and sentiment columns from strings; invalid values become null."""
    return raw_df.withColumns(
        {
            "id_link": parse_integer(F.col("id_link")),
            "publish_date": parse_timestamp(F.col("publish_date")),
            "sentiment_title": parse_decimal(F.col("sentiment_title")),
            "sentiment_headline": parse_decimal(F.col("sentiment_headline")),
        }
    )


def clean_story_text(stories: DataFrame) -> DataFrame:
    """Remove every character except ASCII letters, spaces and + from the title, headline and source."""
    fields = (*TEXT_FIELDS, "source_name")
    return stories.withColumns(
        {field: replace_non_letters(F.col(field)) for field in fields}
    )


def count_words_by_field(
    stories: DataFrame, by: Sequence[str] = (), fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Count word occurrences, grouped by ``text_field`` and the ``by`` columns."""
    texts = frequency.unpivot_text_fields(stories, fields, by)
    return frequency.count_words(texts, words("text"), ["text_field", *by])


def count_daily_words(
    stories: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Count words per field and ``publish_day`` (a string); undated stories are grouped under null."""
    stories_with_day = stories.withColumn("publish_day", day_key(F.col("publish_date")))
    return count_words_by_field(stories_with_day, ["publish_day"], fields)


def get_top_word_by_day(
    stories: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return the most frequent word per field and day, including ties."""
    counts = count_daily_words(stories, fields)
    return frequency.leading_words(counts, ["text_field", "publish_day"], 1)


def count_words_by_topic(
    stories: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Count words per field and topic; stories without a topic are grouped under null."""
    return count_words_by_field(stories, ["topic"], fields)


def get_top_words_by_topic(
    stories: DataFrame, k: int = TOP_WORD_COUNT, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return the ``k`` most frequent words per field and topic; ties can yield more than ``k``."""
    return frequency.leading_words(
        count_words_by_topic(stories, fields), ["text_field", "topic"], k
    )


def build_top_word_lists(topic_counts: DataFrame) -> DataFrame:
    """Materialize the top words of each non-null topic, used as its co-occurrence matrix axes."""
    with_topic = topic_counts.filter(F.col("topic").isNotNull())
    top_words = frequency.leading_words(
        with_topic, ["text_field", "topic"], TOP_WORD_COUNT
    )
    return materialize(top_words, "top-words")


def count_top_word_cooccurrences(
    stories: DataFrame, word_lists: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """For each pair of a topic's top words, count the stories of any topic whose field contains both."""
    texts = frequency.unpivot_text_fields(stories, fields)
    return cooccurrence.count_pairs_by_word_list(
        texts, words("text"), word_lists, "topic", ["text_field"]
    )


def build_cooccurrence_matrices(stories: DataFrame, field: str) -> DataFrame:
    """Build each topic's square co-occurrence matrix for one field as ``(topic, word, word_no, cells)`` rows."""
    word_lists = build_top_word_lists(count_words_by_topic(stories, [field]))
    pair_counts = count_top_word_cooccurrences(stories, word_lists, [field])
    matrix_rows = cooccurrence.build_matrix_rows(pair_counts, word_lists, ["topic"])
    return matrix_rows.select("topic", "word", "word_no", "cells")


def compute_word_pagerank(stories: DataFrame) -> DataFrame:
    """Compute PageRank on each topic's word graph, with edges weighted by title co-occurrence count."""
    with_topic = stories.filter(F.col("topic").isNotNull())
    pairs = cooccurrence.count_pairs(
        with_topic, arrays.sorted_distinct(words("title")), ["topic"]
    )
    return WordGraph(pairs.withColumnRenamed("pair_count", "weight"), "topic").rank()


def detect_word_communities(stories: DataFrame) -> DataFrame:
    """Cluster all lowercased title words of each topic into communities.

    Titles are deduplicated by word set within a topic. Raw co-occurrence would tie every word to "the", so
    each edge has weight 1, plus a scaled log-likelihood ratio if its words co-occur more often than by chance.
    """
    word_set = arrays.sorted_distinct(_tokenize_for_search(F.col("title")))
    titles = stories.filter(F.col("topic").isNotNull()).select(
        "topic", word_set.alias("words")
    )
    titles = materialize(titles.distinct(), "titles")
    pairs = cooccurrence.compute_lift(titles, F.col("words"), "topic", min_count=1)
    lift = F.greatest("lift", F.lit(1.0))
    llr = 2 * F.col("pair_count") * (F.log(lift) - 1 + 1 / lift)
    edges = pairs.select(
        "topic", "word1", "word2", (1 + F.floor(EVIDENCE_WEIGHT * llr)).alias("weight")
    )
    return detect_communities(
        titles.select("topic", F.explode("words").alias("word")), edges, "topic"
    )


def compute_word_associations(stories: DataFrame, min_count: int = 3) -> DataFrame:
    """Compute the lift (observed over expected co-occurrence) of title word pairs within each topic."""
    with_topic = stories.filter(F.col("topic").isNotNull())
    return cooccurrence.compute_lift(with_topic, words("title"), "topic", min_count)


def _mine_title_itemsets(
    stories: DataFrame, min_support: Fraction
) -> tuple[DataFrame, int]:
    story_count = stories.count()
    min_count = max(MIN_ITEMSET_COUNT, math.ceil(min_support * story_count))
    return (
        itemsets.find_frequent_itemsets(
            stories, words("title"), min_count, MAX_ITEMSET_SIZE
        ),
        story_count,
    )


def find_frequent_title_itemsets(
    stories: DataFrame, min_support: Fraction = MIN_ITEMSET_SUPPORT
) -> DataFrame:
    """Find itemsets of two to four words that meet ``min_support`` and occur in at least three titles."""
    frequent_itemsets, story_count = _mine_title_itemsets(stories, min_support)
    multiword_itemsets = frequent_itemsets.filter(
        F.col("set_size") > 1
    ).withColumnRenamed("row_count", "title_count")
    return multiword_itemsets.withColumn("support", F.col("title_count") / story_count)


def mine_title_association_rules(
    stories: DataFrame,
    min_support: Fraction = MIN_ITEMSET_SUPPORT,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Generate association rules that meet ``min_confidence`` from the frequent title itemsets."""
    rules = itemsets.generate_association_rules(
        *_mine_title_itemsets(stories, min_support), min_confidence
    )
    return rules.withColumnRenamed("row_count", "title_count")


def find_frequent_headline_pairs(
    stories: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find word pairs that occur in at least a ``min_support`` fraction of all headlines.

    Few individual words meet the threshold regardless of corpus size, so counting all of their
    pairs is cheaper than using a sketch. ``estimated_count`` is therefore exact.
    """
    story_count = stories.count()
    min_count = math.ceil(min_support * story_count)
    frequent_words = itemsets.find_frequent_words(stories, words("headline"), min_count)
    baskets = filter_by_vocabulary(stories, words("headline"), frequent_words, [])
    pairs = cooccurrence.count_pairs(baskets, F.col("words")).filter(
        F.col("pair_count") >= min_count
    )
    return pairs.select(
        "word1",
        "word2",
        F.lit(story_count).cast("bigint").alias("row_total"),
        F.col("pair_count").alias("estimated_count"),
    )


def find_trending_headline_words(stories: DataFrame) -> DataFrame:
    """Find each day's top ten headline words whose frequency at least doubled versus the previous week."""
    headlines = stories.select(
        F.col("publish_date").cast("date").alias("publish_day"), "headline"
    )
    counts = frequency.count_words(
        headlines.dropna(), words("headline"), ["publish_day"]
    )
    return frequency.find_trending_words(
        counts, "publish_day", days=7, min_count=3, min_growth=2, k=10
    )


def compute_title_headline_overlap(stories: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity between each story's title words and headline words."""
    title_words, headline_words = (
        F.coalesce(words(field), F.array()) for field in TEXT_FIELDS
    )
    set_sizes = stories.select(
        "id_link",
        arrays.intersection_size(title_words, headline_words).alias("shared_words"),
        arrays.union_size(title_words, headline_words).alias("all_words"),
    )
    return set_sizes.withColumn("jaccard", F.try_divide("shared_words", "all_words"))


def match_saved_searches(stories: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the rows whose headline contains all search terms, per search and story."""
    headlines = stories.select("id_link", "headline")
    matches = match_word_lists(headlines, words("headline"), searches, "words")
    return matches.groupBy("search_id", "id_link").agg(
        F.count("*").alias("matching_rows")
    )


def _tokenize_for_search(text: Column) -> Column:
    return tokenize_letters(F.lower(replace_non_letters(text)))


def build_inverted_index(stories: DataFrame) -> DataFrame:
    """Index the title and headline of each story's latest row as ``(id_link, length, word, occurrences)``."""
    latest = stories.groupBy("id_link").agg(
        F.max(F.struct("collected_at", *TEXT_FIELDS)).alias("row")
    )
    tokenized = latest.select(
        "id_link",
        _tokenize_for_search(F.concat_ws(" ", "row.title", "row.headline")).alias(
            "words"
        ),
    )
    term_frequencies = F.inline(arrays.tally(F.col("words"))).alias(
        "word", "occurrences"
    )
    return tokenized.select(
        "id_link", F.array_size("words").alias("length"), term_frequencies
    )


def extract_search_terms(searches: DataFrame) -> DataFrame:
    """Return distinct ``(search_id, word)`` terms per search, normalized as in :func:`build_inverted_index`."""
    terms = F.array_distinct(_tokenize_for_search(F.array_join("words", " ")))
    return searches.select("search_id", F.explode(terms).alias("word"))


def _normalize_headline() -> Column:
    return F.array_join(words("headline"), " ").alias("headline_text")


def find_syndicated_headlines(stories: DataFrame) -> DataFrame:
    """Find normalized headlines published by two or more outlets, with first and last publication times."""
    headline_stats = stories.groupBy(_normalize_headline()).agg(
        F.count_distinct("source_name").alias("source_count"),
        F.count_distinct("id_link").alias("story_count"),
        F.min("publish_date").alias("first_published"),
        F.max("publish_date").alias("last_published"),
    )
    return headline_stats.filter(
        (F.col("source_count") > 1) & (F.col("headline_text") != "")
    )


def summarize_scoops(stories: DataFrame) -> DataFrame:
    """Return each outlet's syndicated headline count, how many it published first, and its mean lag."""
    valid_stories = stories.dropna(subset=["source_name", "publish_date"])
    publications = valid_stories.groupBy(_normalize_headline(), "source_name").agg(
        F.min("publish_date").alias("ran_at")
    )
    first_publications = publications.groupBy("headline_text").agg(
        F.min("ran_at").alias("first_at"),
        F.count_if(F.col("headline_text") != "").alias("outlets"),
    )
    syndicated = materialize(
        first_publications.filter(F.col("outlets") > 1), "syndicated"
    )
    lag_minutes = (F.col("ran_at") - F.col("first_at")).cast("bigint") / 60
    return (
        salted_join(
            publications, syndicated, ["headline_text"], "outlets", "source_name"
        )
        .groupBy("source_name")
        .agg(
            F.count("*").alias("shared_headlines"),
            F.count_if(F.col("ran_at") == F.col("first_at")).alias("ran_first"),
            F.avg(lag_minutes).alias("mean_lag_minutes"),
        )
    )


def aggregate_sentiment_by_topic(stories: DataFrame) -> DataFrame:
    """Compute the sum and mean of the title and headline sentiment scores per topic."""
    return stories.groupBy("topic").agg(
        F.sum("sentiment_title").alias("title_sum"),
        F.sum("sentiment_headline").alias("headline_sum"),
        F.avg("sentiment_title").alias("title_mean"),
        F.avg("sentiment_headline").alias("headline_mean"),
    )


def compute_sentiment_trend(stories: DataFrame) -> DataFrame:
    """Compute the daily mean and trailing seven-day mean of headline sentiment per topic."""
    daily_totals = (
        stories.dropna(subset=["publish_date", "sentiment_headline"])
        .groupBy("topic", F.col("publish_date").cast("date").alias("publish_day"))
        .agg(
            F.count("*").alias("score_count"),
            F.sum("sentiment_headline").alias("score_sum"),
        )
    )
    week_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("publish_day"))
        .rangeBetween(-6, 0)
    )
    week_count = F.sum("score_count").over(week_window)
    return daily_totals.select(
        "topic",
        "publish_day",
        "score_count",
        (F.col("score_sum") / F.col("score_count")).alias("day_mean"),
        week_count.alias("week_count"),
        (F.sum("score_sum").over(week_window) / week_count).alias("week_mean"),
    )
