"""Word frequency operators: counts, top words, TF-IDF keywords and trending words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.arrays import tally
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize


def unpivot_text_fields(
    df: DataFrame, text_cols: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot text columns into ``(text_field, text)`` rows so they can be processed in one scan."""
    return df.unpivot(list(keep_cols), list(text_cols), "text_field", "text")


def explode_words(
    df: DataFrame, words: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``word`` occurrence, retaining ``keep_cols``."""
    return df.select(*keep_cols, F.explode(words).alias("word"))


def count_words(df: DataFrame, words: Column, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``word_count`` per group and word, with partial aggregation before the shuffle."""
    occurrences = explode_words(df, words, by)
    return occurrences.groupBy(*by, "word").agg(F.count("*").alias("word_count"))


def add_up(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up word counts to the ``by`` columns, which is cheaper than rescanning the text."""
    return counts.groupBy(*by, "word").agg(F.sum("word_count").alias("word_count"))


def leading_words(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent words per group with their ``word_rank``, including ties."""
    top_words = top_k_per_group(counts, by, [F.desc("word_count")], k, "word_rank")
    return top_words.withColumn("word_rank", F.col("word_rank").cast("bigint"))


def extract_tfidf_keywords(
    df: DataFrame, id_col: str, words: Column, k: int
) -> DataFrame:
    """Return ``(id_col, place, word, score)`` for each row's top ``k`` words by TF-IDF.

    Every row with at least one word counts as a document, even if its id is duplicated. The score is
    term frequency times ln(document count / document frequency); ties are broken in code point order.
    """
    term_counts = df.select(
        id_col,
        F.monotonically_increasing_id().alias("_row"),
        tally(words).alias("_terms"),
    )
    documents = materialize(term_counts, "terms").filter(F.array_size("_terms") > 0)
    terms = documents.select(
        id_col, "_row", F.inline("_terms").alias("word", "occurrences")
    )
    doc_freqs = materialize(
        terms.groupBy("word").agg(F.count("*").alias("holders")), "holders"
    )
    idf = F.log(F.lit(documents.count()) / F.col("holders"))
    scored = salted_join(terms, doc_freqs, ["word"], "holders", "_row").select(
        id_col, "_row", "word", (F.col("occurrences") * idf).alias("score")
    )
    # Compare scores at nine decimal places so that floating-point error does not break ties.
    order_by = [F.rint(F.col("score") * 1e9).desc(), "word"]
    top_words = top_k_per_group(scored, ["_row"], order_by, k, "place", ties=False)
    return top_words.select(id_col, "place", "word", "score")


def find_trending_words(
    counts: DataFrame,
    date_col: str,
    days: int,
    min_count: int,
    min_growth: float,
    k: int,
) -> DataFrame:
    """Return each day's top ``k`` words by growth relative to the preceding ``days`` days.

    ``growth`` is the day's count / (trailing daily mean + 1). Each window partition has one row per
    day for a single word, so its size is bounded by the date range regardless of word frequency.
    """
    trailing_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-days, -1)
    )
    prior_count = F.coalesce(F.sum("word_count").over(trailing_window), F.lit(0))
    trending = (
        counts.withColumn("prior_count", prior_count)
        .withColumn(
            "growth", days * F.col("word_count") / (F.col("prior_count") + days)
        )
        .filter((F.col("word_count") >= min_count) & (F.col("growth") >= min_growth))
    )
    top_words = top_k_per_group(
        trending, [date_col], [F.desc("growth"), "word"], k, "place", ties=False
    )
    return top_words.select(
        date_col, "place", "word", "word_count", "prior_count", "growth"
    )
