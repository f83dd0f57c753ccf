"""Apriori-style frequent itemset mining over words (Agrawal and Srikant, 1994)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.frequency import count_words
from tallymill.operators.skew import salted_join
from tallymill.operators.vocabulary import filter_by_vocabulary
from tallymill.workspace import materialize


def find_frequent_words(df: DataFrame, words: Column, min_count: int) -> DataFrame:
    """Return ``(word, word_count)`` for words that occur in at least ``min_count`` rows.

    Only these words can belong to an itemset with that minimum support.
    """
    return count_words(df, F.array_distinct(words)).filter(
        F.col("word_count") >= min_count
    )


def find_frequent_itemsets(
    df: DataFrame, words: Column, min_count: int, max_size: int
) -> DataFrame:
    """Return ``(word_set, set_size, row_count)`` for itemsets that occur in at least ``min_count`` rows.

    Only frequent itemsets are extended, and only with later words from the same row. Unlike
    MLlib's FP-growth, this stops at ``max_size`` words, so a long, heavily duplicated text does not
    cause all of its subsets to be enumerated.
    """
    frequent_words = materialize(find_frequent_words(df, words, min_count), "sets")
    baskets = filter_by_vocabulary(df, words, frequent_words, [])
    baskets = materialize(
        baskets.groupBy("words").agg(F.count("*").alias("copies")), "baskets"
    )
    candidates = baskets.select("*", F.posexplode("words").alias("last", "word_set"))
    levels = [
        frequent_words.select("word", F.lit(1), "word_count").toDF(
            "word_set", "set_size", "row_count"
        )
    ]
    for size in range(2, max_size + 1):
        remaining_words = F.slice("words", F.col("last") + 2, F.array_size("words"))
        candidates = candidates.select(
            "*", F.posexplode(remaining_words).alias("step", "word")
        ).select(
            "words",
            "copies",
            (F.col("last") + F.col("step") + 1).alias("last"),
            F.concat_ws(" ", "word_set", "word").alias("word_set"),
        )
        support_counts = candidates.groupBy("word_set").agg(
            F.sum("copies").alias("row_count")
        )
        level = materialize(
            support_counts.filter(F.col("row_count") >= min_count), "sets"
        )
        levels.append(
            level.select("word_set", F.lit(size).alias("set_size"), "row_count")
        )
        candidates = salted_join(
            candidates, level, ["word_set"], "row_count", "words"
        ).drop("row_count")
    return reduce(DataFrame.union, levels)


def generate_association_rules(
    itemsets: DataFrame, total_rows: int, min_confidence: float
) -> DataFrame:
    """Derive ``given`` -> ``implied`` association rules from the output of :func:`find_frequent_itemsets`.

    ``confidence`` is the fraction of rows containing ``given`` that also contain ``implied``. ``lift`` is
    the confidence divided by the fraction of all ``total_rows`` rows that contain ``implied``. Antecedents
    and consequents are themselves frequent itemsets, so the text is not rescanned.
    """
    words = F.split("word_set", " ")
    candidate_rules = itemsets.filter(F.col("set_size") > 1).withColumn(
        "implied", F.explode(words)
    )
    antecedent = F.array_join(F.array_except(words, F.array("implied")), " ").alias(
        "given"
    )
    support_counts = itemsets.select("word_set", "row_count")
    confidence = F.col("row_count") / F.col("given_count")
    return (
        candidate_rules.select(antecedent, "implied", "row_count")
        .join(support_counts.toDF("given", "given_count"), "given")
        .filter(confidence >= min_confidence)
        .join(support_counts.toDF("implied", "implied_count"), "implied")
        .select(
            "given",
            "implied",
            "row_count",
            confidence.alias("confidence"),
            (confidence * total_rows / F.col("implied_count")).alias("lift"),
        )
    )
