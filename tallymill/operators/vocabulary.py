"""Filter word arrays against a vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize

INLINE_VOCABULARY_LIMIT = 10_000


def filter_by_vocabulary(
    df: DataFrame, words: Column, vocabulary: DataFrame, keep: list[str]
) -> DataFrame:
    """Return the ``keep`` columns and each row's sorted, distinct ``words`` found in ``vocabulary``.

    Up to ``INLINE_VOCABULARY_LIMIT`` words are inlined in the plan as a hash set, so no row is shuffled.
    A larger vocabulary is joined instead. Rows with no matching words may be dropped from the result.
    """
    vocabulary = vocabulary.select("word").distinct()
    vocabulary_rows = vocabulary.limit(INLINE_VOCABULARY_LIMIT + 1).collect()
    rows = df.select(*keep, words.alias("words"))
    if len(vocabulary_rows) > INLINE_VOCABULARY_LIMIT:
        return _filter_by_vocabulary_join(rows, vocabulary, keep)
    # Hexadecimal literals need no escaping, and one SQL string is far cheaper than many Columns.
    literals = (
        ", ".join(f"string(x'{row.word.encode().hex()}')" for row in vocabulary_rows)
        or "null"
    )
    filtered_words = F.expr(
        f"sort_array(array_distinct(filter(words, word -> word in ({literals}))))"
    )
    return rows.select(*keep, filtered_words.alias("words"))


def _filter_by_vocabulary_join(
    rows: DataFrame, vocabulary: DataFrame, keep: list[str]
) -> DataFrame:
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "rows")
    exploded = rows.select(
        "_row", *keep, F.explode(F.array_distinct("words")).alias("word")
    )
    vocabulary_counts = (
        exploded.groupBy("word").count().join(vocabulary, "word", "left_semi")
    )
    matched = salted_join(
        exploded, materialize(vocabulary_counts, "wanted"), ["word"], "count", "_row"
    )
    regrouped = matched.groupBy("_row", *keep).agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    return regrouped.drop("_row")
