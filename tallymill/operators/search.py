"""Text search: word list matching and BM25 ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import contains_all, longest_word
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.skew import many_to_many_join, salted_join
from tallymill.workspace import materialize

# Standard BM25 parameters: k1 controls term frequency saturation, and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def match_word_lists(
    df: DataFrame, words: Column, word_lists: DataFrame, terms_col: str
) -> DataFrame:
    """Join each row to every word list whose non-null ``terms_col`` entries all appear in its ``words``.

    The join key is each list's longest word, which tends to be its rarest; the other terms are
    checked after the join. Empty lists match nothing. A small ``word_lists`` table is broadcast;
    otherwise the join is tiled to handle skew from common words.
    """
    terms = F.array_compact(terms_col)
    keyed_lists = word_lists.withColumns(
        {"_wanted": terms, "_word": longest_word(terms)}
    ).drop(terms_col)
    doc_words = df.withColumn("_words", F.array_distinct(words))
    doc_words = doc_words.withColumn("_word", F.explode_outer("_words"))
    candidates = many_to_many_join(
        doc_words, keyed_lists, ["_word"], "_words", "_wanted"
    )
    return candidates.filter(contains_all(F.col("_words"), F.col("_wanted"))).drop(
        "_word", "_words", "_wanted"
    )


def rank_by_bm25(
    index: DataFrame, query_terms: DataFrame, id_col: str, k: int
) -> DataFrame:
    """Return ``(search_id, place, id_col, score)`` for each query's top ``k`` documents by BM25.

    ``index`` is a materialized table of ``(word, id_col, occurrences, length)``, and ``query_terms`` has
    distinct ``(search_id, word)`` rows. Scores are compared at nine decimal places, with ties broken by id.
    """
    num_docs, total_words = index.agg(
        F.count_distinct(id_col), F.sum("occurrences")
    ).first()
    doc_freqs = index.groupBy("word").agg(F.count("*").alias("holders"))
    idf = F.log1p((num_docs - F.col("holders") + 0.5) / (F.col("holders") + 0.5)).alias(
        "rarity"
    )
    term_idfs = salted_join(
        query_terms, doc_freqs, ["word"], "holders", "search_id"
    ).select("search_id", "word", idf)
    hits = many_to_many_join(
        index, materialize(term_idfs, "terms"), ["word"], id_col, "search_id"
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") * num_docs / F.lit(total_words)
    )
    score = F.sum(
        F.col("rarity")
        * (BM25_K1 + 1)
        * F.col("occurrences")
        / (F.col("occurrences") + length_norm)
    )
    scored = hits.groupBy("search_id", id_col).agg(score.alias("score"))
    top_docs = top_k_per_group(
        scored,
        ["search_id"],
        [F.round("score", 9).desc(), id_col],
        k,
        "place",
        ties=False,
    )
    return top_docs.select("search_id", "place", id_col, "score")
