"""PLSA topic model: each document is a mixture of topics (themes) plus a shared background distribution.

The model is fitted by expectation maximization (Hofmann, 1999; Zhai et al., 2004) until the likelihood
converges. Document mixtures and word weights are both DataFrames, so the vocabulary is not truncated.
Mixtures are initialized by clustering on the principal axes of co-occurrence. This converges in a few
iterations, whereas random initialization takes dozens and often merges two topics.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.models import kmeans
from tallymill.models.blocks import Block, Outcome
from tallymill.models.word_space import Corpus
from tallymill.operators.ranking import top_k_per_group
from tallymill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BACKGROUND_SHARE = 0.7
# Additive smoothing for each document's per-topic word count, so that no topic gets zero probability.
WORD_PSEUDOCOUNT = 0.1
# Stop when an iteration improves the mean log-likelihood per word by less than this.
TOLERANCE = 2e-3
TOP_WORD_COUNT = 10


def _init_topic_mixtures(corpus: Corpus, count: int) -> DataFrame:
    """Initialize each document's mixture with most of the weight on the topic of its k-means cluster."""
    points_df = corpus.directions(count, by_strength=False)[0].withColumnRenamed(
        "vector", "point"
    )
    centers = [center for center, _ in kmeans.fit_kmeans(points_df, count)]
    cluster = (
        kmeans.find_nearest_center(centers)
        if centers
        else F.pmod(F.hash("point"), F.lit(count))
    )
    mixture = F.array(
        *(
            F.when(F.col("cluster") == topic, 0.98).otherwise(0) + 0.02 / count
            for topic in range(count)
        )
    )
    return points_df.withColumn("cluster", cluster).select(
        "row", "cells", mixture.alias("vector")
    )


def _init_word_topic_counts(block: Block) -> Outcome:
    """Allocate word counts to topics in proportion to document mixtures. ``figures`` holds the topic sizes."""
    word_topic_counts = block.by_column(block.values, block.row_vectors)
    return Outcome(word_topic_counts, word_topic_counts.sum(axis=0), block.row_vectors)


def _run_em_step(block: Block, theme_sizes: np.ndarray, size: int) -> Outcome:
    """Update the document mixtures, then the expected count of each word in each topic.

    ``figures`` holds the new topic sizes, followed by the log-likelihood before the update.
    """
    word_weights = (1 - BACKGROUND_SHARE) * block.column_vectors / theme_sizes

    def compute_word_probs(mixtures: np.ndarray) -> np.ndarray:
        topic_terms = (
            mixture[block.rows] * weight[block.columns]
            for mixture, weight in zip(mixtures.T, word_weights.T)
        )
        return sum(topic_terms, (BACKGROUND_SHARE * block.totals / size)[block.columns])

    prev_probs = compute_word_probs(block.row_vectors)
    doc_topic_counts = (
        block.row_vectors * block.by_row(block.values / prev_probs, word_weights)
        + WORD_PSEUDOCOUNT
    )
    mixtures = doc_topic_counts / doc_topic_counts.sum(axis=1, keepdims=True)
    word_topic_counts = word_weights * block.by_column(
        block.values / compute_word_probs(mixtures), mixtures
    )
    return Outcome(
        word_topic_counts,
        [*word_topic_counts.sum(axis=0), block.values @ np.log(prev_probs)],
        mixtures,
    )


def _fit_topic_model(
    corpus: Corpus, count: int, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's topic mixture, and each word's ``total`` and probability under each topic."""
    mixtures_df = _init_topic_mixtures(corpus, count)
    state = corpus.sweep(_init_word_topic_counts, rows=mixtures_df)
    log_likelihood = -math.inf
    if not corpus.size:
        return mixtures_df, state.table()
    while True:
        theme_sizes = np.where(state.figures[:count] > 0, state.figures[:count], 1)
        next_state = corpus.sweep(
            partial(_run_em_step, theme_sizes=theme_sizes, size=size), state
        )
        log_likelihood, prev_log_likelihood = (
            next_state.figures[-1] / size,
            log_likelihood,
        )
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            return corpus.row_table(
                lambda block: block.row_vectors, next_state
            ), state.table(np.diag(1 / theme_sizes))
        state = next_state


def _get_top_words(word_probs_df: DataFrame, count: int, size: int) -> list[str]:
    exploded_df = word_probs_df.select(
        "column", "total", F.posexplode("vector").alias("theme", "share")
    )
    kl_term = F.col("share") * F.log(F.col("share") * size / F.col("total"))
    top_words_df = top_k_per_group(
        exploded_df,
        ["theme"],
        [kl_term.desc(), "column"],
        TOP_WORD_COUNT,
        "place",
        ties=False,
    )
    ranked_rows = sorted(top_words_df.select("place", "theme", "column").collect())
    return [
        " ".join(row.column for row in ranked_rows if row.theme == topic)
        for topic in range(count)
    ]


def infer_topic_mixtures(
    df: DataFrame, id_col: str, words: Column, count: int
) -> DataFrame:
    """Return ``(id_col, theme_no, weight, leading_words)`` for each document and topic.

    A document's weights sum to 1, and rows with the same id are averaged. ``leading_words`` lists
    the words that best distinguish the topic from the corpus. Rows with no words are dropped.
    """
    with Corpus(df, words, [id_col]) as corpus:
        size = corpus.cells.agg(F.sum("value")).first()[0] or 1
        mixtures_df, word_probs_df = _fit_topic_model(corpus, count, size)
    labels = F.lit(_get_top_words(word_probs_df, count, size))
    return (
        mixtures_df.join(corpus.documents, "row")
        .select(id_col, F.posexplode("vector").alias("theme", "weight"))
        .groupBy(id_col, (F.col("theme") + 1).alias("theme_no"))
        .agg(F.avg("weight").alias("weight"))
        .withColumn("leading_words", F.element_at(labels, F.col("theme_no")))
    )
