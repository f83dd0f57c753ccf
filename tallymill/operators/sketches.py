"""Approximate aggregations using mergeable sketches, which shuffle kilobytes instead of all values.

A large scan produces hundreds of thousands of sketches, too many for one task, so every function
here merges them in two stages.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.shingles import hashed_shingles
from tallymill.operators.statistics import summarize

# 2^15 registers give a distinct count a standard error of 0.6%.
HLL_PRECISION = 15
# A quantile sketch of this size has a rank error of about 0.02% at 99% confidence.
KLL_SIZE = 16_384
MERGE_GROUPS = 64
PARTITIONS_PER_MERGE_BLOCK = 8


def _assign_merge_group() -> Column:
    return (
        F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE_BLOCK) % MERGE_GROUPS
    ).alias("part")


def _build_hll_sketch(value: Column | str) -> Column:
    return F.hll_sketch_agg(value, HLL_PRECISION).alias("sketch")


def _estimate_distinct_count() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def estimate_percentiles(
    df: DataFrame, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(measure, pct, value_count, estimate)``, where each estimate is an observed value."""
    partial_sketches = summarize(
        df.select(*measures, _assign_merge_group()),
        measures,
        lambda value: [
            F.count(value).alias("count"),
            F.kll_sketch_agg_double(value, KLL_SIZE).alias("sketch"),
        ],
        by=["part"],
    )
    merged = (
        partial_sketches.filter(F.col("count") > 0)
        .groupBy("measure")
        .agg(
            F.sum("count").alias("value_count"),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    percentile_rows = F.inline(F.arrays_zip(F.lit(list(percentiles)), estimates)).alias(
        "pct", "estimate"
    )
    return merged.select("*", percentile_rows).select(
        "measure", "pct", "value_count", "estimate"
    )


def estimate_vocabulary_by_period(
    df: DataFrame, words: Column, key: str, periods: Column
) -> DataFrame:
    """Return ``(period, word_total, distinct_words)`` for every period with at least one word.

    Words are sketched once per ``key``. ``periods`` lists the periods that a key belongs to, and
    their estimates come from merging those sketches, which avoids rescanning the text.
    """
    occurrences = df.select(key, _assign_merge_group(), F.explode(words).alias("word"))
    sketches = occurrences.groupBy(key, "part").agg(
        F.count("*").alias("total"), _build_hll_sketch(F.xxhash64("word"))
    )
    return (
        sketches.select(F.explode(periods).alias("period"), "total", "sketch")
        .groupBy("period")
        .agg(
            F.sum("total").alias("word_total"),
            _estimate_distinct_count().alias("distinct_words"),
        )
    )


def estimate_shingle_counts(
    df: DataFrame, words: Column, sizes: Sequence[int]
) -> DataFrame:
    """Count documents with shingles, total shingles and approximate distinct shingles per size."""
    shingles_by_size = (
        F.struct(
            F.lit(size).alias("shingle_size"),
            hashed_shingles(F.col("words"), size).alias("hashes"),
        )
        for size in sizes
    )
    shingles = (
        df.select(words.alias("words"))
        .select(F.inline(F.array(*shingles_by_size)))
        .select("shingle_size", F.posexplode("hashes").alias("start", "hash"))
    )
    all_sizes = df.sparkSession.range(1).select(
        F.explode(F.lit(list(sizes))).alias("shingle_size")
    )
    return (
        shingles.unionByName(all_sizes, allowMissingColumns=True)
        .select("*", _assign_merge_group())
        .groupBy("shingle_size", "part")
        .agg(
            F.count_if(F.col("start") == 0).alias("documents"),
            F.count("hash").alias("shingles"),
            _build_hll_sketch("hash"),
        )
        .groupBy("shingle_size")
        .agg(
            F.sum("documents").alias("document_count"),
            F.sum("shingles").alias("shingle_total"),
            _estimate_distinct_count().alias("distinct_shingles"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, words: Column, share: float, error: float
) -> DataFrame:
    """Return ``(word, word_total, estimated_count)`` for words with at least ``share`` of all occurrences.

    Every such word is reported, none below ``share - error`` is, and counts are off by less than
    ``error`` of the total. Each task builds a frequent-items sketch whose size depends only on
    ``error``.
    """
    # The sketch overcounts by at most 3.5 * total / num_counters.
    num_counters = math.ceil(3.5 / error)
    occurrences = df.select(_assign_merge_group(), F.explode(words).alias("word"))
    partial_sketches = occurrences.groupBy("part").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
    )
    # Group by a constant so empty input returns no rows; a global merge of zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("word_total"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_words = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (share - error))})"
    )
    return (
        merged.select(
            "word_total", F.inline(top_words).alias("word", "estimated_count")
        )
        .filter(F.col("estimated_count") / F.col("word_total") >= share)
        .select("word", "word_total", "estimated_count")
    )
