"""Check joins, ranks, medians and statistics against brute-force results, including skewed keys."""

import random
import statistics as exact
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallymill.operators import cleaning, combine, ranking, skew, statistics
from tallymill.operators.intervals import join_stretches
from tallymill.operators.medians import describe_groups
from tallymill.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows


def generate_skewed_rows(count, seed):
    rng = random.Random(seed)
    return [
        (row_id, rng.choice([0, rng.randrange(60), None])) for row_id in range(count)
    ]


def get_max_task_row_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = create_local_df(spark, generate_skewed_rows(900, 1), "id int, key int")
    lookup_df = df.filter("key < 50").groupBy("key").count()
    joined_df = skew.salted_join(df, lookup_df, ["key"], "count", "id", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark, as_if_large):
    left_df = create_local_df(spark, generate_skewed_rows(500, 1), "a int, key int")
    right_df = create_local_df(spark, generate_skewed_rows(400, 2), "b int, key int")
    joined_df = skew.tiled_join(left_df, right_df, ["key"], "a", "b")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert get_max_task_row_fraction(joined_df) < 0.45


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    words = sorted(
        {f"{random.Random(n).random():.4f}" for n in range(500)} | {"￮", "🚀", "Z"}
    )
    df = create_local_df(spark, [(word,) for word in reversed(words)], "word string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df, count = ranking.with_global_row_number(df, ["word"], "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert count == len(words) and len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df, [(word, row_number) for row_number, word in enumerate(words)]
    )


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group_keeps_ties(spark, k):
    rows = [(row_id % 2 or None, row_id, row_id // 6) for row_id in range(4000)]
    df = create_local_df(spark, rows, "group int, id int, score int")
    scores = {
        key: sorted((s for g, _, s in rows if g == key), reverse=True)
        for key in (1, None)
    }
    ranked_rows = [(*row, scores[row[0]].index(row[2]) + 1) for row in rows]
    top_k_df = ranking.top_k_per_group(df, ["group"], [F.desc("score")], k, "rank")
    assert_same_rows(top_k_df, [row for row in ranked_rows if row[3] <= k])


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        size: [
            rng.choice([0.0, 1.0, 1 + rng.random() / 1e4, rng.gauss(0, 50)])
            for _ in range(size)
        ]
        for size in [*range(1, 40), 2000, 2001]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(spark, [*rows, (None, 1.0), (0, None)], "key int, x double")
    expected = [
        (k, len(v), exact.fmean(v), exact.median(v), max(v)) for k, v in groups.items()
    ]
    assert_same_rows(describe_groups(df, ["key"], "x"), expected)


def test_intervals_merge_across_days_in_any_order(spark):
    start = datetime(2024, 3, 8, 23, 50)
    gap = timedelta(minutes=5)
    contiguous_times = [start + step * gap for step in range(900)]
    isolated_time = contiguous_times[-1] + gap + timedelta(seconds=1)
    late_times = [
        start + timedelta(days=1, hours=12, seconds=7),
        isolated_time,
        start - gap,
    ]
    schema = "key int, started_at timestamp_ntz, ended_at timestamp_ntz, n bigint"
    initial_df, late_df = (
        create_local_df(spark, [(1, t, t, 1) for t in batch], schema)
        for batch in (contiguous_times, late_times)
    )
    merged_df = join_stretches(
        join_stretches(initial_df, "key", "n", gap).union(late_df), "key", "n", gap
    )
    assert_same_rows(
        merged_df,
        [
            (1, start - gap, contiguous_times[-1], 902),
            (1, isolated_time, isolated_time, 1),
        ],
    )


def test_drops_rows_with_missing_value_in_any_column(spark):
    rows = [("1", "a"), ("2", " ? "), ("?", "d"), ("9", "?"), ("9", ""), ("9", None)]
    assert_same_rows(
        cleaning.drop_incomplete(create_local_df(spark, rows, "x string, n string")),
        rows[:2],
    )


def test_statistics_handle_constant_and_all_null_measures(spark):
    rows = [(1.0, 0.1, None), (2.0, 0.1, None), (3.0, None, None)]
    df = create_local_df(spark, rows, "a double, b double, c double")
    measures = ["a", "b", "c"]
    assert_same_rows(
        statistics.profile_measures(df, measures),
        [
            ("a", 1.0, 3.0, 3, 2.0, 1.0),
            ("b", 0.1, 0.1, 2, 0.1, 0.0),
            ("c", None, None, 0, None, None),
        ],
    )
    expected_scaled = [(0.0, 0.5, None), (0.5, 0.5, None), (1.0, None, None)]
    assert_same_rows(statistics.minmax_normalize(df, measures), expected_scaled)
    expected_correlations = [
        ("a", "b", 2, None),
        ("a", "c", 0, None),
        ("b", "c", 0, None),
    ]
    assert_same_rows(
        statistics.compute_correlations(df, measures), expected_correlations
    )
    assert_same_rows(
        statistics.find_outliers(df, measures, 0.5), [("a", 1.0, -1.0), ("a", 3.0, 1.0)]
    )


def test_group_totals_include_null_members(spark, as_if_large):
    rows = [(1, name) for name in [*"aabcdefg", None]] + [(2, "b")]
    df = create_local_df(spark, rows, "day int, author string")
    totals_df = combine.with_group_totals(df, "day", "author", "n", "total")
    assert_same_rows(
        totals_df, [(*key, n, {1: 9, 2: 1}[key[0]]) for key, n in Counter(rows).items()]
    )


def test_union_shards_matches_columns_by_position_and_keeps_duplicates(spark):
    shards = [
        create_local_df(spark, [(1,)], "a int"),
        create_local_df(spark, [(1,), (2,)], "b int"),
    ]
    assert_same_rows(combine.union_shards(shards), [(1,), (1,), (2,)])
