"""Approximate queries stay within their stated error bounds of the exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallymill.operators import sketches
from tallymill.plans import meters as meter_plans
from tallymill.plans.articles import with_publish_day
from tallymill.queries import articles, duplicates, meters
from tallymill.sources.tables import load_table


@pytest.fixture(params=["training_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def article_words(spark, tables):
    rows = with_publish_day(load_table(spark, tables, "articles")).collect()
    return [
        (row, re.findall("[a-z0-9_]+", (row.content or "").lower())) for row in rows
    ]


def runs(words, size):
    return list(zip(*(words[offset:] for offset in range(size))))


def test_quantiles(spark, tables):
    cleaned = meter_plans.clean_readings(
        load_table(spark, tables, "meter_readings")
    ).toArrow()
    values = {
        name: sorted(cleaned[name].drop_null().to_pylist())
        for name in meter_plans.MEASURES
    }
    rows = meters.approx_meter_quantiles(spark, tables).collect()
    assert len(rows) == 28
    for measure, pct, count, estimate in rows:
        min_rank = bisect_left(values[measure], estimate) + 1
        max_rank = bisect_right(values[measure], estimate)
        assert count == len(values[measure]) and min_rank <= max_rank
        assert (
            min_rank - 0.001 * count - 1
            <= count * pct / 100
            <= max_rank + 0.001 * count + 1
        )


def test_vocabulary_by_period(spark, tables, article_words):
    words_by_period = defaultdict(list)
    for row, words in article_words:
        for period in (
            (str(row.publish_day), str(row.publish_day)[:7], "all") if words else ()
        ):
            words_by_period[period] += words
    rows = articles.approx_vocabulary_by_period(spark, tables).collect()
    assert sorted(row.period for row in rows) == sorted(words_by_period)
    for period, total, distinct in rows:
        assert total == len(words_by_period[period])
        assert distinct == pytest.approx(
            len(set(words_by_period[period])), rel=0.03, abs=1
        )


def test_shingle_counts(spark, tables):
    bodies = (
        load_table(spark, tables, "wire_documents")
        .toArrow()["body"]
        .drop_null()
        .to_pylist()
    )
    rows = duplicates.approx_shingle_count(spark, tables).collect()
    assert sorted(row.shingle_size for row in rows) == [1, 2, 3, 4, 5]
    for size, document_count, total, distinct in rows:
        shingles = [runs(re.findall("[A-Za-z+]+", body), size) for body in bodies]
        assert (document_count, total) == (
            sum(map(bool, shingles)),
            sum(map(len, shingles)),
        )
        assert distinct == pytest.approx(len(set().union(*shingles)), rel=0.03, abs=1)


def assert_heavy_hitters(rows, counts, total):
    assert {word for word, n in counts.items() if 1000 * n >= total} <= {
        row.word for row in rows
    }
    for word, word_total, estimate in rows:
        assert word_total == total and counts[word] >= 0.0008 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total


def test_frequent_words(spark, tables, article_words):
    counts = Counter(word for _, words in article_words for word in words)
    assert_heavy_hitters(
        articles.approx_frequent_words(spark, tables).collect(), counts, counts.total()
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    word = F.when(id_col % 1000 == 0, "just").when(id_col % 1300 == 1, "short")
    df = spark.range(1_000_000).select(
        F.array(word.otherwise(id_col.cast("string"))).alias("w")
    )
    rows = sketches.find_heavy_hitters(
        df, F.col("w"), share=0.001, error=0.0002
    ).collect()
    assert_heavy_hitters(rows, Counter(just=1000, short=770), 1_000_000)


def test_similar_articles(spark, tables, article_words):
    shingle_sets = defaultdict(set)
    for row, words in article_words:
        shingle_sets[row.article_id].update(runs(words, 3))
    exact_jaccard = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(
            sorted(key for key in shingle_sets if shingle_sets[key]), 2
        )
    }
    rows = articles.approx_similar_articles(spark, tables).collect()
    estimates = {(a, b): estimate for a, b, estimate in rows}
    assert len(estimates) == len(rows) > 0
    assert {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.8
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact_jaccard[pair] >= 0.4 and abs(estimate - exact_jaccard[pair]) <= (
            0 if exact_jaccard[pair] == 1 else 0.2
        )
