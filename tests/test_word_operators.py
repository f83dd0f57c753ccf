"""Check co-occurrence, frequent itemsets, keywords and word graphs against brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallymill.operators import cooccurrence, itemsets, vocabulary
from tallymill.operators.graph import WordGraph
from tallymill.plans import news
from tallymill.queries import articles, articles_sql, news_sql
from tallymill.queries import news as news_queries
from tallymill.sources.tables import load_table, create_local_df
from tests.helpers import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (news_queries.news_cooccurrence_job, news_sql.COOCCURRENCE),
        (news_queries.news_word_associations, news_sql.WORD_ASSOCIATIONS),
        (news_queries.frequent_word_sets, news_sql.FREQUENT_ITEMSETS),
        (news_queries.news_saved_search_matches, news_sql.SAVED_SEARCH_MATCHES),
        (articles.article_keywords_tfidf, articles_sql.TFIDF_KEYWORDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_without_broadcast(
    spark, awkward_tables, as_if_large, monkeypatch, query, statement
):
    monkeypatch.setattr(vocabulary, "INLINE_VOCABULARY_LIMIT", 3)
    assert_matches_sql(query(spark, awkward_tables), statement, awkward_tables)


def test_frequent_itemsets_respect_max_size_for_duplicated_long_text(spark):
    words = [f"w{i:02d}" for i in range(40)]
    df = create_local_df(
        spark, [(words,)] * 50 + [(["rare", *words[:2]],), (None,)], "w array<string>"
    )
    expected = [
        (" ".join(itemset), size, 51 if set(itemset) <= set(words[:2]) else 50)
        for size in (1, 2, 3)
        for itemset in combinations(words, size)
    ]
    assert_same_rows(itemsets.find_frequent_itemsets(df, F.col("w"), 2, 3), expected)


def test_pivot_matrix_is_case_sensitive(spark):
    rows = [("The", "The", 2), ("the", "the", 1)]
    matrix_df = cooccurrence.pivot_matrix(
        create_local_df(spark, rows, "word1 string, word2 string, pair_count int")
    )
    assert matrix_df.columns == ["word1_word2", "The", "the"]
    assert_same_rows(matrix_df, [("The", 2, 0), ("the", 0, 1)])


def test_pagerank_of_graph_with_hub(spark, as_if_large):
    rng = random.Random(5)
    weights = {("hub", f"w{n}"): rng.randint(1, 5) for n in range(30)} | {
        ("w1", "w2"): 9,
        ("x", "y"): 1,
    }
    edges = weights | {(b, a): weight for (a, b), weight in weights.items()}
    weighted_degree = Counter()
    degree = Counter(a for a, _ in edges)
    for (word, _), weight in edges.items():
        weighted_degree[word] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(3):
        contributions = [
            (b, scores[a] * weight / weighted_degree[a])
            for (a, b), weight in edges.items()
        ]
        scores = {
            w: 0.15 / len(scores) + 0.85 * sum(c for b, c in contributions if b == w)
            for w in scores
        }
    rows = [("t", *pair, weight) for pair, weight in weights.items()]
    graph = WordGraph(
        create_local_df(
            spark, rows, "t string, word1 string, word2 string, weight bigint"
        ),
        "t",
    )
    assert_same_rows(
        graph.rank(steps=3), [("t", w, degree[w], score) for w, score in scores.items()]
    )


def test_community_detection_recovers_planted_phrases_despite_common_words(spark):
    rng = random.Random(2)
    phrases = [
        ["oil", "price", "barrel", "crude"],
        ["bank", "rate", "cut", "loan"],
        ["chip", "fab", "wafer"],
    ]
    noise_words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    titles = [
        ["the", *rng.sample(noise_words, 4), *rng.sample(phrase, 3)]
        for phrase in phrases * 40
    ]
    titles += [["the", *rng.sample(noise_words, 6)] for _ in range(300)]
    rows = [
        (n, "markets", " ".join(title))
        for n, title in enumerate(titles + titles[-1:] * 200)
    ]
    rows += [(0, None, "oil chip"), (-1, "markets", None), (0, "markets", "Alone")]
    stories = create_local_df(spark, rows, "id_link int, topic string, title string")
    assignments = news.detect_word_communities(stories).collect()
    assert sorted(row.word for row in assignments) == sorted(
        {"alone", *(word for title in titles for word in title)}
    )
    communities = [
        {row.word for row in assignments if row.community == assignment.community}
        for assignment in assignments
    ]
    planted_words = {word for phrase in phrases for word in phrase}
    assert all(
        set(phrase) in [words & planted_words for words in communities]
        for phrase in phrases
    )
    assert {"alone"} in communities
    assert all(
        set(row.community.split()) <= words
        for row, words in zip(assignments, communities)
    )
    assert [row.community_size for row in assignments] == list(map(len, communities))


def test_each_topic_word_belongs_to_exactly_one_community(spark, stored_tables):
    stories = (
        load_table(spark, stored_tables, "topic_news")
        .select("topic", "title")
        .dropna()
        .collect()
    )
    words = {
        (topic, word)
        for topic, title in stories
        for word in re.sub("[^A-Za-z +]", "", title).lower().split()
    }
    assignments = news_queries.word_communities(spark, stored_tables).collect()
    assert sorted((row.topic, row.word) for row in assignments) == sorted(words)
    assert 8 < len({(row.topic, row.community) for row in assignments}) < len(words) / 8
