"""Test queries against small hand-computed examples, and check row order for queries that guarantee it."""

import math
from datetime import date, datetime

import pytest

from tallymill.queries import articles, meters, news, popularity
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return query(spark, str(tmp_path))

    return run_query


def make_timestamp(day=1, minute=0):
    return datetime(2024, 1, day, 10, minute)


def make_story(
    id_link,
    title=None,
    headline=None,
    source=None,
    topic=None,
    published=None,
    sentiment=None,
):
    return (
        id_link,
        title,
        headline,
        source,
        topic,
        published,
        sentiment,
        None,
        make_timestamp(),
    )


@pytest.mark.parametrize(
    "query, order",
    [
        (articles.sort_by_count, lambda row: (-row.word_count, row.word)),
        (
            articles.sort_multi_key,
            lambda row: (row.publish_day, -row.word_count, row.word),
        ),
        (
            news.top_word_by_day,
            lambda row: (-int((row.publish_day or "0").replace("-", "")), row.word),
        ),
    ],
    ids=["count", "day and count", "newest day"],
)
def test_rows_are_sorted_across_partitions(
    spark, stored_tables, uncoalesced, query, order
):
    partitions = query(spark, stored_tables).rdd.glom().collect()
    rows = [row for partition in partitions for row in partition]
    assert sum(map(bool, partitions)) > 1 and rows == sorted(rows, key=order)


def test_daily_energy_counts_each_minute_once(run):
    def make_reading(time, power, *sub_meterings):
        return 1, "2/1/2024", time, power, "0", "0", "0", *sub_meterings

    rows = [
        make_reading("10:00:00", "1.2", "1", "2", "3"),
        make_reading("10:00:30", "2.4", "3", "2", "1"),
    ]
    rows += [
        make_reading("10:01:00", "0.6", "0", "0", "4"),
        make_reading("10:02:00", "?", "9", "9", "9"),
    ]
    expected = [(1, date(2024, 1, 2), 2, 40.0, 2.0, 2.0, 6.0, 30.0)]
    assert_same_rows(run(meters.meter_daily_energy, meter_readings=rows), expected)


SYNDICATED_STORIES = [
    make_story(
        1, headline="Rates rise", source="A", published=make_timestamp(minute=0)
    ),
    make_story(
        2, headline="Rates,  rise!", source="B", published=make_timestamp(minute=30)
    ),
    make_story(
        3, headline="Rates rise", source="B", published=make_timestamp(minute=50)
    ),
    make_story(4, headline="Oil falls", source="B", published=make_timestamp(minute=5)),
    make_story(
        5, headline="Oil falls", source="C", published=make_timestamp(minute=15)
    ),
    make_story(6, headline="Only here", source="A", published=make_timestamp()),
    make_story(7, headline="Only here", source="A", published=make_timestamp()),
    make_story(8, headline="1", source="A", published=make_timestamp()),
    make_story(9, headline="2", source="C", published=make_timestamp()),
]


def test_syndication_requires_two_sources_and_nonempty_normalized_headline(run):
    expected = [
        ("Rates rise", 2, 3, make_timestamp(minute=0), make_timestamp(minute=50)),
        ("Oil falls", 2, 2, make_timestamp(minute=5), make_timestamp(minute=15)),
    ]
    assert_same_rows(
        run(news.news_syndication, topic_news=SYNDICATED_STORIES), expected
    )


def test_scoops_use_earliest_publish_time_per_source(run):
    expected = [("A", 1, 1, 0.0), ("B", 2, 1, 15.0), ("C", 1, 0, 10.0)]
    assert_same_rows(run(news.news_scoops, topic_news=SYNDICATED_STORIES), expected)


def test_association_rules_require_at_least_50_percent_confidence(run):
    titles = ["oil price"] * 3 + ["oil"] + ["price"] * 4 + ["gas", "coal"]
    rules_df = run(
        news.title_association_rules,
        topic_news=[make_story(i, title) for i, title in enumerate(titles)],
    )
    assert_same_rows(rules_df, [("oil", "price", 3, 3 / 4, (3 / 4) / (7 / 10))])


def test_trending_words_use_previous_seven_days_as_baseline(run):
    headlines_by_day = {
        1: "old " * 2,
        2: "usual " * 2,
        8: "usual usual new",
        9: "old new usual " * 3 + "new rare",
    }
    rows = [
        make_story(day, headline=headline, published=make_timestamp(day))
        for day, headline in headlines_by_day.items()
    ]
    expected = [
        (date(2024, 1, 9), 1, "new", 4, 1, 4 / (1 / 7 + 1)),
        (date(2024, 1, 9), 2, "old", 3, 0, 3.0),
    ]
    assert_same_rows(run(news.news_trending_words, topic_news=rows), expected)


def test_half_life_ends_at_first_slot_reaching_half_of_final_popularity(run):
    rows = [
        (i, "friends", "t", *[4.0] * (slot - 1), 5.0, *[10.0] * (144 - slot))
        for i, slot in enumerate([3, 6, 18])
    ]
    rows.append((9, "friends", "t", *[0.0] * 144))
    assert_same_rows(
        run(popularity.popularity_half_life, popularity=rows),
        [("friends", "t", 3, 3.0, 2.0, 6.0)],
    )


def test_scorecard_counts_max_final_popularity_once_per_story_and_platform(run):
    stories = [
        make_story(1, source="Post1", topic="t", sentiment=0.5),
        make_story(1, source="Post2", topic="u", sentiment=0.25),
    ]
    stories += [make_story(2, source="Post", topic="t"), make_story(3, source="Mail")]
    final_values = [
        (1, "friends", 5.0),
        (1, "friends", 7.0),
        (1, "circles", 2.0),
        (2, "friends", -1.0),
    ]
    popularity_rows = [
        (id_link, platform, "t", *[final_value] * 144)
        for id_link, platform, final_value in final_values
    ]
    scorecard_df = run(
        popularity.news_source_scorecard, topic_news=stories, popularity=popularity_rows
    )
    assert_same_rows(
        scorecard_df, [("Post", 2, 2, 0.375, 9.0), ("Mail", 1, 0, None, 0.0)]
    )


def test_keywords_are_ranked_by_tfidf(run):
    contents = ["the moon Moon mars", "the mars", "the", None]
    keywords_df = run(
        articles.article_keywords_tfidf,
        articles=[(i, None, text) for i, text in enumerate(contents)],
    )
    expected = [
        (0, 1, "moon", 2 * math.log(3)),
        (0, 2, "mars", math.log(1.5)),
        (0, 3, "the", 0.0),
    ]
    assert_same_rows(
        keywords_df,
        [
            *expected,
            (1, 1, "mars", math.log(1.5)),
            (1, 2, "the", 0.0),
            (2, 1, "the", 0.0),
        ],
    )
