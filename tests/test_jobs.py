"""Tests for batch job output and rerun behavior. All input data is synthetic."""

import csv
import io
import json

import pytest

from tallymill import cli
from tallymill.jobs import articles, meters, news
from tallymill.plans import meters as meter_plans
from tallymill.plans import news as news_plans
from tallymill.queries import news_sql
from tallymill.sources.tables import load_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    read_output_text,
)

STORY_TEXT = "one two three four five six seven eight nine ten"


@pytest.fixture
def folder_of(tmp_path):
    def write_files(files, dir_name="in"):
        for path, content in files.items():
            target = tmp_path / dir_name / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return str(tmp_path / dir_name)

    return write_files


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_meter_report(spark, folder_of, out):
    header = ";".join(meter_plans.FILE_COLUMNS)
    lines = [
        header,
        "1;d;t;1;5;ERR;2;0;0;0",
        "1;d;t;3;5;ERR;x;0;0;0;extra",
        "1;d;t;9;9;9;9;0;0;?",
        "",
    ]
    source = folder_of({"a.txt": "\r\n".join(lines)})
    folder_of({"notes.txt": "mine"}, "out")
    for _ in range(2):
        meters.run_meter_report(spark, source, str(out))
    assert read_output_text(out / "extents").splitlines() == [
        "Global_active_power: Min: 1.0, Max: 3.0, Count: 2",
        "Global_reactive_power: Min: 5.0, Max: 5.0, Count: 2",
        "Voltage: Min: null, Max: null, Count: 0",
        "Global_intensity: Min: 2.0, Max: 2.0, Count: 1",
    ]
    assert read_output_text(out / "moments").startswith(
        f"Global_active_power: Mean: 2.0, Std Dev: {2**0.5}\n"
    )
    assert sorted(read_output_text(out / "scaled").splitlines()) == [
        "0.0,0.5,,0.5",
        "1.0,0.5,,",
    ]
    assert (out / "notes.txt").read_text() == "mine"


def test_article_report(spark, folder_of, out):
    lines = [
        "title,content,postexcerpt,author,date",
        'SpaceX,"b a\nb",aerospace,Ann,"March 5, 2021"',
        'Moon,b,space,,"March 5, 2021"',
        "Moon,c,,Ann,soon",
    ]
    articles.run_article_report(spark, folder_of({"a.csv": "\n".join(lines)}), str(out))
    assert read_output_text(out / "title_total") == "moon 2\nspacex 1\n"
    assert (
        read_output_text(out / "content_daily")
        == "1970-01-01 c 1\n2021-03-05 b 3\n2021-03-05 a 1\n"
    )
    assert (
        read_output_text(out / "day_share") == "1970-01-01 33.33%\n2021-03-05 66.67%\n"
    )
    expected_shares = [
        "1970-01-01 Ann 100.00%",
        "2021-03-05 None 50.00%",
        "2021-03-05 Ann 50.00%",
    ]
    assert read_output_text(out / "author_share").splitlines() == expected_shares
    (match,) = map(json.loads, read_output_text(out / "keyword_matches").splitlines())
    assert (match["title"], match["content"], match["publish_day"]) == (
        "SpaceX",
        "b a\nb",
        "2021-03-05",
    )


def shard(slot_count, *story_ids):
    header = ",".join(["IDLink", *(f"TS{slot}" for slot in range(1, slot_count + 1))])
    return "\n".join(
        [
            header,
            *(",".join([str(story_id), *["3"] * slot_count]) for story_id in story_ids),
        ]
    )


def test_news_report_from_flat_shards(spark, folder_of, out):
    story_lines = [
        ",".join(news_plans.FILE_COLUMNS),
        '1,"The, the the",x,S,t,2024-01-01 10:00:00,0.5,',
        "2,The U.S.,x,S,u,2024-01-02 10:00:00,0.25,1",
    ]
    source = folder_of(
        {
            "stories/all.csv": "\n".join(story_lines),
            "popularity/friends_t.csv": shard(72, 1, 1),
            "popularity/friends_u.csv": shard(72, 2),
        }
    )
    first_run, second_run = (
        collect_sorted_rows(news.run_news_report(spark, source, str(out)))
        for _ in range(2)
    )
    assert first_run == second_run and ("popularity_daily", "friends", 3) in first_run
    matrix = read_output_text(out / "cooccurrence/text_field=title/topic=t")
    assert matrix == "word1_word2,The,the\nThe,2,1\nthe,1,1\n"
    daily_lines = read_output_text(
        out / "popularity_daily/platform=friends"
    ).splitlines()
    assert set(daily_lines) == {"id_link,day_1", "1,3.0", "2,3.0"}
    top_word_lines = read_output_text(
        out / "top_word_by_day/text_field=title"
    ).splitlines()
    assert top_word_lines[1:] == [
        "2024-01-02,The,1,1",
        "2024-01-02,US,1,1",
        "2024-01-01,the,2,1",
    ]


def test_news_report_distinguishes_empty_topic_from_null(spark, folder_of, out):
    story_lines = [
        f"{n},Word,word,S,{topic},2024-01-01 10:00:00,0.5,"
        for n, topic in enumerate(['""', "", "a"])
    ]
    header = ",".join(news_plans.FILE_COLUMNS)
    source = folder_of(
        {
            "stories/all.csv": "\n".join([header, *story_lines]),
            "popularity/friends_a.csv": shard(72, 1),
        }
    )
    counts = collect_sorted_rows(news.run_news_report(spark, source, str(out)))
    expected_matrices = [
        (f"cooccurrence_{field}", topic, 1)
        for field in ("headline", "title")
        for topic in ("", "a")
    ]
    assert [
        row for row in counts if row[0].startswith("cooccurrence")
    ] == expected_matrices
    assert ("sentiment", "all", 3) in counts
    assert (
        read_output_text(out / "cooccurrence/text_field=title/topic=%22%22")
        == "word1_word2,Word\nWord,3\n"
    )


def test_incomplete_slot_buckets_are_rejected(spark, folder_of, out):
    series_df = news.read_shards(spark, folder_of({"friends_t.csv": shard(6, 1)}))
    assert_same_rows(
        news.write_hourly_popularity(series_df, str(out)), [("friends", 1, 3.0, 3.0)]
    )
    with pytest.raises(ValueError):
        news.write_daily_popularity(series_df, str(out))


def test_word_counts_are_written_most_frequent_first(spark, awkward_tables, out):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stories_df = load_table(spark, awkward_tables, "topic_news")
        counts_df = news.write_word_counts(
            news_plans.count_words_by_field(stories_df), str(out)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    records = csv.reader(
        io.StringIO(read_output_text(out / "word_count/text_field=title"))
    )
    written = [(-int(count), word) for word, count in records if count != "word_count"]
    title_counts = counts_df.filter("text_field = 'title'").collect()
    assert written == sorted((-row.word_count, row.word) for row in title_counts)


def test_monthly_word_counts_resume_without_double_counting(spark, awkward_tables, out):
    stories_df = load_table(spark, awkward_tables, "topic_news")
    news.merge_monthly_word_counts(
        stories_df.filter("year(collected_at) = 2023"), str(out)
    )
    merged_df = news.merge_monthly_word_counts(stories_df, str(out))
    assert_matches_sql(merged_df, news_sql.MERGED_WORD_COUNTS, awkward_tables)
    assert news.word_count_table(spark, str(out)).loads() == [
        202312,
        202401,
        202402,
        202403,
        202404,
    ]


def test_archive_extract_with_custom_tag_names(spark, folder_of, out):
    record = b'<ITEM PART="TEST" NEWID="1"><TITLE>A, \xffB</TITLE><BODY> x-1\n y&#3;</BODY></ITEM>'
    arguments = ["--record-tag", "ITEM", "--split-attribute", "PART"]
    cli.main(["archive-extract", folder_of({"a.sgm": record}), str(out), *arguments])
    assert (
        read_output_text(out / "documents")
        == 'New_ID,Old_ID,Train_Test,Title,Body\n1,,TEST,"A, B",x   y \n'
    )


DOCUMENT_CSV = f"a,b,c,d,e\n1,,,,{STORY_TEXT}\n2,,,,{STORY_TEXT}\n3,,,,\n4,,,,\n5,,,,no such words here\n"
DOCUMENT_CSV += f",,,,{STORY_TEXT}\n2,,,,{STORY_TEXT}\n"
TAGGED_DOCUMENTS = "".join(
    f'<REC NEWID="{n}"><BODY>{STORY_TEXT if n < 3 else ""}</REC>' for n in range(1, 5)
)
TAGGED_DOCUMENTS += f"<REC><BODY>{STORY_TEXT}</REC>"


def test_cli_lists_and_runs_queries(spark, stored_tables, out, capsys):
    cli.main(["list"])
    assert "column_extents: Give the minimum" in capsys.readouterr().out
    cli.main(["query", "column_extents", stored_tables, "--output", str(out)])
    assert spark.read.parquet(str(out)).count() == 4
