"""Tests for story version history, share timelines and near-duplicate diffs, using synthetic data."""

import random
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallymill.jobs.history import StoryHistory
from tallymill.operators import edits
from tallymill.plans import popularity
from tallymill.queries import duplicates, duplicates_sql
from tallymill.sources.tables import SCHEMAS, create_local_df
from tests.helpers import assert_same_rows, run_sql


def make_timestamp(hour, minute=0):
    return datetime(2024, 3, 10, hour, minute)


def create_stories_df(spark, *rows):
    full_rows = [
        (story_id, title, *[None] * 6, hour and make_timestamp(hour))
        for story_id, hour, title in rows
    ]
    return create_local_df(spark, full_rows, SCHEMAS["topic_news"])


def test_late_arriving_rows_update_adjacent_versions_atomically(
    spark, tmp_path, monkeypatch, as_if_large
):
    history = StoryHistory(spark, str(tmp_path))

    def read_versions():
        return history.versions().select(
            "id_link", "version_no", "valid_from", "valid_to", "title"
        )

    history.apply(
        7,
        create_stories_df(
            spark,
            (1, 1, "a"),
            (1, 3, "a"),
            (1, 5, "b"),
            (1, 6, "c"),
            (2, 1, None),
            (2, 2, None),
        ),
    )
    unchanged_row = (2, 1, make_timestamp(1), None, None)
    before = [
        (1, 1, make_timestamp(1), make_timestamp(5), "a"),
        (1, 2, make_timestamp(5), make_timestamp(6), "b"),
        (1, 3, make_timestamp(6), None, "c"),
        unchanged_row,
    ]
    late_df = create_stories_df(spark, (1, 2, "x"), (1, 5, "c"), (2, 2, None))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tallymill.sources.filesystem.create_marker", lambda *_: 1 / 0)
        history.apply(3, late_df)
    history.apply(7, late_df)
    assert_same_rows(read_versions(), before)

    history.apply(3, late_df)
    after = [
        (1, 1, make_timestamp(1), make_timestamp(2), "a"),
        (1, 2, make_timestamp(2), make_timestamp(3), "x"),
        (1, 3, make_timestamp(3), make_timestamp(5), "a"),
        (1, 4, make_timestamp(5), None, "c"),
    ]
    assert_same_rows(read_versions(), [*after, unchanged_row])
    assert_same_rows(
        history.as_of(make_timestamp(2, 30)).select("id_link", "title"),
        [(1, "x"), (2, None)],
    )
    assert (
        history.as_of(make_timestamp(0)).isEmpty()
        and history.as_of(make_timestamp(3)).filter("title = 'x'").isEmpty()
    )
    assert set(
        pq.read_table(next((tmp_path / "history").glob("*2_3_*")))[
            "id_link"
        ].to_pylist()
    ) == {1}
    with pytest.raises(ValueError):
        history.apply(9, create_stories_df(spark, (1, None, "no time")))


def test_shares_are_bucketed_by_slot_start_hour(spark):
    schema = "id_link bigint, platform string, topic string, " + ", ".join(
        f"ts{slot} double" for slot in range(1, 7)
    )
    counts = [(1, -1, 2, None, 1, 5, 5), (1, 1, 1, 3, 3, 3, 6), (2, 0, 0, 0, 4, 4, 4)]
    counts += [(3, 1, 9, 2, 2, 2, 2), (4, -1, -1, -1, -1, -1, -1)]
    series_df = create_local_df(
        spark, [(story_id, "p", "t", *slots) for story_id, *slots in counts], schema
    )
    publish_times = [
        (1, make_timestamp(1, 40)),
        (1, make_timestamp(9)),
        (1, None),
        (2, make_timestamp(1, 19)),
        (4, make_timestamp(1)),
    ]
    timeline_df = popularity.build_share_timeline(
        series_df,
        create_local_df(
            spark, publish_times, "id_link bigint, publish_date timestamp_ntz"
        ),
    )
    expected = [
        (make_timestamp(1), 1.0, 1),
        (make_timestamp(2), 6.0, 2),
        (make_timestamp(3), 3.0, 1),
        (None, 9.0, 1),
    ]
    assert_same_rows(timeline_df.drop("platform", "topic"), expected)


def assert_minimal_edits(old, new, removed, added):
    def drop_positions(words, positions):
        assert positions == sorted(set(positions) & set(range(1, len(words) + 1)))
        return [
            words[position - 1]
            for position in sorted(set(range(1, len(words) + 1)) - set(positions))
        ]

    lcs_lengths = [0] * (len(new) + 1)
    for old_word in old:
        previous_row = list(lcs_lengths)
        for j, new_word in enumerate(new, 1):
            lcs_lengths[j] = (
                previous_row[j - 1] + 1
                if old_word == new_word
                else max(previous_row[j], lcs_lengths[j - 1])
            )
    assert (
        drop_positions(old, removed) == drop_positions(new, added)
        and len(old) - len(removed) == lcs_lengths[-1]
    )


@pytest.mark.parametrize("strip_words", [5, 8_192])
def test_diff_sequences_returns_minimal_edits(monkeypatch, strip_words):
    monkeypatch.setattr(edits, "STRIP_WORDS", strip_words)
    rng = random.Random(1)
    for _ in range(400):
        old, new = (
            rng.choices("abcdefgh"[: rng.randrange(1, 9)], k=rng.randrange(40))
            for _ in range(2)
        )
        assert_minimal_edits(old, new, *edits.diff_sequences(old, new))


def test_diff_sequences_does_not_truncate_long_inputs():
    old = list(range(30_000))
    new = ["first", *(word for word in old if word % 3_000), "last"]
    assert edits.diff_sequences(old, new) == (
        list(range(1, 30_000, 3_000)),
        [1, len(new)],
    )


@pytest.mark.parametrize("tables", ["training_tables", "awkward_tables"])
def test_near_duplicates_are_diffed_against_lowest_id_candidate(
    spark, request, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    documents = pq.read_table(f"{data_dir}/wire_documents.parquet").to_pylist()
    words_by_id = {
        row["new_id"]: re.findall("[A-Za-z+]+", row["body"] or "") for row in documents
    }
    expected_pairs = run_sql(
        f"SELECT doc2, min(doc1) FROM ({duplicates_sql.SHINGLE_CANDIDATES}) GROUP BY doc2",
        data_dir,
    )
    rows = duplicates.near_duplicate_edits(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], zip(*expected_pairs.to_pydict().values())
    )
    assert any(row.removed_at for row in rows) and any(
        not row.removed_at for row in rows
    )
    for (
        duplicate_id,
        original_id,
        unchanged_count,
        removed_count,
        added_count,
        removed,
        added,
    ) in rows:
        assert_minimal_edits(
            words_by_id[original_id], words_by_id[duplicate_id], removed, added
        )
        assert (removed_count, added_count, unchanged_count) == (
            len(removed),
            len(added),
            len(words_by_id[duplicate_id]) - len(added),
        )
