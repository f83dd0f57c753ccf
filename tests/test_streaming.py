"""Check that streams recover from failures, replay batches idempotently and apply late-arriving rows."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.operators import bloom
from tallymill.operators.minhash import LinearHashes
from tallymill.plans.archive import summarize_files
from tallymill.queries import (
    archive_sql,
    articles_sql,
    duplicates_sql,
    meters_sql,
    news_sql,
)
from tallymill.queries import popularity_sql
from tallymill.sources import filesystem
from tallymill.sources.tables import SCHEMAS, load_table
from tallymill.streaming import duplicates, ingest, meters, news
from tallymill.streaming.runner import Schedule
from tests.awkward_tables import write_table
from tests.helpers import assert_matches_sql, assert_same_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run(spark, inbox, folder):
    def run_job(job, table_name):
        job(
            spark.readStream.schema(SCHEMAS[table_name]).parquet(f"{inbox}/*"), folder
        ).awaitTermination()

    return run_job


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a runner that fails a job after a table commits the batch but before the checkpoint does."""
    create_marker = filesystem.create_marker

    def create_marker_and_fail(*args):
        create_marker(*args)
        raise InterruptedError

    def run_with_failure(job):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(filesystem, "create_marker", create_marker_and_fail)
            job()

    return run_with_failure


@pytest.fixture
def run_in_halves(awkward_tables, inbox, run, stop_after_writing):
    def run_job(job, table_name, interrupt=True):
        rows = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
        pq.write_table(rows[len(rows) // 2 :], inbox / "later.parquet")
        if interrupt:
            stop_after_writing(partial(run, job, table_name))
        run(job, table_name)
        pq.write_table(rows[: len(rows) // 2], inbox / "earlier.parquet")
        run(job, table_name)

    return run_job


@pytest.mark.parametrize(
    "job, table, source, statement",
    [
        (
            meters.track_profile,
            meters.profile_table,
            "meter_readings",
            meters_sql.PROFILE_BY_METER,
        ),
        (
            meters.track_hourly_load,
            meters.hourly_load_table,
            "meter_readings",
            meters_sql.HOURLY_LOAD,
        ),
        (
            meters.track_outages,
            meters.outage_table,
            "meter_readings",
            meters_sql.OUTAGES,
        ),
        (
            news.track_sentiment_windows,
            news.sentiment_window_table,
            "topic_news",
            news_sql.SENTIMENT_WINDOWS,
        ),
        (
            news.track_latest_stories,
            news.latest_story_table,
            "topic_news",
            news_sql.LATEST_STORIES,
        ),
    ],
    ids=["profile", "hourly", "outages", "sentiment", "latest"],
)
def test_tables_recover_after_failure(
    spark, awkward_tables, folder, run_in_halves, job, table, source, statement
):
    run_in_halves(job, source)
    assert_matches_sql(table(spark, folder).read(), statement, awkward_tables)


def test_weekly_words_recover_after_failure(
    spark, awkward_tables, folder, run_in_halves
):
    run_in_halves(news.track_weekly_words, "topic_news")
    assert_matches_sql(
        news.read_weekly_top_words(spark, folder),
        news_sql.WEEKLY_TOP_WORDS,
        awkward_tables,
    )


def test_milestones_recover_after_failure(
    spark, awkward_tables, folder, run_in_halves, as_if_large
):
    stories = load_table(spark, awkward_tables, "topic_news")
    run_in_halves(partial(news.track_milestones, stories=stories), "popularity")
    assert_matches_sql(
        news.get_milestone_table(spark, folder).read(),
        popularity_sql.MILESTONES,
        awkward_tables,
    )


def test_alerts_are_not_duplicated_after_restart(
    spark, awkward_tables, folder, run_in_halves
):
    run_in_halves(news.raise_keyword_alerts, "articles", interrupt=False)
    assert_matches_sql(
        news.read_alerts(spark, folder), articles_sql.KEYWORD_ALERTS, awkward_tables
    )


def test_duplicate_flags_recover_after_failure_with_saturated_bloom_filter(
    spark, awkward_tables, folder, run_in_halves, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", bloom.PAGE_WORDS)
    hashes = LinearHashes.from_table(load_table(spark, awkward_tables, "hash_params"))
    run_in_halves(
        partial(duplicates.track_near_duplicates, hashes=hashes), "wire_documents"
    )
    assert_matches_sql(
        duplicates.get_duplicate_flag_table(spark, folder).read(),
        duplicates_sql.DUPLICATE_FLAGS,
        awkward_tables,
    )


def test_batch_writes_only_changed_duplicate_flags(
    spark, inbox, folder, run, as_if_large
):
    def process_batch(*documents):
        (batch_dir := inbox / str(documents[0][0])).mkdir()
        write_table(
            batch_dir,
            "wire_documents",
            [(new_id, None, None, None, body) for new_id, body in documents],
        )
        run(
            partial(duplicates.track_near_duplicates, hashes=LinearHashes.from_seed()),
            "wire_documents",
        )
        latest_file = max(
            duplicates.get_duplicate_flag_table(spark, folder).read().inputFiles()
        )
        return spark.read.parquet(latest_file.rpartition("/")[0])

    assert_same_rows(process_batch((5, "a b c d"), (6, "a b c d")), [(6, 5)])
    assert_same_rows(process_batch((7, "w x y z"), (8, "w x y z")), [(8, 7)])
    assert_same_rows(process_batch((9, "a b c d")), [(9, 5)])
    assert_same_rows(process_batch((1, "a b c d")), [(5, 1), (6, 1), (9, 1)])
    assert_same_rows(
        duplicates.get_duplicate_flag_table(spark, folder).read(),
        [(5, 1), (6, 1), (8, 7), (9, 1)],
    )


def test_late_reading_merges_two_outages(spark, inbox, folder, run):
    def process_batch(*minutes):
        (batch_dir := inbox / str(minutes[0])).mkdir()
        write_table(
            batch_dir,
            "meter_readings",
            [(1, "1/1/2024", f"10:{m}:00", "?") for m in minutes],
        )
        run(
            partial(meters.track_outages, schedule=Schedule(state_partitions=2)),
            "meter_readings",
        )
        return meters.outage_table(spark, folder).read()

    start = datetime(2024, 1, 1, 10, 10)
    end = datetime(2024, 1, 1, 10, 20)
    original_conf = spark.conf.getAll
    assert_same_rows(process_batch(10, 20), [(1, start, start, 1), (1, end, end, 1)])
    assert_same_rows(process_batch(15, 20), [(1, start, end, 3)])
    assert spark.conf.getAll == original_conf


@pytest.fixture
def load_in_halves(spark, awkward_tables, inbox, folder, stop_after_writing):
    def run_load(load_fn, table_name, interrupt=True):
        def load_new_files():
            load_fn(spark, str(inbox), folder).awaitTermination()

        files = pq.read_table(f"{awkward_tables}/{table_name}.parquet").to_pylist()
        for batch in (files[:2], files[2:]):
            for name, content in map(dict.values, batch):
                (inbox / name).write_bytes(
                    content if isinstance(content, bytes) else content.encode()
                )
            if interrupt:
                stop_after_writing(load_new_files)
            load_new_files()
        load_new_files()

    return run_load


def test_meter_files_are_ingested_exactly_once(
    spark, awkward_tables, folder, load_in_halves
):
    load_in_halves(ingest.load_meter_files, "meter_files")
    ingest_tables = ingest.get_meter_ingest_tables(spark, folder)
    lines_df = ingest_tables.accepted.read().unionByName(
        ingest_tables.quarantine.read(), allowMissingColumns=True
    )
    assert_matches_sql(lines_df, meters_sql.CLASSIFIED_LINES, awkward_tables)


def test_news_files_are_ingested_exactly_once_without_data_loss(
    spark, awkward_tables, folder, load_in_halves
):
    load_in_halves(ingest.load_news_files, "news_files")
    ingest_tables = ingest.get_news_ingest_tables(spark, folder)
    assert_matches_sql(
        ingest_tables.accepted.read(), news_sql.LOADED_STORIES, awkward_tables
    )
    assert (
        ingest_tables.accepted.read().count()
        + ingest_tables.quarantine.read().dropna().count()
        == 150
    )


def test_archive_files_are_ingested_exactly_once(
    spark, awkward_tables, folder, load_in_halves
):
    load_in_halves(ingest.load_archive_files, "archive_files", interrupt=False)
    summaries_df = summarize_files(ingest.read_loaded_documents(spark, folder))
    assert_matches_sql(summaries_df, archive_sql.FILE_SUMMARIES, awkward_tables)
