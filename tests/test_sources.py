"""Test readers, writers, scratch directories and the persistent tables that jobs maintain."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymill import workspace
from tallymill.plans.archive import extract_fields
from tallymill.sources import delimited, files, filesystem, inference, replay, sinks
from tallymill.sources.merge_table import MergeTable, keep_latest_by_key
from tallymill.sources.tables import create_local_df
from tallymill.sources.versions import Version
from tests.helpers import assert_same_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_dirs(spark):
    before = workspace.create_scratch_dir(spark, "before")
    with workspace.scratch_scope():
        inside = workspace.create_scratch_dir(spark, "inside")
    after = workspace.create_scratch_dir(spark, "after")
    assert [filesystem.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host:443"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_csv_round_trip_preserves_arbitrary_text(spark, escape):
    rng = random.Random(1)
    alphabet = [*'a,"\\ \t\n\r#é🚀\x03', "\r\n"]

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(7))) or None

    rows = [(generate_text(), row_id, generate_text()) for row_id in range(20_000)] + [
        ("long\n" * 100_000, -1, None)
    ]
    df = create_local_df(spark, rows, "a string, id int, b string")
    csv_dir = replay.stage_as_csv(df, escape=escape)
    assert_same_rows(delimited.read_csv(spark, csv_dir, df.schema, escape), rows)


def test_type_inference_keeps_verbatim_columns_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,Title,score\n1,007,1.5\n")
    assert_same_rows(
        inference.read_csv_inferred(spark, str(tmp_path), ["title"]), [(1, "007", 1.5)]
    )
    assert_same_rows(
        inference.read_csv_inferred(spark, str(tmp_path), ["id", "title", "score"]),
        [("1", "007", "1.5")],
    )


def test_type_inference_uses_every_value_of_well_formed_records(spark, tmp_path):
    header = "i,d,t,s,e"
    (tmp_path / "a.csv").write_bytes(
        f'{header}\r\n"1",2,2024-02-29 00:00:00,1,\r\nx,x\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text(f'{header}\n-2,1e-3,, 2,""\n')
    counts_and_types = [
        (2, "bigint"),
        (2, "double"),
        (1, "timestamp"),
        (2, "string"),
        (0, "string"),
    ]
    expected = [
        (n, name, *count_and_type)
        for n, (name, count_and_type) in enumerate(zip("idtse", counts_and_types), 1)
    ]
    assert_same_rows(inference.infer_column_types(spark, str(tmp_path)), expected)


def test_large_tagged_file_is_split_across_tasks_preserving_order(spark, tmp_path):
    tags = ["rec" if i % 7 == 0 else "REC" for i in range(300)]
    records = (
        f'<{tag} NEWID="{n}"><BODY>é{n}</BODY></{tag}>\n' for n, tag in enumerate(tags)
    )
    (tmp_path / "one.sgm").write_bytes("".join(records).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "499")
    try:
        scan_df = files.read_tagged_records(
            spark.read, str(tmp_path), "REC", ordered=True
        )
        rows = sorted(extract_fields(scan_df).collect(), key=lambda row: row.position)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({row.position.split_start for row in rows}) > 20
    assert [(row.new_id, row.body) for row in rows] == [
        (n, f"é{n}") for n in range(300)
    ]


def test_replay_rejects_path_traversal_in_file_name(spark):
    with pytest.raises(Exception, match="not a file name"):
        replay.stage_as_files(
            create_local_df(spark, [("../x", "")], "file_name string, content string")
        )


def test_merge_table_applies_loads_idempotently_and_compacts(spark, tmp_path):
    schema = "key string, n bigint"

    def open_table():
        return MergeTable(
            spark,
            str(tmp_path),
            schema,
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            2,
        )

    assert open_table().read().isEmpty()
    for num_loads, load_id in enumerate([5, 3, 8, 9], 1):
        batch_df = create_local_df(spark, [("a", 1), ("a", 1), (None, 1)], schema)
        assert open_table().apply(load_id, batch_df) and not open_table().apply(
            5, batch_df
        )
        assert_same_rows(open_table().read(), [("a", 2 * num_loads), (None, num_loads)])
    table = open_table()
    assert table.loads() == [5, 3, 8, 9] and len(table.superseded()) == 2
    assert not any(
        superseded_dir in path
        for superseded_dir in table.superseded()
        for path in table.read().inputFiles()
    )


def test_failed_load_is_not_visible_and_can_be_retried(spark, tmp_path, monkeypatch):
    schema = "key int, version int"
    table = MergeTable(
        spark, str(tmp_path), schema, keep_latest_by_key(["key"], ["version"]), 1
    )
    table.apply(0, create_local_df(spark, [(1, 1), (2, 1)], schema))
    updates_df = create_local_df(spark, [(1, 2), (2, None)], schema)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tallymill.sources.filesystem.create_marker", lambda *_: 1 / 0)
        table.apply(1, updates_df)
    assert_same_rows(table.read(), [(1, 1), (2, 1)])
    table.apply(1, updates_df)
    assert_same_rows(table.read(), [(1, 2), (2, 1)])
    assert len(table.superseded()) == 2


def test_second_commit_from_same_version_fails(spark, tmp_path):
    for load_id in range(5):
        Version.latest(spark, str(tmp_path)).commit_next(
            spark, str(tmp_path), load_id, ["old"]
        )
    version = Version.latest(spark, str(tmp_path))
    version.commit_next(spark, str(tmp_path), 9, ["first"])
    with pytest.raises(OSError):
        version.commit_next(spark, str(tmp_path), 9, ["second"])
    assert Version.latest(spark, str(tmp_path)) == (6, [[0, 5], [9, 10]], ["first"])


def test_sinks_overwrite_only_previous_outputs(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        sinks.write_csv(spark.range(1), str(tmp_path / "mine"))
    assert (tmp_path / "mine/notes.txt").read_text() == "keep"
    counts = [
        sinks.write_table(spark.range(n), str(tmp_path / "out")).count() for n in (3, 2)
    ]
    assert counts == [3, 2]
