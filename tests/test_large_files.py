"""Reading large raw files in parallel splits returns the same rows as a single task. All data is synthetic."""

import gzip
import random
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallymill.jobs.repack import run_delivery_repack
from tallymill.plans.archive import extract_fields
from tallymill.queries import archive, articles, duplicates, news
from tallymill.sources import delimited, files, inference
from tallymill.sources.listing import list_files
from tallymill.sources.splits import read_split_records
from tallymill.workspace import materialize
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    count_rows_per_task,
    count_shuffled_rows,
)
from tests.test_queries_against_sql import REFERENCE_SQL

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def generate_csv_records(count, escape='"', seed=1):
    """Generate three-field CSV records with quoted line breaks and stray quotes in unquoted fields."""
    rng = random.Random(seed)

    def generate_field():
        if rng.random() < 0.3:
            return rng.choice(["", "plain", '5" disk', ' "padded', "#", "é"])
        # Exclude NUL: Spark's parser keeps or drops it depending on its position in the buffer.
        text = "".join(
            rng.choices(
                [*'a,,""\\ \n\n\ré🚀\uffff', "\r\n", "\n\n"], k=rng.randrange(9)
            )
        )
        return (
            '"'
            + re.sub(f'["{re.escape(escape)}]', lambda match: escape + match[0], text)
            + '"'
        )

    return [f"{generate_field()},{i},{generate_field()}" for i in range(count)]


@pytest.mark.parametrize("escape, line_end", [('"', "\n"), ('"', "\r\n"), ("\\", "\n")])
def test_split_csv_read_matches_unsplit_read(
    spark, settings, tmp_path, escape, line_end
):
    records = generate_csv_records(4_000, escape)
    records[7:7] = [
        "",
        "  ",
        "short",
        '"a",1,"b","surplus"',
        '"' + "no quote for several splits\n" * 900 + '",-1,x',
    ]
    records[2_000:2_000] = [f"unquoted,{i},for several splits" for i in range(900)]
    (tmp_path / "large.csv").write_bytes(
        BYTE_ORDER_MARK + line_end.join(["a,id,b", *records]).encode()
    )
    (tmp_path / "small.csv").write_text('a,id,b\n"x\ny",-2,z\n')
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(
            "\n".join(["a,id,b", *generate_csv_records(3_000, escape)]).encode()
        )
    )

    def read():
        return delimited.read_csv(
            spark,
            str(tmp_path),
            "a string, id int, b string",
            escape,
            keep_quoted_empty=True,
        )

    expected = collect_sorted_rows(read())
    settings({MAX_PARTITION_BYTES_KEY: 7_001, ARROW_BATCH_SIZE_KEY: 97})
    split_df = read()
    assert_same_rows(split_df, expected)
    assert len(count_rows_per_task(split_df)) > 15 and len(expected) > 7_900
    assert count_shuffled_rows(split_df) < 600


def test_read_csv_records_is_unaffected_by_splitting(spark, settings, tmp_path):
    for name, line_end in (("lf.csv", "\n"), ("cr lf+.csv", "\r\n")):
        (tmp_path / name).write_bytes(
            line_end.join(
                ["a,id,b", "", "short", *generate_csv_records(800), "1,2,3,4", ""]
            ).encode()
        )

    def read():
        records_df = delimited.read_csv_records(
            spark.read, str(tmp_path), ["a", "id", "b"]
        )
        return collect_sorted_rows(
            records_df.withColumn(
                delimited.MALFORMED_RECORD_COLUMN,
                records_df[delimited.MALFORMED_RECORD_COLUMN].isNull(),
            )
        )

    expected = read()
    settings({MAX_PARTITION_BYTES_KEY: 3_000})
    assert_same_rows(read(), expected)


def test_splitting_at_every_byte_offset_preserves_records(
    spark, settings, tmp_path, monkeypatch
):
    def materialize_and_reset_split_size(df, label):
        materialized_df = materialize(df, label)
        settings({MAX_PARTITION_BYTES_KEY: 1 << 27})
        return materialized_df

    monkeypatch.setattr(
        "tallymill.sources.splits.materialize", materialize_and_reset_split_size
    )
    records = [b'"a\n""\n",b\r\n', b'"\n"\n', b'\0"\n', b'",\n","\n']
    content = b"\n" + b"\r\n".join(records) + b"open"
    (tmp_path / "a.csv").write_bytes(content)
    settings({MAX_PARTITION_BYTES_KEY: 1})
    split_df = read_split_records(
        spark, str(tmp_path), delimited.csv_record_format()
    ).select("record_no", "start_byte", "content")
    start_offsets = [
        1 + sum(len(record) + 2 for record in records[:i]) for i in range(4)
    ]
    assert_same_rows(
        split_df, zip(range(4), start_offsets, [*records[:3], records[3] + b"open"])
    )


def test_large_files_preserve_partition_column_values(spark, settings, tmp_path):
    for code, count in (("007", 500), ("8", 1)):
        (tmp_path / f"code={code}").mkdir()
        (tmp_path / f"code={code}/a.csv").write_text("n,row\n" + '1,"x\ny"\n' * count)
    settings({MAX_PARTITION_BYTES_KEY: 1_000})
    df = delimited.read_csv(spark, str(tmp_path), "code string, n int, row string")
    assert_same_rows(
        df.groupBy("code", "n", "row").count(),
        [("007", 1, "x\ny", 500), ("8", 1, "x\ny", 1)],
    )


def test_unsplittable_files_are_rejected(spark, settings, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"a\r" + b"1\r" * 900)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\n" * 900))
    settings({MAX_PARTITION_BYTES_KEY: 500})
    with pytest.raises(Exception, match="old.csv must end its lines"):
        delimited.read_csv(spark, str(tmp_path), "a string").collect()
    with pytest.raises(Exception, match="packed.csv.gz is compressed"):
        read_split_records(spark, str(tmp_path), delimited.csv_record_format())


def test_schema_is_inferred_from_all_splits(spark, settings, tmp_path):
    columns = {
        "n": ("1", "-2", "bigint", -2),
        "wide": ("1", "9" * 25, "decimal(38,0)", Decimal("9" * 25)),
        "x.y": ("1", "1e-3", "double", 0.001),
        "flag": ("true", "FALSE", "boolean", False),
        "day": ("2024-02-29", "", "date", None),
        "time": (
            "2024-02-29",
            "2024-03-10T02:30:00.5",
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30, 0, 500_000),
        ),
        "instant": ("2024-03-10 02:30:00Z", "", "timestamp", None),
        "almost": ("2024-02-29", "2023-02-29", "string", "2023-02-29"),
        "unset": ("", "", "string", None),
        "text": ('"1\n2"', "last", "string", "last"),
    }
    repeated_row, last_row, expected_types, expected_values = zip(*columns.values())
    (tmp_path / "a.csv").write_text(
        "\n".join(map(",".join, [columns, *[repeated_row] * 300, last_row]))
    )
    settings({MAX_PARTITION_BYTES_KEY: 2_000})
    inferred_df = inference.read_csv_inferred(spark, str(tmp_path))
    assert (
        inferred_df.dtypes == list(zip(columns, expected_types))
        and inferred_df.count() == 301
    )
    assert_same_rows(inferred_df.filter("text = 'last'"), [expected_values])


@pytest.mark.parametrize(
    "closers",
    [[b"</REC>"], [b"</rec>"], [b"</Rec >", b"</r\xffEC\n>", b"</REC></rec>"]],
)
def test_large_tagged_file_is_split_case_insensitively(
    spark, settings, tmp_path, closers
):
    bodies = [f"é {i} > <B>b</B>" * (200 if i == 150 else 1) for i in range(300)]
    records = [
        f'<rEc NEWID="{i}"><BODY>{body}'.encode() for i, body in enumerate(bodies)
    ]
    closed_records = [
        record + b"\xc3</BODY>" + closers[i % len(closers)]
        for i, record in enumerate(records[:-1])
    ]
    (tmp_path / "one.sgm").write_bytes(
        b"\n".join([b"<!DOCTYPE x>", *closed_records, records[-1] + b" cut"])
    )
    settings({MAX_PARTITION_BYTES_KEY: 1_499, ARROW_BATCH_SIZE_KEY: 50})
    records_df = files.read_tagged_records(
        spark.read, str(tmp_path), "REC", ordered=True
    )
    rows = sorted(extract_fields(records_df).collect(), key=lambda row: row.position)
    expected = [
        (n, re.sub("</?B>", "", body) + " cut" * (n == 299))
        for n, body in enumerate(bodies)
    ]
    assert [(row.new_id, row.body) for row in rows] == expected
    assert max(count_rows_per_task(records_df)) < 60


@pytest.mark.parametrize(
    "query",
    [
        archive.scan_csv_quoted,
        archive.extract_tagged_records,
        archive.delivery_repack_run,
        articles.scan_csv_inferred,
        news.news_file_type_inference,
        duplicates.word_candidates_run,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_match_reference_sql_when_files_are_split(
    spark, awkward_tables, monkeypatch, query
):
    monkeypatch.setattr("tallymill.sources.splits.split_bytes", lambda scan: 150)
    assert_matches_sql(
        query(spark, awkward_tables), REFERENCE_SQL[query], awkward_tables
    )


def test_directory_tree_is_listed_and_read_without_collecting_paths(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "a root"
    contents = {
        "a b+%20.txt": b"1\xff",
        "empty": b"",
        "x/y/é": b"",
        "x/z": b"22",
        "w/v": b"333",
    }
    for path, content in (
        contents | {"_SUCCESS": b"", "x/.crc": b"1", "_temporary/part": b"1"}
    ).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    with monkeypatch.context() as patch:
        for method_name in ("collect", "inputFiles", "toArrow", "toLocalIterator"):
            patch.setattr(type(spark.range(1)), method_name, None)
        listing_df = list_files(spark, str(root))
        texts_df = files.read_text_files(spark, str(root))
    assert_same_rows(
        listing_df.selectExpr("folder || file_name", "byte_count"),
        [(p, len(c)) for p, c in contents.items()],
    )
    expected = [
        (Path(path).name, content.decode(errors="ignore"))
        for path, content in contents.items()
    ]
    assert_same_rows(texts_df.select("file_name", "file_text"), expected)


def generate_feed_files():
    """Return each feed's files as lists of (skipped bytes, record) pairs."""
    stories = [record.encode() for record in generate_csv_records(400)]
    tagged_records = [
        b'<%b NEWID="%d">\xff\xc3\xa9</%b>' % (tag, n, tag)
        for n, tag in enumerate([b"REC", b"rec"] * 150)
    ]
    return {
        "news": {
            "Z.csv": [
                (BYTE_ORDER_MARK + b"a,id,b\r\n", stories[0]),
                *((b"\r\n\r\n", record) for record in stories[1:390]),
            ],
            "a.csv": [
                (b"\na,id,b\n", b'"' + b"long\n" * 900 + b'",0,'),
                *((b"\n", record) for record in stories[390:]),
            ],
            "é.csv": [(b"a,id,b\n", b"own,1,return\r"), (b"\r\n", b"")],
            "header.csv": [(b"a,id,b", b"")],
        },
        "archive": {
            "1.sgm": [
                (b"<!DOCTYPE x>\xe2\x82<RECORD></rec>\n", record)
                for record in tagged_records
            ]
            + [(b'\n<REC NEWID="1', b"")],
            "2.sgm": [(b"", tagged_records[0]), (b"", b"<REC><BODY>cut\xc3")],
            "empty.sgm": [],
        },
    }


def test_repack_preserves_record_order_and_tracks_lineage(spark, settings, tmp_path):
    source = tmp_path / "in"
    output = tmp_path / "out"
    manifest = []
    packs = {"news": {}, "archive": {}}
    for feed, feed_files in generate_feed_files().items():
        (source / feed).mkdir(parents=True)
        cumulative_bytes = 0
        for name, segments in sorted(feed_files.items()):
            content = b""
            for record_no, (skipped, record) in enumerate(segments, 1):
                if record:
                    manifest.append(
                        (
                            feed,
                            name,
                            record_no,
                            len(content + skipped),
                            len(record),
                            cumulative_bytes,
                            cumulative_bytes // 2_000,
                        )
                    )
                    suffix = (
                        b"</REC>"
                        if record.endswith(b"cut\xc3")
                        else b"\r" * record.endswith(b"\r")
                    )
                    packs[feed].setdefault(
                        cumulative_bytes // 2_000, [b"a,id,b"] * (feed == "news")
                    ).append(record + suffix)
                content = content + skipped + record
                cumulative_bytes = cumulative_bytes + len(record)
            (source / feed / name).write_bytes(content)

    run_delivery_repack(spark, str(source), str(output), pack_bytes=500)
    settings({MAX_PARTITION_BYTES_KEY: 2_500})
    assert_same_rows(
        run_delivery_repack(spark, str(source), str(output), pack_bytes=2_000), manifest
    )
    for feed, lines_by_pack in packs.items():
        written = [path.read_bytes() for path in sorted((output / feed).glob("part-*"))]
        assert written == [b"\n".join([*pack, b""]) for pack in lines_by_pack.values()]

    def read_feeds(base_dir) -> list[DataFrame]:
        news_df = delimited.read_csv_records(
            spark.read, f"{base_dir}/news", ["a", "id", "b"]
        )
        archive_df = files.read_tagged_records(spark.read, f"{base_dir}/archive", "REC")
        return [news_df.drop("file_name"), archive_df.drop("file_name")]

    for repacked_df, source_df in zip(read_feeds(output), read_feeds(source)):
        assert_same_rows(repacked_df, collect_sorted_rows(source_df))


def test_repack_rejects_mismatched_headers_and_invalid_pack_size(spark, tmp_path):
    for feed in ("news", "archive"):
        (tmp_path / feed).mkdir()
    (tmp_path / "news/a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "news/b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="different headers"):
        run_delivery_repack(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="a pack must have"):
        run_delivery_repack(spark, str(tmp_path), str(tmp_path / "out"), pack_bytes=0)
