"""Tests for WARC round trips and for assembling captures from records written by other tools."""

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from tallymill.llm import warc
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_type, record_id, *concurrent_ids, block="", length=None):
    """Build a synthetic WARC record."""
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return f"{header}Content-Length: {len(block) if length is None else length}\r\n\r\n{block}\r\n\r\n"


def test_round_trip_preserves_page_bytes(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    fuzzed_html = [
        "".join(rng.choices(["\r", "\n", "\r\n\r\n", "WARC/", "WAR", "\0é"], k=30_000))
        for _ in range(20)
    ]
    pages = [
        (100 + n, f"http://a.example/{n}", html) for n, html in enumerate(fuzzed_html)
    ]
    pages += [(n, "http://b.example/", "crowd") for n in range(20, 50)] + [
        (20, "http://b.example/", "crowd")
    ]
    pages += [
        (1, None, None),
        (2, "http://c.example/é\r\nX: y", ""),
        (None, "x:", "crowd"),
    ]
    pages += [
        (3, "x:", record("response", "inner") * 2),
        (4, "x:", "long " * 4_000_000),
    ]
    crawl_dir = str(tmp_path / "crawl")
    warc.write_archives(documents(spark, pages, PAGE_SCHEMA), crawl_dir)
    captures_df = warc.assemble_captures(warc.read_records(spark, crawl_dir))

    expected, original_ids = [], {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0] or 10**9):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected_record = (
            ("revisit", b"", original_ids[payload])
            if payload in original_ids
            else ("response", payload, None)
        )
        original_ids.setdefault(payload, page_id)
        record_type, block, original_id = expected_record
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                hashlib.md5(block).hexdigest(),
                original_id,
                True,
                1,
            )
        )
    fields = ("page-id", "refers-to-page-id")
    page_id, original_id = (
        warc.get_metadata_field(captures_df.metadata, name).cast("int")
        for name in fields
    )
    responses_df = captures_df.select(
        "response.*", "requests", page_id.alias("page"), original_id.alias("original")
    )
    columns = [
        "page",
        "payload_bytes",
        "payload_digest",
        "type",
        F.md5("payload"),
        "original",
        "intact",
    ]
    columns.append(F.size("requests"))
    assert_same_rows(responses_df.select(columns), expected)

    rows = responses_df.drop("payload").collect()
    digests = {
        row.record_id: row.payload_digest for row in rows if row.type == "response"
    }
    assert all(
        digests[row.refers_to] == row.payload_digest
        for row in rows
        if row.type == "revisit"
    )
    assert {"about:blank", "http://c.example/%C3%A9%0D%0AX:%20y"} <= {
        row.target_uri for row in rows
    }
    for archive in (tmp_path / "crawl").glob("part-*"):
        content = gzip.decompress(archive.read_bytes())
        assert archive.name.endswith(".warc.gz") and content[:10] in (
            b"",
            b"WARC/1.1\r\n",
        )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "x:", "ab"), (2, "x:", "ab"), (3, "x:", "abc"), (4, "x:", "abc")]
    warc.write_archives(
        documents(spark, pages, PAGE_SCHEMA),
        str(tmp_path / "crawl"),
        min_revisit_bytes=3,
    )
    type_counts_df = (
        warc.read_records(spark, str(tmp_path / "crawl"))
        .groupBy("type")
        .agg(F.count_distinct("record_id"))
    )
    assert_same_rows(
        type_counts_df,
        [("metadata", 4), ("request", 4), ("response", 3), ("revisit", 1)],
    )


def test_joins_concurrent_records_in_either_direction_and_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "COMPANIONS_PER_ROW", 10)
    plain_records = [
        record("warcinfo", "i"),
        record("response", "a"),
        record("request", "b1"),
        record("metadata", "a2", "a1"),
    ]
    gzip_records = [
        record("request", "a1", "a"),
        "junk",
        record("response", "b", "b1", "b2"),
        record("metadata", "b2"),
    ]
    gzip_records += [
        record("request", "a1", "a"),
        record("request", "lost", "gone"),
        record("resource", "hub"),
    ]
    gzip_records += [record("metadata", f"m{n}", "hub") for n in range(40)]
    gzip_records += [record("response", "cut", block="ab", length=99)]
    (tmp_path / "one.warc").write_bytes("".join(plain_records).encode())
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress("".join(gzip_records).encode())
    )
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    rows = captures_df.select(
        "capture_id", "response.intact", "requests.record_id", "metadata.record_id"
    ).collect()
    assert sorted(tuple(row) for row in rows if row[0] != "<hub>") == [
        ("<a>", True, ["<a1>"], ["<a2>"]),
        ("<b>", True, ["<b1>"], ["<b2>"]),
        ("<cut>", False, [], []),
        ("<lost>", None, ["<lost>"], []),
    ]
    chunk_sizes = [len(row[3]) for row in rows if row[0] == "<hub>"]
    assert sum(chunk_sizes) == 40 and max(chunk_sizes) < 20


def test_empty_input_returns_no_captures(spark, tmp_path):
    warc.write_archives(documents(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"))
    assert (
        warc.assemble_captures(
            warc.read_records(spark, str(tmp_path / "crawl"))
        ).collect()
        == []
    )
