"""Write pages to WARC files, read WARC records, and assemble records into captures.

A capture is a single fetch of a URL. Its request, response and metadata are separate records that
reference each other through ``WARC-Concurrent-To``, and may appear in any order and in different files.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.exact_dedup import select_survivors
from tallymill.llm.warc_format import (
    RECORD_SCHEMA,
    compress_record,
    parse_records,
    payload_digest,
)
from tallymill.llm.words import Batches, chunk_slices
from tallymill.operators.skew import assign_salt, salted_join
from tallymill.sources import filesystem
from tallymill.workspace import materialize

PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")
COMPANIONS_PER_ROW = 1024
BATCH_BYTES = 4 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SEPARATOR = "\r\n\r\nWARC/"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _build_capture_records(
    page: dict, crawl_id: uuid.UUID, date: str
) -> list[tuple[dict[str, str], bytes]]:
    """Return ``(headers, block)`` for a page's request, response (or revisit) and metadata records."""

    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(crawl_id, name).urn}>"

    def build_headers(
        record_type: str, record_id: str, content_type: str
    ) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "Content-Type": content_type,
        }

    def build_auxiliary_record(
        record_type: str, content_type: str, block: str
    ) -> tuple[dict[str, str], bytes]:
        headers = build_headers(
            record_type, make_record_id(f"{record_type} {page['row']}"), content_type
        )
        return headers | {"WARC-Concurrent-To": response_id}, block.encode()

    # Derive the original record's ID from the payload digest so that revisits in other tasks can compute it.
    original_id = make_record_id(page["digest"].hex())
    response_id = (
        original_id if page["kept"] else make_record_id(f"answer {page['row']}")
    )
    target_uri = _encode_target_uri(page["url"])
    payload = page["payload"]
    fields = {"page-id": page["page_id"]}
    response_headers = build_headers(
        "response", response_id, "application/http; msgtype=response"
    )
    response_headers["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
    http_head = f"HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if page["revisit"]:
        payload, fields["refers-to-page-id"] = b"", page["keeper"]["page_id"]
        response_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["keeper"]["url"]),
            "WARC-Refers-To-Date": date,
        }
    metadata_block = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return [
        build_auxiliary_record(
            "request",
            "application/http; msgtype=request",
            f"GET {target_uri} HTTP/1.0\r\n\r\n",
        ),
        (response_headers, http_head.encode() + payload),
        build_auxiliary_record("metadata", "application/warc-fields", metadata_block),
    ]


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> None:
    """Write one capture per ``(page_id, url, html)`` row to ``*.warc.gz`` files in a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID (nulls last) is stored as a
    response and the rest, including duplicate rows, as revisit records. A null URL is written as
    ``about:blank``, and characters not allowed in a URI are percent-encoded. The metadata record includes
    ``page-id`` and ``refers-to-page-id`` when they are not null. Only potential duplicates are shuffled.
    """
    crawl_id = uuid.uuid4()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    flagged_df = select_survivors(
        hashed_df,
        "digest",
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"),
    )
    is_revisit = ~F.col("kept") & (F.octet_length("payload") >= min_revisit_bytes)
    flagged_df = flagged_df.withColumns(
        {"revisit": is_revisit, "row": F.monotonically_increasing_id()}
    )

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_slices(batch["payload"], BATCH_BYTES):
                captures = (
                    _build_capture_records(page, crawl_id, date)
                    for page in batch[chunk].to_pylist()
                )
                compressed = (
                    b"".join(compress_record(*record, gzip_level) for record in records)
                    for records in captures
                )
                yield pa.record_batch(
                    {"value": [capture[:-1] for capture in compressed]}
                )

    # Spark's text writer commits files exactly once on any file system and writes bytes unchanged. It
    # appends a separator to each row, so a zero-byte separator restores the trailing byte stripped above.
    flagged_df.mapInArrow(serialize_batches, "value binary").select(
        F.col("value").cast("string")
    ).write.text(folder, lineSep="\0")
    for name in filesystem.list_dir_names(pages_df.sparkSession, folder):
        if name.startswith("part-"):
            archive_path = f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            filesystem.rename(pages_df.sparkSession, f"{folder}/{name}", archive_path)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives in ``folder`` into one row per record, with ``file`` and the ``RECORD_SCHEMA`` columns.

    Each ``*.warc.gz`` file is streamed by a single task regardless of size; an uncompressed ``*.warc`` file
    is loaded fully into memory. ``payload_bytes`` and ``payload_digest`` are computed from the bytes read,
    except for revisit records, which report the values declared for the full payload. ``intact`` is false
    if a record is truncated, has no content length or does not match its digest. If ``payloads`` is false,
    the ``payload`` column is omitted.
    """
    file_col = F.col("_metadata.file_path").alias("file")
    compressed_df = spark.read.text(
        folder, lineSep=_RECORD_SEPARATOR, pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc")
    chunks_df = compressed_df.select(file_col, F.col("value").cast("binary")).union(
        uncompressed_df.select(file_col, "content")
    )
    full_schema = StructType.fromDDL(f"file string, {RECORD_SCHEMA}")
    output_schema = StructType(
        [field for field in full_schema if payloads or field.name != "payload"]
    )
    arrow_schema, payload_index = to_arrow_schema(full_schema), full_schema.names.index(
        "payload"
    )

    def iter_records(batches: Batches) -> Iterator[tuple]:
        rows = (
            (path.as_py(), chunk.as_py())
            for batch in batches
            for path, chunk in zip(*batch.columns)
        )
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            stream = (
                _RECORD_SEPARATOR.encode() * (index > 0) + row[1]
                for index, row in enumerate(file_rows)
            )
            yield from ((path, *record) for record in parse_records(stream))

    def parse_batches(batches: Batches) -> Batches:
        bytes_read = 0

        def assign_batch_index(record: tuple) -> int:
            nonlocal bytes_read
            bytes_read += len(record[payload_index]) + 512
            return bytes_read // BATCH_BYTES

        for _, batch in groupby(iter_records(batches), key=assign_batch_index):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema).select(
                output_schema.names
            )

    return chunks_df.mapInArrow(parse_batches, output_schema)


def _propagate_capture_ids(
    auxiliary_df: DataFrame, assigned_df: DataFrame
) -> DataFrame:
    """Assign each auxiliary record the smallest capture ID among its linked records in ``assigned_df``."""
    record_id = F.col("record.record_id")
    linked_id = F.explode("record.concurrent_to")
    capture_ids_df = assigned_df.select(record_id.alias("other"), "capture_id")
    outgoing_links_df = auxiliary_df.select(
        record_id.alias("member"), linked_id.alias("other")
    ).join(capture_ids_df, "other")
    links_df = outgoing_links_df.select("member", "capture_id").union(
        assigned_df.select(linked_id, "capture_id")
    )
    min_ids_df = links_df.groupBy("member").agg(F.min("capture_id").alias("capture_id"))
    labeled_df = auxiliary_df.select("record").join(
        min_ids_df, record_id == min_ids_df.member, "left"
    )
    return materialize(labeled_df.drop("member"), "companions")


def _assign_auxiliary_records(
    auxiliary_df: DataFrame, primary_df: DataFrame
) -> DataFrame:
    """Return ``(record, capture_id)`` for each auxiliary record, by breadth-first search from the primary records."""
    assigned_dfs, frontier_df = [], primary_df
    while True:
        labeled_df = _propagate_capture_ids(auxiliary_df, frontier_df)
        frontier_df = labeled_df.where("capture_id IS NOT NULL")
        auxiliary_df = labeled_df.where("capture_id IS NULL")
        assigned_dfs.append(frontier_df)
        if auxiliary_df.isEmpty() or frontier_df.isEmpty():
            unmatched_df = auxiliary_df.withColumn(
                "capture_id", F.col("record.record_id")
            )
            return reduce(DataFrame.union, assigned_dfs, unmatched_df)


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Group records into one ``(capture_id, part, response, requests, metadata)`` row per capture.

    ``response`` is a struct holding a response, revisit or resource record; ``requests`` and ``metadata``
    are arrays of records. Links are followed in both directions, and transitively through other request and
    metadata records. A record linked to several responses is assigned to the nearest, with ties broken by
    smallest ID. A record linked to none becomes its own capture with a null response. Duplicate responses
    produce separate rows, while request and metadata records are deduplicated. ``part`` is 0 unless an
    oversized capture is split into rows of about ``COMPANIONS_PER_ROW`` records; the additional rows have
    a null response.
    """
    structs_df = materialize(records_df, "records").select(
        F.struct("*").alias("record")
    )
    record_type = F.col("record.type")
    primary_df = structs_df.where(record_type.isin(*PRIMARY_RECORD_TYPES)).withColumn(
        "capture_id", F.col("record.record_id")
    )
    assigned_df = _assign_auxiliary_records(
        structs_df.where(record_type.isin(*AUXILIARY_RECORD_TYPES)), primary_df
    )

    hot_keys_df = (
        assigned_df.groupBy("capture_id")
        .count()
        .where(F.col("count") > COMPANIONS_PER_ROW)
    )
    hot_keys_df = materialize(
        hot_keys_df.withColumn("parts", F.ceil(F.col("count") / COMPANIONS_PER_ROW)),
        "crowded",
    )
    joined_df = salted_join(
        assigned_df, hot_keys_df, ["capture_id"], "count", "record.record_id", "left"
    )
    requests, metadata = (
        F.sort_array(F.collect_set(F.when(record_type == name, joined_df.record)))
        for name in AUXILIARY_RECORD_TYPES
    )
    grouped_df = joined_df.groupBy(
        "capture_id", assign_salt("record.record_id", "parts").alias("part")
    ).agg(requests.alias("requests"), metadata.alias("metadata"))
    responses_df = primary_df.select(
        "capture_id", F.lit(0).alias("part"), F.col("record").alias("response")
    )
    captures_df = responses_df.join(grouped_df, ["capture_id", "part"], "full")
    return captures_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records, or null if missing or empty."""
    lines = F.array_join(metadata.fields, "\n")
    return F.nullif(
        F.regexp_extract(lines, rf"(?im)^\Q{name}\E:[ \t]*(.*)", 1), F.lit("")
    )
