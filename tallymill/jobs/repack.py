"""Repack raw deliveries of any file size into evenly sized files (*packs*) without splitting records.

Many small files add per-file open overhead, and one huge file stalls a streaming load, which reads each file
whole. Repacking balances the work across files. The *manifest* maps each record's byte range in a source file
to the pack that contains it.

Only record sizes are sorted and summed, first within each split and then across splits. Record contents are
shuffled once their packs have been assigned.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.markup import decode_utf8, first_record_offset
from tallymill.operators.layout import get_core_count
from tallymill.operators.ranking import with_exclusive_prefix_sum
from tallymill.plans.archive import ArchiveFormat
from tallymill.session import run_concurrently
from tallymill.sources.delimited import csv_record_format, strip_line_terminator
from tallymill.sources.files import tagged_record_format
from tallymill.sources.sinks import write_lines, write_table
from tallymill.sources.splits import read_split_records
from tallymill.workspace import materialize, scratch_scope

DEFAULT_PACK_BYTES = 1 << 20
# Tasks build packs in memory, so this limits both the pack size and the approximate bytes per task.
MAX_PACK_BYTES = 128 << 20

_PACKS_PER_TASK = 1_000
_SPLIT_KEY = ["file_name", "split_start"]
_MANIFEST_COLUMNS = [
    "file_name",
    "record_no",
    "start_byte",
    "byte_count",
    "bytes_before",
    "pack_no",
]


def _build_manifest(records: DataFrame, pack_bytes: int) -> DataFrame:
    byte_count = F.octet_length("text").cast("bigint").alias("byte_count")
    sizes = materialize(
        records.select(*_SPLIT_KEY, "start_byte", byte_count), "record-sizes"
    )
    splits = sizes.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("records"), F.sum("byte_count").alias("bytes")
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    splits = splits.withColumn(
        "records_ahead", F.sum("records").over(file_window) - F.col("records")
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("start_byte")
    offsets = sizes.join(
        with_exclusive_prefix_sum(splits, _SPLIT_KEY, "bytes", "bytes_ahead"),
        _SPLIT_KEY,
    ).withColumns(
        {
            "record_no": F.col("records_ahead") + F.row_number().over(split_window),
            "bytes_before": F.col("bytes_ahead")
            + F.sum("byte_count").over(split_window)
            - F.col("byte_count"),
        }
    )
    return offsets.withColumn(
        "pack_no", F.expr(f"bytes_before div {pack_bytes}")
    ).select(_MANIFEST_COLUMNS)


def _repack(
    records: DataFrame, output: str, feed: str, pack_bytes: int, header: Column
) -> DataFrame:
    """Write the packs and manifest for records with columns ``(file_name, split_start, start_byte, text, tail)``."""
    manifest = write_table(
        _build_manifest(records, pack_bytes), f"{output}/{feed}_manifest"
    )
    # A pack-sized byte range of a file maps to at most two packs, so this lookup is far smaller than the manifest.
    range_bin = F.expr(f"start_byte div {pack_bytes}").alias("stretch")
    pack_ranges = manifest.groupBy("file_name", range_bin, "pack_no").agg(
        F.min("start_byte").alias("first"), F.max("start_byte").alias("last")
    )
    pack_ranges = materialize(pack_ranges, "routes")
    assigned_df = records.select("*", range_bin).join(
        pack_ranges, ["file_name", "stretch"]
    )
    assigned_df = assigned_df.filter("start_byte BETWEEN first AND last")

    num_packs = pack_ranges.agg(F.max("pack_no") + 1).first()[0] or 1
    packs_per_task = min(
        math.ceil(num_packs / get_core_count(records.sparkSession)),
        MAX_PACK_BYTES // pack_bytes,
        _PACKS_PER_TASK,
    )
    entry = F.struct(
        "file_name", "start_byte", F.concat_ws("", "text", "tail").alias("text")
    ).alias("entry")
    entries_df = assigned_df.select(
        F.expr(f"int(pack_no div {packs_per_task}) AS task"), "pack_no", entry
    )
    packs_df = (
        entries_df.repartitionById(math.ceil(num_packs / packs_per_task), "task")
        .groupBy("task", "pack_no")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    content = F.concat_ws("\n", header, "entries.text")
    write_lines(
        packs_df.sortWithinPartitions("pack_no"),
        content,
        f"{output}/{feed}",
        rows_per_file=1,
    )
    return manifest.select(F.lit(feed).alias("feed"), "*")


@scratch_scope()
def _repack_news(
    spark: SparkSession, source: str, output: str, pack_bytes: int
) -> DataFrame:
    records = read_split_records(spark, source, csv_record_format()).withColumn(
        "text", strip_line_terminator(F.col("content"))
    )
    headers = (
        records.filter("record_no = 0").select("text").distinct().limit(2).collect()
    )
    if len(headers) > 1:
        raise ValueError(
            f"the files of {source} have different headers, so their records cannot share a pack"
        )
    # Append an extra CR so that a record's own trailing CR is not read as part of a CRLF terminator.
    records = records.filter("record_no > 0").withColumn(
        "tail", F.when(F.col("text").endswith("\r"), "\r")
    )
    return _repack(
        records, output, "news", pack_bytes, F.lit(headers[0].text if headers else None)
    )


@scratch_scope()
def _repack_archive(
    spark: SparkSession, source: str, output: str, pack_bytes: int, tag: str
) -> DataFrame:
    content = F.col("content")
    record_offset = F.col("lead")
    chunks = read_split_records(spark, source, tagged_record_format(tag))
    # Explode an array of zero or one offsets; a filter would be pushed down and search every chunk a second time.
    records = chunks.withColumn(
        "lead", F.explode(F.array_compact(F.array(first_record_offset(content, tag))))
    ).select(
        *_SPLIT_KEY,
        (F.col("start_byte") + record_offset).alias("start_byte"),
        F.substr(content, record_offset + 1).cast("string").alias("text"),
        F.when(~decode_utf8(content).rlike(rf"(?i)</{tag}\s*>\z"), f"</{tag}>").alias(
            "tail"
        ),
    )
    return _repack(records, output, "archive", pack_bytes, F.lit(None))


def repack_deliveries(
    spark: SparkSession,
    news_path: str,
    archive_path: str,
    output: str,
    pack_bytes: int = DEFAULT_PACK_BYTES,
    record_tag: str = ArchiveFormat.record_tag,
) -> DataFrame:
    """Repack directories of quoted CSV and tagged files into ``news`` and ``archive``, and return the manifests.

    Each feed's records keep their bytes and their order, by file name and then offset. A record's pack number is
    the total size of the preceding records divided by ``pack_bytes``, and pack file names sort by that number.
    Every CSV pack starts with the header, and an unterminated tagged record gets a closing tag.

    A manifest has columns ``(file_name, record_no, start_byte, byte_count, bytes_before, pack_no)``. Record numbers
    are 1-based, raw byte offsets are 0-based, and CSV records exclude their line terminator. A rerun overwrites
    all four outputs.
    """
    if not 1 <= pack_bytes <= MAX_PACK_BYTES:
        raise ValueError(
            f"a pack must have from 1 to {MAX_PACK_BYTES} bytes, not {pack_bytes}"
        )
    manifests = run_concurrently(
        spark,
        partial(_repack_news, spark, news_path, output, pack_bytes),
        partial(_repack_archive, spark, archive_path, output, pack_bytes, record_tag),
    )
    return DataFrame.union(*manifests)


def run_delivery_repack(
    spark: SparkSession,
    source: str,
    output: str,
    pack_bytes: int = DEFAULT_PACK_BYTES,
    record_tag: str = ArchiveFormat.record_tag,
) -> DataFrame:
    """Repack the ``news`` and ``archive`` subdirectories of ``source`` into evenly sized files of whole records."""
    return repack_deliveries(
        spark, f"{source}/news", f"{source}/archive", output, pack_bytes, record_tag
    )
