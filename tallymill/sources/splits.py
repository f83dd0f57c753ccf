"""Parallel record splitting, with one task per input split, for files that have no fixed record delimiter.

Spark's text reader breaks a split into *pieces* on a one-byte separator. Whether a piece ends a record can
depend on whether it starts inside one (e.g. a line break within quotes), and a task cannot know this for its
first piece. Each task therefore parses speculatively from both start states, which nearly always converge
after a record or two, and stores its bytes as *fragments* that end wherever either state ends a record. A
prefix scan over one row per split then resolves each split's actual start state and its byte and record offsets.

Nearly all fragments are complete records and are never shuffled. The few that cross a split boundary are
reassembled by record number. The files are read only once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymill.operators.layout import split_bytes, get_scan_bytes
from tallymill.session import register_pickle_by_value
from tallymill.workspace import materialize

register_pickle_by_value(__name__)

# Splitting costs about as much as parsing, so files of up to this many splits are read by a single task.
MAX_SPLITS_FOR_WHOLE_READ = 2

# File extensions that Hadoop treats as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd)\z"
_BOM_LENGTH = 3
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SPLIT_KEY_COLUMNS = ["file", "split_start"]
# Columns with suffix 0 apply if the split starts at a record boundary, and those with suffix 1 if it starts mid-record.
_FRAGMENT_SCHEMA = (
    "file bigint, split_start bigint, start bigint, end bigint, blank boolean, content binary, "
    + ", ".join(
        f"opens{state} boolean, closes{state} boolean, before{state} bigint"
        for state in (0, 1)
    )
)

Paths = str | list[str]


@dataclass(frozen=True)
class RecordFormat:
    """Rules for grouping pieces into records. Predicates receive a piece as text, without its trailing ``separator``.

    ``closes_first`` checks whether a piece that starts a record also ends it, and ``closes_later`` whether a
    continuation piece ends its record. A standalone piece that matches ``is_blank`` does not count as a record.
    """

    separator: str
    closes_first: Callable[[Column], Column]
    closes_later: Callable[[Column], Column]
    is_blank: Callable[[Column], Column] = lambda piece: F.lit(False)


def source_file_name() -> Column:
    """Return the name of each row's source file in a file scan, aliased as ``file_name``."""
    # Spark reports file names as URI paths, where a plus sign must not be decoded as a space.
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _scan_file_statuses(
    spark: SparkSession, path: Paths, partition_fields: Sequence[StructField] = ()
) -> DataFrame:
    schema = StructType([*StructType.fromDDL(_BINARY_FILE_SCHEMA), *partition_fields])
    return spark.read.schema(schema).format("binaryFile").load(path)


def build_large_file_filter(scan_df: DataFrame, path: Paths) -> Column | None:
    """Return a predicate that selects the files worth splitting from any scan of ``path``, or None if there are none.

    Spark applies the predicate during planning, so other files are pruned without being opened.
    """
    size_threshold = MAX_SPLITS_FOR_WHOLE_READ * split_bytes(scan_df)
    is_large = (F.col("_metadata.file_size") > size_threshold) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)
    if (
        get_scan_bytes(scan_df) <= size_threshold
        or _scan_file_statuses(scan_df.sparkSession, path).filter(is_large).isEmpty()
    ):
        return None
    return is_large


class _SplitParser:
    """Speculatively parses the pieces of one split from both possible start states."""

    def __init__(self):
        self._closed = np.array([True, False])
        self._records = np.zeros(2, np.int64)
        self._bytes = 0

    def _closes(self, closes_first: np.ndarray, closes_later: np.ndarray) -> np.ndarray:
        """Return, per start state, whether there is a record boundary before the first piece and after each piece.

        Each piece either resets the state regardless of its previous value, toggles it, or leaves it unchanged.
        """
        toggle_counts = np.cumsum(closes_later & ~closes_first)
        last_reset = np.maximum.accumulate(
            np.where(closes_first == closes_later, np.arange(len(closes_first)), -1)
        )
        base = np.where(
            last_reset < 0,
            self._closed[:, None],
            (closes_first - toggle_counts)[last_reset],
        )
        return np.column_stack([self._closed, (base + toggle_counts) % 2 == 1])

    def fragments(self, pieces: pa.RecordBatch) -> pa.RecordBatch:
        closes_first, closes_later, is_blank = (
            pieces[name].to_numpy(zero_copy_only=False)
            for name in ("first", "later", "blank")
        )
        at_boundary = self._closes(closes_first, closes_later)
        record_counts = np.column_stack(
            [self._records, at_boundary[:, 1:] & ~is_blank]
        ).cumsum(axis=1)
        offsets = np.append(self._bytes, pc.binary_length(pieces["piece"])).cumsum()
        self._closed, self._records, self._bytes = (
            at_boundary[:, -1],
            record_counts[:, -1],
            offsets[-1],
        )

        boundaries = np.union1d(
            np.flatnonzero(at_boundary.any(axis=0)), [0, len(pieces)]
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        columns = {name: pieces[name].take(starts) for name in _SPLIT_KEY_COLUMNS} | {
            "start": offsets[starts],
            "end": offsets[ends],
            "blank": is_blank[ends - 1],
            "content": pc.binary_join(
                pa.ListArray.from_arrays(
                    pa.array(boundaries, pa.int32()), pieces["piece"]
                ),
                b"",
            ),
        }
        for state in (0, 1):
            columns[f"opens{state}"], columns[f"closes{state}"] = (
                at_boundary[state, starts],
                at_boundary[state, ends],
            )
            columns[f"before{state}"] = record_counts[state, starts]
        return pa.record_batch(columns)


def _parse_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, parser = None, None
    for batch in batches:
        split_keys = np.column_stack([batch[name] for name in _SPLIT_KEY_COLUMNS])
        key_changes = (
            np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
        )
        for start, end in pairwise([0, *key_changes, len(batch)]):
            if current_key != split_keys[start].tolist():
                current_key = split_keys[start].tolist()
                parser = _SplitParser()
            yield parser.fragments(batch[start:end])


def _select_by_start_state(prefix: str) -> Column:
    return F.when(F.col("inside"), F.col(f"{prefix}1")).otherwise(F.col(f"{prefix}0"))


def _resolve_split_boundaries(
    fragments_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Compute whether each split starts ``inside`` a record, and its ``first_byte`` and ``first_record`` offsets."""
    agg_exprs = [f"max_by(closes{state}, end) AS closes{state}" for state in (0, 1)]
    agg_exprs += [
        f"count_if(closes{state} AND NOT blank) AS records{state}" for state in (0, 1)
    ]
    splits_df = (
        fragments_df.groupBy(_SPLIT_KEY_COLUMNS)
        .agg(F.max("end").alias("bytes"), *map(F.expr, agg_exprs))
        .join(files_df, "file")
    )

    running_window = Window.partitionBy("file").orderBy("split_start")
    splits_df = splits_df.withColumn(
        "reversals", F.count_if(F.expr("closes1 AND NOT closes0")).over(running_window)
    )
    reset_base = F.expr("if(closes0 = closes1, int(closes0) - reversals, NULL)")
    splits_df = splits_df.withColumn(
        "base",
        F.coalesce(F.last(reset_base, ignorenulls=True).over(running_window), F.lit(1)),
    )
    splits_df = splits_df.withColumn(
        "inside",
        F.lag(F.expr("pmod(base + reversals, 2) = 0"), 1, False).over(running_window),
    )

    # The text reader skips a byte order mark, and emits the last piece with or without a trailing separator.
    unread_bytes = F.col("length") - F.sum("bytes").over(Window.partitionBy("file"))
    bom_bytes = F.when(unread_bytes.isin(-1, 0), 0).when(
        unread_bytes.isin(_BOM_LENGTH - 1, _BOM_LENGTH), _BOM_LENGTH
    )
    bom_bytes = bom_bytes.otherwise(
        F.raise_error(
            F.format_string("%s is compressed, or changed meanwhile", "file_name")
        )
    )
    record_count = _select_by_start_state("records")
    return splits_df.select(
        "split_start",
        *(F.col(f"`{name}`") for name in files_df.columns),
        "inside",
        (bom_bytes + F.sum("bytes").over(running_window) - F.col("bytes")).alias(
            "first_byte"
        ),
        (F.sum(record_count).over(running_window) - record_count).alias("first_record"),
    )


def read_split_records(
    spark: SparkSession,
    path: Paths,
    record_format: RecordFormat,
    file_filter: Column | None = None,
    partition_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Return ``(file_name, partition, split_start, record_no, start_byte, content)`` for records in uncompressed files.

    ``content`` is the record's raw bytes, including its trailing separator. Any data after a file's last complete
    record is returned as a final record. Record numbers and byte offsets are zero-based per file, and
    ``split_start`` identifies the split in which the record starts. ``file_filter`` selects the files to read,
    and the ``partition`` struct holds the values of ``partition_fields``, parsed from the directory names.
    """
    file_filter = F.lit(True) if file_filter is None else file_filter
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    piece = F.col("value")
    pieces_df = (
        spark.read.text(path, lineSep=record_format.separator)
        .filter(file_filter)
        .select(
            file_id,
            F.col("_metadata.file_block_start").alias("split_start"),
            F.concat(piece, F.lit(record_format.separator))
            .cast("binary")
            .alias("piece"),
            record_format.closes_first(piece).alias("first"),
            record_format.closes_later(piece).alias("later"),
            record_format.is_blank(piece).alias("blank"),
        )
    )
    fragments_df = materialize(
        pieces_df.mapInArrow(_parse_fragments, _FRAGMENT_SCHEMA), "fragments"
    )
    partition = (
        F.struct(*(f"`{field.name}`" for field in partition_fields))
        if partition_fields
        else F.lit(None).cast("int")
    )
    files_df = _scan_file_statuses(spark, path, partition_fields).filter(file_filter)
    files_df = files_df.select(
        file_id, source_file_name(), "length", partition.alias("partition")
    )

    resolved_df = fragments_df.join(
        materialize(_resolve_split_boundaries(fragments_df, files_df), "splits"),
        _SPLIT_KEY_COLUMNS,
    ).withColumns(
        {
            "record_no": F.col("first_record") + _select_by_start_state("before"),
            "start_byte": F.col("first_byte") + F.col("start"),
            "content": F.expr(
                "substring(content, 1, least(end, length - first_byte) - start)"
            ),
            "whole": _select_by_start_state("opens") & _select_by_start_state("closes"),
        }
    )
    sorted_fragments = F.sort_array(
        F.collect_list(
            F.struct("start_byte", F.col("content").cast("string").alias("text"))
        )
    )
    reassembled_df = (
        resolved_df.filter("NOT whole")
        .groupBy("file", "file_name", "partition", "record_no")
        .agg(
            F.min("split_start").alias("split_start"),
            F.min("start_byte").alias("start_byte"),
            F.array_join(sorted_fragments["text"], "").cast("binary").alias("content"),
        )
    )
    columns = [
        "file_name",
        "partition",
        "split_start",
        "record_no",
        "start_byte",
        "content",
    ]
    return (
        resolved_df.filter("whole AND NOT blank")
        .select(columns)
        .union(reassembled_df.select(columns))
    )
