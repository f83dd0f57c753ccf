"""Find the few entries with colliding hash keys in a large set of mostly unique keys.

Similarity searches generate an entry for every few words of a corpus, and nearly all have a unique
key. Entries are shuffled as one packed row per task and bucket, and only the colliding ones are
expanded into individual rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.words import (
    Batches,
    Ragged,
    sizes_to_offsets,
    from_binary,
    mix64,
    find_run_offsets,
)
from tallymill.llm.workers import releases_memory
from tallymill.operators.layout import get_shuffle_partitions

# Number of entries that a task holds in memory at once, before and after the shuffle.
BUFFERED_ENTRIES = 1_000_000

Entries = dict[str, np.ndarray]


def _buffer_entries(pieces: Iterator[Entries]) -> Iterator[Entries]:
    for piece in pieces:
        buffer, count = [piece], len(piece["key"])
        while (
            count < BUFFERED_ENTRIES and (next_piece := next(pieces, None)) is not None
        ):
            buffer.append(next_piece)
            count += len(next_piece["key"])
        if count:
            yield {
                name: np.concatenate([part.pop(name) for part in buffer])
                for name in list(piece)
            }


def find_colliding_entries(
    rows: DataFrame,
    make_entries: Callable[[Batches], Iterator[Entries]],
    schema: str,
    count: int,
) -> DataFrame:
    """Return all entries whose ``key`` is shared with another ``owner``, plus some repeated by a single owner.

    ``make_entries`` converts a task's rows to the numeric columns of ``schema``, of which ``key`` and
    ``owner`` are 64-bit hashes. ``count`` is the estimated number of entries and determines the number of
    buckets. To avoid skew, a task flags a key that repeats in its buffer as a known collision, sends one
    representative to the key's bucket and salts the rest, so a bucket gets at most one entry per key and
    buffer. The representative depends on the order of ``rows``, which must be stable across task retries.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dtypes = {field.name: field.type.to_pandas_dtype() for field in arrow_schema} | {
        "known": np.bool_
    }
    num_buckets = max(
        get_shuffle_partitions(rows.sparkSession), -(-count // BUFFERED_ENTRIES)
    )

    @releases_memory
    def pack(batches: Batches) -> Batches:
        for entries in _buffer_entries(make_entries(batches)):
            order = np.argsort(entries["key"])
            run_offsets = find_run_offsets(entries["key"][order])
            run_lengths = np.diff(run_offsets)
            salt, entries["known"] = np.empty(len(order), np.uint64), np.empty(
                len(order), bool
            )
            salt[order] = np.arange(len(order)) - np.repeat(
                run_offsets[:-1], run_lengths
            )
            entries["known"][order] = np.repeat(run_lengths > 1, run_lengths)
            bucket_ids = (
                mix64(entries["key"].view(np.uint64) + salt) % num_buckets
            ).astype(np.min_scalar_type(num_buckets))
            order = np.argsort(bucket_ids, kind="stable")
            bucket_sizes = np.bincount(bucket_ids)
            offsets = sizes_to_offsets(bucket_sizes[bucket_sizes > 0])
            packed_cols = {
                name: Ragged(entries[name][order].astype(dtype), offsets)
                for name, dtype in dtypes.items()
            }
            yield pa.record_batch(
                {"bucket": np.flatnonzero(bucket_sizes).astype(np.int32)}
                | {name: column.to_binary() for name, column in packed_cols.items()}
            )

    def filter_collisions(bucket: pa.Table) -> pa.Table:
        entries = {
            name: from_binary(bucket[name], dtype).values
            for name, dtype in dtypes.items()
        }
        order = np.argsort(entries["key"])
        run_offsets = find_run_offsets(entries["key"][order])
        owners = entries["owner"][order]
        run_lengths = np.diff(run_offsets)
        is_collision = entries.pop("known")[order] | (
            owners != np.repeat(owners[run_offsets[:-1]], run_lengths)
        )
        indices = np.sort(
            order[
                np.repeat(
                    np.logical_or.reduceat(is_collision, run_offsets[:-1]), run_lengths
                )
            ]
        )
        return pa.table({name: values[indices] for name, values in entries.items()})

    packed_df = rows.mapInArrow(
        pack, ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])
    )
    return (
        packed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_collisions, schema)
    )
