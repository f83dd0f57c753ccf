"""Streaming near-duplicate detection: flag documents that are LSH candidates of a document with a lower id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators import lsh
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.minhash import LinearHashes
from tallymill.operators.skew import salted_join
from tallymill.plans import duplicates
from tallymill.sources.merge_table import MergeTable
from tallymill.streaming.runner import Schedule, start_foreach_batch
from tallymill.workspace import materialize

SHARD_BITS = 12

_BAND_SCHEMA = "doc_id bigint, band_no int, band array<int>, bucket_hash bigint, shard int, batch bigint"


def get_duplicate_flag_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table mapping each ``new_id`` to its lowest candidate ``original_id``, if lower than its own."""

    def keep_min_original_id(df: DataFrame) -> DataFrame:
        return df.groupBy("new_id").agg(F.min("original_id").alias("original_id"))

    return MergeTable(
        spark,
        f"{folder}/flags",
        "new_id bigint, original_id bigint",
        keep_min_original_id,
    )


def _get_changed_duplicate_pairs(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Return ``(new_id, original_id)`` pairs where the document or its bucket's lowest id is in this batch.

    Each batch is written sorted by bucket hash, so the shard filter lets a small batch skip most of
    the history. A Bloom filter on the batch's buckets drops the other unrelated rows before the shuffle.
    """
    batch_df = history_df.filter(F.col("batch") == batch_id)
    bucket_hash = F.col("bucket_hash")
    shards = [row.shard for row in batch_df.select("shard").distinct().collect()]
    pruned_df = history_df.filter(f"shard IN ({', '.join(map(str, shards)) or 'NULL'})")
    _, members_df = BloomFilter.of_keys(batch_df, bucket_hash).split(
        pruned_df, bucket_hash
    )
    buckets_df = members_df.groupBy(*lsh.BUCKET_KEY).agg(
        F.count("*").alias("size"),
        F.min(F.struct("doc_id", "batch")).alias("first"),
        F.max("batch").alias("latest"),
    )
    updated_buckets_df = materialize(
        buckets_df.filter((F.col("size") > 1) & (F.col("latest") == batch_id)),
        "buckets",
    )
    pairs_df = salted_join(
        members_df, updated_buckets_df, lsh.BUCKET_KEY, "size", "doc_id"
    ).filter("first.doc_id < doc_id")
    changed_df = pairs_df.filter(
        F.lit(batch_id).isin(F.col("batch"), F.col("first.batch"))
    )
    return changed_df.select("doc_id", "first.doc_id").toDF("new_id", "original_id")


def track_near_duplicates(
    documents: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
    *,
    hashes: LinearHashes,
    bands: int = duplicates.BAND_COUNT,
) -> StreamingQuery:
    """Match each batch against itself and all earlier batches, and upsert into :func:`get_duplicate_flag_table`.

    MinHash signatures are computed once and only their LSH bands are stored. Each document is linked
    to the lowest id in each of its buckets, which avoids an all-pairs comparison. A late-arriving
    original overrides earlier flags. Each batch writes only the links that it adds or changes.
    """
    spark = documents.sparkSession
    banding = lsh.Banding(len(hashes), bands)
    flag_table = get_duplicate_flag_table(spark, folder)
    band_table = MergeTable(spark, f"{folder}/bands", _BAND_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bands_df = banding.cut(materialize(batch_df, "signatures")).withColumn(
            "bucket_hash", F.xxhash64(*lsh.BUCKET_KEY)
        )
        shard = F.shiftright("bucket_hash", 64 - SHARD_BITS).cast("int")
        bands_df = bands_df.withColumns(
            {"shard": shard, "batch": F.lit(batch_id).cast("bigint")}
        )
        band_table.apply(batch_id, bands_df.orderBy("bucket_hash"))
        flag_table.apply(
            batch_id, _get_changed_duplicate_pairs(band_table.read(), batch_id)
        )

    return start_foreach_batch(
        duplicates.compute_signatures(documents, hashes),
        process_batch,
        folder,
        schedule,
    )
