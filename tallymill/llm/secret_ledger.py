"""Incremental secret scanning of every version of every file, using a ledger of scanned blobs.

A blob is a text addressed by its SHA-256. The ledger is an append-only Parquet directory; each row
records the rule versions that were run on one blob and their findings. A scan processes only the
(blob, rule version) pairs missing from the ledger, and joins the findings back to every path and
revision that references the blob. The ledger stores offsets, never the secrets themselves.

Every ledger row is self-contained, so interrupted or concurrent runs are safe: missing pairs are
scanned on the next run, and duplicate pairs are deduplicated on read.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.documents import sanitized_text
from tallymill.llm.secret_rules import DEFAULT_RULES, SecretRule
from tallymill.llm.words import Batches, chunk_text_batches
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.skew import salted_join
from tallymill.sources import filesystem
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize

LEDGER_SCHEMA = "blob binary, rules array<string>, found array<struct<rule: string, start: int, end: int>>"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, one row per scan of a blob. Return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, ledger_path):
        return create_local_df(spark, [], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _blob_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _find_pending_scans(
    manifest: DataFrame, ledger_df: DataFrame, rule_versions: list[str]
) -> DataFrame:
    """Return ``(blob, holders, rules)``: each blob's row count and the rule versions not yet run on it."""
    applied_rules = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("met")
    )
    blobs = (
        manifest.groupBy("blob")
        .agg(F.count("*").alias("holders"))
        .join(applied_rules, "blob", "left")
    )
    missing_rules = F.when(
        F.isnull("met"), _string_array_literal(rule_versions)
    ).otherwise(F.array_except(_string_array_literal(rule_versions), "met"))
    return blobs.select("blob", "holders", missing_rules.alias("rules"))


def _texts_to_scan(texts: DataFrame, pending_scans: DataFrame) -> DataFrame:
    """Return one ``(blob, text, rules)`` row for each blob with pending rules.

    Most blobs occur once and have the same pending rules: all on the first run, none on a later run, or
    the one rule that changed. These are processed map-side; only the remaining blobs are shuffled.
    """
    rule_set_counts = (
        pending_scans.groupBy("rules").count().orderBy(F.desc("count"), "rules")
    )
    most_common_rules = _string_array_literal(rule_set_counts.first()["rules"])
    has_rules = F.size("rules") > 0
    blobs_to_shuffle = pending_scans.where(
        (F.col("rules") != most_common_rules) | (has_rules & (F.col("holders") > 1))
    )
    bloom_key = F.xxhash64("blob")
    map_side_texts, shuffled_texts = BloomFilter.of_keys(
        blobs_to_shuffle, bloom_key
    ).split(texts, bloom_key)
    shuffled_texts = shuffled_texts.dropDuplicates(["blob"]).join(
        pending_scans.drop("holders"), "blob"
    )
    return (
        map_side_texts.withColumn("rules", most_common_rules)
        .unionByName(shuffled_texts)
        .where(has_rules)
    )


def _scan(pending_texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}
    findings_type = (
        to_arrow_schema(StructType.fromDDL(LEDGER_SCHEMA)).field("found").type
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            findings = [
                [
                    (version, *span)
                    for version in versions
                    for span in rules_by_version[version].spans(text)
                ]
                for text, versions in zip(
                    batch["text"].to_pylist(), batch["rules"].to_pylist()
                )
            ]
            yield batch.select(["blob", "rules"]).append_column(
                "found", pa.array(findings, findings_type)
            )

    return pending_texts.mapInArrow(scan_batches, LEDGER_SCHEMA)


def _aggregate_secrets_by_blob(
    ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``(blob, secrets)`` for blobs with at least one finding from a current rule version."""
    rule_position = F.array_position(
        _string_array_literal([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    findings = (
        ledger_df.select("blob", F.inline("found"))
        .withColumn("rule_no", rule_position)
        .where("rule_no > 0")
    )
    kinds = _string_array_literal([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule_no", "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span.rule_no).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return findings.groupBy("blob").agg(secrets.alias("secrets"))


def scan_history(
    file_versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("path", "revision"),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and return ``(*keys, blob_sha256, secrets)`` for each input row.

    ``file_versions`` must have the ``keys`` columns, which may contain nulls or duplicates, and ``text``,
    where null is treated as the empty blob; other columns are ignored. ``secrets`` lists ``(kind, start, end)``
    with code point offsets, sorted by start and then in the order of ``rules``, and is empty if nothing matched.
    Findings from rule versions no longer in ``rules`` are excluded. Empty input leaves the ledger unchanged.
    """
    spark = file_versions.sparkSession
    rules = list(dict.fromkeys(rules))
    manifest = file_versions.select(F.struct(*keys).alias("place"), _blob_hash())
    manifest = materialize(
        manifest.withColumn("row", F.monotonically_increasing_id()), "manifest"
    )
    pending_scans = _find_pending_scans(
        manifest, read_ledger(spark, ledger_path), [rule.version for rule in rules]
    )
    pending_scans = materialize(pending_scans, "unseen")
    if not pending_scans.where(F.size("rules") > 0).isEmpty():
        texts = file_versions.select(_blob_hash(), sanitized_text().alias("text"))
        _scan(_texts_to_scan(texts, pending_scans), rules).write.mode("append").parquet(
            ledger_path
        )

    blob_secrets = _aggregate_secrets_by_blob(
        read_ledger(spark, ledger_path), rules
    ).join(pending_scans.drop("rules"), "blob")
    joined = salted_join(
        manifest,
        materialize(blob_secrets, "leaking"),
        ["blob"],
        "holders",
        "row",
        "left",
    )
    return joined.select(
        "place.*",
        F.lower(F.hex("blob")).alias("blob_sha256"),
        F.coalesce("secrets", F.array()).alias("secrets"),
    )
