"""A document store that incrementally updates its signatures and near-duplicate pairs on each delivery."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.archive import DOCUMENT_SCHEMA
from tallymill.jobs.duplicates import DEFAULT_HASHES
from tallymill.operators import lsh
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.minhash import LinearHashes
from tallymill.plans import duplicates
from tallymill.plans.archive import DOCUMENT_COLUMNS, ArchiveFormat, extract_documents
from tallymill.sources.files import read_tagged_records
from tallymill.sources.merge_table import keep_latest_by_key
from tallymill.sources.versions import Version
from tallymill.workspace import materialize, scratch_scope

# A delivery that exceeds this number of layers compacts them into one.
MAX_LAYERS = 8

# Each table's schema and the document id columns used to replace its rows when a document is redelivered.
_TABLES = {
    "documents": (DOCUMENT_SCHEMA, ["new_id"]),
    "signatures": ("doc_id bigint, signature array<int>", ["doc_id"]),
    "pairs": ("doc1 bigint, doc2 bigint, outcome string", ["doc1", "doc2"]),
    "withdrawn_pairs": ("doc1 bigint, doc2 bigint, outcome string", []),
    "quarantine": (f"file_name string, {DOCUMENT_SCHEMA}", []),
}


class DocumentPairStore:
    """Merge-on-read store for ``documents``, ``signatures``, ``pairs``, ``withdrawn_pairs`` and ``quarantine``.

    Each delivery writes a *layer*: a new subdirectory with rows for the delivered documents only, which supersede
    older rows for those documents. A single marker commits the layer atomically, so a failure leaves either the
    old tables or the new ones. Merges are idempotent: an already committed delivery number is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hashes: LinearHashes,
        bands: int = duplicates.BAND_COUNT,
    ):
        self._spark = spark
        self._folder = folder
        self._hashes = hashes
        self._banding = lsh.Banding(len(hashes), bands)

    def table(self, name: str) -> DataFrame:
        """Return the current snapshot of the named table."""
        return self._merged(name, Version.latest(self._spark, self._folder).live)

    def _scan(self, name: str, *layers: str) -> DataFrame:
        paths = (f"{self._folder}/{layer}/{name}" for layer in layers)
        return self._spark.read.schema(_TABLES[name][0]).parquet(*paths)

    def _merged(self, name: str, layers: Sequence[str]) -> DataFrame:
        if len(layers) < 2 or name == "withdrawn_pairs":
            return self._scan(name, *layers[-1:])

        def union_layers(table: str) -> DataFrame:
            layer_dfs = (
                self._scan(table, layer).withColumn("layer", F.lit(i))
                for i, layer in enumerate(layers)
            )
            return reduce(DataFrame.union, layer_dfs)

        df = union_layers(name)
        latest_layers = (
            union_layers("documents").filter("layer > 0").groupBy("new_id").max("layer")
        )
        for id_col in _TABLES[name][1]:
            is_superseded = (F.col(id_col) == F.col("delivered_id")) & (
                F.col("layer") < F.col("delivered_in")
            )
            df = df.join(
                latest_layers.toDF("delivered_id", "delivered_in"),
                is_superseded,
                "left_anti",
            )
        if name == "pairs":
            df = df.withColumn(
                "outcome", F.expr(f"if(layer < {len(layers) - 1}, 'kept', outcome)")
            )
        return df.drop("layer")

    def seed(self, documents: DataFrame) -> None:
        """Initialize the store as delivery 0 from documents with unique ids."""
        self.merge(
            0, documents.withColumns({"file_name": F.lit(""), "position": F.lit(0)})
        )

    def merge(self, delivery: int, records: DataFrame) -> None:
        """Upsert extracted records, keeping the last record per id by file name and position."""
        version = Version.latest(self._spark, self._folder)
        if not version.has_taken(delivery):
            layers = [*version.live, version.draft_name(delivery)]
            with scratch_scope():
                self._write_layer(materialize(records, "delivery"), layers)
            if len(layers) > MAX_LAYERS:
                compacted_layer = version.draft_name(delivery)
                for name in _TABLES:
                    self._merged(name, layers).write.parquet(
                        f"{self._folder}/{compacted_layer}/{name}"
                    )
                layers = [compacted_layer]
            version.commit_next(self._spark, self._folder, delivery, layers)

    def _write_layer(self, records: DataFrame, layers: Sequence[str]) -> None:
        def write(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{self._folder}/{layers[-1]}/{name}")
            return self._scan(name, layers[-1])

        write("quarantine", records.filter("new_id IS NULL").drop("position"))
        latest_docs = keep_latest_by_key(["new_id"], ["file_name", "position"])(
            records.filter("new_id IS NOT NULL")
        )
        latest_docs = write("documents", latest_docs.select(*DOCUMENT_COLUMNS))
        new_signatures = write(
            "signatures", duplicates.compute_signatures(latest_docs, self._hashes)
        )

        def get_affected_pairs(pairs: DataFrame, outcome: str) -> DataFrame:
            for id_col in ("doc1", "doc2"):
                pairs = pairs.join(
                    latest_docs.selectExpr(
                        f"new_id AS {id_col}", f"true AS {id_col}_delivered"
                    ),
                    id_col,
                    "left",
                )
            return pairs.filter("doc1_delivered OR doc2_delivered").selectExpr(
                "doc1", "doc2", f"'{outcome}' AS outcome"
            )

        new_pairs = self._pairs_near(new_signatures, self._merged("signatures", layers))
        changes = get_affected_pairs(
            self._merged("pairs", layers[:-1]), "dropped"
        ).union(get_affected_pairs(new_pairs, "added"))
        outcome = F.when(F.min("outcome") < F.max("outcome"), "kept").otherwise(
            F.min("outcome")
        )
        pairs = materialize(
            changes.groupBy("doc1", "doc2").agg(outcome.alias("outcome")), "pairs"
        )
        write("pairs", pairs.filter("outcome != 'dropped'"))
        write("withdrawn_pairs", pairs.filter("outcome = 'dropped'"))

    def _pairs_near(
        self, new_signatures: DataFrame, signatures: DataFrame
    ) -> DataFrame:
        """Find candidate pairs among documents that may share an LSH bucket with one of ``new_signatures``."""
        bucket = F.xxhash64(*lsh.BUCKET_KEY)
        _, matched_bands = BloomFilter.of_keys(
            self._banding.cut(new_signatures), bucket
        ).split(self._banding.cut(signatures), bucket)
        neighbors = signatures.join(matched_bands.select("doc_id").distinct(), "doc_id")
        return lsh.find_candidate_pairs(
            materialize(neighbors, "neighbors"), self._banding
        )


def run_archive_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    delivery: int,
    hashes: LinearHashes = DEFAULT_HASHES,
    record_tag: str = ArchiveFormat.record_tag,
    split_attribute: str = ArchiveFormat.split_attribute,
) -> DataFrame:
    """Merge a directory of tagged files into a store of documents and their near-duplicate pairs.

    Return ``(doc1, doc2, outcome)``, showing whether the latest delivery 'added', 'dropped' or 'kept' each pair.
    """
    records = read_tagged_records(spark.read, source, record_tag, ordered=True)
    store = DocumentPairStore(spark, output, hashes)
    store.merge(
        delivery, extract_documents(records, ArchiveFormat(record_tag, split_attribute))
    )
    return store.table("pairs").union(store.table("withdrawn_pairs"))
