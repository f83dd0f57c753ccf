"""Report queries that run each corpus operator with its production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    centroids,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    piece_codec,
    secret_ledger,
    substring_dedup,
    token_alignment,
    warc,
)
from tallymill.llm.secret_rules import BASE_RULES
from tallymill.llm.tables import (
    load_default_sentencepiece_model,
    load_default_tokenizer_pair,
    load_table,
)
from tallymill.workspace import create_scratch_dir

BOILERPLATE_MIN_DOCUMENTS = 10
EMBEDDING_DIMENSIONS = 64


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "documents").select("doc_id", "text")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return exact_dedup.mark_exact_duplicates(_load_texts(spark, sf_dir))


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and hash each document's remaining text."""
    documents = _load_texts(spark, sf_dir)
    bitmaps = line_dedup.build_keep_bitmaps(
        documents, BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return line_dedup.apply_bitmaps(documents, bitmaps).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, decode them, and hash both the ids and the decoded text."""
    round_trip_col = piece_codec.round_trip(
        F.col("text"), load_default_sentencepiece_model()
    )
    return (
        _load_texts(spark, sf_dir)
        .withColumn("trip", round_trip_col)
        .select(
            "doc_id",
            piece_codec.count_ids(F.col("trip.ids")).alias("n_tokens"),
            F.sha2("trip.ids", 256).alias("ids_sha256"),
            F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan every document for secrets using a fresh ledger, and report their counts and spans."""
    ledger_path = f"{create_scratch_dir(spark, 'secrets')}/ledger"
    scanned = secret_ledger.scan_history(
        _load_texts(spark, sf_dir), ledger_path, keys=["doc_id"]
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = load_table(spark, sf_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.fit_language_model(documents.filter(fold != 1))
    prediction_col = language_id.predict_language(F.col("text"), model)
    predictions = documents.select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), prediction_col.alias("guess")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.family",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the benchmark items that each document copies or paraphrases."""
    documents = _load_texts(spark, sf_dir)
    leaks = decontamination.find_leaks(
        documents, load_table(spark, sf_dir, "benchmark")
    )
    return decontamination.mark_contaminated(documents, leaks)


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and summarize each capture."""
    archive_dir = f"{create_scratch_dir(spark, 'crawl')}/archives"
    warc.write_archives(load_table(spark, sf_dir, "pages"), archive_dir)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )
    return captures.select(
        warc.get_metadata_field(captures.metadata, "page-id")
        .cast("bigint")
        .alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        warc.get_metadata_field(captures.metadata, "refers-to-page-id")
        .cast("bigint")
        .alias("refers_to"),
        "response.target_uri",
        F.size("requests").alias("n_requests"),
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    Two documents are linked if their five-word shingle sets have a Jaccard similarity of at least 0.8.
    """
    return jaccard_join.find_near_duplicate_components(_load_texts(spark, sf_dir))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the license notices in each document and their locations."""
    return licenses.scan_licenses(_load_texts(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of an earlier passage."""
    documents = _load_texts(spark, sf_dir)
    deduped = substring_dedup.remove_passages(
        documents, substring_dedup.find_repeated_passages(documents)
    )
    return deduped.select(
        "document.doc_id",
        "repeated",
        "removed_words",
        "passages",
        F.col("kept_text").alias("text"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters after three k-means iterations, and report the inertia."""
    clustering = centroids.cluster_embeddings(
        load_table(spark, sf_dir, "embeddings"), EMBEDDING_DIMENSIONS
    )
    total_inertia = clustering.clusters.agg(
        F.when(F.every(F.isnotnull("inertia")), F.try_sum("inertia"))
    )
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        total_inertia.scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = clustering.assignments.join(F.broadcast(clusters), "cluster")
    return joined.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def tokenizer_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each text's byte-level tokens with its SentencePiece tokens, and score the links by frequency."""
    aligned = token_alignment.align_tokens(
        _load_texts(spark, sf_dir), load_default_tokenizer_pair()
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
