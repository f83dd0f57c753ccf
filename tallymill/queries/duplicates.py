"""Shingling, MinHash and near-duplicate detection queries over the newswire documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.shingles import ordered_shingles, format_shingle
from tallymill.functions.text import tokenize_letters
from tallymill.jobs import duplicates as jobs
from tallymill.jobs.archive import BACKSLASH
from tallymill.jobs.refresh import DocumentPairStore, run_archive_refresh
from tallymill.models.sparse import singular_vectors
from tallymill.operators import incidence, lsh, minhash, similarity, sketches
from tallymill.operators.band_overlap import overlapping_bands
from tallymill.operators.containment import contained_shingles
from tallymill.operators.layout import repartition_scan
from tallymill.operators.minhash import LinearHashes
from tallymill.operators.permutations import as_positions
from tallymill.plans import archive, duplicates
from tallymill.sources.replay import stage_as_csv, stage_as_files
from tallymill.sources.sinks import write_table
from tallymill.sources.tables import load_corpus, load_table
from tallymill.workspace import materialize, create_scratch_dir

_PERMUTATION_BANDING = lsh.Banding(length=20, bands=5)


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_corpus(spark, sf_dir, "wire_documents")


def _load_shingle_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicates.build_letter_shingle_sets(_load_documents(spark, sf_dir))


def _terms(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, int]:
    return incidence.build_indexed_incidence(
        duplicates.build_term_sets(_load_documents(spark, sf_dir))
    )


def _hashes(spark: SparkSession, sf_dir: str) -> LinearHashes:
    return LinearHashes.from_table(load_table(spark, sf_dir, "hash_params"))


def _banding(hashes: LinearHashes) -> lsh.Banding:
    return lsh.Banding(len(hashes), duplicates.BAND_COUNT)


def _create_output_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "duplicates")


def _find_overlapping_bands(
    spark: SparkSession, sf_dir: str, threshold: float
) -> DataFrame:
    signatures = duplicates.compute_permutation_signatures(
        _load_documents(spark, sf_dir), _PERMUTATION_BANDING.length
    )
    return overlapping_bands(
        materialize(signatures, "signatures"), _PERMUTATION_BANDING, threshold
    )


def shingle_containment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the (document, corpus shingle) pairs where the document contains all three words of the shingle."""
    return jobs.write_containment(
        _load_documents(spark, sf_dir), _create_output_dir(spark)
    )


def containment_candidates_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the containment job with sorted shingles, 20 permutations and five bands compared as sets."""
    input_path = stage_as_csv(load_table(spark, sf_dir, "wire_documents"))
    return jobs.run_containment_candidates(spark, input_path, _create_output_dir(spark))


def term_incidence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the binary term-document matrix as sparse rows, using a sorted, indexed vocabulary."""
    incidence_df, _ = _terms(spark, sf_dir)
    return write_table(
        incidence_df.toDF("new_id", "term", "term_id"),
        f"{_create_output_dir(spark)}/incidence",
    )


def linear_minhash_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each document's MinHash signature over its term IDs and return one row per hash value."""
    signatures = minhash.minhash_incidence(
        *_terms(spark, sf_dir), _hashes(spark, sf_dir)
    )
    written_df = write_table(signatures, f"{_create_output_dir(spark)}/signatures")
    return written_df.select("doc_id", F.posexplode("signature")).select(
        F.col("doc_id").alias("new_id"),
        F.col("pos").cast("bigint").alias("hash_no"),
        F.col("col").cast("bigint").alias("min_hash"),
    )


def word_candidates_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the term job: cleaning, term-document matrix, linear-hash MinHash and LSH bucketing with 20 bands."""
    input_path = stage_as_csv(
        load_table(spark, sf_dir, "wire_documents"), escape=BACKSLASH
    )
    return jobs.run_word_candidates(
        spark, input_path, _create_output_dir(spark), _hashes(spark, sf_dir)
    )


def archive_near_duplicates_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find candidate pairs in the tagged archive files using ordered three-word shingles."""
    input_path = stage_as_files(load_table(spark, sf_dir, "archive_files"))
    return jobs.run_archive_candidates(
        spark, input_path, _create_output_dir(spark), _hashes(spark, sf_dir)
    )


def document_ordered_shingles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ordered three-word shingles with their positions."""
    return duplicates.build_positional_shingles(_load_documents(spark, sf_dir))


def sorted_shingle_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct sorted three-word shingles with their document frequencies."""
    vocabulary = duplicates.build_sorted_shingle_vocabulary(
        _load_documents(spark, sf_dir)
    )
    label = format_shingle(F.col("shingle")).alias("label")
    return vocabulary.select("shingle", label, "document_count")


def shingle_incidence_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the shingle-document matrix as one posting list per shingle."""
    posting_lists = incidence.build_posting_lists(_load_shingle_sets(spark, sf_dir))
    return write_table(
        posting_lists.withColumnRenamed("feature", "shingle"),
        f"{_create_output_dir(spark)}/matrix",
    )


def permutation_minhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's minimum shingle position in each of 20 vocabulary permutations."""
    positions = as_positions(
        duplicates.compute_permutation_signatures(_load_documents(spark, sf_dir))
    )
    return positions.toDF("new_id", "ordering_no", "first_position")


def band_jaccard_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find document pairs whose permutation signatures have Jaccard similarity >= 0.8 in any band."""
    return _find_overlapping_bands(spark, sf_dir, 0.8)


def lsh_band_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the LSH buckets containing multiple documents, to expose skew in candidate pairs."""
    return duplicates.find_candidate_buckets(
        _load_documents(spark, sf_dir), _hashes(spark, sf_dir)
    )


def verified_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the candidate pairs with shingle Jaccard similarity >= 0.5."""
    return duplicates.find_verified_pairs(
        _load_documents(spark, sf_dir), _hashes(spark, sf_dir)
    )


def document_similarity_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all document pairs with shingle Jaccard similarity >= 0.8 using an exact similarity join."""
    pairs = similarity.similar_pairs(_load_shingle_sets(spark, sf_dir), 0.8)
    return pairs.withColumnRenamed("shared", "shared_shingles")


def document_nearest_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five nearest neighbors among those with Jaccard similarity >= 0.2."""
    neighbors = similarity.nearest_neighbors(_load_shingle_sets(spark, sf_dir), 0.2, 5)
    return neighbors.withColumnRenamed("doc_id", "new_id")


def lsh_band_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare LSH band counts by number of candidate pairs, precision and recall."""
    return duplicates.evaluate_band_counts(
        _load_documents(spark, sf_dir), _hashes(spark, sf_dir)
    )


def archive_matches_in_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find archive documents that are near-duplicates of a stored document with a different ID."""
    records = archive.split_into_records(load_corpus(spark, sf_dir, "archive_files"))
    return duplicates.find_redelivered_documents(
        archive.extract_documents(records), _load_documents(spark, sf_dir)
    )


def archive_refresh_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the document store and its near-duplicate pairs from the tagged archive files."""
    hashes = _hashes(spark, sf_dir)
    output_dir = _create_output_dir(spark)
    DocumentPairStore(spark, output_dir, hashes).seed(_load_documents(spark, sf_dir))
    return run_archive_refresh(
        spark,
        stage_as_files(load_table(spark, sf_dir, "archive_files")),
        output_dir,
        1,
        hashes,
    )


def document_shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all passages of ten or more words common to two documents, with the start position in each."""
    return duplicates.find_common_passages(_load_documents(spark, sf_dir))


def document_latent_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return document loadings on the term matrix's top ten SVD factors and write the term loadings."""
    entries = incidence.build_incidence(
        duplicates.build_term_sets(_load_documents(spark, sf_dir))
    ).toDF("row", "column")
    factors = singular_vectors(
        materialize(entries.withColumn("value", F.lit(1.0)), "cells"),
        10,
        tolerance=0.025,
    )
    write_table(
        factors.loadings("column", "term"), f"{_create_output_dir(spark)}/term_loadings"
    )
    return factors.loadings("row", "new_id")


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents into the connected components of the candidate pair graph."""
    return duplicates.clusters(_load_documents(spark, sf_dir), _hashes(spark, sf_dir))


def near_duplicate_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a minimal word-level diff between each near-duplicate and its original."""
    return duplicates.diff_near_duplicates(
        _load_documents(spark, sf_dir), _hashes(spark, sf_dir)
    )


def approx_shingle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct shingles of one to five words, to size a similarity job."""
    return sketches.estimate_shingle_counts(
        _load_documents(spark, sf_dir), tokenize_letters(F.col("body")), range(1, 6)
    )


def shingle_containment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each document with the corpus shingles whose words it all contains, without writing the result."""
    documents = _load_documents(spark, sf_dir)
    vocabulary = materialize(
        duplicates.build_sorted_shingle_vocabulary(documents).select("shingle"),
        "vocabulary",
    )
    return contained_shingles(
        duplicates.build_word_sets(documents), repartition_scan(vocabulary)
    )


def lsh_bucket_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find document pairs whose term signatures are identical in at least one band."""
    hashes = _hashes(spark, sf_dir)
    signatures = minhash.minhash_incidence(*_terms(spark, sf_dir), hashes)
    return lsh.find_candidate_pairs(
        materialize(signatures, "signatures"), _banding(hashes)
    )


def lsh_band_jaccard_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find document pairs whose permutation signatures have Jaccard similarity >= 0.5 in any band."""
    return _find_overlapping_bands(spark, sf_dir, 0.5).select("doc1", "doc2")


def shingle_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct shingles of letter tokens with their document frequencies."""
    return incidence.build_vocabulary(_load_shingle_sets(spark, sf_dir)).toDF(
        "shingle", "document_count"
    )


def union_distinct_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the candidate pairs across shingle signature bands, emitting each from its first matching band."""
    hashes = _hashes(spark, sf_dir)
    signatures = materialize(
        duplicates.compute_signatures(_load_documents(spark, sf_dir), hashes),
        "signatures",
    )
    return lsh.find_distinct_bucket_pairs(_banding(hashes).cut(signatures))


def shingles_ordered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingles of letter tokens as an array, preserving order and duplicates."""
    shingles = ordered_shingles(tokenize_letters(F.col("body"))).alias("shingles")
    return _load_documents(spark, sf_dir).select("new_id", shingles)


def shingles_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct sorted shingles, formatted as "(a, b, c)"."""
    incidence_df = incidence.build_incidence(
        duplicates.build_sorted_shingle_sets(_load_documents(spark, sf_dir))
    )
    return incidence_df.select(
        "doc_id", format_shingle(F.col("feature")).alias("label")
    )


def term_incidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sparse term-document matrix without writing it."""
    incidence_df, _ = _terms(spark, sf_dir)
    return incidence_df


def incidence_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the binary term-document matrix in tiles of 64 consecutive document IDs."""
    return incidence.build_matrix_tiles(
        duplicates.build_term_sets(_load_documents(spark, sf_dir))
    )


def minhash_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's linear-hash MinHash signature over its term IDs as an array."""
    return minhash.minhash_incidence(*_terms(spark, sf_dir), _hashes(spark, sf_dir))


def minhash_permutation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's permutation MinHash signature as an array."""
    return duplicates.compute_permutation_signatures(_load_documents(spark, sf_dir))


def lsh_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each document's shingle signature into 20 LSH bands."""
    hashes = _hashes(spark, sf_dir)
    return _banding(hashes).cut(
        duplicates.compute_signatures(_load_documents(spark, sf_dir), hashes)
    )


def near_duplicate_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of stored documents whose shingle signatures are identical in at least one band."""
    hashes = _hashes(spark, sf_dir)
    signatures = materialize(
        duplicates.compute_signatures(_load_documents(spark, sf_dir), hashes),
        "signatures",
    )
    return lsh.find_candidate_pairs(signatures, _banding(hashes))
