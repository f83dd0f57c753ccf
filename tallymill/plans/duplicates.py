"""Near-duplicate detection for newswire documents, using three kinds of features.

* *Letter shingles*: case-sensitive n-grams of words made of ASCII letters and +.
* *Sorted shingles*: n-grams of words split on ASCII whitespace, ignoring order within the n-gram.
* *Terms*: single lowercase words split on Unicode whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import positional_match_ratio
from tallymill.functions.shingles import ordered_shingles, sorted_shingles
from tallymill.functions.text import (
    remove_end_of_text_chars,
    tokenize_letters,
    whitespace_words,
)
from tallymill.operators import incidence, lsh, minhash, similarity
from tallymill.operators.components import label_components
from tallymill.operators.copies import CopyGroups, group_copies
from tallymill.operators.edits import diff_words
from tallymill.operators.lsh import Banding
from tallymill.operators.minhash import LinearHashes
from tallymill.operators.passages import find_shared_passages
from tallymill.operators.permutations import Shuffles
from tallymill.operators.skew import salted_lookup_join
from tallymill.workspace import materialize

SHINGLE_SIZE = 3
BAND_COUNT = 20
SIMILARITY_THRESHOLD = 0.5


def _select_with_doc_id(documents: DataFrame, name: str, column: Column) -> DataFrame:
    return documents.select(F.col("new_id").alias("doc_id"), column.alias(name))


def build_letter_shingle_sets(
    documents: DataFrame, size: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``(doc_id, features)`` with each row's distinct letter shingles."""
    shingles = ordered_shingles(tokenize_letters(F.col("body")), size)
    return _select_with_doc_id(documents, "features", F.array_distinct(shingles))


def build_sorted_shingle_sets(
    documents: DataFrame, size: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``(doc_id, features)`` with each row's distinct sorted shingles."""
    shingles = sorted_shingles(whitespace_words(F.col("body")), size)
    return _select_with_doc_id(documents, "features", shingles)


def build_term_sets(documents: DataFrame, min_words: int = SHINGLE_SIZE) -> DataFrame:
    """Return ``(doc_id, features)`` with each row's distinct terms, or null if it is too short to shingle."""
    terms = whitespace_words(
        F.lower(remove_end_of_text_chars(F.col("body"))), unicode=True
    )
    features = F.when(
        F.array_size("features") >= min_words, F.array_distinct("features")
    )
    return _select_with_doc_id(documents, "features", terms).withColumn(
        "features", features
    )


def build_word_sets(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, words)`` with each row's distinct words, tokenized as for sorted shingles."""
    return _select_with_doc_id(
        documents, "words", F.array_distinct(whitespace_words(F.col("body")))
    )


def build_positional_shingles(
    documents: DataFrame, size: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``(new_id, start_no, shingle)`` for every verbatim word n-gram, with 1-based positions."""
    words = whitespace_words(remove_end_of_text_chars(F.col("body")), unicode=True)
    shingles = F.posexplode(ordered_shingles(words, size)).alias("start_no", "shingle")
    return documents.select("new_id", shingles).withColumn(
        "start_no", F.col("start_no") + 1
    )


def build_sorted_shingle_vocabulary(
    documents: DataFrame, size: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``(shingle, document_count)`` for each distinct sorted shingle in the corpus."""
    vocabulary = incidence.build_vocabulary(build_sorted_shingle_sets(documents, size))
    return vocabulary.withColumnRenamed("feature", "shingle")


def compute_permutation_signatures(
    documents: DataFrame, num_permutations: int = 20
) -> DataFrame:
    """Return the position of each document's first sorted shingle in each permutation of the vocabulary."""
    vocabulary = materialize(
        build_sorted_shingle_vocabulary(documents).select("shingle"), "vocabulary"
    )
    return Shuffles(vocabulary, num_permutations).own_signatures(
        build_sorted_shingle_sets(documents)
    )


def compute_signatures(
    documents: DataFrame, hashes: LinearHashes, size: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``(doc_id, signature)`` with the MinHash signature of each row that has letter shingles."""
    return minhash.with_minhash_signature(
        build_letter_shingle_sets(documents, size), hashes
    ).drop("features")


def find_candidate_buckets(
    documents: DataFrame, hashes: LinearHashes, bands: int = BAND_COUNT
) -> DataFrame:
    """Return the LSH buckets with multiple documents, and the number of candidate pairs in each."""
    buckets = lsh.find_shared_buckets(
        Banding(len(hashes), bands).cut(compute_signatures(documents, hashes))
    )
    doc_count = F.col("document_count")
    return buckets.select(
        "band_no",
        F.array_join(F.col("band").cast("array<string>"), ",").alias("bucket"),
        doc_count,
        "first_doc",
        F.shiftright(doc_count * (doc_count - 1), 1).alias("pair_count"),
    )


def _group_duplicates_with_signatures(
    documents: DataFrame, hashes: LinearHashes
) -> CopyGroups:
    """Group documents with identical letter shingles, keeping ``features``, ``size`` and ``signature``."""
    signatures = minhash.with_minhash_signature(
        build_letter_shingle_sets(documents), hashes
    )
    materialized = materialize(
        signatures.withColumn("size", F.array_size("features")), "signed"
    )
    return group_copies(materialized, "features")


def find_verified_pairs(
    documents: DataFrame,
    hashes: LinearHashes,
    bands: int = BAND_COUNT,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard ``threshold``, with exact and estimated similarity."""
    banding = Banding(len(hashes), bands)
    groups = _group_duplicates_with_signatures(documents, hashes)
    representatives = groups.leaders
    candidates = similarity.with_documents(
        lsh.find_representative_candidates(groups, banding),
        representatives,
        representatives,
        "size",
        "features",
        "signature",
    )
    estimate = positional_match_ratio(F.col("signature1"), F.col("signature2")).alias(
        "estimate"
    )
    pairs = similarity.verify(candidates, threshold).select(
        "doc1", "doc2", "jaccard", estimate
    )
    return groups.expand(pairs)


def evaluate_band_counts(
    documents: DataFrame,
    hashes: LinearHashes,
    band_counts: Sequence[int] = (5, 10, 20, 25, 50),
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Count the candidate pairs and true positives that each band count produces."""
    bandings = [Banding(len(hashes), bands) for bands in band_counts]
    groups = _group_duplicates_with_signatures(documents, hashes)
    cores = similarity.shared_cores(groups.leaders, threshold)
    candidates = similarity.core_candidates(cores, threshold)
    candidates = similarity.with_documents(candidates, cores, cores, "size", "features")
    similar_pairs = similarity.verify(candidates, threshold).select("doc1", "doc2")
    return lsh.compare_bandings(
        groups, similar_pairs.union(groups.inner_pairs()), bandings
    )


def clusters(
    documents: DataFrame, hashes: LinearHashes, bands: int = BAND_COUNT
) -> DataFrame:
    """Return ``(new_id, cluster_id, cluster_size)`` from the connected components of the candidate graph."""
    banding = Banding(len(hashes), bands)
    edges = lsh.build_bucket_edges(
        banding.cut(materialize(compute_signatures(documents, hashes), "signatures"))
    )
    nodes = documents.select(F.col("new_id").alias("node"))
    components = label_components(nodes, edges.distinct(), "doc_id", "first_doc")
    return components.toDF("new_id", "cluster_id", "cluster_size")


def diff_near_duplicates(
    documents: DataFrame, hashes: LinearHashes, bands: int = BAND_COUNT
) -> DataFrame:
    """Compute a minimal diff of letter tokens between each near-duplicate and its original, with 1-based positions.

    The original is the candidate with the lowest id. It is always the first document of one of the duplicate's
    buckets, so no pairs need to be enumerated. ``kept_count`` is the number of unchanged words.
    """
    edges = lsh.build_bucket_edges(
        Banding(len(hashes), bands).cut(
            materialize(compute_signatures(documents, hashes), "signatures")
        )
    )
    duplicates = materialize(
        edges.groupBy("doc_id").agg(F.min("first_doc")).toDF("new_id", "original_id"),
        "copies",
    )
    texts = documents.select(
        "new_id", F.array_join(tokenize_letters(F.col("body")), " ")
    )
    text_pairs = duplicates.join(texts.toDF("new_id", "copy"), "new_id")
    text_pairs = salted_lookup_join(
        text_pairs,
        texts.toDF("original_id", "original"),
        ["original_id"],
        "new_id",
        counted=duplicates,
    )
    return text_pairs.withColumn(
        "edits", diff_words(F.col("original"), F.col("copy"))
    ).select(
        "new_id",
        "original_id",
        (F.size(F.split("copy", " ")) - F.size("edits.added_at")).alias("kept_count"),
        F.size("edits.removed_at").alias("removed_count"),
        F.size("edits.added_at").alias("added_count"),
        "edits.*",
    )


def find_redelivered_documents(
    delivered_docs: DataFrame,
    stored_docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``(delivered_id, stored_id, jaccard)`` for documents redelivered under a different id.

    Delivered records with the same id form one document, with the union of their shingles. A union
    too large to match even the longest stored document is dropped before ``collect_list``, so a
    faulty feed that reuses one id on millions of records cannot make a task run out of memory.
    """
    stored_sets = materialize(build_letter_shingle_sets(stored_docs), "stored")
    max_stored_size = stored_sets.agg(F.max(F.array_size("features"))).first()[0] or 0
    size_limit = max_stored_size // similarity.exact_threshold(threshold)
    record_sets = build_letter_shingle_sets(
        delivered_docs.filter(F.col("new_id").isNotNull())
    )
    doc_features = materialize(
        incidence.build_incidence(record_sets).distinct(), "delivered"
    )
    oversized_docs = materialize(
        doc_features.groupBy("doc_id").count().filter(F.col("count") > size_limit),
        "oversized",
    )
    delivered_sets = (
        doc_features.join(oversized_docs, "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(F.collect_list("feature").alias("features"))
    )
    pairs = similarity.similar_across(
        materialize(delivered_sets, "delivered"), stored_sets, threshold
    )
    return pairs.filter(F.col("doc1") != F.col("doc2")).select(
        F.col("doc1").alias("delivered_id"), F.col("doc2").alias("stored_id"), "jaccard"
    )


def find_common_passages(documents: DataFrame, min_words: int = 10) -> DataFrame:
    """Locate every maximal passage of at least ``min_words`` letter tokens shared by two documents."""
    return find_shared_passages(
        _select_with_doc_id(documents, "words", tokenize_letters(F.col("body"))),
        min_words,
    )
