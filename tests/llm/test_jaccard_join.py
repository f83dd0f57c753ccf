"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallymill.llm import collisions, jaccard_join, jaccard_tiles
from tallymill.llm.segments import SimilarityScheme
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    prose,
)


def generate_near_duplicate_texts():
    """Generate edit chains above and below the similarity threshold, boilerplate-heavy texts and short texts."""
    rng, texts = random.Random(4), []
    for size in (8, 20, 36, 60, 68, 130, 260, 500):
        variants = [prose(rng, size)]
        while len(variants) < 22:
            parent = rng.choice(variants)
            edited = apply_random_edits(rng, parent, 1 + rng.randrange(1 + size // 35))
            variants.append(rng.choice([edited, parent[: len(parent) * 9 // 10 + 1]]))
        texts += variants
    boilerplate = prose(rng, 70)
    texts += [boilerplate + prose(rng, rng.randrange(25)) for _ in range(50)]
    texts += map(
        list,
        ["abcdefgh", "abcdefghi", "ABCDEFGH", "abcd", "abcd", "abc", "É", "é", "", ""],
    )
    return dict(zip(rng.sample(range(-100, 1000), len(texts)), texts))


def brute_force_jaccard_join(texts, scheme):
    def build_shingles(words):
        words = [word.encode().lower() for word in words]
        return {
            tuple(words[i : i + scheme.width])
            for i in range(max(len(words) - scheme.width + 1, 1))
        } - {()}

    sets = {doc_id: build_shingles(words) for doc_id, words in texts.items()}
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    return sets, [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= scheme.percent * len(sets[a] | sets[b])
    ]


def create_documents_df(spark, texts):
    return documents(
        spark,
        [(doc_id, " \n"[doc_id % 2].join(words)) for doc_id, words in texts.items()],
    )


@pytest.fixture
def small_tiles(as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "TILE_SETS", 4)
    monkeypatch.setattr(collisions, "BUFFERED_ENTRIES", 500)


def test_connected_components_match_brute_force(spark, small_tiles):
    texts = generate_near_duplicate_texts()
    shingle_sets, edges = brute_force_jaccard_join(texts, SimilarityScheme())
    component_ids = {doc_id: doc_id for doc_id in texts}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    ]
    assert_same_rows(
        jaccard_join.find_near_duplicate_components(create_documents_df(spark, texts)),
        expected,
    )


@pytest.mark.parametrize(
    "scheme", [SimilarityScheme(), SimilarityScheme(percent=40, width=2)], ids=repr
)
def test_similar_pairs_match_brute_force(spark, small_tiles, scheme):
    texts = generate_near_duplicate_texts()
    shingle_sets, edges = brute_force_jaccard_join(texts, scheme)
    duplicate_ids = {b for a, b in edges if shingle_sets[a] == shingle_sets[b]}
    expected = [pair for pair in edges if not duplicate_ids & set(pair)]
    assert_same_rows(
        jaccard_join.similar_pairs(create_documents_df(spark, texts), scheme), expected
    )


def test_keeps_one_row_per_component_with_edge_case_rows(spark):
    rng = random.Random(5)
    long_doc = prose(rng, 60_000)
    expected = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "a b"),
        (3, "c d"),
        (None, "e f"),
        (5, " ".join(long_doc)),
        (7, "x" * 10**6),
    ]
    duplicates = [
        (3, "a b"),
        (None, "A  B"),
        (None, "e f"),
        (6, " ".join(apply_random_edits(rng, long_doc, 600))),
        (8, "X" * 10**6),
    ]
    df = documents(spark, expected + duplicates)
    deduped_df = jaccard_join.drop_near_duplicates(df)
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
    assert_columns_preserved(deduped_df, df)


def test_large_component_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    tile_row_counts = []
    original_verify = jaccard_tiles._verify

    def count_and_verify(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(jaccard_tiles, "_verify", count_and_verify)
    base = prose(rng, 70)
    texts = dict(
        enumerate([*(apply_random_edits(rng, base, 1) for _ in range(3000)), base])
    )
    components_df = jaccard_join.find_near_duplicate_components(
        create_documents_df(spark, texts)
    )
    assert_same_rows(
        components_df.groupBy("component_id").agg(F.count("*")), [(0, 3001)]
    )
    assert sum(tile_row_counts) < 3 * len(texts)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        jaccard_join.find_near_duplicate_components(documents(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError):
        SimilarityScheme(percent=0)
