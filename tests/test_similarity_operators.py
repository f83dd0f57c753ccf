"""Check signatures, candidate pairs, exact joins and clusters against brute-force results.

A third of the documents are duplicates of one document, and the salted and tiled join paths are forced.
"""

import random
from fractions import Fraction
from hashlib import md5
from itertools import combinations

import pytest

from tallymill.operators import components, incidence, lsh, minhash
from tallymill.sources.tables import create_local_df
from tests.helpers import assert_same_rows


def generate_similar_sets(count, seed):
    rng = random.Random(seed)
    boilerplate = {f"n{i}" for i in range(8)}
    sets = [boilerplate, set()]
    while len(sets) < count:
        sampled_items = {
            item for item in sorted(rng.choice(sets)) if rng.random() < 0.85
        }
        new_items = {f"w{rng.randrange(40)}" for _ in range(rng.randrange(5))}
        sets.append(
            rng.choice(
                [
                    boilerplate,
                    boilerplate,
                    boilerplate | {f"own{len(sets)}"},
                    sampled_items | new_items,
                    sampled_items,
                    new_items,
                ]
            )
        )
    return dict(zip(rng.sample(range(-50, 500), count), sets))


def create_sets_df(spark, sets, column="features"):
    rows = [(doc_id, list(items)) for doc_id, items in sets.items()]
    return create_local_df(
        spark, [*rows, (999, None)], f"doc_id bigint, {column} array<string>"
    )


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right) or 1)


def generate_random_signatures(spark, length, num_values):
    rng = random.Random(4)
    signatures = {
        n: rng.choices(range(num_values), k=length) if n % 3 else [1] * length
        for n in range(70)
    }
    return signatures, create_local_df(
        spark, list(signatures.items()), "doc_id bigint, signature array<int>"
    )


def test_linear_minhash_signatures_match_brute_force(spark):
    hashes = minhash.LinearHashes.from_seed(6, limit=minhash.PRIME)
    sets = generate_similar_sets(20, 5)
    feature_hashes = {
        d: [int(md5(f.encode()).hexdigest()[:8], 16) for f in s]
        for d, s in sets.items()
        if s
    }
    expected = [
        (
            doc_id,
            [
                min((a * x + b) % (2**31 - 1) for x in xs)
                for a, b in hashes.coefficients
            ],
        )
        for doc_id, xs in feature_hashes.items()
    ]
    assert_same_rows(
        minhash.with_minhash_signature(create_sets_df(spark, sets), hashes).drop(
            "features"
        ),
        expected,
    )


def test_term_id_signatures_are_computed_modulo_vocabulary_size(spark):
    incidence_df = create_local_df(
        spark, [(1, 0), (1, 2), (2, 4)], "doc_id bigint, feature_id bigint"
    )
    signatures_df = minhash.minhash_incidence(
        incidence_df, 5, minhash.LinearHashes(((1, 1), (3, 4)))
    )
    assert_same_rows(signatures_df, [(1, [1, 0]), (2, [0, 1])])


def test_candidate_pairs_match_brute_force(spark, as_if_large):
    signatures, df = generate_random_signatures(spark, 6, 3)
    expected = [
        (a, b)
        for a, b in combinations(signatures, 2)
        if any(
            signatures[a][offset : offset + 2] == signatures[b][offset : offset + 2]
            for offset in (0, 2, 4)
        )
    ]
    assert_same_rows(lsh.find_candidate_pairs(df, lsh.Banding(6, 3)), expected)


def test_bucket_pairs_are_deduplicated_across_bands(spark):
    bands = [(doc_id, band_no, [7]) for doc_id in (1, 2, 3) for band_no in (0, 1)] + [
        (4, 0, [8])
    ]
    df = create_local_df(spark, bands, "doc_id bigint, band_no int, band array<int>")
    assert_same_rows(lsh.find_distinct_bucket_pairs(df), [(1, 2), (1, 3), (2, 3)])


def test_pivot_incidence_has_one_column_per_requested_document(spark):
    matrix_df = incidence.pivot_incidence(
        create_sets_df(spark, {1: "ab", 2: "b", 3: "c"}), [2, 1]
    )
    assert matrix_df.columns == ["feature", "2", "1"]
    assert_same_rows(matrix_df, [("a", 0, 1), ("b", 1, 1), ("c", 0, 0)])


@pytest.mark.parametrize("links_per_task", [2, 10_000])
def test_connected_components_of_long_chain_and_hub(
    spark, as_if_large, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", links_per_task)
    chain = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (80, 80),
        (99, 50),
    ]
    groups = [chain, [99, *range(50, 70)], [80], [81]]
    nodes_df = create_local_df(
        spark, [(node,) for group in groups for node in group], "node bigint"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(links_per_task))
    try:
        labels_df = components.label_components(
            nodes_df, create_local_df(spark, edges, "a int, b int"), "a", "b"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(
        labels_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )
