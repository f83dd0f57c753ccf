"""Test the LSA model against a dense SVD, and decontamination against injected benchmark leaks."""

import random

import numpy as np
import pytest

from tallymill.llm import decontamination, latent
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    prose,
)

ITEM_SCHEMA = "item_id bigint, text string, solution string"


@pytest.mark.parametrize(
    "terms, power_iterations, error", [(12, 0, 1e-3), (400, 3, 0.02)]
)
def test_singular_values_and_vectors_match_dense_svd(
    spark, terms, power_iterations, error
):
    rng = np.random.default_rng(1)
    term_ids = (
        3 * (rng.zipf(1.5, (900, 8)) % (terms // 3)) + np.arange(900)[:, None] % 3
    ).astype(np.uint16)
    term_ids[::5, 6:] = latent.PADDING_TERM
    counts = (term_ids[:, :, None] == np.arange(terms)).sum(axis=1)
    matrix = counts * np.log(901 / ((counts > 0).sum(axis=0) + 0.5))
    matrix *= np.repeat([1, 1, 2], 300)[:, None] / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    rows = [
        (8, weight, block.tobytes())
        for weight, block in zip([1.0, 1.0, 4.0], np.split(term_ids, 3))
    ]
    passages_df = documents(spark, rows, latent.PASSAGE_SCHEMA)
    model = latent.fit_lsa_model(
        passages_df, 3, oversampling=12, power_iterations=power_iterations
    )
    expected = np.linalg.svd(matrix, compute_uv=False)[:3]
    assert model.singular_values == pytest.approx(expected, rel=error)
    assert np.linalg.norm(matrix @ model.axes[:terms], axis=0) == pytest.approx(
        expected, rel=error
    )


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(2)
    for _ in range(200):
        left, right = (rng.choices("abcd", k=rng.randrange(70)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_char in left:
            prev_row = list(row)
            for j, right_char in enumerate(right, 1):
                row[j] = (
                    prev_row[j - 1] + 1
                    if left_char == right_char
                    else max(prev_row[j], row[j - 1])
                )
        assert decontamination.lcs_length(left, right) == row[-1]


def test_detects_copies_and_paraphrases_without_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200_000)
    rng = random.Random(3)
    questions = [prose(rng, rng.randrange(24, 60)) for _ in range(400)]
    items = [
        (item_id, " ".join(words), f"answer{item_id}")
        for item_id, words in enumerate(questions)
    ]

    def paraphrase(item_id):
        words = questions[item_id]
        split_index = len(questions[item_id]) * 2 // 5
        return apply_random_edits(
            rng, words[split_index:] + words[:split_index], len(words) // 10
        )

    injected = [
        [word.upper() + "," for word in questions[item_id]] for item_id in range(200)
    ]
    injected += [
        [*paraphrase(item_id), f"answer{item_id}"] for item_id in range(200, 300)
    ]
    injected += [[*paraphrase(item_id), "unknown"] for item_id in range(300, 400)] + [
        []
    ] * 300
    rows = enumerate(
        " ".join(prose(rng, rng.randrange(200)) + words + prose(rng, 50))
        for words in injected
    )
    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    leaks = decontamination.find_leaks(
        documents(spark, rows), benchmark_df, "solution"
    ).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks)
    assert sorted(leak.doc_id for leak in leaks if leak.kind == "copy") == list(
        range(200)
    )
    paraphrase_ids = {leak.doc_id for leak in leaks if leak.kind == "paraphrase"}
    assert paraphrase_ids <= set(range(200, 300)) and len(paraphrase_ids) >= 95


def test_detects_long_verbatim_excerpts(spark):
    rng = random.Random(5)
    spans = [
        (58, 14, 44),
        (58, 0, 40),
        (128, 29, 99),
        (128, 58, 71),
        (58, 20, 33),
        (58, 20, 32),
    ] * 10
    questions = [prose(rng, size) for size, _, _ in spans]
    excerpts = [
        ["from", *words[start:end], "to"]
        for words, (_, start, end) in zip(questions, spans)
    ]
    df = documents(
        spark,
        enumerate(
            " ".join(prose(rng, 90) + words + prose(rng, 90)) for words in excerpts
        ),
    )
    items = [
        (item_id, " ".join(words), None) for item_id, words in enumerate(questions)
    ]
    leaks = decontamination.find_leaks(
        df, documents(spark, items, ITEM_SCHEMA)
    ).collect()
    expected = [
        (item_id, item_id)
        for item_id, (_, start, end) in enumerate(spans)
        if end - start >= 13
    ]
    assert len(leaks) == len(expected)
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == expected


def test_short_questions_match_with_their_answers_or_verbatim(spark):
    rng = random.Random(6)
    question = [f"q{i}" for i in range(7)]
    answer = prose(rng, 30)
    # Synthetic benchmark items.
    items = [
        (1, " ".join(question), " ".join(answer)),
        (2, "Name the red moon", None),
        (3, "Capital of Zorb?", "Quux"),
    ]
    contaminated = [
        (1, question + answer),
        (2, ["NAME the red, moon!"]),
        (3, ["capital of zorb? Answer: Quux"]),
    ]
    clean = [
        question,
        ["name the moon red"],
        ["name the big red moon"],
        ["capital of zorb"],
        ["quux"],
    ]
    rows = contaminated + list(enumerate(clean, 4))
    rows = [
        (doc_id, " ".join(prose(rng, 47) + words + prose(rng, 40)))
        for doc_id, words in rows
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), "solution"
    )
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks_df.collect()) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark, as_if_large):
    rng = random.Random(4)
    item = " ".join(prose(rng, 20))
    long_item = prose(rng, 640)
    items = [
        (1, item, None),
        (1, item, None),
        (None, item, None),
        (2, None, None),
        (3, "", ""),
        (4, "too short", None),
    ]
    items += [
        (5, " ".join(long_item), None),
        (6, "«Élan» — 山水人天地玄黄宇宙洪荒", None),
    ]
    contaminated = [
        (1, " ".join(prose(rng, 200_000)) + f" {item}"),
        (2, item),
        (2, item),
        (None, item),
    ]
    contaminated += [
        (3, " ".join(long_item[300:450])),
        (4, "élan山水人天地玄黄宇宙洪荒。"),
        (2, "too short"),
    ]
    clean = [(2, "short too"), (5, None), (6, ""), (None, "?!")]
    df = documents(spark, contaminated + clean)
    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    marked_df = decontamination.mark_contaminated(
        df, decontamination.find_leaks(df, benchmark_df)
    )
    expected = [
        (doc_id, True, ids)
        for (doc_id, _), ids in zip(contaminated, [[None, 1]] * 4 + [[5], [6], [4]])
    ]
    expected += [(doc_id, False, []) for doc_id, _ in clean]
    assert_same_rows(
        marked_df.select("doc_id", "contaminated", "leaks.item_id"), expected
    )
    clean_df = decontamination.decontaminate(df, benchmark_df)
    assert_same_rows(clean_df.select("doc_id", "text"), clean)
    assert_columns_preserved(clean_df, df)


@pytest.mark.parametrize(
    "rows, items", [([], []), ([], [(1, "a b c d e f g h", None)]), ([(1, "a b")], [])]
)
def test_handles_empty_inputs(spark, rows, items):
    clean_df = decontamination.decontaminate(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(clean_df.select("doc_id", "text"), rows)


def test_common_phrases_drop_no_rows_but_rare_short_items_do(spark):
    rng = random.Random(7)
    stopwords = ["the", "of the", "a"]
    texts = [
        " ".join(f"{word} {rng.choice(stopwords)}" for word in prose(rng, 40))
        for _ in range(200)
    ]
    texts[5] += " name the crimson moon"
    df = documents(spark, enumerate(texts))
    items = [(1, "The", None), (2, "of the", None), (3, "Name the crimson moon", None)]
    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    marked_df = decontamination.mark_contaminated(
        df, decontamination.find_leaks(df, benchmark_df)
    )
    expected = [
        (doc_id, doc_id == 5, ["commonplace"] * 2 + ["copy"] * (doc_id == 5))
        for doc_id in range(200)
    ]
    assert_same_rows(marked_df.select("doc_id", "contaminated", "leaks.kind"), expected)
    assert decontamination.decontaminate(df, benchmark_df).count() == 199


def test_retrieval_recall_is_at_least_90_percent_of_exhaustive_search(
    spark, monkeypatch
):
    rng = random.Random(8)
    questions = [prose(rng, rng.randrange(24, 60)) for _ in range(150)]
    # Replace every seventh word so that no verbatim run is long enough for the n-gram lookup.
    paraphrases = [
        [word if i % 7 else "other" for i, word in enumerate(words)]
        for words in questions[:80]
    ]
    df = documents(
        spark,
        enumerate(
            " ".join(prose(rng, rng.randrange(30)) + words) for words in paraphrases
        ),
    )
    benchmark_df = documents(
        spark,
        [(n, " ".join(words), None) for n, words in enumerate(questions)],
        ITEM_SCHEMA,
    )

    def collect_leak_pairs():
        return set(
            decontamination.find_leaks(df, benchmark_df)
            .select("doc_id", "item_id")
            .collect()
        )

    def generate_all_candidates(searcher, term_ids):
        return (
            (passage, probe, 1.0)
            for passage in range(len(term_ids))
            for probe in range(len(searcher.probes))
        )

    retrieved = collect_leak_pairs()
    monkeypatch.setattr(
        decontamination._BlockSearcher, "_candidates", generate_all_candidates
    )
    exhaustive = collect_leak_pairs()
    assert (
        len(exhaustive) >= 75
        and retrieved <= exhaustive
        and len(retrieved) >= 0.9 * len(exhaustive)
    )


def test_reports_earliest_of_tied_leaks_for_an_item(spark):
    rng = random.Random(9)
    item = [f"rare{i}" for i in range(16)]
    df = documents(
        spark, [(1, " ".join(prose(rng, 160) + item + prose(rng, 160) + item))]
    )
    (leak,) = decontamination.find_leaks(
        df, documents(spark, [(1, " ".join(item), None)], ITEM_SCHEMA)
    ).collect()
    assert (leak.kind, leak.word) == ("copy", 160)
