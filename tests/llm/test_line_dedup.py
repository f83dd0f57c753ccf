"""Test line-level deduplication against a brute-force reference."""

import re
from collections import defaultdict

import pytest

from tallymill.llm import line_dedup
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import assert_columns_preserved, by_id, documents

ROWS = [
    *(
        (n, f"own {n}\n Sign-off\t\n\nshared {n // 3}\nSIGN-OFF\r")
        for n in range(10, 90)
    ),
    *[(1, None), (2, ""), (3, "\n \n"), (4, "É\né\nÉ"), (5, "É\n\xa0é"), (6, "é\nÉ")],
    *[
        (7, "again\nagain"),
        (7, "again\nagain"),
        (7, "sign-off"),
        (None, "again\nsign-off"),
        (-1, "own 10"),
    ],
    (
        8,
        "\n".join(f"own {n}" if n % 1000 == 63 else f"long {n}" for n in range(30_000)),
    ),
]


def compute_expected_rows(min_documents, keep_first):
    def normalize(line):
        return line.encode().strip().lower()

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for row in sorted(set(ROWS), key=by_id):
        for position, line in enumerate((row[1] or "").split("\n")):
            docs_by_line[normalize(line)].add(row)
            first_occurrence.setdefault(normalize(line), (row, position))
    for row in ROWS:
        lines = (row[1] or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if not normalize(line)
            or len(docs_by_line[normalize(line)]) < min_documents
            or (keep_first and first_occurrence[normalize(line)] == (row, position))
        ]
        yield row[0], len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("min_documents, keep_first", [(1, True), (3, False)])
def test_deduplicated_texts_match_brute_force(
    spark, as_if_large, stored_plans, min_documents, keep_first
):
    df = documents(spark, ROWS)
    deduped_df = line_dedup.apply_bitmaps(
        df, line_dedup.build_keep_bitmaps(df, min_documents, keep_first)
    )
    actual_df = deduped_df.select(
        "document.doc_id", "n_lines", "n_dropped", "kept_text"
    )
    assert_same_rows(actual_df, compute_expected_rows(min_documents, keep_first))
    plans = "".join([*stored_plans, get_physical_plan(actual_df)])
    assert "rangepartitioning" in plans and not re.search("Python|Pandas|Arrow", plans)


def test_hot_key_handling_matches_brute_force_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", 0.001)
    monkeypatch.setattr(line_dedup, "DRAWS_PER_PARTITION", 5_000)
    df = documents(spark, ROWS)
    deduped_df = line_dedup.drop_duplicate_lines(df, min_documents=3)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(row[0], row[3]) for row in compute_expected_rows(3, True)],
    )
    assert_columns_preserved(deduped_df, df)


def test_bitmap_omits_words_with_no_dropped_lines(spark):
    lines = [str(n) for n in range(200)]
    bitmaps_df = line_dedup.build_keep_bitmaps(
        documents(spark, [(1, "130\n131"), (2, "\n".join(lines))])
    )
    assert_same_rows(bitmaps_df.drop("doc_key"), [(2, 2, {2: ~0b1100})])


def test_handles_empty_input(spark):
    assert line_dedup.drop_duplicate_lines(documents(spark, [])).collect() == []
