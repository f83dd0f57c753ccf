"""Test which rows each stage of the corpus pipeline retains."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    prose,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def folder(spark, tmp_path):
    item = " ".join(prose(random.Random(0), 30))
    create_local_df(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows(spark, folder):
    rng = random.Random(1)
    clean_texts = {
        doc_id: " ".join(prose(rng, 100_000 if doc_id == 20 else 120))
        for doc_id in [*range(30), None]
    }
    texts = {doc_id: f"{text}\nSubscribe now" for doc_id, text in clean_texts.items()}
    texts |= {40: None, 41: "", 42: "12345", 50: "subscribe now\n", 60: clean_texts[5]}
    texts[61] = " ".join(apply_random_edits(rng, clean_texts[6].split(), 1))
    texts[70] = " ".join(prose(rng, 99) + prose(random.Random(0), 30))
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    df = source_df = documents(spark, rows + rows[7:8], SCHEMA)

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, df, folder), "stage")
        assert_columns_preserved(output_df, source_df)
        dropped_ids.append(
            {
                row.doc_id
                for row in df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        df = output_df
    assert dropped_ids == [{40, 41, 42}, {50}, {7, 60, 61}, {70}]
    assert {
        row.doc_id: row.text for row in df.collect() if row.n_chars == len(row.text)
    } == clean_texts | {0: texts[0]}

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, df, folder).collect()
    assert {row.doc_id for row in encoded_rows} == set(clean_texts)
    for row in encoded_rows:
        ids = np.frombuffer(row.token_ids, "<u4")
        assert row.lossless and (len(ids), ids[0], ids[-1]) == (row.n_tokens, 1, 2)


def test_handles_empty_input(spark, folder):
    create_local_df(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_nulls_empty_texts_and_duplicate_rows(
    spark, folder, name, stage
):
    rows = [(1, None, None, None, None)] + [
        (2, "", "en", "web", 0),
        (3, "some words", "en", "web", 10),
    ] * 2
    expected = {"language_id": [3, 3], "jaccard_join": [1, 2, 2, 3]}.get(
        name, [1, 2, 2, 3, 3]
    )
    assert (
        sorted(
            row.doc_id
            for row in stage(spark, documents(spark, rows, SCHEMA), folder).collect()
        )
        == expected
    )
