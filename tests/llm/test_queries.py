"""Test the corpus queries on the stored tables against SQL or pure-Python references."""

import os
import random
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tallymill.llm import queries, queries_sql
from tallymill.llm.tables import SENTENCEPIECE_MODEL_FILE
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def stored(training_tables):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{training_tables}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.boilerplate_lines, queries_sql.BOILERPLATE_LINES),
        (queries.near_copy_classes, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.embedding_clusters, queries_sql.EMBEDDING_CLUSTERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, training_tables, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{training_tables}/{table}.parquet").create_view(
                table
            )
        actual = query(spark, training_tables)
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_token_ids_and_decoded_texts_match_sentencepiece(
    spark, training_tables, stored
):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )
    expected = []
    for doc_id, row in stored.items():
        ids = tokenizer.encode(row["text"], add_bos=True, add_eos=True)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, training_tables), expected)


def test_language_accuracy_on_held_out_documents(spark, training_tables, stored):
    held_out = [
        row
        for row in queries.language_predictions(spark, training_tables).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in stored if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == stored[row.doc_id]["lang"] for row in held_out
    ) >= 0.99 * len(held_out)


def test_secret_findings_match_regex_search(spark, stored, tmp_path):
    patterns = {
        "assign": (
            r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    # Add fake credentials and near misses to the stored texts.
    fragments = [
        "Token = ",
        "API_KEY\":'",
        "passwd=",
        "AKIA",
        "ZZZZ9999",
        "0123456789abcdef",
        " ",
        "é🚀",
        "\n",
    ]
    rng = random.Random(1)
    texts = (
        [row["text"] for row in stored.values()]
        + ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
        + [None]
    )
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )

    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        counts = Counter(span[1] for span in spans)
        spans_csv = ",".join(span[2] for span in spans)
        expected.append(
            (
                doc_id,
                counts[0],
                counts[1],
                counts[2],
                sha256(spans_csv.encode()).hexdigest(),
                spans_csv,
            )
        )
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_flags_documents_containing_benchmark_items(spark, training_tables, stored):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{training_tables}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    expected = [
        (doc_id, any(map(normalize(row["text"]).__contains__, items)))
        for doc_id, row in stored.items()
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, training_tables).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_license_findings_match_keyword_search(spark, training_tables, stored):
    licensed_ids = {
        row.doc_id
        for row in queries.license_findings(spark, training_tables).collect()
        if row.licenses
    }
    assert licensed_ids == {
        n
        for n, row in stored.items()
        if re.search("(?i)license|rights reserved", row["text"])
    }


def test_long_duplicates_are_emptied_and_originals_flagged(
    spark, training_tables, stored
):
    originals = {}
    for row in sorted(queries.repeated_passages(spark, training_tables).collect()):
        text = stored[row.doc_id]["text"]
        if (original := originals.setdefault(text, row)) != row and len(
            text.split()
        ) >= 50:
            assert original.repeated and not row.text.strip()
        assert row.passages or row.text == text


def test_every_page_is_archived(spark, training_tables):
    pages = pq.read_table(f"{training_tables}/pages.parquet").to_pylist()
    result_df = queries.archive_round_trip(spark, training_tables).select(
        "page_id", "payload_bytes", "n_requests"
    )
    assert_same_rows(
        result_df, [(page["page_id"], len(page["html"].encode()), 1) for page in pages]
    )
