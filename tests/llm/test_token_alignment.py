"""Test token alignments and link counts against a reference that tokenizes full texts and compares byte ranges."""

import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymill.llm import queries, tables, token_alignment, tokenizer_pair
from tallymill.llm.diagonal_runs import (
    diagonal_run_lengths,
    linked_token_indices,
    trace_alignment_path,
)
from tallymill.llm.token_alignment import align_tokens, count_links, score_links
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, prose

REPORT_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


@pytest.fixture(scope="module")
def pair():
    return tables.load_default_tokenizer_pair()


@pytest.fixture(scope="module")
def plain_alignment():
    """Return a reference aligner that maps a text to its A ids, B ids, serialized groups and linked id pairs."""
    byte_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tables.BYTE_LEVEL_TOKENIZER_FILE)
    )
    byte_tokenizer.encode_special_tokens = True
    sp_model = SentencePieceProcessor(
        model_file=os.path.join(
            os.environ["TOKENIZER_DIR"], tables.SENTENCEPIECE_MODEL_FILE
        )
    )

    def piece_to_bytes(token_id):
        piece = sp_model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = sp_model.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        a_ends = list(
            accumulate(len(byte_tokenizer.id_to_token(token_id)) for token_id in a_ids)
        )
        b_ends = list(accumulate(len(piece_to_bytes(token_id)) for token_id in b_ids))
        shared_boundaries = sorted(set(a_ends) & set(b_ends))
        groups = defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
            for token_id, end in zip(ids, ends):
                groups[bisect_left(shared_boundaries, end)][side].append(str(token_id))
        overlaps = {
            (bisect_right(a_ends, offset), bisect_right(b_ends, offset))
            for offset in range(a_ends[-1])
        }
        serialized_groups = [
            "|".join(map(",".join, group)) for group in groups.values()
        ]
        return (
            a_ids,
            b_ids,
            serialized_groups,
            [(a_ids[i], b_ids[j]) for i, j in overlaps],
        )

    return align


def reference_report(rows, align):
    aligned = [(doc_id, *align(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    report = [
        (
            doc_id,
            *map(len, (a_ids, b_ids, groups, links)),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            ";".join(groups),
        )
        for doc_id, a_ids, b_ids, groups, links in aligned
    ]
    return report, [
        (*link, count, count == max_counts[link[0]]) for link, count in counts.items()
    ]


@pytest.mark.parametrize("disagreement", [0, 0.01, 0.3, 0.9])
def test_alignment_path_links_exactly_the_overlapping_tokens(disagreement):
    rng = np.random.default_rng(1)
    steps = rng.choice(
        [1, 2, 3], 600, p=[disagreement / 2, disagreement / 2, 1 - disagreement]
    )
    steps[[99, -1]] = 3
    a_ends = np.flatnonzero(steps != 2) + 1
    b_ends = np.flatnonzero(steps != 1) + 1
    text_offsets = (
        np.searchsorted(ends, [0, 100, 100, 600], "right") for ends in (a_ends, b_ends)
    )
    path, _ = trace_alignment_path(a_ends, b_ends, *text_offsets)
    a_ranges, b_ranges = (
        list(enumerate(zip([0, *ends], ends))) for ends in (a_ends, b_ends)
    )
    overlaps = [
        (i, j) for i, a in a_ranges for j, b in b_ranges if a[0] < b[1] and b[0] < a[1]
    ]
    assert (
        path.tolist() == steps.tolist()
        and list(zip(*linked_token_indices(path))) == overlaps
    )


def test_long_diagonal_run_needs_few_probes_and_stops_at_offsetting_split_and_merge():
    class SpyArray(np.ndarray):
        def take(self, *args, **kwargs):
            probes.append(args)
            return np.asarray(self).take(*args, **kwargs)

    probes, a_ends = [], np.arange(1, 100_001) * 2
    b_ends = np.where(np.arange(100_000) == 70_000, a_ends - 1, a_ends)
    lengths = diagonal_run_lengths(
        a_ends.view(SpyArray), b_ends, np.array([0]), np.array([0]), np.array([100_000])
    )
    assert lengths.tolist() == [70_000] and len(probes) == 16


@pytest.mark.parametrize("broadcast_pairs", [1 << 21, 40])
def test_edge_case_texts_match_reference_tokenizers(
    spark, pair, plain_alignment, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(token_alignment, "BUFFERED_PAIRS", broadcast_pairs)
    rng = random.Random(2)
    # Build synthetic texts from the fragments on which the two tokenizers are most likely to disagree.
    fragments = [
        *" " * 8,
        *"\n\t\r\x00\x1c\x7f\x85\xa0\u2003\u3000\u180e\u0301\ufffd",
        "    ",
    ]
    fragments += [*"éßЖ語🚀'.,1", "'s", "'ll"]
    fragments += [
        "the",
        "ing",
        "Unbelievable",
        "2024",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(1, 40))))
        for n in range(1_500)
    ]
    report, counts = reference_report(rows, plain_alignment)
    aligned_df = align_tokens(documents(spark, rows), pair)
    assert_same_rows(score_links(aligned_df).select(REPORT_COLUMNS), report)
    assert_same_rows(count_links(aligned_df), counts)


def test_handles_edge_case_rows(spark, pair, plain_alignment, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "REMEMBERED_WORDS", 8)
    long_text = " ".join(prose(random.Random(3), 110_000))
    texts = [
        None,
        "",
        " ",
        "a ",
        "the ▁ mark is not spelled by its piece",
        long_text,
        "ab" * 20_000,
        " " * 5_000,
        "twice",
    ]
    rows = [*enumerate(texts), (8, "twice"), (8, "other"), (None, "no id")]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["path", "groups", "n_a", "pair"], F.lit("mine"))
    )
    aligned_df = align_tokens(docs_df.coalesce(1), pair)
    report = reference_report(rows, plain_alignment)[0]
    assert_same_rows(score_links(aligned_df).select(REPORT_COLUMNS), report)
    assert [row[1:] for row in report if row[0] in (0, 1, 4)] == [
        (0, 0, 0, 0, 0, 0, "")
    ] * 3
    packed_ids = aligned_df.filter("doc_id IS NULL").select("a_ids", "b_ids").first()
    assert (
        tuple(np.frombuffer(ids, pair.id_type).tolist() for ids in packed_ids)
        == plain_alignment("no id")[:2]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, pair, rows):
    scored_df = score_links(align_tokens(documents(spark, rows), pair))
    assert_same_rows(
        scored_df.select(REPORT_COLUMNS), [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
    )


def test_report_matches_reference_on_stored_documents(
    spark, training_tables, plain_alignment
):
    stored_docs = pq.read_table(
        f"{training_tables}/documents.parquet", columns=["doc_id", "text"]
    )
    report, _ = reference_report(
        zip(*stored_docs.to_pydict().values()), plain_alignment
    )
    expected = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in report
    ]
    assert_same_rows(queries.tokenizer_alignments(spark, training_tables), expected)
