"""Test compact windows and substring deduplication against brute-force references."""

import random
import time
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymill.llm import collisions, other_sources, queries
from tallymill.llm.compact_windows import (
    sliding_jaccard_similarities,
    build_compact_windows,
)
from tallymill.llm.passage_matching import (
    find_intra_document_matches,
    find_pair_matches,
)
from tallymill.llm.passage_tiles import find_tile_matches
from tallymill.llm.shingle_pairs import ShinglePairs
from tallymill.llm.substring_dedup import (
    PassageSearchConfig,
    remove_passages,
    find_repeated_passages,
)
from tallymill.llm.whole_passages import find_whole_passages
from tallymill.llm.words import Ragged, sizes_to_offsets, mix64, shingles, sort_hashes
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    prose,
)


def test_each_span_is_in_one_window_whose_center_depends_only_on_its_token_set():
    sizes, length = [0, 7, 8, 300, 40, 500], 8
    values = np.random.default_rng(1).integers(0, 12, sum(sizes)) * (
        np.arange(sum(sizes)) < 600
    )
    tokens = Ragged(mix64(values.astype(np.uint64) + 1), sizes_to_offsets(sizes))
    seen = []
    center_tokens = {}
    for hash_index, row, left, center, right in build_compact_windows(
        tokens, length, 3
    ).T.tolist():
        for start in range(
            max(left, center - length + 1), min(center, right - length) + 1
        ):
            token_set = frozenset(tokens.row(row)[start : start + length])
            assert (
                center_tokens.setdefault(
                    (hash_index, token_set), tokens.row(row)[center]
                )
                == tokens.row(row)[center]
            )
            seen.append((hash_index, row, start))
    spans = [
        (row, start)
        for row, size in enumerate(sizes)
        for start in range(size - length + 1)
    ]
    assert sorted(seen) == [
        (hash_index, *span) for hash_index in range(3) for span in spans
    ]


def test_sliding_jaccard_matches_set_based_jaccard():
    left, right = np.random.default_rng(2).integers(0, 9, (2, 80))
    pairs = [
        (set(left[start : start + 6]), set(right[start : start + 6]))
        for start in range(75)
    ]
    assert sliding_jaccard_similarities(left, right, 6).tolist() == [
        len(a & b) / len(a | b) for a, b in pairs
    ]


def test_sort_hashes_is_stable_even_when_only_low_bits_differ():
    small_hashes = np.random.default_rng(3).integers(0, 40, 500).astype(np.uint64)
    for hashes in (small_hashes, mix64(small_hashes), small_hashes[:0]):
        order, sorted_hashes = sort_hashes(hashes)
        assert order.tolist() == hashes.argsort(
            kind="stable"
        ).tolist() and sorted_hashes.tolist() == sorted(hashes)


def make_ragged_array(rows):
    return Ragged(np.concatenate(rows), sizes_to_offsets(list(map(len, rows))))


def matches_of(target, source, alignments, config):
    return find_pair_matches(
        make_ragged_array([target]),
        make_ragged_array([source]),
        make_ragged_array([alignments]),
        config,
    )[0]


SHORT_SEARCH = PassageSearchConfig(min_words=12, shingle_words=2)


def generate_edited_pairs(count):
    """Return the shingles of edited copies and of their sources, built from a few recurring lines. Some are empty."""
    rng = random.Random(11)
    word_ids = defaultdict(lambda: len(word_ids))
    lines = [prose(rng, size) for size in (1, 2, 5, 9, 14, 20, 30)]
    texts = [sum(rng.choices(lines, k=rng.randrange(9)), []) for _ in range(count)]
    copies = [
        apply_random_edits(rng, text, rng.randrange(1 + len(text) // 8))
        for text in texts
    ]
    sides = (
        [np.array([word_ids[word] for word in text], np.int64) for text in side]
        for side in (copies, texts)
    )
    return [
        shingles(make_ragged_array(side), SHORT_SEARCH.shingle_words) for side in sides
    ]


def test_batched_matches_equal_single_pair_matches_when_pairs_share_lines():
    target, source = generate_edited_pairs(150)
    alignments = make_ragged_array([[(-20, 0, 99), (-14, 5, 99), (0, 0, 99)]] * 150)

    def match_across_documents(rows):
        return find_pair_matches(
            target.take(rows), source.take(rows), alignments.take(rows), SHORT_SEARCH
        )

    def match_within_documents(rows):
        return find_intra_document_matches(
            target.take(rows),
            target.take(rows),
            0 * rows,
            alignments.take(rows),
            SHORT_SEARCH,
        )

    for find_matches in (match_across_documents, match_within_documents):
        batched_matches = find_matches(np.arange(150))
        assert batched_matches == [
            find_matches(np.array([row]))[0] for row in range(150)
        ]
        assert 30 < sum(map(bool, batched_matches)) < 150


def test_whole_passages_match_brute_force_over_common_run_pairs():
    pairs = ShinglePairs(*generate_edited_pairs(300))
    shifts = np.zeros(300, np.int64)
    length = SHORT_SEARCH.length
    runs = np.array(pairs.common_runs(shifts)).T.tolist()
    expected = []
    covered_end = 0
    for first_run, (start, source_start, _) in enumerate(runs):
        source_end = source_start
        end = start
        longest = None
        for target_pos, source_pos, size in runs[first_run:]:
            if (
                target_pos - end >= length
                or pairs.rows[target_pos] != pairs.rows[start]
            ):
                break
            end = target_pos + size
            source_start = min(source_start, source_pos)
            source_end = max(source_end, source_pos + size)
            target, source = (
                pairs.own.values[start:end].tolist(),
                pairs.source.values[source_start:source_end].tolist(),
            )
            overlap = sum(token in source for token in target)
            similarity = len({*target} & {*source}) / len({*target, *source})
            lengths_valid = min(
                len(target), len(source)
            ) >= length and 9 * overlap >= 4 * (len(target) + len(source))
            if end > covered_end and lengths_valid and similarity >= 0.8:
                longest = (start, end, source_start, similarity)
        if longest:
            expected.append(longest)
            covered_end = longest[1]
    assert (
        len(expected) > 200
        and list(zip(*find_whole_passages(pairs, shifts, SHORT_SEARCH))) == expected
    )


def run_substring_dedup(spark, rows):
    docs_df = documents(spark, rows)
    return docs_df, remove_passages(docs_df, find_repeated_passages(docs_df))


def test_removes_all_exact_duplicates_and_only_passages_with_a_similar_source(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(collisions, "BUFFERED_ENTRIES", 500)
    rng = random.Random(3)
    lines = [prose(rng, 14) for _ in range(4)]
    boilerplate = prose(rng, 50)
    texts = [prose(rng, 30) + line + prose(rng, 30) for line in lines * 5]
    texts += [
        prose(rng, 9) + sum(rng.choices(lines, k=5), []) + prose(rng, 9)
        for _ in range(60)
    ]
    texts += [
        prose(rng, rng.randrange(60)) + boilerplate + prose(rng, rng.randrange(60))
        for _ in range(60)
    ]
    texts += [prose(rng, 200) for _ in range(30)] + [
        prose(rng, n) + ["la"] * (60 * n) for n in (2, 1, 5)
    ]
    _, deduped_df = run_substring_dedup(spark, enumerate(map(" ".join, texts)))

    seen_spans = set()
    for row in sorted(deduped_df.collect(), key=lambda row: row.document.doc_id):
        words = texts[row.document.doc_id]
        spans = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        duplicate_starts = [
            pos
            for pos, span in enumerate(spans)
            if span in seen_spans or spans.index(span) <= pos - 50
        ]
        duplicate_positions = {
            start + n for start in duplicate_starts for n in range(50)
        }
        removed_positions = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        seen_spans.update(spans)
        assert duplicate_positions <= removed_positions and row.removed_words == len(
            removed_positions
        )
        assert row.kept_text.split() == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        for start, end, source_id, source_start, similarity in row.passages:
            assert (source_id, source_start + 50) <= (
                row.document.doc_id,
                start,
            ) and similarity >= 0.8
            source_words = set(
                texts[source_id][source_start : source_start + end - start]
            )
            assert sum(word in source_words for word in words[start:end]) >= 0.8 * (
                end - start
            )


def test_removes_edited_passages_and_preserves_unrelated_texts(spark):
    rng = random.Random(4)
    sources = [prose(rng, 80) for _ in range(100)]
    copies = [
        words[:35] + apply_random_edits(rng, words[35:45], 1) + words[45:]
        for words in sources
    ]
    copies = [prose(rng, 20) + words + prose(rng, 20) for words in copies]
    short_copies = [prose(rng, 20) + words[:40] + prose(rng, 20) for words in sources]
    _, deduped_df = run_substring_dedup(
        spark, enumerate(map(" ".join, sources + copies + short_copies))
    )
    removed_counts = [
        count
        for _, count in sorted(
            deduped_df.select("document.doc_id", "removed_words").collect()
        )
    ]
    assert not any(removed_counts[:100] + removed_counts[200:])
    assert sum(60 <= count <= 84 for count in removed_counts[100:200]) >= 95


def make_shingles(words):
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def test_near_duplicates_of_later_variants_and_common_lines_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(other_sources, "CONTEXTS_PER_TILE_SIDE", 8)
    rng = random.Random(6)
    lines = [prose(rng, 13) for _ in range(8)]
    texts = [prose(rng, 25) + line + prose(rng, 25) for line in lines * 2]
    # Build chains of synthetic variants, each similar only to its predecessor.
    for i in range(80):
        original = prose(rng, 50) if i % 2 else sum(rng.sample(lines, 4), [])[:50]
        variant = [
            f"b{i}" if pos in (12, 36) else word for pos, word in enumerate(original)
        ]
        texts += [original, variant, [*variant[:24], f"c{i}", *variant[25:]]]
    _, deduped_df = run_substring_dedup(spark, enumerate(map(" ".join, texts)))

    seen_spans, detections = [], []
    for row in sorted(deduped_df.collect(), key=lambda row: row.document.doc_id):
        tokens = make_shingles(texts[row.document.doc_id])
        spans = [set(tokens[start : start + 46]) for start in range(len(tokens) - 45)]
        if any(
            len(span & seen) / len(span | seen) >= 0.8
            for span in spans
            for seen in seen_spans
        ):
            detections.append(row.removed_words >= 45)
        else:
            assert not row.passages
        seen_spans += spans
    assert len(detections) >= 80
    assert sum(detections) >= 0.95 * len(detections)


def test_removes_passages_that_meet_the_threshold_only_at_full_length(spark):
    rng = random.Random(7)
    sources = [prose(rng, 80) for _ in range(120)]
    # Replace, insert or delete two words, or replace twelve, which drops the similarity below the threshold.
    edits = [(["x", "y"], 2), (["x", "y"], 0), ([], 2), (list("abcdefghijkl"), 12)] * 30
    copies = [
        words[:39] + inserted + words[39 + num_deleted :]
        for words, (inserted, num_deleted) in zip(sources, edits)
    ]
    # Both halves of every fifth source also occur earlier, in different contexts.
    distractors = [
        prose(rng, 30) + half + prose(rng, 30)
        for words in sources[::5]
        for half in (words[:42], words[38:])
    ]
    texts = (
        distractors
        + sources
        + [prose(rng, 20) + words + prose(rng, 20) for words in copies]
    )
    _, deduped_df = run_substring_dedup(spark, enumerate(map(" ".join, texts)))

    rows = sorted(deduped_df.collect(), key=lambda row: row.document.doc_id)
    num_full_matches = 0
    assert not any(row.passages for row in rows[:-120])
    for source_id, (row, source, copy) in enumerate(
        zip(rows[-120:], sources, copies), len(distractors)
    ):
        source_shingles = set(make_shingles(source))
        copy_shingles = set(make_shingles(copy))
        if (
            similarity := len(source_shingles & copy_shingles)
            / len(source_shingles | copy_shingles)
        ) < 0.8:
            assert not row.passages
        elif (20, 20 + len(copy), source_id, 0, similarity) in row.passages:
            assert row.removed_words == len(copy) and rows[source_id].repeated
            num_full_matches += 1
    assert num_full_matches >= 0.95 * 90


@pytest.mark.parametrize("size", [400, 4_000])
def test_fully_removes_long_near_duplicate_of_a_later_source(spark, size):
    rng = random.Random(8)
    source = [f"s{i}" for i in range(size)]
    # Every part of the source occurs earlier in another context. Spans under 300 words are too short to offset the edit.
    distractors = [
        prose(rng, 50) + source[start : start + 40] + prose(rng, 50)
        for start in range(0, size, 10)
    ]
    copy = source[:185] + [f"new{i}" for i in range(30)] + source[215:]
    _, deduped_df = run_substring_dedup(
        spark,
        enumerate(map(" ".join, [*distractors, source, ["before", *copy, "after"]])),
    )
    assert [
        row.kept_text for row in deduped_df.filter("removed_words > 0").collect()
    ] == ["before after"]


def test_removes_intra_document_duplicates_and_keeps_first_occurrence(spark):
    rng = random.Random(9)
    passage, other_passage = ([f"{prefix}{i}" for i in range(100)] for prefix in "po")
    filler = prose(rng, 300)
    texts = [
        passage * 20,
        [*other_passage, *filler, *other_passage[:50], "changed", *other_passage[51:]],
        ["la"] * 300,
    ]
    _, deduped_df = run_substring_dedup(spark, enumerate(map(" ".join, texts)))
    kept_words = [
        text.split()
        for _, text in sorted(
            deduped_df.select("document.doc_id", "kept_text").collect()
        )
    ]
    assert kept_words == [passage, other_passage + filler, ["la"] * 50]


def test_matching_time_scales_linearly_on_edited_texts_with_repeated_lines():
    def measure_cpu_seconds(num_lines):
        rng = np.random.default_rng(1)
        words = np.tile(
            (12 * rng.integers(0, 8, num_lines)[:, None] + np.arange(12)).ravel(), 2
        )
        words = np.where(
            rng.random(len(words)) < 0.005, 100 + np.arange(len(words)), words
        )
        tokens = shingles(Ragged(words, sizes_to_offsets([12 * num_lines] * 2)), 5)
        alignments = sorted(
            (12 * (start % 7), start, start + 200)
            for start in range(0, 12 * num_lines, 100)
        )
        start_time = time.process_time()
        assert matches_of(
            tokens.row(0), tokens.row(1), alignments, PassageSearchConfig()
        )
        return time.process_time() - start_time

    assert measure_cpu_seconds(8_000) < 3 * 8 * measure_cpu_seconds(1_000)


@pytest.mark.parametrize("refrains", [0, 3])
def test_tile_pruning_removes_the_same_words_as_all_pairs_comparison(refrains):
    rng = random.Random(10)
    config = PassageSearchConfig()
    base = prose(rng, 150)
    base[90 : 90 + 9 * refrains] = base[20:29] * refrains
    halves = (
        (
            apply_random_edits(rng, half, rng.randrange(4))
            for half in (base[:70], base[80:])
        )
        for _ in range(40)
    )
    # Each text appears twice: once as a query row and once as a candidate source.
    texts = [text for head, tail in halves for text in [head + base[70:80] + tail] * 2]
    word_ids = defaultdict(lambda: len(word_ids))
    words = Ragged(
        np.array([word_ids[word] for text in texts for word in text]),
        sizes_to_offsets(list(map(len, texts))),
    )
    tokens = shingles(words, 5)
    centers = np.array(
        [make_shingles(text).index(tuple(base[72:77])) for text in texts]
    )
    query_sizes = tokens.sizes * (np.arange(80) % 2 == 0)
    unmatched_mask = Ragged(
        np.ones(query_sizes.sum(), bool), sizes_to_offsets(query_sizes)
    )

    def match_all_pairs():
        for row, source in (
            (row, source) for row in range(0, 80, 2) for source in range(1, row, 2)
        ):
            alignment = (centers[source] - centers[row], 0, 999)
            for match in matches_of(
                tokens.row(row), tokens.row(source), [alignment], config
            ):
                yield row, source, match

    def get_removed_positions(matches):
        return {
            (row, pos)
            for row, _, match in matches
            for pos in range(match.start, match.end)
        }

    assert get_removed_positions(
        find_tile_matches(tokens, centers, np.arange(80) // 2, unmatched_mask, config)
    ) == get_removed_positions(match_all_pairs())
    assert 1_000 < len(get_removed_positions(match_all_pairs())) < 39 * 150


def test_recall_against_brute_force_on_stored_documents(spark, data_folder):
    data_dir = f"{data_folder}/sf0.1"
    stored_docs = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    tokens = {
        row["doc_id"]: list(
            map(hash, make_shingles(row["text"].encode().lower().split()))
        )
        for row in stored_docs
    }
    query_tokens = {
        doc_id: doc_tokens for doc_id, doc_tokens in tokens.items() if doc_id % 100 == 0
    }
    postings = {
        token: [] for doc_tokens in query_tokens.values() for token in doc_tokens
    }
    for doc_id, doc_tokens in sorted(tokens.items()):
        for pos, token in enumerate(doc_tokens):
            postings.get(token, []).append((doc_id, pos))

    def is_near_duplicate(doc_id, start):
        query = set(query_tokens[doc_id][start : start + 46])
        # Prefix filter: a similar span lacks at most a fifth of these shingles, so it overlaps any larger subset.
        rarest_tokens = sorted(query, key=lambda token: len(postings[token]))[
            : len(query) // 5 + 1
        ]
        for source_id, pos in (
            occurrence for token in rarest_tokens for occurrence in postings[token]
        ):
            for offset in range(
                max(pos - 45, 0), min(pos, len(tokens[source_id]) - 46) + 1
            ):
                source = (
                    set(tokens[source_id][offset : offset + 46])
                    if (source_id, offset + 50) <= (doc_id, start)
                    else set()
                )
                if len(query & source) >= 0.8 * len(query | source):
                    return True
        return False

    spans = (
        (doc_id, start)
        for doc_id, doc_tokens in query_tokens.items()
        for start in range(len(doc_tokens) - 45)
    )
    expected = {
        (doc_id, start + 25)
        for doc_id, start in spans
        if is_near_duplicate(doc_id, start)
    }
    rows = (
        queries.repeated_passages(spark, data_dir).filter("doc_id % 100 = 0").collect()
    )
    removed = {
        (row.doc_id, pos)
        for row in rows
        for passage in row.passages
        for pos in range(passage.start, passage.end)
    }
    assert len(expected) > 1_000 and len(expected & removed) >= 0.99 * len(expected)


def test_handles_edge_case_rows(spark):
    words = prose(random.Random(5), 150_000)
    long_text = " ".join(words)
    tail = "\n".join(words[-60:]).upper()
    passage = " ".join(f"own{n}" for n in range(60))
    cases = [
        (1, long_text, True, long_text),
        (2, f" é\t{tail}\n\nend", True, " é\tend"),
        (2, f" é\t{tail}\n\nend", True, " é\tend"),
        (2, "short", False, "short"),
        (3, f"{passage} {passage}", True, f"{passage} "),
        (3, f"{passage} {passage}", True, f"{passage} "),
        (None, f"new {long_text}", True, "new "),
        (4, None, False, ""),
        (5, "", False, ""),
    ]
    docs_df, deduped_df = run_substring_dedup(spark, [case[:2] for case in cases])
    assert_same_rows(
        deduped_df.select("document.doc_id", "document.text", "repeated", "kept_text"),
        cases,
    )
    assert_columns_preserved(deduped_df.select("document.*"), docs_df)


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert run_substring_dedup(spark, [])[1].collect() == []
    with pytest.raises(ValueError):
        PassageSearchConfig(min_votes=7)
