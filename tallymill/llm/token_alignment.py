"""Align two tokenizations of a corpus and count the aligned token id pairs.

This is the first step in transferring labels, log-probabilities or embeddings between vocabularies.
Token boundaries shared by both tokenizers split a text into *groups*, and two tokens whose bytes overlap are
*linked*. :mod:`.diagonal_runs` computes both within the task that reads the text.

Each row is treated as a document, so duplicate rows are counted separately. Columns other than ``doc_id`` and
``text`` are ignored, and an empty table produces empty results.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.diagonal_runs import (
    BOTH_END,
    linked_token_indices,
    trace_alignment_path,
)
from tallymill.llm.documents import small_batches, sanitized_text
from tallymill.llm.tokenizer_pair import EncodedWords, PairEncoder, TokenizerPair
from tallymill.llm.words import (
    Batches,
    Ragged,
    sizes_to_offsets,
    chunk_slices,
    from_binary,
    find_run_offsets,
    chunk_text_batches,
)
from tallymill.workspace import materialize_and_cleanup, materialize

# Words per alignment cursor. Starting a new cursor at this interval keeps the step count independent of text length.
CURSOR_WORDS = 32
# Number of most frequent id pairs to broadcast (34 MB). Links of rarer pairs are scored with a join.
BROADCAST_PAIRS = 1 << 21
# Number of id pairs a task buffers before it aggregates and flushes them.
BUFFERED_PAIRS = 1 << 21

_PACKED_COLUMNS = ["a_ids", "b_ids", "path"]
_SEPARATORS = ",|;"


def _build_id_labels(pair: TokenizerPair) -> pa.Array:
    """Build a lookup table of decimal token ids, with one entry per id and trailing separator."""
    vocab_size = max(len(token_bytes.sizes) for token_bytes in pair.spells)
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in _SEPARATORS
        ],
        pa.binary(),
    )


def _format_groups(
    a: Ragged, b: Ragged, path: np.ndarray, labels: pa.Array
) -> pa.Array:
    a_group_ends, b_group_ends = (
        token_indices[path == BOTH_END] + 1
        for token_indices in linked_token_indices(path)
    )
    sizes = np.diff(
        np.stack([a_group_ends, b_group_ends], axis=1), axis=0, prepend=0
    ).ravel()
    is_a_token = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    label_indices = np.empty(len(is_a_token), np.int64)
    label_indices[is_a_token], label_indices[~is_a_token] = a.values, b.values
    label_indices *= len(_SEPARATORS)
    label_indices[np.cumsum(sizes) - 1] += 1 + np.arange(len(sizes)) % 2
    label_bytes = from_binary(labels.take(label_indices), np.uint8)
    formatted = Ragged(
        label_bytes.values, label_bytes.bounds[a.bounds + b.bounds]
    ).to_binary()
    return pc.ascii_rtrim(formatted.view(pa.string()), ";")


def _align_words(
    words: EncodedWords, pair: TokenizerPair
) -> tuple[Ragged, Ragged, Ragged]:
    """Return the A ids, B ids and alignment path of each text."""
    a_ends, b_ends = (
        np.cumsum(token_bytes.sizes[ids.values])
        for ids, token_bytes in zip(words, pair.spells)
    )
    cursor_bounds = np.append(
        np.arange(0, words.texts[-1], CURSOR_WORDS), words.texts[-1]
    )
    path, path_offsets = trace_alignment_path(
        a_ends, b_ends, words.a.bounds[cursor_bounds], words.b.bounds[cursor_bounds]
    )
    a, b = (Ragged(ids.values, ids.bounds[words.texts]) for ids in (words.a, words.b))
    return a, b, Ragged(path, path_offsets[a.bounds])


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[bounds])


def align_tokens(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Align the two tokenizations of every row, without a shuffle.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, groups, a_ids, b_ids, path)``.

    Both tokenizers encode the text with a leading space. No special tokens are added, and any in the input are
    encoded as plain text. ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. The ids are also packed as
    little-endian integers of ``pair.id_type``, and ``path`` has one byte per link, in order: 1 if its A token
    ends there, 2 if its B token does, and 3 if both do, which closes a group.

    A text that is null or empty, or does not round-trip through both tokenizers, has no tokens: its
    counts are 0 and the other outputs are empty. There is no limit on text length.
    """

    def align_batches(batches: Batches) -> Batches:
        encoder = PairEncoder(pair)
        labels = _build_id_labels(pair)
        for batch in chunk_text_batches(batches):
            a, b, path = _align_words(encoder.encode(batch["text"]), pair)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": a.sizes,
                    "n_b": b.sizes,
                    "n_groups": _row_sums(path.values == BOTH_END, path.bounds),
                    "n_links": path.sizes,
                    "groups": _format_groups(a, b, path.values, labels),
                    **{
                        name: rows.to_binary()
                        for name, rows in zip(_PACKED_COLUMNS, (a, b, path))
                    },
                }
            )

    counts_schema = (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        align_batches,
        f"{counts_schema}, groups string, a_ids binary, b_ids binary, path binary",
    )


def _chunk_batches(batches: Batches) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["path"])
    )


def _extract_linked_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
    """Dictionary-encode the links: return the distinct id pairs, packed as ``a << 32 | b``, and each row's indices."""
    path = from_binary(batch["path"], np.uint8)
    ids = []
    for name, token_indices in zip(_PACKED_COLUMNS, linked_token_indices(path.values)):
        packed = from_binary(batch[name], np.uint8).values
        byte_width = len(packed) // (token_indices[-1] + 1) if len(token_indices) else 1
        ids.append(packed.view(f"<u{byte_width}")[token_indices].astype(np.int64))
    dict_encoded = pa.array(ids[0] << 32 | ids[1]).dictionary_encode()
    return dict_encoded.dictionary.to_numpy(), Ragged(
        dict_encoded.indices.to_numpy(), path.bounds
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Return ``(a_id, b_id, documents, best)``, each pair's document frequency in the output of :func:`align_tokens`.

    A pair is ``best`` if no pair with the same A id has a higher count, so all ties are best. Tasks pre-aggregate
    their own rows, and the number of pairs per A id is bounded by B's vocabulary size.
    """

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by("pair", use_threads=False)
        return (
            grouped.aggregate([("documents", "sum")])
            .rename_columns(["pair", "documents"])
            .to_batches()
        )

    def count_pairs(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in _chunk_batches(batches):
            pairs, links = _extract_linked_pairs(batch)
            row_pair_keys = np.sort(
                np.repeat(np.arange(len(batch)) * len(pairs), links.sizes)
                + links.values
            )
            deduped_indices = row_pair_keys[find_run_offsets(row_pair_keys)[:-1]] % max(
                len(pairs), 1
            )
            buffer.append(
                pa.record_batch(
                    {
                        "pair": pairs,
                        "documents": np.bincount(deduped_indices, minlength=len(pairs)),
                    }
                )
            )
            if sum(map(len, buffer)) >= BUFFERED_PAIRS:
                yield from aggregate_buffer(buffer)
                buffer = []
        yield from aggregate_buffer(buffer) if buffer else []

    partial_counts = alignments.select(_PACKED_COLUMNS).mapInArrow(
        count_pairs, "pair bigint, documents bigint"
    )
    id_columns = F.expr("cast(shiftright(pair, 32) AS int) AS a_id"), F.expr(
        "cast(pair & 4294967295 AS int) AS b_id"
    )
    counts = partial_counts.groupBy(*id_columns).agg(
        F.sum("documents").alias("documents")
    )
    return counts.withColumn(
        "best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(alignments: DataFrame) -> DataFrame:
    """Score each row of :func:`align_tokens` by how common its links are across the corpus.

    ``n_best`` counts the links whose id pair is ``best``, and ``count_sum`` sums the pair counts over all
    links; see :func:`count_links`. The packed columns are dropped and all others are preserved.
    """
    with small_batches(alignments.sparkSession):
        return materialize_and_cleanup(
            lambda: _compute_link_scores(alignments), "scored"
        )


def _compute_link_scores(alignments: DataFrame) -> DataFrame:
    passthrough_columns = alignments.drop(*_PACKED_COLUMNS).columns
    with_row_id = alignments.select(
        F.struct(*passthrough_columns).alias("kept"),
        F.monotonically_increasing_id().alias("row"),
        *_PACKED_COLUMNS,
    )
    materialized = materialize(with_row_id, "alignments")
    pair = F.expr("shiftleft(cast(a_id AS bigint), 32) | b_id AS pair")
    counts = materialize(
        count_links(materialized).select(pair, "documents", "best"), "link-counts"
    )
    can_broadcast_all = counts.count() <= BROADCAST_PAIRS
    top_pairs = (
        counts
        if can_broadcast_all
        else counts.orderBy(F.desc("documents"), "pair").limit(BROADCAST_PAIRS)
    )
    columns = top_pairs.toArrow().sort_by("pair").columns
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in columns]
    )

    def score_batches(batches: Batches) -> Batches:
        lookup_pairs, doc_counts, is_best = broadcast_lookup.value
        for batch in _chunk_batches(batches):
            pairs, links = _extract_linked_pairs(batch)
            indices = np.minimum(
                np.searchsorted(lookup_pairs, pairs), len(lookup_pairs) - 1
            )
            in_lookup = lookup_pairs[indices] == pairs
            is_rare = ~in_lookup[links.values]
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "row": batch["row"],
                    "n_best": _row_sums(
                        (is_best[indices] & in_lookup)[links.values], links.bounds
                    ),
                    "count_sum": _row_sums(
                        (doc_counts[indices] * in_lookup)[links.values], links.bounds
                    ),
                    "rare": Ragged(
                        pairs[links.values[is_rare]],
                        sizes_to_offsets(is_rare)[links.bounds],
                    ).to_lists(),
                }
            )

    passthrough_schema = materialized.select("kept", "row").schema.toDDL()
    scored = materialized.mapInArrow(
        score_batches,
        f"{passthrough_schema}, n_best bigint, count_sum bigint, rare array<bigint>",
    )
    if not can_broadcast_all:
        scored = _add_rare_link_scores(materialize(scored, "scores"), counts)
    return scored.select("kept.*", "n_best", "count_sum")


def _add_rare_link_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the scores of the pairs that were not broadcast. These are all infrequent, so the join has no hot keys."""
    rare_links = (
        scored.select("row", F.explode("rare").alias("pair"))
        .groupBy("row", "pair")
        .count()
        .join(counts, "pair")
    )
    rare_scores = rare_links.groupBy("row").agg(
        F.sum(F.col("count") * F.col("best").cast("int")).alias("more_n_best"),
        F.sum(F.col("count") * F.col("documents")).alias("more_count_sum"),
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return scored.join(rare_scores, "row", "left").withColumns(totals)
