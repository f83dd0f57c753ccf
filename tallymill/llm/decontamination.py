"""Detect copied or paraphrased benchmark items in a corpus using latent semantic analysis (LSA).

Every text is split into short passages. :mod:`.latent` fits one LSA model to the passages and the
benchmark, which is weighted as heavily as the corpus so that the model can distinguish its items. Each
passage is then compared with each item's embedding by cosine similarity. High-scoring candidates are
verified against the surrounding words: by longest common subsequence (LCS) and, because a paraphrase may
reorder words, by IDF-weighted overlap with the item and its answer. A verbatim excerpt can be too small a
fraction of an item to raise the similarity, so word n-grams are also looked up by hash.

The benchmark is processed in blocks of bounded size, with one corpus scan and no shuffle per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_by_document,
    select_keyed_texts,
    small_batches,
    sanitized_text,
    exclude_documents,
)
from tallymill.llm.latent import (
    PASSAGE_SCHEMA,
    LsaModel,
    fit_lsa_model,
    hashes_to_terms,
    to_grid,
)
from tallymill.llm.words import (
    Batches,
    Ragged,
    from_binary,
    hash_words,
    normalize_texts,
    concat_ranges,
    shingles,
    chunk_text_batches,
)
from tallymill.llm.workers import releases_memory
from tallymill.workspace import materialize

PASSAGE_WORDS = 16
# Longer items are split into chunks of at most this many words with 50% overlap. Matching any chunk is a leak.
CHUNK_WORDS = 64
# Approximate size of a benchmark block, which is collected to the driver and sent to every task.
BLOCK_BYTES = 64 << 20
_CHUNKS_PER_BLOCK = 512
_FILTER_BITS = 22

COMMONPLACE = "commonplace"

LEAK_SCHEMA = (
    "doc_id bigint, doc_key bigint, item_id bigint, kind string, word bigint, "
    "cosine double, order_share double, word_share double, answer_share double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a document span as a leak of a benchmark item.

    A span is a candidate if a passage reaches ``retrieval_share`` of the worst-case cosine similarity of an
    exact copy. It must then contain ``word_share`` of the item's words, weighted by IDF. It is a ``copy`` if
    the LCS covers ``copy_order`` of the item's words, and a ``paraphrase`` if the LCS covers
    ``paraphrase_order`` and ``answer_share`` of the answer is also present. Otherwise, ``run_words``
    consecutive words of an item count as an ``excerpt``, regardless of cosine similarity.

    Short items often match by chance. A question shorter than ``min_words`` therefore matches only together
    with its answer, if it has one, and only verbatim if the two combined are still that short. Even then, the
    match is labeled ``commonplace`` and is not contamination if the words are so common that some passage
    would be expected to contain them all, i.e. their total IDF is below the log of the passage count.
    """

    retrieval_share: float = 0.55
    word_share: float = 0.6
    copy_order: float = 0.8
    paraphrase_order: float = 0.4
    answer_share: float = 0.6
    min_words: int = 8
    run_words: int = 13

    def __post_init__(self):
        if not 1 <= self.run_words <= CHUNK_WORDS // 4:
            raise ValueError(
                f"run_words must be from 1 to {CHUNK_WORDS // 4}, so that every run lies in one piece"
            )


def lcs_length(one: list, other: list) -> int:
    """Return the longest common subsequence length, computed bit-parallel with one bit per element of ``one``."""
    position_masks: dict = {}
    for position, element in enumerate(one):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(one)) - 1
    for element in other:
        matched = unmatched & position_masks.get(element, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(one) - unmatched.bit_count()


def _words(texts: pa.Array) -> Ragged:
    return hash_words(normalize_texts(texts))


def _to_term_grid(words: Ragged, width: int) -> Ragged:
    return to_grid(Ragged(hashes_to_terms(words.values), words.bounds), width)


def _split_overlapping_chunks(words: np.ndarray) -> list[np.ndarray]:
    """Split the words into evenly sized chunks with 50% overlap."""
    chunks = np.array_split(words, -(-len(words) // CHUNK_WORDS))
    halves = [half for chunk in chunks for half in np.array_split(chunk, 2)]
    return [np.concatenate(pair) for pair in pairwise(halves)]


def _pieces(benchmark: DataFrame, answer: str | None, min_words: int) -> DataFrame:
    """Split benchmark items into chunks of word hashes, returning ``(item_id, words, answer, brief)``.

    If an item has no answer, the last quarter of each chunk is used instead. An item is ``brief`` if it has
    fewer than ``min_words`` words, including its answer.
    """

    def split_items(batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            words, answers = _words(batch["text"]), _words(batch["answer"])
            is_brief = (words.sizes + answers.sizes < min_words).tolist()
            chunks = [
                (
                    row,
                    chunk.tobytes(),
                    answers.row(row).tobytes()
                    or chunk[len(chunk) * 3 // 4 :].tobytes(),
                    is_brief[row],
                )
                for row in np.flatnonzero(words.sizes).tolist()
                for chunk in _split_overlapping_chunks(words.row(row))
            ]
            if chunks:
                rows, *fields = map(pa.array, zip(*chunks))
                yield pa.record_batch(
                    [batch["item_id"].take(rows), *fields],
                    ["item_id", "words", "answer", "brief"],
                )

    answer_col = (
        F.make_valid_utf8(F.col(answer).cast("string")) if answer else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        sanitized_text().alias("text"),
        answer_col.alias("answer"),
    )
    return items.distinct().mapInArrow(
        split_items, "item_id bigint, words binary, answer binary, brief boolean"
    )


def _fit_lsa_model(texts: DataFrame, pieces: DataFrame, rank: int) -> LsaModel:
    def to_record_batch(grid: Ragged, weight: float) -> pa.RecordBatch:
        width = pa.array([grid.values.shape[1]], pa.int32())
        return pa.record_batch(
            {"width": width, "weight": [weight], "grid": [grid.values.tobytes()]}
        )

    @releases_memory
    def encode_texts(batches: Batches) -> Batches:
        return (
            to_record_batch(_to_term_grid(_words(batch["text"]), PASSAGE_WORDS), 1.0)
            for batch in chunk_text_batches(batches)
        )

    passages = materialize(
        texts.select("text").mapInArrow(encode_texts, PASSAGE_SCHEMA), "passages"
    )
    passage_bytes = passages.agg(F.sum(F.octet_length("grid"))).first()[0] or 0
    chunk_weight = max(
        1.0, passage_bytes / (2 * PASSAGE_WORDS) / max(pieces.count(), 1)
    )

    def encode_chunks(batches: Batches) -> Batches:
        return (
            to_record_batch(
                _to_term_grid(from_binary(batch["words"], np.uint64), CHUNK_WORDS),
                chunk_weight,
            )
            for batch in batches
        )

    return fit_lsa_model(
        passages.union(
            materialize(pieces.mapInArrow(encode_chunks, PASSAGE_SCHEMA), "items")
        ),
        rank,
    )


class _NgramIndex:
    """Hash index of all ``width``-word n-grams in the chunks selected by ``chunk_mask``."""

    def __init__(self, pieces: Ragged, chunk_mask: np.ndarray, width: int):
        ngrams = shingles(pieces, width)
        chunk_ids = np.repeat(np.arange(len(chunk_mask), dtype=np.int32), ngrams.sizes)
        hashes = ngrams.values[chunk_mask[chunk_ids]]
        chunk_ids = chunk_ids[chunk_mask[chunk_ids]]
        order = np.argsort(hashes)
        self.width = width
        self.hashes = hashes[order]
        self.holders = chunk_ids[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[hashes >> (64 - _FILTER_BITS)] = True

    def find(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset and chunk index of every n-gram match."""
        ngrams = shingles(texts, self.width)
        positions = np.flatnonzero(self.filter[ngrams.values >> (64 - _FILTER_BITS)])
        start, end = (
            np.searchsorted(self.hashes, ngrams.values[positions], side)
            for side in ("left", "right")
        )
        positions = np.repeat(positions, end - start)
        rows = np.searchsorted(ngrams.bounds, positions, "right") - 1
        return (
            rows,
            positions - ngrams.bounds[rows],
            self.holders[concat_ranges(start, end - start)],
        )


class _BlockSearcher:
    """Searches texts for one block of benchmark chunks."""

    def __init__(self, pieces: pa.Table, model: LsaModel, criteria: LeakCriteria):
        self.criteria = criteria
        self.idf = model.idf
        self.embed = model.embedder()
        self.least_evidence = np.log1p(model.passage_count)
        self.item_ids = pieces["item_id"].to_pylist()
        self.brief = pieces["brief"].to_pylist()
        self.words, self.answers = (
            from_binary(pieces[name], np.uint64) for name in ("words", "answer")
        )
        embeddings = self.embed(_to_term_grid(self.words, CHUNK_WORDS).values)
        norms = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-6)
        # At any alignment, a copy either fills an entire passage or has at least half its words in one.
        sizes = self.words.sizes
        worst_overlap = np.minimum(
            np.minimum(PASSAGE_WORDS, sizes / 2) / np.sqrt(PASSAGE_WORDS * sizes), 0.5
        )
        self.least_cosine = (criteria.retrieval_share * worst_overlap * norms).astype(
            np.float32
        )
        self.probes = embeddings / (norms * self.least_cosine)[:, None]
        self.indexes = [
            _NgramIndex(self.words, sizes >= criteria.run_words, criteria.run_words)
        ]
        short_sizes = np.unique(sizes[sizes < criteria.min_words]).tolist()
        self.indexes += [
            _NgramIndex(self.words, sizes == size, size) for size in short_sizes
        ]

    def _quotations(self, words: Ragged, grid: Ragged) -> dict[tuple[int, int], float]:
        """Map ``(passage, chunk)`` to cosine similarity wherever an n-gram of the chunk starts in the passage."""
        cosines = {}
        for index in self.indexes:
            rows, offsets, chunk_ids = index.find(words)
            passage_ids, chunk_ids = np.unique(
                [grid.bounds[rows] + offsets // PASSAGE_WORDS, chunk_ids], axis=1
            )
            scores = (
                self.embed(grid.values[passage_ids]) * self.probes[chunk_ids]
            ).sum(axis=1)
            cosines.update(
                zip(
                    zip(passage_ids.tolist(), chunk_ids.tolist()),
                    (scores * self.least_cosine[chunk_ids]).tolist(),
                )
            )
        return cosines

    def _candidates(self, grid: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, chunk, cosine)`` for each pair that meets the retrieval threshold."""
        embeddings = self.embed(grid)
        for start in range(0, len(self.probes), _CHUNKS_PER_BLOCK):
            scores = embeddings @ self.probes[start : start + _CHUNKS_PER_BLOCK].T
            passage_ids, chunk_ids = np.divmod(
                np.flatnonzero(scores >= 1), scores.shape[1]
            )
            cosines = (
                scores[passage_ids, chunk_ids] * self.least_cosine[start + chunk_ids]
            )
            yield from zip(
                passage_ids.tolist(), (start + chunk_ids).tolist(), cosines.tolist()
            )

    def _share(self, target_words: np.ndarray, context_words: set[int]) -> float:
        target_words = np.unique(target_words)
        weights = self.idf[hashes_to_terms(target_words)]
        return float(
            weights[[word in context_words for word in target_words.tolist()]].sum()
            / weights.sum()
        )

    def _check(
        self, text: np.ndarray, word: int, chunk_id: int, has_ngram_match: bool
    ) -> tuple[str, float, float, float] | None:
        criteria = self.criteria
        item = self.words.row(chunk_id)
        answer = self.answers.row(chunk_id)

        def get_context(margin: int) -> list[int]:
            return text[max(word - margin, 0) : word + PASSAGE_WORDS + margin].tolist()

        if self.brief[chunk_id] and not has_ngram_match:
            return None
        context = get_context(len(item) * 5 // 4)
        if (
            word_share := self._share(item, set(context))
        ) < criteria.word_share and not has_ngram_match:
            return None
        order_share = lcs_length(item.tolist(), context) / len(item)
        answer_share = self._share(
            answer,
            set(get_context(max(len(item), criteria.min_words) * 5 // 4 + len(answer))),
        )
        if len(item) < criteria.min_words and answer_share < criteria.answer_share:
            return None
        if (
            self.brief[chunk_id]
            and self.idf[hashes_to_terms(np.union1d(item, answer))].sum()
            < self.least_evidence
        ):
            return COMMONPLACE, order_share, word_share, answer_share
        if order_share >= criteria.copy_order:
            return "copy", order_share, word_share, answer_share
        if (
            order_share >= criteria.paraphrase_order
            and answer_share >= criteria.answer_share
        ):
            return "paraphrase", order_share, word_share, answer_share
        return (
            ("excerpt", order_share, word_share, answer_share)
            if has_ngram_match
            else None
        )

    def leaks(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        words = _words(batch["text"])
        grid = _to_term_grid(words, PASSAGE_WORDS)
        rows = np.repeat(np.arange(len(batch)), grid.sizes)
        ngram_matches = self._quotations(words, grid)
        lsa_matches = (
            candidate
            for candidate in self._candidates(grid.values)
            if candidate[:2] not in ngram_matches
        )
        for passage_id, chunk_id, cosine in chain(
            lsa_matches, ((*pair, cosine) for pair, cosine in ngram_matches.items())
        ):
            row = rows[passage_id]
            word_offset = (passage_id - grid.bounds[row]) * PASSAGE_WORDS
            if leak := self._check(
                words.row(row),
                word_offset,
                chunk_id,
                (passage_id, chunk_id) in ngram_matches,
            ):
                kind, *shares = leak
                key_values = (batch[name][row].as_py() for name in DOCUMENT_KEY_COLUMNS)
                yield *key_values, self.item_ids[
                    chunk_id
                ], kind, word_offset, cosine, *shares


def _search_block(
    texts: DataFrame, pieces: pa.Table, model: LsaModel, criteria: LeakCriteria
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(LEAK_SCHEMA))

    @releases_memory
    def search(batches: Batches) -> Batches:
        searcher = _BlockSearcher(pieces, model, criteria)
        for batch in chunk_text_batches(batches):
            if leaks := list(searcher.leaks(batch)):
                yield pa.record_batch(list(zip(*leaks)), schema=arrow_schema)

    with small_batches(texts.sparkSession):
        return materialize(texts.mapInArrow(search, LEAK_SCHEMA), "leaks")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 120,
) -> DataFrame:
    """Return one ``LEAK_SCHEMA`` row for each document and each benchmark item it leaks.

    ``benchmark`` has ``item_id``, ``text`` and, optionally, the column named by ``answer``. If an item has
    no answer, its last words are used instead. Case and punctuation are ignored. Null and empty texts
    never match, and duplicate rows in either table count once. If an item matches a document several
    times, non-excerpts are preferred, then the highest ``order_share``, then the earliest match.
    ``word`` is the word offset of the passage that retrieved the match.
    """
    texts = select_keyed_texts(documents)
    chunks = materialize(_pieces(benchmark, answer, criteria.min_words), "pieces")
    with small_batches(documents.sparkSession):
        model = _fit_lsa_model(texts, chunks, rank)
    total_bytes = (
        chunks.agg(
            F.sum(F.octet_length("words") + F.octet_length("answer") + 4 * rank)
        ).first()[0]
        or 0
    )
    num_blocks = total_bytes // BLOCK_BYTES + 1
    block_id_col = F.pmod(F.xxhash64(*chunks.columns), F.lit(num_blocks))
    blocks = (
        chunks.where(block_id_col == block_id).toArrow()
        for block_id in range(num_blocks)
    )
    block_leaks = (_search_block(texts, block, model, criteria) for block in blocks)
    leaks = reduce(DataFrame.union, block_leaks)
    details = F.struct(*leaks.drop(*DOCUMENT_KEY_COLUMNS, "item_id").columns)
    best_match = F.max_by(
        details, F.struct(leaks.kind != "excerpt", "order_share", -leaks.word, details)
    ).alias("best")
    return (
        leaks.groupBy(*DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(best_match)
        .select(*DOCUMENT_KEY_COLUMNS, "item_id", "best.*")
    )


def mark_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, leaks)`` for every row, with its :func:`find_leaks` results sorted by item.

    Commonplace matches are listed, but do not mark a row as contaminated.
    """
    leak_struct = F.struct(*leaks.drop(*DOCUMENT_KEY_COLUMNS).columns)
    leaks_by_document = leaks.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(leak_struct)).alias("leaks")
    )
    is_contaminated = F.exists("leaks", lambda one: one.kind != COMMONPLACE).eqNullSafe(
        True
    )
    return join_by_document(
        select_keyed_texts(documents).select(DOCUMENT_KEY_COLUMNS), leaks_by_document
    ).select(
        "doc_id",
        is_contaminated.alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, answer: str | None = None
) -> DataFrame:
    """Drop the rows that leak a benchmark item, preserving all columns."""
    return exclude_documents(
        documents,
        find_leaks(documents, benchmark, answer).where(F.col("kind") != COMMONPLACE),
    )
