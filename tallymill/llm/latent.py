"""Latent semantic analysis (LSA) using a distributed randomized SVD of TF-IDF passage vectors.

Each passage is a row of hashed terms in a 2D array (a grid), padded with ``PADDING_TERM``. Let A be the
matrix of all passages' unit TF-IDF vectors. Each task adds its rows' contribution to the sketch
A^T A Omega, where Omega is a random matrix. The right singular vectors are recovered from the sketch by
the Nystrom approximation (Halko et al., 2011; Tropp et al., 2017), which takes a single pass, plus one
per power iteration. Only the sketch is collected to the driver, and it has one row per term and one
column per dimension regardless of corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.words import (
    Batches,
    Ragged,
    sizes_to_offsets,
    chunk_slices,
    from_binary,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from tallymill.llm.workers import releases_memory
from tallymill.operators.layout import get_core_count, estimate_task_count

TERM_BITS = 15
PADDING_TERM = 1 << TERM_BITS

PASSAGE_SCHEMA = "width int, weight double, grid binary"

_GRID_BYTES = 1 << 19
_VALUES_IN_CACHE = 1 << 15
_NUM_STRIPS = 64
_COLUMNS_PER_BATCH = 32
_FAN_IN = 8


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term ID."""
    return (mix64(word_hashes) >> (64 - TERM_BITS)).astype(np.uint16)


def to_grid(rows: Ragged, width: int, blank: int = PADDING_TERM) -> Ragged:
    """Split each row into chunks of ``width`` values, padding its last chunk with ``blank``."""
    offsets = sizes_to_offsets(-(-rows.sizes // width))
    grid = np.full((offsets[-1], width), blank, rows.values.dtype)
    grid.ravel()[concat_ranges(offsets[:-1] * width, rows.sizes)] = rows.values
    return Ragged(grid, offsets)


def _count_prior_occurrences(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms, one column per passage, and each term's count of earlier occurrences in its passage."""
    sorted_terms = np.sort(grid.astype(np.uint32), axis=1).T.copy()
    prior_counts = np.zeros(sorted_terms.shape, np.uint8)
    for i in range(1, len(sorted_terms)):
        prior_counts[i] = (prior_counts[i - 1] + 1) * (
            sorted_terms[i] == sorted_terms[i - 1]
        )
    return sorted_terms, prior_counts


def _squared_norms(grid: np.ndarray, idf: np.ndarray) -> np.ndarray:
    sorted_terms, prior_counts = _count_prior_occurrences(grid)
    # For a term count n, n^2 is the sum of the first n odd numbers.
    return (np.square(idf).take(sorted_terms) * (2 * prior_counts + 1)).sum(axis=0)


def _sum_rows(table: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` indexed by each row of ``grid``, and append a row of zeros."""
    sums = np.zeros((len(grid) + 1, table.shape[1]), table.dtype)
    batch_size = _VALUES_IN_CACHE // max(table.shape[1], 1) + 1
    for start in range(0, len(grid), batch_size):
        row_slice = slice(start, start + batch_size)
        batch_sums = sums[:-1][row_slice]
        for indices in grid[row_slice].T:
            batch_sums += table.take(indices, axis=0)
    return sums


def _accumulate_term_vectors(
    totals: np.ndarray, grid: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each passage's vector to the total of each of its terms, using a tree reduction.

    ``vectors`` must end with a row of zeros, which pads each term's last group. The reduction is planned once
    and then run on a narrow batch of columns at a time, which keeps the partial sums small.
    """
    order = np.argsort(grid.ravel(), kind="stable")[
        : np.count_nonzero(grid != PADDING_TERM)
    ]
    terms, rows, padding_index, levels = (
        grid.ravel()[order],
        (order // grid.shape[1]).astype(np.int32),
        len(grid),
        [],
    )
    while len(terms):
        run_offsets = find_run_offsets(terms)
        groups = to_grid(Ragged(rows, run_offsets), _FAN_IN, blank=padding_index)
        terms, is_complete = (
            np.repeat(per_term, groups.sizes)
            for per_term in (terms[run_offsets[:-1]], groups.sizes == 1)
        )
        levels.append((groups.values, terms[is_complete], np.flatnonzero(is_complete)))
        terms, rows, padding_index = (
            terms[~is_complete],
            np.flatnonzero(~is_complete),
            len(terms),
        )
    for start in range(0, vectors.shape[1], _COLUMNS_PER_BATCH):
        column_slice = slice(start, start + _COLUMNS_PER_BATCH)
        sums = np.ascontiguousarray(vectors[:, column_slice])
        for groups, completed_terms, completed_rows in levels:
            sums = _sum_rows(sums, groups)
            totals[completed_terms, column_slice] += sums[completed_rows]


def _aggregate_by_term(
    passages: DataFrame,
    accumulate: Callable[[np.ndarray, np.ndarray, float], None],
    num_columns: int,
    dtype: type,
) -> np.ndarray:
    """Aggregate all passages into a matrix with one row per term, using ``accumulate(totals, grid, weight)``.

    Each task's partial matrix is split into row strips, which are shuffled and merged with a streaming sum.
    """

    @releases_memory
    def compute_partial_totals(batches: Batches) -> Batches:
        totals = np.zeros((PADDING_TERM, num_columns), dtype)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["grid"], _GRID_BYTES)
        ):
            for width, weight in set(
                zip(chunk["width"].to_pylist(), chunk["weight"].to_pylist())
            ):
                group = chunk.filter(
                    (pc.field("width") == width) & (pc.field("weight") == weight)
                )
                accumulate(
                    totals,
                    from_binary(group["grid"], np.uint16).values.reshape(-1, width),
                    weight,
                )
        for strip_id, strip in enumerate(
            np.split(totals, _NUM_STRIPS) if totals.any() else []
        ):
            yield pa.record_batch({"strip": [strip_id], "totals": [strip.tobytes()]})

    @releases_memory
    def merge_partial_totals(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for strip_id, totals in zip(batch["strip"].to_pylist(), batch["totals"]):
                sums[strip_id] = sums.get(strip_id, np.float64(0)) + np.frombuffer(
                    totals.as_buffer(), dtype
                )
        for strip_id, totals in sums.items():
            yield pa.record_batch(
                {"strip": [strip_id], "totals": [totals.astype(dtype).tobytes()]}
            )

    # Each task emits a fixed-size matrix regardless of its input, so use large tasks while keeping all cores busy.
    num_tasks = max(
        get_core_count(passages.sparkSession), estimate_task_count(passages) // 8
    )
    schema = "strip bigint, totals binary"
    partials = passages.coalesce(num_tasks).mapInArrow(compute_partial_totals, schema)
    merged = (
        partials.repartition("strip")
        .mapInArrow(merge_partial_totals, schema)
        .toArrow()
        .sort_by("strip")
    )
    totals = from_binary(merged["totals"], dtype).values
    return (
        totals.reshape(PADDING_TERM, num_columns)
        if len(totals)
        else np.zeros((PADDING_TERM, num_columns), dtype)
    )


def _whiten(matrix: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Project ``matrix`` onto the eigenvectors of ``gram`` and divide by the square roots of the eigenvalues.

    Return the whitened matrix and those square roots, dropping components with negligible eigenvalues.
    """
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(gram.astype(np.float64))
    )
    is_significant = eigenvalues > eigenvalues[0] * 1e-6
    sqrt_eigenvalues = np.sqrt(eigenvalues[is_significant])
    return (
        matrix
        @ (eigenvectors[:, is_significant] / sqrt_eigenvalues).astype(np.float32),
        sqrt_eigenvalues,
    )


@dataclass(frozen=True)
class LsaModel:
    """An LSA model fitted to ``passage_count`` passages.

    Holds each term's ``idf``, the right singular vectors (``axes``, one row per term) and the singular values.
    """

    idf: np.ndarray
    axes: np.ndarray
    singular_values: np.ndarray
    passage_count: int

    def embedder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a grid of passages to the LSA embeddings of their unit TF-IDF vectors."""
        weighted_axes = self.idf[:, None] * self.axes
        return (
            lambda grid: _sum_rows(weighted_axes, grid)[:-1]
            / np.sqrt(_squared_norms(grid, self.idf))[:, None]
        )


def fit_lsa_model(
    passages: DataFrame, rank: int, oversampling: int = 8, power_iterations: int = 0
) -> LsaModel:
    """Fit an LSA model to all of the materialized ``passages``.

    The model has fewer than ``rank`` components if the data has a lower rank. Each ``PASSAGE_SCHEMA`` row
    holds a grid of passages, each of which is weighted by ``weight`` in the SVD.
    """
    passage_count = (
        passages.selectExpr("sum(octet_length(grid) div (2 * width))").first()[0] or 0
    )

    def add_doc_freqs(totals: np.ndarray, grid: np.ndarray, _weight: float) -> None:
        sorted_terms, prior_counts = _count_prior_occurrences(grid)
        totals[:, 0] += np.bincount(
            sorted_terms[prior_counts == 0], minlength=PADDING_TERM
        )[:PADDING_TERM]

    doc_freqs = _aggregate_by_term(passages, add_doc_freqs, 1, np.float64)[:, 0]
    idf = np.append(np.log((passage_count + 1) / (doc_freqs + 0.5)), 0).astype(
        np.float32
    )

    def compute_sketch(projection: np.ndarray) -> np.ndarray:
        weighted_projection = idf[:, None] * np.pad(projection, [(0, 1), (0, 0)])

        def add_products(totals: np.ndarray, grid: np.ndarray, weight: float) -> None:
            vectors = _sum_rows(weighted_projection, grid)
            vectors[:-1] *= (weight / _squared_norms(grid, idf))[:, None]
            _accumulate_term_vectors(totals, grid, vectors)

        return idf[:PADDING_TERM, None] * _aggregate_by_term(
            passages, add_products, projection.shape[1], np.float32
        )

    projection = np.random.default_rng(0).standard_normal(
        (PADDING_TERM, rank + oversampling), np.float32
    )
    for _ in range(power_iterations):
        projection = np.linalg.qr(compute_sketch(projection))[0]
    sketch = compute_sketch(projection)
    factor, _ = _whiten(sketch, projection.T @ sketch)
    axes, singular_values = (
        _whiten(factor, factor.T @ factor) if factor.size else (factor, np.zeros(0))
    )
    return LsaModel(
        idf,
        np.pad(axes[:, :rank], [(0, 1), (0, 0)]),
        singular_values[:rank],
        passage_count,
    )
