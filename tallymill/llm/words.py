"""Tokenize Arrow batches into 64-bit word and shingle hashes, for operators that run NumPy in Spark tasks."""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are several times larger than the input text; this chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]

_SPACE = ord(" ")
_LOWERCASE_WHITESPACE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_LOWERCASE_ALNUM_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else _SPACE
    for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array stored as flat values and offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.spans(self.bounds[rows], self.sizes[rows])

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Return a ragged array with one row per ``(start, size)`` slice of ``values``."""
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialize each row as raw bytes, which Spark can transfer without per-element processing."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, offsets, data]
        )


def from_binary(rows: pa.Array | pa.ChunkedArray, dtype) -> Ragged:
    """Deserialize the output of :meth:`Ragged.to_binary`, treating null rows as empty."""
    rows = rows.cast(pa.large_binary()).fill_null(b"")
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    _, offsets_buffer, data = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def from_lists(rows: pa.Array) -> Ragged:
    """Convert the output of :meth:`Ragged.to_lists` back to a ragged array, treating null rows as empty."""
    sizes = rows.value_lengths().fill_null(0).to_numpy()
    return Ragged(
        rows.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of unsigned 64-bit hashes, and the sorted hashes.

    Indices are packed into the low bits and sorted with ``np.sort``, which is several times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[sorted_hashes.argsort(kind="stable")]
        sorted_hashes = hashes[order]
    return order, sorted_hashes


def split_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices with a total cost of about ``limit`` each."""
    return [
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(costs)[:-1] // limit).tolist()
        )
    ]


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices of about ``limit`` bytes each."""
    byte_offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 32
    )[:-1]
    return [
        slice(start, end)
        for start, end in pairwise(find_run_offsets(byte_offsets // limit).tolist())
    ]


def chunk_text_batches(batches: Batches) -> Batches:
    """Split batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            yield batch[rows]


def split_batches(batches: Batches, rows: int = 256) -> Batches:
    """Split batches of wide rows into smaller batches of at most ``rows`` rows."""
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` so that no group spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as lowercase UTF-8, replacing everything except letters, marks and digits with spaces.

    Each Han character becomes a separate word, since scripts that use them do not put spaces between words.
    """
    encoded_texts = _to_bytes_list(texts)
    non_ascii_indices = [
        index for index, text in enumerate(encoded_texts) if not text.isascii()
    ]
    if non_ascii_indices:
        lowercased = pc.utf8_lower(texts.take(non_ascii_indices))
        # Most accented text falls within these ranges and can skip the expensive Unicode class regexes below.
        if pc.any(
            pc.match_substring_regex(lowercased, r"[^\x00-\x7fß-öø-ɏа-џ]")
        ).as_py():
            lowercased = pc.replace_substring_regex(
                lowercased, r"[^\x00-\x7f\pL\pM\pN]", " "
            )
            lowercased = pc.replace_substring_regex(lowercased, r"\p{Han}", r" \0 ")
        for index, text in zip(non_ascii_indices, _to_bytes_list(lowercased)):
            encoded_texts[index] = text
    return [text.translate(_LOWERCASE_ALNUM_TABLE) for text in encoded_texts]


def hash_words(texts: list[bytes]) -> Ragged:
    """Hash every space-delimited word, returning one row per text."""
    data = b" ".join([b"", *texts, b" " * 8])
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = mix64(
        uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[long_words] - offset
        next_block = uint64_windows[starts[long_words] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[long_words] = mix64(mix64(hashes[long_words]) ^ next_block)
        long_words = long_words[remaining > 8]
    for index in long_words.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return Ragged(
        hashes,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Split on ASCII whitespace, lowercase A-Z, and hash each token."""
    return hash_words(
        [text.translate(_LOWERCASE_WHITESPACE_TABLE) for text in _to_bytes_list(texts)]
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of ``width`` consecutive words, in order. A shorter, non-empty row yields one shingle."""
    sizes = words.sizes
    padded = np.insert(
        words.values.astype(np.uint64, copy=False),
        np.repeat(words.bounds[1:], width),
        0,
    )
    window_count = max(len(padded) - width + 1, 0)
    rolling_hashes = padded[:window_count].copy()
    for offset in range(1, width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[offset : offset + window_count]
    shingle_counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = words.bounds[:-1] + width * np.arange(len(sizes))
    return Ragged(
        mix64(rolling_hashes[concat_ranges(starts, shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )
