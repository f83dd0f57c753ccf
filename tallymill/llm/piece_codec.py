"""SentencePiece encoding and decoding as column functions, exact for BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of its own text. The encoder therefore never runs merges over a whole text. It takes the longest
match from an Aho-Corasick automaton and validates it against the previous piece by merging only that
pair. If that fails it tries shorter pieces, and backtracks when none is left, marking the position in a
bitfield so that it is never retried.

No shuffle is required. Ids are packed as little-endian unsigned 32-bit integers in a binary column, the
format that training loaders memory-map; :func:`unpack_ids` and :func:`pack_ids` convert to and from arrays.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    SentencePieceModel,
)
from tallymill.llm.words import (
    Ragged,
    sizes_to_offsets,
    chunk_slices,
    from_binary,
    from_lists,
)
from tallymill.llm.workers import releases_memory

ID_DTYPE = np.dtype("<u4")

ENCODING_CHUNK_BYTES = 1 << 20
CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_BYTES = 64
MAX_CACHED_PAIRS = 200_000

# A byte that never occurs in valid UTF-8, and the surrogate escapes that Python decodes invalid bytes to.
_SEPARATOR = b"\xff"
_DECODED_SEPARATOR = "\udcff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")


class _BacktrackingEncoder:
    """Encodes a span of text whose characters are all in the vocabulary."""

    def __init__(self, model: SentencePieceModel):
        self.pieces = model.pieces
        self.lengths = [len(piece) for piece in model.pieces]
        piece_to_id = {
            piece: index
            for index, piece in enumerate(model.pieces)
            if model.kinds[index] == NORMAL
        }
        self.scores = {
            piece: model.scores[index] for piece, index in piece_to_id.items()
        }
        self.compatible = lru_cache(MAX_CACHED_PAIRS)(self._compatible)

        # Matching on reversed text reports pieces by their start position, longest first.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.next_shorter: list[int | None] = [None] * len(model.pieces)
        for piece, index in piece_to_id.items():
            self.automaton.add_word(piece[::-1], index)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self.next_shorter[index] = next(
                (piece_to_id[prefix] for prefix in prefixes if prefix in piece_to_id),
                None,
            )
        self.automaton.make_automaton()

    def _compatible(self, left: int | None, right: int) -> bool:
        """Return whether BPE reproduces the two pieces from their text (only ``right`` if ``left`` is None)."""
        expected = (
            [self.pieces[right]]
            if left is None
            else [self.pieces[left], self.pieces[right]]
        )
        parts = list("".join(expected))
        get_score = self.scores.get
        no_merge = float("-inf")
        merge_scores = [
            get_score(first + second, no_merge) for first, second in pairwise(parts)
        ]
        while (best_score := max(merge_scores, default=no_merge)) > no_merge:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], no_merge
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    parts[index] + parts[index + 1], no_merge
                )
        return parts == expected

    def encode(self, text: str) -> list[int]:
        lengths = self.lengths
        compatible = self.compatible
        next_shorter = self.next_shorter
        last_index = len(text) - 1
        longest_match = [None] * len(text)
        for reverse_index, token in self.automaton.iter(text[::-1]):
            if longest_match[reverse_index] is None:
                longest_match[reverse_index] = token
        failed_positions = bytearray(len(text) // 8 + 1)
        tokens = [None]
        position = 0
        token = longest_match[last_index]
        while True:
            end = position + lengths[token]
            if not failed_positions[end >> 3] >> (end & 7) & 1 and compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                if end > last_index:
                    return tokens[1:]
                position = end
                token = longest_match[last_index - end]
                continue
            while (token := next_shorter[token]) is None:
                failed_positions[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= lengths[token]


class _Encoder:
    """Splits texts at boundaries that no piece can span, and encodes each distinct segment once."""

    def __init__(self, model: SentencePieceModel, add_begin: bool, add_end: bool):
        self.backtracker = _BacktrackingEncoder(model)
        self.prefix = b" " if model.dummy_prefix else b""
        self.opening = np.array([model.begin_id] * add_begin, ID_DTYPE).tobytes()
        self.closing = np.array([model.end_id] * add_end, ID_DTYPE).tobytes()
        self.packed = [
            index.to_bytes(ID_DTYPE.itemsize, "little")
            for index in range(len(model.pieces))
        ]
        self.byte_ids = [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        normal_pieces = self.backtracker.scores
        self.stretches = re.compile(
            f"([{re.escape(''.join(p for p in normal_pieces if len(p) == 1))}]+)|(.)",
            re.S,
        )

        # Lookup table indexed by little-endian byte pair: True if the text can be split between the two bytes.
        self.may_cut = np.ones(1 << 16, bool)
        self.may_cut[0x8000:0xC000] = False
        self.may_cut[
            [a | b << 8 for piece in normal_pieces for a, b in pairwise(piece.encode())]
        ] = False
        self.cache: dict[bytes, bytes] = {}

    def _encode_segment(self, segment: bytes) -> bytes:
        ids: list[int] = []
        for known, unknown in self.stretches.findall(
            segment.strip(_SEPARATOR).decode()
        ):
            ids += (
                self.backtracker.encode(known)
                if known
                else [self.byte_ids[b] for b in unknown.encode()]
            )
        packed = b"".join([self.packed[index] for index in ids])
        if len(self.cache) >= CACHED_SEGMENTS:
            self.cache.clear()
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self.cache[segment] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).to_pylist()
        normalized = [
            self.prefix + text.replace(SPACE_SYMBOL.encode(), b" ") if text else b""
            for text in raw
        ]
        data = _SEPARATOR.join([*normalized, _SEPARATOR])
        byte_pairs = np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
        split_offsets = np.concatenate(
            [[0], np.flatnonzero(self.may_cut[byte_pairs]) + 1]
        )
        segments = (
            Ragged(np.frombuffer(data, np.uint8), split_offsets)
            .to_binary()
            .dictionary_encode()
        )
        get_cached = self.cache.get
        encode = self._encode_segment
        encoded = [
            get_cached(segment) or encode(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        ids = from_binary(
            pa.array(encoded, pa.large_binary()).take(segments.indices), np.uint8
        )
        text_starts = np.searchsorted(
            split_offsets, sizes_to_offsets([len(text) + 1 for text in normalized])
        )
        bodies = (
            ids.values[start:end].data
            for start, end in pairwise(ids.bounds[text_starts])
        )
        return pa.array(
            [b"".join([self.opening, body, self.closing]) for body in bodies],
            pa.binary(),
        )


class _Decoder:
    """Concatenates the surface bytes of each id. A control id emits nothing, but ends a run of byte pieces."""

    def __init__(self, model: SentencePieceModel):
        def get_surface_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5]).replace(_SEPARATOR, "\ufffd".encode())
            return {CONTROL: _SEPARATOR, UNKNOWN: model.unknown_surface.encode()}.get(
                kind, piece.encode()
            )

        self.surfaces = pa.array(
            map(get_surface_bytes, model.pieces, model.kinds), pa.large_binary()
        )
        self.kinds = model.kinds
        self.dummy_prefix = model.dummy_prefix

    def decode(self, packed: pa.Array) -> pa.Array:
        ids = from_binary(packed, ID_DTYPE)
        surfaces = from_binary(self.surfaces.take(ids.values), np.uint8)
        text_bytes = Ragged(surfaces.values, surfaces.bounds[ids.bounds])
        texts = [
            self._text(ids.row(row), text_bytes.row(row).tobytes())
            for row in range(len(packed))
        ]
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray, data: bytes) -> str:
        data = data.strip(_SEPARATOR)
        first_kind = next(
            (self.kinds[index] for index in ids if self.kinds[index] != CONTROL), None
        )
        if self.dummy_prefix and first_kind == NORMAL:
            data = data.removeprefix(b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "\ufffd",
                data.decode(errors="surrogateescape").replace(_DECODED_SEPARATOR, ""),
            )


def encode(
    text: Column,
    model: SentencePieceModel,
    add_begin: bool = True,
    add_end: bool = True,
) -> Column:
    """Encode each full text as packed ids. A null or empty text yields only the begin and end ids."""

    @F.arrow_udf("binary")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model, add_begin, add_end)
        for texts in batches:
            yield from (
                encoder.encode(texts[chunk])
                for chunk in chunk_slices(texts, ENCODING_CHUNK_BYTES)
            )

    return encode_pieces(F.make_valid_utf8(text))


def decode(packed_ids: Column, model: SentencePieceModel) -> Column:
    """Decode packed ids to text; null or empty input yields an empty string.

    Each byte piece that is not part of a valid character becomes U+FFFD. An out-of-vocabulary id
    fails the job.
    """

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for packed in batches:
            yield from (decoder.decode(packed[chunk]) for chunk in chunk_slices(packed))

    return decode_pieces(packed_ids)


def round_trip(text: Column, model: SentencePieceModel) -> Column:
    """Apply :func:`encode` and then :func:`decode` in one UDF, returning the struct ``(ids, decoded)``.

    Chaining the two separately needs two Python workers per task, and transfers the ids to the JVM and back.
    """

    @F.arrow_udf("ids binary, decoded string")
    @releases_memory
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model, add_begin=True, add_end=True)
        decoder = _Decoder(model)
        for texts in batches:
            for chunk in chunk_slices(texts, ENCODING_CHUNK_BYTES):
                ids = encoder.encode(texts[chunk])
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

    return encode_and_decode(F.make_valid_utf8(text))


def count_ids(packed_ids: Column) -> Column:
    """Return the number of packed ids."""
    return F.floor(F.octet_length(packed_ids) / ID_DTYPE.itemsize)


def unpack_ids(packed_ids: Column) -> Column:
    """Convert packed ids to an array of integers."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        return from_binary(packed, "<i4").to_lists()

    return unpack(packed_ids)


def pack_ids(ids: Column) -> Column:
    """Convert an array of integers to packed ids, dropping null elements and treating null arrays as empty."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        values, offsets = from_lists(id_lists)
        return Ragged(values.astype(ID_DTYPE), offsets).to_binary()

    return pack(F.array_compact(ids))
