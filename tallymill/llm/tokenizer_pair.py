"""Encode the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece BPE (B).

Neither produces a token that crosses from a visible character into a space, so texts are split into words at those
boundaries. Each task caches encoded words and calls the two libraries only on cache misses, a few dozen words at a time.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallymill.llm.piece_model import BYTE, SPACE_SYMBOL, load_sentencepiece_model
from tallymill.llm.words import Ragged, sizes_to_offsets, from_binary, concat_ranges

REMEMBERED_WORDS = 1 << 17
_WORDS_PER_CALL = 32


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable Latin-1 maps to itself; other bytes start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


@dataclass(frozen=True)
class TokenizerPair:
    """The two serialized tokenizers and their id-to-bytes lookup tables (``spells``)."""

    byte_level: str
    piece_model: bytes
    spells: tuple[Ragged, Ragged]

    @classmethod
    def load(cls, byte_level_path: str, piece_model_path: str) -> "TokenizerPair":
        """Load both files on the driver. Raise ``ValueError`` if either tokenizer cannot encode word by word."""
        tokenizer_json = Path(byte_level_path).read_text("utf-8")
        model = load_sentencepiece_model(piece_model_path)
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        vocabulary = config["model"]["vocab"]
        if (
            config.get("normalizer")
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{byte_level_path} is not a plain byte-level tokenizer")
        if not model.dummy_prefix or any(
            re.search("[^ ] ", piece) for piece in model.pieces
        ):
            raise ValueError(
                f"{piece_model_path} must add a leading space and have no piece across words"
            )

        alphabet = _byte_level_alphabet()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = bytes(alphabet[char] for char in token)
        piece_bytes = [
            bytes.fromhex(piece[3:-1]) if piece_type == BYTE else piece.encode()
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        id_to_bytes = tuple(
            from_binary(pa.array(table), np.uint8)
            for table in (token_bytes, piece_bytes)
        )
        return cls(tokenizer_json, Path(piece_model_path).read_bytes(), id_to_bytes)

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned integer dtype that fits the token ids of both vocabularies."""
        return np.min_scalar_type(max(len(table.sizes) for table in self.spells) - 1)


class EncodedWords(NamedTuple):
    """Per-word token ids from both tokenizers. Text ``i`` covers words ``texts[i]`` to ``texts[i + 1]``, exclusive."""

    a: Ragged
    b: Ragged
    texts: np.ndarray


def _take_rows(rows: Ragged, indices: np.ndarray) -> Ragged:
    sizes = rows.sizes[indices]
    return Ragged(
        rows.values[concat_ranges(rows.bounds[indices], sizes)], sizes_to_offsets(sizes)
    )


def _concat_rows(first: Ragged, second: Ragged) -> Ragged:
    return Ragged(
        np.append(first.values, second.values),
        np.append(first.bounds, second.bounds[1:] + first.bounds[-1]),
    )


def _follows_visible_char(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Check whether the character before each offset is visible ASCII or in U+00C0-U+07FF, and thus not whitespace."""
    last_byte = data.take(offsets - 1, mode="clip")
    lead_byte = data.take(offsets - 2, mode="clip")
    return (last_byte > 0x20) & (last_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-empty texts into words, each with its leading space. Return the words and the per-text word offsets."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    prefixed = pc.if_else(
        pc.equal(pc.binary_length(raw), 0),
        raw,
        pc.binary_replace_slice(raw, 0, 0, b" "),
    )
    data, bounds = from_binary(prefixed, np.uint8)
    space_offsets = np.flatnonzero(data == ord(" "))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[space_offsets] = _follows_visible_char(data, space_offsets)
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    return Ragged(data, starts).to_binary(), np.searchsorted(starts, bounds)


class PairEncoder:
    """Per-task encoder for both tokenizers, with a bounded LFU cache of encoded words."""

    def __init__(self, pair: TokenizerPair):
        # Spark allocates one core to this task, so disable the library's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._spells = pair.spells
        self._id_type = pair.id_type
        self._byte_level = tokenizers.Tokenizer.from_str(pair.byte_level)
        self._byte_level.encode_special_tokens = True
        self._byte_level.no_truncation()
        self._byte_level.no_padding()
        self._pieces = sentencepiece.SentencePieceProcessor(
            model_proto=pair.piece_model
        )
        self._words = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._ids = [Ragged(np.zeros(0, pair.id_type), sizes_to_offsets([]))] * 2

    def _ask(self, side: int, chunks: list[str]) -> list[list[int]]:
        if side == 0:
            return [
                encoding.ids
                for encoding in self._byte_level.encode_batch_fast(
                    chunks, add_special_tokens=False
                )
            ]
        # SentencePiece adds the leading space itself, except for empty input.
        encoded = self._pieces.encode([chunk[1:] for chunk in chunks], num_threads=1)
        return [ids or [self._pieces.piece_to_id(SPACE_SYMBOL)] for ids in encoded]

    def _encode_words(
        self, side: int, words: Ragged, is_chunk_end: np.ndarray
    ) -> Ragged:
        """Return one tokenizer's ids for each word, encoding in chunks. Words that do not round-trip get no ids."""
        chunk_bounds = np.append(0, np.flatnonzero(is_chunk_end) + 1)
        chunks = Ragged(words.values, words.bounds[chunk_bounds]).to_binary()
        id_lists = self._ask(side, chunks.cast(pa.string()).to_pylist())
        ids = Ragged(
            np.fromiter(chain.from_iterable(id_lists), self._id_type),
            sizes_to_offsets(list(map(len, id_lists))),
        )
        tokens = _take_rows(self._spells[side], ids.values)
        round_trips = np.asarray(
            pc.equal(
                Ragged(tokens.values, tokens.bounds[ids.bounds]).to_binary(), chunks
            )
        )
        is_valid_word = np.repeat(round_trips, np.diff(chunk_bounds))
        if not (is_valid_word | is_chunk_end).all():
            return self._encode_words(side, words, is_chunk_end | ~is_valid_word)
        is_valid_token = np.repeat(round_trips, ids.sizes)
        return Ragged(
            ids.values[is_valid_token],
            np.searchsorted(
                sizes_to_offsets(tokens.sizes[is_valid_token]),
                sizes_to_offsets(words.sizes * is_valid_word),
            ),
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if len(self._words) > REMEMBERED_WORDS:
            most_used = np.argsort(-self._uses, kind="stable")[
                : REMEMBERED_WORDS * 3 // 4
            ]
            self._words, self._uses = self._words.take(most_used), self._uses[most_used]
            self._ids = [_take_rows(ids, most_used) for ids in self._ids]
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, cache_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy()[num_cached:],
        )
        new_words = from_binary(self._words[num_cached:], np.uint8)
        is_chunk_end = ~_follows_visible_char(new_words.values, new_words.bounds[1:])
        is_chunk_end[::-_WORDS_PER_CALL] = True
        self._ids = [
            _concat_rows(ids, self._encode_words(side, new_words, is_chunk_end))
            for side, ids in enumerate(self._ids)
        ]
        self._uses = np.bincount(cache_indices, minlength=len(self._words)) + np.pad(
            self._uses, (0, len(is_chunk_end))
        )
        return cache_indices

    def encode(self, texts: pa.Array) -> EncodedWords:
        """Encode each text with a leading space. Texts that are null, empty or fail either round trip have no words."""
        words, text_offsets = _split_words(texts)
        cache_indices = self._learn(words)
        word_counts = np.diff(text_offsets)
        a, b = self._ids
        cumulative_failures = sizes_to_offsets(
            ((a.sizes == 0) | (b.sizes == 0))[cache_indices]
        )
        is_valid_text = np.diff(cumulative_failures[text_offsets]) == 0
        cache_indices = cache_indices[np.repeat(is_valid_text, word_counts)]
        return EncodedWords(
            _take_rows(a, cache_indices),
            _take_rows(b, cache_indices),
            sizes_to_offsets(word_counts * is_valid_text),
        )
