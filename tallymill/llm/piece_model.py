"""Load the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types, model type and field numbers, as defined by SentencePiece's public protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE, _BEGIN, _END = (
    3,
    24,
    35,
    44,
    46,
    47,
)
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

SPACE_SYMBOL = "\u2581"


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field number, value)`` for each field of a protobuf message."""
    position = 0

    def read_bytes(count: int) -> bytes:
        nonlocal position
        position += count
        return message[position - count : position]

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 128 else (byte - 128) | read_varint() << 7

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: struct.unpack("<f", read_bytes(4))[0],
    }
    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, readers[wire_type]()


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE vocabulary indexed by id. Pieces use plain spaces instead of ``SPACE_SYMBOL``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    dummy_prefix: bool
    unknown_surface: str


def load_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load a model file on the driver, which ships the vocabulary to the tasks.

    Only BPE models with byte fallback and no text normalization are supported. Any other model raises
    ``ValueError``, because its ids would not be reproduced exactly.
    """
    fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer, denormalizer = (
        dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    entries = [
        dict(_parse_protobuf_fields(value))
        for number, value in fields
        if number == _PIECES
    ]
    pieces = tuple(
        entry[_PIECE_TEXT].decode().replace(SPACE_SYMBOL, " ") for entry in entries
    )
    kinds = tuple(entry.get(_PIECE_TYPE, NORMAL) for entry in entries)
    normal_pieces = {piece for piece, kind in zip(pieces, kinds) if kind == NORMAL}
    unsupported_features = {
        "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "a character map": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezed white space": normalizer.get(_SQUEEZE_SPACES, True),
        "unmarked or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "user-defined or unused pieces": not set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "pieces made of unknown characters": not set("".join(normal_pieces))
        <= normal_pieces,
    }
    if violations := [
        feature for feature, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError(f"{path} is not supported: it has {', '.join(violations)}")
    return SentencePieceModel(
        pieces=pieces,
        scores=tuple(entry.get(_PIECE_SCORE, 0.0) for entry in entries),
        kinds=kinds,
        begin_id=pieces.index(trainer.get(_BEGIN, b"<s>").decode()),
        end_id=pieces.index(trainer.get(_END, b"</s>").decode()),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()).decode(),
    )
