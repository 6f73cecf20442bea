"""Parse the pieces, algorithm and normaliser settings from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Piece types and model types, matching the enum values in the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    pieces: list[Piece]
    algorithm: int = BPE
    add_dummy_prefix: bool = True
    remove_extra_whitespace: bool = False
    end_id: int = 2
    rules: bytes = b""

    def frequent_words(self) -> set[str]:
        """Return the lowercase words that were frequent enough to get their own piece."""
        candidates = (
            piece.text[1:] for piece in self.pieces if piece.text.startswith("\u2581")
        )
        return {word for word in candidates if word.isalpha() and word.islower()}


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model.

    Raises ``ValueError`` if the model uses features the transducer cannot compile: unused pieces,
    whitespace as a suffix, or denormalisation rules.
    """
    pieces, specs = [], {2: {}, 3: {}, 5: {}}
    for field_number, value in _iter_protobuf_fields(content):
        if field_number == 1:
            piece = dict(_iter_protobuf_fields(value))
            (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
            pieces.append(Piece(piece[1].decode(), score, piece.get(3, NORMAL)))
        elif field_number in specs:
            specs[field_number] = dict(_iter_protobuf_fields(value))
    trainer, normalizer, denormalizer = specs.values()
    algorithm = trainer.get(3, UNIGRAM)
    piece_types = [piece.kind for piece in pieces]
    error_conditions = {
        "is neither unigram nor BPE": algorithm not in (UNIGRAM, BPE),
        "has no piece for unknown text": UNKNOWN not in piece_types,
        "has pieces for only some bytes": piece_types.count(BYTE) not in (0, 256),
        "has unused pieces": UNUSED in piece_types,
        "rewrites decoded text": denormalizer.get(2),
        "does not mark white space as a prefix": trainer.get(24)
        or not normalizer.get(5, True),
    }
    for reason, is_unsupported in error_conditions.items():
        if is_unsupported:
            raise ValueError(f"this SentencePiece model {reason}")
    flags = bool(normalizer.get(3, True)), bool(normalizer.get(4, True))
    return PieceModel(
        pieces, algorithm, *flags, trainer.get(42, 2), normalizer.get(2, b"")
    )
