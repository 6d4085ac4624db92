"""Parse merge ranks and normalization settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE = 2

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class SentencePieceModel:
    """Merge ranks by piece, with space markers replaced by plain spaces. Pieces with equal scores share a rank."""

    ranks: dict[str, int]
    prefix: bytes

    def normalize(self, text: bytes) -> bytes:
        return self.prefix + text.replace(_SPACE_MARK.encode(), b" ") if text else b""


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type in (1, 2, 5):
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def parse_sentencepiece_model(content: bytes) -> SentencePieceModel:
    """Parse a lossless BPE model with byte fallback. Reject other models, whose token counts would be wrong."""
    fields = list(_iter_protobuf_fields(content))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECES
    ]
    scores = {
        piece[_TEXT]
        .decode()
        .replace(_SPACE_MARK, " "): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL) == _NORMAL
    }
    unsupported = {
        "is not a BPE model": trainer.get(_MODEL_TYPE) != _BPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP),
        "drops or moves spaces": normalizer.get(_SQUEEZE_SPACES, 1)
        or trainer.get(_SPACE_AS_SUFFIX),
        "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, 1),
        "has user-defined or unused pieces": any(
            piece.get(_KIND) in (_USER_DEFINED, _UNUSED) for piece in pieces
        ),
        "merges characters that it does not know": not scores.keys()
        >= set("".join(scores)),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"cannot count with a model that {' and '.join(reasons)}")
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    prefix = b" " if normalizer.get(_ADD_PREFIX, 1) else b""
    return SentencePieceModel(
        {piece: rank_by_score[score] for piece, score in scores.items()}, prefix
    )
