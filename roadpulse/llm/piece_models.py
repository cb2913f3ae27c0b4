"""Parse a SentencePiece model file and rebuild its tokenizer from `tokenizers` library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from roadpulse.llm.character_map import CharacterMap

SPACE_MARKER = "▁"

# Model types, piece types and field numbers from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_VARINT, _FIXED_WIDTHS = 0, {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        value, pos = (
            (_FIXED_WIDTHS[wire_type], pos)
            if wire_type in _FIXED_WIDTHS
            else _read_varint(message, pos)
        )
        if wire_type != _VARINT:
            value, pos = message[pos : pos + value], pos + value
        yield field_number, value


class Piece(NamedTuple):
    text: str
    score: float
    kind: int

    @classmethod
    def parse(cls, message: bytes) -> "Piece":
        fields = dict(_fields(message))
        [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
        return cls(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


@dataclass(frozen=True)
class PieceModel:
    serialized: bytes
    pieces: list[Piece]
    kind: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ValueError for features the rebuilt tokenizer cannot reproduce."""
        sections = list(_fields(serialized))
        pieces = [
            Piece.parse(message) for field, message in sections if field == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(sections).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_WHITESPACE, True
        ):
            raise ValueError("the model must mark spaces at the start of its pieces")
        if any(piece.kind == UNUSED for piece in pieces):
            raise ValueError("unused pieces are not supported")
        return cls(
            serialized,
            pieces,
            kind=trainer.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            adds_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            trims_spaces=bool(normalizer.get(_REMOVE_EXTRA_WHITESPACE, True)),
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token ID."""
        special = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special.get(kind, text.replace(SPACE_MARKER, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def pieces_span_words(self) -> bool:
        return any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def symbols(self) -> list[str]:
        """Return the user-defined pieces, which are never normalized, split or merged with adjacent pieces."""
        return [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]

    def replacer(self) -> CharacterMap | None:
        """Return the character map (first normalization step), or None if the model has none."""
        return (
            CharacterMap(self.character_map, self.symbols())
            if self.character_map
            else None
        )

    def trimmer(self) -> normalizers.Normalizer | None:
        """Return the whitespace trimmer (second normalization step), or None if the model keeps extra spaces."""
        trim = normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        # Wrap in a Sequence because the bare normalizer cannot be unpickled on the executors.
        return normalizers.Sequence([trim]) if self.trims_spaces else None

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for normalized text whose spaces have been replaced with `SPACE_MARKER`."""
        tokenizer = self._subword_segmenter()
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=False) for symbol in self.symbols()]
        )
        return tokenizer

    def _subword_segmenter(self) -> Tokenizer:
        unk_id = next(
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )
        # Escaped text has no spaces, so a leading space stops unknown and control pieces from matching literal input.
        tokens = [
            f" {text}" if kind in (UNKNOWN, CONTROL) else text
            for text, _, kind in self.pieces
        ]
        if self.kind == BPE:
            vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
            options = {
                "unk_token": tokens[unk_id],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            return Tokenizer(
                models.BPE(vocabulary, self._merges(), cache_capacity=0, **options)
            )
        token_scores = [
            (token, piece.score) for token, piece in zip(tokens, self.pieces)
        ]
        tokenizer = Tokenizer(models.Unigram(token_scores, unk_id, self.byte_fallback))
        if self.byte_fallback:
            # Byte pieces cannot be renamed, so split literal text such as "<0x41>" to stop it from matching one.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        return tokenizer

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merges (pairs of pieces that concatenate to another piece), highest score first.

        SentencePiece breaks ties by merging the leftmost pair, which here means the one with the longer left piece.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(
            merges, key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0]))
        )
