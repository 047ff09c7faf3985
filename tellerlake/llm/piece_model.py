"""Parse a SentencePiece model file and convert it to `tokenizers` components."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Enum values for piece types and model types, from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as ints, everything else as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield number, value


def _merge_message_fields(
    fields: list[tuple[int, int | bytes]], field_number: int
) -> dict[int, int | bytes]:
    """Return the fields of a nested message, merging repeated occurrences so that later values take precedence."""
    return dict(
        _iter_fields(
            b"".join(value for number, value in fields if number == field_number)
        )
    )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    return Piece(
        fields[1].decode(),
        struct.unpack("<f", fields.get(2, bytes(4)))[0],
        fields.get(3, NORMAL),
    )


@dataclass(frozen=True)
class PieceModel:
    serialized: bytes
    pieces: tuple[Piece, ...]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Raises `ValueError` if it cannot be converted faithfully."""
        try:
            fields = list(_iter_fields(serialized))
            pieces = [
                _parse_piece(dict(_iter_fields(value)))
                for number, value in fields
                if number == 1
            ]
            trainer = _merge_message_fields(fields, 2)
            normalizer = _merge_message_fields(fields, 3)
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        kinds = {piece.kind for piece in pieces}
        if (
            trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or UNUSED in kinds
            or UNKNOWN not in kinds
        ):
            raise ValueError(
                "only unigram and BPE models without unused pieces are supported"
            )
        if (
            trainer.get(24)
            or not normalizer.get(5, True)
            or all(piece.text != SPACE_MARKER for piece in pieces)
        ):
            raise ValueError(
                "only models that mark spaces at the start of words are supported"
            )
        return cls(
            serialized,
            tuple(pieces),
            model_type=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece spans a word boundary, so words can be encoded independently."""
        return all(
            SPACE_MARKER not in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    @property
    def user_defined(self) -> list[str]:
        """The pieces that always match as a single token, such as chat template tags."""
        return [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]

    def without_normalizer(self) -> bytes:
        """Return the serialized model with normalization disabled. Appended protobuf fields override earlier ones."""
        identity_normalizer_spec = bytes([2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])
        return (
            self.serialized
            + bytes([3 << 3 | 2, len(identity_normalizer_spec)])
            + identity_normalizer_spec
        )

    def cleaning_steps(self) -> list[normalizers.Normalizer]:
        """Return the lossy normalization steps. An identity model has none."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
            steps.append(
                normalizers.Replace(
                    Regex(rf"(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"), ""
                )
            )
        return steps

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalized and has its spaces replaced by `SPACE_MARKER`."""
        segmenter = Tokenizer(
            self._unigram() if self.model_type == UNIGRAM else self._byte_pairs()
        )
        segmenter.add_tokens(
            [AddedToken(text, normalized=True) for text in self.user_defined]
        )
        return segmenter

    def tokenizer(self) -> Tokenizer:
        """Build the full tokenizer, which can be saved as `tokenizer.json` for training or serving.

        Loading that file normalizes the user-defined pieces too, so this raises `ValueError` if it could change them.
        """
        if self.user_defined and (self.adds_prefix or self.cleaning_steps()):
            raise ValueError(
                "a saved tokenizer cannot keep user-defined pieces from being normalized"
            )
        tokenizer = self.segmenter()
        prefix = [normalizers.Prepend(SPACE_MARKER)] if self.adds_prefix else []
        tokenizer.normalizer = normalizers.Sequence(
            [*self.cleaning_steps(), *prefix, normalizers.Replace(" ", SPACE_MARKER)]
        )
        strip_prefix = [decoders.Replace(Regex(r"\A "), "")] if self.adds_prefix else []
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
                *strip_prefix,
            ]
        )
        return tokenizer

    def _names(self) -> list[str]:
        """Return the vocabulary. Special tokens like `<s>` get a leading space, so space-escaped text can't match them."""
        return [
            f" {piece.text}" if piece.kind in (UNKNOWN, CONTROL) else piece.text
            for piece in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # Byte pieces must keep their names, so score them below any other segmentation to prevent literal matches.
        penalty_score = 10 * (min(piece.score for piece in self.pieces) - 10)
        scores = [
            penalty_score if piece.kind == BYTE else piece.score
            for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), scores)), self._unknown_id(), self.byte_fallback
        )

    def _byte_pairs(self) -> models.BPE:
        """Build a BPE model that merges any two pieces whose concatenation is also a piece, highest score first.

        Ties, which occur for runs of spaces, merge leftmost first. Preferring the longer left piece is equivalent.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0])))
        tokens = self._names()
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        unk_token = tokens[self._unknown_id()]
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
