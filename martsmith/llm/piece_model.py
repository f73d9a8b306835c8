"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections.abc import Container, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed for encoding. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_marker: bool
    squeezes_spaces: bool

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )

    @property
    def symbols(self) -> list[str]:
        """The user-defined pieces, such as chat template tokens, which are never split."""
        return [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("Not a SentencePiece model: a number is cut short")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """Yield the number and value of each protobuf field. Varints are decoded to ints; other values stay as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}.get(tag & 7), offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError("Not a SentencePiece model: a field is malformed")
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a model file. Raises ``ValueError`` for features that the converted tokenizer can't reproduce."""
    pieces, trainer_spec, normalizer_spec = [], {}, {}
    for field_number, value in _iter_protobuf_fields(model_bytes):
        if field_number == 1:
            piece = dict(_iter_protobuf_fields(value))
            pieces.append(
                Piece(
                    piece[1].decode(),
                    *struct.unpack("<f", piece.get(2, bytes(4))),
                    piece.get(3, NORMAL),
                )
            )
        elif field_number == 2:
            trainer_spec.update(_iter_protobuf_fields(value))
        elif field_number == 3:
            normalizer_spec.update(_iter_protobuf_fields(value))
    model = PieceModel(
        pieces,
        algorithm=trainer_spec.get(3, UNIGRAM),
        byte_fallback=bool(trainer_spec.get(35, False)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer_spec.get(2, b""),
        adds_marker=bool(normalizer_spec.get(3, True)),
        squeezes_spaces=bool(normalizer_spec.get(4, True)),
    )
    whitespace_as_suffix = trainer_spec.get(24, False)
    escape_whitespaces = normalizer_spec.get(5, True)
    if (
        model.algorithm not in (UNIGRAM, BPE)
        or whitespace_as_suffix
        or not escape_whitespaces
    ):
        raise ValueError(
            "Only unigram and BPE models that put a marker before words are supported"
        )
    if not pieces or any(
        piece.kind not in (NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE)
        for piece in pieces
    ):
        raise ValueError("A model must have pieces, and none that are unused")
    normalize = (
        normalizers.Precompiled(model.character_map).normalize_str
        if model.character_map
        else str
    )
    if any(" " in symbol or normalize(symbol) != symbol for symbol in model.symbols):
        raise ValueError(
            "User-defined pieces that the normaliser would change are not supported"
        )
    return model


def respects_word_boundaries(model: PieceModel) -> bool:
    """Return True if no piece crosses a word boundary."""
    return not any(
        SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in model.pieces
    )


def _build_normalizer(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeezes_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if model.adds_marker:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _build_unigram_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a unigram tokenizer whose special pieces never match literal input text.

    Control pieces are prefixed with a space, which normalised text never contains. Byte pieces are looked up by
    name, so matching text is split instead. User-defined pieces score above all others, increasing with length.
    """
    min_score = min(piece.score for piece in model.pieces if piece.kind == NORMAL)
    symbol_scores = {
        symbol: 0.1 * (len(symbol.encode()) - 1) for symbol in model.symbols
    }
    vocab = [
        (
            f" {text}" if kind in (UNKNOWN, CONTROL) else text,
            score if kind == NORMAL else symbol_scores.get(text, min_score),
        )
        for text, score, kind in model.pieces
    ]
    tokenizer = Tokenizer(models.Unigram(vocab, model.unknown_id, model.byte_fallback))
    if model.byte_fallback:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
        )
    return tokenizer


def _build_bpe_tokenizer(
    model: PieceModel, masked_pieces: Container[str] = ()
) -> Tokenizer:
    """Build a BPE tokenizer, deriving the merges from the vocabulary since the model file doesn't store them.

    Any two pieces that concatenate to a third are merged, highest merged score first. Ties merge left to right,
    which is reproduced by ranking the longer left piece first. ``masked_pieces`` are prefixed with a space so that
    no text matches them.
    """
    scores = {
        piece.text: piece.score
        for piece in model.pieces
        if piece.kind == NORMAL and piece.text not in masked_pieces
    }
    candidate_pairs = (
        (text[:i], text[i:]) for text in scores for i in range(1, len(text))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    tokens = [
        f" {piece.text}" if piece.text in masked_pieces else piece.text
        for piece in model.pieces
    ]
    vocab = {token: piece_id for piece_id, token in enumerate(tokens)}
    unk_token = tokens[model.unknown_id]
    return Tokenizer(
        models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    )


def _build_bpe_with_user_symbols(model: PieceModel) -> Tokenizer:
    """Build a BPE tokenizer that isolates user-defined pieces, longest match first.

    Each segment is looked up in the vocabulary before merges are applied. That lookup must agree with merging,
    so all other pieces that are unreachable through merges are masked.
    """
    base_tokenizer = _build_bpe_tokenizer(model)
    if not model.symbols:
        return base_tokenizer
    masked_pieces = {
        text
        for piece_id, (text, _, kind) in enumerate(model.pieces)
        if kind in (UNKNOWN, CONTROL)
        or (kind == NORMAL and base_tokenizer.encode(text).ids != [piece_id])
    }
    sorted_symbols = sorted(model.symbols, key=len, reverse=True)
    symbol_pattern = "|".join(
        "".join(rf"\x{{{ord(char):X}}}" for char in symbol) for symbol in sorted_symbols
    )
    tokenizer = _build_bpe_tokenizer(model, masked_pieces)
    tokenizer.model.ignore_merges = True
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(symbol_pattern), "isolated"),
            pre_tokenizers.Split(
                Regex(r"\A<(?=0x[0-9A-F]{2}>\z)"), "merged_with_previous"
            ),
        ]
    )
    return tokenizer


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that produces the model's token ids, without adding BOS or EOS tokens."""
    tokenizer = (
        _build_unigram_tokenizer(model)
        if model.algorithm == UNIGRAM
        else _build_bpe_with_user_symbols(model)
    )
    tokenizer.normalizer = _build_normalizer(model)
    return tokenizer


def get_piece_bytes(model: PieceModel) -> list[bytes]:
    """Return the decoded bytes for each token id."""
    special_bytes = {CONTROL: b"", UNKNOWN: model.unknown_surface.encode()}
    return [
        (
            bytes.fromhex(text[3:5])
            if kind == BYTE
            else special_bytes.get(kind, text.replace(SPACE_MARKER, " ").encode())
        )
        for text, _, kind in model.pieces
    ]
