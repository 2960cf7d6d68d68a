"""Parse a SentencePiece model file and build an equivalent tokenizer with the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Protobuf field numbers from the SentencePiece model format.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {
    "model_type": 3,
    "treat_whitespace_as_suffix": 24,
    "byte_fallback": 35,
    "unk_surface": 44,
}
_NORMALIZER_FIELDS = {
    "charsmap": 2,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNIGRAM, _BPE = 1, 2


class PieceKind(IntEnum):
    """Piece types, numbered as in the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry."""

    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings for encoding and decoding with a unigram or BPE model. A piece's id is its index."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    collapse_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse the model protobuf. Raise ``ValueError`` for unsupported model types or whitespace handling."""
        model = _parse_message(model_bytes, _MODEL_FIELDS)
        trainer = _parse_message(model.get("trainer_spec", b""), _TRAINER_FIELDS)
        normalizer = _parse_message(
            model.get("normalizer_spec", b""), _NORMALIZER_FIELDS
        )
        if "pieces" not in model or trainer.get("model_type", _UNIGRAM) not in (
            _UNIGRAM,
            _BPE,
        ):
            raise ValueError("Not a unigram or BPE SentencePiece model")
        if trainer.get("treat_whitespace_as_suffix") or not normalizer.get(
            "escape_whitespaces", True
        ):
            raise ValueError(
                "Only models that mark the start of a word with the metaspace are supported"
            )
        entries = (
            _parse_message(value, _PIECE_FIELDS)
            for number, value in _fields(model_bytes)
            if number == _MODEL_FIELDS["pieces"]
        )
        return cls(
            pieces=[_parse_piece(entry) for entry in entries],
            is_unigram=trainer.get("model_type", _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer.get("byte_fallback", False)),
            unknown_surface=trainer.get("unk_surface", " ⁇ ".encode()).decode(),
            charsmap=normalizer.get("charsmap", b""),
            dummy_prefix=bool(normalizer.get("add_dummy_prefix", True)),
            collapse_spaces=bool(normalizer.get("remove_extra_whitespaces", True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces this model's ids, without BOS/EOS tokens."""
        tokenizer = self._unigram() if self.is_unigram else self._bpe()
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.collapse_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(METASPACE))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", METASPACE)]
        )
        return tokenizer

    def encodes_words_apart(self) -> bool:
        """Return whether encoding word by word always matches encoding the whole text, as no piece spans a space."""
        has_cross_word_piece = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        return (
            self.dummy_prefix
            and not has_cross_word_piece
            and (self.collapse_spaces or not self.charsmap)
        )

    def surface(self, piece: Piece, is_first: bool) -> bytes:
        """Return a piece's decoded bytes. For the first piece of a text, strip the space added during encoding."""
        if piece.kind == PieceKind.BYTE:
            return bytes.fromhex(piece.text[3:5])
        if piece.kind in (PieceKind.CONTROL, PieceKind.UNKNOWN):
            return (
                self.unknown_surface.encode()
                if piece.kind == PieceKind.UNKNOWN
                else b""
            )
        prefix = (
            METASPACE
            if is_first and (self.dummy_prefix or self.collapse_spaces)
            else ""
        )
        return piece.text.removeprefix(prefix).replace(METASPACE, " ").encode()

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceKind.UNKNOWN)

    def _unigram(self) -> Tokenizer:
        """Build a unigram tokenizer that treats literals such as <s> and <0x41> in the input as plain text.

        Special tokens are prefixed with a space, which never occurs in normalised text. Byte token literals are split
        before their closing bracket.
        """
        special_kinds = PieceKind.UNKNOWN, PieceKind.CONTROL, PieceKind.UNUSED
        vocab = [
            (
                f" {piece.text}" if piece.kind in special_kinds else piece.text,
                piece.score,
            )
            for piece in self.pieces
        ]
        tokenizer = Tokenizer(
            models.Unigram(vocab, self._unknown_id(), self.byte_fallback)
        )
        if self.byte_fallback:
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("(?<=<0x[0-9A-F]{2})>"), "merged_with_next"
            )
        return tokenizer

    def _bpe(self) -> Tokenizer:
        """Build a BPE tokenizer, deriving merges from the vocabulary because the model file does not store them.

        Two pieces merge if their concatenation is also a piece, highest score first. Ties go to the leftmost merge,
        which amounts to preferring the longest left piece.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceKind.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self._unknown_id()].text
        return Tokenizer(
            models.BPE(
                vocab,
                merges,
                unk_token=unk_token,
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        )


def _parse_piece(entry: dict) -> Piece:
    (score,) = struct.unpack("<f", entry.get("score", bytes(4)))
    return Piece(
        entry["piece"].decode(), score, PieceKind(entry.get("type", PieceKind.NORMAL))
    )


def _parse_message(data: bytes, field_numbers: dict[str, int]) -> dict:
    values = dict(_fields(data))
    return {
        name: values[number]
        for name, number in field_numbers.items()
        if number in values
    }


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    position = 0

    def read_bytes(n_bytes: int) -> bytes:
        nonlocal position
        position += n_bytes
        if position > len(data):
            raise ValueError("The SentencePiece model is cut short")
        return data[position - n_bytes : position]

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while position < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("The SentencePiece model is not a protocol buffer")
        yield field_number, readers[wire_type]()
