import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_texts,
)
from tiercraft.llm import jobs
from tiercraft.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from tiercraft.llm.piece_model import PieceKind, PieceModel

TEXT_FRAGMENTS = [
    "a",
    "b",
    "ab",
    "the",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "é",
    "😀",
    "𒀁",
    "<s>",
    "<unk>",
    "<0x41>",
    "Ａ",
    "1",
    "\x00",
]


def make_random_texts(fragments, n=400):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(n)]


def encode_protobuf_field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def make_unigram_model(byte_fallback, normalizer=b""):
    """Build a minimal SentencePiece unigram model as a serialised protobuf."""
    pieces = [
        ("<unk>", 0.0, PieceKind.UNKNOWN),
        ("<s>", 0.0, PieceKind.CONTROL),
        ("</s>", 0.0, PieceKind.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceKind.BYTE) for byte in range(256) if byte_fallback
    ]
    scores = {
        "▁": -2.1,
        "a": -2.3,
        "b": -2.9,
        "ab": -3.7,
        "ba": -5.9,
        "▁a": -3.1,
        "▁the": -4.3,
        "A": -6.1,
        "<": -6.7,
    }
    pieces += [(text, score, PieceKind.NORMAL) for text, score in scores.items()]
    entries = (
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, kind)
        for text, score, kind in pieces
    )
    pieces_proto = b"".join(encode_protobuf_field(1, entry) for entry in entries)
    return (
        pieces_proto
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, 1) + encode_protobuf_field(35, int(byte_fallback)),
        )
        + encode_protobuf_field(3, normalizer)
    )


@pytest.fixture(scope="module")
def model_file():
    return jobs.tokenizer_file(jobs.PIECE_MODEL)


def assert_parity(model_proto, texts):
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    for batch in (texts[::2], texts):
        ids, parity = codec.encode(pa.array(batch))
        assert ids.to_pylist() == reference.encode(batch)
        assert [text for text, is_match in zip(batch, parity) if not is_match] == []
        assert codec.decode(ids).to_pylist() == [
            reference.decode(sequence) for sequence in ids.to_pylist()
        ]


def test_rebuilt_bpe_model_matches_sentencepiece(model_file):
    whitespace_texts = [
        f"{prefix}{' ' * n}{suffix}"
        for n in range(70)
        for prefix in ("", "x")
        for suffix in ("", "the", "\n")
    ]
    assert_parity(
        Path(model_file).read_bytes(),
        make_random_texts([*TEXT_FRAGMENTS, "▁"]) + whitespace_texts,
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize(
    "normalizer",
    [
        b"",
        encode_protobuf_field(4, 0),
        encode_protobuf_field(3, 0) + encode_protobuf_field(4, 0),
    ],
)
def test_rebuilt_unigram_models_match_sentencepiece(byte_fallback, normalizer):
    assert_parity(
        make_unigram_model(byte_fallback, normalizer), make_random_texts(TEXT_FRAGMENTS)
    )


def test_applies_precompiled_character_map():
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    assert_parity(
        make_unigram_model(
            True,
            normalizer
            + encode_protobuf_field(3, 1)
            + encode_protobuf_field(4, 1)
            + encode_protobuf_field(5, 1),
        ),
        make_random_texts(TEXT_FRAGMENTS[:-1]),
    )


def test_mismatch_is_flagged_and_falls_back_to_sentencepiece_ids():
    codec = PieceCodec(make_unigram_model(True))
    codec._backend.pre_tokenizer = pre_tokenizers.Split("h", "isolated")
    ids, parity = codec.encode(pa.array(["a b", "a the"]))
    assert ids.to_pylist() == codec._library.encode(
        ["a b", "a the"]
    ) and parity.tolist() == [True, False]


def test_decoding_arbitrary_ids_matches_sentencepiece(model_file):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_file=model_file)
    sequences = [
        [rng.choice([0, 1, 2, 259, 28705, rng.randrange(400)]) for _ in range(n % 9)]
        for n in range(500)
    ]
    decoded = PieceCodec(Path(model_file).read_bytes()).decode(pa.array(sequences))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in sequences]


def test_rejects_truncated_model():
    with pytest.raises(ValueError, match="cut short"):
        PieceModel.parse(make_unigram_model(True)[:99])


def test_encodes_and_decodes_every_row_without_truncation(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, prose(30_000, 1), "a▁b"]
    encoded_df = encode_pieces(documents(spark, texts), model_file)
    expected = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in enumerate(texts)
    ]
    expected += [expected[-1], (None, "a row without an id")]
    assert sorted(
        map(tuple, decode_pieces(encoded_df, model_file).collect()), key=repr
    ) == sorted(expected, key=repr)
    assert {
        row.doc_id for row in encoded_df.where("NOT (round_trip AND parity)").collect()
    } == {len(texts) - 1}


def test_handles_empty_tables_and_invalid_ids(spark, model_file):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_file), model_file
        ).collect()
        == []
    )
    invalid_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, -1, 10**6])], "doc_id long, ids array<int>"
    )
    assert [row.text for row in decode_pieces(invalid_df, model_file).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]


def test_job_token_ids_match_sentencepiece(spark, medium_dir, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    encoded = {
        doc_id: reference.encode(text)
        for doc_id, text in read_texts(medium_dir).items()
    }
    expected_flags = {"parity": True, "round_trip": True}
    expected = {
        doc_id: {"ids": ids, "n_tokens": len(ids)} | expected_flags
        for doc_id, ids in encoded.items()
    }
    assert collect_by_doc_id(jobs.piece_ids(spark, medium_dir)) == expected
