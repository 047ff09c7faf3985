"""Test the rebuilt tokenizer for parity with the `sentencepiece` library."""

from __future__ import annotations

import struct
from dataclasses import replace

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tellerlake.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    Piece,
    PieceModel,
)
from tellerlake.llm.pieces import Decoder, Encoder, decode_pieces, encode_documents
from tests.llm.corpora import collect_by_id, documents, generate_prose
from tests.support import evaluate_expression

TEXTS = [
    None,
    "",
    " ",
    "Hello,  wide\tworld!\r\n 12345 ",
    "<s> <unk></s> <0x41>",
    "😀 𐍈 नमस्ते \0 e\u0301",
    *("a" + " " * count + "b" + " " * count for count in range(40)),
    "x" * 20_000,
    generate_prose(1, 100_000),
]
EDGE_CASE_TEXT = (
    st.lists(st.sampled_from([*"  ▁abthe\né<>s𐍈", " the"])).map("".join) | st.text()
)
TAGGED_TEXT = st.lists(
    st.sampled_from([*" ab\n@<>", " the", "<turn>", "turn", " @@"])
).map("".join)


def original(model: PieceModel) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_pieces(pieces: list[Piece]) -> bytes:
    messages = (
        field(1, p.text.encode())
        + struct.pack("<BfBB", 2 << 3 | 5, p.score, 3 << 3, p.kind)
        for p in pieces
    )
    return b"".join(field(1, message) for message in messages)


def add_user_defined_pieces(model_proto: bytes) -> bytes:
    return model_proto + serialize_pieces(
        [Piece(text, 0, USER_DEFINED) for text in ("<turn>", "<turn>\n", "▁@@")]
    )


def build_unigram_model_file(
    byte_fallback: bool, remove_extra_whitespaces: bool, *extra_pieces: Piece
) -> bytes:
    """Build a serialized unigram model with hand-picked pieces and scores."""
    scores = {
        "▁": -2.1,
        "a": -3.3,
        "b": -3.7,
        "t": -4.1,
        "h": -4.6,
        "e": -3.05,
        "ab": -4.4,
        "▁the": -5.2,
    }
    pieces = [
        Piece("<unk>", 0, UNKNOWN),
        Piece("<s>", 0, CONTROL),
        Piece("</s>", 0, CONTROL),
        *extra_pieces,
    ]
    pieces += [Piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [Piece(text, score, NORMAL) for text, score in scores.items()]
    trainer_spec = b"\x98\x02" + bytes([byte_fallback])
    normalizer_spec = bytes([4 << 3, remove_extra_whitespaces])
    return serialize_pieces(pieces) + field(2, trainer_spec) + field(3, normalizer_spec)


@pytest.fixture(
    scope="module",
    params=[
        "bpe",
        "unigram",
        "squeezing unigram without bytes",
        "unigram across words",
    ],
)
def codec(request, piece_model):
    model_protos = {
        "bpe": piece_model.serialized,
        "unigram": build_unigram_model_file(True, False),
        "squeezing unigram without bytes": build_unigram_model_file(False, True),
        "unigram across words": build_unigram_model_file(
            True, False, Piece("a▁b", -1.5, NORMAL)
        ),
    }
    model = PieceModel.parse(model_protos[request.param])
    return Encoder(model, model.segmenter()), model.tokenizer(), original(model)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1))
def test_token_ids_match_sentencepiece(codec, texts):
    encoder, tokenizer, reference = codec
    ids, has_parity = encoder.encode(pa.array(texts))
    assert (
        ids.to_pylist()
        == reference.encode(texts)
        == [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    )
    assert has_parity.all()


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def tagged_codec(request, piece_model):
    model_proto = (
        piece_model.serialized
        if request.param == "bpe"
        else build_unigram_model_file(True, False)
    )
    model = PieceModel.parse(add_user_defined_pieces(model_proto))
    return (
        Encoder(model, Tokenizer.from_str(model.segmenter().to_str())),
        Decoder(model),
        original(model),
    )


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TAGGED_TEXT))
def test_user_defined_pieces_are_not_split(tagged_codec, texts):
    encoder, decoder, reference = tagged_codec
    texts = ["a<turn>b", *texts]
    ids, has_parity = encoder.encode(pa.array(texts))
    assert reference.piece_to_id("<turn>") in ids[0].as_py()
    assert ids.to_pylist() == reference.encode(texts) and has_parity.all()
    assert decoder.decode(ids).to_pylist() == texts


def test_user_defined_pieces_are_exported_only_if_unaffected_by_normalization(
    piece_model,
):
    model_proto = add_user_defined_pieces(piece_model.serialized)
    no_prefix_spec = field(3, bytes([3 << 3, 0]))
    model = PieceModel.parse(model_proto + no_prefix_spec)
    text = "<turn>\nthe<turn> a @@b"
    assert Tokenizer.from_str(model.tokenizer().to_str()).encode(text).ids == original(
        model
    ).encode(text)
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(model_proto).tokenizer()


def test_documents_round_trip_without_truncation(spark, piece_model):
    encoded = encode_documents(documents(spark, [*TEXTS, "a▁b"]), piece_model)
    rows = collect_by_id(
        encoded.withColumn("decoded", decode_pieces("piece_ids", piece_model))
    )
    metaspace_row = rows.pop(len(TEXTS))
    assert (
        metaspace_row["has_parity"],
        metaspace_row["round_trips"],
        metaspace_row["decoded"],
    ) == (True, False, "a b")
    texts = [text or "" for text in TEXTS]
    for doc_id, (text, ids) in enumerate(
        zip(texts, original(piece_model).encode(texts))
    ):
        assert list(rows[doc_id].values()) == [doc_id, ids, len(ids), True, True, text]


def test_character_map_normalization_matches_sentencepiece():
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model = PieceModel.parse(
        build_unigram_model_file(True, True) + normalizer.serialized_model_proto()
    )
    texts = ["  ａｂ\tthe\u00a0 ﬁ ½ ", "\n", "e\u0301 ｶﾞ"]
    ids, has_parity = Encoder(model, model.segmenter()).encode(pa.array(texts))
    assert has_parity.tolist() == [
        actual == original(model).encode(text)
        for actual, text in zip(ids.to_pylist(), texts)
    ]
    assert has_parity[0] and Decoder(model).decode(ids).to_pylist()[:2] == [
        "ab the fi 1⁄2",
        "",
    ]


def test_incorrect_model_fails_parity_only_for_affected_texts():
    model = PieceModel.parse(build_unigram_model_file(True, False))
    altered = replace(
        model,
        pieces=tuple(
            p._replace(score=-99.0) if p.text == "▁the" else p for p in model.pieces
        ),
    )
    _, has_parity = Encoder(model, altered.segmenter()).encode(
        pa.array(["a b", "a the b", "", "b"])
    )
    assert has_parity.tolist() == [True, False, True, True]


def test_decoding_handles_nulls_control_tokens_and_invalid_utf8(spark, piece_model):
    reference = original(piece_model)
    edge_case_ids = [
        1,
        *reference.encode("ab"),
        *reference.piece_to_id(["<0xE2>", "<0x82>"]),
        0,
        2,
    ]
    decoded = evaluate_expression(
        spark,
        decode_pieces("value", piece_model),
        [None, [], [None], edge_case_ids],
        "array<int>",
    )
    assert decoded == [None, "", "", reference.decode(edge_case_ids)]


def test_exported_tokenizer_matches_batch_decoder(piece_model):
    texts = TEXTS[1:12]
    tokenizer = piece_model.tokenizer()
    ids = [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    assert (
        tokenizer.decode_batch(ids)
        == Decoder(piece_model).decode(pa.array(ids)).to_pylist()
        == texts
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"not a model",
        build_unigram_model_file(True, False, Piece("<x>", 0, UNUSED)),
    ],
)
def test_rejects_invalid_or_unsupported_model_file(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)
