import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from martsmith.llm.piece_encoding import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    read_model,
)
from martsmith.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    parse_model,
)
from martsmith.llm.queries import document_tokens
from tests.llm.plain import read_records
from tests.support import get_executed_plan, create_df, collect_sorted_rows

FRAGMENTS = [
    *"ab c\n\té😀▁ぁ\x00ﬁ１",
    "the",
    "aaa",
    "  ",
    " " * 15,
    "<s>",
    "<0x41>",
    "<unk>",
    "1234",
    "\u00a0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)
USER_DEFINED_SYMBOLS = ["[mask]", "[mask]2", "<|turn|>", "😀😀"]


def encode_protobuf_field(field_number, value):
    """Serialise a single field in protobuf wire format."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_unigram_model(byte_fallback, normalizer):
    """Build a serialised unigram model with synthetic scores chosen to avoid segmentation ties."""
    piece_scores = {
        "▁": -2.1,
        "a": -3.03,
        "b": -3.3,
        "c": -3.7,
        "t": -4.1,
        "h": -4.3,
        "e": -2.9,
        "f": -5.1,
        "i": -5.3,
    }
    piece_scores |= {
        "ab": -4.01,
        "bc": -3.52,
        "▁a": -3.11,
        "▁the": -2.57,
        "he": -5.09,
        "<": -9.1,
        "s": -9.3,
        ">": -9.7,
    }
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, score, NORMAL) for text, score in piece_scores.items()]
    piece_fields = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        piece_fields
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, UNIGRAM)
            + encode_protobuf_field(35, byte_fallback),
        )
        + encode_protobuf_field(3, normalizer)
    )


@pytest.fixture(
    scope="module",
    params=["bpe", "unigram", "unigram without bytes", "no marker", "nfkc"],
)
def both(request, spark):
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model_bytes = {
        "bpe": read_model(spark),
        "unigram": build_unigram_model(True, encode_protobuf_field(4, False)),
        "unigram without bytes": build_unigram_model(False, b""),
        "no marker": build_unigram_model(
            True, encode_protobuf_field(3, False) + encode_protobuf_field(4, False)
        ),
        "nfkc": build_unigram_model(
            True,
            nfkc
            + encode_protobuf_field(3, True)
            + encode_protobuf_field(4, True)
            + encode_protobuf_field(5, True),
        ),
    }[request.param]
    return PieceCodec(spark, model_bytes), SentencePieceProcessor(
        model_proto=model_bytes
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    encoded = codec.encode(pa.array(texts))
    expected = reference.encode(texts)
    assert encoded["token_ids"].to_pylist() == expected and encoded["parity"].all()
    decoded = [reference.decode(ids) for ids in expected]
    assert pa.concat_arrays(codec.decode(encoded["token_ids"])).to_pylist() == decoded
    assert encoded["round_trip"].to_pylist() == [
        decoded_text == text for decoded_text, text in zip(decoded, texts)
    ]


@pytest.fixture(scope="module", params=[BPE, UNIGRAM])
def both_with_symbols(request, spark):
    model_bytes = (
        read_model(spark)
        if request.param == BPE
        else build_unigram_model(True, encode_protobuf_field(4, False))
    )
    model_bytes += b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, symbol.encode())
            + encode_protobuf_field(3, USER_DEFINED),
        )
        for symbol in USER_DEFINED_SYMBOLS
    )
    return (
        request.param,
        PieceCodec(spark, model_bytes),
        SentencePieceProcessor(model_proto=model_bytes),
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    text=st.lists(
        st.sampled_from(USER_DEFINED_SYMBOLS)
        | st.sampled_from([*FRAGMENTS, "[mask", "2"]),
        max_size=12,
    ).map("".join)
)
def test_user_defined_symbol_encoding_matches_sentencepiece(both_with_symbols, text):
    algorithm, codec, reference = both_with_symbols
    encoded = codec.encode(pa.array([text]))
    expected = reference.encode(text)
    [ids] = encoded["token_ids"].to_pylist()
    has_segmentation_tie = algorithm == UNIGRAM and "😀😀😀" in text
    assert sorted(ids) == sorted(expected) if has_segmentation_tie else ids == expected
    assert list(encoded["parity"]) == [ids == expected]
    assert pa.concat_arrays(codec.decode(encoded["token_ids"])).to_pylist() == [
        reference.decode(expected)
    ]


def test_user_defined_symbols_propagate_to_executors(
    spark, both_with_symbols, tmp_path
):
    *_, reference = both_with_symbols
    (tmp_path / "symbols.model").write_bytes(reference.serialized_model_proto())
    text = "the[mask]<s>[mask]<0x41>[mask]2 <|turn|>"
    encoded = encode_pieces(
        create_df(spark, "text string", [(text,)]), str(tmp_path / "symbols.model")
    )
    assert collect_sorted_rows(encoded, "token_ids", "round_trip") == [
        (reference.encode(text), True)
    ]


def test_parity_fails_only_for_texts_with_encoder_mismatch(spark):
    codec = PieceCodec(spark, read_model(spark))
    codec._encoders.value[0].add_tokens(["zebra"])
    assert list(codec.encode(pa.array(["a horse", "a zebra too", ""]))["parity"]) == [
        True,
        False,
        True,
    ]


def test_parses_valid_model_and_rejects_malformed_or_unsupported_models(spark):
    model = parse_model(read_model(spark))
    assert (
        len(model.pieces),
        model.algorithm,
        model.byte_fallback,
        model.unknown_id,
    ) == (32_000, BPE, True, 0)
    unused_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, b"[mask]") + encode_protobuf_field(3, 5)
    )
    piece_with_space = encode_protobuf_field(
        1, encode_protobuf_field(1, b"a b") + encode_protobuf_field(3, USER_DEFINED)
    )
    for invalid_model in (
        b"",
        read_model(spark)[:-3],
        build_unigram_model(True, b"") + unused_piece,
        build_unigram_model(True, b"") + piece_with_space,
    ):
        with pytest.raises(ValueError):
            parse_model(invalid_model)


def test_corpus_token_ids_match_sentencepiece_without_shuffle(spark, data_dir):
    reference = SentencePieceProcessor(model_proto=read_model(spark))
    encoded = [
        (doc["doc_id"], reference.encode(doc["text"] or ""))
        for doc in read_records(data_dir, "documents")
    ]
    result = document_tokens(spark, data_dir)
    assert collect_sorted_rows(result) == sorted(
        (doc_id, ids, len(ids), True, True) for doc_id, ids in encoded
    )
    assert "Exchange" not in get_executed_plan(result)


def test_edge_case_rows_and_long_text_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        " two  spaces ",
        "<s>",
        "same",
        "same",
        "wörd 😀\n" * 1_200_000,
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, n_tokens string",
        [(None, text, "mine") for text in texts],
    )
    decoded = decode_pieces(encode_pieces(docs), into="back")
    checks = decoded.selectExpr(
        "back = coalesce(text, '') AND round_trip AND parity AND n_tokens = size(token_ids)"
    )
    assert collect_sorted_rows(checks) == [(True,)] * len(texts)
    assert encode_pieces(docs.limit(0)).collect() == []


def test_decodes_edge_case_ids_with_custom_model_path(spark, tmp_path):
    (tmp_path / "small.model").write_bytes(
        build_unigram_model(True, encode_protobuf_field(4, False))
    )
    word_id, lead_byte_id = 259 + 12, 3 + 0xC3
    tokens_df = create_df(
        spark,
        "token_ids array<int>",
        [
            (None,),
            ([],),
            ([1, word_id, word_id, 2],),
            ([word_id, None, 99_999],),
            ([lead_byte_id],),
        ],
    )
    decoded = decode_pieces(tokens_df, str(tmp_path / "small.model"))
    assert [row.text for row in decoded.collect()] == [
        None,
        "",
        "the the",
        "the ⁇  ⁇ ",
        "\ufffd",
    ]
