"""SentencePiece parity tests for each supported model type, built from the default vocabulary."""

import os
import struct
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from perkmart.llm import tokenization
from perkmart.llm.piece_model import (
    BPE,
    BYTE,
    UNIGRAM,
    UNUSED,
    USER_DEFINED,
    Piece,
    parse_model,
)
from tests.llm.support import documents
from tests.support import assert_same_rows

SYMBOLS = ["<sep>", "<sep><sep>", "p><", "ﬁ!", "<pad>"]
FRAGMENTS = [
    *SYMBOLS,
    *(
        "the",
        "ing",
        "The",
        "a",
        "e",
        "<",
        "!",
        "梦",
        "😀",
        " ",
        "  ",
        "\n",
        "\x00",
        "\x01",
    ),
    # Ligatures, width variants, circled forms, Unicode spaces, combining marks and Hangul jamo.
    *("ﬁ", "Ａ", "①", "㍿", "ｶ", "ﾞ", "\ufdfa", "\u00a0", "\u200b", "¨"),
    *("\u0301", "\u0323", "\u1100", "\u1161", "\u11a8"),
]
TEXT = st.text(st.characters(codec="utf-8", exclude_characters="▁"))
TEXTS = st.lists(TEXT | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)

# (algorithm, normalization rule, remove extra whitespace, byte fallback)
MODEL_CONFIGS = [
    (UNIGRAM, "nmt_nfkc", True, False),
    (UNIGRAM, "nfkc", False, True),
    (BPE, "nmt_nfkc_cf", True, True),
    (BPE, "nmt_nfkc", False, False),
    (BPE, None, False, True),
]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def encode_piece_fields(pieces: list[Piece]) -> bytes:
    return b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + encode_field(2, score)
            + encode_field(3, kind),
        )
        for text, score, kind in pieces
    )


def build_model_proto(
    algorithm: int,
    rule_name: str | None,
    remove_extra_whitespaces: bool,
    byte_fallback: bool,
) -> bytes:
    base_model_path = Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL_FILE)
    pieces = [
        piece
        for piece_id, piece in enumerate(
            parse_model(base_model_path.read_bytes()).pieces
        )
        if (piece_id < 3_000 or len(piece.text) == 1)
        and (byte_fallback or piece.kind != BYTE)
    ]
    if algorithm == UNIGRAM:
        # Use multiples of 1/64 so scores sum exactly in both float32 and float64.
        rng = Random(1)
        pieces = [
            piece._replace(score=-rng.randrange(256, 768) / 64) for piece in pieces
        ]
    # SentencePiece resolves overlapping symbols by score in unigram models, so define only one.
    symbols = SYMBOLS if algorithm == BPE else ["<pad>"]
    pieces += [Piece(text, 0.0, USER_DEFINED) for text in symbols]
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule_name or "identity"
    ).serialized_normalizer_spec()
    trainer_spec = encode_field(3, algorithm) + encode_field(35, byte_fallback)
    return (
        encode_piece_fields(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec + encode_field(4, remove_extra_whitespaces))
    )


@pytest.fixture(scope="module", params=MODEL_CONFIGS, ids=str)
def machines(request) -> tuple[tokenization.Transducer, SentencePieceProcessor]:
    model_proto = build_model_proto(*request.param)
    reference = SentencePieceProcessor(model_proto=model_proto)
    return tokenization.Transducer(parse_model(model_proto)), reference


@settings(max_examples=200, deadline=None)
@given(TEXTS)
@example(["e", "\u0301", "<se", "p>", "😀", "😀😀", "", "\x01", " \n "])
def test_encode_and_decode_match_sentencepiece(machines, texts):
    transducer, reference = machines
    flat_ids, offsets = transducer.encode(pa.array(texts, pa.string()))
    ids = [flat_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert ids == [reference.encode(text) for text in texts]
    decoded = transducer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [reference.decode(token_ids) for token_ids in ids]


@pytest.mark.parametrize(
    "addition, reason",
    [
        (encode_piece_fields([Piece("unused", 0.0, UNUSED)]), "unused pieces"),
        (encode_piece_fields([Piece("<0x00>", 0.0, BYTE)]), "only some bytes"),
        (encode_field(2, encode_field(24, True)), "white space as a prefix"),
        (encode_field(5, encode_field(2, b"rules")), "rewrites decoded text"),
    ],
    ids=["unused", "bytes", "suffix", "decoding"],
)
def test_rejects_unsupported_model_features(addition, reason):
    with pytest.raises(ValueError, match=reason):
        parse_model(build_model_proto(BPE, None, False, False) + addition)


def test_normalizing_model_runs_on_executors_and_flags_changed_texts(spark, tmp_path):
    path = tmp_path / "pieces.model"
    path.write_bytes(build_model_proto(*MODEL_CONFIGS[0]))
    reference = SentencePieceProcessor(model_file=str(path))
    texts = {
        1: None,
        2: "",
        3: "the thing",
        4: "the  ﬁrst",
        5: "Ａe\u0301<pad>" * 20_000,
    }
    transducer = tokenization.load_transducer(spark, str(path))
    assert_same_rows(
        tokenization.encode(documents(spark, texts), transducer, keep_text=False),
        [
            (n, None if n == 1 else reference.encode(text), n <= 3)
            for n, text in texts.items()
        ],
    )
