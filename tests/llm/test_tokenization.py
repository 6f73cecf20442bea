import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from perkmart.llm import jobs, piece_model, tokenization
from perkmart.llm.corpus import read_table
from perkmart.llm.piece_model import Piece, PieceModel
from perkmart.sources.scratch import create_small_df
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    " ",
    " " * 15,
    "\n",
    "\r",
    "\t",
    "the",
    "ing",
    "a",
    "aaaa",
    "==",
    "-",
    "é",
    "梦",
    "<s>",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def compiled(spark, model_path):
    return tokenization.load_transducer(spark, model_path)


def encode_to_id_lists(transducer, texts: list[str]) -> list[list[int]]:
    ids, offsets = transducer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_token_ids_match_sentencepiece_and_round_trip(compiled, library, texts):
    id_lists = encode_to_id_lists(compiled, texts)
    assert (
        compiled.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == texts
    )
    assert all(
        ids == library.encode(text)
        for ids, text in zip(id_lists, texts)
        if "▁" not in text
    )


def unigram_split(scores: dict[str, float], text: str) -> list[str]:
    pieces = [Piece(f"<0x{byte:02X}>", 0.0, piece_model.BYTE) for byte in range(256)]
    pieces += [
        Piece(piece, score, piece_model.NORMAL) for piece, score in scores.items()
    ]
    model = PieceModel(pieces, piece_model.UNIGRAM, remove_extra_whitespace=True)
    (ids,) = encode_to_id_lists(tokenization.Transducer(model), [text])
    return [pieces[n].text for n in ids]


def test_unigram_model_selects_most_likely_segmentation():
    scores = {"▁": -1.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁a": -2.5, "bab": -9.0}
    assert unigram_split(scores, "  abab   aa c ") == [
        "▁",
        "ab",
        "ab",
        "▁a",
        "a",
        "▁",
        "<0x63>",
    ]


def test_segmentation_ties_prefer_longest_final_piece():
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0}
    assert unigram_split(scores, "abc") == ["▁", "a", "bc"]


def test_handles_edge_case_rows(spark, transducer, library):
    long_text = "ab" * 100_000 + random_text(1, 50_000)
    rows = [(1, None), (None, ""), (2, " "), (2, " "), (3, long_text), (4, "a▁b\x00😀")]
    encoded_df = tokenization.encode(
        with_clashing_columns(documents(spark, rows)), transducer
    )
    ids = dict(
        collect_rows(encoded_df.filter("round_trip").select("doc_id", "token_ids"))
    )
    assert [ids[n] for n in (1, None, 2, 3)] == [
        None,
        [],
        library.encode(" "),
        library.encode(long_text),
    ]
    assert_same_rows(
        tokenization.decode(encoded_df, transducer).select("doc_id", "text"), rows
    )
    assert collect_rows(tokenization.encode(documents(spark, []), transducer)) == []

    invalid_ids_df = create_small_df(
        spark, [([1, 272, None, -5, 40_000, 258, 2],)], "token_ids array<int>"
    )
    assert (
        tokenization.decode(invalid_ids_df, transducer).first().text == "the ⁇  ⁇  ⁇ �"
    )


def test_job_matches_sentencepiece(spark, sample, library):
    texts = collect_rows(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, library.encode(text)) for doc_id, text in texts]
    assert_same_rows(
        jobs.tokenized_documents(spark, sample),
        [(n, len(ids), ids, True) for n, ids in expected],
    )
