import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from perkmart.llm import jobs
from perkmart.llm.fill_in_middle import (
    Sentinels,
    build_character_index,
    restore_text,
    transform,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

COLUMNS = ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars"]
FRAGMENTS = [
    "a",
    "Zz",
    "word",
    " ",
    "\n",
    "é",
    "ß",
    "語",
    "😀",
    "\0",
    "1",
    "@",
    "[",
    "<",
    "P>",
    "<S",
]


def mixed_texts(count: int) -> dict[int, str]:
    rng = Random(4)
    return {
        n - 9: "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
        for n in range(count)
    }


def reference_fill_in_middle(
    doc_id: int, text: str, pattern: str, percent: int = 90
) -> tuple:
    units = re.findall(pattern, text, re.DOTALL)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, text, len(units), "plain", None, None
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form, context = "psm", f"<P>{prefix}<S>{suffix}"
    if draws[3] % 100 < 20:
        form, context = "spm", f"<S>{suffix}<P>{prefix}"
    return doc_id, f"{context}<M>{middle}", len(units), form, len(prefix), len(middle)


@given(st.text())
def test_index_stores_only_multibyte_characters_and_round_trips_offsets(text):
    index = build_character_index(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:end].encode()) for end in char_offsets])
    assert index.coarse_starts.tolist() == [
        n for n, char in enumerate(text) if not char.isascii()
    ]
    assert (index.to_fine(char_offsets) == byte_offsets).all()
    assert (index.to_coarse(byte_offsets) == char_offsets).all()


@pytest.mark.parametrize(
    "unit, pattern", [("token", "[A-Za-z]+|."), ("character", ".")]
)
def test_examples_match_reference_and_round_trip(spark, unit, pattern):
    texts = mixed_texts(600) | {1000: "très long 😀 " * 300_000}
    examples = transform(documents(spark, texts), unit=unit)
    expected = [
        reference_fill_in_middle(doc_id, text, pattern)
        for doc_id, text in texts.items()
    ]
    assert {row[3] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(examples.select(COLUMNS), expected)
    assert dict(collect_rows(examples.select("doc_id", restore_text()))) == texts


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "a <M> b"), (None, "no id"), (5, "x"), (5, "x")]
    examples = transform(with_clashing_columns(documents(spark, rows)), percent=100)
    assert_same_rows(
        examples.select(*COLUMNS, "`a.b`"),
        [
            (1, None, 0, "plain", None, None, "extra"),
            (2, "", 0, "plain", None, None, "extra"),
            (3, "a <M> b", 7, "plain", None, None, "extra"),
            (None, "no id", 3, "plain", None, None, "extra"),
            *[(*reference_fill_in_middle(5, "x", ".", 100), "extra")] * 2,
        ],
    )
    assert collect_rows(transform(documents(spark, []))) == []
    # Deliberately invalid UTF-8: a stray continuation byte and a truncated multibyte sequence.
    malformed = transform(spark.sql("select 7L as doc_id, string(x'8061e282') as text"))
    assert collect_rows(malformed.select("n_units", restore_text())) == [(3, "�a�")]


def test_custom_sentinels_rates_and_seeds(spark):
    texts = mixed_texts(50)
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    first, second = (
        transform(documents(spark, texts), 100, 100, sentinels=sentinels, seed=seed)
        for seed in (2, 3)
    )
    assert all(
        row.text.startswith("<|suf|>") for row in first.filter("n_units > 0").collect()
    )
    assert dict(collect_rows(first.select("doc_id", restore_text(sentinels)))) == texts
    assert collect_rows(first) != collect_rows(second)
    with pytest.raises(ValueError, match="run into one another"):
        Sentinels("#1#", "#2#", "#3#")


def test_job_matches_reference_sql(spark, sample, tmp_path):
    for data_dir in (sample, write_documents(tmp_path, mixed_texts(200) | {500: None})):
        result = jobs.infilling_examples(spark, data_dir)
        assert_matches_sql(result, jobs.INFILLING_EXAMPLES_SQL, data_dir, "documents")
