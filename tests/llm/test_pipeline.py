from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from perkmart.llm.corpus import read_table
from perkmart.sources.scratch import create_small_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    replace_words,
    random_text,
    with_clashing_columns,
    words,
    write_documents,
)
from tests.support import collect_rows

FOOTER = "subscribe to our newsletter today"
ITEM = random_text(500, 30)


def write_benchmark(data_dir: Path) -> None:
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus that includes documents for each filtering stage to reject."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: f"{random_text(n, 120)}\n{FOOTER}" for n in range(20)}
    texts |= {
        20: None,
        21: "",
        22: "1234 !!",
        23: texts[3],
        24: f"{random_text(24, 80)} {ITEM}",
    }
    texts |= {
        25: " ".join(replace_words(words(4, 120), [60], 1)),
        26: random_text(26, 100_000),
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": None if n == 5 else "xx",
            "n_chars": len(text or ""),
        }
        for n, text in [*texts.items(), (7, texts[7]), (None, random_text(99, 120))]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    write_benchmark(data_dir)
    return str(data_dir)


def test_each_stage_rejects_expected_documents_and_preserves_schema(
    spark, corpus, tmp_path
):
    docs_df = with_clashing_columns(read_table(spark, corpus, "documents"))
    rejected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        rejected_df = docs_df.select("doc_id").subtract(output_df.select("doc_id"))
        rejected_ids[name] = {row.doc_id for row in rejected_df.collect()}
        docs_df = output_df
    assert rejected_ids == {
        "language_id": {20, 21, 22},
        "line_dedup": {23, None},
        "near_dedup": {25},
        "decontamination": {24},
    }
    rows = docs_df.collect()
    assert sorted(row.doc_id for row in rows) == [*range(20), 26]
    assert [row.doc_id for row in rows if FOOTER in row.text] == [0]
    assert all(
        (row.lang, row.n_chars, row.score) == ("xx", len(row.text), "extra")
        for row in rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]).values())
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, corpus, stage):
    docs_df = read_table(spark, corpus, "documents").filter("not doc_id <=> 26")
    output_ids = [
        row.doc_id
        for row in stage(spark, with_clashing_columns(docs_df), corpus).collect()
    ]
    assert {7, 20, 21, 22} <= set(output_ids)


def test_language_ties_are_broken_alphabetically(spark, corpus):
    docs_df = create_small_df(
        spark,
        [(1, ITEM, "zz"), (2, ITEM, "aa")],
        "doc_id long, text string, lang string",
    )
    assert {
        row.lang
        for row in corpus_pipeline.identify_languages(spark, docs_df, corpus).collect()
    } == {"aa"}


def test_end_to_end_run_produces_token_ids(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus).filter("round_trip and n_tokens > 0")
    assert sorted(row.doc_id for row in result_df.collect()) == [*range(20), 26]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_benchmark(tmp_path)
    assert collect_rows(corpus_pipeline.run(spark, write_documents(tmp_path, {}))) == []
