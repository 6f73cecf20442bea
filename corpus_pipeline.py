"""Corpus pipeline: language ID, line and near deduplication, decontamination and tokenization.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from perkmart.llm import language
from perkmart.llm.corpus import Workspace, deduplicate_by_key, quoted, read_table
from perkmart.llm.decontamination import find_leaks
from perkmart.llm.jobs import tokenize
from perkmart.llm.lines import drop_repeated_lines
from perkmart.llm.near_duplicates import find_near_duplicates

MIN_LANGUAGE_SCORE = 0.2


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``; pack non-text columns into ``row`` to avoid name clashes."""
    extra_columns = [name for name in docs.columns if name != "text"]
    return docs.select(
        "doc_id", "text", struct(*map(quoted, extra_columns)).alias("row")
    )


def _unpack_columns(
    packed_df: DataFrame, template_df: DataFrame, **overrides: Column
) -> DataFrame:
    overrides["text"] = col("text")
    return packed_df.select(
        [
            overrides.get(name, col("row")[name]).alias(name)
            for name in template_df.columns
        ]
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate documents and drop rejected ids, materialized so Spark can plan a broadcast."""
    with Workspace() as workspace:
        rejected_ids = workspace.result(rejected.select("doc_id").distinct())
    return (
        deduplicate_by_key(docs)
        .join(rejected_ids, "doc_id", "left_anti")
        .select(*map(quoted, docs.columns))
    )


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict ``lang`` with a model fitted on the corpus labels, and drop low-scoring documents.

    Drops texts that are null, empty, contain no letters or match no labelled language. Texts are
    never truncated, and ties resolve to the language that sorts first. Duplicate rows and rows with
    a null id are retained. Other columns pass through unchanged, including nulls, regardless of
    name. Empty input produces empty output.
    """
    predicted = language.predict_languages(
        _pack_extra_columns(docs), language.fit_language_model(docs)
    )
    accepted = predicted.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return _unpack_columns(accepted, docs, lang=col("lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, and drop documents that become blank as a result.

    Each duplicate line is kept in the document with the smallest id. Null and empty texts are
    retained, and texts are processed in full at any length. Rows with a null id are dropped and the
    rest are deduplicated by id. ``n_chars`` is recomputed; other columns pass through unchanged,
    including nulls, regardless of name. Empty input produces empty output.
    """
    cleaned = drop_repeated_lines(_pack_extra_columns(docs))
    remaining = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return _unpack_columns(remaining, docs, n_chars=length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts are all retained, and texts are never truncated. Rows with a null id are
    dropped and the rest are deduplicated by id. Other columns pass through unchanged, including
    nulls, regardless of name. Empty input produces empty output.
    """
    return _exclude_rejected(docs, find_near_duplicates(docs).filter(~col("kept")))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any item from the ``benchmark`` table.

    Null and empty texts never match, and texts are never truncated. Rows with a null id are dropped
    and the rest are deduplicated by id. Other columns pass through unchanged, including nulls,
    regardless of name. Empty input produces empty output, and an empty benchmark matches nothing.
    """
    return _exclude_rejected(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and flag whether it round-trips.

    Null text yields null token ids and empty text yields no tokens. Texts are never truncated.
    Duplicate rows and rows with a null id are all encoded. Other columns are dropped regardless of
    name. Empty input produces empty output.
    """
    return tokenize(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.result(STAGES[-1][1](spark, docs, sf_dir))
