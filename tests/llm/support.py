"""Helpers for generating synthetic corpora and comparing job output with reference SQL."""

from collections.abc import Iterable
from itertools import combinations
from pathlib import Path
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from perkmart.sources.scratch import create_small_df
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row lines dropped position key high size shard slot range before score spans node bucket "
    "n_lines token_ids lang_pred passages words id _digest a.b block columns form count phrase"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate words from random letters, so that different seeds share no phrases."""
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8))) for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(
    original: list[str], positions: Iterable[int], seed: int
) -> list[str]:
    """Return a copy of ``original`` with random words substituted at ``positions``."""
    replacements = dict(zip(positions, words(-seed - 1 << 20, len(original))))
    return [replacements.get(position, word) for position, word in enumerate(original)]


def make_near_duplicate_chain(seed: int, size: int, length: int = 100) -> list[str]:
    """Generate near-duplicate texts, each differing from an earlier one by up to three words."""
    rng = Random(seed)
    variants = [words(seed, length)]
    for i in range(size - 1):
        positions = rng.sample(range(length), i % 4)
        variants.append(replace_words(rng.choice(variants), positions, 1000 * seed + i))
    return [" ".join(variant) for variant in variants]


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None) -> set[tuple]:
    tokens = ascii_words(text)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_similar_pairs(
    texts: dict[int, str | None], percent: int
) -> dict[tuple[int, int], int]:
    """Return the shared shingle count of each pair with Jaccard similarity at least ``percent``."""
    shingle_sets = sorted((doc_id, shingles(text)) for doc_id, text in texts.items())
    return {
        (left_id, right_id): len(left & right)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    }


def brute_force_components(
    texts: dict[int, str | None], percent: int
) -> list[tuple[int, int, int]]:
    """Return each document's id, shingle count and the smallest id in its connected component."""
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in brute_force_similar_pairs(texts, percent):
        if groups[left_id] is not groups[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles(text)), min(groups[doc_id]))
        for doc_id, text in texts.items()
    ]


def documents(spark: SparkSession, rows: Iterable[tuple] | dict) -> DataFrame:
    rows = rows.items() if isinstance(rows, dict) else rows
    return create_small_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' as `{name}`" for name in CLASHING_COLUMNS))


def write_documents(data_dir: Path, texts: dict[int, str | None]) -> str:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
