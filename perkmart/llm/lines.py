"""Remove lines that repeat across documents: menus, footers, licences and other boilerplate."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from perkmart.llm.corpus import Workspace, deduplicate_by_key, quoted
from perkmart.operators.joins import lookup_join

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["high", "low"]


def _split_lines(text_column: str) -> Column:
    return split(coalesce(text_column, lit("")), "\n")


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII lines use ``lower``, which is equivalent and much faster."""
    translated = translate(line, ascii_uppercase, ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id``, ``position`` and a 128-bit key hash for lines meeting ``min_length``."""
    lines = docs.select(
        "doc_id", posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_WHITESPACE)))
    keyed_lines = trimmed.filter(length("line") >= min_length).withColumn(
        "key", _ascii_lower(col("line"))
    )
    hash_columns = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return keyed_lines.select("doc_id", "position", *hash_columns)


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    with Workspace() as workspace:
        lines = workspace.store(_hash_lines(docs, min_length))
        line_stats = lines.groupBy(*_HASH_COLUMNS).agg(
            count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("keeper")
        )
        repeated_keys = line_stats.filter(col("documents") >= min_documents)
        duplicates = lookup_join(lines, repeated_keys, _HASH_COLUMNS, "inner").filter(
            "doc_id != keeper"
        )
        return workspace.result(
            duplicates.groupBy("doc_id").agg(collect_list("position").alias("dropped"))
        )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (original count) and ``n_dropped``.

    ``text`` is split on line feeds. Each line's key is built by trimming ASCII whitespace and
    lowercasing A-Z. If a key has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents, its lines are kept only in the document with the smallest ID.
    Repeats within a document count once. Null or empty text counts as one line and is unchanged.

    Counting shuffles only hashes. Texts are shuffled once, to join with the positions to drop.

    Texts are never truncated. Rows with a null ID are dropped and the rest are deduplicated by ID.
    Empty input returns no rows. Other columns pass through unchanged, including nulls, unless
    overwritten by an output column of the same name.
    """
    docs = deduplicate_by_key(docs)
    drop_positions = _find_positions_to_drop(
        docs.select("doc_id", "text"), min_documents, min_length
    )
    doc_structs = docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("row"))
    # Avoid a broadcast: the positions grow with the corpus and are far larger in memory than on disk.
    joined = doc_structs.join(drop_positions.hint("shuffle_hash"), "doc_id", "left")

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    # Bind the split to a lambda argument so it runs once, wherever the optimiser moves it.
    cleaned_text = transform(array(_split_lines("row.text")), join_remaining_lines)[0]
    updated_columns = {
        "text": when(col("dropped").isNull(), col("row.text")).otherwise(cleaned_text),
        "n_lines": size(_split_lines("row.text")).cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: column.alias(name) for name, column in updated_columns.items()}
    return joined.select(*columns.values())
