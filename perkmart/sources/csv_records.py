"""Header detection and distributed record parsing for CSV files of any size.

The header is the first line containing anything other than spaces, tabs and byte-order marks.
Lines end with LF or CRLF; the terminator is optional on the last line.
"""

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substr,
    when,
)

from perkmart.functions import cells
from perkmart.retry import NonRetryableError
from perkmart.sources import files
from perkmart.sources.scratch import materialize, temporarily_stored

MAX_HEADER_BYTES = 1 << 22
# Sizing for multiline record assembly: limits per chunk (one row), and target bytes per task.
PIECE_BYTES, PIECE_LINES = 1 << 17, 1 << 11
TASK_BYTES = 1 << 22
_CHUNK_KEYS = ["file", "block", "piece"]
_BLANK_CHARS = " \t\N{BYTE ORDER MARK}"


class InvalidFileError(NonRetryableError):
    """Raised when a file cannot be loaded because its contents are invalid."""


class Header(NamedTuple):
    """A file's header ``line`` and the byte offset at which its records start."""

    file: str
    line: str
    end: int


def _iter_leading_lines(spark: SparkSession, path: str) -> Iterator[bytes]:
    remainder = b""
    with closing(files.read_start(spark, path)) as chunks:
        for chunk in chunks:
            *lines, remainder = (remainder + chunk).split(b"\n")
            yield from lines
            if len(remainder) > MAX_HEADER_BYTES:
                break
    yield remainder


def find_header(spark: SparkSession, path: str, multi_line: bool) -> Header | None:
    """Return the header, or None for a blank file, reading only as much as needed."""
    header_lines = []
    end_offset = 0
    header_size = 0
    in_quotes = False
    with closing(_iter_leading_lines(spark, path)) as lines:
        for line in lines:
            text, end_offset = line.decode(errors="replace"), end_offset + len(line) + 1
            if header_size + len(line) > MAX_HEADER_BYTES:
                raise InvalidFileError(f"the header of {path} does not end")
            if not header_lines and not text.removesuffix("\r").strip(_BLANK_CHARS):
                continue
            header_lines.append(text)
            header_size += len(line) + 1
            record = (
                f'"{text}' if in_quotes else text.removeprefix("\N{BYTE ORDER MARK}")
            )
            in_quotes = multi_line and re.fullmatch(cells.UNFINISHED_RECORD, record)
            if not in_quotes:
                break
    return (
        Header(path, "\n".join(header_lines).removesuffix("\r"), end_offset)
        if header_lines
        else None
    )


def strip_carriage_return(records: DataFrame) -> DataFrame:
    """Strip the trailing carriage return that a CRLF ending leaves on each ``line``."""
    strip_sql = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return records.withColumn("line", expr(strip_sql))


def _accumulate_quote_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``flips`` and ``sets`` with the cumulative state transition through each row.

    The state is whether the parser is inside a quoted cell. Each row assigns ``sets`` to the state,
    unless null, then inverts it if ``flips``. Transitions compose, so tasks can run independently.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parity_df = rows.withColumn("odd", count_if("flips").over(running_window) % 2 == 1)
    implied_initial_state = col("sets") != (col("odd") != col("flips"))
    updates = {
        "sets": last(implied_initial_state, ignorenulls=True).over(running_window),
        "flips": col("odd"),
    }
    return parity_df.withColumns(updates).drop("odd")


def _state(initial_state: Column) -> Column:
    return coalesce("sets", initial_state) != col("flips")


def _concat_lines(*sort_cols: str) -> Column:
    """Return an aggregate that joins a group's lines with newlines, ordered by ``sort_cols``."""
    lines = sort_array(collect_list(struct(*sort_cols, "line")))["line"]
    return array_join(lines, "\n")


def _with_quote_transitions(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's quote transition and ``fills``: whether a continued record spans it."""
    continuation_sql = """'"' || text"""
    opens, stays_open = (
        expr(cells.ends_inside_quotes(text)) for text in ("text", continuation_sql)
    )
    transition = {
        "sets": when(opens == stays_open, opens),
        "flips": opens & ~stays_open,
    }
    return chunks_df.withColumns(
        {**transition, "fills": expr(cells.is_single_record(continuation_sql))}
    )


def _resolve_chunk_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Return the quote state and record number at the start and end of each chunk."""
    file_window = Window.partitionBy("file").orderBy("block", "piece")
    states_df = _accumulate_quote_state(chunks_df, file_window).withColumn(
        "left_open", _state(lit(False))
    )
    states_df = states_df.withColumn(
        "starts_open", lag("left_open", default=False).over(file_window)
    )
    begins_record = ~(col("starts_open") & col("fills"))
    last_record = count_if(begins_record).over(file_window)
    return states_df.select(
        *_CHUNK_KEYS,
        "starts_open",
        "left_open",
        (last_record - begins_record.cast("long")).alias("first_record"),
        last_record.alias("last_record"),
        lead("piece").over(file_window).isNull().alias("ends_file"),
    )


def _split_chunk_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one ``line`` per record; ``cut_record`` numbers those spanning chunks."""
    # Temporarily prepend an opening quote to split a chunk that starts inside a quoted cell.
    records = expr(cells.split_records("""if(starts_open, '"', '') || text"""))
    split_df = chunks_df.withColumn("records", records).withColumn(
        "last", array_size("records") - 1
    )
    exploded_df = split_df.select(
        "*", posexplode_outer("records").alias("index", "line")
    )
    continues_from_previous = col("starts_open") & (col("index") == 0)
    continues_into_next = col("left_open") & (col("index") == col("last"))
    record_id = when(continues_from_previous, col("first_record")).when(
        continues_into_next, col("last_record")
    )
    line = when(continues_from_previous, substr("line", lit(2))).otherwise(col("line"))
    return exploded_df.select(
        *_CHUNK_KEYS, record_id.alias("cut_record"), line.alias("line")
    )


def assemble_multiline_records(lines_df: DataFrame, text_bytes: int) -> DataFrame:
    """Merge lines spanned by a quoted cell into one record, returning ``file`` and ``line``.

    Lines are grouped into small chunks, with the partition count derived from ``text_bytes``.
    A task cannot know whether a chunk starts inside a quoted cell, so it evaluates both cases.
    The chunk summaries, one row each, then determine which case applies. Raises
    :class:`InvalidFileError` if a file ends inside a quoted cell.
    """

    def repartition_by_chunk(rows: DataFrame) -> DataFrame:
        return rows.repartition(text_bytes // TASK_BYTES + 1, *_CHUNK_KEYS)

    # Both terms are monotonic within a block, which a task reads in order, even on retry.
    chunk_id = expr(
        f"offset div {PIECE_BYTES} + monotonically_increasing_id() div {PIECE_LINES}"
    )
    grouped = repartition_by_chunk(lines_df.withColumn("piece", chunk_id)).groupBy(
        *_CHUNK_KEYS
    )
    chunk_text_df = grouped.agg(_concat_lines("offset").alias("text"))

    with temporarily_stored(_with_quote_transitions(chunk_text_df)) as chunks_df:
        boundaries_df = materialize(_resolve_chunk_boundaries(chunks_df))
        if unterminated := boundaries_df.filter("ends_file and left_open").first():
            raise InvalidFileError(f"{unterminated.file} ends inside a quoted cell")
        # A shuffle hash join avoids sorting the text; each task holds only its own few boundaries.
        resolved_df = repartition_by_chunk(chunks_df).join(
            repartition_by_chunk(boundaries_df).hint("shuffle_hash"), _CHUNK_KEYS
        )
        split_df = materialize(_split_chunk_records(resolved_df))

    complete_df = split_df.filter("cut_record is null")
    fragments_df = split_df.filter("cut_record is not null")
    reassembled_df = fragments_df.groupBy("file", "cut_record").agg(
        _concat_lines("block", "piece").alias("line")
    )
    return complete_df.select("file", "line").union(
        reassembled_df.select("file", "line")
    )
