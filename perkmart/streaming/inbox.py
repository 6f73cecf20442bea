"""Streaming ingestion of CSV lines from the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from perkmart.functions.cells import unquote_all
from perkmart.functions.columns import present
from perkmart.sources.csv_lines import split_lines
from perkmart.sources.deliveries import INBOX_LINES_SCHEMA, Inbox
from perkmart.sources.scratch import resolve_output_dir
from perkmart.sources.stored import StoredTable
from perkmart.streaming.feeds import for_each_batch, read_feed

RECORDS_SCHEMA = "line_id bigint, file_id bigint, cells array<string>"
QUARANTINE_SCHEMA = "line_id bigint, file_id bigint, line string, defect string"
LINE_COUNTS_SCHEMA = "file_id bigint, records bigint, broken_lines bigint, empty_lines bigint, last_line_id bigint"


def stream_inbox_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid records, quarantine malformed lines and return line counts per file."""
    output_dir = resolve_output_dir(spark, output_dir, "inbox-load")
    records = StoredTable(spark, f"{output_dir}/records", RECORDS_SCHEMA)
    quarantine = StoredTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)
    line_counts = StoredTable(spark, f"{output_dir}/tallies", LINE_COUNTS_SCHEMA)

    is_empty = col("is_empty")
    category_filters = {
        "records": ~is_empty & ~present("defect"),
        "broken_lines": ~is_empty & present("defect"),
        "empty_lines": is_empty,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records.add(batch_df.filter(category_filters["records"]), batch_id)
        quarantine.add(batch_df.filter(category_filters["broken_lines"]), batch_id)
        increments = batch_df.select(
            "file_id",
            *(cond.cast("int") for cond in category_filters.values()),
            "line_id",
        )
        totals = (
            line_counts.read()
            .union(increments)
            .groupBy("file_id")
            .agg(
                *(F.sum(category).alias(category) for category in category_filters),
                F.max("last_line_id").alias("last_line_id"),
            )
        )
        line_counts.replace(totals, batch_id)

    files = Inbox.read(spark, data_dir).files
    lines = read_feed(spark, data_dir, "inbox_lines", INBOX_LINES_SCHEMA)
    tokenized = split_lines(
        lines.join(files.select("file_id", "expected_cells"), "file_id")
    )
    # Each batch is materialized after parsing, when only malformed lines still need their raw text.
    parsed = tokenized.withColumns(
        {
            "is_empty": col("line") == "",
            "cells": expr(unquote_all("cells")),
            "line": when(present("defect"), col("line")),
        }
    )
    for_each_batch(parsed, output_dir, write_batch)

    stats = files.join(line_counts.read(), "file_id", "left").fillna(
        0, list(category_filters)
    )
    loadable = (col("has_all_columns") & (col("broken_lines") == 0)).alias("loadable")
    return stats.select(
        "file_id", "drop_date", "file_name", *category_filters, "last_line_id", loadable
    )
