"""Audits for delivered CSV files: malformed lines, type inference and daily snapshot diffs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    expr,
    lag,
    lead,
    least,
    posexplode,
)
from pyspark.sql.types import StructField, StructType

from perkmart.functions.cells import inferred_type
from perkmart.functions.columns import present
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources.csv_lines import cell_counts, cast_cells
from perkmart.sources.deliveries import Inbox, header_position_sql
from perkmart.sources.scratch import materialize, resolve_output_dir, create_small_df
from perkmart.sources.stored import StoredTable


def csv_broken_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines that fail a file load, so the sender can fix them."""
    inbox = Inbox.read(spark, data_dir)
    lines = inbox.split(inbox.files.filter(present("columns")))
    malformed_lines = lines.filter(present("defect")).select(
        "line_id",
        "drop_date",
        "file_name",
        "line",
        col("defect").alias("reason"),
        "expected_cells",
        array_size("cells").alias("found_cells"),
    )
    output_dir = resolve_output_dir(spark, output_dir, "quarantine")
    quarantine = StoredTable(spark, output_dir, malformed_lines.schema)
    quarantine.replace(malformed_lines)
    return quarantine.read()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its well-formed records."""
    inbox = Inbox.read(spark, data_dir)
    counts = cell_counts(
        inbox.split(inbox.files).filter(~present("defect")), ["file_id"]
    )
    headers = inbox.files.select(
        "file_id", posexplode("columns").alias("index", "column_name")
    )
    column_stats = (
        headers.withColumn("position", col("index") + 1)
        .join(counts, ["file_id", "position"], "left")
        .fillna(0)
        # Every record has a first cell, so the maximum cell count is the file's record count.
        .withColumn("records", F.max("cells").over(Window.partitionBy("file_id")))
    )
    return column_stats.selectExpr(
        "file_id",
        "position",
        "column_name",
        "records",
        "records - filled as missing_cells",
        f"{inferred_type('records', 'filled', 'integers', 'numbers')} as inferred_type",
    )


def _build_slot_mapping(spark: SparkSession) -> tuple[StructType, DataFrame]:
    """Build a shared schema of typed slots for all raw tables, and each one's column mapping."""
    slot_fields = {}
    mappings = {table: {} for table in RAW_SCHEMAS}
    for table, schema in RAW_SCHEMAS.items():
        for index, field in enumerate(schema):
            type_index = sum(
                other.dataType == field.dataType for other in schema.fields[:index]
            )
            slot = f"{field.dataType.typeName()}_{type_index}"
            slot_fields[slot] = StructField(slot, field.dataType)
            mappings[table][slot] = field.name
    rows = [
        (table, *map(mapping.get, slot_fields)) for table, mapping in mappings.items()
    ]
    mapping_schema = ", ".join(
        f"{name} string" for name in ("table_name", *slot_fields)
    )
    return StructType(list(slot_fields.values())), create_small_df(
        spark, rows, mapping_schema
    )


def snapshot_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and unchanged rows in each loadable file since its previous snapshot.

    All tables are cast to one shared schema, so their typed rows are compared in a single pass.
    """
    inbox = Inbox.read(spark, data_dir)
    slot_schema, slot_mapping = _build_slot_mapping(spark)
    positions = {slot: f"_at_{slot}" for slot in slot_schema.names}
    snapshot_window = Window.partitionBy("file_name").orderBy("drop_date")
    files = inbox.loadable(inbox.files).join(slot_mapping, "table_name")
    files = materialize(
        files.select(
            "file_id",
            "drop_date",
            "table_name",
            "expected_cells",
            lag("drop_date").over(snapshot_window).alias("previous_date"),
            lead("file_id").over(snapshot_window).alias("next_file_id"),
            *(
                expr(f"{header_position_sql(slot)} as {alias}")
                for slot, alias in positions.items()
            ),
        )
    )
    records = cast_cells(
        inbox.split(files), slot_schema, positions, keep=["file_id", "next_file_id"]
    )

    # A record counts as "now" for its own file and as "before" for the next one.
    comparison_sides = posexplode(array("file_id", "next_file_id")).alias(
        "is_before", "file_id"
    )
    record_counts = (
        records.select(*slot_schema.names, comparison_sides)
        .filter(present("file_id"))
        .groupBy("file_id", *slot_schema.names)
        .agg(
            F.sum(1 - col("is_before")).alias("now"), F.sum("is_before").alias("before")
        )
    )
    unchanged_count = least("now", "before")
    changes = record_counts.groupBy("file_id").agg(
        F.sum(col("now") - unchanged_count).alias("rows_added"),
        F.sum(col("before") - unchanged_count).alias("rows_removed"),
        F.sum(unchanged_count).alias("rows_kept"),
    )
    count_columns = changes.columns[1:]
    file_diffs = files.join(changes, "file_id", "left").fillna(0, count_columns)
    return file_diffs.select("drop_date", "table_name", "previous_date", *count_columns)
