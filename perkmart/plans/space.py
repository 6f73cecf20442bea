"""Warehouse storage metrics: live rows, stored rows and rows reclaimed by each daily run."""

from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from perkmart.plans.refresh import pending_deliveries, refresh
from perkmart.plans.warehouse import Warehouse
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources import files
from perkmart.sources.csv_report import read_cells
from perkmart.sources.deliveries import Inbox
from perkmart.sources.scratch import resolve_output_dir, create_small_df
from perkmart.sources.stored import IncompleteCleanupError

# Maps each dataset to its path relative to the warehouse root.
DATASETS = {table: f"raw/{table}" for table in RAW_SCHEMAS} | {"report": "report"}


def _read_all_data_files(spark: SparkSession, root: str, is_report: bool) -> DataFrame:
    """Read all data files under ``root`` recursively, including paths Spark skips by default."""
    levels = (files.find(spark, root + "/*" * depth) for depth in count(1))
    all_paths = (path for level in takewhile(bool, levels) for path in level)
    paths = [
        path for path in all_paths if path.endswith(".csv" if is_report else ".parquet")
    ]
    if not paths:
        return spark.range(0)
    if is_report:
        return read_cells(spark, paths, ["first_cell"])
    # Ignore corrupt files: a file truncated by a killed writer has no readable rows.
    return (
        spark.read.schema("nothing int")
        .option("ignoreCorruptFiles", True)
        .parquet(*paths)
    )


def row_counts(warehouse: Warehouse) -> dict[str, tuple[int, int]]:
    """Return each dataset's live row count and its total row count across all stored files."""
    spark, tagged_dfs = warehouse.spark, []
    for name, path in DATASETS.items():
        if name in RAW_SCHEMAS:
            live = warehouse.read_raw(name)
        else:
            live = (
                warehouse.report.read()
                if warehouse.report.current()
                else spark.range(0)
            )
        stored = _read_all_data_files(
            spark, f"{warehouse.root}/{path}", name not in RAW_SCHEMAS
        )
        for df in (live, stored):
            tagged_dfs.append(
                df.select(lit(name).alias("name"), lit(df is live).alias("is_live"))
            )
    totals = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("name")
        .agg(count_if("is_live"), count_if(~col("is_live")))
    )
    return dict.fromkeys(DATASETS, (0, 0)) | {
        name: tuple(counts) for name, *counts in totals.collect()
    }


def refresh_space_reclaim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each pending delivery and count the live, freed and stored rows per dataset.

    Each run determines what to reclaim from the warehouse state alone. If versions from another
    process remain after the last run, the job raises :class:`IncompleteCleanupError`.
    """
    root = resolve_output_dir(spark, output_dir, "warehouse")
    rows = []
    for delivery in pending_deliveries(
        Inbox.read(spark, data_dir), Warehouse(spark, root)
    ):
        summary = refresh(delivery, Warehouse(spark, root))
        freed = {
            path: sum(version.notes.get("rows", 0) for version in result.freed)
            for path, result in summary.reclaimed.items()
        }
        for name, (live, stored) in row_counts(Warehouse(spark, root)).items():
            rows.append(
                (delivery.day, name, live, freed.get(DATASETS[name], 0), stored)
            )
    if leftovers := Warehouse(spark, root).leftovers():
        raise IncompleteCleanupError("the refresh", leftovers)
    schema = "drop_date date, dataset string, live_rows long, freed_rows long, stored_rows long"
    return create_small_df(spark, rows, schema)
