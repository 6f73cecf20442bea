"""Load a day's CSV files into the raw tables, tolerating missing or invalid files."""

import datetime
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from perkmart.plans.warehouse import Warehouse
from perkmart.retry import short_error_message
from perkmart.schemas import MANIFEST, RAW_SCHEMAS
from perkmart.sources.csv_lines import CsvFile, InvalidFileError
from perkmart.sources.deliveries import Delivery, Inbox
from perkmart.sources.lock import LockHeldError
from perkmart.sources.scratch import resolve_output_dir, create_small_df
from perkmart.sources.stored import VersionedFolder

log = logging.getLogger(__name__)


class LoadOutcome(NamedTuple):
    """The load status of one manifest file and the resulting state of its table."""

    drop_date: datetime.date
    file_name: str
    table_name: str
    status: str
    table_rows: int
    null_cells: int
    data_date: datetime.date | None
    error: str | None


OUTCOME_SCHEMA = (
    "drop_date date, file_name string, table_name string, status string, table_rows bigint, "
    "null_cells bigint, data_date date, error string"
)


def load_file(
    file: CsvFile, schema: StructType, table: VersionedFolder, day: datetime.date
) -> None:
    """Overwrite ``table`` with the file's records, unless the file has a malformed line.

    The file is read once: malformed lines are counted during the write, and if there are any the
    new version is never published.
    """

    def write(path: str) -> dict:
        observation = Observation()
        file.records(schema, observation).write.mode("append").parquet(path)
        metrics = observation.get
        if metrics["broken"]:
            raise InvalidFileError(
                f"{metrics['broken']} of {metrics['lines']} lines are broken"
            )
        counts = {"rows": metrics["lines"], "null_cells": metrics["null_cells"]}
        return {**counts, "day": str(day), "schema": schema.toDDL()}

    table.publish(write)


def load_files(
    delivery: Delivery, warehouse: Warehouse, manifest: Mapping[str, str] = MANIFEST
) -> list[LoadOutcome]:
    """Load the ``manifest`` files in parallel. A missing or failed file leaves its table unchanged.

    If a table has no declared schema, it is inferred from the file. A file older than its table's
    current data is skipped. This is one step of a run: see :meth:`Warehouse.writing`.
    """

    def load(file_name: str) -> LoadOutcome:
        table_name = manifest[file_name]
        table = warehouse.raw_folder(table_name)

        def replace_table() -> None:
            file = delivery.files[file_name]()
            load_file(
                file,
                RAW_SCHEMAS.get(table_name) or file.infer_schema(),
                table,
                delivery.day,
            )

        status = "missing"
        error = None
        existing_version = table.current()
        if existing_version and existing_version.notes.get("day", "") > str(
            delivery.day
        ):
            status = "skipped"
        elif file_name in delivery.files:
            try:
                warehouse.attempt(f"loading {file_name}", replace_table)
                status = "loaded"
            except LockHeldError:
                raise
            except Exception as exc:
                status, error = "failed", short_error_message(exc)
        log.info("%s of %s: %s %s", file_name, delivery.day, status, error or "")
        current = table.current()
        metadata = {"rows": 0, "null_cells": 0} | (current.notes if current else {})
        data_date = (
            datetime.date.fromisoformat(metadata["day"]) if "day" in metadata else None
        )
        return LoadOutcome(
            delivery.day,
            file_name,
            table_name,
            status,
            metadata["rows"],
            metadata["null_cells"],
            data_date,
            error,
        )

    with ThreadPoolExecutor(len(MANIFEST)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(load), n)
            for n in manifest
        ]
    return [future.result() for future in futures]


def load_delivery(
    delivery: Delivery, warehouse: Warehouse, manifest: Mapping[str, str] = MANIFEST
) -> list[LoadOutcome]:
    """Load one delivery as a standalone run, then clean up superseded versions."""
    with warehouse.writing() as run:
        outcomes = load_files(delivery, run, manifest)
        run.reclaim()
    return outcomes


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every delivery in the inbox, oldest first, and report each manifest file's outcome."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    deliveries = Inbox.read(spark, data_dir).deliveries()
    outcomes = [
        outcome
        for delivery in deliveries
        for outcome in load_delivery(delivery, warehouse)
    ]
    return create_small_df(spark, outcomes, OUTCOME_SCHEMA)


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every delivered sales file as typed records, regardless of column order or quoting."""
    inbox = Inbox.read(spark, data_dir)
    sales_files = inbox.files.filter(col("table_name") == "voucher_sales")
    return inbox.records(sales_files, RAW_SCHEMAS["voucher_sales"]).drop("file_id")
