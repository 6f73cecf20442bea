"""Register the raw tables, staging views and fact view in the session's catalog.

Unlike temporary views, these are visible to every session that shares the catalog. The views are
not materialized, so they reflect each reload of a raw table atomically.
"""

import uuid
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from perkmart.functions.dates import ISO_DATE, date_format_to_regex
from perkmart.functions.money import ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE, sum_or_zero
from perkmart.functions.text import WHITE_SPACE
from perkmart.plans.fact import FACT_VIEW
from perkmart.schemas import DATE_COLUMNS, RAW_SCHEMAS
from perkmart.sources import files
from perkmart.sources.lock import WriterLock
from perkmart.sources.names import PARTITION_SPEC, sql_string_literal
from perkmart.sources.raw import raw_path, read_raw
from perkmart.sources.scratch import materialize, resolve_output_dir
from perkmart.sources.stored import StoredTable

_FACT_SQL_PATH = Path(__file__).with_name("fact_view.sql")
_AMOUNTS = {
    "gross": "share * gross",
    "net": "share * net",
    "cogs": "share * cogs",
    "cost": "cogs",
}


def _iso_date_sql(column: str) -> str:
    is_iso = f"{column} rlike r'{date_format_to_regex(ISO_DATE)}' and not startswith({column}, '0000')"
    return f"if({is_iso}, try_cast({column} as date), null) as {column}"


def _round_to_cents_sql(amount: str) -> str:
    return f"sign({amount}) * floor((abs({amount}) + {ABSOLUTE_TOLERANCE}) * 100 + 0.5) / 100d + 0d"


class Catalog:
    """A catalog database backed by the raw tables stored under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        if not database.isidentifier():
            raise ValueError(f"{database!r} is no plain name for a database")
        self.spark = spark
        self.database = database
        self.root = root

    def _stored(self, table: str) -> StoredTable:
        return StoredTable(self.spark, raw_path(self.root, table), RAW_SCHEMAS[table])

    def replace(self, table: str, rows: DataFrame) -> None:
        """Reload a raw table. Other writers to its directory, like the daily job, also reload it."""
        with WriterLock(self.spark, self.root):
            self._stored(table).replace(rows)

    def _define(self, view: str, query: str) -> None:
        # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
        qualified_name = f"{self.database}.{view}"
        command = (
            "alter" if self.spark.catalog.tableExists(qualified_name) else "create"
        )
        self.spark.sql(f"{command} view {qualified_name} as {query}")

    def publish(self) -> None:
        """Register the raw tables and create the nine views, replacing any existing definitions.

        This only needs to run once and may precede the first load; tables are empty until loaded.
        """
        spark, database = self.spark, self.database
        with WriterLock(spark, self.root):
            location = sql_string_literal(files.qualify_path(spark, f"{self.root}/_db"))
            spark.sql(f"create database if not exists {database} location {location}")
            for table in RAW_SCHEMAS:
                self._stored(table).register(f"{database}.{table}")
        for table, schema in RAW_SCHEMAS.items():
            date_cols = DATE_COLUMNS.get(table, ())
            select_list = ", ".join(
                _iso_date_sql(c) if c in date_cols else c for c in schema.names
            )
            self._define(
                f"stg_{table}",
                f"select {select_list} from {database}.{table} where {PARTITION_SPEC}",
            )
        fact_sql = _FACT_SQL_PATH.read_text().format(
            database=database,
            blanks="".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE),
            noise=RELATIVE_TOLERANCE,
            **{name: _round_to_cents_sql(amount) for name, amount in _AMOUNTS.items()},
        )
        self._define(FACT_VIEW, fact_sql)


def summarize_views(spark: SparkSession, database: str) -> DataFrame:
    """Return row counts per view, plus staging date counts and fact usage and discount totals."""

    def summarize_view(
        view: str, date_count_sql: str, used_count_sql: str, discount: Column
    ) -> DataFrame:
        return spark.table(f"{database}.{view}").agg(
            lit(view).alias("view_name"),
            count("*").alias("row_count"),
            expr(date_count_sql).cast("long").alias("dates"),
            expr(used_count_sql).cast("long").alias("used_rows"),
            discount.cast("double").alias("voucher_discount"),
        )

    def build_date_count_sql(table: str) -> str:
        return (
            " + ".join(f"count({name})" for name in DATE_COLUMNS.get(table, ())) or "0"
        )

    staging_stats = (
        summarize_view(f"stg_{name}", build_date_count_sql(name), "null", lit(None))
        for name in RAW_SCHEMAS
    )
    fact_stats = summarize_view(
        FACT_VIEW, "null", "count(used_transaction_id)", sum_or_zero("voucher_discount")
    )
    return reduce(DataFrame.union, staging_stats, fact_stats)


def catalog_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the views and summarize them from new sessions before and after loading sales."""
    root = resolve_output_dir(spark, output_dir, "catalog")
    catalog = Catalog(spark, database or f"vouchers_{uuid.uuid4().hex}", root)
    sales = read_raw(spark, data_dir, "voucher_sales")
    for table in RAW_SCHEMAS:
        df = (
            sales.limit(0)
            if table == "voucher_sales"
            else read_raw(spark, data_dir, table)
        )
        catalog.replace(table, df)
    catalog.publish()

    def take_snapshot(snapshot_id: int) -> DataFrame:
        summary = summarize_views(spark.newSession(), catalog.database)
        snapshot = materialize(summary.select(lit(snapshot_id).alias("reading"), "*"))
        return spark.read.parquet(*snapshot.inputFiles())

    initial_snapshot = take_snapshot(1)
    catalog.replace("voucher_sales", sales)
    return initial_snapshot.union(take_snapshot(2))
