"""Erase the personal data of closed accounts while preserving their amounts in all reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero
from perkmart.functions.text import normalize_label
from perkmart.operators.joins import flag_matches, anti_join
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources.lock import WriterLock
from perkmart.sources.raw import raw_path, read_raw
from perkmart.sources.scratch import resolve_output_dir, temporarily_stored
from perkmart.sources.stored import IncompleteCleanupError, StoredTable

HISTORY_TABLE = "customer_history"
# Customer identifier and amount columns of the tables whose rows are retained after erasure.
IDENTIFIER_COLUMNS = {
    "voucher_redemption": ("customer_id", "customer_number"),
    "voucher_sales": ("customer_id",),
}
AMOUNT_COLUMNS = {
    "voucher_redemption": "point_cost",
    "voucher_sales": "voucher_discount",
}


def find_closed_accounts(history: DataFrame) -> DataFrame:
    """Return ids of customers whose latest version is Closed; tied versions must all be Closed."""
    is_open = ~normalize_label("account_status").eqNullSafe("closed")
    latest_version = F.max(
        struct("customer_history_id", is_open.alias("is_open"))
    ).alias("newest")
    customers = (
        history.filter(present("customer_id"))
        .groupBy("customer_id")
        .agg(latest_version)
    )
    return customers.filter("not newest.is_open").select("customer_id")


def erase_closed_accounts(tables: Mapping[str, StoredTable]) -> None:
    """Delete the profiles of closed accounts and null their identifiers in redemptions and sales.

    Profiles are deleted last because they identify the accounts to erase, which lets the next run
    complete an interrupted one. Superseded copies written by another process may still contain
    erased values, and only their owner may delete them. While any remain, every run raises
    :class:`IncompleteCleanupError`.
    """
    with temporarily_stored(
        find_closed_accounts(tables[HISTORY_TABLE].read())
    ) as closed_ids:
        if not closed_ids.isEmpty():
            for name, columns in IDENTIFIER_COLUMNS.items():
                flagged = flag_matches(
                    tables[name].read(), closed_ids, "customer_id", "_closed"
                )
                masked_columns = {
                    column: when(~col("_closed"), col(column)) for column in columns
                }
                tables[name].replace(flagged.withColumns(masked_columns))
            tables[HISTORY_TABLE].replace(
                anti_join(tables[HISTORY_TABLE].read(), closed_ids, "customer_id")
            )
    if remaining_paths := [
        path for table in tables.values() for path in table.reclaim().left
    ]:
        raise IncompleteCleanupError("the erasure", remaining_paths)


def _summarize_remaining_rows(table_name: str, df: DataFrame) -> DataFrame:
    card_count = (
        count_distinct("customer_number")
        if table_name == "voucher_redemption"
        else lit(None)
    )
    amount = (
        sum_or_zero(AMOUNT_COLUMNS[table_name])
        if table_name in AMOUNT_COLUMNS
        else lit(None)
    )
    return df.groupBy(lit(table_name).alias("table_name"), "customer_id").agg(
        count("*").alias("row_count"),
        card_count.cast("long").alias("cards"),
        amount.cast("double").alias("amount"),
    )


def closed_account_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize any missing tables, erase closed accounts, and summarize the remaining rows."""
    root = resolve_output_dir(spark, output_dir, "erasure")
    table_names = [*IDENTIFIER_COLUMNS, HISTORY_TABLE]
    tables = {
        name: StoredTable(spark, raw_path(root, name), RAW_SCHEMAS[name])
        for name in table_names
    }
    with WriterLock(spark, root):
        for name, table in tables.items():
            if table.current() is None:
                table.replace(read_raw(spark, data_dir, name))
        erase_closed_accounts(tables)
    return reduce(
        DataFrame.union,
        (
            _summarize_remaining_rows(name, table.read())
            for name, table in tables.items()
        ),
    )
