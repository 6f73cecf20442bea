"""Streaming jobs over the point-of-sale (POS) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, current_timestamp

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero
from perkmart.functions.text import trim_key
from perkmart.incremental.earnings import ReceiptTotals, TransactionShares
from perkmart.operators.joins import lookup_join
from perkmart.plans.fact import usage_status
from perkmart.plans.journeys import with_trimmed_transaction_id
from perkmart.plans.staging import Staging
from perkmart.sources.raw import raw_table_fingerprint
from perkmart.sources.scratch import resolve_output_dir, temporarily_stored
from perkmart.sources.stored import StoredTable
from perkmart.streaming.feeds import (
    for_each_batch,
    upsert_aggregate,
    staged_feeds,
    write_aggregate_changes,
)


def stream_sales_deduplication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated sales to a stored table, regardless of how late duplicates arrive.

    Uses an aggregation instead of ``dropDuplicates`` so that each task combines duplicates map-side
    before the shuffle to the state store. A sale is new if it has appeared in only one batch.
    """
    output_dir = resolve_output_dir(spark, output_dir, "distinct-sales")
    feed = staged_feeds(spark, data_dir).sales
    sales = feed.withColumn("transaction_id", trim_key("transaction_id"))
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    grouped_sales = sales.withColumn("batch", current_timestamp()).groupBy(
        sales.columns
    )
    distinct_sales = grouped_sales.agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )
    table = StoredTable(spark, f"{output_dir}/table", sales.schema)
    return write_aggregate_changes(distinct_sales, table, output_dir, wanted="is_new")


def stream_brand_daily_discounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily voucher usage counts and discount totals per brand."""
    branches = Staging.read(spark, data_dir).branches
    # Deduplicate to one brand per store so that duplicate branches cannot fan out the join.
    brands = branches.groupBy("store_code").agg(F.min("brand").alias("brand"))
    sales = staged_feeds(spark, data_dir).sales.filter(
        present("transaction_id", "transaction_date")
    )
    sales_with_brand = sales.join(brands, "store_code", "left")
    totals = sales_with_brand.groupBy(
        col("transaction_date").alias("used_date"), "brand"
    ).agg(
        count("*").alias("vouchers"),
        sum_or_zero("voucher_discount").alias("voucher_discount"),
        F.max("voucher_discount").alias("largest_discount"),
    )
    output_dir = resolve_output_dir(spark, output_dir, "brand-discounts")
    return upsert_aggregate(totals, ["used_date", "brand"], output_dir)


def stream_transaction_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each voucher's share of net sales as its transaction's rows arrive.

    Each batch looks up its receipts in a snapshot of promotion totals taken at the start of the
    run, and never scans the promotion lines.
    """
    output_dir = resolve_output_dir(spark, output_dir, "transaction-shares")
    shares = TransactionShares(spark, f"{output_dir}/table")
    receipts = ReceiptTotals(spark, f"{output_dir}/receipts")
    source_fingerprint = raw_table_fingerprint(spark, data_dir, "promocode_discount")
    receipts.derive(Staging.read(spark, data_dir).promo_lines, source_fingerprint)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        shares.merge(receipts.weigh(batch_df), batch_id)

    sales = staged_feeds(spark, data_dir).sales.filter(present("transaction_id"))
    for_each_batch(
        sales.drop("customer_id", "transaction_date", "qty"), output_dir, merge_batch
    )
    return shares.table.read().drop("weighted_net", "change")


def stream_code_usage_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the usage status of every issued code, whether the code or its sale arrives first.

    Both feeds are appended to one ledger, and each batch recomputes the codes it contains. A
    stream-stream join would hold all sales of a code in one task and could not count them.
    """
    output_dir = resolve_output_dir(spark, output_dir, "code-usage")
    feeds = staged_feeds(spark, data_dir)
    issued = feeds.codes.filter(present("cart_id")).select("voucher_code", "cart_id")
    used = with_trimmed_transaction_id(feeds.sales).select(
        "voucher_code", "transaction_id", "transaction_date"
    )
    events = issued.unionByName(used, allowMissingColumns=True).filter(
        present("voucher_code")
    )

    ledger = StoredTable(
        spark, f"{output_dir}/ledger", events.schema, found_by="voucher_code"
    )
    statuses = StoredTable(
        spark,
        f"{output_dir}/table",
        "cart_id bigint, voucher_code string, voucher_status string, transactions bigint, "
        "first_used_date date",
        keys=["cart_id", "voucher_code"],
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.add(batch_df, batch_id)
        with temporarily_stored(
            ledger.read(keys=batch_df.select("voucher_code")).distinct()
        ) as history:
            usage = history.groupBy("voucher_code").agg(
                usage_status(F.max("transaction_id")).alias("voucher_status"),
                count_distinct("transaction_id").alias("transactions"),
                F.min("transaction_date").alias("first_used_date"),
            )
            vouchers = history.filter(present("cart_id")).select(
                "cart_id", "voucher_code"
            )
            statuses.add(lookup_join(vouchers, usage, "voucher_code"), batch_id)

    for_each_batch(events, output_dir, merge_batch)
    return statuses.read()
