"""Audits for transaction field consistency and amount reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero, zero_if_null
from perkmart.operators.checks import find_duplicate_values
from perkmart.operators.joins import lookup_join, semi_join
from perkmart.plans.fact import allocate_by_transaction
from perkmart.plans.journeys import with_trimmed_transaction_id
from perkmart.plans.links import RECEIPT_KEYS, link_vouchers, aggregate_promos
from perkmart.plans.staging import Staging
from perkmart.sources.raw import read_raw

# Transaction-level columns, repeated on every sales row of the transaction.
TRANSACTION_FIELDS = [
    "customer_id",
    "transaction_date",
    "store_code",
    "ref_no",
    "sales_after_discount",
    "qty",
]

HALF_CENT = 0.005
ROUNDING_TOLERANCE_PER_ROW = 0.011


def transaction_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values within a transaction; null counts as a value."""
    sales = with_trimmed_transaction_id(read_raw(spark, data_dir, "voucher_sales"))
    variants = sales.groupBy("transaction_id", *TRANSACTION_FIELDS).count()
    # Nearly all transactions have one variant, so unpivot only those with conflicts.
    conflicts = semi_join(
        variants, find_duplicate_values(variants, "transaction_id"), "transaction_id"
    )
    unpivoted = conflicts.withColumns(
        {f: col(f).cast("string") for f in TRANSACTION_FIELDS}
    ).unpivot(["transaction_id", "count"], TRANSACTION_FIELDS, "field_name", "value")
    null_rows = sum_or_zero(when(~present("value"), col("count")))
    field_stats = unpivoted.groupBy("transaction_id", "field_name").agg(
        (count_distinct("value") + (null_rows > 0).cast("int")).alias(
            "distinct_values"
        ),
        null_rows.alias("null_rows"),
        F.sum("count").alias("sale_rows"),
    )
    return field_stats.filter(col("distinct_values") > 1)


def _sum_gross_by_transaction(staging: Staging) -> DataFrame:
    lines = with_trimmed_transaction_id(staging.basket_lines)
    return lines.groupBy("transaction_id").agg(
        F.sum("sales_before_discount").alias("gross")
    )


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross sales minus discounts against net sales for each voucher transaction.

    ``promo_only`` means that the promotion lines already include the voucher discounts, so the
    fact table's ``total_discount`` double-counts them.
    """
    staging = Staging.read(spark, data_dir)
    receipts = (
        with_trimmed_transaction_id(staging.sales)
        .groupBy("transaction_id", *RECEIPT_KEYS)
        .agg(
            F.max("sales_after_discount").alias("net"),
            F.sum("voucher_discount").alias("vouchers"),
        )
    )
    with_promos = lookup_join(
        receipts, aggregate_promos(staging.promo_lines), RECEIPT_KEYS
    )
    transactions = with_promos.groupBy("transaction_id").agg(
        F.max("net").alias("net"),
        sum_or_zero("vouchers").alias("voucher_total"),
        sum_or_zero("total_promo_discount").alias("promo_total"),
    )
    gross, net = col("gross"), col("net")
    residual = gross - col("promo_total") - net
    status = (
        when(~present(gross, net), "incomplete")
        .when(F.abs(residual) < HALF_CENT, "promo_only")
        .when(F.abs(residual - col("voucher_total")) < HALF_CENT, "promo_plus_voucher")
        .when(net - gross >= HALF_CENT, "net_above_gross")
        .otherwise("unexplained")
    )
    return transactions.join(
        _sum_gross_by_transaction(staging), "transaction_id", "left"
    ).select(
        "transaction_id",
        gross,
        net,
        "voucher_total",
        "promo_total",
        status.alias("verdict"),
    )


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each transaction's allocated gross sales against its basket total."""
    staging = Staging.read(spark, data_dir)
    used_vouchers = link_vouchers(staging).filter(present("transaction_id"))
    allocations = allocate_by_transaction(
        used_vouchers, [], {"allocated": "bucket_sales_before_discount"}, places=2
    )
    transactions = (
        with_trimmed_transaction_id(allocations)
        .groupBy("transaction_id")
        .agg(count("*").alias("fact_rows"), F.sum("allocated").alias("allocated_gross"))
    )
    basket_gross = zero_if_null("gross")
    discrepancy = F.abs(col("allocated_gross") - basket_gross)
    status = (
        when(~present("allocated_gross"), "unallocated")
        .when(discrepancy <= col("fact_rows") * ROUNDING_TOLERANCE_PER_ROW, "balanced")
        .otherwise("unbalanced")
    )
    return transactions.join(
        _sum_gross_by_transaction(staging), "transaction_id", "left"
    ).select(
        "transaction_id",
        "fact_rows",
        basket_gross.alias("basket_gross"),
        "allocated_gross",
        status.alias("status"),
    )
