"""Standalone tables of the fact inputs: receipt totals, basket totals and latest profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from perkmart.functions.columns import present
from perkmart.functions.money import zero_if_null
from perkmart.operators.allocation import allocate
from perkmart.operators.joins import POSITION_COLUMN, with_position
from perkmart.operators.latest import latest_per_key
from perkmart.plans.links import (
    PROFILE_ORDER,
    aggregate_baskets,
    aggregate_promos,
    with_promo,
)
from perkmart.plans.staging import Staging
from perkmart.sources.scratch import materialize


def receipt_promo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion discount and line count per receipt (store and receipt number)."""
    return aggregate_promos(Staging.read(spark, data_dir).promo_lines)


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales, cost of goods sold and line counts per basket."""
    return aggregate_baskets(Staging.read(spark, data_dir).basket_lines)


def latest_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest profile record and version count, without merging versions."""
    versions = Staging.read(spark, data_dir).profile_versions
    latest = latest_per_key(
        versions, ["customer_id"], PROFILE_ORDER, count("*").alias("versions")
    )
    return latest.select(
        "customer_id",
        "customer_history_id",
        "account_status",
        "consent",
        "consent_date",
        "versions",
    )


def promo_and_qty_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each receipt's promo discount and quantity to its voucher sales to be additive."""
    staging = Staging.read(spark, data_dir)
    completed_sales = with_position(staging.sales).filter(present("transaction_id"))
    columns = [
        "transaction_id",
        "voucher_code",
        "total_promo_discount",
        "qty",
        "weight",
        POSITION_COLUMN,
    ]
    sales = materialize(
        with_promo(completed_sales, staging.promo_lines).select(*columns)
    )
    amounts = {"allocated_promo": "total_promo_discount", "allocated_qty": "qty"}
    return allocate(
        sales, ["transaction_id"], "weight", amounts, [POSITION_COLUMN], None
    ).select(
        "transaction_id",
        "voucher_code",
        zero_if_null("total_promo_discount").alias("promo_total"),
        col("weight").alias("total_discount"),
        "share",
        *amounts,
    )
