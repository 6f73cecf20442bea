"""Shared transformations for analyses that track a voucher from purchase to use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero
from perkmart.functions.text import trim_key
from perkmart.operators.joins import lookup_join
from perkmart.plans.staging import POS_DATE_FORMATS, Staging, stage


def analysis_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Return staging models that accept both ISO and POS sale date formats."""
    return Staging.read(spark, data_dir, POS_DATE_FORMATS)


def with_trimmed_transaction_id(df: DataFrame) -> DataFrame:
    """Drop rows without a transaction id (aborted scans) and trim the remaining ids."""
    return df.filter(present("transaction_id")).withColumn(
        "transaction_id", trim_key("transaction_id")
    )


def dated_redemptions(redemptions: DataFrame) -> DataFrame:
    """Return the redemptions that have both a customer id and a payment date."""
    return redemptions.filter(present("customer_id", "payment_date"))


def latest_payment_date(redemptions: DataFrame) -> Column:
    """Return the latest payment date, used as the as-of date in all age calculations."""
    return redemptions.agg(F.max("payment_date")).scalar()


def code_uses(sales: DataFrame) -> DataFrame:
    """Return one row per used code; ``first_used`` is null if none of its sales has a date."""
    completed_sales = sales.filter(present("voucher_code", "transaction_id"))
    return completed_sales.groupBy("voucher_code").agg(
        F.min("transaction_date").alias("first_used")
    )


def cart_uses(codes: DataFrame, sales: DataFrame) -> DataFrame:
    """For each cart with a code, return whether any code was ``used``, and ``first_used``."""
    issued = codes.filter(present("cart_id", "voucher_code")).select(
        "cart_id", "voucher_code"
    )
    uses = code_uses(sales).withColumn("used", lit(True))
    return (
        lookup_join(issued, uses, "voucher_code")
        .groupBy("cart_id")
        .agg((count("used") > 0).alias("used"), F.min("first_used").alias("first_used"))
    )


def cart_journeys(
    redemptions: DataFrame, codes: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return one deduplicated row per dated cart, with its ``wait`` in days until first use.

    Conflicting rows resolve to the minimum payment date, voucher id and customer id.
    """
    carts = (
        redemptions.filter(present("cart_id"))
        .groupBy("cart_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("voucher_id", "customer_id", "payment_date")
            )
        )
    )
    return (
        carts.filter(present("payment_date"))
        .join(cart_uses(codes, sales), "cart_id", "left")
        .fillna({"used": False})
        .withColumn("wait", datediff("first_used", "payment_date"))
    )


def spent_vouchers(staging: Staging, redemption_column: str) -> DataFrame:
    """Join each completed sale of a code to its cart's distinct ``redemption_column`` values.

    Redemptions and codes are deduplicated before the joins so that duplicates cause no fan-out.
    """
    carts = staging.redemptions.select("cart_id", redemption_column).dropna().distinct()
    codes = staging.codes.select("cart_id", "voucher_code").distinct()
    sales = with_trimmed_transaction_id(staging.sales).withColumnRenamed(
        "customer_id", "spender_id"
    )
    return carts.join(codes, "cart_id").drop("cart_id").join(sales, "voucher_code")


def transfers(staging: Staging) -> DataFrame:
    """Return the sales whose ``spender_id`` differs from the voucher's ``redeemer_id``."""
    sales = spent_vouchers(staging, "customer_id").withColumnRenamed(
        "customer_id", "redeemer_id"
    )
    return sales.filter(col("redeemer_id") != col("spender_id"))


def redeemer_activity(raw_redemptions: DataFrame) -> DataFrame:
    """Deduplicate, then aggregate ``last_date``, ``active_days`` and ``points`` per customer."""
    deduplicated = stage(raw_redemptions.distinct(), "voucher_redemption")
    return (
        dated_redemptions(deduplicated)
        .groupBy("customer_id")
        .agg(
            F.max("payment_date").alias("last_date"),
            count_distinct("payment_date").alias("active_days"),
            sum_or_zero("point_cost").alias("points"),
        )
    )
