"""Audits for voucher codes that were double-spent or spent without a redemption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from perkmart.functions.columns import present
from perkmart.functions.money import zero_if_null
from perkmart.functions.text import normalize_label
from perkmart.operators.joins import flag_matches, lookup_join
from perkmart.plans.journeys import analysis_staging, with_trimmed_transaction_id
from perkmart.plans.staging import Staging


def double_spent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes used in multiple transactions, and the discount in excess of the largest use."""
    sales = with_trimmed_transaction_id(analysis_staging(spark, data_dir).sales).filter(
        present("voucher_code")
    )
    uses = sales.groupBy("voucher_code", "transaction_id").agg(
        zero_if_null(F.max("voucher_discount")).alias("value")
    )
    excess_discount = (F.sum("value") - F.max("value")).alias("excess_discount")
    code_stats = uses.groupBy("voucher_code").agg(
        count("*").alias("uses"), excess_discount
    )
    double_spent = lookup_join(
        sales, code_stats.filter(col("uses") > 1), "voucher_code", "inner"
    )
    return double_spent.groupBy("voucher_code").agg(
        F.max("uses").alias("uses"),
        count_distinct("store_code").alias("stores"),
        count_distinct("customer_id").alias("spenders"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.max("excess_discount").alias("excess_discount"),
    )


def sales_without_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify voucher sales excluded from the fact table because no redemption matches them."""
    staging = Staging.read(spark, data_dir)
    codes = staging.codes.filter(present("voucher_code"))
    issued_codes = flag_matches(codes, staging.redemptions, "cart_id", "paid")
    payment_status = issued_codes.groupBy("voucher_code").agg(
        bool_or("paid").alias("paid")
    )
    unmatched = lookup_join(staging.sales, payment_status, "voucher_code").filter(
        ~col("paid").eqNullSafe(True)
    )
    normalized_code = normalize_label("voucher_code").alias("folded")
    unmatched = flag_matches(
        unmatched.select("*", normalized_code),
        codes.select(normalized_code),
        "folded",
        "resembles",
    )
    reason = (
        when(~present("voucher_code"), "no_code")
        .when(present("paid"), "unpaid_code")
        .when(col("resembles"), "misspelled_code")
        .otherwise("unknown_code")
    )
    return unmatched.select(
        "transaction_id",
        "store_code",
        "voucher_code",
        "voucher_discount",
        reason.alias("reason"),
    )
