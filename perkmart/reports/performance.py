"""Voucher sales and margin reports, based on allocated amounts to avoid double counting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    trunc,
    when,
)

from perkmart.functions.columns import label_grouping_level, present
from perkmart.functions.dates import format_month, month_index
from perkmart.functions.money import net_sum, safe_divide, sum_or_zero, zero_if_null
from perkmart.plans.fact import allocate_by_transaction
from perkmart.plans.journeys import (
    analysis_staging,
    spent_vouchers,
    with_trimmed_transaction_id,
)
from perkmart.plans.links import link_vouchers
from perkmart.sources.scratch import create_small_df

# Map each allocated column to its transaction-level source column, which repeats across rows.
GROSS = {"gross_sales": "bucket_sales_before_discount"}
NET = {"net_sales": "sales_after_discount"}
COGS = {"cogs": "bucket_product_cogs"}


def _load_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_vouchers(analysis_staging(spark, data_dir))


def campaign_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, discount cost, sales and margin per campaign and redemption month."""
    month = format_month("payment_date").alias("redeem_month")
    columns = ["voucher_id", "payment_date", "point_cost", "voucher_discount"]
    allocated = allocate_by_transaction(
        _load_fact_rows(spark, data_dir), columns, GROSS | NET | COGS
    )
    totals = allocated.groupBy("voucher_id", month).agg(
        count("*").alias("redemptions"),
        count("transaction_id").alias("used"),
        (count("transaction_id") / count("*")).alias("usage_rate"),
        sum_or_zero("point_cost").alias("points"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("voucher_discount", *GROSS, *NET, *COGS)
        ),
    )
    return totals.withColumn("margin", col("net_sales") - col("cogs"))


def store_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vouchers, spenders and current and prior-month net sales per store and usage month."""
    used_vouchers = _load_fact_rows(spark, data_dir).filter(present("transaction_id"))
    columns = ["store_code", "transaction_date", "spender_id"]
    allocated = with_trimmed_transaction_id(
        allocate_by_transaction(used_vouchers, columns, NET)
    )
    totals = allocated.groupBy(
        "store_code", trunc("transaction_date", "month").alias("month")
    ).agg(
        count("*").alias("vouchers"),
        count_distinct("transaction_id").alias("transactions"),
        count_distinct("spender_id").alias("spenders"),
        sum_or_zero("net_sales").alias("net_sales"),
    )
    month_window = Window.partitionBy("store_code").orderBy(month_index("month"))
    previous_net_sales = F.sum("net_sales").over(month_window.rangeBetween(-1, -1))
    return totals.select(
        "store_code",
        format_month("month").alias("used_month"),
        "vouchers",
        "transactions",
        "spenders",
        "net_sales",
        when(present("month"), previous_net_sales).alias("previous_net_sales"),
    )


def brand_store_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage, net sales and COGS by brand and store type, with subtotals and a total."""
    used_vouchers = _load_fact_rows(spark, data_dir).filter(present("transaction_id"))
    allocated = with_trimmed_transaction_id(
        allocate_by_transaction(used_vouchers, ["brand", "store_type"], NET | COGS)
    )
    level = label_grouping_level("brand_type", "brand", "type", "total")
    measures = {
        "vouchers": count("*"),
        "transactions": count_distinct("transaction_id"),
        "net_sales": sum_or_zero("net_sales"),
        "cogs": sum_or_zero("cogs"),
    }
    cube = allocated.cube("brand", "store_type").agg(
        level.alias("level"), *(expr.alias(name) for name, expr in measures.items())
    )
    # A cube over empty input has no grand total row, so union in a row of zeros.
    zero_total = create_small_df(
        spark, [(None, None, "total", 0, 0, 0.0, 0.0)], cube.schema.toNullable()
    )
    return (
        cube.union(zero_total)
        .groupBy("level", "brand", "store_type")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def double_counting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per month how much summing repeated transaction totals overstates allocated sales."""
    month = format_month("payment_date").alias("redeem_month")
    allocated = allocate_by_transaction(
        _load_fact_rows(spark, data_dir), ["payment_date"], GROSS | NET
    )
    totals = allocated.groupBy(month).agg(
        count("*").alias("fact_rows"),
        sum_or_zero("bucket_sales_before_discount").alias("plain_gross"),
        sum_or_zero("gross_sales").alias("allocated_gross"),
        sum_or_zero("sales_after_discount").alias("plain_net"),
        zero_if_null(net_sum("net_sales")).alias("allocated_net"),
    )
    return totals.withColumn(
        "net_overstatement", safe_divide("plain_net", "allocated_net")
    )


def customer_voucher_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime voucher usage and sales per redeeming customer, regardless of spender."""
    is_used_by_other = present("transaction_id") & (
        col("spender_id") != col("customer_id")
    )
    columns = ["customer_id", "spender_id", "point_cost"]
    allocated = allocate_by_transaction(
        _load_fact_rows(spark, data_dir), columns, NET | COGS
    )
    return (
        allocated.filter(present("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("redemptions"),
            count("transaction_id").alias("used"),
            count_if(is_used_by_other).alias("used_by_others"),
            sum_or_zero("point_cost").alias("points"),
            sum_or_zero("net_sales").alias("net_sales"),
            sum_or_zero("cogs").alias("cogs"),
        )
    )


def top_stores_per_campaign(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` stores per campaign, ranked by distinct voucher codes used."""
    used_vouchers = spent_vouchers(analysis_staging(spark, data_dir), "voucher_id")
    counts = (
        used_vouchers.filter(present("store_code"))
        .groupBy("voucher_id", "store_code")
        .agg(count_distinct("voucher_code").alias("vouchers"))
    )
    campaign_window = Window.partitionBy("voucher_id")
    ranked = counts.select(
        "voucher_id",
        row_number()
        .over(campaign_window.orderBy(desc("vouchers"), "store_code"))
        .alias("store_rank"),
        "store_code",
        "vouchers",
        (col("vouchers") / F.sum("vouchers").over(campaign_window)).alias(
            "campaign_share"
        ),
    )
    return ranked.filter(col("store_rank") <= top_n)
