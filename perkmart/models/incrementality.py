"""Incremental sales per campaign, estimated by matched difference-in-differences.

Customers who redeem a campaign's voucher are matched to controls on month, pre-period spending band
and marketing consent. The treatment effect is the difference between the two groups' changes in
spending.

The source tables identify customers only on voucher transactions, so any redeemer appears to spend
more than a non-redeemer. Controls are therefore redeemers of other campaigns, and the effect is
relative to a typical voucher. Customers self-select into campaigns, so the estimate is
observational; see ``campaign_holdout_lift`` for mailings with a randomized holdout.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    sqrt,
    try_divide,
    when,
)

from perkmart.functions.columns import present
from perkmart.functions.dates import month_index
from perkmart.functions.money import sum_or_zero, zero_if_null
from perkmart.functions.text import normalize_label
from perkmart.operators.joins import semi_join
from perkmart.plans.journeys import analysis_staging, with_trimmed_transaction_id
from perkmart.plans.staging import Staging
from perkmart.sources.scratch import materialize

# Length of the pre- and post-periods. The post-period starts with the month of redemption.
WINDOW_MONTHS = 2
MIN_CONTROLS = 5
UNIT_KEYS = ["customer_id", "month"]
STRATUM_KEYS = ["month", "spending_band", "consenting"]


def _monthly_spending(staging: Staging) -> DataFrame:
    """Sum gross sales per spender and month, using net sales for transactions with no basket."""
    transactions = (
        with_trimmed_transaction_id(staging.sales)
        .groupBy("transaction_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            month_index(F.min("transaction_date")).alias("month"),
            F.max("sales_after_discount").alias("net"),
        )
    )
    baskets = (
        with_trimmed_transaction_id(staging.basket_lines)
        .groupBy("transaction_id")
        .agg(F.sum("sales_before_discount").alias("gross"))
    )
    joined = transactions.filter(present(*UNIT_KEYS)).join(
        baskets, "transaction_id", "left"
    )
    return joined.groupBy(*UNIT_KEYS).agg(
        sum_or_zero(coalesce("gross", "net")).alias("spent")
    )


def _build_panel(
    staging: Staging, exposures: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Build a customer-month panel of spending changes from ``first_month`` to ``last_month``."""
    consents = staging.profile_versions.select(
        "customer_id",
        when(normalize_label("consent") == "yes", month_index("consent_date")).alias(
            "consent_month"
        ),
    )
    customers = consents.unionByName(
        exposures.select("customer_id"), allowMissingColumns=True
    )
    months = sequence(
        lit(first_month - WINDOW_MONTHS), lit(last_month + WINDOW_MONTHS - 1)
    )
    customer_months = (
        customers.filter(present("customer_id"))
        .groupBy("customer_id")
        .agg(F.min("consent_month").alias("consent_month"))
        .withColumn("month", explode(months))
        .join(_monthly_spending(staging), UNIT_KEYS, "left")
        .join(
            exposures.select(*UNIT_KEYS, lit(True).alias("treated")).distinct(),
            UNIT_KEYS,
            "left",
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    pre_spend = zero_if_null(
        F.sum("spent").over(customer_window.rowsBetween(-WINDOW_MONTHS, -1))
    )
    post_spend = zero_if_null(
        F.sum("spent").over(customer_window.rowsBetween(0, WINDOW_MONTHS - 1))
    )
    panel = customer_months.select(
        *UNIT_KEYS,
        present("treated").alias("treated"),
        coalesce(col("consent_month") < col("month"), lit(False)).alias("consenting"),
        floor(log2(greatest(pre_spend, lit(1.0)))).alias("spending_band"),
        post_spend.alias("after"),
        (post_spend - pre_spend).alias("change"),
    )
    return panel.filter(col("month").between(first_month, last_month))


def _build_exposures(staging: Staging) -> DataFrame:
    """Count the ``carts`` with an issued code per customer, month and campaign."""
    month = month_index("payment_date").alias("month")
    carts = staging.redemptions.select(
        "cart_id", "customer_id", month, "voucher_id"
    ).distinct()
    issued = semi_join(carts, staging.codes.filter(present("voucher_code")), "cart_id")
    return issued.groupBy(*UNIT_KEYS, "voucher_id").agg(count("*").alias("carts"))


def _moment_aggregates(prefix: str) -> list[Column]:
    """Return power sums of ``change``, which give its mean and variance and can be subtracted."""
    return [
        F.sum(col("change") ** power).alias(f"{prefix}_{power}") for power in range(3)
    ]


def _aggregate_strata(exposures: DataFrame, panel: DataFrame) -> DataFrame:
    """Aggregate treatment and comparison group statistics per campaign and stratum."""
    monthly_carts = exposures.groupBy(*UNIT_KEYS).agg(F.sum("carts").alias("all_carts"))
    treated = exposures.join(monthly_carts, UNIT_KEYS, "left").join(
        panel, UNIT_KEYS, "left"
    )
    share = col("carts") / col("all_carts")
    change = col("change")
    treated_stats = treated.groupBy("voucher_id", *STRATUM_KEYS).agg(
        F.sum("carts").alias("carts"),
        F.sum(share).alias("weight"),
        F.sum(share * col("after")).alias("observed"),
        F.sum(share * change).alias("gained"),
        *(
            F.sum(share**2 * change**power).alias(f"weighted_{power}")
            for power in range(3)
        ),
        *_moment_aggregates("own"),
    )
    redeemers = (
        panel.filter("treated").groupBy(*STRATUM_KEYS).agg(*_moment_aggregates("all"))
    )
    non_redeemers = (
        panel.filter(~col("treated"))
        .groupBy(*STRATUM_KEYS)
        .agg(avg("change").alias("idle"))
    )
    return treated_stats.join(redeemers, STRATUM_KEYS, "left").join(
        non_redeemers, STRATUM_KEYS, "left"
    )


def campaign_incremental_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-redemption sales, incremental sales and their standard error per campaign.

    A customer-month is split among the campaigns of the vouchers issued in it. ``carts`` counts
    every issued cart. ``unmeasured_carts`` are excluded from all sales metrics because they lack a
    customer, a date, a complete pre- or post-period, or enough matched controls.
    ``sales_over_non_redeemers`` counts the voucher's own basket in full, so it is an upper bound.
    """
    staging = analysis_staging(spark, data_dir)
    exposures = materialize(_build_exposures(staging))
    min_month, max_month = (
        exposures.agg(F.min("month"), F.max("month")).fillna(0).first()
    )
    first_month = min_month + WINDOW_MONTHS
    last_month = max_month - WINDOW_MONTHS + 1
    strata = _aggregate_strata(
        exposures,
        materialize(_build_panel(staging, exposures, first_month, last_month)),
    )

    n_controls, control_sum, control_sum_sq = (
        col(f"all_{n}") - col(f"own_{n}") for n in range(3)
    )
    is_measured = coalesce(n_controls >= MIN_CONTROLS, lit(False))
    control_mean = try_divide(control_sum, n_controls)
    control_mean_var = try_divide(
        control_sum_sq - control_sum * control_mean, n_controls * (n_controls - 1)
    )

    def sum_measured(amount: Column) -> Column:
        return F.sum(when(is_measured, amount))

    # The standard error combines the variance of the effects with that of the control means.
    weight, (w0, w1, w2) = col("weight"), (col(f"weighted_{n}") for n in range(3))
    effect = sum_measured(col("gained") - weight * control_mean)
    mean_effect = try_divide(effect, sum_measured(weight))
    effect_var = (
        sum_measured(w2 - 2 * control_mean * w1 + control_mean**2 * w0)
        - 2 * mean_effect * sum_measured(w1 - control_mean * w0)
        + mean_effect**2 * sum_measured(w0)
    )
    return strata.groupBy("voucher_id").agg(
        F.sum("carts").alias("carts"),
        sum_or_zero(when(~is_measured, col("carts"))).alias("unmeasured_carts"),
        sum_measured(col("observed")).alias("observed_sales"),
        (sum_measured(col("observed")) - effect).alias("expected_sales"),
        effect.alias("incremental_sales"),
        sqrt(F.abs(effect_var + sum_measured(weight**2 * control_mean_var))).alias(
            "standard_error"
        ),
        sum_measured(col("gained") - weight * col("idle")).alias(
            "sales_over_non_redeemers"
        ),
    )
