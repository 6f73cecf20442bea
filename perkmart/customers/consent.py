"""Customer profile history and marketing consent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from perkmart.functions.columns import present
from perkmart.functions.text import normalize_label
from perkmart.operators.joins import lookup_join
from perkmart.operators.latest import latest_per_key
from perkmart.operators.sequences import collapse_runs, with_nearest_days
from perkmart.plans.journeys import cart_uses
from perkmart.plans.links import PROFILE_ORDER
from perkmart.plans.staging import Staging
from perkmart.sources.csv_report import CsvReport
from perkmart.sources.scratch import resolve_output_dir

PROFILE_STATE_COLUMNS = ["account_status", "consent", "consent_date"]


def reminder_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV mailing list of active, opted-in customers with unused vouchers."""
    staging = Staging.read(spark, data_dir)
    profiles = latest_per_key(staging.profile_versions, ["customer_id"], PROFILE_ORDER)
    eligible_profiles = profiles.filter(
        (normalize_label("consent") == "yes")
        & (normalize_label("account_status") == "active")
    )
    unused_carts = cart_uses(staging.codes, staging.sales).filter(~col("used"))
    carts = staging.redemptions.groupBy("cart_id", "customer_id").agg(
        F.min("payment_date").alias("paid")
    )
    holders = (
        lookup_join(carts, unused_carts, "cart_id", "left_semi")
        .groupBy("customer_id")
        .agg(count("*").alias("open_carts"), F.min("paid").alias("oldest_date"))
    )
    audience = holders.join(
        eligible_profiles.select("customer_id", "consent_date"), "customer_id"
    )

    mailing_list = CsvReport(spark, resolve_output_dir(spark, output_dir, "audience"))
    mailing_list.replace(audience)
    mailing_list.require_one_copy()
    return mailing_list.read().select(
        [col(name).cast(dtype) for name, dtype in audience.dtypes]
    )


def consent_at_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consent as of each redemption date; the fact table uses the latest consent instead."""
    staging = Staging.read(spark, data_dir)
    consents = staging.profile_versions.filter(
        normalize_label("consent") == "yes"
    ).select("customer_id", col("consent_date").alias("payment_date"))
    prior_column = "prior_consent_date"
    next_column = "next_consent_date"
    with_consent_dates = with_nearest_days(
        staging.redemptions,
        consents,
        "customer_id",
        "payment_date",
        prior_column,
        next_column,
    )
    timing = (
        when(~present("payment_date"), "undated")
        .when(present(prior_column), "consented_before")
        .when(present(next_column), "consented_later")
        .otherwise("never_consented")
    )
    return with_consent_dates.select(
        "cart_id",
        "customer_id",
        "payment_date",
        prior_column,
        next_column,
        timing.alias("timing"),
    )


def profile_change_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity periods from customer history, merging unchanged versions."""
    keys = ["customer_id", "customer_history_id"]
    versions = Staging.read(spark, data_dir).profile_versions.filter(present(*keys))
    deduplicated = latest_per_key(versions, keys, PROFILE_ORDER[1:])
    return collapse_runs(
        deduplicated, "customer_id", "customer_history_id", PROFILE_STATE_COLUMNS
    ).select(
        "customer_id",
        col("first").alias("from_history_id"),
        col("next").alias("to_history_id"),
        *PROFILE_STATE_COLUMNS,
        col("length").alias("versions"),
        col("next").isNull().alias("is_current"),
    )
