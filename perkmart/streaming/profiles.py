"""Streaming metrics over the profile version feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from perkmart.functions.columns import present
from perkmart.functions.text import normalize_label
from perkmart.incremental.profiles import CurrentProfiles
from perkmart.sources.scratch import resolve_output_dir, temporarily_stored
from perkmart.sources.stored import StoredTable
from perkmart.streaming.feeds import for_each_batch, staged_feeds


def _profile_count_columns(profile: Column, delta: int) -> list[Column]:
    return [
        normalize_label(profile["account_status"]).alias("account_status"),
        normalize_label(profile["consent"]).alias("consent"),
        lit(delta).alias("customers"),
        when(present(profile["consent_date"]), delta)
        .otherwise(0)
        .alias("with_consent_date"),
    ]


def stream_consent_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain customer counts by current account status and consent.

    A newer profile version decrements the customer's old group and increments the new one.
    """
    output_dir = resolve_output_dir(spark, output_dir, "consent-counts")
    profiles = CurrentProfiles(spark, f"{output_dir}/profiles")
    counts = StoredTable(
        spark,
        f"{output_dir}/table",
        "account_status string, consent string, customers bigint, with_consent_date bigint",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily_stored(profiles.changes(batch_df)) as changes:
            added = changes.select(_profile_count_columns(col("new"), 1))
            removed = changes.filter(present("old")).select(
                _profile_count_columns(col("old"), -1)
            )
            counts_with_deltas = counts.read().union(added).union(removed)
            totals = counts_with_deltas.groupBy("account_status", "consent").agg(
                F.sum("customers").alias("customers"),
                F.sum("with_consent_date").alias("with_consent_date"),
            )
            # Write the counts first: once the profiles are committed, a replay sees no changes.
            counts.replace(totals.filter(col("customers") > 0), batch_id)
            profiles.apply(changes, batch_id)

    for_each_batch(
        staged_feeds(spark, data_dir).profile_versions, output_dir, merge_batch
    )
    return counts.read()
