"""Propensity model for voucher use within 30 days of redemption."""

import datetime
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_add, exp, lit

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero, zero_if_null
from perkmart.models.shrinkage import shrunk_effect
from perkmart.operators.joins import lookup_join
from perkmart.plans.journeys import analysis_staging, cart_journeys
from perkmart.sources.scratch import materialize

USE_WITHIN_DAYS = 30

# Each stage fits the residuals of earlier ones. Campaigns are refitted after customer effects.
STAGES = ("voucher_id", "customer_id", "voucher_id")


@dataclass
class UsePropensity:
    """A logistic model with one shrunk effect per campaign and per customer."""

    intercept: float
    effects: list[tuple[str, DataFrame]] = field(default_factory=list)

    @classmethod
    def fit(cls, carts: DataFrame, label_col: str) -> "UsePropensity":
        """Fit on carts with a ``voucher_id``, a ``customer_id`` and a boolean ``label_col``."""
        counts = materialize(
            carts.groupBy(*dict.fromkeys(STAGES)).agg(
                count("*").alias("carts"), count_if(label_col).alias("used")
            )
        )
        n_carts, n_used = counts.agg(sum_or_zero("carts"), sum_or_zero("used")).first()
        model = cls(math.log((n_used + 1) / (n_carts - n_used + 1)))
        expected = col("carts") * col("probability")
        for key in STAGES:
            groups = materialize(
                model.predict(counts)
                .filter(present(key))
                .groupBy(key)
                .agg(
                    F.sum(col("used") - expected).alias("surplus"),
                    F.sum(expected * (1 - col("probability"))).alias("information"),
                )
            )
            effect = shrunk_effect(groups, col("surplus"), col("information"))
            model.effects.append((key, groups.select(key, effect.alias("effect"))))
        return model

    def predict(self, carts: DataFrame) -> DataFrame:
        """Add ``probability``. Unseen campaigns and customers get an effect of 0."""
        scored = carts.withColumn("log_odds", lit(self.intercept))
        for key, effects in self.effects:
            log_odds = col("log_odds") + zero_if_null("effect")
            scored = (
                lookup_join(scored, effects, key)
                .withColumn("log_odds", log_odds)
                .drop("effect")
            )
        return scored.withColumn("probability", 1 / (1 + exp(-col("log_odds")))).drop(
            "log_odds"
        )


def voucher_use_propensity(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = datetime.date(2025, 7, 1),
    last_day: datetime.date = datetime.date(2025, 11, 30),
) -> DataFrame:
    """Return the predicted 30-day use probability and actual outcome for carts paid in a period.

    To prevent data leakage from the scoring period, training uses only carts whose 30-day window
    closed before ``first_day``.
    """
    staging = analysis_staging(spark, data_dir)
    journeys = cart_journeys(staging.redemptions, staging.codes, staging.sales)
    label = coalesce(col("wait").between(0, USE_WITHIN_DAYS), lit(False))
    cart_cols = ["cart_id", "voucher_id", "customer_id", "payment_date"]
    carts = materialize(journeys.select(*cart_cols, label.alias("used_in_30_days")))

    is_label_mature = date_add("payment_date", USE_WITHIN_DAYS) < first_day
    model = UsePropensity.fit(carts.filter(is_label_mature), "used_in_30_days")
    scored = model.predict(
        carts.filter(col("payment_date").between(first_day, last_day))
    )
    return scored.select("cart_id", "used_in_30_days", "probability")
