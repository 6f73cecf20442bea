"""Abuse scores that flag customers and stores with unusually high signal rates for review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log2,
    nullif,
    sqrt,
    struct,
    try_divide,
    unix_date,
    upper,
    when,
)

from perkmart.functions.columns import present
from perkmart.functions.text import trim_key
from perkmart.operators.joins import lookup_join
from perkmart.plans.journeys import analysis_staging, with_trimmed_transaction_id
from perkmart.plans.staging import Staging
from perkmart.sources.raw import read_side_table
from perkmart.sources.scratch import materialize

ABUSE_SIGNALS = ["bought_in_burst", "transferred", "stacked", "spent_again"]
BURST_DAYS, BURST_CARTS = 7, 8
STACKED_CODES_THRESHOLD = 4
# A signal is scored only if it occurs on at least this many of an entity's vouchers.
MIN_SIGNALS = 3
# Z-score of the lower confidence bound that is compared with the baseline rate.
CONFIDENCE_FACTOR = 2.0


def _get_purchased_codes(staging: Staging) -> DataFrame:
    """Return each purchased code with its ``redeemer_id`` and ``bought_in_burst`` flag."""
    carts = materialize(
        staging.redemptions.filter(present("cart_id"))
        .groupBy("cart_id")
        .agg(
            F.min("customer_id").alias("redeemer_id"),
            unix_date(F.min("payment_date")).alias("day"),
        )
    )
    day_keys = ["redeemer_id", "day"]
    burst_window = (
        Window.partitionBy("redeemer_id").orderBy("day").rangeBetween(1 - BURST_DAYS, 0)
    )
    in_burst = (F.sum("count").over(burst_window) >= BURST_CARTS).alias(
        "bought_in_burst"
    )
    bursts = (
        carts.filter(present(*day_keys))
        .groupBy(*day_keys)
        .count()
        .select(*day_keys, in_burst)
    )

    codes = staging.codes.filter(present("voucher_code")).select(
        "cart_id", "voucher_code"
    )
    purchased_codes = lookup_join(
        codes, lookup_join(carts, bursts, day_keys), "cart_id", "inner"
    )
    return purchased_codes.groupBy("voucher_code").agg(
        F.min("redeemer_id").alias("redeemer_id"),
        bool_or("bought_in_burst").alias("bought_in_burst"),
    )


def _deduplicate_code_uses(sales: DataFrame) -> DataFrame:
    """Deduplicate sales to one row per voucher code and transaction."""
    return (
        with_trimmed_transaction_id(sales)
        .filter(present("voucher_code"))
        .groupBy("voucher_code", "transaction_id")
        .agg(
            F.min("customer_id").alias("spender_id"),
            F.min("store_code").alias("store_code"),
        )
    )


def _build_voucher_features(staging: Staging, all_uses: DataFrame) -> DataFrame:
    """Return one row per purchased or spent code; ``spent_again`` is null for unspent codes."""
    reuse_flags = all_uses.groupBy("voucher_code").agg(
        (count("*") > 1).alias("spent_again")
    )
    return materialize(
        _get_purchased_codes(staging).join(reuse_flags, "voucher_code", "full")
    )


def _with_abuse_flags(uses: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Add the :data:`ABUSE_SIGNALS` columns to ``uses``."""
    stacking_flags = uses.groupBy("transaction_id").agg(
        (count("*") >= STACKED_CODES_THRESHOLD).alias("stacked")
    )
    joined = lookup_join(
        lookup_join(uses, stacking_flags, "transaction_id"), vouchers, "voucher_code"
    )
    return joined.withColumn("transferred", F.col("redeemer_id") != F.col("spender_id"))


def _wilson_lower_bound(events: Column, trials: Column) -> Column:
    """Return the Wilson interval's lower bound: near the rate for many trials, near 0 for few."""
    margin = CONFIDENCE_FACTOR * sqrt(
        events * (1 - events / trials) + CONFIDENCE_FACTOR**2 / 4
    )
    return (events + CONFIDENCE_FACTOR**2 / 2 - margin) / (
        trials + CONFIDENCE_FACTOR**2
    )


def _compute_abuse_scores(flagged: DataFrame) -> DataFrame:
    """Compute an abuse score for each customer and store in ``flagged``.

    Each signal contributes the log2 ratio by which its rate's Wilson lower bound exceeds the mean
    rate for that entity kind, so neither volume alone nor one or two anomalous vouchers raise the
    score. A score of 0 means no anomaly, and ``main_sign`` names the largest contribution.
    """

    def build_entity(kind: str, id_col: Column) -> Column:
        return struct(
            lit(kind).alias("entity_kind"), id_col.cast("string").alias("entity_id")
        )

    entities = array(
        build_entity("customer", F.col("redeemer_id")),
        build_entity("customer", nullif("spender_id", "redeemer_id")),
        build_entity("store", F.col("store_code")),
    )
    entity_flags = flagged.select(*ABUSE_SIGNALS, inline(entities))
    entity_counts = materialize(
        entity_flags.filter(present("entity_id"))
        .groupBy("entity_kind", "entity_id")
        .agg(
            count("*").alias("vouchers"),
            *(count_if(signal).alias(signal) for signal in ABUSE_SIGNALS),
        )
    )
    # Use the unweighted mean of rates so that one large reseller cannot dominate the baseline.
    mean_rates = (
        avg(F.col(signal) / F.col("vouchers")).alias(signal) for signal in ABUSE_SIGNALS
    )
    baselines = entity_counts.groupBy("entity_kind").agg(*mean_rates).collect()

    def score_signal(signal: str) -> Column:
        kind = F.col("entity_kind")
        baseline = sum(
            when(kind == row.entity_kind, row[signal]).otherwise(0) for row in baselines
        )
        rate_ratio = try_divide(
            _wilson_lower_bound(F.col(signal), F.col("vouchers")), lit(baseline)
        )
        is_anomalous = (F.col(signal) >= MIN_SIGNALS) & (rate_ratio > 1)
        return when(is_anomalous, log2(rate_ratio)).otherwise(0.0)

    signal_scores = {signal: score_signal(signal) for signal in ABUSE_SIGNALS}
    score = sum(signal_scores.values())
    top_signal = greatest(
        *(
            struct(col.alias("part"), lit(s).alias("sign"))
            for s, col in signal_scores.items()
        )
    )
    return entity_counts.select(
        *entity_counts.columns,
        score.alias("score"),
        when(score > 0, top_signal["sign"]).alias("main_sign"),
    )


def voucher_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer and store by the rate of each abuse signal on their vouchers.

    A voucher is attributed to its redeemer, spender and store. Unused vouchers are included.
    """
    staging = analysis_staging(spark, data_dir)
    uses = materialize(_deduplicate_code_uses(staging.sales))
    vouchers = _build_voucher_features(staging, uses)
    unused = vouchers.filter(~present("spent_again"))
    return _compute_abuse_scores(
        _with_abuse_flags(uses, vouchers).unionByName(unused, allowMissingColumns=True)
    )


def keyed_sale_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and stores on their manually keyed sales only.

    Keyed voucher and store codes are trimmed and uppercased first. A code is reused if it appears
    in any other transaction, scanned or keyed. Sales are attributed to spenders, not redeemers.
    """
    staging = analysis_staging(spark, data_dir)
    normalized_keys = {
        name: upper(trim_key(name)) for name in ("voucher_code", "store_code")
    }
    uses = materialize(
        _deduplicate_code_uses(
            read_side_table(spark, data_dir, "keyed_sales").withColumns(normalized_keys)
        )
    )
    vouchers = _build_voucher_features(
        staging, uses.unionByName(_deduplicate_code_uses(staging.sales))
    )
    return _compute_abuse_scores(
        _with_abuse_flags(uses, vouchers).withColumn("redeemer_id", F.col("spender_id"))
    )
