"""Imputation of missing cost of goods sold (COGS), which the fact table would otherwise treat as 0.

Basket lines have no product ID, but price is usually a good proxy, and the cost-to-price ratio
falls as price rises. The ratio is therefore estimated per price and smoothed toward its price band.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, greatest, lit, log

from perkmart.functions.columns import present
from perkmart.functions.text import trim_key
from perkmart.operators.joins import lookup_join
from perkmart.plans.staging import Staging
from perkmart.sources.scratch import materialize

PRICE_COLUMN = "sales_before_discount"
# Adjacent price bands differ by about 18 percent.
BANDS_PER_LOG_UNIT = 6
# Prior weight: a band or price needs more lines than this to outweigh its parent level.
PRIOR_LINES = 2


def _smoothed_cost_ratio(prior: Column) -> Column:
    observed_ratio = col("cost") / col("sales")
    return (col("lines") * observed_ratio + PRIOR_LINES * prior) / (
        col("lines") + PRIOR_LINES
    )


def estimate_costs(training: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``estimated_cogs`` to ``lines``, fitted on ``training``. All prices must be positive."""
    band = floor(log(PRICE_COLUMN) * BANDS_PER_LOG_UNIT).alias("band")
    price_totals = materialize(
        training.groupBy(PRICE_COLUMN).agg(
            count("*").alias("lines"),
            F.sum(PRICE_COLUMN).alias("sales"),
            F.sum("product_cogs").alias("cost"),
        )
    )
    global_ratio = lit(
        price_totals.agg(F.sum("cost") / F.sum("sales")).first()[0] or 0.0
    )
    band_totals = price_totals.groupBy(band).agg(
        *(F.sum(name).alias(name) for name in ("lines", "sales", "cost"))
    )
    band_ratios = band_totals.select(
        "band", _smoothed_cost_ratio(global_ratio).alias("band_ratio")
    )
    price_ratios = lookup_join(
        price_totals.select("*", band), band_ratios, "band"
    ).select(PRICE_COLUMN, _smoothed_cost_ratio(col("band_ratio")).alias("price_ratio"))
    joined = lookup_join(
        lookup_join(lines.select("*", band), price_ratios, PRICE_COLUMN),
        band_ratios,
        "band",
    )
    ratio = greatest(coalesce("price_ratio", "band_ratio", global_ratio), lit(0.0))
    return joined.select(
        *lines.columns, (col(PRICE_COLUMN) * ratio).alias("estimated_cogs")
    )


def missing_cogs_estimates(
    spark: SparkSession, data_dir: str, holdout_ending: str = "0"
) -> DataFrame:
    """Estimate COGS for sold lines where it is missing, and for a holdout set to measure error.

    The holdout is split by transaction and contains those whose ID ends in ``holdout_ending``.
    """
    sold_lines = Staging.read(spark, data_dir).basket_lines.filter(
        col(PRICE_COLUMN) > 0
    )
    is_holdout = coalesce(
        trim_key("transaction_id").endswith(holdout_ending), lit(False)
    )
    lines = sold_lines.withColumn("held_out", present("product_cogs") & is_holdout)
    is_training = present("product_cogs") & ~col("held_out")
    return estimate_costs(lines.filter(is_training), lines.filter(~is_training))
