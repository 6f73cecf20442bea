"""Daily spending per customer, with or without a voucher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from perkmart.functions.dates import try_parse_date
from perkmart.functions.money import sum_or_zero
from perkmart.plans.journeys import with_trimmed_transaction_id
from perkmart.plans.staging import POS_DATE_FORMATS
from perkmart.sources.raw import read_raw, read_side_table


def aggregate_daily_spending(headers: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Count ``baskets`` and sum their ``gross`` sales per ``customer_id`` and ``day``.

    Each basket uses its earliest header that has a customer and a date. A basket without lines
    totals 0. Each customer has at most one row per day, regardless of purchase volume.
    """
    day = try_parse_date("basket_date", POS_DATE_FORMATS).alias("day")
    valid_headers = (
        with_trimmed_transaction_id(headers)
        .select("transaction_id", day, "customer_id")
        .dropna()
    )
    earliest = F.min(struct("day", "customer_id")).alias("first")
    earliest_headers = valid_headers.groupBy("transaction_id").agg(earliest)
    gross = (
        with_trimmed_transaction_id(basket_lines)
        .groupBy("transaction_id")
        .agg(F.sum("sales_before_discount").alias("gross"))
    )
    baskets = earliest_headers.join(gross, "transaction_id", "left").select(
        "first.*", "gross"
    )
    return baskets.groupBy("customer_id", "day").agg(
        count("*").alias("baskets"), sum_or_zero("gross").alias("gross")
    )


def read_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports in ``data_dir`` and apply :func:`aggregate_daily_spending`."""
    headers = read_side_table(spark, data_dir, "basket_headers")
    return aggregate_daily_spending(headers, read_raw(spark, data_dir, "bucket_sales"))
