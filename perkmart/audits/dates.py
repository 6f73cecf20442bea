"""Audits for raw date formats and date mismatches between the loyalty and POS systems."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from perkmart.functions.columns import present
from perkmart.functions.dates import (
    ISO_DATE,
    SLASH_DATE,
    date_format_to_regex,
    parse_date,
)
from perkmart.plans.journeys import analysis_staging, code_uses
from perkmart.schemas import DATE_COLUMNS
from perkmart.sources.raw import read_raw

# Sentinel value that the loyalty system writes for a missing date.
NO_DATE_PLACEHOLDER = "1900-01-00"


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count and date range by column and format. The fact table reads only ``iso``."""
    column_dfs = (
        read_raw(spark, data_dir, table).select(lit(f"{table}.{column}"), column)
        for table, columns in DATE_COLUMNS.items()
        for column in columns
    )
    raw_dates = reduce(DataFrame.union, column_dfs).toDF("column_name", "text")
    # Cardinality is low, so classify each distinct value once instead of once per row.
    value_counts = raw_dates.groupBy("column_name", "text").count()
    text = col("text")
    iso_date = parse_date("text", ISO_DATE)
    slash_date = parse_date("text", SLASH_DATE)
    matches_format = text.rlike(date_format_to_regex(ISO_DATE)) | text.rlike(
        date_format_to_regex(SLASH_DATE)
    )
    format_category = (
        when(text.isNull(), "missing")
        .when(present(iso_date), "iso")
        .when(present(slash_date), "slash")
        .when(text == NO_DATE_PLACEHOLDER, "placeholder")
        .when(matches_format, "impossible")
        .otherwise("other")
    )
    classified = value_counts.withColumns(
        {"shape": format_category, "day": coalesce(iso_date, slash_date)}
    )
    format_stats = classified.groupBy("column_name", "shape").agg(
        F.sum("count").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("column_name")
    )
    return format_stats.select(
        "column_name",
        "shape",
        "row_count",
        share.alias("row_share"),
        "first_date",
        "last_date",
    )


def use_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose use date in the loyalty system differs from the first POS sale date."""
    staging = analysis_staging(spark, data_dir)
    recorded_dates = (
        staging.codes.filter(present("voucher_code"))
        .groupBy("voucher_code")
        .agg(F.min("voucher_use_date").alias("recorded_date"))
    )
    first_sales = code_uses(staging.sales).select(
        "voucher_code", col("first_used").alias("sale_date"), lit(True).alias("sold")
    )
    issue = (
        when(present("recorded_date") & ~present("sold"), "dated_without_sale")
        .when(present("sold") & ~present("recorded_date"), "sale_without_date")
        .when(col("sale_date") != col("recorded_date"), "different_day")
    )
    codes = recorded_dates.join(first_sales, "voucher_code", "left").select(
        "voucher_code",
        issue.alias("issue"),
        "recorded_date",
        "sale_date",
        datediff("sale_date", "recorded_date").alias("day_gap"),
    )
    return codes.filter(present("issue"))
