"""Exact column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct
from pyspark.sql.types import DateType, StructField


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts and its date range in a single scan."""

    def build_column_stats(field: StructField) -> Column:
        column = col(field.name)
        is_date = isinstance(field.dataType, DateType)
        null_date = lit(None).cast("date")
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            count_distinct(column).alias("distinct_count"),
            (F.min(column) if is_date else null_date).alias("min_date"),
            (F.max(column) if is_date else null_date).alias("max_date"),
        )

    column_stats = array([build_column_stats(field) for field in df.schema])
    return df.agg(column_stats.alias("columns")).select(inline("columns"))
