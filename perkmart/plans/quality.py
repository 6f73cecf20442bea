"""The four data quality checks that the fact table must pass before its report is exported."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from perkmart.operators.checks import (
    Check,
    CheckResults,
    null_rows,
    find_orphan_values,
    find_duplicate_values,
    run_checks,
)
from perkmart.operators.ordering import COPIES_COLUMN, row_count
from perkmart.plans.fact import FACT_VIEW, fact_columns
from perkmart.plans.links import count_links
from perkmart.plans.staging import Staging
from perkmart.sources.scratch import materialize, resolve_output_dir, create_small_df
from perkmart.sources.stored import StoredTable

CHECKED_COLUMNS = ["redeem_order_id", "redeem_voucher_code", "used_transaction_id"]

# Transaction ids are trimmed in the fact but not in the sales, so an id that only appears with
# whitespace padding fails the relationship check.
FACT_CHECKS = (
    Check("order_id_not_null", "not_null", FACT_VIEW, "redeem_order_id"),
    Check("order_id_unique", "unique", FACT_VIEW, "redeem_order_id"),
    Check(
        "transaction_exists",
        "relationship",
        FACT_VIEW,
        "used_transaction_id",
        "voucher_sales",
        "transaction_id",
    ),
    Check("code_not_null", "not_null", FACT_VIEW, "redeem_voucher_code"),
)


def build_fact_counts(staging: Staging) -> DataFrame:
    """Return the fact's checked columns; ``copies`` counts the fact rows each row represents."""
    return count_links(staging).select(*fact_columns(*CHECKED_COLUMNS), COPIES_COLUMN)


def find_fact_violations(fact: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """Return each check's offending values and their row counts. Pass a materialized ``fact``."""

    def count_nulls_by_order(column: str) -> DataFrame:
        return null_rows(fact, column).groupBy("redeem_order_id").agg(row_count(fact))

    return {
        "order_id_not_null": count_nulls_by_order("redeem_order_id"),
        "order_id_unique": find_duplicate_values(fact, "redeem_order_id"),
        "transaction_exists": find_orphan_values(
            fact, "used_transaction_id", sales, "transaction_id"
        ),
        "code_not_null": count_nulls_by_order("redeem_voucher_code"),
    }


def check_fact(fact: DataFrame, sales: DataFrame) -> CheckResults:
    """Run all four checks on a materialized fact. The result's ``passed`` gates the export."""
    tables = {FACT_VIEW: fact, "voucher_sales": sales}
    return run_checks(
        {check.name: check.violations(tables.get) for check in FACT_CHECKS}
    )


def fact_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's failure count and whether the report may be exported."""
    staging = Staging.read(spark, data_dir)
    results = check_fact(materialize(build_fact_counts(staging)), staging.sales)
    return create_small_df(
        spark,
        [
            (name, count, count == 0, results.passed)
            for name, count in results.failures.items()
        ],
        "check_name string, failures bigint, passed boolean, export_allowed boolean",
    )


def fact_check_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the failures table with each failed check's offending values, and return them."""
    staging = Staging.read(spark, data_dir)
    violations = find_fact_violations(
        materialize(build_fact_counts(staging)), staging.sales
    )
    value = col("value").cast("string").alias("offending_value")
    failure_dfs = (
        df.toDF("value", "fact_rows").select(
            lit(name).alias("check_name"), value, "fact_rows"
        )
        for name, df in violations.items()
    )
    failures = reduce(DataFrame.union, failure_dfs)
    table = StoredTable(
        spark, resolve_output_dir(spark, output_dir, "failures"), failures.schema
    )
    table.replace(failures)
    return table.read()
