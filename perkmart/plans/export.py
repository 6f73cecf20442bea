"""Export the marketing report: the full fact table as CSV, sorted by redemption date."""

from pyspark.sql import DataFrame, SparkSession

from perkmart.plans.fact import build_ordered_fact
from perkmart.plans.staging import Staging
from perkmart.sources.csv_report import CsvReport
from perkmart.sources.scratch import resolve_output_dir

KEY_CELLS = [
    "redeem_date",
    "voucher_use_date",
    "redeem_order_id",
    "redeem_promotion_name",
    "redeem_voucher_code",
    "voucher_status",
    "used_transaction_id",
    "used_store_name",
]


def report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the report without running checks, and read key columns back for verification."""
    report = CsvReport(spark, resolve_output_dir(spark, output_dir, "report"))
    report.replace(build_ordered_fact(Staging.read(spark, data_dir)))
    report.require_one_copy()
    report_df = report.read()
    net_sales = report_df["sales_after_discount"].cast("double")
    return report_df.select(*KEY_CELLS, net_sales).fillna("")
