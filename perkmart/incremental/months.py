"""Redemptions partitioned by month, so late-arriving rows rewrite only the affected partitions."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from perkmart.functions.dates import format_month
from perkmart.functions.money import sum_or_zero
from perkmart.plans.staging import Staging
from perkmart.sources import files
from perkmart.sources.scratch import materialize, resolve_output_dir
from perkmart.sources.stored import VersionedFolder

UNDATED_PARTITION = "undated"


class MonthlyRedemptions:
    """A table partitioned by ``redeem_month`` and then by ``edition``, the version of that month.

    Spark's dynamic partition overwrite replaces partitions one at a time and deletes before it
    moves, so a crash can lose a month. Instead, rewritten months get a new edition, and a single
    manifest commit records the active edition of each month. Stale editions are then removed, so a
    plain Parquet read of the directory returns each row once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log = VersionedFolder(spark, f"{root}/_log")

    def take_in(self, redemptions: DataFrame, batch_id: int) -> None:
        """Append staged rows without deduplicating, skipping already committed batches."""
        current = self._log.current()
        if current and batch_id <= current.notes["batch_id"]:
            return
        month = coalesce(format_month("payment_date"), lit(UNDATED_PARTITION))
        df = incoming = redemptions.withColumn("redeem_month", month)
        affected_months = [
            row.redeem_month
            for row in incoming.select("redeem_month").distinct().collect()
        ]
        if current:
            existing = self._read(current.notes).filter(
                col("redeem_month").isin(affected_months)
            )
            df = incoming.unionByName(existing)

        edition = f"b{batch_id}-{uuid.uuid4().hex}"
        for partition in affected_months:
            files.OwnedFolder(
                self.spark, f"{self.root}/redeem_month={partition}/edition={edition}"
            )
        # Rebalance to avoid small files while still writing very large months in parallel.
        writer = (
            df.hint("rebalance", "redeem_month")
            .withColumn("edition", lit(edition))
            .write
        )
        writer.mode("append").partitionBy("redeem_month", "edition").parquet(self.root)
        editions = (current.notes["editions"] if current else {}) | dict.fromkeys(
            affected_months, edition
        )
        manifest = {
            "batch_id": batch_id,
            "editions": editions,
            "columns": incoming.schema.toDDL(),
        }
        self._log.publish(lambda _: manifest)

        active_suffixes = tuple(
            f"/redeem_month={m}/edition={e}" for m, e in editions.items()
        )
        for path in files.find(self.spark, f"{self.root}/redeem_month=*/edition=*"):
            if not path.endswith(active_suffixes):
                files.delete_or_archive(
                    self.spark, path, f"{self.root}/{files.ARCHIVE_DIR}/{uuid.uuid4()}"
                )

    def read(self) -> DataFrame:
        """Read the stored rows with their ``redeem_month``, which is null for undated rows."""
        current = self._log.current()
        if current is None:
            raise FileNotFoundError(f"nothing has been stored in {self.root}")
        return self._read(current.notes).replace(
            UNDATED_PARTITION, None, "redeem_month"
        )

    def _read(self, manifest: dict) -> DataFrame:
        partition_paths = [
            f"{self.root}/redeem_month={m}/edition={e}"
            for m, e in manifest["editions"].items()
        ]
        reader = self.spark.read.schema(manifest["columns"]).option(
            "basePath", self.root
        )
        return reader.parquet(*partition_paths).drop("edition")


def late_month_rewrite(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2025, 12, 1),
) -> DataFrame:
    """Load the rows created before ``cutoff``, append the late rows, and compare monthly totals."""
    redemptions = Staging.read(spark, data_dir).redemptions
    table = MonthlyRedemptions(spark, resolve_output_dir(spark, None, "months"))
    is_late = coalesce(col("date_create") >= cutoff, lit(False))

    def aggregate_by_month(is_after: bool) -> DataFrame:
        return (
            table.read()
            .groupBy("redeem_month", lit(is_after).alias("after"))
            .agg(count("*").alias("rows"), F.sum("point_cost").alias("points"))
        )

    table.take_in(redemptions.filter(~is_late), batch_id=0)
    totals_before = materialize(aggregate_by_month(is_after=False))
    table.take_in(redemptions.filter(is_late), batch_id=1)

    is_after = col("after")
    comparison = (
        totals_before.union(aggregate_by_month(is_after=True))
        .groupBy("redeem_month")
        .agg(
            sum_or_zero(when(~is_after, col("rows"))).alias("rows_before"),
            sum_or_zero(when(is_after, col("rows"))).alias("rows_after"),
            sum_or_zero(when(is_after, col("points"))).alias("points_after"),
        )
    )
    return comparison.withColumn("rewritten", col("rows_after") > col("rows_before"))
