"""Cart history from daily snapshots, retaining data that is lost when the raw table is overwritten."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from perkmart.functions.columns import present
from perkmart.functions.money import zero_if_null
from perkmart.operators.latest import latest_per_key
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources.deliveries import Inbox
from perkmart.sources.scratch import resolve_output_dir
from perkmart.sources.stored import StoredTable

# Carts are deduplicated within a snapshot by keeping the record that sorts highest on these columns.
CART_VALUE_COLUMNS = ["point_cost", "voucher_id", "customer_id"]


class CartHistory:
    """One stored row per cart ever seen; a cart missing from a snapshot is marked ``withdrawn``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark,
            root,
            "cart_id bigint, customer_id bigint, voucher_id bigint, point_cost bigint, "
            "first_seen date, last_seen date, updates int, withdrawn boolean",
        )

    def merge(self, redemptions: DataFrame, snapshot_date: datetime.date) -> None:
        """Merge a full daily snapshot, skipping it unless it is newer than the last one merged."""
        carts = redemptions.filter(present("cart_id")).select(
            "cart_id", *CART_VALUE_COLUMNS
        )
        snapshot = latest_per_key(carts, ["cart_id"], CART_VALUE_COLUMNS).select(
            "cart_id", struct(*CART_VALUE_COLUMNS).alias("delivered")
        )
        in_snapshot = present("delivered")
        changed = (
            in_snapshot
            & present("first_seen")
            & (col("delivered") != struct(*CART_VALUE_COLUMNS))
        )

        def update_if_in_snapshot(name: str, value: Column) -> Column:
            return when(in_snapshot, value).otherwise(col(name)).alias(name)

        merged = (
            self.table.read()
            .join(snapshot, "cart_id", "full")
            .select(
                "cart_id",
                *(
                    update_if_in_snapshot(name, col("delivered")[name])
                    for name in CART_VALUE_COLUMNS
                ),
                coalesce("first_seen", lit(snapshot_date)).alias("first_seen"),
                update_if_in_snapshot("last_seen", lit(snapshot_date)),
                (zero_if_null("updates") + changed.cast("int")).alias("updates"),
                (~in_snapshot).alias("withdrawn"),
            )
        )
        self.table.replace(merged, batch_id=snapshot_date.toordinal())


def redemption_snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge every loadable redemption file in the inbox, oldest first, and return the history."""
    inbox = Inbox.read(spark, data_dir)
    history = CartHistory(spark, resolve_output_dir(spark, output_dir, "carts"))
    snapshots = inbox.loadable(
        inbox.files.filter(col("table_name") == "voucher_redemption")
    )
    for file_id, drop_date in (
        snapshots.select("file_id", "drop_date").orderBy("drop_date").collect()
    ):
        snapshot_file = inbox.files.filter(col("file_id") == file_id)
        history.merge(
            inbox.records(snapshot_file, RAW_SCHEMAS["voucher_redemption"]), drop_date
        )
    return history.table.read()
