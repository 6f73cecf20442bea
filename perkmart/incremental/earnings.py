"""Voucher earnings, incrementally reallocated per transaction as late sales arrive."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from perkmart.functions.columns import present
from perkmart.functions.money import net_sum, net_total, safe_divide, zero_if_null
from perkmart.operators.allocation import with_group_total
from perkmart.operators.joins import lookup_join, disable_broadcast
from perkmart.plans.fact import usage_status
from perkmart.plans.journeys import analysis_staging
from perkmart.plans.links import RECEIPT_KEYS, aggregate_promos, with_promo
from perkmart.plans.staging import Staging
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources.scratch import resolve_output_dir, temporarily_stored
from perkmart.sources.stored import StoredTable

SHARE_KEY = ["transaction_id", "voucher_code"]


class ReceiptTotals:
    """Promotion totals per receipt, stored so that batches need not rescan the promotion lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark, root, RAW_SCHEMAS["promocode_discount"], found_by="ref_no"
        )

    def derive(self, promo_lines: DataFrame, edition: int) -> None:
        """Aggregate the promotion lines, unless totals for this ``edition`` are already stored."""
        totals = aggregate_promos(promo_lines.dropna(subset=RECEIPT_KEYS))
        lines = totals.selectExpr(
            *RECEIPT_KEYS, "total_promo_discount as promotion_code_discount"
        )
        self.table.derive(lines, edition)

    def weigh(self, sales: DataFrame) -> DataFrame:
        """Add the allocation ``weight`` column to a batch of sales."""
        return with_promo(sales, self.table.read(keys=sales.select(*RECEIPT_KEYS)))


class TransactionShares:
    """Allocated net sales, stored as one row per untrimmed transaction id and voucher code.

    Each row stores the aggregates behind its allocation, so a late sale is merged without rereading
    earlier sales and only the affected transactions are rewritten. ``change`` is the delta in the
    row's allocation from its last write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark,
            root,
            "transaction_id string, voucher_code string, sale_rows bigint, weight double, "
            "weighted_net double, allocated_net_sales double, change double",
            keys=SHARE_KEY,
            found_by="transaction_id",
        )

    def merge(self, sales: DataFrame, batch_id: int) -> None:
        """Merge sales that have a ``weight`` column, skipping already committed batches."""
        if self.table.has_batch(batch_id):
            return
        incoming = sales.select(
            *SHARE_KEY,
            lit(1).alias("sale_rows"),
            "weight",
            (col("weight") * zero_if_null("sales_after_discount")).alias(
                "weighted_net"
            ),
        )
        existing = self.table.read(keys=sales.select("transaction_id"))
        sums = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(*SHARE_KEY)
            .agg(
                F.sum("sale_rows").alias("sale_rows"),
                *(net_sum(name).alias(name) for name in ("weight", "weighted_net")),
                F.sum("allocated_net_sales").alias("before"),
            )
        )
        with temporarily_stored(sums) as sums:
            totals = with_group_total(
                sums, ["transaction_id"], "weight", "total", ["voucher_code"]
            )
            allocated = safe_divide("weighted_net", "total")
            allocation_columns = {
                "allocated_net_sales": allocated,
                "change": net_total(allocated, -col("before")),
            }
            self.table.add(totals.withColumns(allocation_columns), batch_id)

    def touched(self, sales: DataFrame, batch_id: int) -> DataFrame:
        """Return all rows for the transactions in ``sales``, which must be the last merged batch."""
        written = self.table.read_batch(batch_id)
        return (
            self.table.read(keys=sales.select("transaction_id"))
            if written is None
            else written
        )


class VoucherEarnings:
    """Voucher status and allocated net sales, stored as one row per cart and issued code.

    ``staging`` supplies the redemptions, codes and promotions, which must be complete. They are
    read only for the first sales batch. Later batches look up their receipts, transactions and
    codes in the stored tables. After each batch the table matches a full rebuild from all sales
    merged so far.
    """

    def __init__(self, staging: Staging, root: str):
        spark = staging.codes.sparkSession
        self._staging = staging
        self._receipts = ReceiptTotals(spark, f"{root}/receipts")
        self._shares = TransactionShares(spark, f"{root}/shares")
        # Duplicate rows fan out in the fact table. Here each pair is stored once with its row count
        # (copies), and a sale's weight is multiplied by its code's total fact row count (reach).
        self.table = StoredTable(
            spark,
            f"{root}/vouchers",
            "cart_id bigint, voucher_code string, voucher_status string, net_sales double, "
            "copies bigint, reach bigint",
            keys=["cart_id", "voucher_code"],
            found_by="voucher_code",
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("copies", "reach")

    def merge(self, sales: DataFrame, batch_id: int) -> None:
        """Merge staged sales and update every voucher in the affected transactions."""
        if self.table.current() is None:
            self._build(sales, batch_id)
        elif not self.table.has_batch(batch_id):
            self._update(sales, batch_id)

    def _build(self, sales: DataFrame, batch_id: int) -> None:
        staging = self._staging
        self._receipts.derive(staging.promo_lines, edition=batch_id)
        carts = staging.redemptions.groupBy("cart_id").agg(count("*").alias("payments"))
        codes = staging.codes.filter(present("voucher_code"))
        issued = lookup_join(codes, disable_broadcast(carts), "cart_id", "inner")
        pairs = issued.groupBy("cart_id", "voucher_code").agg(
            F.sum("payments").alias("copies")
        )
        with temporarily_stored(pairs) as pairs:
            fanout = pairs.groupBy("voucher_code").agg(F.sum("copies").alias("reach"))
            weighted = with_promo(sales, self._receipts.table.read())
            self._shares.merge(
                _apply_fact_weights(weighted, disable_broadcast(fanout)), batch_id
            )
            defaults = {
                "voucher_status": usage_status(lit(None)),
                "net_sales": lit(0.0),
            }
            # Both sides were just grouped by code and join without a shuffle, so pairs shuffles once.
            deltas = disable_broadcast(
                _aggregate_deltas_by_code(self._shares.table.read())
            )
            deltas_by_code = disable_broadcast(
                fanout.join(deltas, "voucher_code", "left")
            )
            self._revise(pairs.withColumns(defaults), deltas_by_code, batch_id)

    def _update(self, sales: DataFrame, batch_id: int) -> None:
        matched_vouchers = self.table.read(keys=sales.select("voucher_code"))
        fanout = matched_vouchers.select("voucher_code", "reach").distinct()
        with temporarily_stored(
            _apply_fact_weights(self._receipts.weigh(sales), fanout)
        ) as batch:
            self._shares.merge(batch, batch_id)
            affected_shares = self._shares.touched(batch, batch_id)
            with temporarily_stored(
                _aggregate_deltas_by_code(affected_shares)
            ) as deltas:
                vouchers = self.table.read(keys=deltas.select("voucher_code"))
                self._revise(vouchers, deltas, batch_id)

    def _revise(self, vouchers: DataFrame, deltas: DataFrame, batch_id: int) -> None:
        status = when(present("spent"), usage_status("spent"))
        updates = {
            "voucher_status": status.otherwise(col("voucher_status")),
            "net_sales": net_total(
                "net_sales", col("change") * col("copies") / col("reach")
            ),
        }
        self.table.add(
            lookup_join(vouchers, deltas, "voucher_code").withColumns(updates), batch_id
        )


def _apply_fact_weights(weighted_sales: DataFrame, fanout: DataFrame) -> DataFrame:
    """Keep the sales that produce fact rows, multiplying each weight by its fact row count."""
    weight = (col("weight") * col("reach")).alias("weight")
    matched_sales = lookup_join(weighted_sales, fanout, "voucher_code", "inner")
    return matched_sales.select(*SHARE_KEY, "sales_after_discount", weight)


def _aggregate_deltas_by_code(shares: DataFrame) -> DataFrame:
    """Sum allocation deltas per code. ``spent`` is null unless a row has a transaction id."""
    spent = F.max(when(present("transaction_id"), True)).alias("spent")
    return shares.groupBy("voucher_code").agg(spent, F.sum("change").alias("change"))


def late_sales_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2025, 7, 1),
) -> DataFrame:
    """Return each voucher's state from the sales before ``cutoff`` and after merging the rest."""
    staging = analysis_staging(spark, data_dir)
    earnings = VoucherEarnings(staging, resolve_output_dir(spark, None, "earnings"))
    is_on_time = coalesce(col("transaction_date") < cutoff, lit(False))

    earnings.merge(staging.sales.filter(is_on_time), batch_id=0)
    # This reads the first batch's files, which stay in place when the second batch is appended.
    initial = earnings.read().toDF(
        "cart_id", "voucher_code", "first_status", "first_net_sales"
    )
    earnings.merge(staging.sales.filter(~is_on_time), batch_id=1)
    return initial.join(disable_broadcast(earnings.read()), ["cart_id", "voucher_code"])
