"""Tests for incremental table updates across multiple batches, replays and crashes."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from perkmart.customers.erasure import closed_account_erasure
from perkmart.definitions import build_job_sql
from perkmart.incremental.earnings import TransactionShares, VoucherEarnings
from perkmart.incremental.months import MonthlyRedemptions
from perkmart.incremental.profiles import CurrentProfiles
from perkmart.incremental.snapshots import CartHistory
from perkmart.plans.staging import Staging
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources.raw import read_raw
from perkmart.sources.scratch import create_small_df
from perkmart.sources.stored import StoredTable
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    crash_on_publish,
    get_physical_plan,
    write_tables,
)


def test_snapshot_merge_inserts_updates_soft_deletes_and_restores(spark, tmp_path):
    dates = [datetime.date(2025, 1, n) for n in (1, 2, 3)]
    snapshots = [
        [(1, 10, 7, 100), (2, 20, 7, 100), (3, None, None, None), (None, 9, 9, 9)],
        [(1, 10, 7, 100), (1, 10, 7, 200), (3, None, None, None)],
        [(1, None, 7, 200), (2, 20, 7, 100), (4, 40, 7, 100)],
    ]
    history = CartHistory(spark, str(tmp_path))
    for index in (0, 1, 1, 2, 0):
        schema = (
            "cart_id bigint, customer_id bigint, voucher_id bigint, point_cost bigint"
        )
        history.merge(create_small_df(spark, snapshots[index], schema), dates[index])
    assert_same_rows(
        history.table.read(),
        [
            (1, None, 7, 200, dates[0], dates[2], 2, False),
            (2, 20, 7, 100, dates[0], dates[2], 0, False),
            (3, None, None, None, dates[0], dates[1], 0, True),
            (4, 40, 7, 100, dates[2], dates[2], 0, False),
        ],
    )


def test_profile_upsert_keeps_latest_version_regardless_of_batching(
    spark, messy, tmp_path
):
    versions_df = Staging.read(spark, messy).profile_versions
    hash_bucket = pmod(xxhash64(*versions_df.columns), lit(2))
    profiles = CurrentProfiles(spark, str(tmp_path))
    profiles.upsert(versions_df.filter(hash_bucket == 1))
    profiles.upsert(versions_df.filter(hash_bucket == 0))

    reference_sql = build_job_sql("latest_customer_profile")
    expected_sql = f"SELECT * EXCLUDE (versions) FROM ({reference_sql}) WHERE customer_id IS NOT NULL"
    assert_matches_sql(profiles.table.read().drop("writes"), expected_sql, messy)
    assert profiles.changes(versions_df).isEmpty()


def test_profile_upsert_matches_hand_computed_rows(spark, tmp_path):
    consent_date = datetime.date(2025, 1, 1)
    profiles = CurrentProfiles(spark, str(tmp_path))
    batches = [
        [
            (1, 2, "Active", "No", None),
            (2, 5, "Active", "No", None),
            (None, 9, None, "No", None),
        ],
        [
            (1, 3, "Active", "Yes", consent_date),
            (2, 3, "Closed", "No", None),
            (3, None, None, None, None),
        ],
        [
            (1, 3, "Dormant", "Yes", consent_date),
            (1, 1, "Closed", "No", None),
            (2, 5, "Active", "No", None),
        ],
    ]
    for rows in (*batches, batches[1]):
        profiles.upsert(create_small_df(spark, rows, profiles.table.schema[:5]))
    assert_same_rows(
        profiles.table.read(),
        [
            (1, 3, "Dormant", "Yes", consent_date, 3),
            (2, 5, "Active", "No", None, 1),
            (3, *[None] * 4, 1),
        ],
    )


def test_merged_earnings_match_full_rebuild_after_crash_and_replay(
    spark, messy, empty, tmp_path
):
    staging = Staging.read(spark, messy)
    hash_bucket = pmod(xxhash64(*staging.sales.columns), lit(3))
    VoucherEarnings(staging, str(tmp_path)).merge(
        staging.sales.filter(hash_bucket == 0), batch_id=0
    )
    # Use empty staging data, since later batches depend only on the stored tables.
    earnings = VoucherEarnings(Staging.read(spark, empty), str(tmp_path))
    with crash_on_publish(earnings.table.root), pytest.raises(SimulatedCrash):
        earnings.merge(staging.sales.filter(hash_bucket == 1), batch_id=1)
    for batch_id in (1, 2, 2):
        earnings.merge(staging.sales.filter(hash_bucket == batch_id), batch_id)

    reference_sql = build_job_sql("late_sales_merge")
    expected_sql = (
        f"SELECT * EXCLUDE (first_status, first_net_sales) FROM ({reference_sql})"
    )
    assert_matches_sql(earnings.read(), expected_sql, messy)


@pytest.mark.parametrize(("max_parts", "searched"), [(16, False), (1, True)])
def test_affected_shares_lookup_joins_only_after_compaction(
    spark, tmp_path, monkeypatch, max_parts, searched
):
    monkeypatch.setattr(StoredTable, "MAX_PARTS", max_parts)
    shares = TransactionShares(spark, str(tmp_path))
    schema = "transaction_id string, voucher_code string, "
    schema += "sales_after_discount double, weight double"
    initial_rows = [
        ("T1", "A", 100.0, 1.0),
        ("T2", "B", 50.0, 1.0),
        (None, "C", 8.0, 1.0),
    ]
    late_df = create_small_df(
        spark, [("T1", "D", 100.0, 3.0), (None, "E", 8.0, 1.0)], schema
    )
    shares.merge(create_small_df(spark, initial_rows, schema), batch_id=0)
    shares.merge(late_df, batch_id=1)
    affected_df = shares.touched(late_df, batch_id=1).select("voucher_code", "change")
    assert ("Join" in get_physical_plan(affected_df)) == searched
    assert_same_rows(affected_df, [("A", -75.0), ("D", 75.0), ("C", -4.0), ("E", 4.0)])


def test_late_arriving_rows_rewrite_only_affected_month_partitions(spark, tmp_path):
    def make_redemptions(*months):
        rows = [(month and datetime.date(2025, month, 1), 100) for month in months]
        return create_small_df(spark, rows, "payment_date date, point_cost bigint")

    def get_partition_mtimes(month):
        return {
            path: path.stat().st_mtime_ns
            for path in Path(tmp_path, f"redeem_month={month}").rglob("*")
        }

    def count_by_month():
        return table.read().groupBy("redeem_month").count()

    table = MonthlyRedemptions(spark, str(tmp_path))
    table.take_in(make_redemptions(1, 1, 2, None), batch_id=0)
    january_mtimes = get_partition_mtimes("2025-01")

    late_df = make_redemptions(2, 2, 3, None)
    with crash_on_publish(f"{tmp_path}/_log"), pytest.raises(SimulatedCrash):
        table.take_in(late_df, batch_id=1)
    assert_same_rows(count_by_month(), [("2025-01", 2), ("2025-02", 1), (None, 1)])

    table.take_in(late_df, batch_id=1)
    table.take_in(late_df, batch_id=1)
    assert_same_rows(
        count_by_month(), [("2025-01", 2), ("2025-02", 3), ("2025-03", 1), (None, 2)]
    )
    assert january_mtimes and get_partition_mtimes("2025-01") == january_mtimes
    assert spark.read.parquet(str(tmp_path)).count() == 8


def test_interrupted_erasure_completes_on_retry_and_leaves_no_copies(spark, tmp_path):
    statuses = [(1, 1, "Active"), (1, 2, " CLOSED"), (2, 3, "Closed"), (2, 3, None)]
    statuses.append((3, None, "closed"))
    columns = ("customer_id", "customer_history_id", "account_status")
    data_dir = write_tables(
        tmp_path / "in",
        customer_history=[dict(zip(columns, row)) for row in statuses],
        voucher_redemption=[
            {"customer_id": n, "customer_number": 900 + n, "point_cost": 10 * n}
            for n in (1, 1, 2, 4)
        ],
        voucher_sales=[{"customer_id": n, "voucher_discount": 2.5} for n in (3, None)],
    )
    store_dir = tmp_path / "store"
    StoredTable(
        spark, f"{store_dir}/raw/voucher_sales", RAW_SCHEMAS["voucher_sales"]
    ).replace(read_raw(spark, data_dir, "voucher_sales"))
    with crash_on_publish(f"{store_dir}/raw/voucher_sales"), pytest.raises(
        SimulatedCrash
    ):
        closed_account_erasure(spark, data_dir, str(store_dir))
    for _ in range(2):
        assert_same_rows(
            closed_account_erasure(spark, data_dir, str(store_dir)),
            [
                ("customer_history", 2, 2, None, None),
                ("voucher_redemption", None, 2, 0, 20.0),
                ("voucher_redemption", 2, 1, 1, 20.0),
                ("voucher_redemption", 4, 1, 1, 40.0),
                ("voucher_sales", None, 2, None, 5.0),
            ],
        )
    stored_ids = (
        pq.read_table(path)["customer_id"].to_pylist()
        for path in store_dir.rglob("*.parquet")
    )
    assert set().union(*stored_ids) == {None, 2, 4}
