"""Edge-case and query plan tests for redemption velocity alerts."""

import random

import pytest

from perkmart.definitions import build_job_sql
from perkmart.sources.stored import StoredTable
from perkmart.streaming.redemptions import stream_redemption_velocity_alerts
from tests.support import SCHEMAS, assert_matches_sql, write_table


def make_redemption(customer_id, cart_id, day):
    return {
        "customer_id": customer_id,
        "cart_id": cart_id,
        "payment_date": day and f"2025-1-{day}",
    }


@pytest.fixture
def deliver(session, tmp_path):
    """Provide a function that streams one batch, verifies all alerts and returns their count."""
    source_dir = tmp_path / "voucher_redemption.parquet"
    source_dir.mkdir()
    for table in SCHEMAS.keys() - {"voucher_redemption"}:
        write_table(tmp_path / f"{table}.parquet", table, [])

    def run_batch(rows) -> int:
        write_table(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            "voucher_redemption",
            rows,
        )
        alerts_df = stream_redemption_velocity_alerts(
            session, str(tmp_path), str(tmp_path / "out")
        )
        reference_sql = build_job_sql("stream_redemption_velocity_alerts")
        return assert_matches_sql(alerts_df, reference_sql, str(tmp_path))

    return run_batch


def test_cart_seen_on_multiple_days_counts_once_per_window(deliver, monkeypatch):
    monkeypatch.setattr(StoredTable, "MAX_PARTS", 3)
    rng = random.Random(5)
    choices = [1, 2, 3, None], [None, *range(14)], [None, *range(1, 34)]
    rows = [make_redemption(*map(rng.choice, choices)) for _ in range(260)]
    assert deliver([]) == 0
    alert_counts = [
        deliver(rows[batch_index::3] + rows[:20]) for batch_index in range(3)
    ]
    assert 0 < alert_counts[1] < alert_counts[2]


def test_batch_writes_only_affected_windows(session, deliver, tmp_path):
    assert (
        deliver(
            [
                make_redemption(1, cart_id, day)
                for cart_id in range(8)
                for day in (10, 25)
            ]
        )
        == 14
    )
    assert deliver([make_redemption(1, 8, 31)]) == 14
    latest_version = max((tmp_path / "out" / "table").glob("version=*"))
    assert [
        row.carts for row in session.read.parquet(str(latest_version)).collect()
    ] == [9]


def test_carts_are_not_exploded_per_window_or_broadcast(deliver, written_plans):
    assert deliver([make_redemption(1, cart_id, 10) for cart_id in range(8)]) == 7
    plan_nodes = "".join(written_plans).splitlines()
    generate_nodes = [node for node in plan_nodes if "Generate" in node]
    assert generate_nodes and not any("cart_id" in node for node in generate_nodes)
    assert not any("Broadcast" in node for node in plan_nodes)
