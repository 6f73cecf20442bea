"""Test the audit and report jobs against hand-calculated results for a small synthetic retail chain.

The codes for carts 1 and 2 are both used in T1. Cart 3's code is used in T2 and reused in T3. Cart 4 has no
matching sale, and cart 5 has no code. T4 has a misspelled code, and T5 has a code with no redemption record.
"""

from datetime import date

import pytest

from perkmart.jobs import all_jobs
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    collect_rows,
    submit_parametrized_checks,
    write_tables,
)

JOBS = all_jobs()
TABLES = {
    # payment_date, cart_id, customer_number, customer_id, voucher_id, point_cost, date_create
    "voucher_redemption": [
        ("2025-01-01", 1, 901, 1, 7, 100, "2025-01-01"),
        ("2025-01-02", 2, 902, 2, 7, 100, "2025-01-02"),
        ("2025-01-03", 3, 901, 1, 8, 200, "2025-02-30"),
        ("2025-01-04", 4, 902, 2, 7, 100, None),
        ("2025-03-01", 5, 903, 3, 9, 300, "soon"),
    ],
    "voucher_codes": [
        (1, "A", "2025-01-11"),
        (2, "B", "2025-01-10"),
        (3, "C", None),
        (4, "D", "2025-01-20"),
        (99, "E", None),
        (99, "E", None),
    ],
    # transaction_id, customer_id, date, store_code, ref_no, net, qty, voucher_code, voucher_discount
    "voucher_sales": [
        ("T1", 1, "1/11/2025", "S1", 1, 800.0, 2, "A", 50.0),
        ("T1", 1, "1/11/2025", "S1", 1, 800.0, 3, "B", 150.0),
        ("T2 ", 1, "2025-02-02", "S2", 2, 90.0, 1, "C", 10.0),
        ("T3", 4, "2025-02-05", "S1", 3, 70.0, 1, "C", 30.0),
        ("T4", None, "2025-02-06", "S9", 4, 60.0, 1, " a", 5.0),
        ("T5", None, None, None, 5, 20.0, 1, "E", 5.0),
    ],
    "promocode_discount": [("S2", 2, 4.0), ("S2", 2, 6.0)],
    "bucket_sales": [
        ("T1", 600.0, 300.0),
        ("T1", 400.0, 100.0),
        ("T2", 100.0, 40.0),
        ("T4", 50.0, 9.0),
    ],
    "customer_history": [
        (1, 1, "Active", "Yes", "2024-12-01"),
        (2, 2, "Active", "No", "1900-01-00"),
    ],
    "voucher_history": [(7, "spring", "Spring"), (8, "summer", "Summer")],
    "store_branch": [
        ("S1", "North", "Harbour", "Mall"),
        ("S2", "South", "Quay", "Street"),
    ],
}


def day(month: int, day_of_month: int, year: int = 2025) -> date:
    return date(year, month, day_of_month)


EXPECTED = {
    "allocation_reconciliation": [
        ("T1", 2, 1000.0, 1000.0, "balanced"),
        ("T2", 1, 100.0, 100.0, "balanced"),
        ("T3", 1, 0.0, 0.0, "balanced"),
    ],
    "date_format_audit": [
        ("voucher_redemption.payment_date", "iso", 5, 1.0, day(1, 1), day(3, 1)),
        ("voucher_redemption.date_create", "iso", 2, 0.4, day(1, 1), day(1, 2)),
        ("voucher_redemption.date_create", "impossible", 1, 0.2, None, None),
        ("voucher_redemption.date_create", "missing", 1, 0.2, None, None),
        ("voucher_redemption.date_create", "other", 1, 0.2, None, None),
        ("voucher_codes.voucher_use_date", "iso", 3, 0.5, day(1, 10), day(1, 20)),
        ("voucher_codes.voucher_use_date", "missing", 3, 0.5, None, None),
        ("voucher_sales.transaction_date", "slash", 2, 2 / 6, day(1, 11), day(1, 11)),
        ("voucher_sales.transaction_date", "iso", 3, 0.5, day(2, 2), day(2, 6)),
        ("voucher_sales.transaction_date", "missing", 1, 1 / 6, None, None),
        (
            "customer_history.consent_date",
            "iso",
            1,
            0.5,
            day(12, 1, 2024),
            day(12, 1, 2024),
        ),
        ("customer_history.consent_date", "placeholder", 1, 0.5, None, None),
    ],
    "double_spent_codes": [("C", 2, 2, 2, day(2, 2), day(2, 5), 10.0)],
    "join_coverage_audit": [
        ("redemption_catalog", 5, 0, 4, 1),
        ("redemption_code", 5, 0, 4, 1),
        ("redemption_profile", 5, 0, 4, 1),
        ("code_sale", 6, 0, 5, 1),
        ("sale_promo", 6, 1, 1, 4),
        ("sale_branch", 6, 1, 4, 1),
        ("sale_basket", 6, 0, 4, 2),
    ],
    "join_key_duplicates": [
        ("voucher_codes.cart_id", "99", 2, 1, "resend"),
        ("voucher_codes.voucher_code", "E", 2, 1, "resend"),
        ("voucher_sales.voucher_code", "C", 2, 2, "conflict"),
    ],
    "receipt_reconciliation": [
        ("T1", 1000.0, 800.0, 200.0, 0.0, "promo_plus_voucher"),
        ("T2", 100.0, 90.0, 10.0, 10.0, "promo_only"),
        ("T3", None, 70.0, 30.0, 0.0, "incomplete"),
        ("T4", 50.0, 60.0, 5.0, 0.0, "net_above_gross"),
        ("T5", None, 20.0, 5.0, 0.0, "incomplete"),
    ],
    "sales_without_redemption": [
        ("T4", "S9", " a", 5.0, "misspelled_code"),
        ("T5", None, "E", 5.0, "unpaid_code"),
    ],
    "transaction_field_conflicts": [("T1", "qty", 2, 0, 2)],
    "transaction_id_spellings": [("T2", 1, 1, 1, 1, False, True)],
    "use_date_mismatches": [
        ("B", "different_day", day(1, 10), day(1, 11), 1),
        ("C", "sale_without_date", None, day(2, 2), None),
        ("D", "dated_without_sale", day(1, 20), None, None),
        ("E", "sale_without_date", None, None, None),
    ],
    "brand_store_type_totals": [
        ("brand_type", "North", "Mall", 3, 2, 870.0, 400.0),
        ("brand_type", "South", "Street", 1, 1, 90.0, 40.0),
        ("brand", "North", None, 3, 2, 870.0, 400.0),
        ("brand", "South", None, 1, 1, 90.0, 40.0),
        ("type", None, "Mall", 3, 2, 870.0, 400.0),
        ("type", None, "Street", 1, 1, 90.0, 40.0),
        ("total", None, None, 4, 3, 960.0, 440.0),
    ],
    "campaign_monthly_performance": [
        (7, "2025-01", 3, 2, 2 / 3, 300, 200.0, 1000.0, 800.0, 400.0, 400.0),
        (8, "2025-01", 2, 2, 1.0, 400, 40.0, 100.0, 160.0, 40.0, 120.0),
        (9, "2025-03", 1, 0, 0.0, 300, 0.0, 0.0, 0.0, 0.0, 0.0),
    ],
    "customer_voucher_value": [
        (1, 3, 3, 1, 500, 360.0, 140.0),
        (2, 2, 1, 1, 200, 600.0, 300.0),
        (3, 1, 0, 0, 300, 0.0, 0.0),
    ],
    "days_to_use_by_campaign": [(7, 0, 2, 9.5, 9, 10, 10), (8, 0, 1, 30.0, 30, 30, 30)],
    "double_counting_gap": [
        ("2025-01", 5, 2100.0, 1100.0, 1760.0, 960.0, 1760 / 960),
        ("2025-03", 1, 0.0, 0.0, 0.0, 0.0, None),
    ],
    "redeem_to_use_matrix": [
        ("2025-01", 4, 0, 2, 1, 0, 0, 0, 1),
        ("2025-03", 1, 0, 0, 0, 0, 0, 0, 1),
    ],
    "store_monthly_performance": [
        ("S1", "2025-01", 2, 1, 1, 800.0, None),
        ("S1", "2025-02", 1, 1, 1, 70.0, 800.0),
        ("S2", "2025-02", 1, 1, 1, 90.0, None),
    ],
    "top_stores_per_campaign": [
        (7, 1, "S1", 2, 1.0),
        (8, 1, "S1", 1, 0.5),
        (8, 2, "S2", 1, 0.5),
    ],
    "unused_voucher_aging": [(7, "31-90", 1, 1, 100), (9, "0-30", 1, 1, 300)],
    "voucher_stacking": [(2, 1, 200.0, 800.0, 800.0), (1, 4, 50.0, 240.0, 60.0)],
    "voucher_usage_curve": [
        (7, 7, 0, 0.0),
        *((7, horizon, 2, 2 / 3) for horizon in (14, 30, 60, 90)),
        *((8, horizon, 0, 0.0) for horizon in (7, 14)),
        *((8, horizon, 1, 1.0) for horizon in (30, 60, 90)),
        *((9, horizon, 0, 0.0) for horizon in (7, 14, 30, 60, 90)),
    ],
    "voucher_vs_plain_baskets": [("voucher", 3, 4, 1150.0, 449.0, 100.0, 701 / 1150)],
}


@pytest.fixture(scope="module")
def chain(tmp_path_factory) -> str:
    records_by_table = {
        table: [dict(zip(SCHEMAS[table].names, row)) for row in rows]
        for table, rows in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("chain"), **records_by_table)


@pytest.fixture(scope="module")
def outcomes(request, spark, chain):
    yield from submit_parametrized_checks(
        request,
        lambda job: assert_same_rows(
            JOBS[job](spark.newSession(), chain), EXPECTED[job]
        ),
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(outcomes, job):
    outcomes[(job,)].result()


def test_daily_activity_includes_inactive_days(spark, chain):
    activity_by_date = {
        row[0]: row[1:]
        for row in collect_rows(JOBS["daily_voucher_activity"](spark, chain))
    }
    assert len(activity_by_date) == 60
    assert [
        activity_by_date[day(1, 4)],
        activity_by_date[day(1, 11)],
        activity_by_date[day(2, 20)],
        activity_by_date[day(3, 1)],
    ] == [
        (1, 0, 100, 4 / 7, 4),
        (0, 2, 0, 0.0, 2),
        (0, 0, 0, 0.0, -1),
        (1, 0, 300, 1 / 7, 0),
    ]


def test_breakage_deduplicates_sales_and_estimates_cost_for_null_campaign(
    spark, tmp_path
):
    """One of two earlier vouchers was used after 10 days, so the newest has a 50% probability of use."""
    payment_dates = {1: "2025-01-01", 2: "2025-01-01", 3: "2025-01-21"}
    sales = [("T1", "2025-01-11", 40.0)] * 2 + [("T2", "2025-01-15", 10.0)]
    sales_columns = ("transaction_id", "transaction_date", "voucher_discount")
    data_dir = write_tables(
        tmp_path,
        voucher_redemption=[
            {"cart_id": cart_id, "payment_date": date_str}
            for cart_id, date_str in payment_dates.items()
        ],
        voucher_codes=[
            {"cart_id": cart_id, "voucher_code": f"C{cart_id}"}
            for cart_id in payment_dates
        ],
        voucher_sales=[
            dict(zip(sales_columns, sale), voucher_code="C1") for sale in sales
        ],
    )
    assert_same_rows(
        JOBS["voucher_breakage"](spark, data_dir), [(None, 2, 0.5, 0.5, 12.5)]
    )
