"""Test the customer jobs and file delivery audits on synthetic data with hand-computed results.

Customers 1 and 2 share a card and use each other's vouchers. Customer 3 closed their account, and
customer 4 transferred a voucher to 5. The second of three daily store snapshots is malformed.
"""

from datetime import date

import pytest

from perkmart.customers.network import voucher_transfer_rank
from perkmart.jobs import all_jobs
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    collect_rows,
    submit_parametrized_checks,
    write_tables,
)


def day(month: int, day_of_month: int) -> date:
    return date(2025, month, day_of_month)


STORE_COLUMNS = "store_code,brand,store_name,store_type"
TABLES = {
    # payment_date, cart_id, customer_number, customer_id, voucher_id, point_cost
    "voucher_redemption": [
        ("2025-01-01", 1, 901, 1, 7, 100),
        ("2025-01-01", 1, 901, 1, 7, 100),
        ("2025-01-08", 2, 901, 1, 8, 200),
        ("2025-03-01", 3, 902, 1, 7, -50),
        ("2025-01-05", 4, 902, 2, 7, 100),
        ("2025-02-10", 5, 903, 3, 8, 400),
        ("soon", 6, None, 4, 9, 100),
        ("2025-02-11", 7, 904, None, 7, 100),
    ],
    "voucher_codes": [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")],
    # transaction_id, customer_id, date, store_code, ref_no, net, qty, voucher_code, discount
    "voucher_sales": [
        ("T1", 2, "1/11/2025", "S1", 1, 80.0, 1, "A", 10.0),
        ("T1 ", 2, "2025-01-12", "S1", 1, 80.0, 1, "B", 15.0),
        ("T2", 1, "2025-02-01", "S1", 2, 80.0, 1, "D", 10.0),
        ("T3", 5, None, "S1", 3, 80.0, 1, "F", None),
        (None, 3, "2025-03-02", "S1", 4, 80.0, 1, "C", 5.0),
    ],
    "customer_history": [
        (1, 1, "Active", "Yes", "2025-01-08"),
        (2, 1, "Active", "Yes", "2025-01-08"),
        (3, 1, "Active", "No", "1900-01-00"),
        (4, 1, " active", "YES", "2025-02-15"),
        (5, 3, "Closed", "Yes", "2025-03-01"),
    ],
    "inbox_files": [
        (1, day(1, 1), "branch.csv", STORE_COLUMNS),
        (2, day(1, 2), "branch.csv", STORE_COLUMNS),
        (3, day(1, 3), "branch.csv", '\ufeffbrand,"store_code",store_name,store_type'),
        (4, day(1, 3), "points.csv", "card,points,note"),
    ],
    "inbox_lines": [
        (1, 1, "S1,North,Harbour,Mall"),
        (2, 1, "S2,South,Quay,NA"),
        (3, 1, "S2,South,Quay,NA"),
        (4, 2, 'S1,"North,Harbour,Mall'),
        (5, 2, "S1,North,Harbour,Mall,"),
        (6, 2, ""),
        (7, 3, '"North",S1,Harbour,Mall'),
        (8, 3, "South,S2,Quay"),
        (9, 3, 'East,S3,"Pier, upper",Kiosk'),
        (10, 4, "1,10,x"),
        (11, 4, "2,,3"),
        (12, 9, '"'),
    ],
}

EXPECTED = {
    "customer_rfm_scores": [
        (1, day(3, 1), 3, 250, 4, 4, 2),
        (2, day(1, 5), 1, 100, 1, 1, 1),
        (3, day(2, 10), 1, 400, 2, 1, 4),
    ],
    "redeemer_cohort_retention": [
        ("2025-01", 0, 2, 2, 1.0),
        ("2025-01", 1, 2, 0, 0.0),
        ("2025-01", 2, 2, 1, 0.5),
        ("2025-02", 0, 1, 1, 1.0),
        ("2025-02", 1, 1, 0, 0.0),
    ],
    "redemption_streaks": [
        (1, 1, day(1, 1), day(1, 8), 2, 2, 2),
        (1, 2, day(3, 1), day(3, 1), 1, 1, 1),
        (2, 1, day(1, 5), day(1, 5), 1, 1, 1),
        (3, 1, day(2, 10), day(2, 10), 1, 1, 1),
    ],
    "campaign_affinity": [(7, 8, 2, 2, 1, 1.0, 1 / 3)],
    "voucher_transfers": [
        (1, 2, 2, 1, day(1, 11), day(1, 12), True),
        (2, 1, 1, 1, day(2, 1), day(2, 1), True),
        (4, 5, 1, 1, None, None, False),
    ],
    "voucher_sharing_groups": [(1, 1, 2, 1), (2, 1, 2, 1), (4, 4, 2, 1), (5, 4, 2, 1)],
    "customer_identity_resolution": [
        (1, 1, 2, 2),
        (2, 1, 2, 2),
        (3, 3, 1, 1),
        (4, 4, 1, 0),
    ],
    "reminder_audience": [(1, 1, day(3, 1), day(2, 15))],
    "consent_at_redemption": [
        (1, 1, day(1, 1), None, day(1, 8), "consented_later"),
        (1, 1, day(1, 1), None, day(1, 8), "consented_later"),
        (2, 1, day(1, 8), day(1, 8), day(2, 15), "consented_before"),
        (3, 1, day(3, 1), day(2, 15), None, "consented_before"),
        (4, 2, day(1, 5), None, None, "never_consented"),
        (5, 3, day(2, 10), None, day(3, 1), "consented_later"),
        (6, 4, None, None, None, "undated"),
        (7, None, day(2, 11), None, None, "never_consented"),
    ],
    "profile_change_periods": [
        (1, 1, 3, "Active", "Yes", day(1, 8), 2, False),
        (1, 3, 4, "Active", "No", None, 1, False),
        (1, 4, None, " active", "YES", day(2, 15), 1, True),
        (3, 5, None, "Closed", "Yes", day(3, 1), 1, True),
    ],
    "closed_account_erasure": [
        ("customer_history", 1, 4, None, None),
        ("voucher_redemption", 1, 4, 2, 350.0),
        ("voucher_redemption", 2, 1, 1, 100.0),
        ("voucher_redemption", 4, 1, 0, 100.0),
        ("voucher_redemption", None, 2, 1, 500.0),
        ("voucher_sales", 1, 1, None, 10.0),
        ("voucher_sales", 2, 2, None, 25.0),
        ("voucher_sales", 5, 1, None, 0.0),
        ("voucher_sales", None, 1, None, 5.0),
    ],
    "csv_broken_lines": [
        (4, day(1, 2), "branch.csv", 'S1,"North,Harbour,Mall', "bad_quoting", 4, None),
        (5, day(1, 2), "branch.csv", "S1,North,Harbour,Mall,", "too_many_cells", 4, 5),
    ],
    "csv_type_inference": [
        (1, 1, "store_code", 3, 0, "string"),
        (1, 2, "brand", 3, 0, "string"),
        (1, 3, "store_name", 3, 0, "string"),
        (1, 4, "store_type", 3, 2, "string"),
        (2, 1, "store_code", 0, 0, "string"),
        (2, 2, "brand", 0, 0, "string"),
        (2, 3, "store_name", 0, 0, "string"),
        (2, 4, "store_type", 0, 0, "string"),
        (3, 1, "brand", 3, 0, "string"),
        (3, 2, "store_code", 3, 0, "string"),
        (3, 3, "store_name", 3, 0, "string"),
        (3, 4, "store_type", 3, 1, "string"),
        (4, 1, "card", 2, 0, "bigint"),
        (4, 2, "points", 2, 1, "double"),
        (4, 3, "note", 2, 0, "string"),
    ],
    "snapshot_differences": [
        (day(1, 1), "store_branch", None, 3, 0, 0),
        (day(1, 3), "store_branch", day(1, 1), 1, 1, 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        table: [dict(zip(SCHEMAS[table].names, row)) for row in rows]
        for table, rows in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("customers"), **tables)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    jobs = all_jobs()

    def check_job_output(name: str) -> None:
        assert_same_rows(jobs[name](spark.newSession(), data_dir), EXPECTED[name])

    yield from submit_parametrized_checks(request, check_job_output)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[(name,)].result()


def test_transfer_rank_after_one_iteration_and_near_convergence(spark, data_dir):
    base = (0.15 + 0.85 / 4) / 4
    recipient_score = base + 0.85 / 4
    assert_same_rows(
        voucher_transfer_rank(spark, data_dir, iterations=1),
        [
            (1, recipient_score, 1),
            (2, recipient_score, 2),
            (4, base, 0),
            (5, recipient_score, 1),
        ],
    )
    # At convergence, customer 4 has only the base score, and customer 5 (a dangling node) has
    # 1.85 times that to redistribute.
    base = 0.15 / (4 - 0.85 * 1.85)
    scores = [
        row[1] for row in sorted(collect_rows(voucher_transfer_rank(spark, data_dir)))
    ]
    assert scores == pytest.approx(
        [base / 0.15, base / 0.15, base, 1.85 * base], abs=1e-5
    )
