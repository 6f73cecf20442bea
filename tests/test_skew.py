"""Skew tests: with a third of all rows on one key, no task shuffle-reads all of that key's rows.

AQE thresholds are scaled down to match the data size, and broadcast joins are disabled.
"""

import datetime
import json
import multiprocessing
import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

from perkmart.definitions import build_job_sql
from perkmart.jobs import all_jobs
from perkmart.operators.joins import HOT_KEY_SETTING
from tests.support import (
    assert_matches_sql,
    parallel_map,
    start_test_session,
    write_table,
)

ROWS, FILES = 36_000, 12
HOT_KEY_ROWS = ROWS // 3

# (job, table) pairs. If a table is given, a third of its rows are also duplicates of a single row.
CASES = [
    ("voucher_sales_fact", None),
    ("report_row_order", None),
    ("customer_voucher_value", None),
    ("consent_at_redemption", None),
    ("profile_change_periods", None),
    ("version_rank", None),
    ("mailing_sales_attribution", None),
    ("voucher_sales_fact", "voucher_redemption"),
    ("voucher_sales_fact", "voucher_sales"),
    ("fact_quality_gate", "voucher_redemption"),
    ("fact_check_failures", "voucher_sales"),
    ("check_order_id_present", "voucher_redemption"),
    ("check_order_id_unique", "voucher_redemption"),
    ("check_transaction_exists", "voucher_sales"),
    ("check_code_present", "voucher_redemption"),
    ("report_row_order", "voucher_redemption"),
    ("fact_with_slash_dates", "voucher_redemption"),
    ("consent_at_redemption", "voucher_redemption"),
]

SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Skewed joins must be splittable even when Spark is not allowed to add an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    HOT_KEY_SETTING: "2000",
}


def write_skewed_tables(folder: Path, dup_table: str | None) -> str:
    """Write synthetic tables skewed on customer, date, transaction, receipt and voucher code.

    The hot voucher code falls on different sales rows than the other hot keys.
    """
    rng = random.Random(8)

    def skewed_key(n: int, hot_remainder: int = 0) -> int:
        return 0 if n % 3 == hot_remainder else n

    def date_string(n: int) -> str:
        return f"2025-{n % 12 + 1}-{n % 28 + 1}"

    row_factories = {
        "voucher_redemption": lambda n: {
            "cart_id": n,
            "customer_id": skewed_key(n),
            "voucher_id": skewed_key(n) % 50,
            "payment_date": date_string(skewed_key(n)),
            "point_cost": rng.randrange(10**6),
        },
        "voucher_codes": lambda n: {"cart_id": n, "voucher_code": f"C{n}"},
        "voucher_sales": lambda n: {
            "transaction_id": f"T{skewed_key(n)}",
            "store_code": f"S{skewed_key(n) % 500}",
            "ref_no": skewed_key(n),
            "voucher_code": f"C{skewed_key(n, hot_remainder=1)}",
            "sales_after_discount": rng.randrange(10**6),
            "voucher_discount": rng.randrange(100),
        },
        "promocode_discount": lambda n: {
            "store_code": f"S{skewed_key(n) % 500}",
            "ref_no": skewed_key(n),
            "promotion_code_discount": 1,
        },
        "bucket_sales": lambda n: {
            "transaction_id": f"T{skewed_key(n)}",
            "sales_before_discount": n,
        },
        "basket_headers": lambda n: {
            "transaction_id": f"T{n}",
            "customer_id": skewed_key(n),
            "basket_date": date_string(n),
        },
        "campaign_audience": lambda n: {
            "voucher_id": skewed_key(n, hot_remainder=1) % 5,
            "customer_id": skewed_key(n),
            "start_date": datetime.date(2025, n % 11 + 1, 1),
            "mailed": True,
        },
        "customer_history": lambda n: {
            "customer_history_id": n,
            "customer_id": skewed_key(n),
            "consent": rng.choice(["Yes", "No"]),
            "consent_date": date_string(n),
        },
    }
    for table, make_row in row_factories.items():
        dup_row = make_row(2)
        for part in range(FILES):
            row_ids = range(part * ROWS // FILES, (part + 1) * ROWS // FILES)
            rows = (
                dup_row if table == dup_table and n % 3 == 2 else make_row(n)
                for n in row_ids
            )
            write_table(folder / f"{table}.parquet" / f"{part}.parquet", table, rows)
    small_tables = {
        "voucher_history": [
            {"voucher_id": n, "voucher_name": f"V{n}"} for n in range(50)
        ],
        "store_branch": [
            {"store_code": f"S{n}", "brand": f"B{n % 7}"} for n in range(500)
        ],
        "inbox_files": [],
        "inbox_lines": [],
    }
    for table, rows in small_tables.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def run_with_event_log(folder: Path) -> Path:
    """Verify all cases in a dedicated Spark application and return the path to its event log."""
    jobs = all_jobs()
    dup_tables = {table for _, table in CASES}
    data_dirs = {
        table: write_skewed_tables(folder / f"{table}", table) for table in dup_tables
    }
    (folder / "events").mkdir()
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = start_test_session(folder, SMALL_CLUSTER_CONF | event_log_conf)

    def run_case(case: tuple) -> None:
        name, data_dir = case[0], data_dirs[case[1]]
        spark.sparkContext.setJobGroup(repr(case), "hot keys")
        assert_matches_sql(
            jobs[name](spark.newSession(), data_dir), build_job_sql(name), data_dir
        )

    parallel_map(run_case, CASES)
    spark.stop()
    return next((folder / "events").glob("local-*"))


@pytest.fixture(scope="module")
def largest_shuffle_reads(tmp_path_factory) -> Counter:
    """Return the maximum number of shuffle records read by a single task for each case."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        event_log = pool.submit(
            run_with_event_log, tmp_path_factory.mktemp("skew")
        ).result()
    job_group_by_stage = {}
    max_records_read = Counter()
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerJobStart":
                job_group = event["Properties"].get("spark.jobGroup.id")
                job_group_by_stage |= dict.fromkeys(event["Stage IDs"], job_group)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                job_group = job_group_by_stage[event["Stage ID"]]
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_records_read[job_group] = max(
                    max_records_read[job_group], records_read
                )
    return max_records_read


@pytest.mark.parametrize("case", CASES, ids=repr)
def test_no_task_reads_all_rows_of_a_hot_key(largest_shuffle_reads, case):
    assert 0 < largest_shuffle_reads[repr(case)] < HOT_KEY_ROWS * 0.75
