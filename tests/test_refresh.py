"""Test the daily refresh job end to end with CSV files on disk."""

import csv
import datetime
import json
import re
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from perkmart.__main__ import main
from perkmart.plans.fact import FACT_VIEW
from perkmart.plans.ingest import load_delivery
from perkmart.plans.refresh import (
    StaleDeliveryError,
    daily_refresh,
    declared_refresh,
    refresh,
)
from perkmart.plans.totals import basket_totals
from perkmart.plans.warehouse import Warehouse
from perkmart.sources.csv_lines import CsvFile
from perkmart.sources.csv_report import CsvReport
from perkmart.sources.deliveries import Delivery, folder_delivery
from perkmart.sources.scratch import get_scratch_root
from tests.support import assert_same_rows, collect_rows, write_tables

MONDAY = datetime.date(2025, 3, 3)
TUESDAY = datetime.date(2025, 3, 4)

# A synthetic delivery of three vouchers, two of which were used in the same transaction.
VALID_FILES = {
    "voucher_redemption.csv": (
        "payment_date,cart_id,customer_number,customer_id,voucher_id,point_cost,date_create\n"
        "2025-02-09,1,901,1,7,100,2025-02-09\n"
        "2025-02-01,2,902,2,7,100,2025-02-01\n"
        "2025-02-05,3,902,2,7,100,\n"
    ),
    "voucher_code.csv": (
        "voucher_code,cart_id,voucher_use_date\nA,1,2025-02-10\nB,2,2025-02-10\nC,3,NA\n"
    ),
    "voucher_sales.csv": (
        "transaction_id,customer_id,transaction_date,store_code,ref_no,"
        "sales_after_discount,qty,voucher_code,voucher_discount\n"
        "T1,1,2/10/2025,S1,5,800,2,A,50\n"
        "T1,1,2/10/2025,S1,5,800,2,B,150\n"
    ),
    "promocode_discount.csv": "store_code,ref_no,promotion_code_discount\n",
    "bucket_sales.csv": "transaction_id,sales_before_discount,product_cogs\nT1,1000,400\n",
    "customer.csv": (
        "customer_history_id,customer_id,account_status,consent,consent_date\n"
        "1,1,Active,No,1900-01-00\n"
    ),
    "voucher_history.csv": (
        'voucher_id,voucher_name,promotion_name_en\n7,spring,"Spring,\nwhile stocks last"\n'
    ),
    "branch.csv": "store_code,brand,store_name,store_type\nS1,North,Harbour,Mall\n",
}


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text)
    return str(folder)


def report_rows(path: str) -> list[dict]:
    rows = []
    for part in sorted(Path(path.removeprefix("file:")).glob("*.csv")):
        with part.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture(scope="module")
def monday(spark, tmp_path_factory):
    """Run one successful refresh and return the warehouse, delivery and summary."""
    folder = tmp_path_factory.mktemp("refresh")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    delivery = folder_delivery(spark, write_files(folder / "csv", VALID_FILES), MONDAY)
    return warehouse, delivery, refresh(delivery, warehouse)


def test_valid_delivery_exports_sorted_report(monday):
    _, _, summary = monday
    assert {load.status for load in summary.loads} == {"loaded"}
    assert (summary.fact_rows, summary.used_rows, summary.report_rows) == (3, 2, 3)

    rows = report_rows(summary.report_path)
    assert len(rows[0]) == 32
    get_fields = itemgetter(
        "redeem_date", "allocated_sales_after_discount", "voucher_use_date"
    )
    assert list(map(get_fields, rows)) == [
        ("2025-02-01", "600.0", "2025-02-10"),
        ("2025-02-05", "", ""),
        ("2025-02-09", "200.0", "2025-02-10"),
    ]
    assert rows[0]["redeem_promotion_name"] == "Spring,\nwhile stocks last"


def test_jobs_accept_warehouse_root_as_data_dir(spark, monday):
    assert collect_rows(basket_totals(spark, monday[0].root)) == [
        ("T1", 1000.0, 400.0, 1, 0)
    ]


def test_failed_writes_are_retried_and_rerun_is_idempotent(spark, monday, monkeypatch):
    warehouse, delivery, first_run = monday
    failed_steps = []

    def fail_once(step, df, get_current):
        if step in failed_steps:
            assert get_current() == before[step]
            return df
        failed_steps.append(step)
        failure = raise_error(concat(lit("made-up stop "), "id"))
        return df.union(
            spark.range(1).select([failure.cast(dtype) for _, dtype in df.dtypes])
        )

    def flaky_open():
        file = delivery.files["voucher_code.csv"]()
        return CsvFile(
            file.headers, fail_once("load", file.lines, codes_folder.current)
        )

    def flaky_replace(report, df, *args, **kwargs):
        return original_replace(
            report, fail_once("export", df, report.current), *args, **kwargs
        )

    codes_folder = warehouse.raw_folder("voucher_codes")
    original_replace = CsvReport.replace
    before = {"load": codes_folder.current(), "export": warehouse.report.current()}
    monkeypatch.setattr(CsvReport, "replace", flaky_replace)
    rerun = refresh(
        Delivery(MONDAY, {**delivery.files, "voucher_code.csv": flaky_open}), warehouse
    )

    assert failed_steps == ["load", "export"]
    assert rerun.loads == first_run.loads
    assert report_rows(rerun.report_path) == report_rows(first_run.report_path)


def test_failed_loads_preserve_tables_and_failed_check_preserves_report(
    spark, monday, tmp_path
):
    warehouse, _, _ = monday
    previous_report = warehouse.report.current()
    files = {
        "voucher_redemption.csv": VALID_FILES["voucher_redemption.csv"]
        + "2025-02-11,3,902,2,7,100,\n",
        "bucket_sales.csv": VALID_FILES["bucket_sales.csv"] + "T2,1,2,3\n",
        "branch.csv": "store,brand,store_name,store_type\nS2,South,Quay,Mall\n",
        "unlisted.csv": '"never read',
    }
    summary = refresh(
        folder_delivery(spark, write_files(tmp_path / "csv", files), TUESDAY), warehouse
    )

    loads = {
        load.file_name: (load.status, load.table_rows, load.data_date, load.error)
        for load in summary.loads
    }
    assert loads["voucher_redemption.csv"] == ("loaded", 4, TUESDAY, None)
    assert loads["bucket_sales.csv"] == ("failed", 1, MONDAY, "1 of 2 lines are broken")
    assert loads["branch.csv"] == ("failed", 1, MONDAY, "the header lacks store_code")
    assert loads["customer.csv"] == ("missing", 1, MONDAY, None)

    assert summary.verdict.failures["order_id_unique"] == 1
    assert (
        warehouse.report.current() == previous_report and summary.report_date == MONDAY
    )
    assert (
        spark.table(FACT_VIEW).count()
        == spark.table("staged_voucher_redemption").count()
        == 4
    )


def get_file_mtimes(root: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}


def test_stale_delivery_is_rejected_without_modifying_warehouse(spark, monday):
    warehouse, delivery, _ = monday
    before = get_file_mtimes(warehouse.root)
    with pytest.raises(StaleDeliveryError):
        refresh(Delivery(MONDAY - datetime.timedelta(1), delivery.files), warehouse)
    stale_loads = load_delivery(Delivery(datetime.date.min, delivery.files), warehouse)
    assert {load.status for load in stale_loads} == {"skipped"}
    assert get_file_mtimes(warehouse.root) == before


def test_extra_file_schema_is_inferred_and_extra_check_blocks_export(spark, tmp_path):
    monday = {
        name: text.replace(",\nwhile", " while") for name, text in VALID_FILES.items()
    }
    orphans = monday["voucher_code.csv"] + "D,4,\nE,4,\nF,,\n"
    tuesday = {
        "voucher_code.csv": orphans,
        "points_balance.csv": "id,points,tier\n1,NA,a\n2,5,b",
    }
    batches = {MONDAY: monday, TUESDAY: tuesday}
    delivered = [
        (day, *file) for day, batch in batches.items() for file in batch.items()
    ]
    files, lines = [], []
    for file_id, (day, name, text) in enumerate(delivered):
        header, *data_lines = text.splitlines()
        files.append(
            {"file_id": file_id, "drop_date": day, "file_name": name, "header": header}
        )
        for line in data_lines:
            lines.append({"line_id": len(lines), "file_id": file_id, "line": line})
    inbox = write_tables(tmp_path / "in", inbox_files=files, inbox_lines=lines)
    output = f"{tmp_path}/out"
    scratch = get_scratch_root(spark).removeprefix("file:")

    expected = [
        (MONDAY, 0, 0, 0, 0, 0, True, MONDAY, 3, None, None),
        (TUESDAY, 0, 0, 0, 0, 2, False, MONDAY, 3, 2, "bigint,double,string"),
    ]
    assert collect_rows(declared_refresh(spark, inbox, output)) == expected
    before = get_file_mtimes(output), get_file_mtimes(scratch).keys()
    assert collect_rows(declared_refresh(spark, inbox, output)) == expected
    assert daily_refresh(spark, inbox, output).count() == 2
    assert before == (get_file_mtimes(output), get_file_mtimes(scratch).keys())
    assert len(report_rows(f"{output}/report/current")) == 3


def test_cli_accepts_job_config_and_persists_catalog_views(spark, tmp_path, capsys):
    folder = write_files(
        tmp_path / "csv", VALID_FILES | {"tiers.csv": 'tier\n"a\nb"\n"a\nb"\n'}
    )
    check = {
        "name": "tier_unique",
        "kind": "unique",
        "table": "tiers",
        "column": "tier",
    }
    config = {
        "files": {"tiers.csv": "tiers"},
        "multi_line": ["tiers.csv"],
        "checks": [check],
    }
    (tmp_path / "job.json").write_text(json.dumps(config))
    options = ["--declare", str(tmp_path / "job.json"), "--database", "declared"]
    assert main(["refresh", folder, str(tmp_path / "warehouse"), *options]) == 1
    assert re.search(r"tier_unique +failed +1 ", capsys.readouterr().out)
    assert spark.newSession().table(f"declared.{FACT_VIEW}").count() == 3


def test_schema_is_inferred_when_not_declared(spark, tmp_path):
    manifest = {"points.csv": "points"}
    folder = write_files(
        tmp_path / "csv",
        {"points.csv": "id,earn.rate,rows,defect\n1,0.5,2,a\n2,NA,3,b\n"},
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    (load,) = load_delivery(
        folder_delivery(spark, folder, MONDAY, manifest), warehouse, manifest
    )

    assert (load.status, load.table_rows, load.null_cells) == ("loaded", 2, 1)
    stored_df = spark.read.parquet(warehouse.raw_folder("points").current().path)
    assert stored_df.dtypes == [
        ("id", "bigint"),
        ("earn.rate", "double"),
        ("rows", "bigint"),
        ("defect", "string"),
    ]
    assert_same_rows(stored_df, [(1, 0.5, 2, "a"), (2, None, 3, "b")])


def test_cli_refresh_sql_and_run_commands(spark, tmp_path, capsys):
    folder = write_files(tmp_path / "csv", VALID_FILES)
    warehouse = str(tmp_path / "warehouse")
    assert main(["refresh", folder, warehouse, "--slash-dates", "--single-file"]) == 0
    path = capsys.readouterr().out.splitlines()[-1].removeprefix("standing report: ")
    assert [row["used_date"] for row in report_rows(path)] == [
        "2025-02-10",
        "",
        "2025-02-10",
    ]

    for view in (FACT_VIEW, "staged_voucher_sales"):
        spark.catalog.dropTempView(view)
    query = f"""select sum(allocated_product_cogs), max(transaction_date)
        from {FACT_VIEW} join staged_voucher_sales on voucher_code = redeem_voucher_code"""
    assert main(["sql", warehouse, query]) == 0
    assert re.search(r"400\.0\| +2025-02-10", capsys.readouterr().out)

    output_path = str(tmp_path / "streaks")
    assert (
        main(
            [
                "run",
                "redemption_streaks",
                warehouse,
                "--set",
                "max_gap_days=3",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3
