"""Tests for the daily job with concurrent readers and writers, and state left by earlier runs."""

import datetime
import os
import signal
import subprocess
import sys
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from perkmart.__main__ import BUSY, INCOMPLETE, main
from perkmart.customers.consent import reminder_audience
from perkmart.customers.erasure import closed_account_erasure
from perkmart.operators.checks import Check
from perkmart.plans.catalog import Catalog
from perkmart.plans.export import report_export
from perkmart.plans.ingest import load_delivery
from perkmart.plans.refresh import refresh
from perkmart.plans.space import row_counts
from perkmart.plans.warehouse import Warehouse
from perkmart.sources import files, lock
from perkmart.sources.deliveries import Delivery, folder_delivery
from perkmart.sources.lock import LEASE_SETTING, LockHeldError, WriterLock
from perkmart.sources.scratch import create_small_df
from perkmart.sources.stored import GRACE_SETTING, IncompleteCleanupError, StoredTable
from tests.support import collect_rows
from tests.test_refresh import (
    MONDAY,
    VALID_FILES,
    TUESDAY,
    get_file_mtimes,
    write_files,
)

# On the second day, all three vouchers have been used and customer 1's account is closed.
NEXT_FILES = VALID_FILES | {
    "voucher_sales.csv": VALID_FILES["voucher_sales.csv"]
    + "T2,2,2/11/2025,S1,6,90,1,C,10\n",
    "customer.csv": VALID_FILES["customer.csv"] + "2,1,Closed,No,1900-01-00\n",
}

# Subprocess script that completes Monday's refresh, then hangs mid-write during the next run.
HANGING_RUN_SCRIPT = """
import datetime, sys, time
from perkmart.plans.refresh import refresh
from perkmart.plans.warehouse import Warehouse
from perkmart.session import build_session
from perkmart.sources.deliveries import folder_delivery
from perkmart.sources.lock import LEASE_SETTING

spark = build_session("local[2]", {LEASE_SETTING: "4", "spark.sql.shuffle.partitions": "1"})
warehouse = Warehouse(spark, sys.argv[2])
refresh(folder_delivery(spark, sys.argv[1], datetime.date(2025, 3, 3)), warehouse)

def hang(path):
    warehouse.read_raw("voucher_sales").write.mode("append").parquet(path)
    print("hanging", flush=True)
    time.sleep(300)

with warehouse.writing() as run:
    run.raw_folder("voucher_sales").publish(hang)
"""


class SimulatedInterrupt(BaseException):
    """A simulated kill signal that bypasses retry and cleanup handlers."""


def stop(*_):
    raise SimulatedInterrupt


def make_delivery(
    spark, base_dir: Path, day: datetime.date, contents: dict[str, str], **options
) -> Delivery:
    return folder_delivery(
        spark, write_files(base_dir / str(day), contents), day, **options
    )


@pytest.fixture
def named(session, tmp_path) -> tuple[StoredTable, str]:
    """Return a registered table with the single row ``(1,)`` and its catalog name."""
    table = StoredTable(session, str(tmp_path / "a table"), "n int")
    name = f"t{uuid.uuid4().hex}"
    table.register(name)
    assert collect_rows(session.table(name)) == []
    table.replace(create_small_df(session, [(1,)], "n int"))
    return table, name


def test_reader_sees_complete_tables_across_interrupt_and_two_refreshes(
    session, tmp_path
):
    warehouse = Warehouse(session, str(tmp_path / "w"))
    database = f"d{uuid.uuid4().hex}"
    Catalog(session, database, warehouse.root).publish()
    reader = session.newSession()
    done = threading.Event()

    def get_fact_counts() -> list[tuple]:
        query = f"select count(*), count(used_transaction_id) from {database}.voucher_sales_fact"
        return collect_rows(reader.sql(query))

    def poll_sales_counts() -> set[int]:
        counts = set()
        while not done.is_set():
            counts.add(reader.table(f"{database}.stg_voucher_sales").count())
        return counts

    assert get_fact_counts() == [(0, 0)]
    refresh(make_delivery(session, tmp_path, MONDAY, VALID_FILES), warehouse)
    assert get_fact_counts() == [(3, 2)]
    delivery = make_delivery(session, tmp_path, TUESDAY, NEXT_FILES)
    with ThreadPoolExecutor(1) as pool:
        counts_future = pool.submit(poll_sales_counts)
        try:
            with pytest.raises(SimulatedInterrupt):
                refresh(
                    replace(delivery, files={**delivery.files, "branch.csv": stop}),
                    warehouse,
                )
            assert get_fact_counts() == [(3, 3)]
            assert row_counts(warehouse)["voucher_sales"] == (3, 2 + 3)
            summary = refresh(delivery, warehouse)
        finally:
            done.set()
    assert counts_future.result() == {2, 3} and get_fact_counts() == [(3, 3)]

    freed_versions = summary.reclaimed["raw/voucher_sales"].freed
    assert [version.notes["rows"] for version in freed_versions] == [
        2,
        3,
    ] and not summary.leftovers
    assert all(live == stored for live, stored in row_counts(warehouse).values())


def test_catalog_entry_keeps_its_version_until_repointed(session, named, monkeypatch):
    table, name = named
    with monkeypatch.context() as interrupt_patch, pytest.raises(SimulatedInterrupt):
        interrupt_patch.setattr(table.names, "switch", stop)
        table.replace(create_small_df(session, [(2,)], "n int"))
    assert collect_rows(session.table(name).select("n")) == [(1,)]

    with monkeypatch.context() as other_catalog_patch:
        other_catalog_patch.setattr(table.names, "_leads_here", lambda _: False)
        table.replace(create_small_df(session, [(3,)], "n int"))
        assert [Path(path).name for path in table.reclaim().left] == [
            "version=000000001"
        ]
    assert collect_rows(session.table(name).select("n")) == [(1,)]

    assert table.reclaim().left == []
    assert collect_rows(session.table(name).select("n")) == [(3,)]


def test_replace_waits_for_grace_period_and_register_rejects_managed_table_name(
    session, named
):
    table, name = named
    session.conf.set(GRACE_SETTING, "2")
    start_time = time.monotonic()
    table.replace(create_small_df(session, [(2,)], "n int"))
    assert time.monotonic() - start_time > 1.9
    session.range(3).write.saveAsTable(f"{name}_managed")
    with pytest.raises(ValueError, match="is taken"):
        table.register(f"{name}_managed")
    assert session.table(f"{name}_managed").count() == 3


def test_second_writer_is_rejected_without_side_effects(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path / "w"))
    delivery = make_delivery(session, tmp_path, MONDAY, VALID_FILES)
    competing_writers = [
        lambda: refresh(delivery, warehouse),
        lambda: load_delivery(delivery, warehouse),
        lambda: Catalog(session, "refused", warehouse.root).publish(),
        lambda: closed_account_erasure(session, warehouse.root, warehouse.root),
        lambda: warehouse.raw_folder("voucher_sales").publish(stop),
    ]

    def write(path: str) -> dict:
        paths_before = get_file_mtimes(warehouse.root).keys()
        for writer in competing_writers:
            with pytest.raises(LockHeldError):
                writer()
        assert get_file_mtimes(warehouse.root).keys() == paths_before
        return {"writer": "first"}

    with warehouse.writing() as run:
        run.raw_folder("voucher_sales").publish(write)
    assert warehouse.raw_folder("voucher_sales").current().notes == {"writer": "first"}


def test_writer_lock_is_exclusive_under_contention(session, tmp_path):
    lock_holders, holder_counts = [], []

    def contend_for_lock(_) -> None:
        for _ in range(15):
            try:
                with WriterLock(session, str(tmp_path)):
                    lock_holders.append(None)
                    time.sleep(0.02)
                    holder_counts.append(len(lock_holders))
                    lock_holders.pop()
            except LockHeldError:
                time.sleep(uuid.uuid4().int % 100 / 500)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(contend_for_lock, range(4)))
    assert set(holder_counts) == {1} and not list(tmp_path.iterdir())


def test_stalled_writer_loses_lease_and_cannot_publish(session, tmp_path, monkeypatch):
    session.conf.set(LEASE_SETTING, "0.5")
    table = StoredTable(session, str(tmp_path), "n int")
    monkeypatch.setattr(WriterLock, "_keep_alive", lambda _: None)

    def simulate_lock_takeover(_: str) -> dict:
        monkeypatch.setattr(lock, "_held", set())
        table.replace(create_small_df(session, [(2,)], "n int"))
        return {}

    with pytest.raises(LockHeldError, match="no longer holds"):
        table.publish(simulate_lock_takeover)
    assert collect_rows(table.read()) == [(2,)] and table.superseded_paths() == []


def test_replace_preserves_unmanaged_files(session, tmp_path):
    table = StoredTable(session, str(tmp_path), "n int")
    table.replace(create_small_df(session, [(1,)], "n int"))
    (tmp_path / "version=backup").mkdir()
    for path in (
        "readme.txt",
        "version=backup/kept.txt",
        "version=000000001/_remarks.txt",
    ):
        (tmp_path / path).write_text("not the library's")
    table.replace(create_small_df(session, [(2,)], "n int"))
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.txt")
    ) == [
        "_superseded/version=000000001/_remarks.txt",
        "readme.txt",
        "version=backup/kept.txt",
    ]


@pytest.mark.parametrize("export", [report_export, reminder_audience])
def test_overwriting_export_from_another_process_raises_incomplete_cleanup(
    spark, empty, tmp_path, export
):
    write_files(
        tmp_path / "current", {"_PUBLISHED": "{}", "part-00000.csv": "earlier\n"}
    )
    with pytest.raises(IncompleteCleanupError) as exc_info:
        export(spark, empty, str(tmp_path))
    assert exc_info.value.paths == [f"file:{tmp_path}/_superseded/previous"]
    assert not (tmp_path / "current" / "part-00000.csv").exists()


def test_quality_checks_handle_missing_tables_and_columns(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path / "w"))
    manifest = {"points.csv": "points", "voucher_code.csv": "voucher_codes"}
    checks = [
        Check("present", "not_null", "points", "cart.id"),
        Check("once", "unique", "points", "tier"),
        Check("known", "relationship", "points", "cart.id", "voucher_codes", "cart_id"),
        Check(
            "booked", "relationship", "voucher_codes", "cart_id", "points", "cart.id"
        ),
    ]

    def refresh_and_count_failures(
        day: datetime.date, contents: dict[str, str]
    ) -> list[int]:
        delivery = make_delivery(session, tmp_path, day, contents, manifest=manifest)
        return list(
            refresh(
                delivery, warehouse, manifest=manifest, checks=checks
            ).verdict.failures.values()
        )

    assert refresh_and_count_failures(MONDAY, VALID_FILES) == [0, 0, 0, 3]
    assert refresh_and_count_failures(
        TUESDAY, {"points.csv": "cart.id,level\n1,a\nnone,b\n,c\n"}
    ) == [1, 3, 1, 2]
    with pytest.raises(ValueError, match="no file feeds points"):
        refresh(Delivery(TUESDAY, {}), warehouse, checks=checks)


def test_next_run_reports_all_paths_left_by_killed_process(spark, tmp_path, capsys):
    monday_dir = write_files(tmp_path / "monday", VALID_FILES)
    root = tmp_path / "w"
    tuesday_args = ["refresh", write_files(tmp_path / "tuesday", NEXT_FILES), str(root)]
    command = [sys.executable, "-c", HANGING_RUN_SCRIPT, monday_dir, str(root)]
    options = {
        "cwd": Path(__file__).parents[1],
        "env": os.environ | {"TMPDIR": str(tmp_path)},
    }
    with subprocess.Popen(
        command, stdout=subprocess.PIPE, start_new_session=True, **options
    ) as process:
        try:
            assert b"hanging\n" in iter(process.stdout.readline, b"")
            assert main(tuesday_args) == BUSY
        finally:
            os.killpg(process.pid, signal.SIGKILL)

    def list_data_dirs() -> set[str]:
        return {f"file:{part.parent}" for part in root.rglob("part-*")}

    assert main(tuesday_args) == INCOMPLETE
    reported_dirs = {
        line
        for line in capsys.readouterr().err.splitlines()
        if line.startswith("file:")
    }
    warehouse = Warehouse(spark, str(root))
    live_dirs = {
        files.qualify_path(spark, output.current().path)
        for output in warehouse.outputs().values()
    }
    assert (
        reported_dirs == list_data_dirs() - live_dirs
        and len(reported_dirs) == 8 + 2 + 1
    )
    assert main(["leftovers", str(root)]) == 0
    assert set(capsys.readouterr().out.splitlines()) == reported_dirs
    counts = row_counts(warehouse)
    assert (counts["voucher_sales"], counts["report"]) == ((3, 3 + 2 + 2), (3, 3 + 3))

    with pytest.raises(IncompleteCleanupError) as exc_info:
        closed_account_erasure(spark, str(root), str(root))
    tables = {
        part: pq.read_table(part).to_pydict() for part in root.glob("raw/**/part-*")
    }
    unerased_dirs = {
        f"file:{part.parent}"
        for part, data in tables.items()
        if 1 in data.get("customer_id", ())
    }
    assert len(unerased_dirs) == 4 and unerased_dirs == set(exc_info.value.paths)
    # Simulate the owner manually moving the unerased copies out of the warehouse.
    for index, path in enumerate(exc_info.value.paths):
        Path(path.removeprefix("file:")).rename(tmp_path / f"taken-{index}")
    assert (
        closed_account_erasure(spark, str(root), str(root))
        .filter("customer_id = 1")
        .isEmpty()
    )
