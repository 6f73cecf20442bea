"""Each streaming job matches its batch result after several micro-batches, a restart and a crash."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from perkmart.definitions import build_job_sql
from perkmart.jobs import all_jobs
from perkmart.streaming.feeds import BATCH_BYTES_SETTING
from perkmart.streaming.sales import stream_transaction_allocation
from tests.messy import messy_inbox, messy_raw_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_on_publish,
    submit_parametrized_checks,
    write_table,
)

# Maps each streaming job to the last table it writes in a micro-batch.
LAST_WRITTEN = {
    "stream_daily_redemptions": "table",
    "stream_redemption_velocity_alerts": "table",
    "stream_sales_deduplication": "table",
    "stream_brand_daily_discounts": "table",
    "stream_transaction_allocation": "table",
    "stream_code_usage_matching": "table",
    "stream_consent_counts": "profiles",
    "stream_inbox_load": "tallies",
}
STREAMING_SOURCES = {
    "voucher_redemption",
    "voucher_codes",
    "voucher_sales",
    "customer_history",
    "inbox_lines",
}


def prepare_input_tables(data_dir: Path) -> None:
    """Write the static tables and create an empty directory for each streaming source."""
    for table, rows in (messy_raw_tables() | messy_inbox()).items():
        if table in STREAMING_SOURCES:
            (data_dir / f"{table}.parquet").mkdir(parents=True)
        else:
            write_table(data_dir / f"{table}.parquet", table, rows)


def write_source_batch(data_dir: Path, batch_index: int) -> None:
    """Write a third of each streaming source's rows to a new file."""
    tables = messy_raw_tables() | messy_inbox()
    for table in STREAMING_SOURCES:
        path = data_dir / f"{table}.parquet" / f"{batch_index}.parquet"
        write_table(path, table, tables[table][batch_index::3])


def remove_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after a batch was written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    jobs = all_jobs()

    def check_stream_recovery(name: str) -> None:
        data_dir = root / name / "data"
        output_dir = root / name / "output"
        session = spark.newSession()
        session.conf.set(BATCH_BYTES_SETTING, "1")

        def run_stream():
            return jobs[name](session, str(data_dir), str(output_dir))

        prepare_input_tables(data_dir)
        run_stream().collect()
        write_source_batch(data_dir, 0)
        run_stream()
        remove_last_commit(output_dir)
        write_source_batch(data_dir, 1)
        last_table = str(output_dir / LAST_WRITTEN[name])
        with crash_on_publish(last_table), pytest.raises(StreamingQueryException):
            run_stream()
        write_source_batch(data_dir, 2)
        # The stream recovers from a single failure without raising to the caller.
        with crash_on_publish(last_table, times=1):
            assert_matches_sql(run_stream(), build_job_sql(name), str(data_dir))

    yield from submit_parametrized_checks(request, check_stream_recovery)


@pytest.mark.parametrize("name", LAST_WRITTEN)
def test_stream_resumes_without_data_loss_or_duplicates(outcomes, name):
    outcomes[(name,)].result()


def test_promotion_totals_are_recomputed_only_when_source_changes(spark, tmp_path):
    def add_file(table: str, *rows: dict) -> None:
        table_dir = tmp_path / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        write_table(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table, list(rows)
        )

    def make_promotion(ref_no: int, discount: float) -> dict:
        return {
            "store_code": "S",
            "ref_no": ref_no,
            "promotion_code_discount": discount,
        }

    def process_sale(code: str, ref_no: int):
        sale = {
            "transaction_id": "T",
            "store_code": "S",
            "ref_no": ref_no,
            "voucher_code": code,
        }
        add_file(
            "voucher_sales",
            sale | {"voucher_discount": 1.0, "sales_after_discount": 100.0},
        )
        allocation_df = stream_transaction_allocation(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return allocation_df.select("voucher_code", "weight", "allocated_net_sales")

    def list_totals_versions() -> list[str]:
        return [path.name for path in (tmp_path / "out" / "receipts").glob("version=*")]

    add_file("promocode_discount", make_promotion(1, 1.0), make_promotion(1, 1.0))
    process_sale("a", 1)
    initial_versions = list_totals_versions()
    assert_same_rows(process_sale("b", 2), [("a", 3.0, 75.0), ("b", 1.0, 25.0)])
    assert list_totals_versions() == initial_versions

    add_file("promocode_discount", make_promotion(3, 5.0))
    assert_same_rows(
        process_sale("c", 3), [("a", 3.0, 30.0), ("b", 1.0, 10.0), ("c", 6.0, 60.0)]
    )
    assert (
        len(list_totals_versions()) == 1 and list_totals_versions() != initial_versions
    )
