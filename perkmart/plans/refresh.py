"""The daily job: load, rebuild the fact, validate it, and replace the report if all checks pass."""

import datetime
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perkmart.operators.checks import Check, CheckResults, run_checks
from perkmart.plans.fact import FACT_VIEW, REPORT_ORDER
from perkmart.plans.ingest import LoadOutcome, load_files
from perkmart.plans.quality import FACT_CHECKS
from perkmart.plans.warehouse import Warehouse
from perkmart.retry import NonRetryableError
from perkmart.schemas import MANIFEST, RAW_SCHEMAS
from perkmart.sources.deliveries import Delivery, Inbox
from perkmart.sources.scratch import resolve_output_dir, create_small_df
from perkmart.sources.stored import ReclaimResult

log = logging.getLogger(__name__)


class StaleDeliveryError(NonRetryableError):
    """The delivery predates the warehouse's latest run. Out-of-order runs are not supported."""


@dataclass(frozen=True)
class RefreshSummary:
    """The results of one daily run and the report that is current after it."""

    day: datetime.date
    loads: list[LoadOutcome]
    fact_rows: int
    used_rows: int
    verdict: CheckResults
    report_date: datetime.date | None
    report_rows: int | None
    report_path: str | None
    reclaimed: dict[str, ReclaimResult]

    @property
    def leftovers(self) -> list[str]:
        """Paths of superseded versions that could not be deleted. If any, the run is incomplete."""
        return [path for result in self.reclaimed.values() for path in result.left]


def _parse_optional_date(text: str | None) -> datetime.date | None:
    return datetime.date.fromisoformat(text) if text else None


def refresh(
    delivery: Delivery,
    warehouse: Warehouse,
    sale_date_formats: Sequence[str] = (),
    single_file: bool = False,
    manifest: Mapping[str, str] = MANIFEST,
    checks: Sequence[Check] = FACT_CHECKS,
) -> RefreshSummary:
    """Run the refresh for one day. Reruns are idempotent, even after a crash at any point.

    ``manifest`` maps file names to raw tables. ``checks`` may target the fact or any of those
    tables, and all must pass for the report to be replaced. The fact is materialized once and
    read by both the checks and the export. The views are published even if a check fails.
    Superseded versions are cleaned up last. A concurrent writer, a stale delivery and a check on
    an unknown table are rejected before anything changes.
    """
    known = {None, FACT_VIEW, *RAW_SCHEMAS, *manifest.values()}
    if (
        unknown := {
            name for check in checks for name in (check.table, check.parent_table)
        }
        - known
    ):
        raise ValueError(
            f"no file feeds {', '.join(sorted(unknown))}, so it cannot be checked"
        )
    with warehouse.writing() as run:
        days = run.days()
        if days and delivery.day < days[-1]:
            raise StaleDeliveryError(
                f"{delivery.day} is before {days[-1]}, which has already run"
            )
        return _run_day(delivery, run, sale_date_formats, single_file, manifest, checks)


def _run_day(
    delivery: Delivery,
    warehouse: Warehouse,
    sale_date_formats: Sequence[str],
    single_file: bool,
    manifest: Mapping[str, str],
    checks: Sequence[Check],
) -> RefreshSummary:
    journal = warehouse.journal(delivery.day)
    journal.publish(lambda _: {})

    loads = load_files(delivery, warehouse, manifest)
    staging = warehouse.staging(sale_date_formats)
    counts = warehouse.attempt(
        "building the fact", lambda: warehouse.rebuild_fact(staging)
    ).notes
    fact = warehouse.publish_views(staging)

    def resolve_table(name: str) -> DataFrame:
        if name == FACT_VIEW:
            return fact
        return staging.model(name) if name in RAW_SCHEMAS else warehouse.read_raw(name)

    violations = {check.name: check.violations(resolve_table) for check in checks}
    check_results = warehouse.attempt(
        "checking the fact", lambda: run_checks(violations)
    )
    if check_results.passed:
        report_df = fact.orderBy(REPORT_ORDER)
        day = str(delivery.day)
        warehouse.attempt(
            "exporting",
            lambda: warehouse.report.replace(report_df, single_file, day=day),
        )
    else:
        log.warning(
            "the report of %s is held back: %s", delivery.day, check_results.failures
        )

    report = warehouse.report.current()
    inferred = (
        warehouse.raw_folder(name)
        for name in manifest.values()
        if name not in RAW_SCHEMAS
    )
    record = {
        "tables_loaded": sum(load.status == "loaded" for load in loads),
        "fact_rows": counts["rows"],
        "used_rows": counts["used"],
        **check_results.failures,
        "exported": check_results.passed,
        "report_date": report and report.notes["day"],
        "report_rows": report and warehouse.report.read().count(),
        "inferred": [
            version and version.notes for version in (t.current() for t in inferred)
        ],
    }
    reclaimed = warehouse.reclaim()
    journal.publish(lambda _: record)
    return RefreshSummary(
        day=delivery.day,
        loads=loads,
        fact_rows=counts["rows"],
        used_rows=counts["used"],
        verdict=check_results,
        report_date=_parse_optional_date(record["report_date"]),
        report_rows=record["report_rows"],
        report_path=report and report.path,
        reclaimed=reclaimed,
    )


def _read_run_records(warehouse: Warehouse) -> dict[datetime.date, dict]:
    """Return the journal record of each started day. The record is empty for an unfinished run."""
    entries = {day: warehouse.journal(day).current() for day in warehouse.days()}
    return {day: entry.notes if entry else {} for day, entry in entries.items()}


def pending_deliveries(
    inbox: Inbox, warehouse: Warehouse, manifest: Mapping[str, str] = MANIFEST
) -> Iterator[Delivery]:
    """Return the inbox's deliveries that the warehouse has not finished processing."""
    since = datetime.date.min
    for day, record in _read_run_records(warehouse).items():
        since = day + datetime.timedelta(1 if record else 0)
    return inbox.deliveries(manifest, since)


def run_pending_deliveries(
    inbox: Inbox,
    warehouse: Warehouse,
    manifest: Mapping[str, str] = MANIFEST,
    checks: Sequence[Check] = FACT_CHECKS,
) -> list[dict]:
    """Process the pending deliveries and return the records of all completed runs to date."""
    for delivery in pending_deliveries(inbox, warehouse, manifest):
        refresh(delivery, warehouse, manifest=manifest, checks=checks)
    return [
        {
            **record,
            "drop_date": day,
            "report_date": _parse_optional_date(record["report_date"]),
        }
        for day, record in _read_run_records(warehouse).items()
        if record
    ]


def _run_records_to_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Convert run records to ``schema``, mapping the four default checks to their count columns."""
    column_to_check = {
        "null_order_ids": "order_id_not_null",
        "repeated_order_ids": "order_id_unique",
        "orphan_transactions": "transaction_exists",
        "missing_codes": "code_not_null",
    }
    keys = [
        column_to_check.get(name, name) for name in StructType.fromDDL(schema).names
    ]
    return create_small_df(
        spark, ([record.get(key) for key in keys] for record in records), schema
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for every new delivery and return one summary row per completed day."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    return _run_records_to_df(
        spark,
        run_pending_deliveries(Inbox.read(spark, data_dir), warehouse),
        "drop_date date, tables_loaded bigint, fact_rows bigint, used_rows bigint, "
        "null_order_ids bigint, repeated_order_ids bigint, orphan_transactions bigint, "
        "missing_codes bigint, exported boolean, report_date date, report_rows bigint",
    )


def declared_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job with point balances as a ninth file and an extra check for unpaid codes."""
    manifest = MANIFEST | {"points_balance.csv": "points_balance"}
    unpaid_check = Check(
        "unpaid_codes",
        "relationship",
        "voucher_codes",
        "cart_id",
        "voucher_redemption",
        "cart_id",
    )
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    records = run_pending_deliveries(
        Inbox.read(spark, data_dir), warehouse, manifest, (*FACT_CHECKS, unpaid_check)
    )
    for record in records:
        for metadata in filter(None, record["inferred"]):
            fields = StructType.fromDDL(metadata["schema"])
            types = (field.dataType.simpleString() for field in fields)
            record |= {
                "balance_rows": metadata["rows"],
                "balance_types": ",".join(types),
            }
    return _run_records_to_df(
        spark,
        records,
        "drop_date date, null_order_ids bigint, repeated_order_ids bigint, "
        "orphan_transactions bigint, missing_codes bigint, unpaid_codes bigint, exported boolean, "
        "report_date date, report_rows bigint, balance_rows bigint, balance_types string",
    )
