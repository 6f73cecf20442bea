"""Command-line interface: ``python -m perkmart {refresh,leftovers,sql,run,list}``."""

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from perkmart.jobs import all_jobs
from perkmart.operators.checks import Check
from perkmart.plans.catalog import Catalog
from perkmart.plans.quality import FACT_CHECKS
from perkmart.plans.refresh import StaleDeliveryError, refresh
from perkmart.plans.staging import POS_DATE_FORMATS
from perkmart.plans.warehouse import Warehouse
from perkmart.schemas import MANIFEST, MULTI_LINE_FILES
from perkmart.session import build_session
from perkmart.sources.deliveries import folder_delivery
from perkmart.sources.lock import LockHeldError
from perkmart.sources.stored import IncompleteCleanupError

# Exit codes, in addition to 0 for success and 2 for invalid arguments.
CHECK_FAILED, INCOMPLETE, BUSY = 1, 3, 4


def _run_refresh(arguments: argparse.Namespace) -> int:
    spark = build_session()
    config = (
        json.loads(Path(arguments.declare).read_text()) if arguments.declare else {}
    )
    manifest = MANIFEST | config.get("files", {})
    multi_line_files = [*MULTI_LINE_FILES, *config.get("multi_line", ())]
    if arguments.database:
        Catalog(spark, arguments.database, arguments.warehouse).publish()
    try:
        summary = refresh(
            folder_delivery(
                spark, arguments.csv_dir, arguments.day, manifest, multi_line_files
            ),
            Warehouse(spark, arguments.warehouse, arguments.retry_delay),
            POS_DATE_FORMATS if arguments.slash_dates else (),
            arguments.single_file,
            manifest,
            [*FACT_CHECKS, *(Check(**check) for check in config.get("checks", ()))],
        )
    except StaleDeliveryError as error:
        print(f"nothing changed: {error}")
        return 0
    for load in summary.loads:
        print(
            f"{load.file_name:24}{load.status:9}{load.table_rows:>12} rows  {load.error or ''}"
        )
    for check, failures in summary.verdict.failures.items():
        print(
            f"{check:24}{'failed' if failures else 'passed':9}{failures:>12} violations"
        )
    print(f"standing report: {summary.report_path or 'none'}")
    if summary.leftovers:
        print(IncompleteCleanupError("the refresh", summary.leftovers), file=sys.stderr)
    if not summary.verdict.passed:
        return CHECK_FAILED
    return INCOMPLETE if summary.leftovers else 0


def _run_leftovers(arguments: argparse.Namespace) -> int:
    for path in Warehouse(build_session(), arguments.warehouse).leftovers():
        print(path)
    return 0


def _run_sql(arguments: argparse.Namespace) -> int:
    spark = build_session()
    Warehouse(spark, arguments.warehouse).publish_views()
    return _show_or_save(spark.sql(arguments.query), arguments.save)


def _run(arguments: argparse.Namespace) -> int:
    job = all_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    defaults = {
        name: p.default for name, p in parameters.items() if p.default is not p.empty
    }
    options = {}
    for setting in arguments.set:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{arguments.job} takes: {', '.join(defaults) or 'nothing'}"
            )
        options[name] = _parse_parameter(raw_value, defaults[name])
    return _show_or_save(
        job(build_session(), arguments.data_dir, **options), arguments.save
    )


def _show_or_save(result: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)
    return 0


def _parse_parameter(raw_value: str, default: object) -> object:
    """Parse ``raw_value`` as the type of the parameter's default value."""
    if isinstance(default, datetime.date):
        return datetime.date.fromisoformat(raw_value)
    if isinstance(default, tuple):
        return tuple(int(part) for part in raw_value.split(","))
    return raw_value if default is None else type(default)(raw_value)


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="perkmart", description="Loyalty voucher analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="run the daily job; exits with 1 if a check fails"
    )
    refresh_parser.add_argument("csv_dir", help="the folder with the day's CSV files")
    refresh_parser.add_argument(
        "warehouse", help="the folder for the raw tables, the fact and the report"
    )
    refresh_parser.add_argument(
        "--day", type=datetime.date.fromisoformat, default=datetime.date.today()
    )
    refresh_parser.add_argument(
        "--slash-dates", action="store_true", help="accept M/D/YYYY sale dates"
    )
    refresh_parser.add_argument(
        "--single-file", action="store_true", help="export one CSV file, not parts"
    )
    refresh_parser.add_argument(
        "--declare", metavar="JSON", help="a file of further files and checks"
    )
    refresh_parser.add_argument(
        "--database", help="keep tables and views under this name in the catalog"
    )
    refresh_parser.add_argument(
        "--retry-delay", type=float, default=300, metavar="SECONDS"
    )
    refresh_parser.set_defaults(command=_run_refresh)

    leftovers_parser = subparsers.add_parser(
        "leftovers", help="list the superseded copies of a warehouse"
    )
    leftovers_parser.add_argument("warehouse")
    leftovers_parser.set_defaults(command=_run_leftovers)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result here as new Parquet"
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the fact and staging views"
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_run_sql)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="a warehouse, or a folder of <table>.parquet exports"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        command=_list_jobs
    )

    arguments = parser.parse_args(argv)
    try:
        return arguments.command(arguments)
    except (LockHeldError, IncompleteCleanupError) as error:
        print(error, file=sys.stderr)
        return BUSY if isinstance(error, LockHeldError) else INCOMPLETE


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    sys.exit(main())
