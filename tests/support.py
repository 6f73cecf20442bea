"""Shared test helpers for Spark sessions, test tables, SQL comparisons and fault injection."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from perkmart.schemas import RAW_SCHEMAS, SIDE_SCHEMAS
from perkmart.session import build_session
from perkmart.sources import files

_DECLARED_SCHEMAS = RAW_SCHEMAS | SIDE_SCHEMAS
SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in _DECLARED_SCHEMAS.items()
} | {
    "inbox_files": pa.schema(
        {
            "file_id": pa.int64(),
            "drop_date": pa.date32(),
            "file_name": pa.string(),
            "header": pa.string(),
        }
    ),
    "inbox_lines": pa.schema(
        {"line_id": pa.int64(), "file_id": pa.int64(), "line": pa.string()}
    ),
}
_SQL_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


# Single-threaded query planning dominates on small tables, so run several jobs concurrently.
_MAX_WORKERS = 6


def start_test_session(
    work_dir: Path, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Start a local session whose warehouse and checkpoints go under ``work_dir`` by default."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            **(conf_overrides or {}),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(work_dir / "checkpoints"))
    return spark


def parallel_map(func: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return list(pool.map(func, items))


def submit_parametrized_checks(
    request, check: Callable
) -> Iterator[dict[tuple, Future]]:
    """Run ``check`` concurrently for each selected test that uses the requesting fixture.

    Yields a dict of futures keyed by the tests' parameter values.
    """
    selected_params = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    yield {params: pool.submit(check, *params) for params in selected_params}
    pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


_crashes_left: dict[str, float] = {}
_original_write_note = files.write_note


def _write_note_or_crash(spark: SparkSession, path: str, text: str) -> None:
    root = path.rpartition("/version=")[0]
    if _crashes_left.get(root):
        _crashes_left[root] -= 1
        raise SimulatedCrash(path)
    _original_write_note(spark, path, text)


@contextmanager
def crash_on_publish(root: str, times: float = math.inf) -> Iterator[None]:
    """Make writes to the table at ``root`` crash after writing data files but before publishing."""
    files.write_note = _write_note_or_crash
    _crashes_left[root] = times
    try:
        yield
    finally:
        remaining_crashes = _crashes_left.pop(root)
    assert remaining_crashes in (0, math.inf), "fewer writes crashed than planned"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, or its final adaptive plan once an action has run."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write dict rows to a Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` and return its path; omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if table in SIDE_SCHEMAS and not path.exists():
            continue
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 4) for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates.

    Doubles are compared with a tolerance to allow for floating-point summation error.
    """
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert ``df`` has the schema and rows of ``sql`` over ``data_dir``; return the row count."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SQL_TYPES.get(str(sql_type), str(sql_type)) for sql_type in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types)), (
            df.dtypes,
            result.columns,
            types,
        )
        expected = result.fetchall()
    assert_same_rows(df, expected)
    return len(expected)
