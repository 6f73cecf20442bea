"""Sources of daily CSV deliveries: a folder, or an inbox that stores all deliveries as tables."""

import datetime
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from perkmart.functions.cells import parse_header
from perkmart.operators.joins import anti_join
from perkmart.schemas import MANIFEST, MULTI_LINE_FILES, RAW_SCHEMAS
from perkmart.sources import files
from perkmart.sources.csv_lines import CsvFile, open_csv, split_lines, cast_cells
from perkmart.sources.raw import export_path
from perkmart.sources.scratch import create_scratch_folder

INBOX_FILES_SCHEMA = "file_id bigint, drop_date date, file_name string, header string"
INBOX_LINES_SCHEMA = "line_id bigint, file_id bigint, line string"


@dataclass(frozen=True)
class Delivery:
    """One day's files, keyed by name and opened lazily on load."""

    day: datetime.date
    files: Mapping[str, Callable[[], CsvFile]]


def folder_delivery(
    spark: SparkSession,
    folder: str,
    day: datetime.date,
    manifest: Mapping[str, str] = MANIFEST,
    multi_line: Collection[str] = MULTI_LINE_FILES,
) -> Delivery:
    """Return the ``manifest`` files in ``folder``. ``multi_line`` files allow newlines in cells."""
    delivered_names = (
        name for name in manifest if files.exists(spark, f"{folder}/{name}")
    )
    return Delivery(
        day,
        {
            name: partial(open_csv, spark, f"{folder}/{name}", name in multi_line)
            for name in delivered_names
        },
    )


def header_position_sql(name_sql: str) -> str:
    """Return SQL for the first 1-based position of ``name_sql`` in ``columns``, null if absent."""
    return f"int(nullif(array_position(columns, {name_sql}), 0))"


def _manifest_lookup_sql(sql_for_table: Callable[[str], str]) -> str:
    """Return SQL mapping ``file_name`` to a value for its target table, or null if unlisted.

    Joining to the manifest would inflate Spark's size estimate and prevent broadcasting ``files``.
    """
    cases = (
        f"when '{name}' then {sql_for_table(table)}" for name, table in MANIFEST.items()
    )
    return f"case file_name {' '.join(cases)} end"


class Inbox:
    """Deliveries stored as two tables: one row per file, and one row per line after the header.

    ``files`` is enriched with the header's ``columns`` and column count, the target ``table_name``
    from the manifest, and ``has_all_columns``: whether the header covers that table's schema.
    """

    def __init__(self, files: DataFrame, lines: DataFrame):
        required_cols_sql = _manifest_lookup_sql(
            lambda table: f"array{tuple(RAW_SCHEMAS[table].names)}"
        )
        headers_df = files.selectExpr(
            "* except (header)", f"{parse_header('header')} as columns"
        )
        self.lines = lines
        self.files = headers_df.selectExpr(
            "*",
            "array_size(columns) as expected_cells",
            f"{_manifest_lookup_sql(repr)} as table_name",
            f"array_size(array_except({required_cols_sql}, columns)) <=> 0 as has_all_columns",
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inbox":
        return cls(
            spark.read.schema(INBOX_FILES_SCHEMA).parquet(
                export_path(data_dir, "inbox_files")
            ),
            spark.read.schema(INBOX_LINES_SCHEMA).parquet(
                export_path(data_dir, "inbox_lines")
            ),
        )

    def split(self, files: DataFrame) -> DataFrame:
        """Return the non-empty lines of ``files`` with ``cells``, ``defect`` and file columns."""
        return split_lines(self.lines.filter("line != ''").join(files, "file_id"))

    def records(self, files: DataFrame, schema: StructType) -> DataFrame:
        """Return the valid records of ``files`` as ``file_id``, ``drop_date`` and typed columns."""
        position_cols = {name: f"_at_{name}" for name in schema.names}
        positions_df = files.selectExpr(
            "*",
            *(
                f"{header_position_sql(repr(name))} as {alias}"
                for name, alias in position_cols.items()
            ),
        )
        valid_df = self.split(positions_df).filter("defect is null")
        return cast_cells(
            valid_df, schema, position_cols, keep=["file_id", "drop_date"]
        )

    def loadable(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to manifest files with all required columns and no malformed lines."""
        complete_df = files.filter("has_all_columns")
        return anti_join(
            complete_df, self.split(complete_df).filter("defect is not null"), "file_id"
        )

    def deliveries(
        self,
        manifest: Mapping[str, str] = MANIFEST,
        since: datetime.date = datetime.date.min,
    ) -> Iterator[Delivery]:
        """Yield a delivery of ``manifest`` files for each day from ``since`` with any arrivals.

        Lines are first partitioned on disk by ``file_id``, so that loading one file does not
        scan all the others.
        """
        spark = self.lines.sparkSession
        # One entry per manifest file and day, plus a null entry for each day with unlisted files.
        manifest_file = when(
            col("file_name").isin(*manifest), struct("file_name", "file_id", "columns")
        )
        in_range_df = self.files.filter(f"drop_date >= date'{since}'")
        entries = (
            in_range_df.select("drop_date", manifest_file.alias("file"))
            .distinct()
            .collect()
        )
        entries.sort(key=lambda entry: entry.drop_date)
        if not entries:
            return

        staging_path = create_scratch_folder(spark, "inbox").path
        file_filter = col("file_id").isin(
            [entry.file.file_id for entry in entries if entry.file]
        )
        lines_df = self.lines.filter(file_filter).select("line", "file_id")
        lines_df.write.mode("append").partitionBy("file_id").parquet(staging_path)
        lines_df = spark.read.schema(lines_df.schema).parquet(staging_path)

        def open_file(file) -> CsvFile:
            return CsvFile([file.columns], lines_df.filter(f"file_id = {file.file_id}"))

        for day, day_entries in groupby(entries, lambda entry: entry.drop_date):
            day_files = (entry.file for entry in day_entries if entry.file)
            yield Delivery(
                day, {file.file_name: partial(open_file, file) for file in day_files}
            )
