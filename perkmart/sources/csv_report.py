"""Spreadsheet-compatible CSV reports that atomically replace the previous version."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, struct, to_csv
from pyspark.sql.types import StringType, StructField, StructType

from perkmart.functions.cells import format_cell
from perkmart.sources.files import OwnedFolder
from perkmart.sources.stored import FixedFolder, Version

SINGLE_FILE = "report.csv"

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_cells(rows: DataFrame) -> DataFrame:
    """Format every column as a string for report output."""
    positional_df = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    format_exprs = (
        format_cell(f"_{i}", field.dataType) for i, field in enumerate(rows.schema)
    )
    return positional_df.selectExpr(*format_exprs).toDF(*rows.columns)


def read_cells(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Read report files as string columns, converting empty cells to null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.options(**_CSV_OPTIONS, header=True, multiLine=True)
    return reader.csv(paths, schema).replace("", None)


def _write_single_file(df: DataFrame, path: str) -> None:
    """Write part files in parallel, then concatenate them under a single header."""
    spark = df.sparkSession
    header_struct = struct(*map(lit, df.columns))
    parts_folder = OwnedFolder(spark, f"{path}/_parts")
    df.write.mode("append").options(**_CSV_OPTIONS).csv(parts_folder.path)
    header = (
        spark.sql("values (0)").select(to_csv(header_struct, _CSV_OPTIONS)).first()[0]
    )
    parts_folder.join_parts(f"{path}/{SINGLE_FILE}", head=f"{header}\n")


class CsvReport(FixedFolder):
    """A report stored as CSV part files, each with a header, whose names sort in row order."""

    def replace(
        self, rows: DataFrame, single_file: bool = False, **metadata
    ) -> Version:
        """Publish ``rows`` in order as part files, or as ``report.csv`` if ``single_file``."""

        def write(path: str) -> dict:
            observation = Observation()
            formatted_df = format_cells(rows).observe(
                observation, count("*").alias("rows")
            )
            if single_file:
                _write_single_file(formatted_df, path)
            else:
                formatted_df.write.mode("append").options(
                    **_CSV_OPTIONS, header=True
                ).csv(path)
            return {**metadata, **observation.get, "columns": rows.columns}

        return self.publish(write)

    def read(self) -> DataFrame:
        """Read the current report as string columns, converting empty cells to null."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no report has been published in {self.root}")
        return read_cells(self.spark, [current.path], current.notes["columns"])
