"""Read CSV files as headers and a DataFrame of lines, then parse typed rows by column name."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from perkmart.functions import cells
from perkmart.sources.csv_records import (
    InvalidFileError,
    find_header,
    assemble_multiline_records,
    strip_carriage_return,
)
from perkmart.sources.scratch import create_small_df
from perkmart.sources.text_files import TextFiles

_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType()}
_MAX_CONCURRENT_FILES = 16


def split_lines(lines: DataFrame, expected_cells: str = "expected_cells") -> DataFrame:
    """Split each ``line`` into ``cells`` and add its parse error as ``defect`` (null if valid)."""
    tokenized = lines.selectExpr("*", f"{cells.split_fields('line')} as cells")
    return tokenized.selectExpr(
        "*", f"{cells.get_parse_error('cells', expected_cells)} as defect"
    )


def cast_cells(
    lines: DataFrame,
    schema: StructType,
    positions: Mapping[str, str | int],
    keep: Sequence[str],
) -> DataFrame:
    """Extract the ``cells`` at the 1-based ``positions`` and cast them to ``schema``.

    A position is an integer or a SQL expression. A null or out-of-range
    position yields null.
    """
    cell_exprs = {
        name: f"try_element_at(cells, {positions[name]})" for name in schema.names
    }
    unquote_exprs = [
        f"{cells.unquote(expr)} as {name}" for name, expr in cell_exprs.items()
    ]
    cast_exprs = [
        f"{cells.parse_cell(field.name, field.dataType)} as {field.name}"
        for field in schema
    ]
    return lines.selectExpr(*keep, *unquote_exprs).selectExpr(*keep, *cast_exprs)


def cell_counts(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count total, non-null, integer and numeric cells per key and ``position``."""
    exploded = records.selectExpr(*keys, "posexplode(cells) as (index, cell)")
    unquoted = exploded.selectExpr(
        *keys, "index + 1 as position", f"{cells.unquote('cell')} as text"
    )
    return unquoted.groupBy(*keys, "position").agg(
        count("*").alias("cells"),
        count(F.expr(cells.parse_cell("text", StringType()))).alias("filled"),
        count(F.expr(cells.parse_cell("text", LongType()))).alias("integers"),
        count_if(F.expr(cells.is_number("text"))).alias("numbers"),
    )


@dataclass(frozen=True)
class CsvFile:
    """The distinct headers (None if misquoted) and data lines of a CSV file or directory.

    If part files have different headers, each line's ``header`` column indexes into ``headers``.
    """

    headers: list[list[str] | None]
    lines: DataFrame

    def records(
        self, schema: StructType, observation: Observation | None = None
    ) -> DataFrame:
        """Parse the columns of ``schema`` by header name. A malformed line fails the reading job.

        With an ``observation``, malformed lines are dropped instead, and the ``lines``,
        ``broken`` and ``null_cells`` counts are collected as observed metrics.
        """
        headers = self._usable_headers()
        missing_columns = [
            name
            for name in schema.names
            if any(name not in header for header in headers)
        ]
        if missing_columns:
            raise InvalidFileError(f"the header lacks {', '.join(missing_columns)}")
        # Header names can be arbitrary text, so use positional column names until the final rename.
        positional_schema = StructType(
            [StructField(f"_{i}", f.dataType) for i, f in enumerate(schema)]
        )
        positions = {
            f"_{i}": self._by_header([header.index(name) + 1 for header in headers])
            for i, name in enumerate(schema.names)
        }
        parsed_rows = cast_cells(
            self._split(), positional_schema, positions, keep=["defect"]
        )
        if observation is None:
            valid_rows = parsed_rows.filter(
                "defect is null or raise_error('broken CSV line: ' || defect)"
            )
        else:
            null_cells = " + ".join(
                f"count_if({name} is null)" for name in positional_schema.names
            )
            metrics = [
                "count(*) as lines",
                "count(defect) as broken",
                f"{null_cells} as null_cells",
            ]
            valid_rows = parsed_rows.observe(observation, *map(F.expr, metrics)).filter(
                "defect is null"
            )
        return valid_rows.drop("defect").toDF(*schema.names)

    def infer_schema(self) -> StructType:
        """Infer column types from all valid records, for a file without a declared schema."""
        headers = self._usable_headers()
        names = list(dict.fromkeys(headers[0]))
        if any(set(header) != set(names) for header in headers):
            raise InvalidFileError("the parts have different columns")
        position_exprs = (
            self._by_header([header.index(name) + 1 for header in headers])
            for name in names
        )
        cells_sql = ", ".join(
            f"coalesce(try_element_at(cells, {expr}), '')" for expr in position_exprs
        )
        records = (
            self._split()
            .filter("defect is null")
            .selectExpr(f"array({cells_sql}) as cells")
        )
        type_expr = cells.inferred_type("cells", "filled", "integers", "numbers")
        type_names = dict(
            cell_counts(records).selectExpr("position", type_expr).collect()
        )
        types = (
            _TYPES[type_names.get(position, "string")]
            for position in range(1, len(names) + 1)
        )
        return StructType(list(map(StructField, names, types)))

    def _by_header(self, values: list[int]) -> str:
        """Build a SQL expression that selects from ``values`` by each line's header index."""
        return (
            str(values[0]) if len(set(values)) == 1 else f"array{tuple(values)}[header]"
        )

    def _split(self) -> DataFrame:
        expected_cells = self._by_header([len(header) for header in self.headers])
        return split_lines(self.lines.filter("line != ''"), expected_cells)

    def _usable_headers(self) -> list[list[str]]:
        if not self.headers or None in self.headers:
            raise InvalidFileError("the header is missing or misquoted")
        return [
            [name or f"_c{index}" for index, name in enumerate(header)]
            for header in self.headers
        ]


def open_csv(spark: SparkSession, path: str, multi_line: bool = False) -> CsvFile:
    """Open a CSV file or a directory of part files, each parsed using its own header.

    File size, name, compression, line endings and leading blank lines do not affect the result.
    Line breaks in quoted fields require ``multi_line``, which shuffles the text twice;
    otherwise such lines are treated as malformed.
    """
    source = TextFiles(spark, path)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        file_headers = [
            *filter(
                None,
                pool.map(lambda p: find_header(spark, p, multi_line), source.paths()),
            )
        ]
    header_indexes = {
        line: i
        for i, line in enumerate(sorted({header.line for header in file_headers}))
    }
    header_lines = create_small_df(spark, zip(header_indexes), "line string")
    headers = [
        row[0] for row in header_lines.selectExpr(cells.parse_header("line")).collect()
    ]

    def with_per_file_column(
        lines: DataFrame, name: str, values: list[int]
    ) -> DataFrame:
        """Add a column with one value per file, using a join only if the values differ."""
        if len(set(values)) < 2:
            return lines.withColumn(name, lit(max(values, default=0)))
        file_values = zip((header.file for header in file_headers), values)
        return lines.join(
            create_small_df(spark, file_values, f"file string, {name} long"), "file"
        )

    paths = [header.file for header in file_headers]
    lines = source.lines(paths)
    lines = with_per_file_column(
        lines, "header_end", [header.end for header in file_headers]
    )
    lines = lines.filter("offset >= header_end").drop("header_end")
    records = (
        assemble_multiline_records(lines, source.text_bytes(paths))
        if multi_line
        else lines
    )
    records = strip_carriage_return(records)
    records = with_per_file_column(
        records, "header", [header_indexes[header.line] for header in file_headers]
    )
    return CsvFile(headers, records.selectExpr("line", "int(header) as header"))
