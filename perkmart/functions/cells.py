"""Spark SQL expressions for strict parsing of delivered CSV files and formatting of report cells.

Fields are comma-separated. A field that starts with a quote must end with its closing quote, with
inner quotes escaped by doubling; backslashes and padding are literal. Spark's built-in CSV parser
silently repairs invalid quoting, which would load a corrupt file instead of rejecting it.

These functions take and return SQL strings. They are applied to every column of every file, and a
``selectExpr`` needs a single JVM call where ``Column`` objects would need thousands.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Null markers exported by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_CELL = r'"[^"]*+(?:""[^"]*+)*+'
_CELL = rf'{_OPEN_CELL}"|[^",][^,]*+|'
_LEADING_CELLS = rf'(?:(?>{_OPEN_CELL}"|[^",\n][^,\n]*+|),)*+'
# Matches an entire record that ends inside an unclosed quoted field.
UNFINISHED_RECORD = rf"{_LEADING_CELLS}{_OPEN_CELL}"
# Matches a record up to its terminating newline. After invalid quoting, the next newline ends it.
_RECORD = rf"{_LEADING_CELLS}(?:{_OPEN_CELL})?+[^\n]*+"
_WELL_QUOTED = rf"^(?>{_CELL})(?:,(?>{_CELL}))*+\z"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_NUMBER = r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Yields null if the quoting is invalid."""
    return f"""case
        when not contains({line}, '"') then split({line}, ',', -1)
        when {line} rlike r'{_WELL_QUOTED}' then regexp_extract_all({line} || ',', r'({_CELL}),')
    end"""


def ends_inside_quotes(text: str) -> str:
    """Check whether text starting at a record boundary ends inside a quoted field."""
    return rf"({text}) rlike r'^(?:{_RECORD}\n)*+{UNFINISHED_RECORD}\z'"


def is_single_record(text: str) -> str:
    """Check whether text starting at a record boundary contains exactly one record."""
    return rf"({text}) rlike r'^{_RECORD}\z'"


def split_records(text: str) -> str:
    """Split text starting at a record boundary into records. The last may be incomplete."""
    return rf"regexp_extract_all('\n' || {text}, r'\n({_RECORD})')"


def unquote(field: str) -> str:
    """Unquote and unescape a field from :func:`split_fields`."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def unquote_all(fields: str) -> str:
    """Unquote and unescape every field from :func:`split_fields`."""
    return f"transform({fields}, cell -> {unquote('cell')})"


def strip_bom(text: str) -> str:
    return rf"regexp_replace({text}, r'^\x{{FEFF}}', '')"


def parse_header(header: str) -> str:
    """Parse a header line into column names, or null if its quoting is invalid."""
    return unquote_all(split_fields(strip_bom(header)))


def get_parse_error(fields: str, expected_count: str) -> str:
    """Return a split line's error code, or null if it is valid. Trailing fields may be omitted."""
    return f"""case
        when {expected_count} is null then 'bad_header'
        when {fields} is null then 'bad_quoting'
        when array_size({fields}) > {expected_count} then 'too_many_cells'
    end"""


def is_number(text: str) -> str:
    """Check whether a field is a numeric literal, regardless of magnitude."""
    return f"{text} rlike r'{_NUMBER}'"


def parse_cell(text: str, data_type: DataType) -> str:
    """Parse a field as ``data_type``. Yields null if it is missing, invalid or out of range."""
    if isinstance(data_type, StringType):
        return f"if({text} in {MISSING_TOKENS}, null, {text})"
    if isinstance(data_type, LongType):
        return f"if({text} rlike r'{_INTEGER}', try_cast({text} as bigint), null)"
    if isinstance(data_type, DoubleType):
        number = f"try_cast({text} as double)"
        return (
            f"if({is_number(text)} and abs({number}) < double('inf'), {number}, null)"
        )
    raise TypeError(f"CSV cells are read as string, bigint or double, not {data_type}")


def inferred_type(
    row_count: str, non_null_count: str, integer_count: str, numeric_count: str
) -> str:
    """Infer a column's type from its counts of non-null, integer and numeric values.

    A single missing value widens an integer column to double. Dates remain strings.
    """
    return f"""case
        when {row_count} = 0 then 'string'
        when {integer_count} = {row_count} then 'bigint'
        when {numeric_count} = {non_null_count} then 'double'
        else 'string'
    end"""


def _format_plain_decimal(number: str) -> str:
    """Format a double as its shortest round-trip string, expanding scientific notation."""
    text = f"string({number})"
    digits = (
        f"to_char(abs(try_cast({text} as decimal(38, 18))), '{'9' * 19}0.{'0' * 18}')"
    )
    trimmed = rf"regexp_replace({digits}, r'^ +|(?<=[0-9])0+\z', '')"
    expanded = f"coalesce(if({number} < 0, '-', '') || {trimmed}, {text})"
    has_no_exponent = f"{number} = 0 or abs({number}) >= 1e-3 and abs({number}) < 1e7"
    return f"if({has_no_exponent}, {text}, {expanded})"


def format_cell(value: str, data_type: DataType) -> str:
    """Format a value for a report: ISO dates and times, with null and NaN as empty strings."""
    if isinstance(data_type, (DoubleType, FloatType)):
        text = f"if(isnan({value}), null, {_format_plain_decimal(value)})"
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = f"date_format({value}, 'yyyy-MM-dd HH:mm:ss')"
    else:
        text = f"string({value})"
    return f"coalesce({text}, '')"
