"""Strict date parsing, and date formatting for reports."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, month, regexp_replace, substring, when, year

from perkmart.functions.columns import ColumnOrName, as_column

ISO_DATE = "yyyy-M-d"
SLASH_DATE = "M/d/yyyy"

_FIELD_PATTERNS = {
    "yyyy": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
}


def date_format_to_regex(date_format: str) -> str:
    """Convert ``date_format`` to a regex that checks the layout but not calendar validity.

    A format is ``yyyy``, ``M`` or ``MM``, and ``d`` or ``dd`` in any order, with separators.
    """
    parts = re.findall(r"y+|M+|d+|.", date_format)
    fields = sorted(part[0] for part in parts if part in _FIELD_PATTERNS)
    if fields != ["M", "d", "y"] or any(
        p.isalpha() and p not in _FIELD_PATTERNS for p in parts
    ):
        raise ValueError(f"unsupported date format: {date_format!r}")
    return (
        "^"
        + "".join(_FIELD_PATTERNS.get(part) or re.escape(part) for part in parts)
        + r"\z"
    )


def parse_date(text: ColumnOrName, date_format: str) -> Column:
    """Parse ``text`` strictly as ``date_format``. Invalid values yield null instead of raising."""
    text = as_column(text)
    pattern = date_format_to_regex(date_format)
    iso_text = text
    if date_format != ISO_DATE:
        iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    # Spark's cast alone would also accept "2025", "2025-07", padding, times and the year 0000.
    nonzero_year_pattern = pattern.replace("(?<year>", "(?<year>(?!0000)")
    return when(text.rlike(nonzero_year_pattern), iso_text.try_cast("date"))


def try_parse_date(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date, falling back to ``extra_formats`` in order. Yields null if none match."""
    return coalesce(*(parse_date(text, fmt) for fmt in (ISO_DATE, *extra_formats)))


def format_day(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(date).cast("string")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(format_day(date), 1, 7)


def format_time(date: ColumnOrName) -> Column:
    """Return ``00:00:00`` regardless of time zone, or null if the date is null."""
    return when(as_column(date).isNotNull(), "00:00:00")


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)
