import csv
import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, expr, lit
from pyspark.sql.types import DoubleType, LongType, StringType

from perkmart.functions.cells import parse_cell, parse_header, split_fields, unquote_all
from perkmart.functions.dates import (
    SLASH_DATE,
    format_day,
    format_month,
    format_time,
    date_format_to_regex,
    try_parse_date,
)
from perkmart.functions.money import net_sum, round_money, safe_divide, total_discount
from perkmart.functions.text import normalize_label, trim_key
from perkmart.sources.scratch import create_small_df
from tests.messy import INVALID_DATES, csv_line
from tests.support import collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string"):
    """Load ``values`` into column ``x``, evaluate ``expression`` and return the results."""
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    column = expr(expression) if isinstance(expression, str) else expression
    return [row[0] for row in collect_rows(df.select(column))]


def test_parses_only_valid_iso_dates_by_default(spark):
    dates = {
        "2025-07-04": datetime.date(2025, 7, 4),
        "2025-7-4": datetime.date(2025, 7, 4),
        "2024-02-29": datetime.date(2024, 2, 29),
        "0001-01-01": datetime.date(1, 1, 1),
        "1582-10-10": datetime.date(1582, 10, 10),
    }
    assert evaluate(spark, try_parse_date("x"), dates) == list(dates.values())
    assert set(
        evaluate(
            spark, try_parse_date("x"), [*INVALID_DATES, "7/12/2025", "+2025-01-01"]
        )
    ) == {None}


def test_extra_formats_are_tried_in_order(spark):
    inputs = [
        "7/12/2025",
        "07/02/2025",
        "13.01.2025",
        "1.1.2025",
        "007/1/2025",
        "2/30/2025",
    ]
    assert evaluate(
        spark, format_day(try_parse_date("x", [SLASH_DATE, "dd.MM.yyyy"])), inputs
    ) == [
        "2025-07-12",
        "2025-07-02",
        "2025-01-13",
        None,
        None,
        None,
    ]
    assert set(evaluate(spark, try_parse_date("x", [SLASH_DATE]), INVALID_DATES)) == {
        None
    }


@pytest.mark.parametrize(
    "date_format", ["yy-M-d", "yyyy-MMM-d", "yyyy-M", "yyyy-M-d HH"]
)
def test_unsupported_date_format_is_rejected(date_format):
    with pytest.raises(ValueError):
        date_format_to_regex(date_format)


def test_formats_month_day_and_time(spark):
    formatted = array(format_month("x"), format_day("x"), format_time("x"))
    assert evaluate(spark, formatted, [datetime.date(987, 3, 9), None], "date") == [
        ["0987-03", "0987-03-09", "00:00:00"],
        [None, None, None],
    ]


def test_trim_key_removes_only_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    trimmed = evaluate(spark, trim_key("x"), [f"{c}a b{c}" for c in characters])
    removed = {c for c, text in zip(characters, trimmed) if text == "a b"}
    # Python also treats the four separator control characters as whitespace; Unicode does not.
    assert removed == {c for c in characters if c.isspace()} - set("\x1c\x1d\x1e\x1f")


def test_normalize_label_lowercases_only_ascii_letters(spark):
    assert evaluate(spark, normalize_label("x"), [" YES\t", "İÑ", None]) == [
        "yes",
        "İÑ",
        None,
    ]


def test_round_money_rounds_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 1.005, 0.1 + 0.7 + 0.005, -0.001, 123456789.125, None]
    rounded = evaluate(spark, round_money("x"), amounts, "double")
    assert list(map(repr, rounded)) == [
        "0.13",
        "-0.13",
        "1.01",
        "0.81",
        "0.0",
        "123456789.13",
        "None",
    ]


@few_examples
@given(st.lists(st.decimals(-(10**6), 10**6, places=4), min_size=50, max_size=50))
def test_round_money_matches_decimal_arithmetic(spark, amounts):
    expected = [
        float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP)) for amount in amounts
    ]
    assert evaluate(spark, round_money("x"), map(float, amounts), "double") == expected


def test_safe_divide_returns_null_when_divisor_nets_to_zero(spark):
    quotient = safe_divide(lit(1.0), net_sum("x"))
    groups = [[3.0, 1.0], [0.0], [0.1, 0.2, -0.3], [None]]
    assert [evaluate(spark, quotient, amounts, "double") for amounts in groups] == [
        [0.25],
        *[[None]] * 3,
    ]


def test_safe_divide_returns_null_only_for_zero_or_null_divisor(spark):
    quotients = evaluate(
        spark, safe_divide(lit(2e12), "x"), [1.0, 0.01, 0.0, -0.0, None], "double"
    )
    assert quotients == [2e12, 2e14, None, None, None]


def test_extreme_amounts_are_not_treated_as_floating_point_error(spark):
    assert evaluate(spark, safe_divide(lit(1e-10), "x"), [4e-10], "double") == [0.25]
    assert evaluate(spark, round_money("x"), [1e18, -1e300], "double") == [1e18, -1e300]


def test_null_discounts_default_to_zero(spark):
    assert evaluate(spark, total_discount("x", "x"), [1.5, None], "double") == [
        3.0,
        0.0,
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), min_size=2, max_size=5),
        min_size=30,
        max_size=30,
    )
)
def test_csv_quoting_round_trips(spark, records):
    lines = [csv_line(record) for record in records]
    assert list(csv.reader(lines)) == records
    assert evaluate(spark, unquote_all(split_fields("x")), lines) == records


def test_malformed_quoting_is_not_repaired(spark):
    malformed_lines = ['"a', '"a"b', 'x,"a" ,y', '"""', 'a,"b""']
    assert set(evaluate(spark, split_fields("x"), malformed_lines)) == {None}
    assert evaluate(spark, parse_header("x"), ['\N{BYTE ORDER MARK}"a",b"c, "d"']) == [
        ["a", 'b"c', ' "d"']
    ]


def test_very_long_cells_do_not_overflow_the_stack(spark):
    line = '"' + 'x""' * 100_000 + '"' + ',"y"' * 50_000
    assert evaluate(spark, f"array_size({split_fields('x')})", [line]) == [50_001]


def test_parse_cell_returns_null_on_type_mismatch(spark):
    cases = {
        " +7 ": (7, 7.0),
        "7.0": (None, 7.0),
        "-1e3": (None, -1000.0),
        "9223372036854775808": (None, 2.0**63),
        "1e999": (None, None),
        "Infinity": (None, None),
        "1d": (None, None),
        "0x1p3": (None, None),
        "3 pcs": (None, None),
        "٣": (None, None),
    }
    expression = (
        f"struct({parse_cell('x', LongType())}, {parse_cell('x', DoubleType())})"
    )
    assert [tuple(row.values()) for row in evaluate(spark, expression, cases)] == list(
        cases.values()
    )
    assert evaluate(spark, parse_cell("x", StringType()), ["NA", " NA", "na", ""]) == [
        None,
        " NA",
        "na",
        None,
    ]
