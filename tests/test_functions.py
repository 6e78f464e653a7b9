"""Test the money, time, text and CSV field expressions."""

import csv
import io
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, TimestampNTZType

from tillbook.functions import csv_fields, money, text, times
from tillbook.operators.reshape import from_rows


def evaluate(spark, expression, data_type, values):
    df = from_rows(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, data_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


def test_line_amount_does_not_overflow_with_integer_prices(spark):
    assert_maps(spark, money.line_amount("x", "x"), "int", {100_000: 1e10, None: None})


def test_round_money_rounds_half_away_from_zero(spark):
    cases = {
        0.125: 0.13,
        -0.125: -0.13,
        1.005: 1.01,
        2.675: 2.68,
        0.004: 0.0,
        None: None,
    }
    assert_maps(spark, money.round_money("x"), "double", cases)


def test_format_money_uses_plain_decimal_notation(spark):
    cases = {
        100.0: "100.0",
        12345678.5: "12345678.5",
        12.34: "12.34",
        -0.001: "0.0",
        -4.0: "-4.0",
    }
    cases[None] = None
    assert_maps(spark, money.format_money("x"), "double", cases)


def test_epoch_seconds_rounds_down_and_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 1, 1): 1_704_067_200,
        datetime(2023, 3, 12, 2, 30, 0, 999_999): 1_678_588_200,
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        datetime(1969, 12, 31, 23, 59, 58): -2,
        None: None,
    }
    assert_maps(spark, times.epoch_seconds("x"), "timestamp_ntz", cases)


def test_time_buckets_have_fixed_width_around_unix_epoch(spark):
    cases = {
        datetime(1970, 1, 1) + timedelta(seconds=s): s // 60
        for s in (-61, -60, -1, 0, 59, 60)
    }
    assert_maps(
        spark, times.time_bucket("x", timedelta(minutes=1)), "timestamp_ntz", cases
    )
    with pytest.raises(ValueError):
        times.time_bucket("x", timedelta(0))


def test_normalize_label_handles_spaces_unicode_form_and_case(spark):
    cases = {
        " CAFE\u0301 ": "caf\u00e9",
        "caf\u00e9": "caf\u00e9",
        "\tA b": "\ta b",
        "": "",
        None: None,
    }
    assert_maps(spark, text.normalize_label("x"), "string", cases)


def test_has_content_ignores_only_spaces_and_line_ending(spark):
    cases = dict.fromkeys([None, "", "  ", " \r"], False) | dict.fromkeys(
        ["\t", "\r\r", "\r ", ","], True
    )
    assert_maps(spark, csv_fields.has_content("x"), "string", cases)


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text(' ,"\\a#é🔩\t\r', max_size=6), min_size=1, max_size=5),
        min_size=20,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_field_splitting_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    assert evaluate(spark, csv_fields.column_names("x"), "string", lines) == records


def test_field_splitting_preserves_very_long_quoted_field(spark):
    field = 'a,"' * 100_000
    line = '"' + field.replace('"', '""') + '",end'
    assert evaluate(spark, csv_fields.column_names("x"), "string", [line]) == [
        [field, "end"]
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", "1.0", "n/a", "1\r"],
        ),
        (
            DoubleType(),
            {"4": 4.0, "-0.125": -0.125},
            ["4,50", "NaN", "Infinity", "1d", ".5", "5."],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-11-31", "2023", "2023-11-01T10:00:00"],
        ),
        (
            TimestampNTZType(),
            {"2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30)},
            [
                "2023-03-12",
                "2023-03-12 02:30:00",
                "2023-03-12T24:00:00",
                "2023-03-12T02:30:00Z",
            ],
        ),
    ],
)
def test_parse_field_requires_exact_format(spark, data_type, readable, unreadable):
    assert_maps(
        spark,
        csv_fields.parse_field("x", data_type),
        "string",
        readable | dict.fromkeys(unreadable),
    )


def test_extract_product_returns_everything_after_path_prefix(spark):
    product = F.when(text.is_product_page("x"), text.extract_product("x"))
    assert_maps(
        spark,
        product,
        "string",
        {"/p/a/b?c": "a/b?c", "/p/": "", "/P/a": None, "/pay": None},
    )
