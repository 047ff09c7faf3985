"""Tests for column expressions. All names, tax IDs, phone numbers and malformed values are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerlake.functions.dates import completed_years, date_or_today, month_name
from tellerlake.functions.delimited import normalize_header_names, split_fields
from tellerlake.functions.labels import label_by_range
from tellerlake.functions.measures import mean_amount, to_money, safe_divide
from tellerlake.functions.parsing import parse_as, read_date, read_decimal, read_time
from tellerlake.functions.text import (
    sql_string_literal,
    plain_email,
    quoted,
    title_case,
)
from tellerlake.plans.feeds.customers import MASKS
from tests.odd_bank import format_csv_line
from tests.support import evaluate_expression, to_tuples


def assert_maps(spark, transform, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, transform(F.col("value")), cases, data_type),
            )
        )
        == cases
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_read_decimal_rounds_half_up_and_returns_null_on_invalid_input_or_overflow(
    spark, either_ansi_mode
):
    valid = {
        "0.004": "0.00",
        "0.005": "0.01",
        "-0.005": "-0.01",
        " +7. ": "7",
        ".5": "0.5",
        "1.5E3": "1500",
    }
    extreme = {"99999999.99": "99999999.99", "1e-999999999": "0"}
    invalid = [
        None,
        "",
        ".",
        "1.2.3",
        "n/a",
        "1,250.00",
        "1d",
        "NaN",
        "99999999.995",
        "1e999999999",
        "१२",
    ]
    cases = {
        text: Decimal(value) for text, value in (valid | extreme).items()
    } | dict.fromkeys(invalid)
    assert_maps(spark, lambda text: read_decimal(text, "decimal(10,2)"), cases)


def test_read_time_applies_utc_offset_and_returns_null_on_invalid_input(
    spark, either_ansi_mode
):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        " 2024-07-01T05:30:00+05:30 ": datetime(2024, 7, 1),
        "2024-07-01T00:00:00.25Z": datetime(2024, 7, 1, microsecond=250_000),
    }
    invalid = [
        None,
        "",
        "12:30:00",
        "2024",
        "2023-02-29 10:00:00",
        "2024-01-01 25:00:00",
        "01/02/2024",
        "now",
    ]
    assert_maps(spark, read_time, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("read", [read_time, read_date])
def test_malformed_dates_parse_to_null_regardless_of_padding(spark, read):
    malformed = ["2024-01-01 10:30", "20240-1-01", "2024-1-1", "2024-01-01 10:3:0.5"]
    assert_maps(
        spark,
        read,
        dict.fromkeys(text + " " * count for text in malformed for count in range(5)),
    )


def test_read_date_ignores_utc_offset_but_validates_time(spark):
    cases = {
        "2024-12-31T23:00:00-05:00": date(2024, 12, 31),
        "2024-12-31 99:00:00": None,
        "2024-12-31 x": None,
    }
    assert_maps(spark, read_date, cases)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "bigint",
            {
                " 007 ": 7,
                "+12": 12,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "7.0": None,
                "A7": None,
            },
        ),
        ("int", {str(-(2**31)): -(2**31), str(2**31): None}),
        ("double", {"1e2": 100.0, "Infinity": None, "1f": None}),
        ("date", {"2024-02-29": date(2024, 2, 29), "2024-02-29 00:00:00": None}),
        ("boolean", {" TRUE ": True, "false": False, "yes": None, "1": None}),
    ],
)
def test_parse_as_accepts_only_valid_literals_for_each_type(spark, data_type, cases):
    assert_maps(spark, lambda text: parse_as(text, data_type), cases)


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        parse_as(F.col("value"), "binary")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a é,"\\\t😀', max_size=6), min_size=1, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    lines = [
        format_csv_line(record, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for record in records
    ]
    assert (
        evaluate_expression(spark, split_fields(F.col("value")), lines) == records * 2
    )


def test_split_fields_preserves_stray_quotes_and_very_long_fields(spark):
    long_text = 'x,"' * 50_000
    cases = {
        'a"b,c"': ['a"b', 'c"'],
        '"a,b': ['"a', "b"],
        '"a"b,c': ['"a"b', "c"],
        format_csv_line([long_text]): [long_text],
    }
    assert_maps(spark, split_fields, cases)


def test_normalized_header_names_are_unique(spark):
    cases = {' ID ,,id,_c1,"A.b"': ["id", "_c2", "_c3", "_c4", "a.b"]}
    assert_maps(spark, lambda line: normalize_header_names(split_fields(line)), cases)


def test_text_is_standardized(spark):
    assert_maps(
        spark,
        title_case,
        {
            " mary-ANN  van dam ": "Mary-ann  Van Dam",
            "öLA\t": "Öla\t",
            " ": "",
            None: None,
        },
    )
    assert_maps(
        spark,
        plain_email,
        {" <A.B+tag@Post.example>": "a.btag@post.example", "é": "", None: None},
    )


def test_unrecognized_formats_pass_through_masking_but_are_redacted(spark):
    pan_mask = MASKS["pan_number"]
    phone_mask = MASKS["phone_number"]
    assert_maps(
        spark,
        pan_mask.apply,
        {"ABCDE1234F": "ABC******F", "ABC123456Z": "ABC******Z", "AB123": "AB123"},
    )
    assert_maps(
        spark,
        phone_mask.apply,
        {"5550001234": "******1234", "915550001234": "915550001234", None: None},
    )
    unchanged = {value: value for value in ("ABC******F", "REDACTED", "", None)}
    assert_maps(
        spark,
        pan_mask.redact,
        unchanged | {"AB123": "REDACTED", "ABC******F\n": "REDACTED"},
    )


@pytest.mark.parametrize(
    ("end", "cases"),
    [
        (date(2025, 2, 28), {date(2024, 2, 29): 1, date(2025, 3, 1): -1, None: None}),
        (date(2024, 2, 28), {date(2020, 2, 29): 3, date(2020, 2, 28): 4}),
    ],
)
def test_completed_years_increments_on_anniversary(spark, end, cases):
    assert_maps(
        spark, lambda start: completed_years(start, date_or_today(end)), cases, "date"
    )


def test_month_name_returns_english_names(spark):
    assert_maps(
        spark,
        month_name,
        {date(2024, 1, 31): "January", date(1969, 12, 1): "December", None: None},
        "date",
    )


def test_label_by_range_supports_null_label(spark):
    cases = {1: "low", 2: "high", None: "unknown"}
    assert_maps(
        spark,
        lambda value: label_by_range(
            value, {"low": ("<", 2)}, "high", null_label="unknown"
        ),
        cases,
        "int",
    )


def test_measures_return_null_on_division_by_zero_or_overflow(spark):
    assert_maps(
        spark,
        lambda denominator: safe_divide(F.lit(1), denominator),
        {4: 0.25, 0: None},
        "int",
    )
    assert_maps(
        spark,
        lambda count: mean_amount(F.lit(2), count),
        {3: Decimal("0.666667"), 0: None},
        "bigint",
    )
    assert_maps(
        spark, lambda value: to_money(value, 4), {99: Decimal(99), 100: None}, "int"
    )


def test_quoting_preserves_special_characters_in_identifiers_and_literals(spark):
    text = "it's a `b`.c \\ d"
    df = spark.range(1).selectExpr(f"{sql_string_literal(text)} AS {quoted(text)}")
    assert (df.columns, to_tuples(df)) == ([text], [(text,)])
