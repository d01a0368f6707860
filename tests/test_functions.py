"""Example-based and property-based tests for the column functions. Invalid values are synthetic."""

import csv
import io
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidystay.functions import clock, csv_text, parsing, text
from tidystay.sources.literals import create_literal_df

spark_property_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(function("value")).toArrow().column(0).to_pylist()


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_clean_text_replaces_each_special_code_point_with_one_space(spark):
    expected = {
        "a😀b/ñ c\t_|": "a b   c",
        "\tLOFT  two ": "loft  two",
        "***": "",
        "K": "",
        None: None,
    }
    assert_maps(spark, text.clean_text, expected)


@spark_property_settings
@given(st.lists(st.text(), min_size=50, max_size=50))
def test_clean_text_matches_python_and_is_idempotent(spark, values):
    cleaned = evaluate_column_function(spark, text.clean_text, values)
    assert cleaned == [
        re.sub("[^a-zA-Z0-9 ]", " ", value).lower().strip(" ") for value in values
    ]
    assert evaluate_column_function(spark, text.clean_text, cleaned) == cleaned


def test_integer_price_parsing_truncates_decimals_and_never_raises(either_mode):
    valid_cases = {
        "$149.99": 149,
        "-$3.99": -3,
        "$.50": 0,
        ".": 0,
        "-.": 0,
        "+5": 5,
        "\t15.7\n": 15,
        "00012.3": 12,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648.5": -(2**31),
        "2147483648": None,
    }
    invalid_values = [
        "$1,250.00",
        "$1e2",
        "",
        "$",
        "-",
        "1.2.3",
        "1 5",
        "15L",
        "１２",
        "15\x7f",
        None,
    ]
    assert_maps(
        either_mode,
        parsing.whole_price,
        valid_cases | boundary_cases | dict.fromkeys(invalid_values),
    )


@spark_property_settings
@given(st.lists(st.text("0123456789.$+-, \te", max_size=7), min_size=200, max_size=200))
def test_integer_price_parsing_matches_non_ansi_cast(spark, values):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    cast_df = create_literal_df(
        non_ansi_session, [(value,) for value in values], "value string"
    ).selectExpr("int(replace(value, '$'))")
    assert evaluate_column_function(spark, parsing.whole_price, values) == [
        row[0] for row in cast_df.collect()
    ]


def test_amount_parses_cents_and_thousands_separators(either_mode):
    amounts = {
        "$1,250.5": Decimal("1250.50"),
        "999999999.99": Decimal("999999999.99"),
        "0": 0,
    }
    assert_maps(
        either_mode,
        parsing.amount,
        amounts | dict.fromkeys(["-1", "1.234", "1.", "1\n", " 1", "1" * 10]),
    )


def test_price_from_digits_treats_last_two_digits_as_cents(either_mode):
    expected = {
        "$1,250.00": 1250,
        "140": 1,
        " $9.99\n": 9,
        "9" * 18: 10**16 - 1,
        "9" * 19: None,
        "N/A": None,
    }
    assert_maps(either_mode, parsing.price_from_digits, expected)


def test_date_parsing_accepts_only_valid_yyyy_mm_dd(either_mode):
    invalid_dates = [
        "2025-02-29",
        "2025-3-5",
        "2025-03-05 ",
        "2025-03-05\n",
        "2025-03-05T00",
        "0000-00-00",
        "2025",
    ]
    assert_maps(
        either_mode,
        parsing.valid_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_period_start_truncates_to_hour_before_epoch_and_in_dst_gap(spark):
    expected = {
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
    }
    assert_maps(
        spark,
        lambda name: clock.period_start(name, timedelta(hours=1)),
        expected,
        "timestamp_ntz",
    )


def _parse_csv(name):
    return F.transform(csv_text.split_records(name), csv_text.split_fields)


@spark_property_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\r\n\\é', max_size=5), min_size=2, max_size=4),
        min_size=60,
        max_size=60,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_records(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert evaluate_column_function(spark, _parse_csv, [buffer.getvalue()]) == [records]


def test_csv_parsing_handles_very_long_fields(spark):
    field = 'say "hi",\n' * 200_000
    escaped = field.replace('"', '""')
    assert evaluate_column_function(
        spark, _parse_csv, [f'﻿1,"{escaped}"\r\n\r\n2,']
    ) == [[["1", field], ["2", ""]]]
