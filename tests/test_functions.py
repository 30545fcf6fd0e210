"""Tests for timestamp, number and CSV field parsing, and for text normalization."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import transform

from snowloom.functions import numbers, text, times
from snowloom.functions.csv_fields import (
    has_unclosed_quote,
    field_value,
    split_raw_fields,
)
from tests.support import create_df, new_session, rows_of


def apply_column_function(spark, function, values) -> dict:
    """Apply a column function to each string and return a mapping of input to result."""
    return dict(
        rows_of(
            create_df(spark, zip(values), "value string").select(
                "value", function("value")
            )
        )
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_timestamp_parses_as_utc_regardless_of_session_timezone(spark, zone):
    expected = {
        "2022-03-14": datetime(2022, 3, 14),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        "2022-03-14T01:02:03.000004": datetime(2022, 3, 14, 1, 2, 3, 4),
        "  2024-02-29 23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "2022-03-14 10:30": datetime(2022, 3, 14, 10, 30),
        "2022-03-14T10:30Z": datetime(2022, 3, 14, 10, 30),
        "2022-03-14T00:30+01:00": datetime(2022, 3, 13, 23, 30),
        "2022-03-14T10:30:00Z": datetime(2022, 3, 14, 10, 30),
        "2022-03-14 10:30:00.123+01": datetime(2022, 3, 14, 9, 30, 0, 123000),
        "2022-03-14 10:30:00.1234567-0530": datetime(2022, 3, 14, 16, 0, 0, 123456),
    }
    session = new_session(spark, {"spark.sql.session.timeZone": zone})
    assert apply_column_function(session, times.iso_timestamp, expected) == expected


def test_iso_timestamp_returns_null_for_invalid_input(spark):
    bad_dates = [
        "2022-02-30",
        "2023-02-29",
        "2022-13-01",
        "0000-01-01",
        "03/14/2022",
        "2022-3-4",
        "2022",
        "+022-03-14",
    ]
    bad_times = [
        "24:00:00",
        "10:60:00",
        "10:00:60",
        "10",
        "1:2:3",
        "1:00:00Z",
        "10:00:00.",
        "10:00.5",
    ]
    values = [
        None,
        "",
        "unknown",
        "now",
        "20:00",
        "2022-03-14\n",
        "\t2022-03-14",
        "2022-03-14T",
        *bad_dates,
    ]
    values += [
        f"2022-03-14 {time}"
        for time in (*bad_times, "10:00:00+25:00", "10:00:00+1", "10:00:00 CET")
    ]
    assert apply_column_function(spark, times.iso_timestamp, values) == dict.fromkeys(
        values
    )


def test_parse_timestamp_supports_custom_pattern(spark):
    expected = {"03/14/2022 08:15": datetime(2022, 3, 14, 8, 15), "2022-03-14": None}
    assert (
        apply_column_function(
            spark,
            lambda value: times.parse_timestamp(value, "MM/dd/yyyy HH:mm"),
            expected,
        )
        == expected
    )


def test_strict_parsing_raises_on_invalid_timestamps_but_allows_missing_values(spark):
    def parse_strict(value):
        return times.parse_timestamp(value, strict=True)

    assert apply_column_function(spark, parse_strict, ["", None]) == {
        "": None,
        None: None,
    }
    with pytest.raises(PySparkException, match="Unreadable time: soon"):
        create_df(spark, [("soon",)], "value string").select(
            parse_strict("value")
        ).collect()


def test_utc_date_does_not_round_up_pre_epoch_timestamps(spark):
    expected = {
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
        "1970-01-01": date(1970, 1, 1),
    }
    assert (
        apply_column_function(
            spark, lambda value: times.utc_date(times.iso_timestamp(value)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            times.iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", " 2024-02-29", "2024-02-29 00:00:00"],
        ),
        (
            numbers.amount,
            {
                "233.40": Decimal("233.40"),
                "-5": Decimal(-5),
                "999999999999.99": Decimal("999999999999.99"),
            },
            [
                "$1,204.50",
                "12,50",
                "1.234",
                "1000000000000",
                "+5",
                " 5",
                "5\n",
                ".5",
                "1e3",
            ],
        ),
        (
            numbers.signed_number,
            {"-31.18": -31.18, "007": 7.0},
            ["<4.1", "NaN", "Infinity", "1e3", "4."],
        ),
        (
            numbers.positive_number,
            {"14.0": 14.0, "0.5": 0.5},
            ["0", "0.0", "-3", "ongoing"],
        ),
        (
            numbers.whole_days,
            {"14.0": 14, "9999": 9999},
            ["0", "2.5", "14.00", "10000"],
        ),
        (
            numbers.milligrams,
            {"250mg": 250.0, "1.5 G": 1500.0, "10 Mg": 10.0},
            ["5  mg", "-5mg", "5", "5mcg"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, reader, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert apply_column_function(spark, reader, expected) == expected


def test_spelling_key_normalizes_case_whitespace_and_unicode_but_preserves_accents(
    spark,
):
    spellings = ["Ren\u00e9e Roe", " REN\u00c9E\t ROE\n", "Renee Roe", None]
    keys = apply_column_function(spark, text.spelling_key, spellings)
    assert [keys[spelling] for spelling in spellings] == [
        "REN\u00c9E ROE",
        "REN\u00c9E ROE",
        "RENEE ROE",
        None,
    ]


def test_field_splitting_matches_python_csv_reader_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    expected = {
        line: tuple(field or None for field in next(csv.reader([line])))
        for line in lines
    }
    assert (
        apply_column_function(
            spark, lambda line: transform(split_raw_fields(line), field_value), lines
        )
        == expected
    )


def test_detects_unclosed_quotes(spark):
    expected = {
        'a,"b': True,
        'a,"b""': True,
        '"a,' + '""' * 50_000: True,
        'a,"b"': False,
        'a,b"': False,
    }
    assert (
        apply_column_function(
            spark, lambda line: has_unclosed_quote(split_raw_fields(line)), expected
        )
        == expected
    )
