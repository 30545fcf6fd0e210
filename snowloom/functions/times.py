"""Parse dates and timestamps from strings. All functions use UTC, regardless of the session time zone.

Spark's casts are too permissive for dirty exports: they accept ``2022`` as a date and ``20:00`` as a time
on the current date. A regex therefore validates the format first, and the cast rejects impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    overlay,
    raise_error,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from snowloom.functions.columns import as_column

SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"[ T][0-9]{2}:[0-9]{2}"
_SECOND_PATTERN = r":[0-9]{2}(?:\.[0-9]{1,9})?"
_TIMEZONE_PATTERN = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_MINUTE_END = len("yyyy-MM-dd HH:mm")


def iso_date(text: Column | str) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or datetime (space or ``T`` separator, surrounding spaces ignored), or null if invalid.

    Seconds are optional, and fractions are truncated to microseconds. The time may end in ``Z`` or an offset.
    """
    text = trim(text)
    # Spark's cast only accepts a time zone after the seconds, and defaults to the session time zone.
    normalized = (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
        .when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}(?:{_TIMEZONE_PATTERN})\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}\z"),
            concat(text, lit(":00Z")),
        )
        .when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}(?:{_TIMEZONE_PATTERN})\z"
            ),
            overlay(text, lit(":00"), _MINUTE_END + 1, 0),
        )
    )
    return normalized.try_cast("timestamp")


def parse_timestamp(
    text: Column | str, pattern: str | None = None, strict: bool = False
) -> Column:
    """Parse a timestamp as ISO or, if given, with a Spark datetime ``pattern`` that has no time zone.

    Unparseable values become null, or fail the job if ``strict``. Nulls and empty strings never fail.
    """
    text = as_column(text)
    if pattern is None:
        parsed = iso_timestamp(text)
    else:
        parsed = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
    if not strict:
        return parsed
    return coalesce(
        parsed, when(text != "", raise_error(concat(lit("Unreadable time: "), text)))
    )


def period_number(timestamp: Column | str, hours: int) -> Column:
    """Return the number of whole periods of length ``hours`` between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / (hours * SECONDS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, 24).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def as_utc(timestamp_ntz: Column | str) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return concat(as_column(timestamp_ntz).cast("string"), lit("Z")).cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def month_number(date: Column | str) -> Column:
    """Return a date's month index, counted from January of year 0, for month arithmetic."""
    return year(date) * 12 + month(date) - 1


def first_day_of_month(month_index: Column | str) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    month_index = as_column(month_index)
    return make_date(
        floor(month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), lit(1)
    )
