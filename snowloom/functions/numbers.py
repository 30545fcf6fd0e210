"""Parse numbers from strings. Values outside the expected format become null; nothing is inferred or rounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import nullifzero, regexp_extract, when

from snowloom.functions.columns import as_column

_UNSIGNED_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def amount(text: Column | str) -> Column:
    """Parse a monetary amount (optional minus, 1 to 12 digits, up to two decimal places) as ``decimal(14,2)``."""
    return _cast_if_matches(text, r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?", "decimal(14,2)")


def signed_number(text: Column | str) -> Column:
    """Parse an integer or decimal with an optional minus as a double. ``NaN`` and ``<4.1`` become null."""
    return _cast_if_matches(text, f"-?{_UNSIGNED_NUMBER_PATTERN}", "double")


def positive_number(text: Column | str) -> Column:
    """Parse an unsigned integer or decimal as a double. Zero becomes null."""
    return nullifzero(_cast_if_matches(text, _UNSIGNED_NUMBER_PATTERN, "double"))


def whole_days(text: Column | str) -> Column:
    """Parse a duration of 1 to 9999 days, such as ``14`` or ``14.0``, as an int."""
    return nullifzero(
        _cast_if_matches(text, r"[0-9]{1,4}(?:\.0)?", "double").cast("int")
    )


def milligrams(text: Column | str) -> Column:
    """Parse a dosage such as ``250mg`` or ``1.5 G`` and convert it to milligrams."""
    number = regexp_extract(
        text, rf"\A({_UNSIGNED_NUMBER_PATTERN}) ?[mM]?[gG]\z", 1
    ).try_cast("double")
    return number * when(as_column(text).rlike("[mM]"), 1).otherwise(1000)
