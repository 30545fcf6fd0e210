"""Normalize text for grouping and comparison."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim, upper

# Space, tab, line feed, carriage return and non-breaking space.
_WHITESPACE_PATTERN = r"[ \t\n\r\xA0]+"


def normalize_label(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces."""
    return lower(trim(text))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC. Uses a pandas UDF because Spark has no built-in equivalent."""

    # Defined locally so that it is serialized by value and executors don't need to import this package.
    @pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return to_nfc(text)


def spelling_key(text: Column | str) -> Column:
    """Build a match key that normalizes case, whitespace and Unicode form."""
    return upper(trim(regexp_replace(normalize_nfc(text), _WHITESPACE_PATTERN, " ")))
