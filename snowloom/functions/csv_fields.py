"""Parse individual CSV lines with an unknown number of fields.

``from_csv`` needs a fixed schema and hides missing fields, extra fields and truncated lines, all of
which a strict load must detect. Fields are comma-delimited. A field that starts with a double quote is
quoted, embedded quotes are escaped by doubling, and an unclosed quote extends to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into raw fields, preserving quotes."""
    return regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'), 1
    )


def field_value(raw_field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    pattern = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(raw_field, pattern, 1), lit('""'), lit('"'))
    return (
        when(raw_field.isin("", '"', '""'), None)
        .when(
            raw_field.startswith('"'),
            concat(unescaped, regexp_extract(raw_field, pattern, 2)),
        )
        .otherwise(raw_field)
    )


def has_unclosed_quote(raw_fields: Column | str) -> Column:
    """Return true if the last raw field has an opening quote but no closing quote."""
    return element_at(raw_fields, -1).rlike(f'\\A"{_QUOTED_CONTENT_PATTERN}\\z')
