"""Expressions over lists of column names.

They are built as SQL strings so that a wide table needs one JVM call instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def any_not_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the columns is non-null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def to_string_array(names: Iterable[str]) -> Column:
    """Combine the column values into an array of strings, preserving nulls."""
    return F.expr(
        "array(" + ", ".join(f"string({quoted(name)})" for name in names) + ")"
    )


def name_array(names: Iterable[str]) -> Column:
    """Return the column names as an array of string literals."""
    escaped = (name.replace("\\", "\\\\").replace("'", "\\'") for name in names)
    return F.expr("array(" + ", ".join(f"'{name}'" for name in escaped) + ")")


def prevent_recomputation(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so Spark doesn't recompute it in each filter that references it."""
    return explode(array(expr))
