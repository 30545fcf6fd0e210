"""Deduplicate rows by key deterministically.

Ascending order always compares column by column, with strings in UTF-8 byte order and nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from snowloom.functions.columns import quoted, quoted_list
from snowloom.operators.screening import split_possible_duplicates
from snowloom.sources.scratch import is_broadcastable


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_sql: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_sql``, with the row number in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit``: each task keeps at most ``n`` rows per key
    before the shuffle, so a hot key never sends all its rows to a single task.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {quoted_list(keys)} ORDER BY {order_sql}) AS {quoted(rank_col)}"
    return df.selectExpr("*", row_number_sql).where(f"{quoted(rank_col)} <= {n}")


def ascending_order_sql(columns: Sequence[str]) -> str:
    """Build an ``ORDER BY`` list that sorts ``columns`` ascending with nulls last."""
    return ", ".join(f"{quoted(name)} NULLS LAST" for name in columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by``. Null is treated as a valid key."""
    return top_n_per_key(
        df, keys, ascending_order_sql(order_by or keys), 1, "_place"
    ).drop("_place")


def first_per_key_wide(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, but scan the input twice to avoid shuffling rows with unique keys."""
    if is_broadcastable(df):
        return first_per_key(df, keys, order_by)
    possible_duplicates, unique_rows = split_possible_duplicates(df, keys)
    return first_per_key(possible_duplicates, keys, order_by).unionByName(unique_rows)


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key with its minimum tuple of ``columns``. Null is treated as a valid key."""
    return first_per_key(df.selectExpr(*map(quoted, (*keys, *columns))), keys, columns)


def deduplicate_by_id(df: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Return one row per non-null id, with its minimum tuple of ``columns``."""
    return min_per_key(df.where(col(id_col).isNotNull()), [id_col], columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version per key. Rows with the same key and version must be identical."""
    return top_n_per_key(df, keys, f"{quoted(version_col)} DESC", 1, "_place").drop(
        "_place"
    )


def min_struct(columns: Sequence[str]) -> Column:
    """Return the minimum tuple of ``columns`` as a struct aggregate, for use alongside other aggregates."""
    fields = (
        f"{quoted(name)} IS NULL AS _null_{index}, {quoted(name)}"
        for index, name in enumerate(columns)
    )
    return expr(f"min(struct({', '.join(fields)}))")


def struct_field_exprs(struct_col: str, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that extract ``columns`` from a struct column."""
    return [f"{quoted(struct_col)}.{quoted(name)}" for name in columns]
