"""Count the values in the flat table that cannot be recovered from the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from snowloom.functions.columns import all_not_null
from snowloom.operators.joins import lookup
from snowloom.plans.layout import Dimension, Fact, GeneratedDimension


def count_lost_values(
    flat_df: DataFrame, table: Dimension | Fact, stored_df: DataFrame
) -> DataFrame:
    """Count the non-null values (``filled_rows``) and lost values (``lost_rows``) for each table attribute in ``flat_df``.

    A non-null value is lost if its row's key is null or resolves to a different value. A generated
    dimension loses the values of rows in which only some of its attributes are populated.
    """
    columns = [name for name in table.attributes if name in flat_df.columns]
    if isinstance(table, GeneratedDimension):
        df, is_preserved = flat_df, dict.fromkeys(columns, all_not_null(columns))
    else:
        stored_values = stored_df.select(table.key, struct(*columns).alias("_kept"))
        df = lookup(flat_df.select(table.key, *columns), stored_values, [table.key])
        is_preserved = {
            name: col(name).eqNullSafe(col("_kept")[name]) for name in columns
        }
    counts = (
        struct(
            lit(name),
            count(name),
            count_if(col(name).isNotNull() & ~is_preserved[name]),
        )
        for name in columns
    )
    report = array(*counts).cast(
        "array<struct<column_name string, filled_rows bigint, lost_rows bigint>>"
    )
    return df.agg(report.alias("report")).select(
        lit(table.table).alias("table_name"), inline("report")
    )
