"""Exact and approximate statistics for individual columns and keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)

from snowloom.functions.columns import all_not_null, name_array, quoted, to_string_array
from snowloom.functions.sketches import distinct_sketch, merge_salt
from snowloom.operators.frames import fill_missing_labels, union_by_name
from snowloom.plans.layout import (
    Dimension,
    Fact,
    GeneratedDimension,
    Layout,
    NaturalDimension,
)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per column ``position`` and ``value`` in one scan, with partial aggregation before the shuffle."""
    values_df = df.select(
        posexplode(to_string_array(columns)).alias("position", "value")
    )
    return values_df.groupBy("position", "value").agg(count("*").alias("rows"))


def compute_column_profiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact null, empty string and distinct counts, maximum length and most frequent value."""
    profiles_df = (
        value_counts(df, columns)
        .groupBy("position")
        .agg(
            expr("sum(rows) FILTER (WHERE value IS NULL) AS null_rows"),
            expr("sum(rows) FILTER (WHERE value = '') AS empty_rows"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(struct(-rows AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .withColumn("column_name", name_array(columns)[col("position")])
        .selectExpr(
            "* EXCEPT (position, top)",
            "top.value AS top_value",
            "-top.rarity AS top_rows",
        )
    )
    count_columns = ["null_rows", "empty_rows", "distinct_values", "top_rows"]
    return fill_missing_labels(profiles_df, "column_name", columns, count_columns)


def compute_column_drift(
    earlier_df: DataFrame, later_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift between two DataFrames. Shares are null for an empty input.

    ``new_values`` counts the values found only in ``later_df``, and ``new_share`` is the fraction of its
    rows with those values. ``distance`` is the total variation distance, treating null as a value: 0 for
    identical distributions, 1 if the inputs have no values in common.
    """
    tagged_dfs = (
        df.select(
            posexplode(to_string_array(columns)).alias("position", "value"),
            lit(is_later).alias("is_later"),
        )
        for df, is_later in ((earlier_df, False), (later_df, True))
    )

    def row_fraction(condition: Column, df: DataFrame) -> Column:
        return try_divide(count_if(condition), df.agg(count("*")).scalar())

    is_later = col("is_later")
    is_new = "value IS NOT NULL AND is_later_only"
    drift_df = (
        union_by_name(tagged_dfs)
        .groupBy("position", "value")
        .agg(
            row_fraction(~is_later, earlier_df).alias("earlier"),
            row_fraction(is_later, later_df).alias("later"),
            every(is_later).alias("is_later_only"),
        )
        .groupBy(name_array(columns)[col("position")].alias("column_name"))
        .agg(
            expr("sum(earlier * int(value IS NULL)) AS earlier_null_share"),
            expr("sum(later * int(value IS NULL)) AS later_null_share"),
            expr(f"count_if({is_new}) AS new_values"),
            expr(f"sum(later * int({is_new})) AS new_share"),
            expr("sum(abs(later - earlier)) / 2 AS distance"),
        )
    )
    return fill_missing_labels(drift_df, "column_name", columns, ["new_values"])


def estimate_table_sizes(df: DataFrame, layout: Layout) -> DataFrame:
    """Count the source rows and estimate the output rows for each table in the layout, in one scan."""

    def build_summary(table: Dimension | Fact) -> Column:
        key_columns = (
            table.attributes if isinstance(table, GeneratedDimension) else (table.key,)
        )
        keeps_nulls = isinstance(table, Fact) or (
            isinstance(table, NaturalDimension) and not table.drop_null_key
        )
        is_source_row = lit(True) if keeps_nulls else all_not_null(key_columns)
        return struct(
            lit(table.table).alias("table_name"),
            count_if(is_source_row).alias("rows"),
            distinct_sketch(key_columns, where=is_source_row).alias("members"),
        )

    sizes_df = (
        df.withColumn("_group", merge_salt())
        .groupBy("_group")
        .agg(array(*map(build_summary, layout.tables)).alias("summaries"))
        .select(inline("summaries"))
        .groupBy("table_name")
        .agg(
            expr("sum(rows) AS source_rows"),
            expr("hll_sketch_estimate(hll_union_agg(members)) estimated_rows"),
        )
    )
    return fill_missing_labels(
        sizes_df,
        "table_name",
        [table.table for table in layout.tables],
        sizes_df.columns[1:],
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return every value whose frequency in its column exceeds ``share``, and none below half that threshold.

    Each column uses one frequent-items sketch over all rows. With m counters, the error is below 3.5 / m
    of the row count regardless of row order, so the sketch size leaves a wide margin for both bounds.
    """
    num_counters = math.ceil(40 / share)
    top_k = math.ceil(2 / share) + 1
    sketches_sql = ", ".join(
        f"approx_top_k_accumulate(string({quoted(name)}), {num_counters})"
        for name in columns
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS top"
    return (
        df.withColumn("_group", merge_salt())
        .groupBy("_group")
        .agg(count("*").alias("rows"), expr(f"array({sketches_sql}) AS sketches"))
        .selectExpr("rows", "posexplode(sketches) AS (position, sketch)")
        .groupBy("position")
        .agg(F.sum("rows").alias("all_rows"), expr(top_k_sql))
        .selectExpr(
            "all_rows", "position", "inline(top) AS (key_value, estimated_rows)"
        )
        .where(
            col("key_value").isNotNull()
            & (col("estimated_rows") > 0.75 * share * col("all_rows"))
        )
        .select(
            name_array(columns)[col("position")].alias("column_name"),
            "key_value",
            "estimated_rows",
        )
    )
