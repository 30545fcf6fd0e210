"""Detect data quality issues that cause missing or duplicate dimension members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from snowloom.functions.columns import all_not_null, any_not_null
from snowloom.functions.text import spelling_key
from snowloom.operators.frames import union_by_name
from snowloom.operators.joins import with_group_aggregates
from snowloom.plans.layout import GeneratedDimension, Layout
from snowloom.sources.scratch import materialize


def profile_dimension_completeness(df: DataFrame, layout: Layout) -> DataFrame:
    """Count the rows with all, some or none of each generated dimension's attributes populated.

    Only complete rows map to a dimension member, so ``keys_losing_values`` counts the non-null fact keys
    that have a partial row but no complete row.
    """
    key = layout.fact.key
    per_key_aggs = []
    totals = []
    for dimension in layout.generated:
        complete_column = f"{dimension.role}_complete"
        partial_column = f"{dimension.role}_partial"
        is_complete = all_not_null(dimension.attributes)
        per_key_aggs += [
            count_if(is_complete).alias(complete_column),
            count_if(any_not_null(dimension.attributes) & ~is_complete).alias(
                partial_column
            ),
        ]
        totals.append(
            _completeness_totals(
                dimension.role, col(key), col(complete_column), col(partial_column)
            )
        )
    return (
        df.groupBy(key)
        .agg(count("*").alias("_rows"), *per_key_aggs)
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
    )


def _completeness_totals(
    role: str, key: Column, complete_count: Column, partial_count: Column
) -> Column:
    return struct(
        lit(role).alias("dimension"),
        zeroifnull(F.sum(complete_count)).alias("complete_rows"),
        zeroifnull(F.sum(partial_count)).alias("partial_rows"),
        zeroifnull(F.sum(col("_rows") - complete_count - partial_count)).alias(
            "absent_rows"
        ),
        count_if(key.isNotNull() & (partial_count > 0) & (complete_count == 0)).alias(
            "keys_losing_values"
        ),
    )


def find_ambiguous_codes(
    df: DataFrame, code_sets: Mapping[str, Sequence[GeneratedDimension]]
) -> DataFrame:
    """For codes with multiple descriptions, count the ``uses`` of each and flag the most frequent as ``preferred``.

    A code set groups the (code, description) dimensions that share the same codes.
    """
    pairs_df = union_by_name(
        df.where(all_not_null(dimension.attributes))
        .select(lit(code_set), *dimension.attributes)
        .toDF("code_set", "code", "description")
        for code_set, dimensions in code_sets.items()
        for dimension in dimensions
    )
    counts_df = pairs_df.groupBy(*pairs_df.columns).agg(count("*").alias("uses"))
    most_frequent = min_by("description", struct(-col("uses"), "description"))
    return (
        with_group_aggregates(
            counts_df,
            ["code_set", "code"],
            count("*").alias("rivals"),
            most_frequent.alias("most_used"),
        )
        .where("rivals > 1")
        .selectExpr(*counts_df.columns, "description = most_used AS preferred")
    )


def standardize_spellings(
    df: DataFrame, standard_names: Mapping[str, str]
) -> DataFrame:
    """Map each combination of non-null column values to the most frequent variant with the same normalized spelling.

    ``standard_names`` maps each input column to the output column that holds its standardized value.
    """
    columns = list(standard_names)
    spellings_df = (
        df.where(all_not_null(columns))
        .groupBy(*columns)
        .agg(count("*").alias("source_rows"))
    )
    # Aggregate and materialize so each distinct spelling is normalized in Python only once.
    keyed_df = materialize(
        spellings_df.withColumn("_key", array(*map(spelling_key, columns)))
    )
    most_frequent = F.min(struct(-col("source_rows"), *columns)).alias("_standard")
    standard_columns = (
        col("_standard")[column].alias(name) for column, name in standard_names.items()
    )
    return with_group_aggregates(keyed_df, ["_key"], most_frequent).select(
        *spellings_df.columns, *standard_columns
    )
