"""Profile conflicting record versions and the rows dropped when deduplicating by ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from snowloom.functions.columns import name_array, quoted
from snowloom.operators.joins import split_by_keys
from snowloom.operators.survivors import struct_field_exprs, min_struct
from snowloom.sources.scratch import materialize, materialize_if_large


def _split_duplicate_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows with a duplicate non-null key and all remaining rows.

    Most keys in a large table are unique. Identifying them only requires the key column, and lets
    their wide rows skip the aggregations.
    """
    duplicate_keys_df = (
        df.groupBy(key)
        .count()
        .where(f"count > 1 AND {quoted(key)} IS NOT NULL")
        .select(key)
    )
    return split_by_keys(df, materialize_if_large(duplicate_keys_df))


def find_version_conflicts(
    flat_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the non-null keys with conflicting attribute values, along with the columns that differ."""
    duplicates_df, _ = _split_duplicate_keys(
        flat_df.selectExpr(*map(quoted, (key, *attributes))), key
    )
    versions_df = duplicates_df.groupBy(key, *attributes).agg(count("*").alias("_rows"))
    conflict_checks_sql = ", ".join(
        f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in map(quoted, attributes)
    )
    return (
        versions_df.groupBy(col(key).alias("id_value"))
        .agg(
            count("*").alias("versions"),
            F.sum("_rows").alias("source_rows"),
            expr(f"array({conflict_checks_sql}) AS varies"),
        )
        .where("versions > 1")
        .select(
            lit(key).alias("id_column"),
            "id_value",
            "versions",
            "source_rows",
            F.filter(
                name_array(attributes), lambda _, index: col("varies")[index]
            ).alias("differing_columns"),
        )
    )


def split_survivors_and_discarded(
    flat_df: DataFrame, key: str, attributes: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by key and return the surviving rows and the distinct discarded versions.

    The minimum row per key survives, and null keys form a single group. Survivors carry the ``source_rows``
    and ``versions`` totals for their key; each discarded version carries its own ``source_rows`` count.
    """
    columns = [quoted(name) for name in (key, *attributes)]
    projected_df = flat_df.selectExpr(*columns)
    duplicates_df, remaining_df = _split_duplicate_keys(projected_df, key)
    has_key = col(key).isNotNull()
    unique_df = remaining_df.where(has_key).selectExpr(
        "*", "1L AS source_rows", "1L AS versions"
    )

    version_counts_df = (
        duplicates_df.union(projected_df.where(~has_key))
        .groupBy(*columns)
        .agg(count("*").alias("source_rows"))
    )
    versions_df = materialize(
        version_counts_df.withColumn("_id", monotonically_increasing_id())
    )
    min_versions_df = materialize_if_large(
        versions_df.groupBy(key).agg(
            min_struct([*attributes, "_id"]).alias("_least"),
            F.sum("source_rows").alias("_rows"),
            count("*").alias("_versions"),
        )
    )
    discarded_df = versions_df.join(
        min_versions_df.select("_least._id"), "_id", "left_anti"
    ).drop("_id")
    survivors_df = min_versions_df.selectExpr(
        quoted(key), *struct_field_exprs("_least", attributes), "_rows", "_versions"
    )
    return unique_df.union(survivors_df), discarded_df
