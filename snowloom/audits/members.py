"""Reconcile dimension members with the source, and check that each id has a single owner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    some,
    when,
    zeroifnull,
)

from snowloom.functions.columns import all_not_null, to_string_array
from snowloom.operators.frames import union_by_name
from snowloom.operators.status import activity_status
from snowloom.plans.layout import GeneratedDimension, NaturalDimension


def find_member_gaps(
    flat_df: DataFrame, dim_df: DataFrame, dimension: GeneratedDimension
) -> DataFrame:
    """Return the members found only in the source (``missing``) or only in the dimension table (``surplus``)."""
    attributes = list(dimension.attributes)
    source_members = (
        flat_df.where(all_not_null(attributes))
        .groupBy(*attributes)
        .agg(count("*").alias("source_rows"))
    )
    gap = when(col(dimension.key).isNull(), "missing").when(
        col("source_rows").isNull(), "surplus"
    )
    return (
        source_members.join(dim_df, attributes, "full")
        .where(gap.isNotNull())
        .select(
            lit(dimension.role).alias("dimension"),
            gap.alias("gap"),
            col(dimension.key).alias("member_id"),
            to_string_array(attributes).alias("member_values"),
            zeroifnull("source_rows").alias("source_rows"),
        )
    )


def find_invalid_members(
    flat_df: DataFrame, dim_df: DataFrame, dimension: NaturalDimension
) -> DataFrame:
    """Return each non-null id that fails reconciliation, with the first ``finding`` that applies.

    The findings are ``missing`` (source only), ``extra`` (dimension only), ``repeated`` (duplicate id), ``altered``
    (matches no version in ``flat_df``) and ``wrong_status``. The tables are unioned and grouped rather than joined.
    """
    key, rule = dimension.key, dimension.status
    source = flat_df.select(key, *dimension.attributes, *([rule.time] if rule else []))
    combined = union_by_name(
        [
            source.withColumn("_stored", lit(False)),
            dim_df.withColumn("_stored", lit(True)),
        ]
    )
    status_aggs = (
        [F.max(name).alias(name) for name in (rule.time, rule.column)] if rule else []
    )
    members = (
        combined.where(col(key).isNotNull())
        .groupBy(key, *dimension.attributes)
        .agg(
            count_if("_stored").alias("_copies"),
            some(~col("_stored")).alias("_named"),
            *status_aggs,
        )
        .groupBy(key)
        .agg(
            expr("sum(_copies) AS _copies"),
            expr("some(_named) AS _named"),
            expr("some(_named AND _copies > 0) AS _agrees"),
            *status_aggs,
        )
    )
    finding = expr("""CASE WHEN _copies = 0 THEN 'missing' WHEN NOT _named THEN 'extra'
        WHEN _copies > 1 THEN 'repeated' WHEN NOT _agrees THEN 'altered' END""")
    if rule:
        status_matches = col(rule.column).eqNullSafe(
            activity_status(col(rule.time), rule)
        )
        finding = coalesce(finding, when(~status_matches, "wrong_status"))
    findings = members.select(lit(dimension.table), col(key).cast("string"), finding)
    return findings.toDF("table_name", "id_value", "finding").where(
        "finding IS NOT NULL"
    )


def find_ids_with_multiple_owners(
    flat_df: DataFrame, id_columns: Sequence[str], owner: str
) -> DataFrame:
    """Return the ids linked to more than one ``owner``, with the owner count and the minimum and maximum owner."""
    return (
        flat_df.unpivot(owner, list(id_columns), "id_column", "id_value")
        .where(all_not_null(["id_value", owner]))
        .groupBy("id_column", "id_value", owner)
        .count()
        .groupBy("id_column", "id_value")
        .agg(
            count("*").alias("owners"),
            F.min(owner).alias("least_owner"),
            F.max(owner).alias("greatest_owner"),
            F.sum("count").alias("source_rows"),
        )
        .where("owners > 1")
    )
