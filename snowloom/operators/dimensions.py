"""Build dimensions from a flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from snowloom.functions.columns import all_not_null, quoted
from snowloom.operators.joins import prefilter_by_keys
from snowloom.operators.keys import content_key, require_distinct_keys
from snowloom.operators.ranges import with_row_number
from snowloom.operators.status import activity_status
from snowloom.operators.survivors import struct_field_exprs, min_per_key, min_struct
from snowloom.plans.layout import Dimension, GeneratedDimension, NaturalDimension
from snowloom.sources.scratch import materialize_if_large


def build_dimension(flat_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table. The result is independent of row order, duplicates and partitioning in ``flat_df``."""
    if isinstance(dimension, NaturalDimension):
        return _build_natural_dimension(flat_df, dimension)
    return build_new_members(flat_df, dimension)


def build_new_members(
    flat_df: DataFrame,
    dimension: GeneratedDimension,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Assign surrogate keys to distinct attribute combinations that have no nulls and are not in ``existing_df``.

    Sequential keys continue after the maximum in ``existing_df``. Content keys are checked for collisions
    across both new and existing members.
    """
    key = dimension.key
    attributes = list(dimension.attributes)
    members_df = flat_df.where(all_not_null(attributes)).select(*attributes).distinct()
    if existing_df is not None:
        members_df = members_df.join(
            prefilter_by_keys(existing_df, flat_df, attributes), attributes, "left_anti"
        )
    if dimension.content_keys:
        keyed_df = materialize_if_large(
            members_df.select(content_key(attributes).alias(key), *attributes)
        )
        require_distinct_keys(
            keyed_df if existing_df is None else keyed_df.unionByName(existing_df),
            key,
            attributes,
        )
        return keyed_df
    max_key = (
        0 if existing_df is None else existing_df.agg(zeroifnull(F.max(key))).first()[0]
    )
    return with_row_number(
        members_df, dimension.numbering_order, key, start=max_key + 1
    )


def filter_member_rows(flat_df: DataFrame, dimension: NaturalDimension) -> DataFrame:
    """Return the dimension's source rows, excluding null keys if ``drop_null_key`` is set."""
    return (
        flat_df.where(col(dimension.key).isNotNull())
        if dimension.drop_null_key
        else flat_df
    )


def deduplicate_members(
    dimension_df: DataFrame, dimension: GeneratedDimension
) -> DataFrame:
    """Deduplicate an external dimension table for use in lookups, keeping the lowest key per member."""
    return dimension_df.groupBy(*dimension.attributes).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def _build_natural_dimension(
    flat_df: DataFrame, dimension: NaturalDimension
) -> DataFrame:
    source_df = filter_member_rows(flat_df, dimension)
    rule = dimension.status
    if rule is None:
        return min_per_key(source_df, [dimension.key], dimension.attributes)
    # Compute attributes and status in one aggregation. A null key identifies no entity, so its status is null.
    status = when(
        col(dimension.key).isNotNull(), activity_status(F.max(rule.time), rule)
    )
    return (
        source_df.groupBy(dimension.key)
        .agg(
            min_struct(dimension.attributes).alias("_least"), status.alias(rule.column)
        )
        .selectExpr(
            quoted(dimension.key),
            *struct_field_exprs("_least", dimension.attributes),
            quoted(rule.column),
        )
    )
