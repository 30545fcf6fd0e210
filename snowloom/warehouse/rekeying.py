"""Alternative dimension key strategies: renumbered keys, keys shared across roles, and content hash keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from snowloom.functions.columns import all_not_null
from snowloom.operators.facts import DimensionTables
from snowloom.operators.frames import union_by_name
from snowloom.operators.joins import join_lookups
from snowloom.operators.keys import content_key, require_distinct_keys
from snowloom.operators.ranges import with_row_number
from snowloom.parallel import map_concurrently
from snowloom.plans.layout import GeneratedDimension
from snowloom.plans.visits import PRIMARY_DIAGNOSIS, SECONDARY_DIAGNOSIS
from snowloom.sources.scratch import materialize_if_large, scratch_scope
from snowloom.sources.store import TableStore


def rekey_tables(
    fact_df: DataFrame,
    dimension_dfs: DimensionTables,
    store: TableStore,
    fact_name: str,
) -> DataFrame:
    """Write the dimension and fact tables with consecutive surrogate keys, plus the old-to-new ``KeyMapping``.

    Returns a scan of the new fact table. Orphaned foreign keys become null; no rows are dropped.
    """
    new_key_columns = {
        dimension.key: f"_new_{dimension.key}" for dimension in dimension_dfs
    }

    def assign_new_keys(dimension: GeneratedDimension) -> DataFrame:
        return with_row_number(
            dimension_dfs[dimension],
            [*dimension.numbering_order, dimension.key],
            new_key_columns[dimension.key],
        )

    def replace_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.select(*(new_key_columns.get(name, name) for name in columns)).toDF(
            *columns
        )

    store.begin_run()
    with scratch_scope(store.spark):
        numbered_dfs = map_concurrently(store.spark, assign_new_keys, dimension_dfs)
        key_mappings = {
            dim: df.select(dim.key, new_key_columns[dim.key])
            for dim, df in numbered_dfs.items()
        }
        rekeyed_df = join_lookups(
            fact_df,
            [(mapping_df, [dim.key]) for dim, mapping_df in key_mappings.items()],
        )
        outputs = {
            dim.table: replace_keys(df, dim.columns) for dim, df in numbered_dfs.items()
        }
        outputs[fact_name] = replace_keys(rekeyed_df, fact_df.columns)
        outputs["KeyMapping"] = union_by_name(
            mapping_df.select(lit(dim.role), "*").toDF("dimension", "old_id", "new_id")
            for dim, mapping_df in key_mappings.items()
        )
        return store.write_all(**outputs)[fact_name]


def build_shared_diagnosis_dimension(flat_df: DataFrame) -> DataFrame:
    """Build a role-playing diagnosis dimension with surrogate keys and distinct visit counts per role."""
    attributes = ("diagnosis_code", "diagnosis_desc")
    visit_diagnoses_df = union_by_name(
        flat_df.where(all_not_null(role.attributes))
        .select(*role.attributes, "visit_id", lit(role is PRIMARY_DIAGNOSIS))
        .toDF(*attributes, "visit_id", "is_primary")
        for role in (PRIMARY_DIAGNOSIS, SECONDARY_DIAGNOSIS)
    )
    members_df = (
        visit_diagnoses_df.distinct()
        .groupBy(*attributes)
        .agg(
            expr("count(visit_id) FILTER (WHERE is_primary) AS primary_visits"),
            expr("count(visit_id) FILTER (WHERE NOT is_primary) AS secondary_visits"),
        )
    )
    return with_row_number(members_df, attributes, "diagnosis_id")


def assign_content_keys(
    sources: Mapping[str, DataFrame], dimension: GeneratedDimension, key_column: str
) -> DataFrame:
    """Return each source's distinct attribute combinations with their content hash key and ``source_rows`` count.

    Raises ``KeyCollisionError`` if two different members hash to the same key, within or across sources.
    """
    attributes = dimension.attributes
    combined_df = union_by_name(
        df.select(lit(name).alias("source_table"), *attributes)
        for name, df in sources.items()
    )
    members_df = materialize_if_large(
        combined_df.groupBy("source_table", *attributes).agg(
            content_key(attributes).alias(key_column), count("*").alias("source_rows")
        )
    )
    require_distinct_keys(members_df, key_column, attributes)
    return members_df
