"""Repair a fact table from its source without changing existing surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from snowloom.incremental.dimensions import extend_dimensions
from snowloom.operators.dimensions import deduplicate_members
from snowloom.operators.facts import with_generated_keys
from snowloom.operators.joins import split_by_keys
from snowloom.operators.survivors import struct_field_exprs, min_struct
from snowloom.plans.layout import Layout
from snowloom.sources.scratch import materialize, scratch_scope
from snowloom.sources.store import TableStore


def repair_fact(
    store: TableStore, layout: Layout, fact_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Write and return ``RepairedFact``, with one row and its ``outcome`` per non-null source key.

    Missing members are first added to the stored dimensions. A stored row is *kept* if it matches any
    source version of its key. Otherwise the row is *corrected* to the version that sorts first, or *inserted*
    if the key wasn't stored. Stored rows whose key is null or absent from the source go to ``UnknownRows``.
    """
    key = layout.fact.key
    extended_dims = extend_dimensions(store, layout.generated, source_df)
    dim_tables = {
        dimension: deduplicate_members(members, dimension)
        for dimension, members in extended_dims.items()
    }
    with scratch_scope(store.spark):
        versions_df = with_generated_keys(
            source_df.select(*layout.fact_source_columns), layout, dim_tables
        )
        reconciled_df = materialize(
            _best_row_per_key(versions_df.select(*fact_df.columns), fact_df, key)
        )
        repaired_df = reconciled_df.where("outcome <> 'unknown'")
        _, unmatched_df = split_by_keys(fact_df, repaired_df.select(key))
        return store.write_all(RepairedFact=repaired_df, UnknownRows=unmatched_df)[
            "RepairedFact"
        ]


def _best_row_per_key(
    versions_df: DataFrame, fact_df: DataFrame, key: str
) -> DataFrame:
    """Select one row and its outcome per key, using a union and aggregation to avoid many-to-many join fan-out."""
    value_cols = [name for name in fact_df.columns if name != key]
    outcome = """CASE WHEN _best._unsourced THEN 'unknown' WHEN NOT _best._unstored THEN 'kept'
        WHEN _never_stored THEN 'inserted' ELSE 'corrected' END AS outcome"""
    return (
        versions_df.withColumn("_stored", lit(False))
        .union(fact_df.withColumn("_stored", lit(True)))
        .where(col(key).isNotNull())
        .groupBy(key, *value_cols)
        .agg(
            expr("every(_stored) AS _unsourced"),
            expr("every(NOT _stored) AS _unstored"),
        )
        .groupBy(key)
        .agg(
            min_struct(["_unsourced", "_unstored", *value_cols]).alias("_best"),
            expr("every(_unstored) _never_stored"),
        )
        .select(key, *struct_field_exprs("_best", value_cols), expr(outcome))
    )
