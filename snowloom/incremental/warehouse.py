"""Merge records into all tables of a snowflake schema, whether new or written by ``normalize``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from snowloom.incremental.changes import (
    VERSION_COLUMN,
    open_with_full_load,
    quarantine_null_keys,
)
from snowloom.incremental.dimensions import extend_dimensions, newest_members
from snowloom.incremental.facts import newest_fact_rows
from snowloom.operators.survivors import latest_per_key
from snowloom.parallel import map_concurrently, run_concurrently
from snowloom.plans.layout import Fact, Layout, NaturalDimension
from snowloom.sources.merged import MergeFunction
from snowloom.sources.scratch import materialize, scratch_scope
from snowloom.sources.store import TableStore


def merge_records(store: TableStore, layout: Layout, records_df: DataFrame) -> None:
    """Upsert records into every table. The merge is idempotent and tolerates out-of-order records.

    The latest record for each non-null key is upserted; null-key rows from the full load are unchanged.
    Generated dimensions are append-only, so surrogate keys are stable. The fact table is written last
    to preserve referential integrity. Records with a null fact key are quarantined.
    """
    spark, fact = store.spark, layout.fact
    tables, full_load = open_with_full_load(
        store, [*layout.natural, fact], layout.generated
    )

    def merge_table(
        table_spec: NaturalDimension | Fact,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
    ) -> None:
        if table_spec in full_load:
            tables[table_spec].replace_by_merge(
                full_load[table_spec], changes_df, merge_fn
            )
        else:
            tables[table_spec].merge(changes_df, merge_fn)

    def upsert_dimension(dimension: NaturalDimension) -> None:
        get_latest = partial(newest_members, dimension=dimension)
        merge_table(
            dimension, get_latest(records_df.dropna(subset=dimension.key)), get_latest
        )

    def build_fact_rows() -> DataFrame:
        return materialize(
            newest_fact_rows(
                records_df,
                layout,
                extend_dimensions(store, layout.generated, records_df),
            )
        )

    with scratch_scope(spark):
        fact_df, *_ = run_concurrently(
            spark,
            build_fact_rows,
            lambda: map_concurrently(spark, upsert_dimension, layout.natural),
            lambda: quarantine_null_keys(store, records_df, fact.key),
        )
        merge_table(
            fact, fact_df, lambda df: latest_per_key(df, [fact.key], VERSION_COLUMN)
        )
