"""Incrementally update a fact table from new and corrected records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from snowloom.functions.times import utc_month
from snowloom.incremental.changes import (
    VERSION_COLUMN,
    apply_changes,
    open_for_merging,
    quarantine_null_keys,
    with_initial_version,
)
from snowloom.incremental.dimensions import extend_dimensions
from snowloom.operators.dimensions import deduplicate_members
from snowloom.operators.facts import DimensionTables, with_generated_keys
from snowloom.operators.joins import prefilter_by_keys, split_by_keys
from snowloom.operators.survivors import latest_per_key
from snowloom.parallel import run_concurrently
from snowloom.plans.layout import Fact, Layout
from snowloom.sources.merged import MergedTable
from snowloom.sources.scratch import materialize, materialize_if_large, scratch_scope
from snowloom.sources.store import TableStore


def newest_fact_rows(
    records: DataFrame, layout: Layout, dim_tables: DimensionTables
) -> DataFrame:
    """Build a versioned fact row from the latest record for each non-null key."""
    fact = layout.fact
    source_rows = records.where(col(fact.key).isNotNull()).select(
        *layout.fact_source_columns, VERSION_COLUMN
    )
    keyed_rows = with_generated_keys(source_rows, layout, dim_tables)
    return latest_per_key(
        keyed_rows.select(*fact.columns, VERSION_COLUMN), [fact.key], VERSION_COLUMN
    )


def _filter_newer_changes(
    changes: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Keep changes with a new key or a newer version, and add the ``outcome`` of applying them."""
    changes = materialize_if_large(changes)
    max_version = struct(F.max(VERSION_COLUMN).alias("version"))
    stored_versions = (
        prefilter_by_keys(existing, changes, [key])
        .groupBy(key)
        .agg(max_version.alias("_stored"))
    )
    return (
        changes.join(stored_versions, key, "left")
        .where(f"_stored.version IS NULL OR _stored.version < {VERSION_COLUMN}")
        .selectExpr(
            "* EXCEPT (_stored)",
            "if(_stored IS NULL, 'inserted', 'replaced') AS outcome",
        )
    )


def upsert_fact(store: TableStore, layout: Layout, records: DataFrame) -> DataFrame:
    """Upsert records into the stored fact table and return it with each row's ``outcome`` for this merge.

    Dimensions are extended first, so the fact table never references a missing member. The latest record
    for a key then replaces all rows with that key, unless the same or a newer version is already stored.
    Changes are also logged to ``<table>Changes``, and only the affected buckets are rewritten.
    Records with a null key accumulate across merges in the ``RecordsWithoutKey`` quarantine table.
    """
    key, (table,) = layout.fact.key, open_for_merging(
        store, [layout.fact], layout.generated
    )
    extended_dims, _ = run_concurrently(
        store.spark,
        lambda: extend_dimensions(store, layout.generated, records),
        lambda: quarantine_null_keys(store, records, key),
    )
    with scratch_scope(store.spark):
        existing = table.read(table.partitions_of(records))
        dim_tables = {
            dim: deduplicate_members(members, dim)
            for dim, members in extended_dims.items()
        }
        incoming = newest_fact_rows(records, layout, dim_tables).select(
            *existing.columns
        )
        unchanged, changes = apply_changes(
            table, _filter_newer_changes(incoming, existing, key)
        )
    return unchanged.withColumn("outcome", lit("kept")).unionByName(changes)


class MonthlyFact:
    """A fact table with one row per key, partitioned by the UTC ``month`` of its ``time`` column.

    Rows with a null timestamp get their own partition.
    """

    def __init__(self, store: TableStore, fact: Fact, time: str, month: str) -> None:
        self._table = MergedTable(store, fact.table, month, utc_month(time))
        self._key = fact.key
        self._time = time
        if self._table.exists() and not self._table.is_partitioned():
            raise ValueError(
                f"{fact.table} in {store.folder.path} isn't stored by month"
            )

    def start_with(self, fact: DataFrame) -> None:
        """Write the initial full load if the table doesn't exist yet."""
        if not self._table.exists():
            self._table.replace(with_initial_version(fact))

    def refresh(self, changes: DataFrame) -> list[date | None]:
        """Upsert the output of ``newest_fact_rows`` and return the rewritten months.

        Only the old and new partitions of changed rows are rewritten. Files in other partitions are untouched.
        """
        table = self._table
        key_and_time = [self._key, self._time]
        with scratch_scope(table.store.spark):
            changes = materialize(
                _filter_newer_changes(changes, table.read(), self._key).drop("outcome")
            )
            stale_rows, _ = split_by_keys(
                table.read().select(key_and_time), changes.select(self._key)
            )
            stale_rows = materialize(stale_rows)
            affected_months = table.partitions_of(
                stale_rows.union(changes.select(key_and_time))
            )
            if affected_months:
                _, retained_rows = split_by_keys(
                    table.read(affected_months), changes.select(self._key)
                )
                table.rewrite(retained_rows.unionByName(changes), vacated=stale_rows)
        return affected_months
