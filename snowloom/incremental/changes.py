"""Shared merge helpers for record versioning and replacing existing rows with changed ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snowloom.operators.joins import split_by_keys
from snowloom.operators.survivors import latest_per_key
from snowloom.parallel import map_concurrently
from snowloom.plans.layout import Fact, GeneratedDimension, NaturalDimension
from snowloom.sources.merged import BucketedTable
from snowloom.sources.store import TableStore
from snowloom.warehouse.snowflake import last_seen_table, require_mergeable

# Orders records, with higher values being newer. Null for rows from the initial full load.
VERSION_COLUMN = "record_id"
NULL_KEY_TABLE = "RecordsWithoutKey"


def without_copies(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by record ID."""
    return latest_per_key(records, [VERSION_COLUMN], VERSION_COLUMN)


def with_initial_version(df: DataFrame) -> DataFrame:
    """Add a null version to full-load rows so that any incremental record supersedes them."""
    return df.withColumn(VERSION_COLUMN, lit(None).cast("bigint"))


def open_for_merging(
    store: TableStore,
    specs: Sequence[NaturalDimension | Fact],
    generated_dims: Sequence[GeneratedDimension] = (),
) -> list[BucketedTable]:
    """Open the target tables of a merge that also extends ``generated_dims``. None of them need to exist yet.

    Tables written by ``normalize`` are bucketed and given the columns that merges require. If merging would
    reassign keys or lose rows, the folder is rejected and left unmodified.
    """
    tables, full_loads = open_with_full_load(store, specs, generated_dims)
    map_concurrently(
        store.spark, lambda spec: tables[spec].replace(full_loads[spec]), full_loads
    )
    return list(tables.values())


def open_with_full_load(
    store: TableStore,
    specs: Sequence[NaturalDimension | Fact],
    generated_dims: Sequence[GeneratedDimension] = (),
) -> tuple[
    dict[NaturalDimension | Fact, BucketedTable],
    dict[NaturalDimension | Fact, DataFrame],
]:
    """Like ``open_for_merging``, but return any unbucketed full-load rows for the caller to write."""
    tables = {spec: BucketedTable(store, spec.table, spec.key) for spec in specs}
    require_mergeable(store, [*generated_dims, *specs])
    unbucketed_specs = [
        spec
        for spec, table in tables.items()
        if table.exists() and not table.is_partitioned()
    ]
    for spec in unbucketed_specs:
        if tuple(tables[spec].read().columns) != spec.columns:
            raise ValueError(
                f"{spec.table} in {store.folder.path} has other columns than declared"
            )

    def read_full_load(spec: NaturalDimension | Fact) -> DataFrame:
        df = tables[spec].read()
        if isinstance(spec, NaturalDimension) and spec.status:
            df = df.join(
                store.working_store().read(last_seen_table(spec)), spec.key, "left"
            )
        return with_initial_version(df)

    return tables, {spec: read_full_load(spec) for spec in unbucketed_specs}


def quarantine_null_keys(store: TableStore, records: DataFrame, key: str) -> None:
    """Merge records with a null key into the quarantine table, deduplicating across merges."""
    BucketedTable(store, NULL_KEY_TABLE, VERSION_COLUMN).merge(
        records.where(col(key).isNull()), without_copies
    )


def apply_changes(
    table: BucketedTable, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert changes, replacing all rows with a matching key. Return the unchanged rows and the logged changes.

    Each merge overwrites the change log, ``<table>Changes``.
    """
    changes = table.store.write(f"{table.name}Changes", changes)
    if affected_partitions := table.partitions_of(changes):
        _, retained_rows = split_by_keys(
            table.read(affected_partitions), changes.select(table.key)
        )
        table.rewrite(retained_rows.unionByName(changes.select(*retained_rows.columns)))
    _, unchanged = split_by_keys(table.read(), changes.select(table.key))
    return unchanged, changes
