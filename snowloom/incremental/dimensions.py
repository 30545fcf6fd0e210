"""Incrementally update dimension tables from new records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct, when

from snowloom.incremental.changes import VERSION_COLUMN, apply_changes, open_for_merging
from snowloom.operators.dimensions import build_new_members
from snowloom.operators.facts import DimensionTables
from snowloom.operators.joins import prefilter_by_keys
from snowloom.operators.status import activity_status
from snowloom.operators.survivors import struct_field_exprs, min_struct, latest_per_key
from snowloom.parallel import map_concurrently
from snowloom.plans.layout import GeneratedDimension, NaturalDimension
from snowloom.sources.scratch import materialize_if_large, scratch_scope
from snowloom.sources.store import TableStore


def import_dimensions(store: TableStore, tables: DimensionTables) -> None:
    """Copy external dimension tables into the store, skipping those it already has."""

    def import_if_missing(dimension: GeneratedDimension) -> None:
        if not store.is_finished(dimension.table):
            store.write(dimension.table, tables[dimension].select(*dimension.columns))

    map_concurrently(store.spark, import_if_missing, tables)


def extend_dimensions(
    store: TableStore, dimensions: Iterable[GeneratedDimension], records: DataFrame
) -> DimensionTables:
    """Append new members found in ``records`` to each dimension and return the full tables.

    New surrogate keys continue from the current maximum without gaps. Existing keys never change.
    """

    def extend_dimension(dimension: GeneratedDimension) -> DataFrame:
        if not store.is_finished(dimension.table):
            return store.write(dimension.table, build_new_members(records, dimension))
        new_members = build_new_members(records, dimension, store.read(dimension.table))
        if not new_members.isEmpty():
            store.append(dimension.table, new_members)
        return store.read(dimension.table)

    with scratch_scope(store.spark):
        return map_concurrently(store.spark, extend_dimension, dimensions)


def newest_members(records: DataFrame, dimension: NaturalDimension) -> DataFrame:
    """Return each key's latest attributes and version, plus its last-seen time if the dimension has a status.

    The output includes all required input columns, so results from several batches can be merged again.
    """
    if dimension.status is None:
        return latest_per_key(
            records.select(*dimension.columns, VERSION_COLUMN),
            [dimension.key],
            VERSION_COLUMN,
        )
    # Wrap the version in a struct so a full-load row's null version sorts as oldest instead of being skipped.
    latest_attributes = max_by(struct(*dimension.attributes), struct(VERSION_COLUMN))
    return _with_status(records, dimension, latest_attributes, F.max(VERSION_COLUMN))


def build_initial_members(flat_df: DataFrame, dimension: NaturalDimension) -> DataFrame:
    """Build the full load of a dimension with a status, using the same schema as ``newest_members``."""
    return _with_status(
        flat_df, dimension, min_struct(dimension.attributes), lit(None).cast("bigint")
    )


def _with_status(
    df: DataFrame, dimension: NaturalDimension, attributes: Column, version: Column
) -> DataFrame:
    rule = dimension.status
    last_seen = F.max(rule.time)
    status = when(
        col(dimension.key).isNotNull(), activity_status(last_seen, rule)
    ).alias(rule.column)
    members = df.groupBy(dimension.key).agg(
        attributes.alias("_member"),
        status,
        last_seen.alias(rule.time),
        version.alias(VERSION_COLUMN),
    )
    return members.select(
        dimension.key,
        *struct_field_exprs("_member", dimension.attributes),
        rule.column,
        rule.time,
        VERSION_COLUMN,
    )


def get_changed_members(
    existing: DataFrame, incoming: DataFrame, dimension: NaturalDimension
) -> DataFrame:
    """Return the members that ``incoming`` inserts or updates in a dimension with a status.

    ``incoming`` is the output of ``newest_members``, and keys must not be null. A newer record overwrites
    all attributes, but the last-seen time never decreases. Each row has the columns of ``existing`` plus
    ``previous_status`` and ``outcome``: inserted, updated, or unchanged if only its last-seen time or
    version advanced.
    """
    key, rule = dimension.key, dimension.status

    def pack_members(members: DataFrame, alias: str) -> DataFrame:
        member = struct(
            struct(*dimension.attributes).alias("values"),
            rule.column,
            rule.time,
            VERSION_COLUMN,
        )
        return members.select(key, member.alias(alias))

    old, new = col("old"), col("new")
    should_overwrite = coalesce(new[VERSION_COLUMN] > old[VERSION_COLUMN], lit(True))
    values = when(should_overwrite, new["values"]).otherwise(old["values"])
    last_seen = greatest(old[rule.time], new[rule.time])
    is_unchanged = values.eqNullSafe(old["values"]) & activity_status(
        last_seen, rule
    ).eqNullSafe(old[rule.column])
    return (
        pack_members(incoming, "new")
        .join(
            pack_members(prefilter_by_keys(existing, incoming, [key]), "old"),
            key,
            "left",
        )
        .where(should_overwrite | ~last_seen.eqNullSafe(old[rule.time]))
        .withColumn("_member", values)
        .select(
            key,
            "_member.*",
            activity_status(last_seen, rule),
            last_seen.alias(rule.time),
            greatest(old[VERSION_COLUMN], new[VERSION_COLUMN]).alias(VERSION_COLUMN),
            old[rule.column].alias("previous_status"),
            when(old.isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
            .alias("outcome"),
        )
    )


def upsert_members(
    store: TableStore, dimension: NaturalDimension, records: DataFrame
) -> DataFrame:
    """Upsert records into the stored dimension and return all members with the ``get_changed_members`` schema.

    Changes are also logged to ``<table>Changes``. Only the affected buckets are rewritten.
    """
    (table,) = open_for_merging(store, [dimension])
    with scratch_scope(store.spark):
        incoming = materialize_if_large(
            newest_members(records.where(col(dimension.key).isNotNull()), dimension)
        )
        existing = table.read(table.partitions_of(incoming))
        unchanged, changes = apply_changes(
            table, get_changed_members(existing, incoming, dimension)
        )
    audit_columns = {
        "previous_status": col(dimension.status.column),
        "outcome": lit("unchanged"),
    }
    return unchanged.withColumns(audit_columns).unionByName(changes)
