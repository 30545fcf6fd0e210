"""Archive the fact rows of inactive members, along with the dimension rows that only they reference."""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, every, lit

from snowloom.operators.frames import union_by_name
from snowloom.operators.joins import split_by_keys
from snowloom.operators.status import get_activity_by_key
from snowloom.parallel import map_concurrently, run_concurrently
from snowloom.plans.layout import INACTIVE, Fact, NaturalDimension
from snowloom.sources.scratch import materialize, scratch_scope
from snowloom.sources.store import TableStore

Table = NaturalDimension | Fact


def archive_inactive(
    tables: Mapping[Table, DataFrame],
    fact: Fact,
    owner_dim: NaturalDimension,
    store: TableStore,
) -> DataFrame:
    """Write every input row, unchanged, to either the ``archive`` or the ``remaining`` substore.

    All fact rows of an ``owner_dim`` member are archived if their timestamps show the member is inactive.
    A dimension row is archived if it is referenced by an archived row and by no remaining row, which preserves
    referential integrity among the remaining rows. The inputs are not modified, so reruns produce the same split.
    Returns the archived row count (``moved_rows``) per table and ID.
    """
    archive = store.substore("archive")
    remaining = store.substore("remaining")
    referencing_tables = {
        target: [table for table in tables if target.key in table.attributes]
        for target in tables
    }
    splits: dict[Table, list[DataFrame]] = {}

    def get_keys_to_archive(table: Table) -> DataFrame:
        if table == fact:
            statuses = get_activity_by_key(
                tables[fact], owner_dim.key, owner_dim.status, "last_seen"
            )
            return statuses.where(col(owner_dim.status.column) == INACTIVE).select(
                owner_dim.key
            )
        references = union_by_name(
            df.select(table.key, lit(is_archived).alias("moves"))
            for referencing_table in referencing_tables[table]
            for df, is_archived in zip(splits[referencing_table], (True, False))
        )
        return (
            references.groupBy(table.key)
            .agg(every("moves").alias("moves"))
            .where("moves")
            .drop("moves")
        )

    def split_and_write(table: Table) -> list[DataFrame]:
        name, (to_archive, to_keep) = table.table, split_by_keys(
            tables[table], materialize(get_keys_to_archive(table))
        )
        return run_concurrently(
            store.spark,
            lambda: archive.write(name, to_archive),
            lambda: remaining.write(name, to_keep),
        )

    archive.begin_run()
    remaining.begin_run()
    # Split each table only after all tables with a foreign key to it have been split.
    sorter = TopologicalSorter(referencing_tables)
    sorter.prepare()
    with scratch_scope(store.spark):
        while ready := sorter.get_ready():
            splits |= map_concurrently(store.spark, split_and_write, ready)
            sorter.done(*ready)
    archived_ids = union_by_name(
        archived.select(
            lit(table.table).alias("table_name"),
            col(table.key).cast("string").alias("id_value"),
        )
        for table, (archived, _) in splits.items()
    )
    return archived_ids.groupBy("table_name", "id_value").agg(
        count("*").alias("moved_rows")
    )
