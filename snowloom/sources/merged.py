"""Tables that merges and streams update incrementally by overwriting only the affected partitions.

Each table is a plain partitioned folder containing exactly its current rows, so any reader can use it.
A job that fails while overwriting its own input would lose data, so the new partition contents are
written to a staging table first. An interrupted publish is completed the next time the table is opened.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    every,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from snowloom.operators.screening import split_possible_matches
from snowloom.sources.scratch import input_bytes, is_broadcastable
from snowloom.sources.store import Partition, TableStore

MIN_BUCKETS = 4
BYTES_PER_BUCKET = 128 * 2**20
MAX_FILES_PER_PARTITION = 32

MergeFunction = Callable[[DataFrame], DataFrame]


def in_partitions(column: str, partitions: Collection[Partition]) -> Column:
    """Build a filter for the given partition values, which may include None. It never evaluates to null."""
    matches_non_null = col(column).isin(
        [value for value in partitions if value is not None]
    )
    return when(col(column).isNull(), None in partitions).otherwise(matches_non_null)


class MergedTable:
    """A table in a store, partitioned by ``column``: a number or date computed by ``partition_expr``."""

    def __init__(
        self, store: TableStore, name: str, column: str, partition_expr: Column
    ) -> None:
        self.store = store
        self.name = name
        self.column = column
        self._rule = partition_expr
        self._staging = store.working_store()
        self._staged = f"{name}Staged"
        self._publish()

    @property
    def notes(self) -> dict[str, Any]:
        """The table's commit metadata, including ``notes`` from its writes; empty if the table doesn't exist."""
        return self.store.receipt(self.name) or {}

    def exists(self) -> bool:
        """Return whether the table has been committed, partitioned or not."""
        return self.store.is_finished(self.name)

    def is_partitioned(self) -> bool:
        """Return whether the stored table is partitioned by this partition column."""
        return self.notes.get("partitioned_by") == self.column

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read some or all partitions, without the partition column. The next write invalidates the result."""
        df = self.store.read(self.name)
        return (
            df
            if partitions is None
            else df.where(in_partitions(self.column, partitions))
        ).drop(self.column)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values of ``rows``."""
        return [value for (value,) in rows.select(self._rule).distinct().collect()]

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``, which may be derived from the table itself."""
        if self.exists():
            self._stage(rows.withColumn(self.column, self._rule), notes, whole=True)
        else:
            df = rows.withColumn(self.column, self._rule).hint("rebalance", self.column)
            self._write_whole(df, self.store.file_format, notes)

    def rewrite(
        self, rows: DataFrame, vacated: DataFrame | None = None, **notes: Any
    ) -> None:
        """Overwrite the partitions of ``rows``, and truncate any partitions of ``vacated`` that receive no rows."""
        df = rows.withColumn(self.column, self._rule)
        if vacated is not None:
            tombstones = vacated.select(
                self._rule.alias(self.column), lit(True).alias("_vacated")
            ).distinct()
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._stage(df, notes, whole=False)

    def merge(self, changes: DataFrame, merge_fn: MergeFunction) -> None:
        """Merge materialized changes: ``merge_fn`` reduces them and the affected partitions to the current rows."""
        if not self.exists():
            self.replace(merge_fn(changes))
        elif affected_partitions := self.partitions_of(changes):
            self.rewrite(
                self._combined(self.read(affected_partitions), changes, merge_fn)
            )

    def _combined(
        self, existing: DataFrame, changes: DataFrame, merge_fn: MergeFunction
    ) -> DataFrame:
        return merge_fn(existing.unionByName(changes))

    def _stage(self, df: DataFrame, notes: dict[str, Any], whole: bool) -> None:
        pending = {"whole": whole, "format": self.notes["format"], "notes": notes}
        self._staging.write(self._staged, df, pending=pending)
        self._publish()

    def _publish(self) -> None:
        """Copy staged data into the table, then clear the staging table. This operation is idempotent."""
        pending = (self._staging.receipt(self._staged) or {}).get("pending")
        if not pending:
            return
        staged = self._staging.read(self._staged)
        empty_partitions = []
        if "_vacated" in staged.columns:
            partition_flags = staged.groupBy(self.column).agg(
                every(isnotnull("_vacated")).alias("_is_empty")
            )
            empty_partitions = [
                value for value, _ in partition_flags.where("_is_empty").collect()
            ]
            staged = staged.where("_vacated IS NULL").drop("_vacated")
        staged = self._in_few_files(staged)
        if pending["whole"]:
            self._write_whole(staged, pending["format"], pending["notes"])
        else:
            self.store.write_partitions(
                self.name, staged, self.column, empty_partitions, **pending["notes"]
            )
        self._staging.write(self._staged, self.store.spark.range(0))

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance staged data by partition if it is small or would otherwise produce too many files."""
        if not is_broadcastable(df):
            file_counts = (
                df.select(self.column, spark_partition_id())
                .distinct()
                .groupBy(self.column)
                .count()
            )
            if file_counts.where(col("count") > MAX_FILES_PER_PARTITION).isEmpty():
                return df
        # Adaptive query execution splits skewed partitions across tasks.
        return df.hint("rebalance", self.column)

    def _write_whole(
        self, df: DataFrame, file_format: str, notes: dict[str, Any]
    ) -> None:
        target_store = TableStore(self.store.spark, self.store.folder.path, file_format)
        target_store.write(
            self.name, df, [self.column], partitioned_by=self.column, **notes
        )


class BucketedTable(MergedTable):
    """A merged table partitioned into hash buckets of ``key``. The bucket count grows with the table.

    The merge function must process each key independently and leave up-to-date rows unchanged, because
    rows unaffected by the changes are simply copied.
    """

    def __init__(self, store: TableStore, name: str, key: str) -> None:
        self.key = key
        super().__init__(store, name, "bucket", self._bucket(MIN_BUCKETS))
        if self.is_partitioned():
            self._rule = self._bucket(self.notes["buckets"])
            if input_bytes(self.read()) > 2 * BYTES_PER_BUCKET * self.notes["buckets"]:
                self.replace(self.read())

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``, deriving the bucket count from their input size."""
        self._replace(rows, input_bytes(rows), notes)

    def replace_by_merge(
        self, rows: DataFrame, changes: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Perform ``replace`` followed by ``merge`` in a single write."""
        self._replace(
            self._combined(rows, changes, merge_fn),
            input_bytes(rows) + input_bytes(changes),
            {},
        )

    def _replace(self, rows: DataFrame, size: int, notes: dict[str, Any]) -> None:
        buckets = max(MIN_BUCKETS, math.ceil(size / BYTES_PER_BUCKET))
        self._rule = self._bucket(buckets)
        super().replace(rows, buckets=buckets, **notes)

    def _combined(
        self, existing: DataFrame, changes: DataFrame, merge_fn: MergeFunction
    ) -> DataFrame:
        if is_broadcastable(existing):
            return super()._combined(existing, changes, merge_fn)
        candidates, unaffected = split_possible_matches(
            existing, changes.select(self.key)
        )
        return merge_fn(candidates.unionByName(changes)).unionByName(unaffected)

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(buckets)).cast("int")
