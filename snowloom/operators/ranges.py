"""Distributed row numbers and running aggregates that avoid moving a whole table or group into one task.

Rows are range-partitioned by sort order, which splits large groups evenly. Each partition is processed
independently and then adjusted by offsets from the other partitions. Range boundaries are sampled, so the
partitions are materialized to prevent rows from changing partition after an executor failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from snowloom.sources.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _has_single_partition(partitioned_df: DataFrame) -> bool:
    """Check whether AQE coalesced a small input into one partition, in which case no offsets are needed."""
    return len(partitioned_df.inputFiles()) <= 1


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers from ``start``. ``order`` must have no ties."""
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS _position",
        )
    )
    if _has_single_partition(partitioned_df):
        partition_offset = lit(start)
    else:
        # Safe to collect: one count per shuffle partition, regardless of input size.
        sizes = dict(partitioned_df.groupBy("_range").count().collect())
        offsets = accumulate(
            (sizes.get(index, 0) for index in range(max(sizes))), initial=start
        )
        partition_offset = expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
        )
    return partitioned_df.select(
        (partition_offset + col("_position")).alias(output_col), *rows.columns
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``column`` over the preceding or following rows in a group, excluding the current row."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, column: str, key: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate of ``column`` as a window expression."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*key).orderBy(*map(direction, order))
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def sum_before(column: str) -> RunningAggregate:
    """Sum the preceding rows; 0 for the first row."""
    return RunningAggregate(column, F.sum, _add)


def sum_after(column: str) -> RunningAggregate:
    """Sum the following rows; 0 for the last row."""
    return RunningAggregate(column, F.sum, _add, looks_ahead=True)


def max_before(column: str) -> RunningAggregate:
    """Take the maximum over the preceding rows; null if they have no non-null values."""
    return RunningAggregate(column, F.max, greatest)


def min_after(column: str) -> RunningAggregate:
    """Take the minimum over the following rows; null if they have no non-null values."""
    return RunningAggregate(column, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``key``, including null keys. ``order`` must have no ties within a key."""
    partitioned_df = materialize(
        rows.repartitionByRange(*key, *order).withColumn("_range", spark_partition_id())
    )
    window_key = ["_range", *key]
    partial_df = partitioned_df.withColumns(
        {name: agg.over(agg.column, window_key, order) for name, agg in columns.items()}
    )
    if _has_single_partition(partitioned_df):
        offsets = dict.fromkeys(columns, lit(None))
    else:
        # Only a partition's first and last keys can span partitions, so at most two rows per partition are broadcast.
        offsets_df = broadcast(_compute_partition_offsets(partitioned_df, key, columns))
        partial_df = partial_df.join(
            offsets_df, struct(*window_key) == col("_piece"), "left"
        )
        offsets = {name: col("_carried")[name] for name in columns}
    totals = (
        agg.combine(col(name), offsets[name]).alias(name)
        for name, agg in columns.items()
    )
    return partial_df.select(*rows.columns, *totals)


def _compute_partition_offsets(
    partitioned_df: DataFrame, key: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """For each partition of a multi-partition key, aggregate that key's preceding or following partitions."""
    key_struct = struct(*key)
    # Safe to broadcast: one row per partition.
    boundary_keys_df = partitioned_df.groupBy("_range").agg(
        array(F.min(key_struct), F.max(key_struct)).alias("_outer_keys")
    )
    boundary_rows_df = partitioned_df.join(broadcast(boundary_keys_df), "_range").where(
        array_contains("_outer_keys", key_struct)
    )
    partition_aggs_df = boundary_rows_df.groupBy("_range", *key).agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in columns.items())
    )
    offsets = (
        agg.over(name, key, ["_range"]).alias(name) for name, agg in columns.items()
    )
    return (
        partition_aggs_df.select(
            struct("_range", *key).alias("_piece"),
            struct(*offsets).alias("_carried"),
            count("*").over(Window.partitionBy(*key)).alias("_pieces"),
        )
        .where("_pieces > 1")
        .drop("_pieces")
    )
