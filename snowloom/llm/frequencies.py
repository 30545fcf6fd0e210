"""Count items in texts and sum per-item values for each text, when the item table is too large to broadcast.

The most frequent items, up to a given limit, are broadcast and summed map-side. Only the remaining items
are shuffled and joined to their values. This removes hot keys from the join without dropping any items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from snowloom.llm.chunks import MEGABYTE, iter_chunks, release_memory
from snowloom.operators.joins import lookup
from snowloom.sources.scratch import materialize

# A task aggregates its buffered counts above this many rows, and flushes them if over half this many remain.
MAX_BUFFERED_COUNTS = 1_500_000


def count_items(
    texts: DataFrame, count_fn: Callable[[pa.Array], pa.Table], item_type: str
) -> DataFrame:
    """Materialize the total ``count`` of each ``item`` in a text column, using ``count_fn`` to count each chunk."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for (chunk,) in iter_chunks((batch.columns for batch in batches), MEGABYTE):
            buffer.append(count_fn(chunk))
            if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                buffer = [_add_up(buffer)]
                if len(buffer[0]) > MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            buffer = [_add_up(buffer)]
            yield from buffer.pop().to_batches()
        release_memory()

    partial_counts = texts.mapInArrow(
        count_partition, f"item {item_type}, count bigint"
    )
    return materialize(
        partial_counts.groupBy("item").agg(F.sum("count").alias("count"))
    )


def _add_up(counts: list[pa.Table]) -> pa.Table:
    release_memory()
    table = pa.concat_tables(counts)
    if not pa.types.is_integer(table["item"].type) or not len(table):
        sums = table.group_by("item", use_threads=False).aggregate([("count", "sum")])
        return pa.table({"item": sums["item"], "count": sums["count_sum"]})
    # For integer keys, sort-based aggregation uses far less memory than hash aggregation.
    items = np.concatenate(table["item"].chunks)
    order = np.argsort(items, kind="stable")
    items = items[order]
    starts = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    items = items[starts]
    return pa.table(
        {
            "item": items,
            "count": np.add.reduceat(
                np.concatenate(table["count"].chunks)[order], starts
            ),
        }
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram of at most 1,008 bins."""
    count_bin = floor(log2("count") * 16)
    cumulative_rows = 0
    for bin_index, n_rows in sorted(
        counts.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.where(count_bin > bin_index)
    return counts


def sum_per_text(
    docs: DataFrame,
    id: str,
    first_pass: Column,
    values_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the id and ``first_pass`` sums for each row of ``docs``, with the values of rare items added.

    ``first_pass`` is a struct of partial sums plus ``rare``, the items it skipped. ``values_fn`` takes distinct
    items and returns each ``item`` with its contributions, in columns named after the sums to update.
    """
    partial_sums = docs.select(id, first_pass, monotonically_increasing_id()).toDF(
        "id", "first", "row"
    )
    partial_sums = materialize(partial_sums.select("id", "row", "first.*"))
    rare_items = partial_sums.select("row", explode("rare").alias("item"))
    item_values = values_fn(rare_items.select("item").distinct())
    value_cols = [name for name in item_values.columns if name != "item"]
    rare_sums = lookup(rare_items, item_values, ["item"], how="inner").groupBy("row")
    rare_sums = rare_sums.agg(
        struct(*(F.sum(name).alias(name) for name in value_cols)).alias("added")
    )
    totals = {name: col(name) + zeroifnull(col("added")[name]) for name in value_cols}
    return (
        partial_sums.join(rare_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "rare", "added")
        .withColumnRenamed("id", id)
    )
