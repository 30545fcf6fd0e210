"""Small helpers for shaping results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    explode,
    grouping,
    when,
    zeroifnull,
)

from snowloom.functions.columns import name_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_missing_labels(
    counts_df: DataFrame,
    column: str,
    labels: Sequence[str],
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Return one row per label from a report grouped by ``column``, filling nulls in ``zero_fill_cols`` with 0."""
    labels_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        explode(name_array(labels)).alias(column)
    )
    # Safe to broadcast: at most one row per label.
    return labels_df.join(broadcast(counts_df), column, "left").fillna(
        0, list(zero_fill_cols)
    )


def compute_subtotals(
    df: DataFrame, labels: Mapping[str, str], **counts: Column
) -> DataFrame:
    """Compute ``counts`` for every subset (cube) of the columns in ``labels``.

    ``grain`` concatenates the labels of each row's grouping columns, which distinguishes subtotals from
    nulls in the data. The ``total`` row is returned even if the input is empty.
    """
    grouped_by = concat_ws(
        "_", *(when(grouping(name) == 0, label) for name, label in labels.items())
    )
    cube_df = df.cube(*labels).agg(
        when(grouped_by == "", "total").otherwise(grouped_by).alias("grain"),
        *(count.alias(name) for name, count in counts.items()),
    )
    default_total_df = df.sparkSession.sql("SELECT 'total' AS grain")
    return (
        union_by_name([cube_df, default_total_df])
        .groupBy("grain", *labels)
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in counts))
    )
