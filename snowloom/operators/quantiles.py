"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from snowloom.operators.ranges import sum_after, sum_before, with_running_aggregates


def exact_quantiles(
    df: DataFrame, key: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute exact quantiles for each key with n > 0 non-null values.

    Quantile q is linearly interpolated at the zero-based position q(n - 1).

    Spark's ``percentile`` holds all values of a group in one task. Here running counts give each value's
    position range, and only the values adjacent to a quantile contribute to the result.
    """
    counts_df = df.where(col(value_col).isNotNull()).groupBy(*key, value_col).count()
    ranked_df = with_running_aggregates(
        counts_df,
        key,
        [value_col],
        _below=sum_before("count"),
        _above=sum_after("count"),
    )
    start = col("_below")
    end = col("_below") + col("count")
    last_position = end + col("_above") - 1

    def get_value_at(position: Column) -> Column:
        return F.max(when((start <= position) & (position < end), col(value_col)))

    def interpolate_quantile(q: float) -> Column:
        position = last_position * q
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        fraction = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)

    return ranked_df.groupBy(*key).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
