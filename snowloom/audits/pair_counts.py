"""Count mismatched pairs of stored and source rows without materializing the pairs.

Both inputs hold their values in arrays of equal length: ``stored_values`` and ``source_values``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from snowloom.operators.joins import lookup
from snowloom.sources.scratch import materialize


def count_failing_pairs(
    stored: DataFrame, source: DataFrame, key: str, member_widths: Sequence[int]
) -> DataFrame:
    """Count ``mismatched`` and ``unresolved`` pairs per key and ``source_values``, omitting groups with no failures.

    The mismatch count is the total minus the matching pairs, which are equal at every position where both
    sides are non-null. There are only a few distinct null masks, and for any two of them the matches come
    from an equi-join of aggregated counts, so the cost is linear. The arrays concatenate the members'
    values, and ``member_widths`` gives the number of values per member.
    """
    stored = _versions(stored, key, "stored")
    source = _versions(source, key, "source")
    join_keys = [key, "stored_filled", "source_filled", "comparable"]
    match_counts = (
        lookup(
            stored, source.select(key, "source_filled").distinct(), [key], how="inner"
        )
        .withColumn("comparable", _mask_values("stored_values", "source_filled"))
        .groupBy(*join_keys)
        .agg(F.sum("stored_rows").alias("agreeing"))
    )
    stored_counts = stored.groupBy(key, "stored_filled").agg(
        F.sum("stored_rows").alias("partners")
    )
    mismatched = col("partners") - zeroifnull("agreeing")
    unresolved = when(_is_member_missing(member_widths), col("partners")).otherwise(0)
    return (
        lookup(source, stored_counts, [key], how="inner")
        .withColumn("comparable", _mask_values("source_values", "stored_filled"))
        .transform(lookup, match_counts, join_keys)
        .groupBy(key, "source_values")
        .agg(
            F.sum(col("source_rows") * mismatched).alias("mismatched"),
            F.sum(col("source_rows") * unresolved).alias("unresolved"),
        )
        .where("mismatched > 0 OR unresolved > 0")
    )


def _versions(df: DataFrame, key: str, side: str) -> DataFrame:
    not_null_mask = transform(f"{side}_values", lambda value: value.isNotNull())
    counts = df.groupBy(key, f"{side}_values").agg(count("*").alias(f"{side}_rows"))
    return materialize(counts.withColumn(f"{side}_filled", not_null_mask))


def _mask_values(values_column: str, mask_column: str) -> Column:
    return zip_with(values_column, mask_column, lambda value, keep: when(keep, value))


def _is_member_missing(widths: Sequence[int]) -> Column:
    """Return true if any member is fully populated in the source and entirely null on the stored side."""
    return reduce(
        or_,
        (
            array_min(F.slice("source_filled", start, width))
            & ~array_max(F.slice("stored_filled", start, width))
            for start, width in zip(accumulate(widths, initial=1), widths)
        ),
    )
