"""Measure functional dependencies: how well one column (the determinant) determines another (the dependent).

Values are compared as exact strings, and every row is counted. Metrics are computed per shard of keys.
Hot keys, which have too many rows for one task, get the same metrics from distributed aggregations.
The input is scanned several times, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, zeroifnull, zip_with

from snowloom.functions.columns import name_array, quoted, to_string_array
from snowloom.operators.frames import union_by_name
from snowloom.operators.screening import split_possible_duplicates
from snowloom.profiling.key_groups import ColumnEncoder, KeyGroups
from snowloom.sources.scratch import materialize


def count_dependency_violations(
    df: DataFrame, determinants: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Count ``key_values`` and ``violating_values`` (keys with multiple dependent values) per pair of distinct columns.

    Rows with a null in either column are ignored. The dependency ``holds`` if there are no violations.
    """

    def count_shard_violations(determinant: str, encode: ColumnEncoder) -> pa.Table:
        keys = encode(determinant)
        counts = [
            _count_violations(keys, encode(dependent)) for dependent in dependents
        ]
        return _build_dependent_stats_table(
            counts, key_values=pa.int64(), violating_values=pa.int64()
        )

    groups = KeyGroups(df, determinants)
    counts = [
        groups.summarize(
            dependents,
            count_shard_violations,
            "dependent int, key_values long, violating_values long",
        )
    ]
    values = {
        f"value_{index}": expr(quoted(name)) for index, name in enumerate(dependents)
    }
    hot_key_df = groups.crowded_rows(
        *(value.alias(name) for name, value in values.items())
    )
    if hot_key_df is not None:
        counts.append(_find_hot_key_violations(hot_key_df, list(values)))
    all_pairs_df = df.sparkSession.range(len(determinants), numPartitions=1).selectExpr(
        "int(id) AS determinant",
        f"explode(sequence(0, {len(dependents) - 1})) AS dependent",
    )
    return (
        union_by_name([*counts, all_pairs_df])
        .groupBy("determinant", "dependent")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("key_values", "violating_values")
            )
        )
        .transform(_with_column_names, determinants, dependents)
        .withColumn("holds", col("violating_values") == 0)
    )


def _count_violations(keys: np.ndarray, values: np.ndarray) -> tuple[int, int]:
    """Count the keys with at least one non-null value and the keys with multiple distinct values."""
    value_by_key = np.full(keys.max() + 1, -1)
    keys = keys[values >= 0]
    values = values[values >= 0]
    value_by_key[keys] = values
    return np.count_nonzero(value_by_key >= 0), np.count_nonzero(
        np.bincount(keys[values != value_by_key[keys]])
    )


def _find_hot_key_violations(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return one row per key and dependent, flagged as a violation if the min and max values differ."""
    min_values, max_values = (
        array(*(agg(name).cast("string") for name in values)) for agg in (F.min, F.max)
    )
    # The lambda also keeps Spark from compiling this wide aggregate into one method, which runs three times slower.
    violation_flags = zip_with(min_values, max_values, lambda x, y: x != y).alias(
        "verdicts"
    )
    return (
        df.groupBy("key", "determinant")
        .agg(violation_flags)
        .selectExpr("determinant", "posexplode(verdicts) AS (dependent, differs)")
        .where("differs IS NOT NULL")
        .selectExpr(
            "determinant",
            "dependent",
            "1L AS key_values",
            "if(differs, 1L, 0L) AS violating_values",
        )
    )


def compute_agreement_rates(
    df: DataFrame, determinants: Sequence[str], dependents: Sequence[str], grain: str
) -> DataFrame:
    """Compute, per pair of distinct columns, the probability that two rows sharing a determinant match on the dependent.

    A single typo makes a large group a violation but barely affects its ``agreement``. The rate is averaged
    over the ``key_values`` that have row pairs, and is derived from value counts without materializing the
    pairs. Pairs with the same ``grain`` value are excluded: versions of one fact row match on almost every
    column and would make any column look like a key.
    """

    def sum_shard_agreement(determinant: str, encode: ColumnEncoder) -> pa.Table:
        keys = encode(determinant)
        grains = encode("_grain")
        sums = [
            _sum_agreement(keys, grains, encode(dependent)) for dependent in dependents
        ]
        return _build_dependent_stats_table(
            sums, key_values=pa.int64(), shares=pa.float64()
        )

    cast_exprs = (
        f"string({quoted(name)}) AS {quoted(name)}"
        for name in dict.fromkeys([*determinants, *dependents])
    )
    projected_df = df.selectExpr(f"{quoted(grain)} AS _grain", *cast_exprs).where(
        "_grain IS NOT NULL"
    )
    possible_duplicates_df, unique_df = split_possible_duplicates(
        projected_df, ["_grain"]
    )
    # Rows with a unique grain value have no duplicates or other versions, so they don't need the grain column.
    groups = KeyGroups(
        union_by_name(
            [materialize(possible_duplicates_df.distinct()), unique_df.drop("_grain")]
        ),
        determinants,
    )
    sums = [
        groups.summarize(
            [*dependents, "_grain"],
            sum_shard_agreement,
            "dependent int, key_values long, shares double",
        )
    ]
    hot_key_df = groups.crowded_rows(
        col("_grain"), to_string_array(dependents).alias("values")
    )
    if hot_key_df is not None:
        sums.append(_compute_hot_key_agreement(hot_key_df))
    return (
        union_by_name(sums)
        .where("key_values > 0")
        .groupBy("determinant", "dependent")
        .agg(
            F.sum("key_values").alias("key_values"),
            (F.sum("shares") / F.sum("key_values")).alias("agreement"),
        )
        .transform(_with_column_names, determinants, dependents)
    )


def _sum_agreement(
    keys: np.ndarray, grains: np.ndarray, values: np.ndarray
) -> tuple[int, float]:
    """Return the number of keys with row pairs across different grain values, and the sum of their agreement rates."""
    n_keys = keys.max() + 1
    non_null_indices = np.flatnonzero(values >= 0)
    version_indices = non_null_indices[grains[non_null_indices] >= 0]
    key_grain_ids, groups = np.unique(
        grains[version_indices] * n_keys + keys[version_indices], return_inverse=True
    )
    per_key = _count_pairs_per_group(
        keys[non_null_indices], values[non_null_indices], n_keys
    )
    per_grain = _count_pairs_per_group(
        groups, values[version_indices], len(key_grain_ids)
    )
    group_keys = key_grain_ids % n_keys
    pairs, agreeing = (
        total - np.bincount(group_keys, within, n_keys)
        for total, within in zip(per_key, per_grain)
    )
    return np.count_nonzero(pairs), np.sum(agreeing[pairs > 0] / pairs[pairs > 0])


def _count_pairs_per_group(
    groups: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the ordered row pairs in each group, both in total and with equal values."""
    sizes = np.bincount(groups, minlength=n_groups)
    group_value_ids, counts = np.unique(values * n_groups + groups, return_counts=True)
    return sizes * (sizes - 1), np.bincount(
        group_value_ids % n_groups, counts * (counts - 1), n_groups
    )


def _compute_hot_key_agreement(df: DataFrame) -> DataFrame:
    """Return the agreement rate for each key and dependent with at least one row pair."""
    return (
        union_by_name(
            [
                _count_pairs(df, sign=1),
                _count_pairs(df.where("_grain IS NOT NULL"), "_grain", sign=-1),
            ]
        )
        .groupBy("determinant", "key", "dependent")
        .agg(F.sum("pairs").alias("pairs"), F.sum("agreeing").alias("agreeing"))
        .where("pairs > 0")
        .selectExpr(
            "determinant", "dependent", "1L AS key_values", "agreeing / pairs AS shares"
        )
    )


def _count_pairs(df: DataFrame, *extra_group_columns: str, sign: int) -> DataFrame:
    """Count ordered row ``pairs`` and ``agreeing`` pairs with a non-null dependent, multiplied by ``sign``."""
    group_columns = ["determinant", "key", *extra_group_columns, "dependent"]
    return (
        df.selectExpr("*", "posexplode(values) AS (dependent, value)")
        .where("value IS NOT NULL")
        .groupBy(*group_columns, "value")
        .agg(count("*").cast("double").alias("n"))
        .groupBy(*group_columns)
        .agg(
            expr(f"{sign} * sum(n) * (sum(n) - 1) AS pairs"),
            expr(f"{sign} * sum(n * (n - 1)) AS agreeing"),
        )
        .where("pairs <> 0")
    )


def _build_dependent_stats_table(
    stats: Sequence[tuple], **types: pa.DataType
) -> pa.Table:
    schema = pa.schema({"dependent": pa.int32(), **types})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, (index, *row))) for index, row in enumerate(stats)],
        schema,
    )


def _with_column_names(
    pairs: DataFrame, determinants: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    return (
        pairs.withColumn("determinant", name_array(determinants)[col("determinant")])
        .withColumn("dependent", name_array(dependents)[col("dependent")])
        .where("determinant <> dependent")
    )
