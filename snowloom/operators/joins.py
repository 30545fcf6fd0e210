"""Joins and lookups that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from snowloom.functions.columns import all_not_null, quoted, quoted_list
from snowloom.sources.scratch import is_broadcastable, materialize, materialize_if_large

Lookup = tuple[DataFrame, Sequence[str]]
JoinType = Literal["left", "inner"]

# A key is hot if it would fill over half a shuffle partition. Each of its salts gets about an eighth of one.
# Sampling and these thresholds only affect partitioning, never the join result. Other keys are joined
# unsalted, and adaptive query execution (AQE) handles any remaining skew.
HOT_KEY_PARTITION_RATIO = 0.5
SALTS_PER_PARTITION = 8
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
MAX_HOT_KEYS = 1000

# Target rows per salt in ``skewed_many_to_many_join``. Keys with more rows than this on either side are salted.
ROWS_PER_SALT = 256


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    like: DataFrame | None = None,
    how: JoinType = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key. See ``join_lookups``."""
    return join_lookups(rows, [(table, on)], like, how)


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    like: DataFrame | None = None,
    how: JoinType = "left",
) -> DataFrame:
    """Join ``rows`` to several lookup tables, each on columns of ``rows``. Null keys never match.

    No broadcast hints are used: Spark broadcasts tables within its threshold. These are joined last to
    keep their columns out of shuffles. For larger tables, hot keys (including null) are detected from a
    single sample and salted across tasks, which reads every column of ``rows``. If ``rows`` is expensive
    to compute, pass a plain scan with the same hot keys as ``like`` to sample that instead.
    """
    small, large = split_broadcastable_lookups(lookups)
    if large:
        rows = _join_large_tables(rows, large, rows if like is None else like, how)
    for table, on in small:
        rows = rows.join(table, list(on), how)
    return rows


def join_lookups_independently(
    rows: DataFrame, lookups: Sequence[Lookup], row_key: str
) -> DataFrame:
    """Run a left ``join_lookups`` on materialized rows with a unique ``row_key`` (null counts as one key).

    In chained joins, each shuffle carries all columns added by earlier joins. Here each large table is
    joined to the key columns only, and the matches are joined back on ``row_key``. The rows and each
    added value are therefore shuffled once, regardless of the number of tables.
    """
    small, large = split_broadcastable_lookups(lookups)
    if len(large) < 2 or is_broadcastable(rows):
        return join_lookups(rows, lookups)
    salt_counts, joined_df = (
        _compute_hot_key_salts(rows, [tuple(on) for _, on in large]),
        rows,
    )
    for table, on in large:
        foreign_keys_df = rows.select(col(row_key).alias("_row"), *on).where(
            all_not_null(on)
        )
        if tuple(on) in salt_counts:
            matched_df = _salted_join(
                foreign_keys_df.withColumn("_spread", F.hash("_row")),
                table,
                on,
                salt_counts[tuple(on)],
                "inner",
            )
        else:
            matched_df = foreign_keys_df.join(table, list(on))
        joined_df = joined_df.join(
            matched_df.drop("_spread", *on),
            col(row_key).eqNullSafe(col("_row")),
            "left",
        ).drop("_row")
        joined_df = joined_df.select(
            *on, *(name for name in joined_df.columns if name not in on)
        )
    return join_lookups(joined_df, small)


def split_broadcastable_lookups(
    lookups: Sequence[Lookup],
) -> tuple[list[Lookup], list[Lookup]]:
    """Split lookups into those within Spark's broadcast threshold and those above it."""
    small, large = [], []
    for table, on in lookups:
        (small if is_broadcastable(table) else large).append((table, on))
    return small, large


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to the join keys in ``rows`` before joining them, if ``rows`` is broadcastable.

    Spark can't broadcast the left side of a left outer or anti join, so without this filter every
    small batch would shuffle the whole table.
    """
    if is_broadcastable(table) or not is_broadcastable(rows):
        return table
    return table.join(rows.select(*on), list(on), "left_semi")


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the matched (semi join) and unmatched (anti join) rows. ``keys_df`` must be distinct."""
    flagged_df = lookup(rows, keys_df.withColumn("_listed", lit(True)), keys_df.columns)
    is_matched = col("_listed").isNotNull()
    return flagged_df.where(is_matched).select(*rows.columns), flagged_df.where(
        ~is_matched
    ).select(*rows.columns)


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to rows with a non-null key. Unlike a window, no single task receives a whole group."""
    rows = materialize_if_large(rows)
    return lookup(rows, rows.groupBy(*key).agg(*aggregates), key)


def skewed_many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, distributing each hot key's output across tasks.

    AQE can't split these keys because it only sees the small input, not the much larger output. Instead,
    hot keys are salted on both sides, and each side is replicated once per salt of the other side.
    """
    left, right, on = materialize_if_large(left), materialize_if_large(right), list(on)
    keys_df = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    salt_counts_df = keys_df.groupBy(*on).agg(
        expr(f"ceil(count_if(_is_left) / {ROWS_PER_SALT}) AS _left_shares"),
        expr(f"ceil(count_if(NOT _is_left) / {ROWS_PER_SALT}) AS _right_shares"),
    )
    hot_keys_df = materialize(salt_counts_df.where("_left_shares * _right_shares > 1"))
    if hot_keys_df.isEmpty():
        return left.join(right, on)
    salted_key = [*on, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64({_hashable_columns(rows)}), nvl({salt_col}_shares, 1)) AS {salt_col}"
        replicate_expr = f"explode(sequence(0L, nvl({other_salt_col}_shares, 1) - 1)) AS {other_salt_col}"
        salted_df = lookup(rows, hot_keys_df, on).selectExpr(
            *map(quoted, rows.columns), salt_expr, replicate_expr
        )
        return salted_df.repartition(num_partitions, *salted_key)

    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), salted_key)
        .drop("_left", "_right")
    )


def _join_large_tables(
    rows: DataFrame, lookups: Sequence[Lookup], like: DataFrame, how: JoinType
) -> DataFrame:
    salt_counts = (
        {}
        if is_broadcastable(rows)
        else _compute_hot_key_salts(like, [tuple(on) for _, on in lookups])
    )
    # Hashing the partition ID also distributes exact duplicates and, unlike a random salt, is stable across retries.
    joined_df = (
        rows.selectExpr(
            "*", f"hash(spark_partition_id(), {_hashable_columns(rows)}) _spread"
        )
        if salt_counts
        else rows
    )
    for table, on in lookups:
        if tuple(on) in salt_counts:
            joined_df = _salted_join(joined_df, table, on, salt_counts[tuple(on)], how)
        else:
            joined_df = joined_df.join(
                prefilter_by_keys(table, rows, on), list(on), how
            )
    return joined_df.drop("_spread")


def _hashable_columns(rows: DataFrame) -> str:
    """Return a quoted list of the columns that can be hashed for salting. Spark can't hash maps or variants."""

    def is_hashable(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return all(is_hashable(field.dataType) for field in data_type)
        if isinstance(data_type, ArrayType):
            return is_hashable(data_type.elementType)
        return not isinstance(data_type, MapType | VariantType)

    return quoted_list(
        field.name for field in rows.schema if is_hashable(field.dataType)
    )


def _key_hash(on: Sequence[str]) -> str:
    # Cast to string so that equal int and bigint join keys have the same hash.
    return f"xxhash64(string(struct({quoted_list(on)})))"


def _compute_hot_key_salts(
    rows: DataFrame, join_keys: list[tuple[str, ...]]
) -> dict[tuple[str, ...], dict[int, int]]:
    """For each join key, map the hashes of its hot values to their salt counts."""
    # The trailing constant counts the whole sample, so the first result row holds the sample size.
    top_counts = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .selectExpr(
            f"posexplode(array({', '.join(map(_key_hash, join_keys))}, 0L)) AS (key_index, key_hash)"
        )
        .groupBy("key_index", "key_hash")
        .agg(F.count("*").alias("sampled"))
        .where(col("sampled") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("sampled"), desc("key_index"))
        .take(MAX_HOT_KEYS + 1)
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts: dict[tuple[str, ...], dict[int, int]] = {}
    for key_index, key_hash, sample_count in top_counts[1:]:
        partition_ratio = num_partitions * sample_count / top_counts[0].sampled
        if partition_ratio > HOT_KEY_PARTITION_RATIO:
            salt_counts.setdefault(join_keys[key_index], {})[key_hash] = math.ceil(
                partition_ratio * SALTS_PER_PARTITION
            )
    return salt_counts


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_counts: dict[int, int],
    how: JoinType,
) -> DataFrame:
    """Join after salting each hot key's rows and replicating its few lookup rows once per salt."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    salt_count_expr = (
        f"if({_key_hash(on)} IN ({hashes}), map({map_entries})[{_key_hash(on)}], 1)"
    )
    salted_df = rows.selectExpr("*", f"pmod(_spread, {salt_count_expr}) AS _salt")
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
