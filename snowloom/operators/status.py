"""Classify dimension members as active or inactive based on their last-seen timestamp."""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from snowloom.operators.joins import lookup
from snowloom.operators.screening import with_bloom_filter_flag
from snowloom.plans.layout import ACTIVE, INACTIVE, StatusRule
from snowloom.sources.scratch import is_broadcastable, materialize, materialize_if_large


def activity_status(last_seen: Column, rule: StatusRule) -> Column:
    """Return the activity status for a last-seen timestamp, aliased to ``rule.column``."""
    cutoff = (
        rule.cutoff if rule.cutoff.tzinfo else rule.cutoff.replace(tzinfo=timezone.utc)
    )
    # Spark constant-folds this string to the column's type, with or without a time zone.
    cutoff_utc = cutoff.astimezone(timezone.utc).isoformat()
    return (
        when(last_seen.isNull(), rule.untimed)
        .when(last_seen > cutoff_utc, ACTIVE)
        .otherwise(INACTIVE)
        .alias(rule.column)
    )


def get_activity_by_key(
    df: DataFrame, key: str, rule: StatusRule, last_seen_col: str
) -> DataFrame:
    """Return the latest timestamp (as ``last_seen_col``) and status for each key, including the null key."""
    latest_time = F.max(rule.time)
    return df.groupBy(key).agg(
        latest_time.alias(last_seen_col), activity_status(latest_time, rule)
    )


def with_status(df: DataFrame, key: str, rule: StatusRule) -> DataFrame:
    """Add each key's activity status to its rows. Rows with a null key get a null status.

    If the status table is too large to broadcast, one Bloom filter is built per status. A key always matches
    the filter for its own status, so only the few rows that match multiple filters are shuffled for a lookup.
    """
    df = materialize_if_large(df)
    statuses = materialize_if_large(
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(activity_status(F.max(rule.time), rule))
    )
    if is_broadcastable(statuses):
        return lookup(df, statuses, [key])
    flags = {
        f"_may_be_{index}": status
        for index, status in enumerate(dict.fromkeys([ACTIVE, INACTIVE, rule.untimed]))
    }
    for flag, status in flags.items():
        df = with_bloom_filter_flag(
            df, statuses.where(col(rule.column).eqNullSafe(status)).select(key), flag
        )
    is_ambiguous = col(key).isNotNull() & (
        sum(col(flag).cast("int") for flag in flags) > 1
    )
    matched_status = when(
        col(key).isNotNull(),
        coalesce(*(when(col(flag), flags[flag]) for flag in flags)),
    )
    resolved_df = (
        df.where(~is_ambiguous).withColumn(rule.column, matched_status).drop(*flags)
    )
    return lookup(df.where(is_ambiguous).drop(*flags), statuses, [key]).unionByName(
        resolved_df
    )
