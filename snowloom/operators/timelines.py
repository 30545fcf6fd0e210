"""Time-series operators over the events of each key.

A hot key may account for a third of the table, so no window runs over all of a key's raw events. Events
are either pre-aggregated to one row per calendar period or range-partitioned by ``with_running_aggregates``.
Keys and timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    struct,
)

from snowloom.functions.times import MICROS_PER_HOUR, micros_between, period_number
from snowloom.operators.frames import union_by_name
from snowloom.operators.joins import join_lookups
from snowloom.operators.ranges import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from snowloom.operators.survivors import min_per_key
from snowloom.sources.scratch import materialize_if_large


def sessionize(
    events: DataFrame, key: str, time_col: str, pause_hours: int
) -> DataFrame:
    """Split each key's events into sessions at gaps longer than ``pause_hours``.

    Returns the key, a 1-based ``session_no``, ``first_time``, ``last_time`` and ``events``. Such a gap cannot
    occur within a time bucket of ``pause_hours``, so the window only needs one row per bucket.
    """
    buckets = events.groupBy(
        key, period_number(time_col, pause_hours).alias("period")
    ).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        count("*").alias("events"),
    )
    window = Window.partitionBy(key).orderBy("period")
    gap_micros = micros_between(lag("last_time").over(window), "first_time")
    return (
        buckets.withColumn("after_pause", gap_micros > pause_hours * MICROS_PER_HOUR)
        .withColumn(
            "session_no", (count_if("after_pause").over(window) + 1).cast("int")
        )
        .groupBy(key, "session_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
    )


def build_version_history(
    events: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, detecting attribute changes with null-safe equality.

    Returns the key, a 1-based ``version_no``, the attributes, ``valid_from``, and ``valid_to``, which is
    the start of the next version. Timestamp ties are broken by taking the minimum attribute tuple.
    """
    states = min_per_key(events, [key, time_col], attributes).select(
        key,
        time_col,
        struct(time_col, struct(*attributes).alias("values")).alias("state"),
    )
    changes = (
        with_running_aggregates(states, [key], [time_col], previous=max_before("state"))
        .where("NOT state.values <=> previous.values")
        .select(
            key,
            col(time_col).alias("valid_from"),
            "state.values.*",
            lit(1).alias("_one"),
        )
    )
    versions = with_running_aggregates(
        changes,
        [key],
        ["valid_from"],
        _earlier=sum_before("_one"),
        valid_to=min_after("valid_from"),
    )
    version_no = (col("_earlier") + 1).cast("int").alias("version_no")
    return versions.select(key, version_no, *attributes, "valid_from", "valid_to")


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    key: str,
    event_time_col: str,
    reading_time_col: str,
) -> DataFrame:
    """Join each event to the latest strictly earlier reading for its key. Events must be distinct.

    Timestamp ties are broken by taking the minimum reading in column order. Events and readings
    are unioned into one ordered sequence to avoid a pairwise join.
    """
    value_cols = [
        name for name in readings.columns if name not in (key, reading_time_col)
    ]
    event_cols = [name for name in events.columns if name not in (key, event_time_col)]
    readings = min_per_key(readings, [key, reading_time_col], value_cols).select(
        key,
        col(reading_time_col).alias(event_time_col),
        lit(True).alias("_is_reading"),
        struct(reading_time_col, *value_cols).alias("_reading"),
    )
    timeline = union_by_name([events.withColumn("_is_reading", lit(False)), readings])
    return (
        with_running_aggregates(
            timeline,
            [key],
            [event_time_col, "_is_reading", *event_cols],
            _latest=max_before("_reading"),
        )
        .where("NOT _is_reading")
        .select(
            *events.columns,
            *(
                col("_latest")[name].alias(name)
                for name in (*value_cols, reading_time_col)
            ),
        )
    )


def with_overlap_counts(
    intervals: DataFrame, key: str, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Add the number of other date intervals with the same key that overlap each interval, bounds inclusive.

    To avoid a self-join, this counts the intervals that start on or before the end date and subtracts
    those that end before the start date. The window processes one row per key and calendar day.
    """
    intervals = materialize_if_large(intervals)
    window = Window.partitionBy(key).orderBy("day")
    cumulative_counts = materialize_if_large(
        intervals.select(
            key, posexplode(array(start_col, end_col)).alias("is_end", "day")
        )
        .groupBy(key, "day")
        .agg(F.sum(1 - col("is_end")).alias("begin"), F.sum("is_end").alias("end"))
        .select(
            key,
            "day",
            F.sum("begin").over(window).alias("_begun"),
            (F.sum("end").over(window) - col("end")).alias("_ended"),
        )
    )
    started_counts = cumulative_counts.select(key, col("day").alias(end_col), "_begun")
    ended_counts = cumulative_counts.select(key, col("day").alias(start_col), "_ended")
    joined_df = join_lookups(
        intervals, [(started_counts, [key, end_col]), (ended_counts, [key, start_col])]
    )
    return joined_df.select(
        *intervals.columns, (col("_begun") - col("_ended") - 1).alias(output_col)
    )
