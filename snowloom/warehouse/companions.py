"""Reporting tables that supplement the snowflake schema: a date dimension and many-to-many bridge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, greatest, lit, sequence

from snowloom.functions.columns import all_not_null
from snowloom.functions.times import utc_date
from snowloom.operators.joins import with_group_aggregates
from snowloom.sources.scratch import materialize_if_large


def build_date_dimension(flat_df: DataFrame, time_column: str) -> DataFrame:
    """Build one row per UTC day in the range of ``time_column``, so that trends include days with no activity."""
    # At most one row per calendar day.
    daily_counts = materialize_if_large(
        flat_df.groupBy(utc_date(time_column).alias("day")).count()
    ).where("day IS NOT NULL")
    date_spine = daily_counts.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days"), lit(0))
    return (
        daily_counts.union(date_spine)
        .groupBy("day")
        .agg(F.sum("count").alias("source_rows"))
        .selectExpr(
            "year(day) * 10000 + month(day) * 100 + day(day) AS date_key",
            "day AS calendar_date",
            "year(day) AS year",
            "quarter(day) AS quarter",
            "month(day) AS month",
            "extract(YEAROFWEEK FROM day) AS iso_year",
            "weekofyear(day) AS iso_week",
            "weekday(day) + 1 AS iso_weekday",
            "weekday(day) >= 5 AS is_weekend",
            "source_rows",
        )
    )


def build_policy_patient_bridge(flat_df: DataFrame) -> DataFrame:
    """Build a bridge table with the first visit, last visit and visit count for each policy-patient pair.

    Weights sum to 1 per policy, so its amounts can be allocated across its patients without double
    counting. ``is_holder`` flags the one patient retained in ``DimInsurance``.
    """
    policy_usage = (
        flat_df.where(all_not_null(["insurance_id", "patient_id"]))
        .groupBy("insurance_id", "patient_id")
        .agg(
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            # Rows with a null visit ID still imply at least one visit.
            greatest(count_distinct("visit_id"), lit(1)).alias("visits"),
        )
    )
    policy_aggregates = F.sum("visits").alias("policy_visits"), F.min(
        "patient_id"
    ).alias("holder")
    return with_group_aggregates(
        policy_usage, ["insurance_id"], *policy_aggregates
    ).selectExpr(
        *policy_usage.columns,
        "visits / policy_visits AS weight",
        "patient_id = holder AS is_holder",
    )
