"""Longitudinal analysis of patient visits.

All unregistered walk-ins share one patient id, which heavily skews the data. That id is treated like any
other patient, so these transforms avoid shuffling all of a patient's raw rows to a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from snowloom.functions.columns import all_not_null
from snowloom.functions.numbers import whole_days
from snowloom.functions.times import (
    first_day_of_month,
    iso_timestamp,
    month_number,
    utc_date,
)
from snowloom.operators.joins import lookup
from snowloom.operators.timelines import (
    as_of_join,
    sessionize,
    build_version_history,
    with_overlap_counts,
)
from snowloom.plans.visits import ADDRESS_COLUMNS
from snowloom.sources.scratch import materialize_if_large


def get_dated_visits(flat_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the earliest ``visit_date`` per non-null ``(patient_id, visit_id)``, dropping undated visits."""
    return (
        flat_df.where(all_not_null(["patient_id", "visit_id"]))
        .groupBy("patient_id", "visit_id")
        .agg(F.min("visit_date").alias("visit_date"), *aggregates)
        .where("visit_date IS NOT NULL")
    )


def build_care_episodes(flat_df: DataFrame, pause_days: int) -> DataFrame:
    """Sessionize each patient's visits into episodes of care, splitting at gaps longer than ``pause_days``."""
    sessions = sessionize(
        get_dated_visits(flat_df), "patient_id", "visit_date", pause_days * 24
    )
    return sessions.withColumnsRenamed(
        {
            "session_no": "episode_no",
            "first_time": "first_visit",
            "last_time": "last_visit",
            "events": "visits",
        }
    )


def compute_return_rates(flat_df: DataFrame, within_days: int) -> DataFrame:
    """Compute each clinic's share of visits followed by a return visit to any clinic within ``within_days``.

    The visits without a return are exactly those that end an episode of care.
    """
    clinic = F.min(when(col("visit_date").isNotNull(), col("clinic_name"))).alias(
        "clinic_name"
    )
    visits = materialize_if_large(get_dated_visits(flat_df, clinic).drop("visit_id"))
    episode_ends = sessionize(
        visits, "patient_id", "visit_date", within_days * 24
    ).selectExpr("patient_id", "last_time AS visit_date", "true AS ends_episode")
    return (
        lookup(visits, episode_ends, ["patient_id", "visit_date"])
        .groupBy("clinic_name")
        .agg(
            count("*").alias("visits"),
            expr("count_if(ends_episode IS NULL) AS followed_visits"),
        )
        .withColumn("return_rate", col("followed_visits") / col("visits"))
    )


def retention_by_cohort(flat_df: DataFrame) -> DataFrame:
    """Compute quarterly retention, with cohorts defined by the quarter of each patient's first visit."""
    quarter = month_number(trunc(utc_date("visit_date"), "quarter")).alias("quarter")
    quarters_later = expr("int((quarter - cohort) / 3) AS quarters_later")
    # In both windows, each partition has at most one row per calendar quarter.
    return (
        get_dated_visits(flat_df)
        .select("patient_id", quarter)
        .distinct()
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("patient_id")))
        .groupBy(first_day_of_month("cohort").alias("cohort_quarter"), quarters_later)
        .agg(count("*").alias("patients"))
        .withColumn(
            "cohort_patients",
            F.max("patients").over(Window.partitionBy("cohort_quarter")),
        )
        .withColumn("retention", col("patients") / col("cohort_patients"))
    )


def activity_by_month(
    flat_df: DataFrame, start_date: date, end_date: date, active_months: int
) -> DataFrame:
    """Count active, inactive and new patients for each month in the date range.

    A patient stays active for ``active_months``, including the month of the visit. Each visit month is
    forward-filled until the patient's next one, so every patient is counted once per month.
    """
    start_month = month_number(lit(start_date))
    end_month = month_number(lit(end_date))
    # Each window partition has at most one row per calendar month.
    window = Window.partitionBy("patient_id").orderBy("month")
    intervals = (
        get_dated_visits(flat_df)
        .where(month_number(utc_date("visit_date")) <= end_month)
        .select("patient_id", month_number(utc_date("visit_date")).alias("month"))
        .distinct()
        .select(
            "month",
            coalesce(lead("month").over(window) - 1, end_month).alias("until"),
            lag("month").over(window).isNull().alias("is_first"),
        )
        .where(col("until") >= start_month)
        .groupBy("month", "until", "is_first")
        .agg(count("*").alias("patients"))
    )
    zero_fill_interval = flat_df.sparkSession.range(1, numPartitions=1).select(
        start_month, end_month, lit(False), lit(0)
    )
    return (
        intervals.union(zero_fill_interval)
        .withColumn(
            "reported", explode(sequence(greatest("month", start_month), "until"))
        )
        .groupBy(first_day_of_month("reported").alias("report_month"))
        .agg(
            expr(
                f"sum(if(reported - month < {active_months}, patients, 0)) AS active_patients"
            ),
            expr(
                f"sum(if(reported - month >= {active_months}, patients, 0)) AS inactive_patients"
            ),
            expr("sum(if(is_first AND reported = month, patients, 0)) AS new_patients"),
        )
    )


def build_address_history(flat_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of patient addresses from visits. Returning to an address starts a new version."""
    dated_df = flat_df.where(all_not_null(["patient_id", "visit_date"]))
    return build_version_history(dated_df, "patient_id", "visit_date", ADDRESS_COLUMNS)


def count_prescription_overlaps(flat_df: DataFrame) -> DataFrame:
    """Return each prescription's date range and how many of the patient's other prescriptions overlap it."""
    intervals = (
        flat_df.withColumn("days", whole_days("prescription_duration_days"))
        .where(all_not_null(["patient_id", "prescription_id", "days", "visit_date"]))
        .groupBy("patient_id", "prescription_id")
        .agg(
            utc_date(F.min("visit_date")).alias("first_day"),
            F.max("days").alias("days"),
        )
        .selectExpr(
            "patient_id",
            "prescription_id",
            "first_day",
            "date_add(first_day, days - 1) AS last_day",
        )
    )
    return with_overlap_counts(
        intervals, "patient_id", "first_day", "last_day", "overlapping"
    )


def get_latest_prior_lab_results(flat_df: DataFrame) -> DataFrame:
    """Join each visit to the patient's latest strictly earlier lab result, with no lookback limit."""
    lab_results = flat_df.select(
        "patient_id",
        iso_timestamp("lab_result_date").alias("result_time"),
        "lab_order_id",
        "lab_test_code",
        "lab_result_value",
    ).where(
        all_not_null(["patient_id", "lab_order_id", "lab_result_value", "result_time"])
    )
    return as_of_join(
        get_dated_visits(flat_df),
        lab_results,
        "patient_id",
        "visit_date",
        "result_time",
    )
