"""Clinical reports on prescriptions and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, stddev_samp, struct

from snowloom.functions.numbers import milligrams, positive_number, signed_number
from snowloom.functions.text import normalize_label
from snowloom.functions.times import MICROS_PER_HOUR, iso_timestamp, micros_between
from snowloom.operators.joins import lookup
from snowloom.operators.quantiles import exact_quantiles
from snowloom.operators.survivors import deduplicate_by_id
from snowloom.plans.visits import PRESCRIPTION_COLUMNS
from snowloom.sources.scratch import materialize, materialize_if_large

OUTLIER_STDDEVS = 3


def prescriptions_by_drug(flat_df: DataFrame) -> DataFrame:
    """Compute the prescription count, mean dose and mean duration per drug. Means skip unparseable values."""
    return (
        deduplicate_by_id(flat_df, *PRESCRIPTION_COLUMNS)
        .groupBy(normalize_label("prescription_drug_name").alias("drug_name"))
        .agg(
            count("*").alias("prescriptions"),
            avg(milligrams("prescription_dosage")).alias("mean_dose_mg"),
            avg(positive_number("prescription_duration_days")).alias("mean_days"),
        )
    )


def results_by_test(flat_df: DataFrame) -> DataFrame:
    """Count orders and summarize numeric results per lab test and unit.

    Reports the mean, exact median, sample standard deviation and outlier count.
    """
    # Wrap the join key in a struct so that joins are null-safe on both the code and the unit.
    test_key = struct("lab_test_code", "lab_result_units").alias("test")
    orders_df = deduplicate_by_id(
        flat_df,
        "lab_order_id",
        "lab_test_code",
        "lab_name",
        "lab_result_value",
        "lab_result_units",
    )
    results_df = materialize(
        orders_df.select(test_key, signed_number("lab_result_value").alias("value"))
    )
    stats_df = materialize_if_large(
        results_df.groupBy("test").agg(
            count("*").alias("lab_orders"),
            count("value").alias("numeric_results"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
        )
    )
    # Guard against a zero standard deviation, where rounding error in the mean could flag every value as an outlier.
    is_outlier = f"stddev_value > 0 AND abs(value - mean_value) > {OUTLIER_STDDEVS} * stddev_value"
    outlier_counts_df = (
        lookup(results_df, stats_df, ["test"])
        .groupBy("test")
        .agg(expr(f"count_if({is_outlier}) AS outliers"))
    )
    return (
        stats_df.join(outlier_counts_df, "test")
        .join(
            exact_quantiles(results_df, ["test"], "value", median_value=0.5),
            "test",
            "left",
        )
        .select(
            "test.*",
            "lab_orders",
            "numeric_results",
            "mean_value",
            "median_value",
            "stddev_value",
            "outliers",
        )
    )


def turnaround_by_test(flat_df: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile turnaround per lab test, in hours from visit to result.

    Orders with a missing timestamp or a result dated before the visit are counted but excluded from the quantiles.
    """
    turnaround_hours = (
        micros_between(F.min("visit_date"), F.min(iso_timestamp("lab_result_date")))
        / MICROS_PER_HOUR
    )
    orders_df = materialize_if_large(
        flat_df.where("lab_order_id IS NOT NULL")
        .groupBy("lab_order_id")
        .agg(
            struct(F.min("lab_test_code").alias("lab_test_code")).alias("test"),
            turnaround_hours.alias("hours"),
        )
        .drop("lab_order_id")
    )
    counts_df = orders_df.groupBy("test").agg(
        expr("count_if(hours >= 0) AS timed_orders"),
        expr("count_if(hours IS NULL) AS untimed_orders"),
        expr("count_if(hours < 0) AS early_results"),
    )
    quantiles_df = exact_quantiles(
        orders_df.where("hours >= 0"),
        ["test"],
        "hours",
        median_hours=0.5,
        p90_hours=0.9,
    )
    return counts_df.join(quantiles_df, "test", "left").selectExpr(
        "test.*", "* EXCEPT (test)"
    )
