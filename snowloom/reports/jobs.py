"""Jobs that build dashboard reports from the flat export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowloom.plans.visits import LAST_EXPORT_DAY
from snowloom.reports import billing, clinical, volume
from snowloom.sources.scratch import scratch_scope
from snowloom.sources.store import output_store
from snowloom.sources.tables import read_visits


def monthly_visit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and patients per month and visit type, with a year-over-year comparison of visits."""
    return volume.visits_by_month(read_visits(spark, data_dir))


def clinic_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and patients by clinic and department, with all subtotals for drill-down."""
    return volume.totals_by_clinic_and_department(read_visits(spark, data_dir))


def provider_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by visit count within each department."""
    return volume.workload_by_provider(read_visits(spark, data_dir))


def top_diagnoses_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent primary diagnoses for each clinic."""
    return volume.top_diagnoses(read_visits(spark, data_dir), places=5)


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of primary and secondary diagnoses."""
    return volume.diagnosis_cooccurrence(read_visits(spark, data_dir))


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive patients by state, gender and age as of the last export day."""
    return volume.patients_by_demographics(
        read_visits(spark, data_dir), LAST_EXPORT_DAY
    )


def approx_patients_per_clinic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``PatientSketches`` per clinic and year, and use them to estimate distinct patients at every grain."""
    sketches_df = volume.build_patient_sketches(read_visits(spark, data_dir))
    return volume.estimate_distinct_patients(
        output_store(spark, output_dir).write("PatientSketches", sketches_df)
    )


def prescription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prescription count, mean dose and mean duration per drug."""
    return clinical.prescriptions_by_drug(read_visits(spark, data_dir))


def lab_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation and outlier count per lab test and unit."""
    return clinical.results_by_test(read_visits(spark, data_dir))


def lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile turnaround time per lab test, in hours."""
    return clinical.turnaround_by_test(read_visits(spark, data_dir))


def typed_billing_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bills with parsed amounts and dates to ``TypedBilling``, and parse errors to ``UnreadableBilling``."""
    store = output_store(spark, output_dir)
    with scratch_scope(spark):
        typed_df, parse_errors_df = billing.parse_bills(read_visits(spark, data_dir))
        return store.write_all(
            TypedBilling=typed_df, UnreadableBilling=parse_errors_df
        )["TypedBilling"]


def revenue_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum charges and payments per payer and year."""
    return billing.revenue_by_payer_and_year(read_visits(spark, data_dir))


def patient_receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy holder's outstanding balance by aging bucket as of the last export day."""
    return billing.receivables_by_age(read_visits(spark, data_dir), LAST_EXPORT_DAY)


def charges_by_diagnosis_and_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges by diagnosis and treatment without double-counting bills that cover multiple visits."""
    return billing.charges_by_diagnosis_treatment(read_visits(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's median, 90th and 99th percentile charge."""
    return billing.charge_quantiles(read_visits(spark, data_dir))
