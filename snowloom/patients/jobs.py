"""Jobs that build patient histories and detect duplicate registrations in the flat export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowloom.patients import history, identity
from snowloom.plans.visits import FIRST_EXPORT_DAY, LAST_EXPORT_DAY
from snowloom.sources.tables import read_visits


def return_visits_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clinic's share of visits followed by a return visit within 30 days."""
    return history.compute_return_rates(read_visits(spark, data_dir), within_days=30)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each patient's visits into episodes of care at gaps longer than 30 days."""
    return history.build_care_episodes(read_visits(spark, data_dir), pause_days=30)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by quarter for each quarterly cohort of new patients."""
    return history.retention_by_cohort(read_visits(spark, data_dir))


def rolling_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, inactive and new patients per month, where active means a visit within the last 12 months."""
    return history.activity_by_month(
        read_visits(spark, data_dir),
        FIRST_EXPORT_DAY,
        LAST_EXPORT_DAY,
        active_months=12,
    )


def patient_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of each patient's addresses with their validity periods. ``DimPatient`` keeps only one."""
    return history.build_address_history(read_visits(spark, data_dir))


def overlapping_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each prescription, count the same patient's other prescriptions that overlap it."""
    return history.count_prescription_overlaps(read_visits(spark, data_dir))


def latest_lab_before_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to the patient's latest lab result available before the visit."""
    return history.get_latest_prior_lab_results(read_visits(spark, data_dir))


def link_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common person id to patient ids that share a birth date and either a phone or an email."""
    return identity.resolve_patient_identities(read_visits(spark, data_dir))


def master_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's ids into one master record with their latest known name, address and contact details."""
    return identity.build_master_records(read_visits(spark, data_dir))


def similar_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: the same birth date and names at most two edits apart."""
    return identity.find_similar_names(read_visits(spark, data_dir), max_distance=2)
