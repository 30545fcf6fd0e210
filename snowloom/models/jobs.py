"""Modeling jobs for the flat export. Predictions cover its last year, which is held out from training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowloom.models import billing, patients
from snowloom.plans.visits import LAST_EXPORT_DAY
from snowloom.sources.tables import read_visits

PREDICTION_START_DATE = LAST_EXPORT_DAY.replace(month=1, day=1)


def predict_patient_lapse(
    spark: SparkSession, data_dir: str, training_years: int = 2
) -> DataFrame:
    """Predict each existing patient's probability of having no visits in the year, based on their visit history."""
    return patients.predict_lapse_risk(
        read_visits(spark, data_dir), PREDICTION_START_DATE.year, training_years
    )


def predict_bill_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of payer denial for each bill in the prediction year."""
    return billing.predict_denial_risk(
        read_visits(spark, data_dir), PREDICTION_START_DATE
    )


def estimate_visit_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visit charges in the prediction year, for imputing unparseable charges and detecting outliers."""
    return billing.estimate_charges(read_visits(spark, data_dir), PREDICTION_START_DATE)


def segment_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments, ordered from lowest to highest care utilization."""
    return patients.cluster_patients_by_care(read_visits(spark, data_dir), segments=5)
