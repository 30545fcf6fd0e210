"""Predict bill denials and estimate visit charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, log, when

from snowloom.functions.numbers import amount
from snowloom.functions.text import normalize_label
from snowloom.functions.times import utc_date
from snowloom.models.linear import round_to_multiple, with_prediction
from snowloom.sources.scratch import materialize


def predict_denial_risk(flat_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the denial flag and predicted denial probability of bills first seen on or after ``cutoff_date``.

    The model is trained on earlier bills, using payer, plan, visit type and charge as features.
    """
    charge = _max_positive_charge()
    categorical_features = {
        "payer": F.min(normalize_label("insurance_payer_name")),
        "plan": F.min(normalize_label("insurance_plan_type")),
        "visit_type": F.min(normalize_label("visit_type")),
        "lacks_charge": charge.isNull(),
    }
    denied = count_if(normalize_label("billing_payment_status") == "denied") > 0
    train_df, scoring_df = _split_by_time(
        flat_df,
        "billing_id",
        cutoff_date,
        denied=denied,
        size=round_to_multiple(log(charge)),
        **categorical_features,
    )
    predictions_df = with_prediction(
        train_df,
        scoring_df,
        "denied",
        "binomial",
        list(categorical_features),
        numbers=["size"],
    )
    return predictions_df.selectExpr(
        "billing_id", "denied", "prediction AS denial_probability"
    )


def estimate_charges(flat_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the actual charge (if valid) and estimated charge of visits on or after ``cutoff_date``.

    Treatment, visit type and the presence of a lab order each have a multiplicative effect, fitted on earlier visits.
    """
    categorical_features = {
        "treatment": F.min("treatment_code"),
        "visit_type": F.min(normalize_label("visit_type")),
        "has_lab_order": count("lab_order_id") > 0,
    }
    train_df, scoring_df = _split_by_time(
        flat_df,
        "visit_id",
        cutoff_date,
        actual_charge=_max_positive_charge(),
        **categorical_features,
    )
    train_df = train_df.withColumn("log_charge", log("actual_charge"))
    predictions_df = with_prediction(
        train_df, scoring_df, "log_charge", "gaussian", list(categorical_features)
    )
    return predictions_df.select(
        "visit_id", "actual_charge", exp("prediction").alias("estimated_charge")
    )


def _max_positive_charge() -> Column:
    max_charge = F.max(amount("billing_total_charge")).cast("double")
    return when(max_charge > 0, max_charge)


def _split_by_time(
    flat_df: DataFrame, key: str, cutoff_date: date, **aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Aggregate per non-null key and split at ``cutoff_date`` by earliest visit date, dropping undated keys."""
    is_earlier = (utc_date(F.min("visit_date")) < lit(cutoff_date)).alias("is_earlier")
    aggregated_df = materialize(
        flat_df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            is_earlier,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return aggregated_df.where("is_earlier"), aggregated_df.where("NOT is_earlier")
