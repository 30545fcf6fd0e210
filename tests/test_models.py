"""Evaluate the models on a holdout year, using sample tables and synthetic data with known patterns."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from snowloom.functions.duckdb_sql import (
    VISIT_TIME,
    parse_amount_sql,
    normalize_label_sql,
)
from snowloom.models import billing, jobs, patients
from snowloom.sources.tables import read_visits
from tests.dirty_tables import generate_dirty_visits
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_input_df,
    rows_of,
    write_tables,
)

PREDICTION_JOBS = [
    jobs.predict_patient_lapse,
    jobs.predict_bill_denial,
    jobs.estimate_visit_charge,
]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def predictions_by_id(df) -> dict[str, float]:
    return {row[0]: row[-1] for row in rows_of(df)}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic visits with known patterns, mixed with dirty rows.

    Regular patients visit every year and the others only once, one payer denies most bills,
    and surgery costs 20 times as much as a check-up.
    """
    rng = Random(1)
    visits = generate_dirty_visits(40, seed=2)
    for patient in range(400):
        cohort, years = (
            ("regular", [*range(2020, 2025)] * 2)
            if patient % 2
            else ("once", [rng.randrange(2020, 2024)])
        )
        for year in years:
            payer, denial_rate = rng.choice([("strict", 0.8), ("lenient", 0.1)])
            treatment, price = rng.choice([("surgery", 2000), ("check-up", 100)])
            visits.append(
                {
                    "patient_id": f"{cohort}:{patient}",
                    "visit_id": f"{treatment}:{len(visits)}",
                    "billing_id": f"{payer}:{len(visits)}",
                    "visit_datetime": f"{year}-{rng.randint(1, 12):02}-15",
                    "insurance_payer_name": rng.choice([payer, f" {payer.upper()}"]),
                    "billing_payment_status": (
                        "Denied" if rng.random() < denial_rate else "Paid"
                    ),
                    "treatment_code": treatment,
                    "billing_total_charge": rng.choice(
                        [f"{price * rng.uniform(0.9, 1.1):.2f}"] * 9 + ["N/A"]
                    ),
                }
            )
    return write_tables(tmp_path_factory.mktemp("planted"), legacy_visits=visits)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.predict_patient_lapse, {"regular": 0.0, "once": 1.0}),
        (jobs.predict_bill_denial, {"strict": 0.8, "lenient": 0.1}),
        (jobs.estimate_visit_charge, {"surgery": 2000, "check-up": 100}),
    ],
)
def test_models_learn_known_patterns_despite_dirty_rows(
    spark, planted_dir, job, expected
):
    predictions = pd.Series(predictions_by_id(job(spark, planted_dir)))
    mean_by_cohort = predictions.groupby(
        lambda entity_id: entity_id.partition(":")[0]
    ).mean()
    assert mean_by_cohort[list(expected)].to_dict() == pytest.approx(
        expected, rel=0.1, abs=0.1
    )


@pytest.mark.parametrize(
    ("job", "cases"),
    [
        (
            jobs.predict_patient_lapse,
            "SELECT patient_id, NOT bool_or(year = 2024) AS lapsed FROM dated GROUP BY ALL HAVING min(year) < 2024",
        ),
        (
            jobs.predict_bill_denial,
            f"""SELECT billing_id, count(*) FILTER ({normalize_label_sql("billing_payment_status")} = 'denied') > 0 AS denied
            FROM dated GROUP BY ALL HAVING min(year) >= 2024""",
        ),
        (
            jobs.estimate_visit_charge,
            """SELECT visit_id, (max(charge) FILTER (charge > 0))::DOUBLE AS actual_charge
            FROM dated GROUP BY ALL HAVING min(year) >= 2024""",
        ),
        (
            jobs.segment_patients,
            """SELECT patient_id, count(DISTINCT visit_id) visits, count(DISTINCT primary_diagnosis_code) diagnoses,
                count(DISTINCT prescription_id) prescriptions, count(DISTINCT lab_order_id) lab_orders
            FROM dated GROUP BY ALL""",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_models_score_exactly_the_eligible_entities_in_dirty_data(
    large, dirty_dir, job, cases
):
    result_df = job(large, dirty_dir)
    id_col, *_, prediction_col = result_df.columns
    dated_sql = f"SELECT *, year({VISIT_TIME}) AS year, {parse_amount_sql('billing_total_charge')} AS charge FROM legacy_visits"
    assert_matches_sql(
        result_df.drop(prediction_col),
        f"WITH dated AS ({dated_sql} WHERE {id_col} NOTNULL) {cases}",
        dirty_dir,
    )
    predictions = predictions_by_id(result_df)
    assert predictions and all(
        0 < prediction < np.inf for prediction in predictions.values()
    )


@pytest.mark.parametrize(
    ("job", "least_area", "greatest_bias"),
    [(jobs.predict_patient_lapse, 0.75, 0.08), (jobs.predict_bill_denial, 0.68, 0.05)],
)
def test_classifiers_meet_auc_and_bias_thresholds_on_holdout(
    spark, job, least_area, greatest_bias
):
    _, labels, probabilities = (
        column for _, column in job(spark, data_dir("sf0.01")).toPandas().items()
    )
    assert len(labels) >= 500
    assert area_under_curve(labels, probabilities) >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= greatest_bias


def test_charge_estimates_outperform_median_baseline(spark):
    visits_pdf = (
        jobs.estimate_visit_charge(spark, data_dir("sf0.01")).toPandas().dropna()
    )
    actual = np.log(visits_pdf.actual_charge)
    estimated = np.log(visits_pdf.estimated_charge)
    assert len(visits_pdf) >= 500
    assert (actual - estimated).abs().mean() <= 0.6 * (
        actual - actual.median()
    ).abs().mean()


def test_common_treatment_estimates_are_accurate_with_high_cardinality_codes(any_size):
    prices = [("cheap", 10), ("dear", 5000)] * 3000 + [
        (f"rare {code}", 100 + code) for code in range(2100)
    ]
    rows = [
        {"visit_id": f"{year} {code} {i}", "visit_datetime": f"{year}-06-01"}
        | {"treatment_code": code, "billing_total_charge": str(price)}
        for year, year_prices in ((2023, prices), (2024, prices[:2]))
        for i, (code, price) in enumerate(year_prices)
    ]
    estimates_df = billing.estimate_charges(
        create_input_df(any_size, "legacy_visits", rows), jobs.PREDICTION_START_DATE
    )
    assert predictions_by_id(estimates_df) == pytest.approx(
        {"2024 cheap 0": 10, "2024 dear 1": 5000}, rel=0.1
    )


def test_lapse_risk_has_no_leakage_from_holdout_year(spark):
    visits_df = read_visits(spark, data_dir("sf0.001"))
    history_only_risks_df = patients.predict_lapse_risk(
        visits_df.where("visit_date < '2024-01-01'"), 2024
    )
    assert predictions_by_id(
        patients.predict_lapse_risk(visits_df, 2024)
    ) == pytest.approx(predictions_by_id(history_only_risks_df))


def test_denial_risk_has_no_target_leakage(spark):
    visits_df = read_visits(spark, data_dir("sf0.001"))
    risks = predictions_by_id(
        billing.predict_denial_risk(visits_df, jobs.PREDICTION_START_DATE)
    )
    is_historical = ~col("billing_id").isin(list(risks))
    masked_cols = {
        name: when(is_historical, col(name))
        for name in ("billing_payment_status", "billing_amount_paid")
    }
    masked_risks_df = billing.predict_denial_risk(
        visits_df.withColumns(masked_cols), jobs.PREDICTION_START_DATE
    )
    assert predictions_by_id(masked_risks_df) == pytest.approx(risks)


@pytest.mark.parametrize("job", PREDICTION_JOBS)
@pytest.mark.parametrize(
    "years", [[2023, 2024], [2020, 2020, 2024]], ids=["hardly any past", "all alike"]
)
def test_models_return_valid_predictions_with_minimal_training_data(
    spark, tmp_path, job, years
):
    id_cols = ("visit_id", "patient_id", "billing_id")
    visits = [
        dict.fromkeys(id_cols, str(i))
        | {"visit_datetime": f"{year}-06-01", "billing_total_charge": "10"}
        for i, year in enumerate(years)
    ]
    predictions = predictions_by_id(
        job(spark, write_tables(tmp_path, legacy_visits=visits))
    )
    assert predictions and all(
        0 <= prediction < np.inf for prediction in predictions.values()
    )


@pytest.mark.parametrize("job", [*PREDICTION_JOBS, jobs.segment_patients])
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance_and_are_ordered_by_utilization(
    spark, scale
):
    result_pdf = jobs.segment_patients(spark, data_dir(scale)).toPandas()
    features = np.log1p(result_pdf[list(patients.CARE_MEASURES)])
    segments = features.groupby(result_pdf.segment)
    within_deviations = features - segments.transform("mean")
    total_deviations = features - features.mean()
    assert sorted(result_pdf.segment.unique()) == [1, 2, 3, 4, 5]
    assert (within_deviations**2).to_numpy().sum() <= 0.25 * (
        total_deviations**2
    ).to_numpy().sum()
    assert segments.mean().sum(axis=1).is_monotonic_increasing
