"""Test the business rules for reports and patient histories. All data is synthetic."""

from __future__ import annotations

from datetime import date

from snowloom.patients import history, identity
from snowloom.reports import billing, clinical, volume
from tests.support import create_input_df, rows_of

YEAR_END = date(2024, 12, 31)


def create_flat_df(spark, columns: str, *rows: tuple):
    """Create a flat visits DataFrame with only the given columns populated."""
    return create_input_df(
        spark,
        "legacy_visits",
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def test_bill_shared_by_two_visits_is_not_double_counted(spark):
    df = create_flat_df(
        spark,
        "visit_id treatment_code billing_id billing_total_charge",
        ("v1", "T1", "shared", "100"),
        ("v1", "T1", "shared", "100"),
        ("v2", "T2", "shared", "100"),
        ("v3", "T2", "own", "N/A"),
    )
    assert rows_of(billing.charges_by_diagnosis_treatment(df)) == [
        (None, "T1", 1, 1, 50.0, 50.0),
        (None, "T2", 2, 1, 50.0, 50.0),
    ]


def test_receivables_are_grouped_by_policyholder_and_aging_bucket(spark):
    df = create_flat_df(
        spark,
        "billing_id insurance_id patient_id billing_total_charge billing_amount_paid billing_date",
        ("30 days", "family", "child", "1", "0", "2024-12-01"),
        ("31 days", "family", "child", "20", "0", "2024-11-30"),
        ("90 days", "family", "child", "300", "0", "2024-10-02"),
        ("91 days", "family", "child", "5000", "1000", "2024-10-01"),
        ("undated", "family", "child", "7", "0", "2024-02-30"),
        ("overpaid", "family", "adult", "10", "11", "2024-12-01"),
    )
    assert rows_of(billing.receivables_by_age(df, YEAR_END)) == [
        ("adult", 5, 1, 320, 4000, 7)
    ]


def test_age_decade_starts_on_birthday(spark):
    birth_dates = ["1984-12-31", "1985-01-01", "2025-01-01"]
    df = create_flat_df(
        spark,
        "patient_id patient_state patient_date_of_birth",
        *zip(birth_dates, birth_dates, birth_dates),
    )
    decades_df = volume.patients_by_demographics(df, YEAR_END).select(
        "patient_state", "age_decade"
    )
    assert rows_of(decades_df) == list(zip(birth_dates, [40, 30, None]))


def test_only_extreme_lab_values_are_outliers(spark):
    results = (
        [("even", "0.1")] * 20
        + [("spiked", "1")] * 20
        + [("spiked", "100"), ("spiked", "<4.1")]
    )
    orders = [(str(order_id), *result) for order_id, result in enumerate(results)]
    summary_df = clinical.results_by_test(
        create_flat_df(spark, "lab_order_id lab_test_code lab_result_value", *orders)
    )
    metrics_df = summary_df.select(
        "lab_test_code", "lab_orders", "numeric_results", "median_value", "outliers"
    )
    assert rows_of(metrics_df) == [("even", 20, 20, 0.1, 0), ("spiked", 22, 21, 1.0, 1)]


def test_return_visit_is_strictly_later_and_within_30_days(spark):
    df = create_flat_df(
        spark,
        "patient_id visit_id clinic_name visit_datetime",
        ("p", "1", "on the limit", "2024-01-01"),
        ("p", "2", "just beyond it", "2024-01-31"),
        ("p", "3", "same instant", "2024-03-01 00:00:00.000001"),
        ("p", "4", "same instant", "2024-03-01 00:00:00.000001"),
    )
    rates_df = history.compute_return_rates(df, within_days=30).select(
        "clinic_name", "return_rate"
    )
    assert dict(rows_of(rates_df)) == {
        "on the limit": 1.0,
        "just beyond it": 0.0,
        "same instant": 0.0,
    }


def test_patient_stays_active_for_12_months_after_visit(spark):
    df = create_flat_df(
        spark,
        "patient_id visit_id visit_datetime",
        ("old", "1", "2023-02-28"),
        ("new", "2", "2024-03-01"),
    )
    monthly_df = history.activity_by_month(
        df, date(2024, 1, 1), date(2024, 3, 31), active_months=12
    )
    assert [counts[1:] for counts in rows_of(monthly_df)] == [
        (1, 0, 0),
        (0, 1, 0),
        (1, 1, 1),
    ]


def test_identity_resolution_links_contacts_transitively_and_ignores_placeholders(
    spark,
):
    df = create_flat_df(
        spark,
        "patient_id patient_date_of_birth patient_phone patient_email",
        ("a", "1980-01-01", "555-0100", "none@desk.invalid"),
        ("b", "1980-01-01", "(555) 0100", "ann@example.com"),
        ("c", "1980-01-01", "000-000-0000", " Ann@Example.com"),
        ("placeholders", "1980-01-01", "000-000-0000", "none@desk.invalid"),
        ("relative", "2010-05-05", "555-0100", "ann@example.com"),
    )
    singletons = [("placeholders", "placeholders", 1), ("relative", "relative", 1)]
    assert rows_of(identity.resolve_patient_identities(df)) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        *singletons,
    ]
