"""Job tests on small synthetic inputs, with hand-computed results that are independent of the layouts and the SQL."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from snowloom import TableStore
from snowloom.catalog import get_all_jobs
from tests.support import rows_of, write_tables

DOCTOR_COLUMNS = "doctor_name doctor_title doctor_department"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Run a job by name on the given legacy export and any additional input tables."""
    return lambda job_name, export=(), **extra_tables: get_all_jobs()[job_name](
        spark, write_tables(tmp_path, legacy_visits=export, **extra_tables)
    )


def test_provider_keys_are_ordered_by_title_department_and_name(run):
    doctors = [
        ("Zed", "DO", "X-ray"),
        ("Yan", "MD", "Ear"),
        ("Abe", "MD", "Eye"),
        ("Bea", "MD", "Eye"),
    ]
    export = table(DOCTOR_COLUMNS, *reversed(doctors), doctors[0], ("Cy", None, "Eye"))
    assert rows_of(run("dim_provider", export)) == [
        (key, *doctor) for key, doctor in enumerate(doctors, 1)
    ]


def test_location_keys_are_ordered_lexicographically_by_clinic_and_room(run):
    export = table(
        "clinic_name room_number", ("South", "1"), ("North", "13"), ("North", "107")
    )
    assert rows_of(run("dim_location", export)) == [
        (1, "North", "107"),
        (2, "North", "13"),
        (3, "South", "1"),
    ]


def test_late_december_dates_can_fall_in_next_iso_year(run):
    dates_df = run(
        "dim_date", table("visit_datetime", ("2024-12-29",), ("2024-12-31",))
    )
    assert rows_of(
        dates_df.select("date_key", "year", "iso_year", "iso_week", "source_rows")
    ) == [
        (20241229, 2024, 2024, 52, 1),
        (20241230, 2024, 2025, 1, 0),
        (20241231, 2024, 2025, 1, 1),
    ]


def test_monthly_volume_deduplicates_visits_and_includes_prior_year_count(run):
    export = table(
        "visit_id visit_datetime visit_type patient_id",
        ("1", "2023-03-31 23:59:59", "Routine", "a"),
        ("1", "2023-04-01", "Routine", "a"),
        ("2", "2024-03-01", " ROUTINE", "a"),
        ("3", "2024-03-02", "routine", "a"),
        ("4", "unknown", None, None),
    )
    assert rows_of(run("monthly_visit_volume", export)) == [
        (date(2023, 3, 1), "routine", 1, 1, 0),
        (date(2024, 3, 1), "routine", 2, 1, 1),
        (None, None, 1, 0, None),
    ]


def test_providers_with_equal_workloads_share_a_rank(run):
    patient_doctor_pairs = [("a", "Abe"), ("a", "Abe"), ("b", "Bea"), (None, "Cy")]
    export = table(
        f"visit_id patient_id {DOCTOR_COLUMNS}",
        *((str(n), *pair, "MD", "Eye") for n, pair in enumerate(patient_doctor_pairs)),
    )
    assert rows_of(
        run("provider_workload", export).drop("doctor_title", "doctor_department")
    ) == [
        ("Abe", 2, 1, 0.5, 1),
        ("Bea", 1, 1, 0.25, 2),
        ("Cy", 1, 0, 0.25, 2),
    ]


def test_diagnosis_pair_lift_is_observed_over_expected_frequency(run):
    pairs = [("A", "x"), ("A", "y"), ("B", "y"), ("B", "y"), ("B", None)]
    columns = "visit_id primary_diagnosis_code secondary_diagnosis_code"
    assert rows_of(
        run(
            "diagnosis_pairs",
            table(columns, *((str(n), *pair) for n, pair in enumerate(pairs))),
        )
    ) == [
        ("A", "x", 1, 0.5, 2.0),
        ("A", "y", 1, 0.5, pytest.approx(2 / 3)),
        ("B", "y", 2, 1.0, pytest.approx(4 / 3)),
    ]


def test_revenue_joins_bills_to_policies_and_sums_amounts_only_when_both_parse(run):
    export = table(
        "billing_id insurance_id insurance_payer_name billing_total_charge billing_amount_paid billing_date",
        ("1", "p", " Acme", "100.00", "50", "2024-01-01"),
        ("1", "p", " Acme", "100.00", "50", "2024-01-01"),
        ("2", "p", "Other", "300", "50", "2024-06-01"),
        ("3", "p", None, "N/A", "70", "2024-06-01"),
        ("4", None, "Acme", "0", "0", "soon"),
    )
    assert rows_of(run("revenue_by_payer", export)) == [
        ("acme", 2024, 3, Decimal(400), Decimal(100), 0.25),
        (None, None, 1, Decimal(0), Decimal(0), None),
    ]


def test_retention_counts_calendar_quarters_from_first_visit(run):
    export = table(
        "patient_id visit_id visit_datetime",
        ("a", "1", "2023-12-31"),
        ("a", "2", "2024-01-01"),
        ("a", "3", "2024-03-31"),
        ("b", "4", "2023-10-01"),
        ("b", "4", "2024-07-01"),
    )
    cohort = date(2023, 10, 1)
    assert rows_of(run("cohort_retention", export)) == [
        (cohort, 0, 2, 2, 1.0),
        (cohort, 1, 1, 2, 0.5),
    ]


def test_null_conflicts_with_empty_string_but_exact_duplicates_do_not_conflict(run):
    export = table(
        "patient_id patient_city",
        ("a", ""),
        ("a", None),
        ("a", None),
        ("b", "Ely"),
        ("b", "Ely"),
    )
    assert rows_of(run("version_conflicts", export)) == [
        ("patient_id", "a", 2, 3, ("patient_city",))
    ]


def test_functional_dependency_check_is_case_sensitive_and_ignores_nulls(run):
    export = table(
        "patient_id patient_city patient_zip",
        ("a", "Ely", "1"),
        ("a", "ely", None),
        ("b", "Ely", None),
    )
    assert rows_of(run("discover_dependencies", export).where("key_values > 0")) == [
        ("patient_id", "patient_city", 2, 1, False),
        ("patient_id", "patient_zip", 1, 0, True),
    ]


def test_rekeying_preserves_references_and_nulls_orphaned_foreign_keys(run):
    treatments = table(
        "treatment_id treatment_code treatment_desc",
        (7, "C", "-"),
        (90, "A", "-"),
        (3, "B", "-"),
    )
    fact = table("visit_id treatment_id", ("1", 7), ("2", 90), ("3", 8))
    rekeyed_df = run(
        "rekey_stored_fact", stored_fact=fact, stored_treatments=treatments
    )
    assert rows_of(rekeyed_df.select("visit_id", "treatment_id")) == [
        ("1", 3),
        ("2", 1),
        ("3", None),
    ]


def test_join_path_check_reports_patient_mismatch_for_shared_policy(run):
    rows = [
        ("1", "parent", "family", "b1"),
        ("2", "son", "family", "b2"),
        ("3", "son", "own", None),
    ]
    mismatches_df = run(
        "check_snowflake_paths",
        table("visit_id patient_id insurance_id billing_id", *rows),
    )
    assert rows_of(mismatches_df) == [("2", "son", "family", "b2", "family", "parent")]


def test_master_record_uses_latest_valid_value_per_attribute(run):
    export = table(
        "patient_id visit_datetime patient_date_of_birth patient_phone patient_last_name patient_email",
        ("a", "2020-01-01", "1980-05-05", "555-0100", "Roe", "jo@example.com"),
        ("b", "2024-01-01", "1980-05-05", "(555) 0100", "Doe", "none@desk.invalid"),
    )
    columns = [
        "person_id",
        "person_size",
        "last_visit",
        "patient_last_name",
        "patient_email",
    ]
    master_df = run("master_patient_records", export).select(columns)
    assert rows_of(master_df) == [
        ("a", 2, datetime(2024, 1, 1), "Doe", "jo@example.com")
    ]


def test_drift_is_total_variation_distance(run):
    export, feed = (
        table("visit_type", *zip(visit_types))
        for visit_types in (["A", "A", "B", None], ["A", "C"])
    )
    drift_df = run("feed_column_drift", export, visit_feed=feed).where(
        "column_name = 'visit_type'"
    )
    assert rows_of(drift_df) == [("visit_type", 0.25, 0.0, 1, 0.5, 0.5)]


def test_policy_bridge_weights_are_proportional_to_patient_visits(run):
    visits = [("1", "a"), ("2", "b"), ("2", "b"), ("3", "b"), ("4", "b")]
    export = table(
        "visit_id patient_id insurance_id", *((*visit, "family") for visit in visits)
    )
    bridge_df = run("policy_patient_bridge", export).select(
        "patient_id", "visits", "weight", "is_holder"
    )
    assert rows_of(bridge_df) == [("a", 1, 0.25, True), ("b", 3, 0.75, False)]


def test_reconciliation_reports_first_applicable_finding_per_patient(run):
    versions = [("Ely", "1", "2020-01-01"), ("Rye", "2", "unknown")]
    patient_ids = ["right", "missing", "repeated", "altered", "wrong_status"]
    export = table(
        "patient_id patient_city patient_zip visit_datetime",
        *((p, *v) for p in patient_ids for v in versions),
    )
    stored_patients = table(
        "patient_id patient_city patient_zip patient_status",
        ("right", "Rye", "2", "Inactive"),
        *[("extra", None, None, None), ("repeated", "Ely", "1", "Inactive")] * 2,
        ("altered", "Ely", "2", "Active"),
        ("wrong_status", "Ely", "1", None),
    )
    findings_df = run(
        "reconcile_natural_dimensions", export, stored_patients=stored_patients
    )
    assert rows_of(findings_df) == [
        ("DimPatient", finding, finding)
        for finding in sorted(["extra", *patient_ids[1:]])
    ]


def test_archive_skips_policy_and_inactive_holder_referenced_by_retained_bill(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        stored_visits=table(
            "visit_id patient_id insurance_id billing_id visit_date",
            ("1", "gone", "own", "b1", datetime(2021, 12, 31)),
            (None, "gone", None, None, None),
            ("2", "holder", "family", "shared", datetime(2020, 1, 1)),
            ("3", "undated", None, "shared", None),
        ),
        stored_bills=table(
            "billing_id insurance_id",
            ("b1", "own"),
            ("b1", "own"),
            ("shared", "family"),
        ),
        stored_policies=table(
            "insurance_id patient_id", ("own", "gone"), ("family", "holder")
        ),
        stored_patients=table("patient_id", ("gone",), ("holder",), ("unused",)),
    )
    for _ in range(2):
        assert rows_of(
            get_all_jobs()["archive_inactive_patients"](spark, data_dir, str(tmp_path))
        ) == [
            ("DimBilling", "b1", 2),
            ("DimInsurance", "own", 1),
            ("DimPatient", "gone", 1),
            ("FactVisit", "1", 1),
            ("FactVisit", "2", 1),
            ("FactVisit", None, 1),
        ]
        remaining_store = TableStore(spark, tmp_path / "remaining")
        assert rows_of(remaining_store.read("DimPatient").select("patient_id")) == [
            ("holder",),
            ("unused",),
        ]
        assert rows_of(remaining_store.read("FactVisit").select("visit_id")) == [("3",)]
