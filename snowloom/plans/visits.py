"""Source columns and snowflake schema (ten dimensions, one fact table) for the flat export of doctor visits."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from snowloom.plans.layout import (
    Fact,
    GeneratedDimension,
    KeyCheck,
    Layout,
    NaturalDimension,
    ParsedTime,
    StatusRule,
)

# Export columns grouped by subject, in source order.
VISIT_COLUMNS = ("visit_id", "visit_datetime", "visit_type")
PATIENT_COLUMNS = (
    "patient_id",
    "patient_first_name",
    "patient_last_name",
    "patient_date_of_birth",
    "patient_gender",
    "patient_address_line1",
    "patient_address_line2",
    "patient_city",
    "patient_state",
    "patient_zip",
    "patient_phone",
    "patient_email",
)
INSURANCE_COLUMNS = (
    "insurance_id",
    "insurance_payer_name",
    "insurance_policy_number",
    "insurance_group_number",
    "insurance_plan_type",
)
BILLING_COLUMNS = (
    "billing_id",
    "billing_total_charge",
    "billing_amount_paid",
    "billing_date",
    "billing_payment_status",
)
PROVIDER_COLUMNS = ("doctor_name", "doctor_title", "doctor_department")
LOCATION_COLUMNS = ("clinic_name", "room_number")
PRIMARY_DIAGNOSIS_COLUMNS = ("primary_diagnosis_code", "primary_diagnosis_desc")
SECONDARY_DIAGNOSIS_COLUMNS = ("secondary_diagnosis_code", "secondary_diagnosis_desc")
TREATMENT_COLUMNS = ("treatment_code", "treatment_desc")
PRESCRIPTION_COLUMNS = (
    "prescription_id",
    "prescription_drug_name",
    "prescription_dosage",
    "prescription_frequency",
    "prescription_duration_days",
)
LAB_ORDER_COLUMNS = (
    "lab_order_id",
    "lab_test_code",
    "lab_name",
    "lab_result_value",
    "lab_result_units",
    "lab_result_date",
)
FLAT_COLUMNS = (
    *VISIT_COLUMNS,
    *PATIENT_COLUMNS,
    *INSURANCE_COLUMNS,
    *BILLING_COLUMNS,
    *PROVIDER_COLUMNS,
    *LOCATION_COLUMNS,
    *PRIMARY_DIAGNOSIS_COLUMNS,
    *SECONDARY_DIAGNOSIS_COLUMNS,
    *TREATMENT_COLUMNS,
    *PRESCRIPTION_COLUMNS,
    *LAB_ORDER_COLUMNS,
)
ADDRESS_COLUMNS = (
    "patient_address_line1",
    "patient_address_line2",
    "patient_city",
    "patient_state",
    "patient_zip",
)
ID_AND_CODE_COLUMNS = tuple(
    name for name in FLAT_COLUMNS if name.endswith(("_id", "_code"))
)

# Date range covered by the export. Reports use the last day as their as-of date.
FIRST_EXPORT_DAY = date(2019, 1, 1)
LAST_EXPORT_DAY = date(2024, 12, 31)

# The cutoff is 00:00 on 31 December, so a visit during that day keeps a patient active.
PATIENT_STATUS = StatusRule(
    "patient_status", time="visit_date", cutoff=datetime(2021, 12, 31)
)

PATIENT = NaturalDimension(
    "DimPatient", "patient_id", PATIENT_COLUMNS[1:], status=PATIENT_STATUS
)
INSURANCE = NaturalDimension(
    "DimInsurance", "insurance_id", ("patient_id", *INSURANCE_COLUMNS[1:])
)
BILLING = NaturalDimension(
    "DimBilling", "billing_id", ("insurance_id", *BILLING_COLUMNS[1:])
)
PROVIDER = GeneratedDimension(
    "DimProvider",
    "provider_id",
    PROVIDER_COLUMNS,
    order_by=("doctor_title", "doctor_department"),
)
LOCATION = GeneratedDimension("DimLocation", "location_id", LOCATION_COLUMNS)
PRIMARY_DIAGNOSIS = GeneratedDimension(
    "DimPrimaryDiagnosis", "primary_diagnosis_id", PRIMARY_DIAGNOSIS_COLUMNS
)
SECONDARY_DIAGNOSIS = GeneratedDimension(
    "DimSecondaryDiagnosis", "secondary_diagnosis_id", SECONDARY_DIAGNOSIS_COLUMNS
)
TREATMENT = GeneratedDimension("DimTreatment", "treatment_id", TREATMENT_COLUMNS)
PRESCRIPTION = NaturalDimension(
    "DimPrescription", "prescription_id", PRESCRIPTION_COLUMNS[1:], drop_null_key=True
)
LAB_ORDER = NaturalDimension(
    "DimLabOrder", "lab_order_id", LAB_ORDER_COLUMNS[1:], drop_null_key=True
)

# Surrogate keys, in fact table column order.
GENERATED_KEYS = (
    "location_id",
    "provider_id",
    "primary_diagnosis_id",
    "secondary_diagnosis_id",
    "treatment_id",
)

VISIT = Fact(
    "FactVisit",
    "visit_id",
    (
        "patient_id",
        "insurance_id",
        "billing_id",
        *GENERATED_KEYS,
        "prescription_id",
        "lab_order_id",
        "visit_date",
        "visit_type",
    ),
)

PROVIDER_CHECK = KeyCheck("provider", (PROVIDER,))
DIAGNOSIS_CHECK = KeyCheck("diagnosis", (PRIMARY_DIAGNOSIS, SECONDARY_DIAGNOSIS))
LOCATION_CHECK = KeyCheck("location", (LOCATION,))
TREATMENT_CHECK = KeyCheck("treatment", (TREATMENT,))

VISITS = Layout(
    dimensions=(
        PATIENT,
        INSURANCE,
        BILLING,
        PROVIDER,
        LOCATION,
        PRIMARY_DIAGNOSIS,
        SECONDARY_DIAGNOSIS,
        TREATMENT,
        PRESCRIPTION,
        LAB_ORDER,
    ),
    fact=VISIT,
    checks=(PROVIDER_CHECK, DIAGNOSIS_CHECK, LOCATION_CHECK, TREATMENT_CHECK),
    times=(ParsedTime("visit_date", source="visit_datetime"),),
)

# Layout for extracts: the fact uses each visit's first row, ordered by all columns, and keeps the raw timestamp string.
VISITS_WITH_SOURCE_TEXT = replace(
    VISITS,
    fact=replace(
        VISIT,
        attributes=(*VISIT.attributes, "visit_datetime"),
        survivor_order=FLAT_COLUMNS[1:],
    ),
)
