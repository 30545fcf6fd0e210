"""DuckDB reference queries for the exact (non-approximate) reports."""

from __future__ import annotations

from snowloom.functions.duckdb_sql import (
    VISIT_TIME,
    parse_amount_sql,
    parse_date_sql,
    all_not_null_sql,
    normalize_label_sql,
    min_row_per_key_sql,
    column_list_sql,
    activity_status_sql,
    parse_timestamp_sql,
)
from snowloom.plans.visits import BILLING, PRESCRIPTION_COLUMNS, PROVIDER_COLUMNS

_NUMBER = r"\d+(?:\.\d+)?"

MONTHLY_VISIT_VOLUME = f"""
    WITH months AS (
        SELECT date_trunc('month', {VISIT_TIME})::DATE AS visit_month, {normalize_label_sql("visit_type")} AS visit_type,
            count(*) AS visits, count(DISTINCT patient_id) AS patients
        FROM {min_row_per_key_sql("visit_id", "visit_datetime", "visit_type", "patient_id")} GROUP BY 1, 2)
    SELECT m.*, CASE WHEN m.visit_month IS NOT NULL THEN coalesce(earlier.visits, 0) END AS visits_year_before
    FROM months m LEFT JOIN months earlier ON earlier.visit_type IS NOT DISTINCT FROM m.visit_type
        AND earlier.visit_month = m.visit_month - INTERVAL 1 YEAR"""

CLINIC_DEPARTMENT_TOTALS = f"""
    SELECT ['clinic_department', 'clinic', 'department', 'total'][grouping(clinic_name, doctor_department) + 1]
        AS grain, clinic_name, doctor_department, count(*) AS visits, count(DISTINCT patient_id) AS patients
    FROM {min_row_per_key_sql("visit_id", "patient_id", "doctor_department", "clinic_name")}
    GROUP BY CUBE (clinic_name, doctor_department)"""

PROVIDER_WORKLOAD = f"""
    SELECT *, visits / sum(visits) OVER (PARTITION BY doctor_department) AS department_share,
        (rank() OVER (PARTITION BY doctor_department ORDER BY visits DESC))::INT AS department_rank
    FROM (SELECT {column_list_sql(PROVIDER_COLUMNS)}, count(*) AS visits, count(DISTINCT patient_id) AS patients
        FROM {min_row_per_key_sql("visit_id", "patient_id", *PROVIDER_COLUMNS)} WHERE {all_not_null_sql(PROVIDER_COLUMNS)} GROUP BY ALL)"""

TOP_DIAGNOSES_PER_CLINIC = f"""
    SELECT clinic_name,
        (row_number() OVER (PARTITION BY clinic_name ORDER BY visits DESC, primary_diagnosis_code))::INT AS place,
        primary_diagnosis_code, visits, visits / sum(visits) OVER (PARTITION BY clinic_name) AS clinic_share
    FROM (SELECT clinic_name, primary_diagnosis_code, count(*) AS visits
        FROM {min_row_per_key_sql("visit_id", "clinic_name", "primary_diagnosis_code")}
        WHERE clinic_name IS NOT NULL AND primary_diagnosis_code IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 5"""

DIAGNOSIS_PAIRS = f"""
    SELECT *, visits / sum(visits) OVER (PARTITION BY primary_diagnosis_code) AS share_of_primary,
        share_of_primary / (sum(visits) OVER (PARTITION BY secondary_diagnosis_code) / sum(visits) OVER ()) AS lift
    FROM (SELECT primary_diagnosis_code, secondary_diagnosis_code, count(*) AS visits
        FROM {min_row_per_key_sql("visit_id", "primary_diagnosis_code", "secondary_diagnosis_code")}
        WHERE primary_diagnosis_code IS NOT NULL AND secondary_diagnosis_code IS NOT NULL GROUP BY ALL)"""

PATIENT_DEMOGRAPHICS = f"""
    WITH patients AS (
        SELECT *, {parse_date_sql("patient_date_of_birth")} AS born
        FROM {min_row_per_key_sql("patient_id", "patient_date_of_birth", "patient_gender", "patient_state")}
        JOIN (SELECT patient_id, {activity_status_sql(f"max({VISIT_TIME})")} AS status FROM legacy_visits GROUP BY patient_id)
        USING (patient_id))
    SELECT patient_state, patient_gender,
        (CASE WHEN year(born) <= 2024 THEN (2024 - year(born)) // 10 * 10 END)::INT AS age_decade,
        count(*) FILTER (status = 'Active') AS active_patients,
        count(*) FILTER (status = 'Inactive') AS inactive_patients
    FROM patients GROUP BY ALL"""

PRESCRIPTION_SUMMARY = f"""
    WITH prescriptions AS (
        SELECT {normalize_label_sql("prescription_drug_name")} AS drug_name,
            regexp_extract(lower(prescription_dosage), '^({_NUMBER}) ?(mg|g)$', ['number', 'unit']) AS dose,
            try_cast(regexp_extract(prescription_duration_days, '^{_NUMBER}$') AS DOUBLE) AS duration
        FROM {min_row_per_key_sql(*PRESCRIPTION_COLUMNS)})
    SELECT drug_name, count(*) AS prescriptions,
        avg(try_cast(dose.number AS DOUBLE) * if(dose.unit = 'g', 1000, 1)) AS mean_dose_mg,
        avg(duration) FILTER (duration > 0) AS mean_days
    FROM prescriptions GROUP BY drug_name"""

LAB_RESULT_SUMMARY = f"""
    WITH results AS (
        SELECT *, try_cast(regexp_extract(lab_result_value, '^-?{_NUMBER}$') AS DOUBLE) AS value
        FROM {min_row_per_key_sql("lab_order_id", "lab_test_code", "lab_name", "lab_result_value", "lab_result_units")}),
    judged AS (
        SELECT *, abs(value - avg(value) OVER test) > 3 * nullif(stddev_samp(value) OVER test, 0) AS is_outlier
        FROM results WINDOW test AS (PARTITION BY lab_test_code, lab_result_units))
    SELECT lab_test_code, lab_result_units, count(*) AS lab_orders, count(value) AS numeric_results,
        avg(value) AS mean_value, median(value) AS median_value, stddev_samp(value) AS stddev_value,
        count(*) FILTER (is_outlier) AS outliers
    FROM judged GROUP BY ALL"""

LAB_TURNAROUND = f"""
    WITH orders AS (
        SELECT min(lab_test_code) AS lab_test_code,
            (epoch_us(min({parse_timestamp_sql("lab_result_date")})) - epoch_us(min({VISIT_TIME}))) / 3600e6 AS wait
        FROM legacy_visits WHERE lab_order_id IS NOT NULL GROUP BY lab_order_id)
    SELECT lab_test_code, count(*) FILTER (wait >= 0) AS timed_orders, count(*) FILTER (wait IS NULL) AS untimed_orders,
        count(*) FILTER (wait < 0) AS early_results, quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_hours,
        quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_hours
    FROM orders GROUP BY lab_test_code"""

_BILLS = f"""(
    SELECT *, {parse_amount_sql("billing_total_charge")} AS total_charge, {parse_amount_sql("billing_amount_paid")} AS amount_paid,
        {parse_date_sql("billing_date")} AS billed_on
    FROM {min_row_per_key_sql(*BILLING.columns)})"""

TYPED_BILLING_TABLE = f"""
    SELECT billing_id, insurance_id, total_charge, amount_paid, billed_on,
        {normalize_label_sql("billing_payment_status")} AS payment_status,
        if(total_charge IS NULL AND billing_total_charge <> '', 1, 0)
        + if(amount_paid IS NULL AND billing_amount_paid <> '', 1, 0)
        + if(billed_on IS NULL AND billing_date <> '', 1, 0) AS unreadable_fields
    FROM {_BILLS}"""

REVENUE_BY_PAYER = f"""
    SELECT *, paid::DOUBLE / nullif(charged, 0)::DOUBLE AS collection_rate FROM (
        SELECT {normalize_label_sql("insurance_payer_name")} AS payer, year(billed_on)::INT AS billing_year, count(*) AS bills,
            coalesce(sum(total_charge) FILTER (amount_paid IS NOT NULL), 0)::DECIMAL(24, 2) AS charged,
            coalesce(sum(amount_paid) FILTER (total_charge IS NOT NULL), 0)::DECIMAL(24, 2) AS paid
        FROM {_BILLS} LEFT JOIN {min_row_per_key_sql("insurance_id", "patient_id", "insurance_payer_name")} USING (insurance_id)
        GROUP BY 1, 2)"""

PATIENT_RECEIVABLES_AGING = f"""
    SELECT patient_id, count(*) AS open_bills,
        sum(if(days <= 30, balance, 0))::DECIMAL(24, 2) AS due_0_30,
        sum(if(days > 30 AND days <= 90, balance, 0))::DECIMAL(24, 2) AS due_31_90,
        sum(if(days > 90, balance, 0))::DECIMAL(24, 2) AS due_over_90,
        sum(if(days IS NULL, balance, 0))::DECIMAL(24, 2) AS due_undated
    FROM (SELECT insurance_id, total_charge - amount_paid AS balance, DATE '2024-12-31' - billed_on AS days
        FROM {_BILLS})
    LEFT JOIN (SELECT insurance_id, min(patient_id) AS patient_id FROM legacy_visits GROUP BY ALL) USING (insurance_id)
    WHERE balance > 0 GROUP BY patient_id"""

CHARGES_BY_DIAGNOSIS_AND_TREATMENT = f"""
    SELECT primary_diagnosis_code, treatment_code, count(*) AS visits, count(part) AS billed_visits,
        sum(part) AS total_charge, avg(part) AS mean_charge
    FROM (SELECT v.*, b.total_charge::DOUBLE / count(*) OVER (PARTITION BY billing_id) AS part
        FROM {min_row_per_key_sql("visit_id", "billing_id", "primary_diagnosis_code", "treatment_code")} v
        LEFT JOIN {_BILLS} b USING (billing_id))
    GROUP BY ALL"""
