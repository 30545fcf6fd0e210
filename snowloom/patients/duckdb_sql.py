"""DuckDB reference queries for the patient jobs."""

from __future__ import annotations

from collections.abc import Sequence

from snowloom.functions.duckdb_sql import (
    VISIT_TIME,
    all_not_null_sql,
    normalize_label_sql,
    column_list_sql,
    parse_timestamp_sql,
)
from snowloom.plans.visits import ADDRESS_COLUMNS

_VISITS = f"""
    WITH visits AS (
        SELECT patient_id, visit_id, min(seen) AS visit_date, min(clinic_name) AS clinic_name
        FROM (SELECT *, {VISIT_TIME} AS seen FROM legacy_visits)
        WHERE {all_not_null_sql(["patient_id", "visit_id", "seen"])} GROUP BY patient_id, visit_id)"""

RETURN_VISITS_30_DAYS = f"""{_VISITS}
    SELECT clinic_name, count(*) AS visits, count(*) FILTER (followed) AS followed_visits,
        followed_visits / count(*) AS return_rate
    FROM (SELECT v.clinic_name, later.visit_date <= v.visit_date + INTERVAL 720 HOUR AS followed FROM visits v
        ASOF LEFT JOIN visits later ON later.patient_id = v.patient_id AND later.visit_date > v.visit_date)
    GROUP BY clinic_name"""

CARE_EPISODES = f"""{_VISITS},
    marked AS (
        SELECT *, visit_date > lag(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) + INTERVAL 720 HOUR
            IS NOT FALSE AS begins
        FROM visits)
    SELECT patient_id, episode_no, min(visit_date) AS first_visit, max(visit_date) AS last_visit, count(*) AS visits
    FROM (SELECT *, (sum(begins::INT) OVER (PARTITION BY patient_id ORDER BY visit_date))::INT AS episode_no
        FROM marked)
    GROUP BY ALL"""

COHORT_RETENTION = f"""{_VISITS},
    placed AS (
        SELECT *, date_trunc('quarter', min(visit_date) OVER (PARTITION BY patient_id))::DATE AS cohort_quarter
        FROM visits),
    cohorts AS (SELECT cohort_quarter, count(DISTINCT patient_id) AS cohort_patients FROM placed GROUP BY ALL)
    SELECT cohort_quarter, date_diff('quarter', cohort_quarter, visit_date)::INT AS quarters_later,
        count(DISTINCT patient_id) AS patients, cohort_patients, patients / cohort_patients AS retention
    FROM placed JOIN cohorts USING (cohort_quarter) GROUP BY cohort_quarter, quarters_later, cohort_patients"""

ROLLING_ACTIVE_PATIENTS = f"""{_VISITS},
    months AS (SELECT unnest(range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS report_month),
    known AS (
        SELECT report_month, patient_id, date_diff('month', max(visit_date), report_month) AS since_last,
            date_diff('month', min(visit_date), report_month) AS since_first
        FROM months LEFT JOIN visits ON date_trunc('month', visit_date) <= report_month
        GROUP BY report_month, patient_id)
    SELECT report_month, count(*) FILTER (since_last < 12) AS active_patients,
        count(*) FILTER (since_last >= 12) AS inactive_patients, count(*) FILTER (since_first = 0) AS new_patients
    FROM known GROUP BY report_month"""

PATIENT_ADDRESS_HISTORY = f"""
    WITH states AS (
        SELECT *, [{column_list_sql(ADDRESS_COLUMNS)}] AS address FROM (SELECT *, {VISIT_TIME} AS seen FROM legacy_visits)
        WHERE patient_id IS NOT NULL AND seen IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY patient_id, seen ORDER BY {column_list_sql(f"{name} NULLS LAST" for name in ADDRESS_COLUMNS)}) = 1),
    moves AS (FROM states QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY patient_id ORDER BY seen))
    SELECT patient_id, (row_number() OVER in_order)::INT AS version_no, {column_list_sql(ADDRESS_COLUMNS)},
        seen AS valid_from, lead(seen) OVER in_order AS valid_to
    FROM moves WINDOW in_order AS (PARTITION BY patient_id ORDER BY seen)"""

OVERLAPPING_PRESCRIPTIONS = rf"""
    WITH spans AS (
        SELECT patient_id, prescription_id, min(seen)::DATE AS first_day, first_day + max(duration) - 1 AS last_day
        FROM (SELECT *, {VISIT_TIME} AS seen,
                try_cast(regexp_extract(prescription_duration_days, '^(\d{{1,4}})(\.0)?$', 1) AS INT) AS duration
            FROM legacy_visits)
        WHERE {all_not_null_sql(["patient_id", "prescription_id", "seen"])} AND duration > 0 GROUP BY patient_id, prescription_id)
    SELECT a.*, count(*) - 1 AS overlapping FROM spans a
    JOIN spans b ON a.patient_id = b.patient_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
    GROUP BY ALL"""

LATEST_LAB_BEFORE_VISIT = f"""{_VISITS},
    results AS (
        SELECT * FROM (SELECT *, {parse_timestamp_sql("lab_result_date")} AS result_time FROM legacy_visits)
        WHERE {all_not_null_sql(["lab_order_id", "lab_result_value", "result_time"])}
        QUALIFY row_number() OVER (
            PARTITION BY patient_id, result_time ORDER BY lab_order_id, lab_test_code NULLS LAST, lab_result_value) = 1)
    SELECT v.patient_id, v.visit_id, visit_date, lab_order_id, lab_test_code, lab_result_value, result_time
    FROM visits v ASOF LEFT JOIN results r ON r.patient_id = v.patient_id AND result_time < visit_date"""

LINK_DUPLICATE_PATIENTS = f"""
    WITH RECURSIVE known AS (
        SELECT DISTINCT patient_id, patient_date_of_birth AS born,
            regexp_replace(patient_phone, '[^0-9]', '', 'g') AS phone, {normalize_label_sql("patient_email")} AS email
        FROM legacy_visits WHERE patient_id IS NOT NULL),
    links AS (
        SELECT DISTINCT a.patient_id AS one, b.patient_id AS other FROM known a JOIN known b USING (born)
        WHERE born NOT IN ('', '1900-01-01') AND (a.phone = b.phone AND trim(a.phone, '0') <> ''
            OR a.email = b.email AND a.email NOT IN ('', 'none@desk.invalid'))),
    reached(patient_id, id) AS (
        SELECT patient_id, patient_id FROM known UNION SELECT patient_id, other FROM reached JOIN links ON id = one)
    SELECT patient_id, min(id) AS person_id, count(*) AS person_size FROM reached GROUP BY patient_id"""


def _latest(column: str, condition: str, tiebreakers: Sequence[str] = ()) -> str:
    order_sql = column_list_sql(
        f"{name} DESC NULLS LAST" for name in ("seen", *tiebreakers, column)
    )
    return f"first({column} ORDER BY {order_sql}) FILTER ({condition}) AS {column}"


_HAS_ADDRESS = f"coalesce({column_list_sql(ADDRESS_COLUMNS)}) IS NOT NULL"

MASTER_PATIENT_RECORDS = f"""
    SELECT person_id, person_size, max(seen) AS last_visit,
        {_latest("patient_first_name", "trim(patient_first_name, ' ') <> ''")},
        {_latest("patient_last_name", "trim(patient_last_name, ' ') <> ''")},
        {_latest("patient_date_of_birth", "patient_date_of_birth NOT IN ('', '1900-01-01')")},
        {_latest("patient_gender", "trim(patient_gender, ' ') <> ''")},
        {column_list_sql(_latest(name, _HAS_ADDRESS, ADDRESS_COLUMNS) for name in ADDRESS_COLUMNS)},
        {_latest("patient_phone", "regexp_matches(patient_phone, '[1-9]')")},
        {_latest("patient_email", normalize_label_sql("patient_email") + " NOT IN ('', 'none@desk.invalid')")}
    FROM (SELECT *, {VISIT_TIME} AS seen FROM legacy_visits) JOIN ({LINK_DUPLICATE_PATIENTS}) USING (patient_id)
    GROUP BY person_id, person_size"""

# DuckDB measures edit distance in bytes, so each pair is first re-encoded with one ASCII character per code point.
SIMILAR_PATIENT_NAMES = """
    WITH names AS (
        SELECT DISTINCT patient_id, patient_date_of_birth AS born,
            regexp_extract_all(upper(trim(patient_first_name, ' ') || ' ' || trim(patient_last_name, ' ')), '(?s).')
            AS letters
        FROM legacy_visits WHERE patient_date_of_birth <> '1900-01-01'),
    pairs AS (
        SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.letters AS one, b.letters AS other,
            list_distinct(a.letters || b.letters) AS alphabet
        FROM names a JOIN names b ON a.born = b.born AND a.patient_id < b.patient_id)
    SELECT patient_id_a, patient_id_b, min(levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')))::INT AS name_distance
    FROM pairs GROUP BY ALL HAVING name_distance <= 2"""
