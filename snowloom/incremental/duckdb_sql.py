"""DuckDB reference queries for the incremental merge jobs."""

from __future__ import annotations

from snowloom.functions.duckdb_sql import (
    LATEST_RECORDS,
    VISIT_TIME,
    all_not_null_sql,
    key_lookup,
    min_row_per_key_sql,
    column_list_sql,
    activity_status_sql,
)
from snowloom.plans.layout import GeneratedDimension
from snowloom.plans.visits import GENERATED_KEYS, PATIENT_COLUMNS
from snowloom.sources.tables import STORED_DIMENSION_TABLES


def _extended_dimension_sql(dim: GeneratedDimension, source: str = "visit_feed") -> str:
    stored_table = STORED_DIMENSION_TABLES[dim]
    attributes = column_list_sql(dim.attributes)
    return f"""(
    SELECT *, false AS is_new FROM {stored_table} UNION ALL
    SELECT (SELECT coalesce(max({dim.key}), 0) FROM {stored_table})
        + row_number() OVER (ORDER BY {column_list_sql(dim.numbering_order)}), *, true
    FROM (SELECT {attributes} FROM {source} WHERE {all_not_null_sql(dim.attributes)} EXCEPT SELECT {attributes} FROM {stored_table}))"""


def _key_lookups_sql(source: str) -> str:
    return " ".join(
        key_lookup(_extended_dimension_sql(dim, source), dim.key, dim.attributes)
        for dim in STORED_DIMENSION_TABLES
    )


EXTEND_STORED_DIMENSIONS = " UNION ALL ".join(
    f"""SELECT '{dim.role}' AS dimension, {dim.key} AS member_id, [{column_list_sql(dim.attributes)}] AS member_values, is_new
    FROM {_extended_dimension_sql(dim)}"""
    for dim in STORED_DIMENSION_TABLES
)

UPSERT_STORED_FACT = f"""
    SELECT visit_id, {column_list_sql(GENERATED_KEYS)}, record_id,
        CASE WHEN visit_id IN (SELECT visit_id FROM stored_fact) THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM {LATEST_RECORDS} {_key_lookups_sql("visit_feed")}
    UNION ALL SELECT *, NULL, 'kept' FROM stored_fact ANTI JOIN visit_feed USING (visit_id)"""

REPAIR_STORED_FACT = f"""
    WITH versions AS (
        SELECT visit_id, {column_list_sql(GENERATED_KEYS)} FROM legacy_visits {_key_lookups_sql("legacy_visits")}),
    sound AS (FROM versions INTERSECT FROM stored_fact)
    SELECT *, 'kept' AS outcome FROM {min_row_per_key_sql("visit_id", *GENERATED_KEYS, table="sound")}
    UNION ALL SELECT *, CASE WHEN visit_id IN (SELECT visit_id FROM stored_fact) THEN 'corrected' ELSE 'inserted' END
    FROM {min_row_per_key_sql("visit_id", *GENERATED_KEYS, table="versions")} ANTI JOIN sound USING (visit_id)"""

UPSERT_DIM_PATIENT = f"""
    WITH loaded AS {min_row_per_key_sql(*PATIENT_COLUMNS)},
    sent AS (
        SELECT {column_list_sql(PATIENT_COLUMNS)} FROM visit_feed WHERE patient_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY record_id DESC) = 1),
    merged AS (FROM sent UNION ALL FROM loaded ANTI JOIN sent USING (patient_id)),
    statuses AS (
        SELECT patient_id, {activity_status_sql("max(seen)")} AS patient_status,
            CASE WHEN bool_or(is_old) THEN {activity_status_sql("max(seen) FILTER (is_old)")} END AS previous_status
        FROM (SELECT patient_id, {VISIT_TIME} AS seen, true AS is_old FROM legacy_visits
            UNION ALL SELECT patient_id, {VISIT_TIME}, false FROM visit_feed)
        GROUP BY patient_id)
    SELECT merged.*, patient_status, previous_status, CASE
        WHEN previous_status IS NULL THEN 'inserted'
        WHEN patient_status = previous_status
            AND patient_id IN (SELECT patient_id FROM (FROM merged INTERSECT FROM loaded))
        THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM merged JOIN statuses USING (patient_id)"""

REFRESH_FACT_MONTHS = f"""
    WITH loaded AS (
        SELECT visit_id, date_trunc('month', min({VISIT_TIME}))::DATE AS visit_month
        FROM legacy_visits WHERE visit_id IS NOT NULL GROUP BY visit_id),
    sent AS (SELECT visit_id, date_trunc('month', {VISIT_TIME})::DATE AS visit_month FROM {LATEST_RECORDS})
    SELECT visit_month, count(*) FILTER (is_before) AS visits_before, count(*) FILTER (NOT is_before) AS visits_after,
        bool_or(visit_id IN (SELECT visit_id FROM sent)) AS rewritten
    FROM (SELECT *, true AS is_before FROM loaded UNION ALL SELECT *, false FROM sent
        UNION ALL SELECT *, false FROM loaded ANTI JOIN sent USING (visit_id))
    GROUP BY visit_month"""
