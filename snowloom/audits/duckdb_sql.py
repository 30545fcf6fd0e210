"""DuckDB SQL equivalents of the audit jobs."""

from __future__ import annotations

from collections.abc import Iterable

from snowloom.functions.duckdb_sql import (
    VISIT_TIME,
    all_not_null_sql,
    min_row_per_key_sql,
    column_list_sql,
    activity_status_sql,
)
from snowloom.plans import visits
from snowloom.plans.layout import GeneratedDimension, KeyCheck, NaturalDimension
from snowloom.sources.tables import STORED_DIMENSION_TABLES, STORED_PERSONAL_TABLES


def _dimension_joins_sql(dimensions: Iterable[GeneratedDimension]) -> str:
    return " ".join(
        f"LEFT JOIN {STORED_DIMENSION_TABLES[dim]} {dim.table} ON {dim.table}.{dim.key} = f.{dim.key}"
        for dim in dimensions
    )


def _mismatch_condition_sql(dimensions: Iterable[GeneratedDimension]) -> str:
    return " OR ".join(
        f"{dim.table}.{name} <> v.{name}"
        for dim in dimensions
        for name in dim.attributes
    )


def _key_verification_sql(check: KeyCheck) -> str:
    is_unresolved = " OR ".join(
        f"{all_not_null_sql(d.attributes, 'v.')} AND {d.table}.{d.key} IS NULL"
        for d in check.dimensions
    )
    return f"""
    SELECT count(*) AS checked, count(*) FILTER ({_mismatch_condition_sql(check.dimensions)}) AS mismatched,
        count(*) FILTER ({is_unresolved}) AS unresolved
    FROM stored_fact f LEFT JOIN legacy_visits v USING (visit_id) {_dimension_joins_sql(check.dimensions)}"""


def foreign_key_counts_sql(
    name: str, column: str, child_table: str, parent_table: str
) -> str:
    """Build the query for one row of a foreign key report."""
    return f"""(
    WITH uses AS (SELECT {column} AS id FROM {child_table}),
    members AS (SELECT {column} AS id FROM {parent_table} WHERE {column} IS NOT NULL)
    SELECT '{name}' AS foreign_key, count(*) - count(uses.id) AS null_rows, count(members.id) AS resolved_rows,
        count(uses.id) - count(members.id) AS dangling_rows,
        count(DISTINCT uses.id) FILTER (members.id IS NULL) AS dangling_ids,
        (SELECT count(*) FROM members ANTI JOIN uses USING (id)) AS unused_members
    FROM uses LEFT JOIN members ON uses.id = members.id)"""


VERIFY_PROVIDER_KEYS = _key_verification_sql(visits.PROVIDER_CHECK)
VERIFY_DIAGNOSIS_KEYS = _key_verification_sql(visits.DIAGNOSIS_CHECK)
VERIFY_LOCATION_KEYS = _key_verification_sql(visits.LOCATION_CHECK)
VERIFY_TREATMENT_KEYS = _key_verification_sql(visits.TREATMENT_CHECK)

VERIFY_COMPLETENESS = """
    WITH exported AS (SELECT DISTINCT visit_id FROM legacy_visits),
    loaded AS (SELECT DISTINCT visit_id FROM stored_fact)
    SELECT *, missing_visits = 0 AND extra_visits = 0 AS complete FROM (SELECT
        (SELECT count(*) FROM exported) AS source_visits,
        (SELECT count(*) FROM loaded) AS fact_visits,
        (SELECT count(*) FROM (FROM exported EXCEPT FROM loaded)) AS missing_visits,
        (SELECT count(*) FROM (FROM loaded EXCEPT FROM exported)) AS extra_visits)"""

LIST_MISSING_VISITS = """
    SELECT visit_id, count(*) AS source_rows FROM legacy_visits v
    WHERE NOT EXISTS (FROM stored_fact f WHERE f.visit_id IS NOT DISTINCT FROM v.visit_id) GROUP BY visit_id"""

LIST_KEY_MISMATCHES = " UNION ".join(
    f"""SELECT visit_id, '{dim.role}' AS dimension, f.{dim.key} AS member_id,
        [{column_list_sql(dim.attributes, f"{dim.table}.")}] AS stored_values, [{column_list_sql(dim.attributes, "v.")}] AS source_values
    FROM stored_fact f JOIN legacy_visits v USING (visit_id) {_dimension_joins_sql([dim])} WHERE {_mismatch_condition_sql([dim])}"""
    for dim in STORED_DIMENSION_TABLES
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    foreign_key_counts_sql(dim.key, dim.key, "stored_fact", table)
    for dim, table in STORED_DIMENSION_TABLES.items()
)

CHECK_SNOWFLAKE_PATHS = f"""
    WITH bills AS (SELECT billing_id, min(insurance_id) AS path_insurance_id FROM legacy_visits GROUP BY ALL),
    policies AS (
        SELECT insurance_id AS path_insurance_id, min(patient_id) AS path_patient_id FROM legacy_visits GROUP BY ALL)
    SELECT v.*, path_insurance_id, path_patient_id
    FROM {min_row_per_key_sql("visit_id", "patient_id", "insurance_id", "billing_id")} v
    LEFT JOIN bills USING (billing_id) LEFT JOIN policies USING (path_insurance_id)
    WHERE path_insurance_id <> insurance_id OR path_patient_id <> patient_id"""

LIST_DIMENSION_GAPS = " UNION ALL ".join(
    f"""SELECT '{dim.role}' AS dimension, 'missing' AS gap, NULL::BIGINT AS member_id,
        [{column_list_sql(dim.attributes)}] AS member_values, count(*) AS source_rows
    FROM legacy_visits ANTI JOIN {table} USING ({column_list_sql(dim.attributes)}) WHERE {all_not_null_sql(dim.attributes)} GROUP BY ALL
    UNION ALL SELECT '{dim.role}', 'surplus', {dim.key}, [{column_list_sql(dim.attributes)}], 0
    FROM {table} ANTI JOIN legacy_visits USING ({column_list_sql(dim.attributes)})"""
    for dim, table in STORED_DIMENSION_TABLES.items()
)

LIST_MISFILED_IDS = " UNION ALL ".join(
    f"""SELECT '{column}' AS id_column, {column} AS id_value, count(DISTINCT patient_id) AS owners,
        min(patient_id) AS least_owner, max(patient_id) AS greatest_owner, count(patient_id) AS source_rows
    FROM legacy_visits WHERE {column} IS NOT NULL GROUP BY {column} HAVING owners > 1"""
    for column in ("visit_id", "billing_id", "prescription_id", "lab_order_id")
)


def _invalid_members_sql(dim: NaturalDimension) -> str:
    stored = f"FROM {STORED_PERSONAL_TABLES[dim]} WHERE {dim.key} = id_value"
    exported = f"FROM legacy_visits WHERE {dim.key} = id_value"
    status_queries = (
        f"(SELECT max(patient_status) {stored})",
        f"(SELECT {activity_status_sql(f'max({VISIT_TIME})')} {exported})",
    )
    return f"""
    SELECT '{dim.table}' AS table_name, id_value, CASE
        WHEN NOT EXISTS ({stored}) THEN 'missing'
        WHEN NOT EXISTS ({exported}) THEN 'extra'
        WHEN (SELECT count(*) {stored}) > 1 THEN 'repeated'
        WHEN NOT EXISTS (SELECT {column_list_sql(dim.attributes)} {stored} INTERSECT SELECT {column_list_sql(dim.attributes)} {exported})
            THEN 'altered'
        WHEN {" IS DISTINCT FROM ".join(status_queries) if dim.status else "false"} THEN 'wrong_status' END AS finding
    FROM (SELECT {dim.key} AS id_value FROM legacy_visits UNION SELECT {dim.key} FROM {STORED_PERSONAL_TABLES[dim]})
    WHERE id_value IS NOT NULL"""


RECONCILE_NATURAL_DIMENSIONS = f"""
    FROM ({" UNION ALL ".join(map(_invalid_members_sql, visits.VISITS.natural))}) WHERE finding IS NOT NULL"""
