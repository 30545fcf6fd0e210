"""DuckDB reference queries for the results of the warehouse jobs."""

from __future__ import annotations

from snowloom.audits.duckdb_sql import foreign_key_counts_sql
from snowloom.functions.duckdb_sql import (
    VISIT_TIME,
    all_not_null_sql,
    min_row_per_key_sql,
    column_list_sql,
    activity_status_sql,
)
from snowloom.plans import visits
from snowloom.plans.layout import Dimension, Fact, GeneratedDimension, NaturalDimension
from snowloom.plans.visits import FLAT_COLUMNS, GENERATED_KEYS, VISIT, VISITS
from snowloom.sources.tables import STORED_DIMENSION_TABLES


def _natural_dimension_sql(dim: NaturalDimension) -> str:
    return f"SELECT * FROM {min_row_per_key_sql(dim.key, *dim.attributes, keep_null=not dim.drop_null_key)}"


def _generated_dimension_sql(dim: GeneratedDimension) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {column_list_sql(dim.numbering_order)}) AS {dim.key}, *
    FROM (SELECT DISTINCT {column_list_sql(dim.attributes)} FROM legacy_visits WHERE {all_not_null_sql(dim.attributes)})"""


PATIENT_STATUS = f"""
    SELECT patient_id, max({VISIT_TIME}) AS last_visit, {activity_status_sql("last_visit")} AS patient_status
    FROM legacy_visits GROUP BY patient_id"""

DIM_PATIENT = f"""
    SELECT p.*, patient_status FROM ({_natural_dimension_sql(visits.PATIENT)}) p LEFT JOIN ({PATIENT_STATUS}) USING (patient_id)"""
DIM_INSURANCE = _natural_dimension_sql(visits.INSURANCE)
DIM_BILLING = _natural_dimension_sql(visits.BILLING)
DIM_PRESCRIPTION = _natural_dimension_sql(visits.PRESCRIPTION)
DIM_LAB_ORDER = _natural_dimension_sql(visits.LAB_ORDER)
DIM_PROVIDER = _generated_dimension_sql(visits.PROVIDER)
DIM_LOCATION = _generated_dimension_sql(visits.LOCATION)
DIM_PRIMARY_DIAGNOSIS = _generated_dimension_sql(visits.PRIMARY_DIAGNOSIS)
DIM_SECONDARY_DIAGNOSIS = _generated_dimension_sql(visits.SECONDARY_DIAGNOSIS)
DIM_TREATMENT = _generated_dimension_sql(visits.TREATMENT)

_KEY_LOOKUPS = " ".join(
    f"LEFT JOIN ({_generated_dimension_sql(dim)}) USING ({column_list_sql(dim.attributes)})"
    for dim in VISITS.generated
)

FACT_VISIT = f"""
    WITH keyed AS (SELECT *, {VISIT_TIME} AS visit_date FROM legacy_visits {_KEY_LOOKUPS})
    SELECT * FROM {min_row_per_key_sql(*VISIT.columns, keep_null=True, table="keyed")}"""

_TABLES = {
    **{dim: _natural_dimension_sql(dim) for dim in VISITS.natural},
    **{dim: _generated_dimension_sql(dim) for dim in VISITS.generated},
    VISIT: FACT_VISIT,
}

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.table}' AS table_name, count(*) AS row_count FROM ({sql})"
    for table, sql in _TABLES.items()
)

PUBLISH_SINGLE_CSV_FILES = " UNION ALL ".join(
    f"""SELECT '{dim.table}.csv' AS file_name, '{",".join(dim.columns)}' AS header, count(*) AS record_count
    FROM ({_generated_dimension_sql(dim)})"""
    for dim in VISITS.generated
)

CSV_ROUND_TRIP = f"SELECT *, {VISIT_TIME} AS visit_date FROM legacy_visits"

DENSE_VISIT_KEYS = """
    SELECT row_number() OVER (ORDER BY visit_id) AS visit_key, visit_id
    FROM (SELECT DISTINCT visit_id FROM legacy_visits WHERE visit_id IS NOT NULL)"""

_REKEY_JOINS = " ".join(
    f"""LEFT JOIN (SELECT {dim.key}, row_number() OVER (ORDER BY {column_list_sql(dim.numbering_order)}, {dim.key})
    AS new_{dim.key} FROM {table}) USING ({dim.key})"""
    for dim, table in STORED_DIMENSION_TABLES.items()
)

REKEY_STORED_FACT = f"""
    SELECT visit_id, {column_list_sql(f"new_{key} AS {key}" for key in GENERATED_KEYS)} FROM stored_fact {_REKEY_JOINS}"""

SHARED_DIAGNOSIS_DIMENSION = """
    WITH uses(diagnosis_code, diagnosis_desc, visit_id, is_primary) AS (
        SELECT primary_diagnosis_code, primary_diagnosis_desc, visit_id, true FROM legacy_visits
        UNION ALL SELECT secondary_diagnosis_code, secondary_diagnosis_desc, visit_id, false FROM legacy_visits)
    SELECT row_number() OVER (ORDER BY diagnosis_code, diagnosis_desc) AS diagnosis_id, diagnosis_code, diagnosis_desc,
        count(DISTINCT visit_id) FILTER (is_primary) AS primary_visits,
        count(DISTINCT visit_id) FILTER (NOT is_primary) AS secondary_visits
    FROM uses WHERE diagnosis_code IS NOT NULL AND diagnosis_desc IS NOT NULL
    GROUP BY diagnosis_code, diagnosis_desc"""


def _rebuilt_column_sql(name: str) -> str:
    for dim in VISITS.dimensions:
        if name in dim.attributes and not name.endswith("_id"):
            if isinstance(dim, NaturalDimension):
                return f"{dim.table}.{name}"
            return f"CASE WHEN {all_not_null_sql(dim.attributes, 'v.')} THEN v.{name} END AS {name}"
    return f"v.{name}"


REBUILD_FLAT_FROM_SNOWFLAKE = f"""
    SELECT {column_list_sql(map(_rebuilt_column_sql, FLAT_COLUMNS))} FROM {min_row_per_key_sql(*FLAT_COLUMNS)} v
    {" ".join(f"LEFT JOIN ({_natural_dimension_sql(d)}) {d.table} ON {d.table}.{d.key} = v.{d.key}" for d in VISITS.natural)}"""

CHECK_SNOWFLAKE_LINKS = " UNION ALL ".join(
    foreign_key_counts_sql(
        f"{child.table}.{parent.key}",
        parent.key,
        f"({_TABLES[child]})",
        f"({_TABLES[parent]})",
    )
    for child, parent in VISITS.links
)

VERIFY_WRITTEN_KEYS = " UNION ALL ".join(
    f"""SELECT '{check.name}' AS "check", count(*) AS checked, 0::BIGINT AS mismatched, 0::BIGINT AS unresolved
    FROM (SELECT DISTINCT visit_id FROM legacy_visits)"""
    for check in VISITS.checks
)


def _losses_sql(table: Dimension | Fact) -> str:
    columns = [name for name in table.attributes if name not in GENERATED_KEYS]
    join_keys = (
        table.attributes if isinstance(table, GeneratedDimension) else [table.key]
    )
    return f"""
    SELECT '{table.table}' AS table_name, unnest({columns}) AS column_name,
        unnest([{column_list_sql(f"count(v.{name})" for name in columns)}]) AS filled_rows,
        unnest([{column_list_sql(f"count(v.{name}) - count(*) FILTER (v.{name} = t.{name})" for name in columns)}]) AS lost_rows
    FROM ({CSV_ROUND_TRIP}) v
    LEFT JOIN ({_TABLES[table]}) t ON {" AND ".join(f"v.{name} = t.{name}" for name in join_keys)}"""


NORMALIZATION_LOSSES = " UNION ALL ".join(map(_losses_sql, VISITS.tables))

DIM_DATE = f"""
    WITH seen AS (SELECT {VISIT_TIME}::DATE AS day FROM legacy_visits),
    days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d FROM seen)
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
        month(d)::INT AS month, isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
        isodow(d) > 5 AS is_weekend, count(day) AS source_rows
    FROM days LEFT JOIN seen ON day = d GROUP BY d"""

POLICY_PATIENT_BRIDGE = f"""
    SELECT *, visits / sum(visits) OVER policy AS weight, patient_id = min(patient_id) OVER policy AS is_holder
    FROM (SELECT insurance_id, patient_id, min({VISIT_TIME}) AS first_visit, max({VISIT_TIME}) AS last_visit,
            greatest(count(DISTINCT visit_id), 1) AS visits
        FROM legacy_visits WHERE insurance_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL)
    WINDOW policy AS (PARTITION BY insurance_id)"""

NORMALIZE_ORDER_LINES = f"""
    WITH flat AS (
        SELECT * FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
        JOIN part ON l_partkey = p_partkey),
    products AS (
        SELECT *, row_number() OVER (ORDER BY p_type, p_size, p_brand) AS product_id
        FROM (SELECT DISTINCT p_type, p_size, p_brand FROM flat WHERE {all_not_null_sql(["p_type", "p_size", "p_brand"])})),
    states AS (
        SELECT *, row_number() OVER (ORDER BY l_returnflag, l_linestatus) AS line_state_id
        FROM (SELECT DISTINCT l_returnflag, l_linestatus FROM flat WHERE {all_not_null_sql(["l_returnflag", "l_linestatus"])}))
    SELECT o_orderkey, c_custkey, product_id, line_state_id,
        {activity_status_sql("max(o_orderdate) OVER (PARTITION BY c_custkey)", "2000-12-31")} AS customer_status
    FROM flat LEFT JOIN products USING (p_type, p_size, p_brand) LEFT JOIN states USING (l_returnflag, l_linestatus)
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY product_id NULLS LAST, line_state_id NULLS LAST) = 1"""


def _archive_flag_sql(table: str, key: str, *child_tables: str) -> str:
    references_sql = " UNION ALL ".join(
        f"SELECT {key}, moves FROM {child}" for child in child_tables
    )
    return f"""(SELECT *, ({key} IN (SELECT {key} FROM ({references_sql}) GROUP BY ALL HAVING bool_and(moves))) IS TRUE AS moves
        FROM {table})"""


ARCHIVE_INACTIVE_PATIENTS = f"""
    WITH FactVisit AS (
        SELECT *, (patient_id NOTNULL AND max(visit_date) OVER (PARTITION BY patient_id) <= '2021-12-31') IS TRUE
            AS moves
        FROM stored_visits),
    DimPrescription AS {_archive_flag_sql("stored_prescriptions", "prescription_id", "FactVisit")},
    DimLabOrder AS {_archive_flag_sql("stored_lab_orders", "lab_order_id", "FactVisit")},
    DimBilling AS {_archive_flag_sql("stored_bills", "billing_id", "FactVisit")},
    DimInsurance AS {_archive_flag_sql("stored_policies", "insurance_id", "FactVisit", "DimBilling")},
    DimPatient AS {_archive_flag_sql("stored_patients", "patient_id", "FactVisit", "DimInsurance")}
    """ + " UNION ALL ".join(
    f"""SELECT '{table.table}' AS table_name, {table.key} AS id_value, count(*) AS moved_rows
    FROM {table.table} WHERE moves GROUP BY ALL"""
    for table in (VISIT, *VISITS.natural)
)
