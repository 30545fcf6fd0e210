"""DuckDB SQL equivalents of the exact profiling jobs."""

from __future__ import annotations

from collections.abc import Sequence

from snowloom.functions.duckdb_sql import (
    parse_date_sql,
    all_not_null_sql,
    min_row_per_key_sql,
    column_list_sql,
    parse_timestamp_sql,
)
from snowloom.plans.visits import (
    FLAT_COLUMNS,
    ID_AND_CODE_COLUMNS,
    PROVIDER_COLUMNS,
    VISITS,
)

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
        coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_rows, count(value) AS distinct_values,
        max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) FILTER (value NOTNULL) AS top_value,
        coalesce(max(n) FILTER (value NOTNULL), 0) AS top_rows
    FROM (SELECT {column} AS value, count(*) AS n FROM legacy_visits GROUP BY ALL)"""
    for column in FLAT_COLUMNS
)

SUGGEST_COLUMN_TYPES = rf"""
    WITH counts AS (
        SELECT column_name, value, count(*) AS n FROM legacy_visits UNPIVOT (value FOR column_name IN (COLUMNS(*)))
        WHERE value <> '' GROUP BY ALL),
    tried AS (
        SELECT *, unnest([1, 2, 3, 4]) AS width, unnest(['bigint', 'decimal', 'date', 'timestamp']) AS type, unnest([
            regexp_full_match(value, '-?(0|[1-9]\d{{0,17}})'),
            regexp_full_match(value, '-?(0|[1-9]\d{{0,17}})(\.\d{{1,18}})?'),
            {parse_date_sql("value")} NOTNULL, {parse_timestamp_sql("value")} NOTNULL]) AS fits
        FROM counts),
    best AS (
        SELECT column_name, type, sum(if(fits, 0, n)) AS misfits,
            first(value ORDER BY n DESC, value) FILTER (NOT fits) AS commonest_misfit
        FROM tried GROUP BY column_name, type, width HAVING 10 * misfits <= sum(n)
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY misfits, width) = 1)
    SELECT column_name, coalesce(type, 'string') AS suggested_type, coalesce(filled, 0)::BIGINT AS filled_rows,
        coalesce(misfits, 0)::BIGINT AS misfit_rows, commonest_misfit
    FROM (SELECT unnest({list(FLAT_COLUMNS)}) AS column_name) LEFT JOIN best USING (column_name)
    LEFT JOIN (SELECT column_name, sum(n) AS filled FROM counts GROUP BY ALL) USING (column_name)"""


def _value_shares_sql(column: str, table: str) -> str:
    return f"(SELECT {column} AS value, count(*) / sum(count(*)) OVER () AS share FROM {table} GROUP BY {column})"


def _conditional_share_sql(share: str, condition: str, *tables: str) -> str:
    has_rows = " AND ".join(f"EXISTS (FROM {table})" for table in tables)
    return (
        f"CASE WHEN {has_rows} THEN coalesce(sum({share}) FILTER ({condition}), 0) END"
    )


_IS_NEW = "l.value IS NOT NULL AND e.share IS NULL"
_HALF_ABS_SHARE_DIFF = "abs(coalesce(l.share, 0) - coalesce(e.share, 0)) / 2"

FEED_COLUMN_DRIFT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name,
        {_conditional_share_sql("e.share", "e.value IS NULL", "legacy_visits")} AS earlier_null_share,
        {_conditional_share_sql("l.share", "l.value IS NULL", "visit_feed")} AS later_null_share,
        count(*) FILTER ({_IS_NEW}) AS new_values, {_conditional_share_sql("l.share", _IS_NEW, "visit_feed")} AS new_share,
        {_conditional_share_sql(_HALF_ABS_SHARE_DIFF, "true", "legacy_visits", "visit_feed")} AS distance
    FROM {_value_shares_sql(column, "legacy_visits")} e
    FULL JOIN {_value_shares_sql(column, "visit_feed")} l ON e.value IS NOT DISTINCT FROM l.value"""
    for column in FLAT_COLUMNS
)


def _dependencies_sql(determinant: str) -> str:
    dependents = [column for column in FLAT_COLUMNS if column != determinant]
    return f"""
    SELECT '{determinant}' AS determinant, dependent, count(n) AS key_values,
        count(*) FILTER (n > 1) AS violating_values, violating_values = 0 AS holds
    FROM (SELECT unnest({dependents}) AS dependent) LEFT JOIN (
        SELECT dependent, count(DISTINCT value) AS n
        FROM legacy_visits UNPIVOT (value FOR dependent IN ({column_list_sql(dependents)}))
        WHERE {determinant} IS NOT NULL GROUP BY dependent, {determinant}) USING (dependent)
    GROUP BY dependent"""


DISCOVER_DEPENDENCIES = " UNION ALL ".join(map(_dependencies_sql, ID_AND_CODE_COLUMNS))


def _conflicts_sql(key: str, attributes: Sequence[str]) -> str:
    conflict_exprs = column_list_sql(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in attributes
    )
    return f"""
    SELECT '{key}' AS id_column, {key} AS id_value, count(DISTINCT [{column_list_sql(attributes)}]) AS versions,
        count(*) AS source_rows, [name FOR name IN [{conflict_exprs}] IF name IS NOT NULL] AS differing_columns
    FROM legacy_visits WHERE {key} IS NOT NULL GROUP BY {key} HAVING versions > 1"""


VERSION_CONFLICTS = " UNION ALL ".join(
    [
        *(_conflicts_sql(dim.key, dim.attributes) for dim in VISITS.natural),
        _conflicts_sql("visit_id", FLAT_COLUMNS[1:]),
    ]
)

REPEATABLE_VISIT_SURVIVORS = f"""
    SELECT v.*, source_rows, versions FROM {min_row_per_key_sql(*FLAT_COLUMNS, keep_null=True)} v JOIN (
        SELECT visit_id, count(*) AS source_rows, count(DISTINCT [{column_list_sql(FLAT_COLUMNS)}]) AS versions
        FROM legacy_visits GROUP BY visit_id) n ON n.visit_id IS NOT DISTINCT FROM v.visit_id"""

INCOMPLETE_BUSINESS_KEYS = " UNION ALL ".join(
    f"""SELECT '{dim.role}' AS dimension, count(*) FILTER (complete) AS complete_rows,
        count(*) FILTER (present AND NOT complete) AS partial_rows, count(*) FILTER (NOT present) AS absent_rows,
        count(DISTINCT visit_id) FILTER (present) - count(DISTINCT visit_id) FILTER (complete) AS visits_losing_values
    FROM (SELECT visit_id, {all_not_null_sql(dim.attributes)} AS complete, coalesce({column_list_sql(dim.attributes)}) NOTNULL AS present
        FROM legacy_visits)""" for dim in VISITS.generated
)

CODE_DESCRIPTION_CONFLICTS = """
    WITH pairs(code_set, code, description) AS (
        SELECT 'diagnosis', primary_diagnosis_code, primary_diagnosis_desc FROM legacy_visits
        UNION ALL SELECT 'diagnosis', secondary_diagnosis_code, secondary_diagnosis_desc FROM legacy_visits
        UNION ALL SELECT 'treatment', treatment_code, treatment_desc FROM legacy_visits)
    SELECT *, row_number() OVER (PARTITION BY code_set, code ORDER BY uses DESC, description) = 1 AS preferred
    FROM (SELECT *, count(*) AS uses FROM pairs WHERE code IS NOT NULL AND description IS NOT NULL GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY code_set, code) > 1"""

_NORMALIZED_SPELLINGS = column_list_sql(
    rf"upper(trim(regexp_replace(nfc_normalize({column}), '[ \t\n\r\xA0]+', ' ', 'g'), ' '))"
    for column in PROVIDER_COLUMNS
)

UNIFY_PROVIDER_SPELLINGS = f"""
    SELECT *, first_value(doctor_name) OVER same AS standard_name,
        first_value(doctor_title) OVER same AS standard_title,
        first_value(doctor_department) OVER same AS standard_department
    FROM (SELECT {column_list_sql(PROVIDER_COLUMNS)}, count(*) AS source_rows FROM legacy_visits
        WHERE {all_not_null_sql(PROVIDER_COLUMNS)} GROUP BY ALL)
    WINDOW same AS (PARTITION BY {_NORMALIZED_SPELLINGS} ORDER BY source_rows DESC, {column_list_sql(PROVIDER_COLUMNS)})"""
