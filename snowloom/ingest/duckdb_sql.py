"""DuckDB SQL reference queries for the ingest jobs."""

from __future__ import annotations

from snowloom.functions.duckdb_sql import VISIT_TIME, column_list_sql
from snowloom.plans.visits import FLAT_COLUMNS

_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)'

_EXPORT_FILE_CTES = f"""
    WITH marked AS (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM export_lines),
    split AS (
        SELECT *, if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS unmarked,
            regexp_extract_all(',' || unmarked, ',((?:{_QUOTED_FIELD_PATTERN})?[^,]*)', 1) AS raw
        FROM marked),
    lines AS (
        SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
            || regexp_replace(f, '^{_QUOTED_FIELD_PATTERN}"?', '') ELSE f END, '') FOR f IN raw] AS fields
        FROM split),
    named AS (
        SELECT file_name, [lower(name) FOR name IN fields] AS names FROM lines WHERE is_header),
    headers AS (
        SELECT *, [len([name FOR name IN names IF name = wanted]) FOR wanted IN {list(FLAT_COLUMNS)}] AS mentions,
            list_min(mentions) = 1 AND list_max(mentions) = 1 AS accepted
        FROM named),
    records AS (
        SELECT *, {column_list_sql(f"fields[list_position(names, '{column}')] AS {column}" for column in FLAT_COLUMNS)}
        FROM lines JOIN headers USING (file_name) WHERE NOT is_header AND line_text <> '')"""

CHECK_EXPORT_HEADERS = f"""{_EXPORT_FILE_CTES}
    SELECT file_name, len([n FOR n IN mentions IF n = 0])::INT AS missing_columns,
        len([n FOR n IN mentions IF n > 1])::INT AS repeated_columns,
        (list_count(names) - list_sum(mentions))::INT AS unknown_fields, accepted,
        (SELECT count(*) FROM records WHERE records.file_name = headers.file_name) AS data_lines
    FROM headers"""

LOAD_EXPORT_FILES = f"""{_EXPORT_FILE_CTES}
    SELECT file_name, line_no, {column_list_sql(FLAT_COLUMNS)}, {VISIT_TIME} AS visit_date FROM records WHERE accepted"""

QUARANTINE_EXPORT_LINES = f"""{_EXPORT_FILE_CTES}
    SELECT file_name, line_no, CASE
        WHEN NOT accepted THEN 'bad_header'
        WHEN regexp_full_match(raw[-1], '{_QUOTED_FIELD_PATTERN}') OR len(fields) <> len(names) THEN 'malformed'
        WHEN visit_id IS NULL THEN 'no_visit_id'
        WHEN visit_datetime IS NOT NULL AND {VISIT_TIME} IS NULL THEN 'bad_visit_datetime' END AS reason, line_text
    FROM records WHERE reason IS NOT NULL"""

PARSE_VISIT_DATES = f"""
    SELECT visit_id, visit_datetime, {VISIT_TIME} AS visit_date, CASE
        WHEN coalesce(visit_datetime, '') = '' THEN 'missing'
        WHEN visit_date IS NULL THEN 'unreadable' ELSE 'parsed' END AS outcome
    FROM legacy_visits"""
