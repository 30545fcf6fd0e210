"""Building blocks of the ``duckdb_sql`` modules.

Each package states the results of its jobs a second time, as plain DuckDB SQL over the input tables.
That SQL is the short, naive definition that the tests hold the distributed code to. Jobs never run it.
"""

from __future__ import annotations

from collections.abc import Iterable


def column_list_sql(columns: Iterable[str], prefix: str = "") -> str:
    """A comma-separated list of columns."""
    return ", ".join(prefix + column for column in columns)


def all_not_null_sql(columns: Iterable[str], prefix: str = "") -> str:
    """The condition that none of the columns is null."""
    return (
        "(" + " AND ".join(f"{prefix}{column} IS NOT NULL" for column in columns) + ")"
    )


def parse_timestamp_sql(text: str) -> str:
    """A real ISO date or date-time, in UTC, else null."""
    shape = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)?)?"
    bare = f"trim({text}, ' ')"
    well_formed = f"regexp_full_match({bare}, '{shape}') AND {bare} >= '0001'"
    with_seconds = rf"regexp_replace({bare}, '^(.{{16}})($|[Z+-])', '\1:00\2')"
    return f"(CASE WHEN {well_formed} THEN {_to_utc_sql(with_seconds)} END)"


def _to_utc_sql(time: str) -> str:
    zoned = f"try_cast({time} AS TIMESTAMPTZ)"
    return f"if(regexp_matches({time}[11:], '[Z+-]'), make_timestamp(epoch_us({zoned})), try_cast({time} AS TIMESTAMP))"


def parse_date_sql(text: str) -> str:
    """A real ``yyyy-MM-dd`` date, else null."""
    shape = r"\d{4}-\d\d-\d\d"
    return f"(CASE WHEN regexp_full_match({text}, '{shape}') AND {text} >= '0001' THEN try_cast({text} AS DATE) END)"


def parse_amount_sql(text: str) -> str:
    """A plainly written amount of money, else null."""
    shape = r"-?\d{1,12}(\.\d\d?)?"
    return f"(CASE WHEN regexp_full_match({text}, '{shape}') THEN try_cast({text} AS DECIMAL(14, 2)) END)"


def normalize_label_sql(text: str) -> str:
    """Lower case, without outer spaces."""
    return f"lower(trim({text}, ' '))"


def activity_status_sql(last_seen: str, cutoff: str = "2021-12-31") -> str:
    """The activity status that follows from a latest time."""
    return f"(CASE WHEN {last_seen} <= TIMESTAMP '{cutoff}' THEN 'Inactive' ELSE 'Active' END)"


def min_row_per_key_sql(
    key: str, *columns: str, keep_null: bool = False, table: str = "legacy_visits"
) -> str:
    """A subquery with each key and its least combination of the columns."""
    order = ", ".join(f"{column} NULLS LAST" for column in columns)
    return f"""(
        SELECT {key}, {column_list_sql(columns)} FROM {table} WHERE {keep_null} OR {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


def key_lookup(table: str, key: str, attributes: Iterable[str]) -> str:
    """The join that adds a dimension's key. A member that is listed twice has its lowest one."""
    columns = column_list_sql(attributes)
    return f"LEFT JOIN (SELECT {columns}, min({key}) AS {key} FROM {table} GROUP BY ALL) USING ({columns})"


VISIT_TIME = parse_timestamp_sql("visit_datetime")

LATEST_RECORDS = """(
    SELECT * FROM visit_feed WHERE visit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY record_id DESC) = 1)"""
