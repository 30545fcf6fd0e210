"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snowloom.sources import tables

_TEXT, _ID = pa.string(), pa.int64()

SCHEMAS = {
    "legacy_visits": to_arrow_schema(tables.FLAT_SCHEMA),
    "visit_feed": to_arrow_schema(tables.FEED_SCHEMA),
    "export_lines": to_arrow_schema(tables.EXPORT_LINES_SCHEMA),
    "stored_fact": to_arrow_schema(tables.STORED_FACT_SCHEMA),
    **{
        name: to_arrow_schema(tables.dimension_schema(dim))
        for dim, name in tables.STORED_DIMENSION_TABLES.items()
    },
    **{
        name: to_arrow_schema(tables.personal_schema(table))
        for table, name in tables.STORED_PERSONAL_TABLES.items()
    },
    "lineitem": pa.schema(
        {
            "l_orderkey": _ID,
            "l_partkey": _ID,
            "l_returnflag": _TEXT,
            "l_linestatus": _TEXT,
        }
    ),
    "orders": pa.schema(
        {"o_orderkey": _ID, "o_custkey": _ID, "o_orderdate": pa.timestamp("us")}
    ),
    "customer": pa.schema(
        {
            "c_custkey": _ID,
            "c_name": _TEXT,
            "c_nationkey": pa.int32(),
            "c_mktsegment": _TEXT,
        }
    ),
    "part": pa.schema(
        {"p_partkey": _ID, "p_brand": _TEXT, "p_type": _TEXT, "p_size": pa.int32()}
    ),
}

LOCAL_SESSION_CONFIG = {
    "spark.master": "local[*,2]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large tables.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def data_dir(name: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def new_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Create a new Spark session with the given config overrides."""
    session = spark.newSession()
    for name, value in config.items():
        session.conf.set(name, value)
    return session


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples. Naive timestamps are interpreted as UTC."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the schema of input table ``table_name``, adding ``visit_date`` where applicable."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))
    return tables.with_visit_date(df) if "visit_datetime" in df.columns else df


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Return the same rows, but inject a failure midway through the first attempt of every task that reads them."""

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure that is made up for the test")
            yield batch.slice(len(batch) // 2)

    return rows.mapInArrow(inject_failure, rows.schema)


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> int:
    """Return the shuffle bytes written by running a job and fully materializing any DataFrame it returns."""

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        ):
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    df = job()
    if df is not None:
        df.write.format("noop").save(mode="append")
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def random_text_exprs(seed: str, count: int, prefix: str = "text") -> list[str]:
    """Return SQL expressions for poorly compressible text columns, derived deterministically from ``seed``."""
    return [
        f"md5(concat({seed}, ' {prefix} {index}')) AS {prefix}_{index}"
        for index in range(count)
    ]


def write_table(path: Path, table_name: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write rows to Parquet with the schema of input table ``table_name``. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_tables(directory: Path, **rows_by_table: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(directory)


def run_sql(sql: str, directory: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table in Path(directory).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(zip(*(map(_plain, column.to_pylist()) for column in table.columns)))


def in_order(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows in the same order as ``rows_of``. Floats only break ties, since they may have rounding errors."""

    def row_sort_key(row: tuple) -> list[tuple]:
        exact_keys = [
            _sort_key(0.0 if isinstance(value, float) else value) for value in row
        ]
        return [
            *exact_keys,
            *(_sort_key(value) for value in row if isinstance(value, float)),
        ]

    return sorted(map(tuple, rows), key=row_sort_key)


def assert_matches_sql(result: DataFrame, sql: str, directory: str) -> None:
    """Assert that a job's result has the same columns, types and rows as the reference SQL query."""
    actual = result.toArrow()
    expected = run_sql(sql, directory)
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def get_final_plan(result: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _plain(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (1,)
    return (0, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _values_equal(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _describe_field(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_timestamp(field.type):
        return field.name, "timestamp"
    return field.name, (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )
