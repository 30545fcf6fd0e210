"""Validate and load branch office CSV exports, and report which visit timestamps can be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from snowloom.ingest.export_files import (
    check_headers,
    write_lenient_load,
    write_strict_load,
)
from snowloom.sources.store import output_store
from snowloom.sources.tables import read_export_lines, read_visits


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file's header contains all 47 columns exactly once."""
    return check_headers(read_export_lines(spark, data_dir))


def load_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all files with a valid header into ``LoadedVisits``, regardless of column order."""
    return write_lenient_load(
        read_export_lines(spark, data_dir), output_store(spark, output_dir)
    )


def quarantine_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines to ``AcceptedVisits`` and malformed lines to ``Quarantine``, and return the latter."""
    return write_strict_load(
        read_export_lines(spark, data_dir), output_store(spark, output_dir)
    )["Quarantine"]


def parse_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw and parsed timestamp, with an outcome of parsed, missing or unreadable."""
    outcome = (
        when(col("visit_date").isNotNull(), "parsed")
        .when(col("visit_datetime") != "", "unreadable")
        .otherwise("missing")
    )
    return read_visits(spark, data_dir).select(
        "visit_id", "visit_datetime", "visit_date", outcome.alias("outcome")
    )
