"""End-to-end migration from a flat export to the verified tables of a layout."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from snowloom.plans.layout import Layout
from snowloom.plans.visits import VISITS
from snowloom.sources.export import Export
from snowloom.sources.scratch import materialize, scratch_scope
from snowloom.sources.store import TableStore
from snowloom.warehouse.handover import publish_tables
from snowloom.warehouse.snowflake import Snowflake, Verification

log = logging.getLogger(__name__)


def normalize_export(
    spark: SparkSession,
    export: Export,
    output_dir: str,
    *,
    layout: Layout = VISITS,
    file_format: str = "csv",
    resume: bool = False,
    single_files: Collection[str] = (),
    spot_checks: int = 0,
    counts_only: bool = False,
) -> DataFrame:
    """Normalize an export into dimension and fact tables, verify them, and return their row counts.

    Each table is written to a subdirectory of ``output_dir``. Tables in ``single_files`` are also published
    as one CSV file each, which uses a single writer and is best for small dimensions. Verification findings
    are logged and written to ``reports``; they don't fail the job. See ``Snowflake`` for the other options.
    """
    tables_by_name = {table.table: table for table in layout.tables}
    if unknown_tables := sorted(set(single_files) - set(tables_by_name)):
        raise ValueError(f"The layout has no tables named {', '.join(unknown_tables)}")
    snowflake = Snowflake(
        layout, TableStore(spark, output_dir, file_format), export.version(spark)
    )
    with scratch_scope(spark):
        flat_df = _load_export(spark, export, layout)
        snowflake.normalize(flat_df, resume)
        _log_verification_results(
            snowflake.verify(flat_df, spot_checks, counts_only=counts_only),
            layout.fact.key,
        )
    if single_files:
        publish_tables(
            {tables_by_name[name]: snowflake.store.read(name) for name in single_files},
            output_dir,
        )
    return snowflake.row_counts()


def _load_export(spark: SparkSession, export: Export, layout: Layout) -> DataFrame:
    """Load the export, materializing CSV input in a columnar format, and log unparseable timestamp counts."""
    flat_df = export.read(spark, layout)
    count_exprs = _count_unparseable_times(layout)
    if export.file_format == "csv":
        # Parse the CSV only once, counting unparseable timestamps in the same pass.
        observation = Observation()
        flat_df = materialize(
            flat_df.observe(observation, *count_exprs) if count_exprs else flat_df
        )
        unparseable_counts = observation.get if count_exprs else {}
    else:
        unparseable_counts = (
            flat_df.agg(*count_exprs).first().asDict() if count_exprs else {}
        )
    for source_column, count in unparseable_counts.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d unreadable",
            source_column,
            count,
        )
    return flat_df


def _count_unparseable_times(layout: Layout) -> list[Column]:
    return [
        count_if(isnull(time.column) & (col(time.source) != "")).alias(time.source)
        for time in layout.times
    ]


def _log_verification_results(verification: Verification, fact_key: str) -> None:
    for check in verification.key_checks.collect() if verification.key_checks else []:
        level = (
            logging.WARNING if check.mismatched or check.unresolved else logging.INFO
        )
        log.log(level, "%s keys: %d rows checked, %d mismatched, %d unresolved", *check)
    completeness_row = verification.completeness.first()
    level = logging.INFO if completeness_row.complete else logging.WARNING
    log.log(
        level,
        "%s: %d in the export, %d in the fact, %d missing, %d extra",
        fact_key,
        *completeness_row[:4],
    )
