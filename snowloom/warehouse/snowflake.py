"""Write, read and verify the tables of a snowflake schema stored in a directory."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_json

from snowloom.audits.completeness import completeness, missing_keys, count_rows_per_key
from snowloom.audits.foreign_keys import ForeignKey, foreign_key_report
from snowloom.audits.key_values import KeyAudit, sample_pairs
from snowloom.audits.losses import count_lost_values
from snowloom.operators.dimensions import build_dimension
from snowloom.operators.facts import build_fact, denormalize, select_surviving_rows
from snowloom.operators.frames import fill_missing_labels, union_by_name
from snowloom.parallel import map_concurrently, run_concurrently
from snowloom.plans.layout import (
    Dimension,
    Fact,
    GeneratedDimension,
    Layout,
    NaturalDimension,
)
from snowloom.sources.scratch import materialize, scratch_scope
from snowloom.sources.store import TableStore, UnfinishedTableError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Verification:
    """Reports written by ``Snowflake.verify``. Skipped reports are None."""

    key_checks: DataFrame | None
    key_findings: DataFrame | None
    completeness: DataFrame
    missing_keys: DataFrame


def last_seen_table(dimension: NaturalDimension) -> str:
    """Return the name of the working table that stores each member's latest timestamp from the full load."""
    return f"{dimension.table}LastSeen"


def require_mergeable(store: TableStore, tables: Sequence[Dimension | Fact]) -> None:
    """Raise if a previous load left any of these tables incomplete or generated keys under a different definition."""
    metadata_by_table = {table: store.receipt(table.table) for table in tables}
    has_previous_load = store.run or any(
        metadata
        for table, metadata in metadata_by_table.items()
        if isinstance(table, Fact)
    )
    for table, metadata in metadata_by_table.items():
        if has_previous_load and not metadata:
            raise UnfinishedTableError(
                f"{store.folder.path} lacks the table {table.table}"
            )
        stored_definition = (metadata or {}).get("made_from", [repr(table)])[0]
        if isinstance(table, GeneratedDimension) and stored_definition != repr(table):
            raise ValueError(
                f"{table.table} was written under another declaration: {stored_definition}"
            )


class Snowflake:
    """A snowflake schema defined by ``layout`` and kept in ``store``. ``source_version`` identifies a run's input."""

    def __init__(
        self, layout: Layout, store: TableStore, source_version: str | None = None
    ) -> None:
        self.layout = layout
        self.store = store
        self.source_version = source_version
        self.spark = store.spark

    def normalize(self, flat_df: DataFrame, resume: bool = False) -> set[str]:
        """Write all tables, overwriting existing ones, and return the names of any that were reused instead.

        With ``resume``, tables completed by an interrupted run are reused, along with their surrogate keys,
        if their definition and the ``source_version`` are unchanged. The fact table is reused only if the
        exact dimension versions that supplied its keys are also reused.
        """
        missing_columns = sorted(set(self.layout.flat_columns) - set(flat_df.columns))
        if missing_columns:
            raise ValueError(
                f"The flat table lacks the columns {', '.join(missing_columns)}"
            )
        if not resume:
            self.store.begin_run()
        reused_tables = {
            table.table
            for table in self.layout.tables
            if resume and self._is_finished(table)
        }
        if any(
            dimension.table not in reused_tables for dimension in self.layout.generated
        ):
            reused_tables.discard(self.layout.fact.table)
        if reused_tables:
            log.info("Keeping the finished tables %s", ", ".join(sorted(reused_tables)))

        def write_natural_dimensions() -> None:
            self.write_dimensions(
                flat_df,
                [dim for dim in self.layout.natural if dim.table not in reused_tables],
            )

        def write_generated_dimensions_then_fact() -> None:
            self.write_dimensions(
                flat_df,
                [
                    dim
                    for dim in self.layout.generated
                    if dim.table not in reused_tables
                ],
            )
            if self.layout.fact.table not in reused_tables:
                self.write_fact(flat_df)

        run_concurrently(
            self.spark,
            write_generated_dimensions_then_fact,
            write_natural_dimensions,
            lambda: self._write_last_seen(flat_df),
        )
        return reused_tables

    def require_whole(self, *source_dfs: DataFrame) -> None:
        """Raise unless the fact table contains every non-null source key and every non-null foreign key resolves."""
        fact_key = self.layout.fact.key
        expected_keys_df = union_by_name(
            source_df.select(fact_key) for source_df in source_dfs
        ).dropna()
        missing_key_count, orphan_counts = run_concurrently(
            self.spark,
            missing_keys(
                count_rows_per_key(expected_keys_df, self.fact(), fact_key)
            ).count,
            self.link_report()
            .where("dangling_rows > 0")
            .select("foreign_key", "dangling_rows")
            .collect,
        )
        if missing_key_count or orphan_counts:
            raise ValueError(
                f"The fact lacks {missing_key_count} keys, and these rows point nowhere: {dict(orphan_counts)}"
            )

    def write_dimensions(
        self, flat_df: DataFrame, dimensions: Iterable[Dimension]
    ) -> dict[Dimension, DataFrame]:
        """Write the given dimensions concurrently and return scans of the written tables."""
        with scratch_scope(self.spark):
            return map_concurrently(
                self.spark,
                lambda dim: self._write(dim, build_dimension(flat_df, dim)),
                dimensions,
            )

    def write_fact(self, flat_df: DataFrame) -> DataFrame:
        """Write the fact table and return a scan of it. Surrogate keys come from the stored dimensions."""
        return self._write(
            self.layout.fact,
            build_fact(flat_df, self.layout, self.dimensions(self.layout.generated)),
        )

    def fact(self) -> DataFrame:
        """Read the fact table from the store."""
        return self.store.read(self.layout.fact.table)

    def dimensions(self, dimensions: Iterable[Dimension]) -> dict[Dimension, DataFrame]:
        """Read the given dimensions from the store."""
        return {dimension: self.store.read(dimension.table) for dimension in dimensions}

    def wide_table(self) -> DataFrame:
        """Join the fact table to all dimensions, using only the stored tables."""
        return denormalize(
            self.fact(), self.dimensions(self.layout.dimensions), self.layout.fact.key
        )

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of every table, as read from the store."""
        table_names = [table.table for table in self.layout.tables]
        labeled_df = union_by_name(
            self.store.read(name).select(lit(name).alias("table_name"))
            for name in table_names
        )
        counts_df = labeled_df.groupBy("table_name").agg(count("*").alias("row_count"))
        return fill_missing_labels(counts_df, "table_name", table_names, ["row_count"])

    def link_report(self) -> DataFrame:
        """Return the ``foreign_key_report`` for all fact-to-dimension and dimension-to-dimension foreign keys."""
        table_dfs = {
            table: self.store.read(table.table) for table in self.layout.tables
        }
        return foreign_key_report(
            [
                ForeignKey(
                    f"{child.table}.{parent.key}",
                    parent.key,
                    table_dfs[child],
                    table_dfs[parent],
                )
                for child, parent in self.layout.links
            ]
        )

    def loss_report(self, flat_df: DataFrame) -> DataFrame:
        """Run ``count_lost_values`` on every table to count the ``flat_df`` values lost during normalization."""
        return union_by_name(
            count_lost_values(flat_df, table, self.store.read(table.table))
            for table in self.layout.tables
        )

    def verify(
        self,
        flat_df: DataFrame,
        spot_checks: int = 0,
        survivors_only: bool = False,
        counts_only: bool = False,
    ) -> Verification:
        """Reconcile the stored tables with ``flat_df`` and write the findings to the ``reports`` subdirectory.

        Findings never raise. Mismatches are expected when source rows with the same fact key conflict,
        because deduplication keeps only one of them. ``survivors_only`` excludes the discarded rows, so
        any finding is a real error. For each generated dimension, a sample of ``spot_checks`` rows comparing
        stored and source values is written to ``<table>SpotCheck``. With ``counts_only``, incorrect keys are
        counted but not listed.
        """
        fact_df = self.fact()
        fact_key = self.layout.fact.key
        report_store = self.store.substore("reports")
        dimension_dfs = self.dimensions(self.layout.generated)
        report_store.begin_run()

        def write_spot_check(dimension: GeneratedDimension) -> None:
            sample_df = sample_pairs(
                fact_df,
                flat_df,
                dimension_dfs[dimension],
                dimension,
                fact_key,
                spot_checks,
            )
            report_store.write(f"{dimension.table}SpotCheck", sample_df)

        with scratch_scope(self.spark):
            source_df = (
                materialize(select_surviving_rows(flat_df, self.layout, dimension_dfs))
                if survivors_only
                else flat_df
            )
            key_counts_df = materialize(
                count_rows_per_key(source_df, fact_df, fact_key)
            )
            (key_checks_df, key_findings_df), completeness_reports, _ = (
                run_concurrently(
                    self.spark,
                    lambda: self._check_keys(
                        KeyAudit(
                            fact_df, source_df, dimension_dfs, fact_key, key_counts_df
                        ),
                        report_store,
                        counts_only,
                    ),
                    lambda: report_store.write_all(
                        Completeness=completeness(key_counts_df),
                        MissingKeys=missing_keys(key_counts_df),
                    ),
                    lambda: map_concurrently(
                        self.spark,
                        write_spot_check,
                        dimension_dfs if spot_checks else [],
                    ),
                )
            )
        return Verification(
            key_checks_df,
            key_findings_df,
            completeness_reports["Completeness"],
            completeness_reports["MissingKeys"],
        )

    def _check_keys(
        self, audit: KeyAudit, report_store: TableStore, counts_only: bool
    ) -> tuple[DataFrame | None, ...]:
        checks = self.layout.key_checks
        if not checks:
            return None, None
        if counts_only:
            return report_store.write("KeyChecks", audit.summary(checks)), None
        # Serialize array columns as JSON because CSV doesn't support arrays.
        json_columns = {
            name: to_json(name)
            for name in ("member_ids", "stored_values", "source_values")
        }
        findings_df = report_store.write(
            "KeyFindings", audit.findings(checks).withColumns(json_columns)
        )
        return (
            report_store.write("KeyChecks", audit.summary(checks, findings_df)),
            findings_df,
        )

    def _write_last_seen(self, flat_df: DataFrame) -> None:
        """Write each member's latest timestamp, which later merges need to update its activity status."""
        working_store = self.store.working_store()
        working_store.begin_run()
        for dimension in self.layout.natural:
            if dimension.status:
                time_column = dimension.status.time
                working_store.write(
                    last_seen_table(dimension),
                    flat_df.groupBy(dimension.key).agg(
                        F.max(time_column).alias(time_column)
                    ),
                )

    def _write(self, table: Dimension | Fact, df: DataFrame) -> DataFrame:
        return self.store.write(table.table, df, made_from=self._ingredients(table))

    def _is_finished(self, table: Dimension | Fact) -> bool:
        return self._receipt(table).get("made_from") == self._ingredients(table)

    def _ingredients(self, table: Dimension | Fact) -> list[str | None]:
        upstream_dimensions = self.layout.generated if table == self.layout.fact else ()
        return [
            repr(table),
            self.source_version,
            *(
                self._receipt(dimension).get("write")
                for dimension in upstream_dimensions
            ),
        ]

    def _receipt(self, table: Dimension | Fact) -> dict[str, Any]:
        return self.store.receipt(table.table) or {}
