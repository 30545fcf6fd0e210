"""Profiling jobs to run on the flat export before a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowloom.operators.frames import union_by_name
from snowloom.parallel import map_concurrently
from snowloom.plans.visits import (
    FLAT_COLUMNS,
    ID_AND_CODE_COLUMNS,
    PRIMARY_DIAGNOSIS,
    PROVIDER_COLUMNS,
    SECONDARY_DIAGNOSIS,
    TREATMENT,
    VISIT,
    VISITS,
)
from snowloom.profiling import (
    columns,
    dependencies,
    members,
    suggestion,
    types,
    versions,
)
from snowloom.sources.store import output_store
from snowloom.sources.tables import read_feed, read_visits


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 47 columns: null, empty string and distinct counts, maximum length and most frequent value."""
    return columns.compute_column_profiles(read_visits(spark, data_dir), FLAT_COLUMNS)


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest numeric, date or timestamp warehouse types for string columns, and report data loss from casting."""
    return types.infer_column_types(read_visits(spark, data_dir), FLAT_COLUMNS)


def feed_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure column drift between the export and the feed to detect upstream changes before merging."""
    return columns.compute_column_drift(
        read_visits(spark, data_dir), read_feed(spark, data_dir), FLAT_COLUMNS
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row counts of all eleven tables in one scan."""
    return columns.estimate_table_sizes(read_visits(spark, data_dir), VISITS)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and codes that occur in more than 1% of rows, such as placeholder accounts."""
    return columns.find_heavy_hitters(
        read_visits(spark, data_dir), ID_AND_CODE_COLUMNS, share=0.01
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which columns are functionally dependent on each ID or code and therefore belong in its dimension."""
    return dependencies.count_dependency_violations(
        read_visits(spark, data_dir), ID_AND_CODE_COLUMNS, FLAT_COLUMNS
    )


def suggest_snowflake_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a snowflake schema from the data, including each table's primary key, attributes and foreign keys."""
    return suggestion.suggest_layout(
        read_visits(spark, data_dir).drop("visit_date"), grain=VISIT.key
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IDs with conflicting rows and the columns that differ, since deduplication keeps only one row per ID."""
    df = read_visits(spark, data_dir)
    attributes = {
        dimension.key: dimension.attributes for dimension in VISITS.natural
    } | {VISIT.key: FLAT_COLUMNS[1:]}
    conflicts = map_concurrently(
        spark,
        lambda key: versions.find_version_conflicts(df, key, attributes[key]),
        attributes,
    )
    return union_by_name(conflicts.values())


def repeatable_visit_survivors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each visit's first row, ordered by all columns, and write its other versions to ``DiscardedVersions``."""
    survivors_df, discarded_df = versions.split_survivors_and_discarded(
        read_visits(spark, data_dir), VISIT.key, FLAT_COLUMNS[1:]
    )
    output_store(spark, output_dir).write("DiscardedVersions", discarded_df)
    return survivors_df


def incomplete_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that get no surrogate key because their provider, location, diagnosis or treatment is incomplete."""
    report_df = members.profile_dimension_completeness(
        read_visits(spark, data_dir), VISITS
    )
    return report_df.withColumnRenamed("keys_losing_values", "visits_losing_values")


def code_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List diagnosis and treatment codes with multiple descriptions, each of which becomes a dimension member."""
    code_sets = {
        "diagnosis": [PRIMARY_DIAGNOSIS, SECONDARY_DIAGNOSIS],
        "treatment": [TREATMENT],
    }
    return members.find_ambiguous_codes(read_visits(spark, data_dir), code_sets)


def unify_provider_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map providers that differ only in case, whitespace or Unicode form to their most frequent spelling."""
    standard_names = {
        column: column.replace("doctor_", "standard_") for column in PROVIDER_COLUMNS
    }
    return members.standardize_spellings(read_visits(spark, data_dir), standard_names)
