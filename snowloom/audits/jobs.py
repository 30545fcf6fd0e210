"""Jobs that audit previously loaded tables against the flat export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snowloom.audits.completeness import completeness, missing_keys, count_rows_per_key
from snowloom.audits.foreign_keys import (
    ForeignKey,
    find_inconsistent_paths,
    foreign_key_report,
)
from snowloom.audits.key_values import KeyAudit, sample_pairs
from snowloom.audits.members import (
    find_invalid_members,
    find_ids_with_multiple_owners,
    find_member_gaps,
)
from snowloom.functions.columns import to_string_array
from snowloom.operators.frames import union_by_name
from snowloom.parallel import map_concurrently
from snowloom.plans.layout import GeneratedDimension, KeyCheck
from snowloom.plans.visits import (
    DIAGNOSIS_CHECK,
    LOCATION_CHECK,
    PROVIDER,
    PROVIDER_CHECK,
    TREATMENT_CHECK,
    VISIT,
)
from snowloom.sources.store import output_store
from snowloom.sources.tables import (
    read_stored_dimensions,
    read_stored_fact,
    read_stored_personal_tables,
    read_visits,
)

SPOT_CHECK_ROWS = 10


def _run_key_check(
    spark: SparkSession, data_dir: str, output_dir: str | None, check: KeyCheck
) -> DataFrame:
    """Write the rows that fail the check to ``KeyFindings`` and return the counts."""
    tables = read_stored_dimensions(spark, data_dir, check.dimensions)
    audit = KeyAudit(
        read_stored_fact(spark, data_dir),
        read_visits(spark, data_dir),
        tables,
        VISIT.key,
    )
    findings = output_store(spark, output_dir).write(
        "KeyFindings", audit.findings([check])
    )
    return audit.summary([check], findings).drop("check")


def _count_rows_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_rows_per_key(
        read_visits(spark, data_dir), read_stored_fact(spark, data_dir), VISIT.key
    )


def verify_provider_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count provider keys that don't resolve to the export's doctor and write them to ``KeyFindings``."""
    return _run_key_check(spark, data_dir, output_dir, PROVIDER_CHECK)


def verify_diagnosis_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count visits with an incorrect primary or secondary diagnosis key and write them to ``KeyFindings``."""
    return _run_key_check(spark, data_dir, output_dir, DIAGNOSIS_CHECK)


def verify_location_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count location keys that don't resolve to the export's room and write them to ``KeyFindings``."""
    return _run_key_check(spark, data_dir, output_dir, LOCATION_CHECK)


def verify_treatment_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count treatment keys that don't resolve to the export's treatment and write them to ``KeyFindings``."""
    return _run_key_check(spark, data_dir, output_dir, TREATMENT_CHECK)


def verify_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored fact table and the export contain the same set of visits."""
    return completeness(_count_rows_per_visit(spark, data_dir), noun="visits")


def list_missing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits that are missing from the stored fact table and need to be reloaded."""
    return missing_keys(_count_rows_per_visit(spark, data_dir))


def list_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table's surrogate keys whose member differs from the export, with both sets of values."""
    tables = read_stored_dimensions(spark, data_dir)
    return KeyAudit(
        read_stored_fact(spark, data_dir),
        read_visits(spark, data_dir),
        tables,
        VISIT.key,
    ).mismatches()


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten visits with the stored and exported provider side by side, for manual review."""
    providers = read_stored_dimensions(spark, data_dir, [PROVIDER])[PROVIDER]
    fact = read_stored_fact(spark, data_dir)
    visits = read_visits(spark, data_dir)
    return sample_pairs(fact, visits, providers, PROVIDER, VISIT.key, SPOT_CHECK_ROWS)


def spot_check_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten visits for each of the five surrogate keys, with the stored and exported values."""
    tables = read_stored_dimensions(spark, data_dir)
    fact = read_stored_fact(spark, data_dir)
    visits = read_visits(spark, data_dir)

    def sample_dimension(dimension: GeneratedDimension) -> DataFrame:
        return sample_pairs(
            fact, visits, tables[dimension], dimension, VISIT.key, SPOT_CHECK_ROWS
        ).select(
            lit(dimension.role).alias("dimension"),
            VISIT.key,
            col(dimension.key).alias("member_id"),
            to_string_array(f"dim_{name}" for name in dimension.attributes).alias(
                "stored_values"
            ),
            to_string_array(dimension.attributes).alias("source_values"),
        )

    return union_by_name(map_concurrently(spark, sample_dimension, tables).values())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored fact table's null and dangling foreign keys, and the members it never references."""
    fact = read_stored_fact(spark, data_dir)
    tables = read_stored_dimensions(spark, data_dir)
    return foreign_key_report(
        [ForeignKey(dim.key, dim.key, fact, table) for dim, table in tables.items()]
    )


def check_snowflake_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits whose ids differ from those on the bill -> policy -> patient join path."""
    return find_inconsistent_paths(read_visits(spark, data_dir))


def list_dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members missing from the stored dimensions, and the stored members that appear in no visit."""
    visits = read_visits(spark, data_dir)
    tables = read_stored_dimensions(spark, data_dir)
    return union_by_name(
        find_member_gaps(visits, table, dimension)
        for dimension, table in tables.items()
    )


def reconcile_natural_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored patients, policies, bills, prescriptions and lab orders that don't match the export."""
    visits = read_visits(spark, data_dir)
    tables = read_stored_personal_tables(spark, data_dir)
    return union_by_name(
        find_invalid_members(visits, df, table)
        for table, df in tables.items()
        if table != VISIT
    )


def list_misfiled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits, bills, prescriptions and lab orders that are linked to more than one patient."""
    id_columns = ["visit_id", "billing_id", "prescription_id", "lab_order_id"]
    return find_ids_with_multiple_owners(
        read_visits(spark, data_dir), id_columns, owner="patient_id"
    )
