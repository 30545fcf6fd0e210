"""Jobs that build individual tables of the visit snowflake schema and their derived outputs.

Jobs that accept an ``output_dir`` write their tables there, overwriting existing ones, and return the
written data. If it is omitted, they write to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowloom.operators.dimensions import build_dimension
from snowloom.operators.joins import lookup, join_lookups
from snowloom.operators.ranges import with_row_number
from snowloom.operators.status import get_activity_by_key
from snowloom.parallel import map_concurrently
from snowloom.plans import order_lines, visits
from snowloom.plans.layout import Dimension, Layout
from snowloom.sources.scratch import materialize, scratch_folder, scratch_scope
from snowloom.sources.store import output_store
from snowloom.sources.tables import (
    read_feed,
    read_sales_tables,
    read_stored_dimensions,
    read_stored_fact,
    read_stored_personal_tables,
    read_visits,
)
from snowloom.warehouse.archive import archive_inactive
from snowloom.warehouse.companions import (
    build_date_dimension,
    build_policy_patient_bridge,
)
from snowloom.warehouse.handover import publish_tables, list_published_files
from snowloom.warehouse.rekeying import (
    assign_content_keys,
    rekey_tables,
    build_shared_diagnosis_dimension,
)
from snowloom.warehouse.snowflake import Snowflake


def _write_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    snowflake = Snowflake(visits.VISITS, output_store(spark, output_dir))
    return snowflake.write_dimensions(read_visits(spark, data_dir), [dimension])[
        dimension
    ]


def _write_keyed_fact(
    flat_df: DataFrame, layout: Layout, output_dir: str | None
) -> Snowflake:
    snowflake = Snowflake(layout, output_store(flat_df.sparkSession, output_dir))
    snowflake.write_dimensions(flat_df, layout.generated)
    snowflake.write_fact(flat_df)
    return snowflake


def _write_all_tables(
    flat_df: DataFrame, layout: Layout, output_dir: str | None
) -> Snowflake:
    snowflake = Snowflake(layout, output_store(flat_df.sparkSession, output_dir))
    snowflake.normalize(flat_df)
    return snowflake


def patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's last visit timestamp and the Active or Inactive status derived from it."""
    return get_activity_by_key(
        read_visits(spark, data_dir),
        visits.PATIENT.key,
        visits.PATIENT_STATUS,
        "last_visit",
    )


def dim_patient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimPatient``: one row per patient, with their activity status."""
    return _write_dimension(spark, data_dir, output_dir, visits.PATIENT)


def dim_insurance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimInsurance``: one row per policy, with a foreign key to one of its patients."""
    return _write_dimension(spark, data_dir, output_dir, visits.INSURANCE)


def dim_billing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimBilling``: one row per bill, with a foreign key to its policy."""
    return _write_dimension(spark, data_dir, output_dir, visits.BILLING)


def dim_provider(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimProvider``: distinct doctors by title, department and name, with surrogate keys in that order."""
    return _write_dimension(spark, data_dir, output_dir, visits.PROVIDER)


def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimLocation``: distinct (clinic, room) pairs, with surrogate keys in lexicographic order."""
    return _write_dimension(spark, data_dir, output_dir, visits.LOCATION)


def dim_primary_diagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimPrimaryDiagnosis``: distinct primary (code, description) pairs, with surrogate keys."""
    return _write_dimension(spark, data_dir, output_dir, visits.PRIMARY_DIAGNOSIS)


def dim_secondary_diagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimSecondaryDiagnosis``: distinct secondary (code, description) pairs, with surrogate keys."""
    return _write_dimension(spark, data_dir, output_dir, visits.SECONDARY_DIAGNOSIS)


def dim_treatment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimTreatment``: distinct treatment (code, description) pairs, with surrogate keys."""
    return _write_dimension(spark, data_dir, output_dir, visits.TREATMENT)


def dim_prescription(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimPrescription``: one row per non-null prescription ID."""
    return _write_dimension(spark, data_dir, output_dir, visits.PRESCRIPTION)


def dim_lab_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimLabOrder``: one row per non-null lab order ID."""
    return _write_dimension(spark, data_dir, output_dir, visits.LAB_ORDER)


def fact_visit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five generated dimensions, then ``FactVisit``: one row per visit, referencing all ten dimensions."""
    return _write_keyed_fact(
        read_visits(spark, data_dir), visits.VISITS, output_dir
    ).fact()


def content_keyed_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``FactVisit`` and five dimensions using hash keys, which requires one shuffle and no joins."""
    return _write_keyed_fact(
        read_visits(spark, data_dir), visits.VISITS.with_content_keys(), output_dir
    ).fact()


def verify_written_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table and validate its keys against the deduplicated source, so any finding is a real error."""
    flat_df = read_visits(spark, data_dir)
    return (
        _write_keyed_fact(flat_df, visits.VISITS, output_dir)
        .verify(flat_df, survivors_only=True)
        .key_checks
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimDate``: one row per day from the first visit to the last, with its week, month and quarter."""
    return output_store(spark, output_dir).write(
        "DimDate", build_date_dimension(read_visits(spark, data_dir), "visit_date")
    )


def policy_patient_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``BridgePolicyPatient``: weighted (policy, patient) pairs, since family members can share a policy."""
    store = output_store(spark, output_dir)
    with scratch_scope(spark):
        return store.write(
            "BridgePolicyPatient",
            build_policy_patient_bridge(read_visits(spark, data_dir)),
        )


def publish_single_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each of the five generated dimensions as a single named CSV file, and list the directory's CSV files."""
    flat_df = read_visits(spark, data_dir)
    publish_dir = output_dir or scratch_folder(spark, "output")
    with scratch_scope(spark):
        publish_tables(
            map_concurrently(
                spark,
                lambda dim: build_dimension(flat_df, dim),
                visits.VISITS.generated,
            ),
            publish_dir,
        )
    return list_published_files(spark, publish_dir)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full export as the CSV table ``FlatVisits`` and read it back, preserving all values."""
    return output_store(spark, output_dir, "csv").write(
        "FlatVisits", read_visits(spark, data_dir)
    )


def dense_visit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map visit IDs to consecutive surrogate keys starting at 1, for warehouses that need an integer fact key."""
    visit_ids_df = (
        read_visits(spark, data_dir)
        .select("visit_id")
        .where("visit_id IS NOT NULL")
        .distinct()
    )
    return with_row_number(visit_ids_df, ["visit_id"], "visit_key")


def content_based_provider_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign content hash keys to the providers in the export and the feed, and check for collisions."""
    sources = {
        "legacy_visits": read_visits(spark, data_dir),
        "visit_feed": read_feed(spark, data_dir),
    }
    return assign_content_keys(sources, visits.PROVIDER, "provider_key")


def rekey_stored_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite a previous load's dimension and fact tables with consecutive keys, and save the old-to-new mapping."""
    fact_df = read_stored_fact(spark, data_dir)
    dimension_dfs = read_stored_dimensions(spark, data_dir)
    return rekey_tables(
        fact_df, dimension_dfs, output_store(spark, output_dir), visits.VISIT.table
    )


def archive_inactive_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split a previous load into an ``archive`` of inactive patients' rows and the ``remaining`` tables."""
    tables = read_stored_personal_tables(spark, data_dir)
    return archive_inactive(
        tables, visits.VISIT, visits.PATIENT, output_store(spark, output_dir)
    )


def shared_diagnosis_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``DimDiagnosis``: a role-playing dimension for primary and secondary diagnoses."""
    store = output_store(spark, output_dir)
    with scratch_scope(spark):
        return store.write(
            "DimDiagnosis",
            build_shared_diagnosis_dimension(read_visits(spark, data_dir)),
        )


def rebuild_flat_from_snowflake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eleven tables and denormalize them into one wide row per visit, for dashboards."""
    snowflake = _write_all_tables(
        read_visits(spark, data_dir), visits.VISITS_WITH_SOURCE_TEXT, output_dir
    )
    return (
        snowflake.wide_table()
        .where("visit_id IS NOT NULL")
        .selectExpr(*visits.FLAT_COLUMNS)
    )


def check_snowflake_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eleven tables and validate their twelve foreign keys, including those between dimensions."""
    return _write_all_tables(
        read_visits(spark, data_dir), visits.VISITS, output_dir
    ).link_report()


def normalization_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eleven tables and count the source values lost during normalization, per column."""
    flat_df = read_visits(spark, data_dir)
    return _write_all_tables(flat_df, visits.VISITS, output_dir).loss_report(flat_df)


def normalize_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize flat order lines using the ``ORDER_LINES`` layout, and return the orders with customer status."""
    customer_dim = order_lines.CUSTOMER
    snowflake = Snowflake(order_lines.ORDER_LINES, output_store(spark, output_dir))
    with scratch_scope(spark):
        snowflake.normalize(
            materialize(_denormalize_order_lines(*read_sales_tables(spark, data_dir)))
        )
    status_df = snowflake.store.read(customer_dim.table).select(
        customer_dim.key, customer_dim.status.column
    )
    return lookup(snowflake.fact(), status_df, [customer_dim.key]).select(
        *order_lines.ORDER.columns, customer_dim.status.column
    )


def _denormalize_order_lines(
    lines_df: DataFrame,
    orders_df: DataFrame,
    customers_df: DataFrame,
    parts_df: DataFrame,
) -> DataFrame:
    """Inner join order lines to their orders, customers and parts, dropping unmatched lines."""
    orders_df = orders_df.selectExpr(
        "o_orderkey", "o_custkey AS c_custkey", "o_orderdate"
    )
    orders_df = lookup(orders_df, customers_df, ["c_custkey"], how="inner")
    lines_df = lines_df.selectExpr(
        "l_orderkey AS o_orderkey",
        "l_partkey AS p_partkey",
        *order_lines.LINE_STATE.attributes,
    )
    flat_df = join_lookups(
        lines_df, [(parts_df, ["p_partkey"]), (orders_df, ["o_orderkey"])], how="inner"
    )
    return flat_df.select(*order_lines.ORDER_LINES.flat_columns)
