"""Schemas and readers for the built-in jobs' input tables, each stored in a data folder as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from snowloom.functions.times import iso_timestamp
from snowloom.plans.layout import Fact, GeneratedDimension, NaturalDimension
from snowloom.plans.visits import (
    BILLING,
    FLAT_COLUMNS,
    GENERATED_KEYS,
    INSURANCE,
    LAB_ORDER,
    LOCATION,
    PATIENT,
    PRESCRIPTION,
    PRIMARY_DIAGNOSIS,
    PROVIDER,
    SECONDARY_DIAGNOSIS,
    TREATMENT,
    VISIT,
    VISITS,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


FLAT_SCHEMA = StructType(_fields(StringType(), *FLAT_COLUMNS))
FEED_SCHEMA = StructType(
    _fields(LongType(), "record_id")
    + _fields(TimestampNTZType(), "exported_at")
    + FLAT_SCHEMA.fields
)
EXPORT_LINES_SCHEMA = StructType(
    _fields(StringType(), "file_name")
    + _fields(LongType(), "line_no")
    + _fields(StringType(), "line_text")
)
STORED_FACT_SCHEMA = StructType(
    _fields(StringType(), "visit_id") + _fields(LongType(), *GENERATED_KEYS)
)

STORED_DIMENSION_TABLES = {
    PROVIDER: "stored_providers",
    LOCATION: "stored_locations",
    PRIMARY_DIAGNOSIS: "stored_primary_diagnoses",
    SECONDARY_DIAGNOSIS: "stored_secondary_diagnoses",
    TREATMENT: "stored_treatments",
}
STORED_PERSONAL_TABLES = {
    VISIT: "stored_visits",
    PATIENT: "stored_patients",
    INSURANCE: "stored_policies",
    BILLING: "stored_bills",
    PRESCRIPTION: "stored_prescriptions",
    LAB_ORDER: "stored_lab_orders",
}


def dimension_schema(dimension: GeneratedDimension) -> StructType:
    """Return the schema of a generated visit dimension: a bigint surrogate key and string attributes."""
    return StructType(
        _fields(LongType(), dimension.key)
        + _fields(StringType(), *dimension.attributes)
    )


def personal_schema(table: NaturalDimension | Fact) -> StructType:
    """Return the visit fact or natural dimension schema: all strings except surrogate keys and ``visit_date``."""
    type_overrides = dict.fromkeys(GENERATED_KEYS, LongType()) | {
        "visit_date": TimestampNTZType()
    }
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in table.columns
        ]
    )


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", schema)


def with_visit_date(flat_df: DataFrame) -> DataFrame:
    """Add a ``visit_date`` timestamp parsed from the ``visit_datetime`` string."""
    return flat_df.withColumn("visit_date", iso_timestamp("visit_datetime"))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat export (one row per recorded version of a visit) and add ``visit_date``."""
    return with_visit_date(_read(spark, data_dir, "legacy_visits", FLAT_SCHEMA))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat records sent after the export and add ``visit_date``. A higher ``record_id`` is newer."""
    return with_visit_date(_read(spark, data_dir, "visit_feed", FEED_SCHEMA))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the CSV files delivered by branch offices."""
    return _read(spark, data_dir, "export_lines", EXPORT_LINES_SCHEMA)


def read_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the surrogate keys assigned to visits by a previous load."""
    return _read(spark, data_dir, "stored_fact", STORED_FACT_SCHEMA)


def read_stored_dimensions(
    spark: SparkSession,
    data_dir: str,
    dimensions: Iterable[GeneratedDimension] = VISITS.generated,
) -> dict[GeneratedDimension, DataFrame]:
    """Read the generated dimensions from the previous load."""
    return {
        dimension: _read(
            spark,
            data_dir,
            STORED_DIMENSION_TABLES[dimension],
            dimension_schema(dimension),
        )
        for dimension in dimensions
    }


def read_stored_personal_tables(
    spark: SparkSession, data_dir: str
) -> dict[NaturalDimension | Fact, DataFrame]:
    """Read the previous load's full visit rows, patients, policies, bills, prescriptions and lab orders."""
    return {
        table: _read(spark, data_dir, name, personal_schema(table))
        for table, name in STORED_PERSONAL_TABLES.items()
    }


def read_sales_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the line item, order, customer and part tables."""
    return tuple(
        _read(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "part")
    )
