"""Jobs that merge the incremental visit feed into previously loaded tables.

Each job reuses the tables in ``output_dir``, written by a previous run or by ``normalize``, and merges
only new records. If the folder is empty, the job performs the initial load first.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from snowloom.functions.columns import to_string_array
from snowloom.incremental.changes import open_for_merging, with_initial_version
from snowloom.incremental.dimensions import (
    import_dimensions,
    extend_dimensions,
    build_initial_members,
    upsert_members,
)
from snowloom.incremental.facts import MonthlyFact, newest_fact_rows, upsert_fact
from snowloom.incremental.repair import repair_fact
from snowloom.operators.facts import build_fact
from snowloom.operators.frames import union_by_name
from snowloom.plans.visits import PATIENT, VISIT, VISITS
from snowloom.sources.merged import in_partitions
from snowloom.sources.scratch import materialize
from snowloom.sources.store import output_store
from snowloom.sources.tables import (
    read_feed,
    read_stored_dimensions,
    read_stored_fact,
    read_visits,
)

# Partition each visit by the month of its earliest timestamp. Content keys avoid dimension lookups on refresh.
_VISITS_BY_MONTH = replace(
    VISITS, fact=replace(VISIT, survivor_order=("visit_date",))
).with_content_keys()


def extend_stored_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new members to copies of the five stored dimensions, and list all members."""
    store = output_store(spark, output_dir)
    stored_dims = read_stored_dimensions(spark, data_dir)
    import_dimensions(store, stored_dims)
    return union_by_name(
        members.select(
            lit(dim.role).alias("dimension"),
            col(dim.key).alias("member_id"),
            to_string_array(dim.attributes).alias("member_values"),
            (
                col(dim.key) > stored_dims[dim].agg(zeroifnull(F.max(dim.key))).scalar()
            ).alias("is_new"),
        )
        for dim, members in extend_dimensions(
            store, stored_dims, read_feed(spark, data_dir)
        ).items()
    )


def upsert_stored_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new and corrected visits into copies of the stored fact and its dimensions."""
    store = output_store(spark, output_dir)
    (fact,) = open_for_merging(store, [VISIT], VISITS.generated)
    if not fact.exists():
        import_dimensions(store, read_stored_dimensions(spark, data_dir))
        fact.replace(with_initial_version(read_stored_fact(spark, data_dir)))
    return upsert_fact(store, VISITS, read_feed(spark, data_dir))


def repair_stored_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``RepairedFact``: fix the stored fact's foreign keys and backfill missing visits, keeping existing IDs."""
    store = output_store(spark, output_dir)
    import_dimensions(store, read_stored_dimensions(spark, data_dir))
    return repair_fact(
        store, VISITS, read_stored_fact(spark, data_dir), read_visits(spark, data_dir)
    )


def upsert_dim_patient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``DimPatient`` from the export, upsert the feed into it, and return each patient's merge outcome."""
    store = output_store(spark, output_dir)
    (patients,) = open_for_merging(store, [PATIENT])
    if not patients.exists():
        patients.replace(build_initial_members(read_visits(spark, data_dir), PATIENT))
    merged = upsert_members(store, PATIENT, read_feed(spark, data_dir))
    return merged.where("patient_id IS NOT NULL").select(
        *PATIENT.columns, "previous_status", "outcome"
    )


def refresh_fact_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``FactVisit`` by month, rewrite only the partitions the feed affects, and count visits per month."""
    store = output_store(spark, output_dir)
    fact = MonthlyFact(store, VISIT, time="visit_date", month="visit_month")
    fact.start_with(
        build_fact(
            read_visits(spark, data_dir).where("visit_id IS NOT NULL"),
            _VISITS_BY_MONTH,
            {},
        )
    )
    counts_before = materialize(
        store.read(VISIT.table)
        .groupBy("visit_month")
        .agg(count("*").alias("visits_before"))
    )
    rewritten_months = fact.refresh(
        newest_fact_rows(read_feed(spark, data_dir), _VISITS_BY_MONTH, {})
    )
    return (
        union_by_name(
            [
                counts_before,
                store.read(VISIT.table).selectExpr("visit_month", "1 AS visits_after"),
            ]
        )
        .groupBy("visit_month")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("visits_before", "visits_after")
            )
        )
        .withColumn("rewritten", in_partitions("visit_month", rewritten_months))
    )
