"""Visit and patient volume reports by month, clinic, provider, diagnosis and demographics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    day,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from snowloom.functions.columns import all_not_null
from snowloom.functions.sketches import distinct_sketch
from snowloom.functions.text import normalize_label
from snowloom.functions.times import (
    iso_date,
    iso_timestamp,
    month_number,
    utc_date,
    utc_month,
)
from snowloom.operators.frames import compute_subtotals
from snowloom.operators.joins import lookup, join_lookups
from snowloom.operators.status import activity_status
from snowloom.operators.survivors import min_struct, deduplicate_by_id, top_n_per_key
from snowloom.plans.layout import ACTIVE, INACTIVE
from snowloom.plans.visits import PATIENT_STATUS, PROVIDER_COLUMNS
from snowloom.sources.scratch import materialize_if_large


def visits_by_month(flat_df: DataFrame) -> DataFrame:
    """Count visits and patients per month and visit type, with the visit count from twelve months earlier."""
    visits_df = deduplicate_by_id(
        flat_df, "visit_id", "visit_datetime", "visit_type", "patient_id"
    )
    monthly_df = visits_df.groupBy(
        utc_month(iso_timestamp("visit_datetime")).alias("visit_month"),
        normalize_label("visit_type").alias("visit_type"),
    ).agg(count("*").alias("visits"), count_distinct("patient_id").alias("patients"))
    prior_year_window = (
        Window.partitionBy("visit_type")
        .orderBy(month_number("visit_month"))
        .rangeBetween(-12, -12)
    )
    prior_year_visits = when(
        col("visit_month").isNotNull(),
        zeroifnull(F.sum("visits").over(prior_year_window)),
    )
    return monthly_df.withColumn("visits_year_before", prior_year_visits)


def totals_by_clinic_and_department(flat_df: DataFrame) -> DataFrame:
    """Count visits and exact distinct patients by clinic and department, with subtotals and a grand total."""
    return compute_subtotals(
        deduplicate_by_id(
            flat_df, "visit_id", "patient_id", "doctor_department", "clinic_name"
        ),
        {"clinic_name": "clinic", "doctor_department": "department"},
        visits=count("*"),
        patients=count_distinct("patient_id"),
    )


def workload_by_provider(flat_df: DataFrame) -> DataFrame:
    """Count visits and patients per provider, with each provider's visit share and rank within the department."""
    providers_df = materialize_if_large(
        deduplicate_by_id(flat_df, "visit_id", "patient_id", *PROVIDER_COLUMNS)
        .where(all_not_null(PROVIDER_COLUMNS))
        .groupBy(*PROVIDER_COLUMNS)
        .agg(count("*").alias("visits"), count_distinct("patient_id").alias("patients"))
    )
    # Ties share a rank, so the window only needs the distinct visit counts: fewer than sqrt(2n) rows for n visits.
    department_window = Window.partitionBy("doctor_department")
    higher_ranked_count = F.sum("count").over(
        department_window.orderBy(desc("visits"))
    ) - col("count")
    workloads_df = (
        providers_df.groupBy("doctor_department", "visits")
        .count()
        .select(
            "doctor_department",
            "visits",
            (
                col("visits")
                / F.sum(col("visits") * col("count")).over(department_window)
            ).alias("department_share"),
            (higher_ranked_count + 1).cast("int").alias("department_rank"),
        )
    )
    ranked_df = lookup(providers_df, workloads_df, ["doctor_department", "visits"])
    return ranked_df.select(
        *providers_df.columns, "department_share", "department_rank"
    )


def top_diagnoses(flat_df: DataFrame, places: int) -> DataFrame:
    """Return the ``places`` most frequent primary diagnosis codes per clinic, with their share of its visits."""
    group_columns = ("clinic_name", "primary_diagnosis_code")
    counts_df = materialize_if_large(
        deduplicate_by_id(flat_df, "visit_id", *group_columns)
        .where(all_not_null(group_columns))
        .groupBy(*group_columns)
        .agg(count("*").alias("visits"))
    )
    clinic_totals_df = counts_df.groupBy("clinic_name").agg(
        F.sum("visits").alias("total")
    )
    return (
        top_n_per_key(
            counts_df,
            ["clinic_name"],
            "visits DESC, primary_diagnosis_code",
            places,
            "place",
        )
        .join(clinic_totals_df, "clinic_name")
        .selectExpr(
            "clinic_name",
            "place",
            "primary_diagnosis_code",
            "visits",
            "visits / total AS clinic_share",
        )
    )


def diagnosis_cooccurrence(flat_df: DataFrame) -> DataFrame:
    """Count visits per primary and secondary diagnosis pair, with its ``lift`` (observed over expected frequency)."""
    primary_col, secondary_col = code_columns = (
        "primary_diagnosis_code",
        "secondary_diagnosis_code",
    )
    pairs_df = materialize_if_large(
        deduplicate_by_id(flat_df, "visit_id", *code_columns)
        .where(all_not_null(code_columns))
        .groupBy(*code_columns)
        .agg(count("*").alias("visits"))
    )
    primary_totals_df = pairs_df.groupBy(primary_col).agg(
        F.sum("visits").alias("primary_visits")
    )
    secondary_totals_df = pairs_df.groupBy(secondary_col).agg(
        F.sum("visits").alias("secondary_visits")
    )
    observed_share = col("visits") / col("primary_visits")
    expected_share = col("secondary_visits") / pairs_df.agg(F.sum("visits")).scalar()
    return join_lookups(
        pairs_df,
        [(primary_totals_df, [primary_col]), (secondary_totals_df, [secondary_col])],
    ).select(
        *pairs_df.columns,
        observed_share.alias("share_of_primary"),
        (observed_share / expected_share).alias("lift"),
    )


def patients_by_demographics(flat_df: DataFrame, as_of: date) -> DataFrame:
    """Count active and inactive patients by state, gender and ten-year age bucket on the ``as_of`` date."""
    patients_df = (
        flat_df.where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            min_struct(
                ["patient_date_of_birth", "patient_gender", "patient_state"]
            ).alias("patient"),
            activity_status(F.max(PATIENT_STATUS.time), PATIENT_STATUS).alias("status"),
        )
        .select(
            "patient.*",
            "status",
            iso_date("patient.patient_date_of_birth").alias("born"),
        )
    )
    is_before_birthday = (
        month("born") * 100 + day("born") > as_of.month * 100 + as_of.day
    )
    age = when(
        col("born") <= lit(as_of),
        as_of.year - year("born") - is_before_birthday.cast("int"),
    )
    return patients_df.groupBy(
        "patient_state", "patient_gender", (age - age % 10).alias("age_decade")
    ).agg(
        count_if(col("status") == ACTIVE).alias("active_patients"),
        count_if(col("status") == INACTIVE).alias("inactive_patients"),
    )


def build_patient_sketches(flat_df: DataFrame) -> DataFrame:
    """Count ``source_rows`` and build a mergeable HyperLogLog sketch of ``patients`` per clinic and year."""
    return (
        flat_df.where(all_not_null(["clinic_name", "patient_id", "visit_date"]))
        .groupBy("clinic_name", year(utc_date("visit_date")).alias("visit_year"))
        .agg(
            count("*").alias("source_rows"),
            distinct_sketch(["patient_id"]).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct patients by clinic and year, with subtotals and a grand total.

    Only the output of ``build_patient_sketches`` is needed.
    """
    return compute_subtotals(
        sketches_df,
        {"clinic_name": "clinic", "visit_year": "year"},
        source_rows=F.sum("source_rows"),
        estimated_patients=hll_sketch_estimate(hll_union_agg("patients")),
    )
