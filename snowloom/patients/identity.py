"""Identity resolution for people registered under multiple patient ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    greatest,
    least,
    posexplode,
    struct,
    trim,
    upper,
    when,
)

from snowloom.functions.columns import all_not_null, any_not_null
from snowloom.functions.text import extract_digits, normalize_label
from snowloom.operators.components import connected_components
from snowloom.operators.joins import skewed_many_to_many_join, with_group_aggregates
from snowloom.operators.similarity import find_similar_pairs
from snowloom.plans.visits import ADDRESS_COLUMNS, PATIENT
from snowloom.sources.scratch import materialize

# Placeholders the front desk enters for unknown values. An all-zero phone number is also a placeholder.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"
PLACEHOLDER_EMAIL = "none@desk.invalid"


def _filter_known_birth_dates(flat_df: DataFrame) -> DataFrame:
    is_known = col("patient_id").isNotNull() & (
        col("patient_date_of_birth") != PLACEHOLDER_BIRTH_DATE
    )
    return flat_df.where(is_known).withColumnRenamed("patient_date_of_birth", "born")


def _normalize_contacts() -> tuple[Column, Column]:
    """Return phone and email normalized for matching. Empty and placeholder values become null."""
    phone = extract_digits("patient_phone")
    email = normalize_label("patient_email")
    return when(phone.rlike("[1-9]"), phone), when(
        ~email.isin("", PLACEHOLDER_EMAIL), email
    )


def resolve_patient_identities(flat_df: DataFrame) -> DataFrame:
    """Map each patient id to the minimum id and size of its connected component, which represents one person.

    Ids are linked transitively when they share a birth date and either a phone or an email. Each id gets an
    edge only to the minimum id for that contact, which yields the same components as linking all pairs.
    """
    contacts = (
        _filter_known_birth_dates(flat_df)
        .where("born <> ''")
        .select(
            "patient_id",
            "born",
            posexplode(array(*_normalize_contacts())).alias("channel", "contact"),
        )
        .where("contact IS NOT NULL")
        .distinct()
    )
    edges = with_group_aggregates(
        contacts, ["born", "channel", "contact"], F.min("patient_id").alias("least_id")
    )
    components = connected_components(edges.select("patient_id", "least_id")).toDF(
        "patient_id", "root"
    )
    id_mapping = (
        flat_df.select("patient_id")
        .where("patient_id IS NOT NULL")
        .distinct()
        .join(components, "patient_id", "left")
        .selectExpr("patient_id", "coalesce(root, patient_id) AS person_id")
    )
    mapping_with_sizes = with_group_aggregates(
        id_mapping, ["person_id"], count("*").alias("person_size")
    )
    return mapping_with_sizes.select("patient_id", "person_id", "person_size")


def build_master_records(flat_df: DataFrame) -> DataFrame:
    """Build one master record per person, with their id count, last visit and latest known attributes.

    Each attribute takes its latest non-empty, non-placeholder value across all of the person's ids. Address
    fields come from a single row. Null timestamps sort as oldest, and ties go to the greatest value.
    """
    phone, email = _normalize_contacts()
    validity_rules = {
        "patient_first_name": trim("patient_first_name") != "",
        "patient_last_name": trim("patient_last_name") != "",
        "patient_date_of_birth": ~col("patient_date_of_birth").isin(
            "", PLACEHOLDER_BIRTH_DATE
        ),
        "patient_gender": trim("patient_gender") != "",
        "address": any_not_null(ADDRESS_COLUMNS),
        "patient_phone": phone.isNotNull(),
        "patient_email": email.isNotNull(),
    }
    latest_values = (
        F.max(when(is_valid, struct("visit_date", name))).alias(name)
        for name, is_valid in validity_rules.items()
    )
    # Pre-aggregate so the join gets one row per patient id, regardless of visit count.
    patients = (
        flat_df.withColumn("address", struct(*ADDRESS_COLUMNS))
        .groupBy("patient_id")
        .agg(F.max("visit_date").alias("last_visit"), *latest_values)
    )
    return (
        patients.join(resolve_patient_identities(flat_df), "patient_id")
        .groupBy("person_id", "person_size")
        .agg(
            F.max("last_visit").alias("last_visit"),
            *(F.max(name)[name].alias(name) for name in validity_rules),
        )
        .select("*", "address.*")
        .select("person_id", "person_size", "last_visit", *PATIENT.attributes)
    )


def find_similar_names(flat_df: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs of patient ids with the same birth date and names at most ``max_distance`` edits apart.

    Distinct names are matched first, and ids are joined only to the matches. The joins are skew-aware,
    so the pairs for a common name are spread across many tasks.
    """
    full_name = upper(
        concat_ws(" ", trim("patient_first_name"), trim("patient_last_name"))
    )
    patient_names = materialize(
        _filter_known_birth_dates(flat_df)
        .where(all_not_null(["patient_first_name", "patient_last_name"]))
        .select("born", full_name.alias("name"), "patient_id")
        .distinct()
    )
    name_counts = patient_names.groupBy("born", "name").count()
    exact_matches = name_counts.where("count > 1").selectExpr(
        "born", "name AS one", "name AS other", "0 AS distance"
    )
    matches = find_similar_pairs(
        name_counts.drop("count"), "born", "name", max_distance
    ).unionByName(exact_matches)
    matches_with_left_id = skewed_many_to_many_join(
        materialize(matches),
        patient_names.toDF("born", "one", "one_id"),
        ["born", "one"],
    )
    return (
        skewed_many_to_many_join(
            matches_with_left_id,
            patient_names.toDF("born", "other", "other_id"),
            ["born", "other"],
        )
        .where("one_id <> other_id")
        .groupBy(
            least("one_id", "other_id").alias("patient_id_a"),
            greatest("one_id", "other_id").alias("patient_id_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )
