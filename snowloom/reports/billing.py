"""Billing reports: typed bills, revenue by payer, receivables aging and charge allocation across visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    datediff,
    expr,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    when,
    year,
    zeroifnull,
)

from snowloom.functions.numbers import amount
from snowloom.functions.text import normalize_label
from snowloom.functions.times import iso_date
from snowloom.operators.joins import lookup
from snowloom.operators.survivors import deduplicate_by_id
from snowloom.plans.visits import BILLING
from snowloom.sources.scratch import materialize_if_large

# Maps each raw string column to its typed column name and parser.
_TYPED_COLUMNS = {
    "billing_total_charge": ("total_charge", amount),
    "billing_amount_paid": ("amount_paid", amount),
    "billing_date": ("billed_on", iso_date),
}

# Maps each aging bucket to a predicate on the bill's age in days.
_AGING_BUCKETS = {
    "due_0_30": "age <= 30",
    "due_31_90": "age BETWEEN 31 AND 90",
    "due_over_90": "age > 90",
    "due_undated": "age IS NULL",
}


def _get_unique_bills(
    flat_df: DataFrame, attributes: tuple[str, ...] = ("insurance_id", *_TYPED_COLUMNS)
) -> DataFrame:
    """Deduplicate bills and add parsed amount and date columns alongside the raw strings."""
    typed_columns = {
        typed_col: parser(raw_col)
        for raw_col, (typed_col, parser) in _TYPED_COLUMNS.items()
    }
    return deduplicate_by_id(flat_df, "billing_id", *attributes).withColumns(
        typed_columns
    )


def _money_sum(column: Column | str, alias: str) -> Column:
    return zeroifnull(F.sum(column)).cast("decimal(24,2)").alias(alias)


def parse_bills(flat_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated bills with decimal amounts and parsed dates, and the values that failed to parse."""

    def build_parse_error(raw_col: str, typed_col: str) -> Column:
        parse_failed = col(typed_col).isNull() & (col(raw_col) != "")
        return when(
            parse_failed,
            struct(lit(raw_col).alias("column_name"), col(raw_col).alias("value")),
        )

    parse_errors = array_compact(
        array(
            *(
                build_parse_error(raw_col, typed_col)
                for raw_col, (typed_col, _) in _TYPED_COLUMNS.items()
            )
        )
    )
    bills_df = materialize_if_large(
        _get_unique_bills(flat_df, BILLING.attributes).select(
            "billing_id",
            "insurance_id",
            *(typed_col for typed_col, _ in _TYPED_COLUMNS.values()),
            normalize_label("billing_payment_status").alias("payment_status"),
            parse_errors.alias("failures"),
        )
    )
    parse_errors_df = bills_df.select("billing_id", inline("failures"))
    return (
        bills_df.withColumn("unreadable_fields", size("failures")).drop("failures"),
        parse_errors_df,
    )


def revenue_by_payer_and_year(flat_df: DataFrame) -> DataFrame:
    """Compute bill counts, charges, payments and collection rate per payer and year.

    Sums only include bills where both amounts parse. Bills are pre-aggregated by policy and year
    before the join to policies, so the self-pay policy does not skew that join.
    """
    has_valid_amounts = col("total_charge").isNotNull() & col("amount_paid").isNotNull()
    policy_totals_df = (
        _get_unique_bills(flat_df)
        .groupBy("insurance_id", year("billed_on").alias("billing_year"))
        .agg(
            count("*").alias("bills"),
            _money_sum(when(has_valid_amounts, col("total_charge")), "charged"),
            _money_sum(when(has_valid_amounts, col("amount_paid")), "paid"),
        )
    )
    payers_df = deduplicate_by_id(
        flat_df, "insurance_id", "patient_id", "insurance_payer_name"
    ).select("insurance_id", normalize_label("insurance_payer_name").alias("payer"))
    return (
        policy_totals_df.join(payers_df, "insurance_id", "left")
        .groupBy("payer", "billing_year")
        .agg(
            F.sum("bills").alias("bills"),
            _money_sum("charged", "charged"),
            _money_sum("paid", "paid"),
        )
        .withColumn(
            "collection_rate", expr("try_divide(double(paid), double(charged))")
        )
    )


def receivables_by_age(flat_df: DataFrame, as_of: date) -> DataFrame:
    """Count open bills per policy holder and sum their balances by aging bucket on the ``as_of`` date."""
    open_bills_df = (
        _get_unique_bills(flat_df)
        .withColumns(
            {
                "balance": expr("total_charge - amount_paid"),
                "age": datediff(lit(as_of), "billed_on"),
            }
        )
        .where("balance > 0")
    )
    policy_totals_df = open_bills_df.groupBy("insurance_id").agg(
        count("*").alias("open_bills"),
        *(
            _money_sum(when(expr(predicate), col("balance")), bucket)
            for bucket, predicate in _AGING_BUCKETS.items()
        ),
    )
    return (
        policy_totals_df.join(
            deduplicate_by_id(flat_df, "insurance_id", "patient_id"),
            "insurance_id",
            "left",
        )
        .groupBy("patient_id")
        .agg(
            F.sum("open_bills").alias("open_bills"),
            *(_money_sum(bucket, bucket) for bucket in _AGING_BUCKETS),
        )
    )


def charges_by_diagnosis_treatment(flat_df: DataFrame) -> DataFrame:
    """Aggregate charges by primary diagnosis and treatment, allocating each bill evenly across its visits."""
    group_columns = ("primary_diagnosis_code", "treatment_code")
    visits_df = materialize_if_large(
        deduplicate_by_id(flat_df, "visit_id", "billing_id", *group_columns).drop(
            "visit_id"
        )
    )
    charges_df = deduplicate_by_id(
        flat_df, "billing_id", "insurance_id", "billing_total_charge"
    )
    allocations_df = (
        visits_df.groupBy("billing_id")
        .count()
        .join(charges_df, "billing_id")
        .select(
            "billing_id",
            (amount("billing_total_charge").cast("double") / col("count")).alias(
                "share"
            ),
        )
    )
    return (
        lookup(visits_df, allocations_df, ["billing_id"])
        .groupBy(*group_columns)
        .agg(
            count("*").alias("visits"),
            count("share").alias("billed_visits"),
            F.sum("share").alias("total_charge"),
            avg("share").alias("mean_charge"),
        )
    )


def charge_quantiles(flat_df: DataFrame) -> DataFrame:
    """Compute bill counts and approximate p50, p90 and p99 charges per department, within 0.01% rank error."""
    bills_df = (
        flat_df.where("billing_id IS NOT NULL")
        .groupBy("doctor_department", "billing_id")
        .agg(F.max(amount("billing_total_charge")).cast("double").alias("charge"))
        .where("charge IS NOT NULL")
    )
    quantiles = percentile_approx("charge", [0.5, 0.9, 0.99], accuracy=10_000)
    return bills_df.groupBy("doctor_department").agg(
        count("*").alias("bills"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50_charge", "p90_charge", "p99_charge"])
        ),
    )
