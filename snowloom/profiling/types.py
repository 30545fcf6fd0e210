"""Infer warehouse data types for string columns and report the values that would not cast cleanly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from snowloom.functions.columns import name_array
from snowloom.functions.times import iso_date, iso_timestamp
from snowloom.operators.frames import fill_missing_labels
from snowloom.profiling.columns import value_counts

# Values with leading zeros stay strings, since a numeric cast would drop the zeros. 18 digits always fit a bigint.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"
_FRACTION_PATTERN = r"(?:\.[0-9]{1,18})?"


def _lossless_cast_checks(value: Column) -> dict[str, Column]:
    """Map each candidate type, narrowest first, to a predicate that checks for a lossless cast."""
    return {
        "bigint": value.rlike(rf"\A{_INTEGER_PATTERN}\z"),
        "decimal": value.rlike(rf"\A{_INTEGER_PATTERN}{_FRACTION_PATTERN}\z"),
        "date": iso_date(value).isNotNull(),
        "timestamp": iso_timestamp(value).isNotNull(),
    }


def infer_column_types(
    flat_df: DataFrame, columns: Sequence[str], min_percent: int = 90
) -> DataFrame:
    """Suggest the type that matches the most non-empty values in each column.

    Ties go to the narrowest type. Falls back to string if no type matches at least ``min_percent`` of the
    values. ``misfit_rows`` counts the values that cannot be cast losslessly, and ``commonest_misfit`` is
    the most frequent of them, with ties broken by the smallest value.
    """
    cast_checks = _lossless_cast_checks(col("value"))
    non_empty_count = F.sum("rows")

    def build_candidate_stats(type_rank: int, type_name: str) -> Column:
        is_invalid = ~col(type_name)
        invalid_count = F.sum(when(is_invalid, col("rows")).otherwise(0))
        top_invalid_value = F.min(when(is_invalid, struct(-col("rows"), "value")))[
            "value"
        ]
        stats = struct(
            invalid_count, lit(type_rank), lit(type_name), top_invalid_value
        ).cast(
            "struct<misfit_rows bigint, width int, type string, commonest_misfit string>"
        )
        return when(
            (non_empty_count - invalid_count) * 100 >= non_empty_count * min_percent,
            stats,
        )

    best_types_df = (
        value_counts(flat_df, columns)
        .where("value <> ''")
        .withColumns(cast_checks)
        .groupBy("position")
        .agg(
            non_empty_count.alias("filled_rows"),
            least(
                *map(build_candidate_stats, range(len(cast_checks)), cast_checks)
            ).alias("best"),
        )
        .select(
            name_array(columns)[col("position")].alias("column_name"),
            "filled_rows",
            "best.*",
        )
    )
    return fill_missing_labels(
        best_types_df, "column_name", columns, ["filled_rows", "misfit_rows"]
    ).selectExpr(
        "column_name",
        "coalesce(type, 'string') AS suggested_type",
        "filled_rows",
        "misfit_rows",
        "commonest_misfit",
    )
