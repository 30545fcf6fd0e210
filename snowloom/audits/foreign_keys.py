"""Referential integrity checks: every foreign key should match a row in the table it references."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from snowloom.operators.frames import fill_missing_labels, union_by_name
from snowloom.operators.joins import lookup
from snowloom.operators.survivors import deduplicate_by_id

_COUNT_COLUMNS = (
    "null_rows",
    "resolved_rows",
    "dangling_rows",
    "dangling_ids",
    "unused_members",
)


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` in ``rows`` to the column of the same name in ``target``."""

    name: str
    column: str
    rows: DataFrame
    target: DataFrame


def foreign_key_report(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count the null, resolved and dangling rows and the unreferenced members for each foreign key.

    References and members are counted per id in a single aggregation, which avoids joining the tables.
    """
    id_types = {
        table.schema[key.column].dataType
        for key in foreign_keys
        for table in (key.rows, key.target)
    }
    id_type = id_types.pop() if len(id_types) == 1 else "string"

    def tag_ids(key: ForeignKey, table: DataFrame, is_member: bool) -> DataFrame:
        return table.select(
            lit(key.name).alias("foreign_key"),
            col(key.column).cast(id_type).alias("id"),
            lit(is_member).alias("is_member"),
        )

    id_dfs = [tag_ids(key, key.rows, False) for key in foreign_keys] + [
        tag_ids(key, key.target, True) for key in foreign_keys
    ]
    report = (
        union_by_name(id_dfs)
        .groupBy("foreign_key", "id")
        .agg(
            count_if(~col("is_member")).alias("uses"),
            count_if("is_member").alias("members"),
        )
        .groupBy("foreign_key")
        .agg(
            expr("sum(uses) FILTER (WHERE id IS NULL) AS null_rows"),
            expr(
                "sum(uses) FILTER (WHERE id IS NOT NULL AND members > 0) AS resolved_rows"
            ),
            expr(
                "sum(uses) FILTER (WHERE id IS NOT NULL AND members = 0) AS dangling_rows"
            ),
            expr("count_if(id IS NOT NULL AND members = 0) AS dangling_ids"),
            expr(
                "sum(members) FILTER (WHERE id IS NOT NULL AND uses = 0) AS unused_members"
            ),
        )
    )
    return fill_missing_labels(
        report, "foreign_key", [key.name for key in foreign_keys], _COUNT_COLUMNS
    )


def find_inconsistent_paths(flat_df: DataFrame) -> DataFrame:
    """Return the visits whose policy or patient differs from the one on the bill -> policy -> patient join path.

    Each bill resolves to its lowest policy id, and each policy to its lowest patient id.
    """
    visits = deduplicate_by_id(
        flat_df, "visit_id", "patient_id", "insurance_id", "billing_id"
    )
    bills = deduplicate_by_id(
        flat_df.where("insurance_id IS NOT NULL"), "billing_id", "insurance_id"
    )
    paths = lookup(
        bills,
        deduplicate_by_id(flat_df, "insurance_id", "patient_id"),
        ["insurance_id"],
        like=flat_df,
    ).selectExpr(
        "billing_id",
        "insurance_id AS path_insurance_id",
        "patient_id AS path_patient_id",
    )
    return (
        lookup(visits, paths, ["billing_id"], like=flat_df, how="inner")
        .where("path_insurance_id <> insurance_id OR path_patient_id <> patient_id")
        .select(*visits.columns, "path_insurance_id", "path_patient_id")
    )
