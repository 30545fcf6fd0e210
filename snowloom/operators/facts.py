"""Build the fact table from a flat table and its dimensions, and denormalize it back into a flat table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from snowloom.functions.columns import quoted
from snowloom.operators.joins import (
    join_lookups,
    join_lookups_independently,
    split_broadcastable_lookups,
)
from snowloom.operators.keys import content_key
from snowloom.operators.survivors import first_per_key_wide, first_per_key
from snowloom.plans.layout import Dimension, GeneratedDimension, Layout

DimensionTables = Mapping[GeneratedDimension, DataFrame]


def with_generated_keys(
    df: DataFrame,
    layout: Layout,
    tables: DimensionTables,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add each generated dimension's surrogate key, or null if an attribute is null or the lookup has no match.

    ``tables`` holds the dimensions with sequential keys; content keys need no lookup.
    See ``join_lookups`` for ``like``.
    """
    content_keys = {
        dim.key: content_key(dim.attributes)
        for dim in layout.generated
        if dim.content_keys
    }
    small, large = split_broadcastable_lookups(
        [
            (tables[dim], dim.attributes)
            for dim in layout.generated
            if not dim.content_keys
        ]
    )
    # Join the small tables first here, so the large joins shuffle surrogate keys instead of string attributes.
    return join_lookups(
        join_lookups(df.withColumns(content_keys), small),
        large,
        df if like is None else like,
    )


def build_fact(
    flat_df: DataFrame, layout: Layout, tables: DimensionTables
) -> DataFrame:
    """Build the fact table with one row per key (including null), taking all values from a single source row."""
    return select_surviving_rows(flat_df, layout, tables).select(*layout.fact.columns)


def select_surviving_rows(
    flat_df: DataFrame, layout: Layout, tables: DimensionTables
) -> DataFrame:
    """Deduplicate by fact key, returning the fact columns along with each surviving row's source columns."""
    fact = layout.fact
    source_cols = layout.fact_source_columns
    source_df = flat_df.selectExpr(
        *map(quoted, dict.fromkeys((*source_cols, *fact.survivor_order)))
    )
    order = list(dict.fromkeys((*fact.survivor_order, *fact.attributes)))
    if all(
        set(dimension.attributes) <= set(fact.survivor_order)
        for dimension in layout.generated
    ):
        # No generated key can break a tie, so deduplicate before looking up the keys.
        deduplicated_df = first_per_key_wide(
            source_df, [fact.key], [name for name in order if name in source_df.columns]
        )
        return with_generated_keys(
            deduplicated_df.selectExpr(*map(quoted, source_cols)),
            layout,
            tables,
            like=flat_df,
        )
    # Resolve keys first, so deduplication shuffles numeric keys instead of string attributes.
    return first_per_key(
        with_generated_keys(source_df, layout, tables), [fact.key], order
    )


def denormalize(
    fact_df: DataFrame, tables: Mapping[Dimension, DataFrame], key: str | None = None
) -> DataFrame:
    """Join the fact table to every dimension it references, directly or transitively.

    If a dimension repeats an existing column, such as a policy's patient, the value from the table closer
    to the fact is kept. Passing the fact table's unique ``key`` avoids most of the shuffling.
    """
    wide_df, pending = fact_df, dict(tables)
    while joinable := [
        dimension for dimension in pending if dimension.key in wide_df.columns
    ]:
        existing_cols, lookups = set(wide_df.columns), []
        for dimension in joinable:
            new_cols = [name for name in dimension.columns if name not in existing_cols]
            existing_cols.update(new_cols)
            lookups.append(
                (
                    pending.pop(dimension).select(dimension.key, *new_cols),
                    [dimension.key],
                )
            )
        wide_df = (
            join_lookups_independently(wide_df, lookups, key)
            if key and wide_df is fact_df
            else join_lookups(wide_df, lookups)
        )
    return wide_df
