"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from snowloom.operators.joins import join_lookups
from snowloom.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row.

    ``edges_df`` must have two non-null columns. Each iteration moves all edge endpoints to their smallest
    neighbours (connect, shortcut and alter; Liu and Tarjan, 2019) until every component is a star. This halves
    path lengths, so the iteration count is logarithmic in path length. The edge count never increases.
    """
    src_col, dst_col = edges_df.columns
    edges_df = _materialize_edges(edges_df, src_col, dst_col, moved="true")
    while not edges_df.where("moved").isEmpty():
        edges_df = _move_towards_roots(edges_df)
    return edges_df.selectExpr("high AS node", "low AS root")


def _move_towards_roots(edges_df: DataFrame) -> DataFrame:
    parents_df = edges_df.groupBy("high").agg(F.min("low"))
    joined_df = join_lookups(
        edges_df,
        [
            (parents_df.toDF("high", "high_parent"), ["high"]),
            (parents_df.toDF("low", "low_parent"), ["low"]),
        ],
    )
    # Redirect each node's parent edge to its grandparent. Any other edge connects its endpoints' parents.
    rewired_df = joined_df.selectExpr(
        "*",
        "if(low = high_parent, high, high_parent) AS one",
        "coalesce(low_parent, low) AS other",
    )
    return _materialize_edges(
        rewired_df, "one", "other", moved="one <> high OR other <> low"
    )


def _materialize_edges(
    edges_df: DataFrame, src_col: str, dst_col: str, moved: str
) -> DataFrame:
    """Materialize the distinct edges without self-loops, directed from the higher to the lower node."""
    return materialize(
        edges_df.where(col(src_col) != col(dst_col))
        .groupBy(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .agg(F.max(expr(moved)).alias("moved"))
    )
