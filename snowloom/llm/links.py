"""Shared helpers for similarity joins: exact-duplicate grouping, tiled comparison, and connected components.

Exact duplicates are compared once, through a representative. Representatives are partitioned into blocks of
bounded size. A tile compares two blocks, or one block with itself, so each pair belongs to exactly one tile.
Instead of emitting pairs, a tile returns a link count per row and a forest with the same connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    greatest,
    least,
    struct,
    when,
)

from snowloom.operators.components import connected_components
from snowloom.operators.joins import lookup
from snowloom.sources.scratch import materialize

TILE = ("low_block", "high_block")
PANEL_ROWS = 1024

# Takes a tile and returns a function that maps two row slices to a boolean matrix of linked pairs.
Comparison = Callable[[pa.Table], Callable[[slice, slice], np.ndarray]]


@dataclass(frozen=True)
class ExactDuplicates:
    """Rows grouped by identical content.

    ``members`` holds each ``id`` with its ``content`` and ``n_rows``. ``classes`` holds each distinct
    ``content`` with its minimum ``id`` and member count (``copies``).
    """

    members: DataFrame
    classes: DataFrame


def group_exact_duplicates(rows: DataFrame) -> ExactDuplicates:
    """Group rows by ``content``. Classes retain any extra columns, which must be determined by the content.

    Rows with a null ``id`` are dropped. Rows sharing an id count once, using their minimum content.
    Null content is not assigned to a class.
    """
    extra_cols = [name for name in rows.columns if name not in ("id", "content")]
    payload = when(col("content").isNotNull(), struct("content", *extra_cols))
    per_id = (
        rows.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(payload).alias("least"), count("*").alias("n_rows"))
    )
    members = materialize(per_id.select("id", "n_rows", "least.*"))
    classes = (
        members.where("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in extra_cols),
        )
    )
    return ExactDuplicates(
        members.select("id", "content", "n_rows"), materialize(classes)
    )


def replicate_to_tiles(rows: DataFrame, partner_blocks: Column | str) -> DataFrame:
    """Replicate each row once for every block that its ``block`` must be compared with."""
    replicated = rows.select("*", explode(partner_blocks).alias("partner"))
    tile_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_cols).drop("partner")


def linked_pairs(
    tile: pa.Table, comparison: Comparison
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs, one bounded-size panel at a time. The tile must be sorted by ``block``."""
    compare = comparison(tile)
    low_block, high_block = (tile[name][0].as_py() for name in TILE)
    n_low = int(np.searchsorted(tile["block"].to_numpy(), low_block, side="right"))
    for top in range(0, n_low, PANEL_ROWS):
        for left in range(
            top if low_block == high_block else n_low, len(tile), PANEL_ROWS
        ):
            linked = compare(
                slice(top, min(top + PANEL_ROWS, n_low)),
                slice(left, min(left + PANEL_ROWS, len(tile))),
            )
            rows, columns = np.divmod(
                np.flatnonzero(np.triu(linked, 1) if top == left else linked),
                linked.shape[1],
            )
            yield rows + top, columns + left


def compare_in_tiles(tiles: DataFrame, comparison: Comparison) -> DataFrame:
    """Compare rows within each tile and return one row per tile and linked ``id``.

    ``least`` is the minimum id of its component within the tile. ``links`` is its link count,
    weighted by each neighbour's ``copies``.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        ids = tile["id"].to_numpy()
        weights = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for src, dst in linked_pairs(tile, comparison):
            np.add.at(link_counts, src, weights[dst])
            np.add.at(link_counts, dst, weights[src])
            roots = _union_components(roots, src, dst)
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return pa.table(
            {"id": ids, "least": min_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return tiles.groupBy(*TILE).applyInArrow(
        summarize_tile, "id bigint, least bigint, links bigint"
    )


def build_link_components(
    duplicates: ExactDuplicates, tile_results: DataFrame
) -> DataFrame:
    """Aggregate tile results into ``n_rows``, ``n_links`` and ``root`` (the component's minimum id) for each ``id``."""
    tile_results = materialize(tile_results)
    link_counts = tile_results.groupBy("id").agg(F.sum("links").alias("links"))
    linked = link_counts.join(
        connected_components(tile_results.select("id", "least")).toDF("id", "root"),
        "id",
        "left",
    )
    classes = duplicates.classes.join(linked, "id", "left").selectExpr(
        "content",
        "copies - 1 + zeroifnull(links) AS n_links",
        "coalesce(root, id) AS root",
    )
    return lookup(
        duplicates.members, classes.where("n_links > 0"), ["content"]
    ).selectExpr(
        "id", "n_rows", "zeroifnull(n_links) AS n_links", "coalesce(root, id) AS root"
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees of each row pair. ``roots`` is fully path-compressed on entry and on return."""
    while len(src):
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        src, dst = np.maximum(src, dst)[is_disjoint], np.minimum(src, dst)[is_disjoint]
        np.minimum.at(roots, src, dst)
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
