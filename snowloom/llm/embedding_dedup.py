"""Exact near-duplicate detection for embeddings, using int8 quantisation to prune candidate pairs.

A unit vector x is quantised to x', a scale times its int8 codes, with a known error e = |x - x'|. By the
Cauchy-Schwarz inequality, x.y <= x'.y' + (1 + e_x)(1 + e_y) - 1. The first pass multiplies tiles of codes
and prunes every pair whose upper bound is below the threshold. Full vectors are then shuffled only to the
smaller tiles where they still have a candidate pair, and only those pairs are verified in double precision.

There are no false negatives, but the cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from snowloom.llm.arrays import RaggedArray, lengths_to_offsets, to_struct_array
from snowloom.llm.chunks import MEGABYTE, iter_chunks, batch_udf
from snowloom.llm.links import (
    PANEL_ROWS,
    TILE,
    group_exact_duplicates,
    compare_in_tiles,
    replicate_to_tiles,
    build_link_components,
    linked_pairs,
)
from snowloom.operators.joins import lookup, with_group_aggregates
from snowloom.sources.scratch import materialize

MAX_CODE = 127
# Dot products of int8 codes are exact in float32 up to this many dimensions, and in float64 beyond that.
FLOAT32_DIMENSIONS = 2**24 // MAX_CODE**2
# Well above the float32 rounding error introduced when applying scales and error bounds.
ROUNDING_MARGIN = 1e-5
# Memory ratio of a full-precision vector to its int8 codes.
BYTES_PER_DOUBLE = 8


def near_duplicate_vectors(
    df: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    block_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``n_links``, ``component_id`` and ``kept`` per integer id.

    Two vectors are linked if their cosine similarity is at least ``threshold``; identical vectors always are.
    Each connected component is identified by its minimum id, which is the one marked as kept. Vectors that are
    null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of different
    dimensions. Rows with a null id are dropped, and duplicate ids count once, using their smallest valid vector
    in sort order. Other columns are ignored, and empty input returns no rows.

    A tile holds two blocks, each with up to about ``block_bytes`` of codes or full vectors. Codes are shuffled once
    per block, so set it as high as memory allows: a task may need 12 times that amount. It does not affect results.
    """
    vectors = df.select(col(id).cast("long"), vector).toDF("id", "vector")
    # Floats halve the shuffle size, and are losslessly upcast to double before multiplication.
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    exact_groups = group_exact_duplicates(
        vectors.select(
            "id", when(_is_valid_vector("vector"), col("vector")).alias("content")
        )
    )
    quantise_udf = batch_udf(_quantise, "codes binary, scale double, error double")
    quantised = _assign_blocks(
        exact_groups.classes.select("id", quantise_udf("content").alias("q")).select(
            "id", "q.*"
        ),
        block_bytes,
    )
    partner_blocks = sequence("first_block", col("first_block") + col("n_blocks") - 1)
    code_tiles = (
        replicate_to_tiles(quantised, partner_blocks)
        .drop("first_block", "n_blocks")
        .groupBy(*TILE)
    )

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        return _find_candidates(tile.sort_by("block"), threshold)

    candidates = materialize(
        code_tiles.applyInArrow(
            prefilter_tile, "id bigint, block bigint, partners array<bigint>"
        )
    )
    tiles = replicate_to_tiles(
        lookup(candidates, exact_groups.classes, ["id"], how="inner"), "partners"
    ).drop("partners")
    components = build_link_components(
        exact_groups,
        compare_in_tiles(tiles, partial(_exact_comparison, threshold=threshold)),
    )
    is_kept = (col("id") == col("root")).alias("kept")
    return components.select(
        col("id").alias(id), "n_links", col("root").alias("component_id"), is_kept
    )


def _is_valid_vector(vector: str) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _assign_blocks(quantised: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition vectors of the same dimension into their own ``n_blocks`` blocks, starting at ``first_block``.

    Uses the fewest blocks that fit in memory, but enough for two tiles per shuffle partition if there are that many
    panels. Each block is subdivided so that the full vectors of one ``small_block`` also fit in memory.
    """
    n_partitions = int(quantised.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_for_parallelism = least(
        count("*") / PANEL_ROWS, lit(2 * math.sqrt(n_partitions))
    )
    blocks_for_memory = F.sum(octet_length("codes")) / block_bytes
    n_blocks = ceil(greatest(blocks_for_memory, blocks_for_parallelism))
    n_small_blocks = n_blocks * ceil(blocks_for_memory * BYTES_PER_DOUBLE / n_blocks)
    quantised = quantised.withColumn(
        "first_block", shiftleft(octet_length("codes").cast("long"), 32)
    )
    with_counts = with_group_aggregates(
        quantised,
        ["first_block"],
        n_blocks.alias("n_blocks"),
        n_small_blocks.alias("n_small"),
    )

    def hash_to_block(count_col: str) -> Column:
        return col("first_block") + pmod(xxhash64("id"), count_col)

    return with_counts.withColumns(
        {"block": hash_to_block("n_blocks"), "small_block": hash_to_block("n_small")}
    ).drop("n_small")


def _find_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each candidate ``id`` in a quantised tile, its small ``block``, and the small blocks of its ``partners``."""
    small_blocks, block_indices = np.unique(
        tile["small_block"].to_numpy(), return_inverse=True
    )
    partner_mask = np.zeros((len(tile), len(small_blocks)), bool)
    for left, right in linked_pairs(
        tile, partial(_approximate_comparison, threshold=threshold)
    ):
        partner_mask[left, block_indices[right]] = partner_mask[
            right, block_indices[left]
        ] = True
    partner_blocks = RaggedArray(
        small_blocks[np.nonzero(partner_mask)[1]],
        lengths_to_offsets(partner_mask.sum(axis=1)),
    )
    candidates = pa.table(
        {
            "id": tile["id"],
            "block": tile["small_block"],
            "partners": partner_blocks.to_lists(),
        }
    )
    return candidates.filter(partner_blocks.lengths > 0)


def _normalize_vectors(vectors: pa.Array) -> RaggedArray:
    elements = RaggedArray.of_lists(vectors)
    starts = elements.offsets[:-1]
    lengths = elements.lengths
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(elements.values), starts))
    values = np.ldexp(
        elements.values.astype(np.float64, copy=False), -np.repeat(exponents, lengths)
    )
    return RaggedArray(
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths),
        elements.offsets,
    )


def _quantise(vectors: pa.Array) -> pa.Array:
    normalized = _normalize_vectors(vectors)
    scale = (
        np.maximum.reduceat(np.abs(normalized.values), normalized.offsets[:-1])
        / MAX_CODE
    )
    step_sizes = np.repeat(scale, normalized.lengths)
    codes = np.rint(normalized.values / step_sizes)
    error = np.sqrt(
        np.add.reduceat(
            (normalized.values - codes * step_sizes) ** 2, normalized.offsets[:-1]
        )
    )
    return to_struct_array(
        codes=RaggedArray(codes.astype(np.int8), normalized.offsets).to_binaries(),
        scale=scale,
        error=error,
    )


def _approximate_comparison(
    tile: pa.Table, threshold: float
) -> Callable[[slice, slice], np.ndarray]:
    codes = (
        RaggedArray.of_bytes(tile["codes"].combine_chunks())
        .values.view(np.int8)
        .reshape(len(tile), -1)
    )
    scale = tile["scale"].to_numpy().astype(np.float32)
    error_factor = (1 + tile["error"].to_numpy()).astype(np.float32)
    # BLAS has no integer matrix multiplication, so compute the exact integer dot products in floating point.
    dtype = np.float32 if codes.shape[1] <= FLOAT32_DIMENSIONS else np.float64
    cutoff = 1 + threshold - ROUNDING_MARGIN

    def compare(left: slice, right: slice) -> np.ndarray:
        products = codes[left].astype(dtype) @ codes[right].astype(dtype).T
        products *= scale[right]
        # Prune early: most rows miss the cutoff even with their largest dot product and the worst-case error.
        rows = np.flatnonzero(
            products.max(axis=1) * scale[left]
            + error_factor[left] * error_factor[right].max()
            >= cutoff
        )
        is_candidate = np.zeros(products.shape, bool)
        is_candidate[rows] = (
            products[rows] * scale[left][rows, None]
            + np.outer(error_factor[left][rows], error_factor[right])
            >= cutoff
        )
        return is_candidate

    return compare


def _exact_comparison(
    tile: pa.Table, threshold: float
) -> Callable[[slice, slice], np.ndarray]:
    vectors = tile["content"].combine_chunks()
    quantised = pa.concat_arrays(
        [_quantise(chunk) for (chunk,) in iter_chunks([[vectors]])]
    )
    prefilter = _approximate_comparison(
        pa.Table.from_struct_array(quantised), threshold
    )
    normalized = _normalize_vectors(vectors).values.reshape(len(tile), -1)

    def compare(left: slice, right: slice) -> np.ndarray:
        is_linked = prefilter(left, right)
        for row in np.flatnonzero(is_linked.any(axis=1)):
            columns = np.flatnonzero(is_linked[row])
            is_linked[row, columns] = (
                normalized[right][columns] @ normalized[left][row] >= threshold
            )
        return is_linked

    return compare
