"""Pack documents into fixed-length rows of token ids using best-fit decreasing (Ding et al., 2024).

Only documents longer than a row are split. Segments are placed in descending order of length, each in
the row with the least remaining capacity that fits it. A segment tree over the capacities finds that row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from snowloom.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from snowloom.llm.chunks import sanitize_text
from snowloom.llm.tokens import DocumentPool, Vocabulary, pack_pools

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens int, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)


def pack_best_fit(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    id: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    docs_per_shard: int = 2048,
) -> DataFrame:
    """Return one row per sequence of ``length`` tokens. Each document's tokens, including EOS, are packed exactly once.

    ``input_ids`` and ``position_ids`` are matrix rows of little-endian unsigned integers, each
    ``id_bytes`` wide: 2 if the values fit, otherwise 4. Positions restart at 0 in every segment.
    ``cu_seqlens`` holds cumulative segment lengths from 0 to ``n_tokens``; the rest is padded with the EOS
    id at position 0. ``doc_ids`` and ``doc_starts`` give each segment's source document and token offset.

    Documents are hash-partitioned into shards, so the result is independent of input partitioning.
    A null or empty text yields only the EOS token. Every row is packed, even if its integer id is null or
    duplicated. Ties in segment length are broken by ascending id. Empty input produces no rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts_df = docs_df.select(id, sanitize_text(text)).toDF("id", "text")
    n_shards = max(1, math.ceil(texts_df.count() / docs_per_shard))
    sharded_df = texts_df.withColumn(
        "shard", pmod(xxhash64("id", "text"), lit(n_shards))
    )
    dtype = "<u2" if max(vocabulary.size, length) <= 1 << 16 else "<u4"
    pack_fn = partial(
        _pack_pool, length=length, padding_id=vocabulary.end_id, dtype=dtype
    )
    return pack_pools(sharded_df, n_shards, vocabulary, pack_fn, SEQUENCE_SCHEMA)


def write_sequences(sequences_df: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new directory, as Parquet files whose row groups are matrices, and read them back."""
    sequences_df.write.options(
        **{"compression": "zstd", "parquet.enable.dictionary": "false"}
    ).parquet(path)
    return sequences_df.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids and positions of written sequences as zero-copy matrices for a training loop.

    The third array is ``cu_seqlens`` over the flattened matrix, where a row's padding counts as a segment.
    """
    dtype = f"<u{batch['id_bytes'][0].as_py()}"
    ids = (
        RaggedArray.of_bytes(batch["input_ids"])
        .values.view(dtype)
        .reshape(len(batch), -1)
    )
    positions = (
        RaggedArray.of_bytes(batch["position_ids"])
        .values.view(dtype)
        .reshape(ids.shape)
    )
    bounds = RaggedArray.of_lists(batch["cu_seqlens"])
    return (
        ids,
        positions,
        np.union1d(
            bounds.values + bounds.row_numbers() * ids.shape[1], [ids.size]
        ).astype(np.int32),
    )


def unpack_segments(sequences_df: DataFrame) -> DataFrame:
    """Explode sequences into one row per segment: ``doc_id``, ``start`` offset in the document, and binary ``ids``."""
    return sequences_df.select(
        "*", posexplode("doc_ids").alias("segment", "doc_id")
    ).selectExpr(
        "doc_id",
        "doc_starts[segment] AS start",
        """substring(input_ids, cu_seqlens[segment] * id_bytes + 1,
                     (cu_seqlens[segment + 1] - cu_seqlens[segment]) * id_bytes) AS ids""",
    )


class _CapacitySegmentTree:
    """Index of open rows by remaining capacity. Each node stores the maximum available capacity in its subtree."""

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the row with the smallest capacity that fits ``size``. Return ``(row, capacity)``, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def offer(self, row: int, capacity: int) -> None:
        """Insert a row with the given remaining capacity."""
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit(sizes: Sequence[int], length: int) -> list[tuple[int, int]]:
    """Place segments in the given order using best-fit bin packing, and return each one's ``(row, offset)``."""
    capacity_tree = _CapacitySegmentTree(length)
    n_rows = 0
    placements = []
    for size in sizes:
        row, capacity = capacity_tree.take_tightest(size) or (n_rows, length)
        n_rows = max(n_rows, row + 1)
        placements.append((row, length - capacity))
        capacity_tree.offer(row, capacity - size)
    return placements


def _pack_pool(
    pool: DocumentPool, length: int, padding_id: int, dtype: str
) -> pa.RecordBatch:
    tokens = pool.tokens
    n_segments = -(-tokens.lengths // length)
    doc_indices = np.repeat(np.arange(len(tokens)), n_segments)
    starts = concat_ranges(np.zeros(len(tokens), np.int64), n_segments, length)
    sizes = np.minimum(tokens.lengths[doc_indices] - starts, length)

    size_order = np.argsort(-sizes, kind="stable")
    rows, offsets = np.array(best_fit(sizes[size_order].tolist(), length)).T
    placement_order = np.lexsort((offsets, rows))
    rows = rows[placement_order]
    offsets = offsets[placement_order]
    doc_indices, starts, sizes = (
        values[size_order[placement_order]] for values in (doc_indices, starts, sizes)
    )

    n_rows = rows[-1] + 1
    ids = np.full((n_rows, length), padding_id, dtype)
    positions = np.zeros((n_rows, length), dtype)
    for row, offset, size, source_offset in zip(
        rows, offsets, sizes, tokens.offsets[doc_indices] + starts
    ):
        ids[row, offset : offset + size] = tokens.values[
            source_offset : source_offset + size
        ]
        positions[row, offset : offset + size] = np.arange(size)

    segment_offsets = lengths_to_offsets(np.bincount(rows))
    row_offsets = np.arange(n_rows + 1) * length
    ends = (offsets + sizes).astype(np.int32)
    return pa.record_batch(
        {
            "sequence_id": pool.first_sequence_id + np.arange(n_rows),
            "n_tokens": ends[segment_offsets[1:] - 1],
            "id_bytes": np.full(n_rows, ids.itemsize, np.int32),
            "input_ids": RaggedArray(ids.ravel(), row_offsets).to_binaries(),
            "position_ids": RaggedArray(positions.ravel(), row_offsets).to_binaries(),
            "cu_seqlens": RaggedArray(
                np.insert(ends, segment_offsets[:-1], 0),
                segment_offsets + np.arange(n_rows + 1),
            ).to_lists(),
            "doc_ids": pa.ListArray.from_arrays(
                segment_offsets, pool.ids.take(doc_indices)
            ),
            "doc_starts": RaggedArray(starts, segment_offsets).to_lists(),
        }
    )
