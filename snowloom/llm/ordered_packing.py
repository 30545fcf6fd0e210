"""Pack documents into context windows, preserving their order and choosing the lowest-cost split points.

Dynamic programming selects the splits that minimize total padding plus a penalty for each split inside
a document. A window's padding is linear in its start and end positions, so the best start for each end
is a sliding-window minimum, which a monotonic queue provides in amortized constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from snowloom.llm.arrays import RaggedArray, concat_ranges
from snowloom.llm.chunks import sanitize_text
from snowloom.llm.ids import IdRanges
from snowloom.llm.tokens import DocumentPool, Vocabulary, pack_pools

PIECE_SCHEMA = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class WindowConfig:
    """Context window length and split penalties, measured in padding tokens. Splits between documents have no penalty.

    A sentence is split only if it is longer than the window or than ``truncation_penalty``, below which
    padding is cheaper. Such sentences get a candidate split every ``truncation_step`` tokens.
    """

    length: int = 2048
    sentence_penalty: int = 16
    truncation_penalty: int = 96
    truncation_step: int = 8

    def __post_init__(self) -> None:
        if min(self.length, self.truncation_step) < 1:
            raise ValueError("length and truncation_step must be at least 1")


def pack_in_order(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id: str = "doc_id",
    text: str = "text",
    windows: WindowConfig = WindowConfig(),
    docs_per_shard: int = 2048,
) -> DataFrame:
    """Pack documents in order and return one row per piece. Every token, including EOS, is in exactly one piece.

    Each row has the document's id and ``doc_tokens``, the piece's ``start`` in the document and ``length``,
    its ``sequence_id`` and ``offset`` in that window, and its token ``ids`` as little-endian uint32.
    Sorting by sequence and offset gives the documents in order of their integer ids.

    Id ranges are packed in parallel, each with its own final window, so sequence ids increase but have
    gaps between ranges. The result is independent of input partitioning. Null or empty text produces only
    the EOS token. Rows sharing an id are all packed, ordered by text, and rows with a null id go at the
    start of a range chosen by hash. Other columns are ignored, and empty input returns no rows.
    """
    df = docs.select(id, sanitize_text(text)).toDF("id", "text")
    ranges = IdRanges.of(df, "id", docs_per_shard)
    fallback_shard = pmod(xxhash64("text"), lit(len(ranges)))
    sharded = df.withColumn(
        "shard",
        when(isnull("id"), fallback_shard).otherwise(ranges.number_of(col("id"))),
    )
    pieces = pack_pools(
        sharded,
        len(ranges),
        vocabulary,
        partial(_pack_pool, windows=windows),
        PIECE_SCHEMA,
    )
    return pieces.withColumnRenamed("id", id)


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the split positions that minimize padding plus penalties, always including the first and last.

    ``positions`` must be ascending, with consecutive values at most ``length`` apart. Ties go to later splits.
    """
    # A window from i to j costs length - positions[j] + positions[i], so starts are ranked by cost + position.
    starts = deque([(positions[0], 0)])
    predecessors = [0] * len(positions)
    for end in range(1, len(positions)):
        while positions[starts[0][1]] < positions[end] - length:
            starts.popleft()
        score, predecessors[end] = starts[0]
        score += length + penalties[end]
        while starts and starts[-1][0] >= score:
            starts.pop()
        starts.append((score, end))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _find_candidate_splits(
    pool: DocumentPool, windows: WindowConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate split positions in a pool and the penalty for each."""
    bounds = np.union1d(pool.tokens.offsets, pool.sentence_ends)
    step = min(windows.truncation_step, windows.length)
    sizes = np.diff(bounds)
    is_long = sizes > min(windows.truncation_penalty, windows.length)
    truncations = concat_ranges(
        bounds[:-1][is_long] + step, (sizes[is_long] - 1) // step, step
    )
    positions = np.sort(np.concatenate([bounds, truncations]))
    penalties = np.full(len(positions), windows.sentence_penalty)
    penalties[np.searchsorted(positions, truncations)] = windows.truncation_penalty
    penalties[np.searchsorted(positions, pool.tokens.offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_pool(pool: DocumentPool, windows: WindowConfig) -> pa.RecordBatch:
    tokens = pool.tokens
    splits = np.array(
        find_optimal_splits(*_find_candidate_splits(pool, windows), windows.length)
    )
    pieces = RaggedArray(
        tokens.values.astype("<u4"), np.union1d(tokens.offsets, splits)
    )
    piece_starts = pieces.offsets[:-1]
    doc_idx, seq_idx = (
        np.searchsorted(bounds, piece_starts, side="right") - 1
        for bounds in (tokens.offsets, splits)
    )
    return pa.record_batch(
        {
            "id": pool.ids.take(doc_idx),
            "start": piece_starts - tokens.offsets[doc_idx],
            "length": pieces.lengths,
            "doc_tokens": tokens.lengths[doc_idx],
            "sequence_id": pool.first_sequence_id + seq_idx,
            "offset": piece_starts - splits[seq_idx],
            "ids": pieces.to_binaries(),
        }
    )
