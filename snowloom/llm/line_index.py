"""Sharded index of lines repeated across documents. Each shard is a minimal perfect hash over three compact arrays.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. Only the key's
128-bit hash is shuffled. The index stores 20.5 bytes per line, including a 64-bit fingerprint from that
hash to reject unindexed lines, the line's document frequency, and the highest id among those documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod

from snowloom.llm.chunks import iter_chunks, sanitize_text
from snowloom.llm.perfect_hash import PerfectHash
from snowloom.sources.scratch import materialize

LINES_PER_SHARD = 1 << 16
MAX_COUNT = 2**32 - 1
NO_ID = -(2**63)
SHARD_SCHEMA = "shard long, level_words array<long>, words binary, fingerprints binary, counts binary, keepers binary"


@dataclass(frozen=True)
class LineIndex:
    """A line index and its build parameters. ``shards`` has one row per non-empty shard."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int
    min_documents: int


@dataclass(frozen=True)
class IndexShard:
    """A deserialized index shard, ready for lookups."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of_row(cls, row: dict[str, Any]) -> IndexShard:
        """Load a shard from a stored row, using array views over its buffers."""
        return cls(
            PerfectHash.of_bits(np.frombuffer(row["words"], "<u8"), row["level_words"]),
            np.frombuffer(row["fingerprints"], "<u8"),
            np.frombuffer(row["counts"], "<u4"),
            np.frombuffer(row["keepers"], "<i8"),
        )

    def is_surplus(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines found in at least ``min_documents`` documents, except in the document that retains each line."""
        slots = self.perfect_hash.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def to_index_doc_id(id: str) -> Column:
    """Cast a document id to long for the index, mapping null to the lowest possible value."""
    return coalesce(F.col(id).cast("long"), lit(NO_ID))


def hash_lines(lines: list[bytes], min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Yield the position and key hash of each line whose key has at least ``min_chars`` code points."""
    for line_idx, line in enumerate(lines):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
            yield line_idx, xxhash.xxh3_128_digest(key.lower())


def to_hash_pairs(hashes: list[bytes]) -> np.ndarray:
    """Convert hashes to uint64 pairs: ``high`` selects the shard and ``low`` is the fingerprint."""
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


def extract_hash_pairs(table: pa.Table) -> np.ndarray:
    """Return the ``high`` and ``low`` columns as an array of uint64 pairs."""
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def distinct_line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    """Explode the text in the first column into one row per distinct line key, hashed as ``high`` and ``low``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, *other_cols in iter_chunks(batch.columns for batch in batches):
            doc_lines = (
                text.split(b"\n") for text in chunk.cast(pa.binary()).to_pylist()
            )
            doc_hashes = [
                {digest for _, digest in hash_lines(lines, min_chars)}
                for lines in doc_lines
            ]
            high, low = (
                to_hash_pairs(
                    [digest for digests in doc_hashes for digest in sorted(digests)]
                )
                .view(np.int64)
                .T
            )
            rows = np.repeat(
                np.arange(len(chunk)), [len(digests) for digests in doc_hashes]
            )
            yield pa.record_batch(
                [
                    pa.array(high),
                    pa.array(low),
                    *(col.take(rows) for col in other_cols),
                ],
                col_names,
            )

    col_names = ["high", "low", *texts.columns[1:]]
    return texts.mapInArrow(
        hash_partition, ", ".join(f"{name} bigint" for name in col_names)
    )


def build_line_index(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_documents: int = 2,
) -> LineIndex:
    """Index the line keys that have at least ``min_chars`` characters and occur in at least ``min_documents`` rows."""
    hashes = distinct_line_hashes(
        docs.select(sanitize_text(text), to_index_doc_id(id)).toDF("text", "holder"),
        min_chars,
    )
    doc_counts = hashes.groupBy("high", "low").agg(
        count("*").alias("count"), F.max("holder").alias("keeper")
    )
    lines = materialize(doc_counts.where(F.col("count") >= min_documents))
    n_lines = lines.count()
    n_shards = n_lines // LINES_PER_SHARD + 1
    sharded = lines.withColumn("shard", pmod("high", lit(n_shards)))
    shards = materialize(
        sharded.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA)
    )
    return LineIndex(shards, n_shards, n_lines, min_chars, min_documents)


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = extract_hash_pairs(lines)
    counts = lines["count"].to_numpy()
    perfect_hash = PerfectHash.of_keys(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": hashes[slot_order, 1].astype("<u8").tobytes(),
        "counts": np.minimum(counts[slot_order], MAX_COUNT).astype("<u4").tobytes(),
        "keepers": lines["keeper"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])
