"""Remove lines repeated across documents by probing a line index instead of joining on lines.

An index whose line count is within the broadcast limit is broadcast, so documents are rewritten without a shuffle.
A larger index stays distributed: line hashes are shuffled to their shards, and only matches are joined back.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from snowloom.functions.columns import prevent_recomputation
from snowloom.llm.arrays import to_struct_array
from snowloom.llm.chunks import MEGABYTE, iterator_udf, sanitize_text
from snowloom.llm.line_index import (
    IndexShard,
    LineIndex,
    to_hash_pairs,
    distinct_line_hashes,
    hash_lines,
    extract_hash_pairs,
    to_index_doc_id,
)
from snowloom.operators.joins import lookup
from snowloom.sources.scratch import materialize

CLEANED = "text string, n_lines bigint, n_dropped bigint"
CHUNK_BYTES = 4 * MEGABYTE
PROBES_PER_TASK = 1 << 20


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    id: str = "doc_id",
    text: str = "text",
    min_documents: int = 3,
    broadcast_lines: int = 3_000_000,
) -> DataFrame:
    """Drop indexed lines found in at least ``min_documents`` documents, except in the one with the highest integer id.

    Returns every row with its cleaned text, plus ``n_lines`` (the original count) and ``n_dropped``, which
    overwrite existing columns with those names. Lines are split on line feeds. Null or empty text counts as
    one empty line and is returned as an empty string. Every row counts as a document, including duplicates.
    Rows tied for the highest id all keep the line, and null ids sort lowest. ``broadcast_lines`` affects
    only the execution strategy, not the result.
    """
    if min_documents < index.min_documents:
        raise ValueError(
            f"The index only knows lines of at least {index.min_documents} documents"
        )
    key_col, hashes_col, result_col = (f"working_{uuid4().hex}" for _ in range(3))
    if index.n_lines <= broadcast_lines:
        cleaned = _broadcast_dedup_udf(index, min_documents)(
            sanitize_text(text), to_index_doc_id(id)
        )
    else:
        row_key = xxhash64(to_index_doc_id(id), sanitize_text(text))
        texts = docs.select(sanitize_text(text), to_index_doc_id(id), row_key).toDF(
            "text", "holder", "row"
        )
        matches = _probe_shards(texts, index, min_documents)
        docs = lookup(
            docs.withColumn(key_col, row_key),
            matches.toDF(key_col, hashes_col),
            [key_col],
        ).drop(key_col)
        cleaned = _hash_list_dedup_udf(index.min_chars)(sanitize_text(text), hashes_col)
    fields = {text: "text", "n_lines": "n_lines", "n_dropped": "n_dropped"}
    docs = docs.withColumn(result_col, prevent_recomputation(cleaned))
    return docs.withColumns(
        {name: col(result_col)[field] for name, field in fields.items()}
    ).drop(hashes_col, result_col)


def _remove_lines(
    texts: pa.Array,
    min_chars: int,
    should_drop: Callable[[list[bytes], np.ndarray], np.ndarray],
) -> pa.Array:
    """Remove the lines flagged by ``should_drop``, which is called once with all line hashes and their row indices."""
    doc_lines: list[list[bytes | None]] = [
        text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist()
    ]
    hashed_lines = [
        (row, *line)
        for row, lines in enumerate(doc_lines)
        for line in hash_lines(lines, min_chars)
    ]
    rows = np.array([row for row, _, _ in hashed_lines], np.int64)
    drop_indices = np.flatnonzero(
        should_drop([digest for _, _, digest in hashed_lines], rows)
    )
    for idx in drop_indices:
        row, line_idx, _ = hashed_lines[idx]
        doc_lines[row][line_idx] = None
    return to_struct_array(
        text=pa.array(
            [
                b"\n".join(line for line in lines if line is not None)
                for lines in doc_lines
            ],
            pa.string(),
        ),
        n_lines=pa.array(map(len, doc_lines), pa.int64()),
        n_dropped=np.bincount(rows[drop_indices], minlength=len(doc_lines)),
    )


def _broadcast_dedup_udf(index: LineIndex, min_documents: int) -> Callable[..., Column]:
    n_shards = index.n_shards
    min_chars = index.min_chars
    shards = {row["shard"]: row for row in index.shards.toArrow().to_pylist()}
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(shards)

    def deduplicate_lines(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        def should_drop(digests: list[bytes], rows: np.ndarray) -> np.ndarray:
            hashes = to_hash_pairs(digests)
            drop_mask = np.zeros(len(rows), bool)
            shard_ids = hashes[:, 0].view(np.int64) % n_shards
            line_doc_ids = doc_ids.to_numpy()[rows]
            for shard_id, shard_row in broadcast_shards.value.items():
                idx = np.flatnonzero(shard_ids == shard_id)
                drop_mask[idx] = IndexShard.of_row(shard_row).is_surplus(
                    hashes[idx], line_doc_ids[idx], min_documents
                )
            return drop_mask

        return _remove_lines(texts, min_chars, should_drop)

    return iterator_udf(deduplicate_lines, CLEANED, CHUNK_BYTES)


def _hash_list_dedup_udf(min_chars: int) -> Callable[..., Column]:
    def deduplicate_lines(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        to_drop = [set(digests or ()) for digests in duplicate_hashes.to_pylist()]
        return _remove_lines(
            texts,
            min_chars,
            lambda digests, rows: [d in to_drop[row] for d, row in zip(digests, rows)],
        )

    return iterator_udf(deduplicate_lines, CLEANED, CHUNK_BYTES)


def _probe_shards(texts: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Return the line hashes to drop for each affected ``row``. Shards with hot keys are replicated to reduce skew."""
    probes = distinct_line_hashes(texts, index.min_chars).withColumn(
        "shard", pmod("high", lit(index.n_shards))
    )
    probes = materialize(probes)
    replica_counts = materialize(
        probes.groupBy("shard").agg(
            ceil(count("*") / PROBES_PER_TASK).alias("replicas")
        )
    )
    probes = lookup(probes, replica_counts, ["shard"]).withColumn(
        "replica", pmod("row", "replicas")
    )
    replicas = index.shards.join(replica_counts, "shard").withColumn(
        "replica", expr("explode(sequence(0L, replicas - 1))")
    )

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        hashes, drop_mask = extract_hash_pairs(probe_table), np.zeros(
            len(probe_table), bool
        )
        for row in shard_table.to_pylist():
            drop_mask = IndexShard.of_row(row).is_surplus(
                hashes, probe_table["holder"].to_numpy(), min_documents
            )
        digests = pa.array([pair.tobytes() for pair in hashes[drop_mask]], pa.binary())
        return pa.table(
            {"row": probe_table["row"].filter(drop_mask), "digest": digests}
        )

    cogrouped = (
        probes.drop("replicas")
        .groupBy("shard", "replica")
        .cogroup(replicas.groupBy("shard", "replica"))
    )
    return (
        cogrouped.applyInArrow(probe_shard, "row bigint, digest binary")
        .groupBy("row")
        .agg(collect_set("digest"))
    )
