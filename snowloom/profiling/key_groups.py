"""Group a wide table by each of many key columns.

A row-by-row shuffle of a wide string table takes five times the size of its Parquet files for each key
column. Instead, each task serializes the rows for a shard of keys into a Parquet block before the shuffle,
and shards are read one column at a time. Hot keys that are too large for a shard are left to the caller.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, xxhash64

from snowloom.functions.columns import quoted, to_string_array
from snowloom.sources.scratch import input_bytes

# These limits only affect where a key's rows are aggregated. Every row is counted regardless.
ROWS_PER_SHARD = 500_000
INPUT_BYTES_PER_SHARD = 64 * 2**20
MAX_ROWS_PER_KEY = 2_000_000
SAMPLED_ROWS_PER_CROWD = 1000
CHUNK_BYTES = 64 * 2**20
# Above this shard count, blocks would be too small to compress well, so all keys are treated as hot keys.
MAX_SHARDS = 4000

# Dictionary-encodes a shard column: each distinct string gets its own zero-based code, and null becomes -1.
ColumnEncoder = Callable[[str], np.ndarray]


class KeyGroups:
    """Group ``rows`` separately by each column in ``keys``, comparing values as strings and skipping null keys."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = rows, list(keys)
        row_count = rows.count()
        self._shards = math.ceil(
            max(
                1, row_count / ROWS_PER_SHARD, input_bytes(rows) / INPUT_BYTES_PER_SHARD
            )
        )
        if self._shards > MAX_SHARDS:
            self._is_crowded = dict.fromkeys(keys, "true")
        else:
            self._is_crowded = (
                self._find_crowds() if row_count > MAX_ROWS_PER_KEY else {}
            )

    def crowded_rows(self, *columns: Column) -> DataFrame | None:
        """Return each row's ``columns`` once per hot ``key`` it contains, or None if there are no hot keys.

        ``determinant`` is the index of the key column.
        """
        if not self._is_crowded:
            return None
        key_exprs = (
            f"if({self._is_crowded.get(key, 'false')}, string({quoted(key)}), NULL)"
            for key in self._keys
        )
        exploded_keys = expr(
            f"posexplode(array({', '.join(key_exprs)})) AS (determinant, key)"
        )
        return self._rows.select(exploded_keys, *columns).where("key IS NOT NULL")

    def summarize(
        self,
        columns: Sequence[str],
        summary_fn: Callable[[str, ColumnEncoder], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``summary_fn`` to every shard and add the index of its key column as ``determinant``.

        ``summary_fn`` receives the key column's name and an encoder for that column and ``columns``.
        Except for hot keys, all rows for a given key are in exactly one shard.
        """
        keys, num_shards = self._keys, self._shards
        fields = {
            name: f"text_{index}"
            for index, name in enumerate(dict.fromkeys([*keys, *columns]))
        }
        cast_exprs = [
            f"binary(string({quoted(name)})) AS {field}"
            for name, field in fields.items()
        ]
        hash_exprs = [
            f"if({quoted(key)} IS NULL OR {self._is_crowded.get(key, 'false')}, -1, "
            f"shiftrightunsigned({_key_hash(key)}, 1)) AS hash_{key_index}"
            for key_index, key in enumerate(keys)
        ]

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_batches(batches):
                for key_index in range(len(keys)):
                    key_hashes = chunk[f"hash_{key_index}"].to_numpy()
                    for shard, block in _blocks(
                        chunk.select(list(fields.values())), key_hashes, num_shards
                    ):
                        yield pa.record_batch(
                            {
                                "determinant": [key_index],
                                "shard": [shard],
                                "block": [block],
                            }
                        )
            pa.default_memory_pool().release_unused()

        def summarize_shard(group: pa.Table) -> pa.Table:
            key_index = group["determinant"][0].as_py()
            blocks = [
                pq.ParquetFile(pa.BufferReader(block.as_buffer()))
                for block in group["block"]
            ]
            stats = summary_fn(
                keys[key_index], lambda name: _dictionary_encode(blocks, fields[name])
            )
            return stats.add_column(
                0,
                "determinant",
                pa.repeat(pa.scalar(key_index, pa.int32()), len(stats)),
            )

        return (
            self._rows.selectExpr(*cast_exprs, *hash_exprs)
            .where(lit(num_shards <= MAX_SHARDS))
            .mapInArrow(
                partition_batches, "determinant bigint, shard bigint, block binary"
            )
            .repartition(
                max(1, len(keys) * num_shards if num_shards <= MAX_SHARDS else 1),
                "determinant",
                "shard",
            )
            .groupBy("determinant", "shard")
            .applyInArrow(summarize_shard, f"determinant int, {schema}")
        )

    def _find_crowds(self) -> dict[str, str]:
        """Detect hot keys from a sample and return a SQL predicate matching them for each affected key column."""
        hot_keys_df = (
            self._rows.select(to_string_array(self._keys).alias("keys"))
            .sample(min(1.0, SAMPLED_ROWS_PER_CROWD / MAX_ROWS_PER_KEY), seed=0)
            .selectExpr("posexplode(keys) AS (place, key)")
            .where("key IS NOT NULL")
            .groupBy("place", xxhash64("key").alias("hash"))
            .count()
            .where(col("count") > min(SAMPLED_ROWS_PER_CROWD, MAX_ROWS_PER_KEY))
            .groupBy("place")
            .agg(collect_list("hash"))
        )
        hash_literals = {
            self._keys[index]: ", ".join(f"{value}L" for value in hashes)
            for index, hashes in hot_keys_df.collect()
        }
        return {
            key: f"{_key_hash(key)} IN ({hashes})"
            for key, hashes in hash_literals.items()
        }


def _key_hash(key: str) -> str:
    return f"xxhash64(string({quoted(key)}))"


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            buffer = [pa.concat_batches(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer.pop()


def _blocks(
    chunk: pa.RecordBatch, key_hashes: np.ndarray, shards: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a Parquet block per shard, skipping rows with a negative hash. Clustering by key improves compression."""
    row_indices = np.flatnonzero(key_hashes >= 0)
    row_indices = row_indices[
        np.lexsort((key_hashes[row_indices], key_hashes[row_indices] % shards))
    ]
    shard_ids, offsets = np.unique(key_hashes[row_indices] % shards, return_index=True)
    encodings = None
    for shard, shard_row_indices in zip(
        shard_ids.tolist(), np.split(row_indices, offsets[1:])
    ):
        table = pa.table(chunk.take(shard_row_indices))
        block = pa.BufferOutputStream()
        encodings = encodings or _get_encoding_options(table)
        pq.write_table(
            table,
            block,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
            **encodings,
        )
        yield shard, block.getvalue().to_pybytes()


def _get_encoding_options(table: pa.Table) -> dict[str, Any]:
    """Choose Parquet writer options from a representative table. Dictionary encoding only helps when values repeat."""
    dict_columns = [
        name
        for name in table.column_names
        if 2 * len(table[name].unique()) < len(table[name].drop_null())
    ]
    column_encodings = {
        name: "DELTA_LENGTH_BYTE_ARRAY"
        for name in table.column_names
        if name not in dict_columns
    }
    return {"use_dictionary": dict_columns, "column_encoding": column_encodings}


def _dictionary_encode(blocks: Sequence[pq.ParquetFile], field: str) -> np.ndarray:
    values = pa.concat_tables(
        block.read([field], use_threads=False) for block in blocks
    )[field]
    codes = values.cast(pa.large_binary()).combine_chunks().dictionary_encode().indices
    return codes.fill_null(-1).to_numpy().astype(np.int64)
