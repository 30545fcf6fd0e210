"""Run vectorized functions on Spark columns in chunks, so task memory doesn't scale with batch size.

Rows are never split across chunks, so working memory is a small multiple of the chunk size plus the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

MEGABYTE = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Normalize text input for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise hold it indefinitely."""
    pa.default_memory_pool().release_unused()
    # The system pool shares its allocator with NumPy.
    pa.system_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[Sequence[pa.Array]], chunk_size: int = MEGABYTE
) -> Iterator[list[pa.Array]]:
    """Split batches of columns into chunks whose first column holds about ``chunk_size`` bytes or list elements."""
    for columns in batches:
        is_list = pa.types.is_nested(columns[0].type)
        lengths = pc.fill_null(
            (pc.list_value_length if is_list else pc.binary_length)(columns[0]), 0
        ).to_numpy()
        _, starts, counts = np.unique(
            np.cumsum(lengths) // chunk_size, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            yield [column.slice(start, count) for column in columns]


def batch_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = MEGABYTE
) -> Callable[..., Column]:
    """Create a chunked scalar Arrow UDF for small outputs. Spark runs several of these in one Python worker."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(*chunk) for chunk in iter_chunks([columns], chunk_size)]
        )
        release_memory()
        return results

    return arrow_udf(process_batch, return_type)


def iterator_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = MEGABYTE
) -> Callable[..., Column]:
    """Create an iterator Arrow UDF that streams results chunk by chunk, for outputs as large as the input."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            (batch if isinstance(batch, tuple) else (batch,) for batch in batches),
            chunk_size,
        ):
            yield func(*chunk)

    return arrow_udf(process_batches, return_type)
