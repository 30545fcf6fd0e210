"""Fixed-size, mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, spark_partition_id, when, xxhash64

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%, so 5% is six standard errors.
LOG2_REGISTERS = 14

MERGE_SALT_BUCKETS = 1000


def merge_salt() -> Column:
    """Return the salt for a first-stage merge, so that no single task receives a sketch from every scan task."""
    return spark_partition_id() % MERGE_SALT_BUCKETS


def distinct_sketch(columns: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate the distinct combinations of ``columns`` in rows matching ``where`` into a HyperLogLog sketch.

    The values are hashed first, because the sketch itself would skip nulls and empty strings.
    """
    hashed = xxhash64(*columns)
    return hll_sketch_agg(
        hashed if where is None else when(where, hashed), LOG2_REGISTERS
    )
