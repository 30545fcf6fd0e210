"""Filter documents by id and split sorted ids into ranges, without shuffling more text than necessary."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    get,
    lit,
    split,
    when,
    xxhash64,
)

from snowloom.sources.scratch import materialize

MAX_BROADCAST_IDS = 500_000
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 16


def id_filter(ids: DataFrame) -> DataFrame:
    """Materialize bigint ids for a semi or anti join, broadcasting small sets to avoid shuffling text."""
    ids = materialize(ids)
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def partition_shards_round_robin(
    rows: DataFrame, shard: str, n_shards: int
) -> DataFrame:
    """Assign zero-based int shard ids to partitions round-robin, avoiding the skew of hash collisions."""
    return rows.repartitionById(
        min(n_shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        shard,
    )


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges, each identified by its index and starting at an existing id.

    Unlike Spark's range partitioning, the boundaries depend only on the ids, so they are deterministic across runs.
    """

    starts: tuple[int, ...]

    @classmethod
    def of(cls, rows: DataFrame, id: str, rows_per_range: int) -> IdRanges:
        """Build ranges of about ``rows_per_range`` rows, or larger ones if there would be over ``MAX_RANGES``."""
        ids = rows.select(col(id).cast("long").alias("id")).where("id IS NOT NULL")
        n_rows, min_id = ids.agg(count("*"), F.min("id")).first()
        step = math.ceil(max(rows_per_range, n_rows / MAX_RANGES) / SAMPLES_PER_RANGE)
        sample = (
            ids.where(xxhash64("id") % step == 0)
            .distinct()
            .toArrow()
            .sort_by("id")["id"]
            .to_numpy()
        )
        return cls(
            (min_id or 0, *sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE].tolist())
        )

    def __len__(self) -> int:
        return len(self.starts)

    def start_of(self, index: Column) -> Column:
        """Return the first id of the range at ``index``, or null if the index is out of bounds."""
        return get(
            split(lit(",".join(map(str, self.starts))), ",").cast("array<bigint>"),
            index,
        )

    def number_of(self, id: Column) -> Column:
        """Find the index of the range containing ``id`` by binary search."""

        def advance(index: Column, step: Column) -> Column:
            return when(self.start_of(index + step) <= id, index + step).otherwise(
                index
            )

        return aggregate(
            lit([1 << bit for bit in reversed(range(len(self).bit_length()))]),
            lit(0),
            advance,
        )
