"""The streaming source for the feed, plus the base class and sinks shared by its consumers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pandas_udf
from pyspark.sql.streaming import StreamingQuery

from snowloom.operators.survivors import latest_per_key
from snowloom.sources.merged import MergedTable
from snowloom.sources.scratch import materialize, scratch_scope
from snowloom.sources.store import TableStore
from snowloom.sources.tables import FEED_SCHEMA, with_visit_date

FILES_PER_BATCH = 1000

_SETTINGS_LOCK = Lock()


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first, and add ``visit_date``."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return with_visit_date(reader.parquet(folder))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``record_id``, however late duplicates arrive. State holds one ID per record.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated record would cause skew. Each
    task therefore first drops duplicates within each Arrow batch; only the IDs are sent to Python.
    """

    @pandas_udf("boolean")
    def is_local_duplicate(ids: pd.Series) -> pd.Series:
        return ids.duplicated()

    return feed.where(
        ~is_local_duplicate.asNondeterministic()("record_id")
    ).dropDuplicates(["record_id"])


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count while a starting query copies the session config."""
    with _SETTINGS_LOCK:
        original_count = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", count)
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_count)


class FeedConsumer(ABC):
    """Base class for a streaming query that maintains tables in a store as their only writer."""

    output_mode = "append"

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.spark = store.spark

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent, as a restart may replay the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the main output table as of the last completed batch."""

    def start(
        self,
        feed: DataFrame,
        interval: str | None = None,
        state_stores: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted.

        ``state_stores`` is the number of state store partitions. Every batch commits each of them, so one per
        core is best. The number is fixed on the first start and defaults to the session's shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Tables rebuilt by a new normalization run contain no feed records, so each run gets a fresh checkpoint.
        checkpoint = f"checkpoint_{self.store.run}" if self.store.run else "checkpoint"
        writer = (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.store.folder.child(checkpoint))
            .trigger(**trigger)
            .foreachBatch(self._apply_in_scope)
        )
        with (
            _override_shuffle_partitions(feed.sparkSession, state_stores)
            if state_stores
            else nullcontext()
        ):
            return writer.start()

    def catch_up(self, feed: DataFrame, state_stores: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the ``result``."""
        self.start(feed, state_stores=state_stores).awaitTermination()
        return self.result()

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)


def upsert_batch(
    table: MergedTable, batch: DataFrame, key_columns: Sequence[str], batch_id: int
) -> None:
    """Upsert a micro-batch into the table, keeping the row with the highest ``batch_id`` for each key."""
    batch = materialize(
        batch.withColumn("batch_id", lit(batch_id).cast("bigint")), table.store.spark
    )
    table.merge(
        batch, lambda versions: latest_per_key(versions, key_columns, "batch_id")
    )


def append_batch(store: TableStore, name: str, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently. Each batch has its own partition, which a replay overwrites."""
    batch = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
    if store.is_finished(name):
        store.write_partitions(name, batch, "batch_id")
    else:
        store.write(name, batch, ["batch_id"])
