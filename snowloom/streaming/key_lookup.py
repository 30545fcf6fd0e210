"""Look up surrogate keys for streaming records in static dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snowloom.functions.columns import all_not_null
from snowloom.operators.dimensions import deduplicate_members
from snowloom.operators.facts import DimensionTables, with_generated_keys
from snowloom.parallel import map_concurrently, run_concurrently
from snowloom.plans.visits import GENERATED_KEYS, VISITS
from snowloom.sources.scratch import materialize
from snowloom.sources.store import TableStore
from snowloom.sources.tables import FEED_SCHEMA
from snowloom.streaming.feed import FeedConsumer, append_batch, deduplicate_feed


class KeyResolver(FeedConsumer):
    """Appends each record once with its five surrogate keys, and saves records with failed lookups for retry."""

    def __init__(self, store: TableStore, tables: DimensionTables) -> None:
        super().__init__(store)
        self._tables = map_concurrently(
            self.spark,
            lambda dim: materialize(deduplicate_members(tables[dim], dim)),
            tables,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Deduplicate redelivered records."""
        return deduplicate_feed(feed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Look up surrogate keys and append to ``ResolvedRecords`` and ``RecordsToRetry``."""
        miss_count = sum(
            (all_not_null(dim.attributes) & col(dim.key).isNull()).cast("int")
            for dim in self._tables
        )
        records = materialize(batch, self.spark)
        with_keys = with_generated_keys(records, VISITS, self._tables).withColumn(
            "unknown_members", miss_count
        )
        resolved = with_keys.select(
            "record_id", "visit_id", *GENERATED_KEYS, "unknown_members"
        )
        to_retry = with_keys.where("unknown_members > 0").selectExpr(*FEED_SCHEMA.names)
        run_concurrently(
            self.spark,
            lambda: append_batch(self.store, "ResolvedRecords", resolved, batch_id),
            lambda: append_batch(self.store, "RecordsToRetry", to_retry, batch_id),
        )

    def result(self) -> DataFrame:
        """Return each record with its surrogate keys and its number of failed dimension lookups."""
        return self.store.read("ResolvedRecords").drop("batch_id")

    def records_to_retry(self) -> DataFrame:
        """Return the full records with failed lookups, to replay once the dimensions contain the missing members."""
        return self.store.read("RecordsToRetry").drop("batch_id")
