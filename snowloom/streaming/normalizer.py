"""Incrementally maintain a snowflake schema from a stream of flat records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowloom.incremental.changes import NULL_KEY_TABLE, VERSION_COLUMN
from snowloom.incremental.warehouse import merge_records
from snowloom.plans.layout import Dimension, Layout
from snowloom.plans.visits import VISITS
from snowloom.sources.scratch import materialize
from snowloom.sources.store import TableStore
from snowloom.streaming.feed import FeedConsumer


class FeedNormalizer(FeedConsumer):
    """Merges each micro-batch into the tables that ``normalize`` wrote to the store, creating them if needed."""

    def __init__(self, store: TableStore, layout: Layout = VISITS) -> None:
        super().__init__(store)
        self.layout = layout

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch idempotently: records that were already merged have no effect."""
        merge_records(self.store, self.layout, materialize(batch, self.spark))

    def result(self) -> DataFrame:
        """Return the fact table, including each row's source ``record_id``."""
        return self.store.read(self.layout.fact.table).select(
            *self.layout.fact.columns, VERSION_COLUMN
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the current members of a dimension."""
        return self.store.read(dimension.table).select(*dimension.columns)

    def records_without_key(self) -> DataFrame:
        """Return the deduplicated records excluded from the fact table because their key is null."""
        return self.store.read(NULL_KEY_TABLE)
