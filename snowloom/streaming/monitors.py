"""Streaming aggregations for patient activity status and feed data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, expr, lit, trunc, when

from snowloom.functions.times import MICROS_PER_HOUR, as_utc, micros_between
from snowloom.operators.status import get_activity_by_key
from snowloom.plans.visits import PATIENT_STATUS
from snowloom.sources.merged import BucketedTable, MergedTable
from snowloom.sources.store import TableStore
from snowloom.streaming.feed import FeedConsumer, upsert_batch


class PatientStatusTracker(FeedConsumer):
    """Maintains each patient's last visit and activity status, seeded from ``historical_visits``."""

    output_mode = "update"

    def __init__(self, store: TableStore, historical_visits: DataFrame) -> None:
        super().__init__(store)
        self._earlier_visits = historical_visits

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Aggregate the feed, seeding the first batch with each patient's latest historical visit."""
        if not self.store.is_finished("EarlierVisits"):
            latest_visits = self._earlier_visits.groupBy("patient_id").agg(
                F.max("visit_date").alias("visit_date")
            )
            self.store.write("EarlierVisits", latest_visits)
        seed_stream = self.store.read_stream("EarlierVisits")
        visits = (
            feed.select(*seed_stream.columns)
            .union(seed_stream)
            .where("patient_id IS NOT NULL")
        )
        return get_activity_by_key(visits, "patient_id", PATIENT_STATUS, "last_visit")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the status of each patient in the batch."""
        upsert_batch(
            BucketedTable(self.store, "PatientStatus", "patient_id"),
            batch,
            ["patient_id"],
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return each patient's last visit and status."""
        return self.store.read("PatientStatus").drop("batch_id", "bucket")


class FeedQualityMonitor(FeedConsumer):
    """Counts records, redeliveries, missing IDs, missing or invalid timestamps and late visits per export day.

    Each metric is tracked as a bitmap with one bit per record, in blocks of 64 consecutive IDs. Duplicates
    set the same bit, so the counts are exact, and rows are partially aggregated before the shuffle.
    """

    output_mode = "update"

    def __init__(self, store: TableStore, late_after_hours: int = 7 * 24) -> None:
        super().__init__(store)
        self._counted_if = {
            "records": lit(True),
            "missing_ids": expr("visit_id IS NULL OR patient_id IS NULL"),
            "untimed_records": expr("visit_date IS NULL"),
            "late_records": micros_between("visit_date", as_utc("exported_at"))
            > late_after_hours * MICROS_PER_HOUR,
        }

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Count deliveries and each metric's distinct records per export day and ID block."""
        bit_mask = expr("shiftleft(1L, int(record_id & 63))")
        counts = (
            bit_count(bit_or(when(condition, bit_mask).otherwise(0))).alias(name)
            for name, condition in self._counted_if.items()
        )
        group_keys = expr("date(exported_at) AS export_day"), expr(
            "shiftright(record_id, 6) AS block"
        )
        return feed.groupBy(*group_keys).agg(count("*").alias("deliveries"), *counts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the counts for the ID blocks updated by the batch."""
        metrics_table = MergedTable(
            self.store, "FeedQuality", "export_month", trunc("export_day", "month")
        )
        upsert_batch(metrics_table, batch, ["export_day", "block"], batch_id)

    def result(self) -> DataFrame:
        """Return the data quality metrics for each export day."""
        record_count, *issue_counts = (
            F.sum(name).alias(name) for name in self._counted_if
        )
        redeliveries = expr("sum(deliveries - records) AS redeliveries")
        return (
            self.store.read("FeedQuality")
            .groupBy("export_day")
            .agg(record_count, redeliveries, *issue_counts)
        )
