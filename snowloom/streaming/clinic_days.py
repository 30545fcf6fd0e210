"""Count visits and distinct patients per clinic and day, handling corrections that reassign visits.

Streaming aggregations don't support retractions, so keyed state tracks each visit's group key (the
``place`` column): its clinic, day and patient. A newer record emits +1 for its group and -1 for the
previous one. A running visit count per group detects when a patient is added to or removed from a
clinic day. Each micro-batch therefore reads only the state for its own keys and the counts for the
affected months, without rescanning historical visits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    current_timestamp,
    explode,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    trunc,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snowloom.functions.times import utc_date
from snowloom.sources.merged import MergedTable
from snowloom.sources.scratch import materialize
from snowloom.streaming.feed import FeedConsumer

_GROUP_KEY_SCHEMA = "clinic_name string, visit_day date, patient_id string"


class ClinicDayCounter(FeedConsumer):
    """Maintains ``DailyClinicVisits``, counting each visit according to its latest record."""

    output_mode = "update"

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Sum visit deltas per group, both for this batch (``batch_time`` set) and cumulatively (null)."""
        group_key = to_json(
            struct(
                "clinic_name", utc_date("visit_date").alias("visit_day"), "patient_id"
            )
        )
        records = feed.where("visit_id IS NOT NULL").select(
            "visit_id", "record_id", group_key.alias("place")
        )
        deltas = _compute_visit_deltas(records).withColumn(
            "batch_time", explode(array(current_timestamp(), lit(None)))
        )
        return deltas.groupBy("place", "batch_time").agg(
            F.sum("visits").alias("visits")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add the deltas to the daily clinic counts, unless the batch was already applied before a restart."""
        deltas = (
            _with_patient_deltas(batch)
            .withColumn("place", from_json("place", _GROUP_KEY_SCHEMA))
            .groupBy("place.clinic_name", "place.visit_day")
            .agg(
                F.sum("visits").alias("visits"),
                expr("sum(nvl2(place.patient_id, patients, 0)) AS patients"),
            )
        )
        deltas = materialize(deltas, self.spark)
        counts_table = MergedTable(
            self.store, "DailyClinicVisits", "visit_month", trunc("visit_day", "month")
        )
        if not counts_table.exists():
            counts_table.replace(deltas, batch_id=batch_id)
        elif counts_table.notes["batch_id"] < batch_id:
            existing = counts_table.read(counts_table.partitions_of(deltas))
            totals = (
                existing.union(deltas)
                .groupBy("clinic_name", "visit_day")
                .sum()
                .toDF(*deltas.columns)
            )
            counts_table.rewrite(
                totals.where("visits > 0"), vacated=deltas, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        """Return the counts for each clinic and day with at least one visit."""
        return self.store.read("DailyClinicVisits").drop("visit_month")


def _compute_visit_deltas(records: DataFrame) -> DataFrame:
    """Emit +1 for a visit's new group and -1 for its previous one when a record is newer than the stored state."""

    def deduplicate_locally(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Deduplicate before the shuffle to avoid skew when one visit has many records.
        return (
            pdf.sort_values("record_id").drop_duplicates("visit_id", keep="last")
            for pdf in pdfs
        )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        record_id, group_key = max(
            pair for pdf in pdfs for pair in zip(pdf["record_id"], pdf["place"])
        )
        if not state.exists or state.get[0] < record_id:
            deltas = (
                [(group_key, 1), (state.get[1], -1)]
                if state.exists
                else [(group_key, 1)]
            )
            state.update((record_id, group_key))
            yield pd.DataFrame(deltas, columns=["place", "visits"])

    by_visit = records.mapInPandas(deduplicate_locally, records.schema).groupBy(
        "visit_id"
    )
    output_schema = "place string, visits bigint"
    state_schema = "record_id bigint, place string"
    return by_visit.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _with_patient_deltas(visit_sums: DataFrame) -> DataFrame:
    """Compute each group's ``visits`` delta and its ``patients`` delta: +1 on its first visit, -1 when none remain."""
    group_counts = visit_sums.groupBy("place").agg(
        expr("sum(visits) FILTER (WHERE batch_time IS NOT NULL) AS visits"),
        expr("sum(visits) FILTER (WHERE batch_time IS NULL) AS total"),
    )
    return group_counts.withColumn(
        "patients", expr("int(total > 0) - int(total - visits > 0)")
    )
