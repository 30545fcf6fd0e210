"""Streaming tests on a synthetic feed with late and duplicate records, including a query failure and restart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from snowloom import VISITS, Snowflake, TableStore
from snowloom.incremental.warehouse import merge_records
from snowloom.plans.visits import FLAT_COLUMNS, PATIENT
from snowloom.sources.store import UnfinishedTableError
from snowloom.sources.tables import read_stored_dimensions
from snowloom.streaming.clinic_days import ClinicDayCounter
from snowloom.streaming.feed import FeedConsumer, read_feed_stream
from snowloom.streaming.key_lookup import KeyResolver
from snowloom.streaming.monitors import FeedQualityMonitor, PatientStatusTracker
from snowloom.streaming.normalizer import FeedNormalizer
from tests.dirty_tables import Record, generate_dirty_feed, generate_dirty_visits
from tests.support import in_order, create_input_df, rows_of, write_table

DELIVERIES = generate_dirty_feed(150, seed=11)
RECORDS = sorted(
    {record["record_id"]: record for record in DELIVERIES}.values(),
    key=lambda r: r["record_id"],
)


@pytest.fixture
def consume(spark, tmp_path, monkeypatch) -> Callable[..., FeedConsumer]:
    """Run a consumer class over three micro-batches. The second fails after the write but before the commit."""

    def run_consumer(consumer_cls: type[FeedConsumer], *consumer_args) -> FeedConsumer:
        def write_and_process_batch(batch_index: int) -> FeedConsumer:
            write_table(
                tmp_path / "feed" / f"{batch_index}.parquet",
                "visit_feed",
                DELIVERIES[batch_index::3],
            )
            consumer = consumer_cls(TableStore(spark, tmp_path / "out"), *consumer_args)
            consumer.catch_up(
                read_feed_stream(spark, str(tmp_path / "feed"), files_per_batch=1)
            )
            return consumer

        def apply_and_fail(*args, original_apply=consumer_cls.apply):
            original_apply(*args)
            raise ConnectionError("lost before the commit")

        write_and_process_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before the commit"
        ):
            patch.setattr(consumer_cls, "apply", apply_and_fail)
            write_and_process_batch(1)
        return write_and_process_batch(2)

    return run_consumer


def parse_event_time(record: Record) -> datetime | None:
    try:
        event_time = datetime.fromisoformat((record["visit_datetime"] or "").strip())
    except ValueError:
        return None
    return event_time.replace(tzinfo=None) - (event_time.utcoffset() or timedelta())


def get_latest_records(key: str) -> dict[str, Record]:
    return {record[key]: record for record in RECORDS if record[key] is not None}


def get_column_values(record: Record, columns) -> tuple:
    return tuple(record[column] for column in columns)


def get_patient_statuses(records: list[Record]) -> list[tuple]:
    def get_status(patient_id):
        visit_times = [
            parse_event_time(record)
            for record in records
            if record["patient_id"] == patient_id
        ]
        last_visit = max(filter(None, visit_times), default=None)
        return (
            patient_id,
            last_visit,
            (
                "Inactive"
                if last_visit and last_visit <= datetime(2021, 12, 31)
                else "Active"
            ),
        )

    return in_order(
        map(get_status, {record["patient_id"] for record in records} - {None})
    )


def test_normalizer_upserts_latest_records_into_all_tables(consume):
    normalizer = consume(FeedNormalizer)

    surrogate_keys = {}
    for dimension in VISITS.generated:
        members = rows_of(normalizer.dimension(dimension))
        feed_members = {
            get_column_values(record, dimension.attributes) for record in RECORDS
        }
        assert sorted(member[1:] for member in members) == sorted(
            member for member in feed_members if None not in member
        )
        assert [member[0] for member in members] == list(range(1, len(members) + 1))
        surrogate_keys[dimension] = {member[1:]: member[0] for member in members}

    for dimension in VISITS.natural:
        columns = (dimension.key, *dimension.attributes)
        members = normalizer.dimension(dimension).select(*columns)
        assert rows_of(members) == in_order(
            get_column_values(record, columns)
            for record in get_latest_records(dimension.key).values()
        )
    statuses_df = normalizer.dimension(VISITS.natural[0]).select(
        "patient_id", "patient_status"
    )
    assert rows_of(statuses_df) == [
        (patient_id, status) for patient_id, _, status in get_patient_statuses(RECORDS)
    ]

    def build_fact_row(record):
        foreign_keys = {
            dim.key: surrogate_keys[dim].get(get_column_values(record, dim.attributes))
            for dim in surrogate_keys
        }
        return get_column_values(
            record | foreign_keys | {"visit_date": parse_event_time(record)},
            [*VISITS.fact.columns, "record_id"],
        )

    assert rows_of(normalizer.result()) == in_order(
        map(build_fact_row, get_latest_records("visit_id").values())
    )
    quarantined_ids = [
        (record["record_id"],) for record in RECORDS if record["visit_id"] is None
    ]
    assert (
        rows_of(normalizer.records_without_key().select("record_id")) == quarantined_ids
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_normalizer_merges_into_existing_warehouse(
    spark, tmp_path, consume, file_format
):
    undated_visit = dict.fromkeys(FLAT_COLUMNS) | {
        "visit_id": "only exported",
        "patient_id": "untimed",
    }
    legacy_visits = [
        *generate_dirty_visits(60, seed=12),
        undated_visit,
        dict.fromkeys(FLAT_COLUMNS),
    ]
    flat_df = create_input_df(spark, "legacy_visits", legacy_visits)
    warehouse = Snowflake(VISITS, TableStore(spark, tmp_path / "out", file_format))
    warehouse.normalize(flat_df)

    def snapshot_tables() -> dict:
        return {
            table: rows_of(warehouse.store.read(table.table).select(*table.columns))
            for table in VISITS.tables
        }

    before = snapshot_tables()
    consume(FeedNormalizer)
    after = snapshot_tables()

    for dimension in VISITS.generated:
        assert after[dimension][: len(before[dimension])] == before[dimension]
        assert [member[0] for member in after[dimension]] == list(
            range(1, len(after[dimension]) + 1)
        )
    for table in (*VISITS.natural, VISITS.fact):
        upserts = get_latest_records(table.key)
        assert [row for row in after[table] if row[0] not in upserts] == [
            row for row in before[table] if row[0] not in upserts
        ]
        assert sorted(row[0] for row in after[table] if row[0] in upserts) == sorted(
            upserts
        )
    expected_statuses = [
        (patient_id, status)
        for patient_id, _, status in get_patient_statuses(legacy_visits + RECORDS)
    ]
    assert [(row[0], row[-1]) for row in after[PATIENT]] == [
        *expected_statuses,
        (None, None),
    ]

    latest_df = create_input_df(
        spark, "visit_feed", get_latest_records("visit_id").values()
    )
    warehouse.require_whole(flat_df, latest_df)
    assert {
        counts[2:] for counts in rows_of(warehouse.verify(latest_df).key_checks)
    } == {(0, 0)}


def test_rejects_incomplete_warehouse_or_mismatched_key_strategy(spark, tmp_path):
    records_df = create_input_df(spark, "visit_feed", RECORDS[:5])
    store = TableStore(spark, tmp_path)
    warehouse = Snowflake(VISITS.with_content_keys(), store)
    warehouse.normalize(records_df.limit(1))
    with pytest.raises(ValueError, match="The fact lacks"):
        warehouse.require_whole(records_df)
    with pytest.raises(ValueError, match="another declaration"):
        merge_records(store, VISITS, records_df)
    store.begin_table("DimProvider")
    with pytest.raises(UnfinishedTableError, match="DimProvider"):
        merge_records(store, warehouse.layout, records_df)


def test_patient_last_visit_time_never_decreases(spark, consume):
    legacy_visits = generate_dirty_visits(60, seed=12)
    tracker = consume(
        PatientStatusTracker, create_input_df(spark, "legacy_visits", legacy_visits)
    )
    assert rows_of(tracker.result()) == get_patient_statuses(legacy_visits + RECORDS)


def test_resolves_each_record_once_and_keeps_unmatched_records_for_retry(
    spark, dirty_dir, consume
):
    dimension_dfs = read_stored_dimensions(spark, dirty_dir)
    # Duplicate dimension members resolve to the lowest surrogate key.
    surrogate_keys = {
        dim: {member[1:]: member[0] for member in reversed(rows_of(df))}
        for dim, df in dimension_dfs.items()
    }
    resolver = consume(KeyResolver, dimension_dfs)

    def resolve_keys(record):
        members = {
            dimension: get_column_values(record, dimension.attributes)
            for dimension in surrogate_keys
        }
        unknown_count = sum(
            None not in member and member not in surrogate_keys[dim]
            for dim, member in members.items()
        )
        return (
            record
            | {dim.key: surrogate_keys[dim].get(members[dim]) for dim in surrogate_keys}
            | {"unknown_members": unknown_count}
        )

    expected = list(map(resolve_keys, RECORDS))
    result_df = resolver.result()
    assert rows_of(result_df) == [
        get_column_values(record, result_df.columns) for record in expected
    ]
    feed_columns = ["record_id", "exported_at", *FLAT_COLUMNS]
    assert rows_of(resolver.records_to_retry()) == [
        get_column_values(r, feed_columns) for r in expected if r["unknown_members"]
    ]


def test_corrected_visit_is_retracted_from_previous_clinic_day(consume):
    patients_by_clinic_day = defaultdict(list)
    for record in get_latest_records("visit_id").values():
        event_time = parse_event_time(record)
        patients_by_clinic_day[
            record["clinic_name"], event_time and event_time.date()
        ].append(record["patient_id"])
    expected = in_order(
        (*clinic_day, len(patient_ids), len(set(patient_ids) - {None}))
        for clinic_day, patient_ids in patients_by_clinic_day.items()
    )
    assert rows_of(consume(ClinicDayCounter).result()) == expected


def test_correction_does_not_read_processed_files_or_unaffected_partitions(
    spark, tmp_path
):
    def write_and_process_batch(file_name: str, *records: Record) -> list[int]:
        write_table(tmp_path / "feed" / file_name, "visit_feed", records)
        query = ClinicDayCounter(TableStore(spark, tmp_path)).start(
            read_feed_stream(spark, str(tmp_path / "feed"))
        )
        query.awaitTermination()
        return [state.numRowsUpdated for state in query.lastProgress.stateOperators]

    days = ["2020-01-01"] * 200 + ["2024-05-05"]
    write_and_process_batch(
        "history",
        *(
            {"record_id": n, "visit_id": str(n), "visit_datetime": day}
            for n, day in enumerate(days)
        ),
    )
    # Corrupt these files so that the batch fails if it reads any of them.
    for file in (
        tmp_path / "feed" / "history",
        *tmp_path.rglob("visit_month=2020-01-01/part-*"),
    ):
        file.write_bytes(b"unreadable")
    # Updated state rows: two sums each for the old and new clinic day, and one row for the visit.
    assert write_and_process_batch(
        "correction",
        {"record_id": 999, "visit_id": "200", "visit_datetime": "2024-06-06"},
    ) == [4, 1]
    counts_df = (
        TableStore(spark, tmp_path)
        .read("DailyClinicVisits")
        .where("visit_month > '2020-01-01'")
    )
    assert rows_of(counts_df.selectExpr("string(visit_day)", "visits")) == [
        ("2024-06-06", 1)
    ]


def test_quality_monitor_counts_each_record_once(consume):
    delivery_counts = Counter(record["exported_at"].date() for record in DELIVERIES)

    def get_expected_counts(day):
        records = [record for record in RECORDS if record["exported_at"].date() == day]
        delays = [
            record["exported_at"] - parse_event_time(record)
            for record in records
            if parse_event_time(record)
        ]
        missing_id_count = sum(
            None in (record["visit_id"], record["patient_id"]) for record in records
        )
        late_count = sum(delay > timedelta(hours=168) for delay in delays)
        return (
            day,
            len(records),
            delivery_counts[day] - len(records),
            missing_id_count,
            len(records) - len(delays),
            late_count,
        )

    assert rows_of(consume(FeedQualityMonitor).result()) == in_order(
        map(get_expected_counts, delivery_counts)
    )
