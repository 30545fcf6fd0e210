"""Check that merges are idempotent, restartable and rewrite only affected data. All test data is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from snowloom import VISITS, Snowflake, TableStore
from snowloom.incremental import duckdb_sql, facts, jobs
from snowloom.plans.visits import PATIENT
from snowloom.sources.tables import read_visits
from tests.support import assert_matches_sql, rows_of, run_sql, write_tables


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_reloading_same_feed_adds_no_dimension_rows(spark, dirty_dir, tmp_path):
    first_rows = rows_of(jobs.extend_stored_dimensions(spark, dirty_dir, str(tmp_path)))
    files = list_part_files(tmp_path)
    assert (
        rows_of(jobs.extend_stored_dimensions(spark, dirty_dir, str(tmp_path)))
        == first_rows
    )
    assert list_part_files(tmp_path) == files


def test_fact_upsert_recovers_from_interruption_and_is_idempotent(
    spark, dirty_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "newest_fact_rows", raise_interrupted)
        jobs.upsert_stored_fact(spark, dirty_dir, str(tmp_path))
    merged_df = jobs.upsert_stored_fact(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(merged_df, duckdb_sql.UPSERT_STORED_FACT, dirty_dir)

    rows = rows_of(merged_df.drop("outcome"))
    files = list_part_files(tmp_path / "FactVisit")
    rerun_df = jobs.upsert_stored_fact(spark, dirty_dir, str(tmp_path))
    assert list_part_files(tmp_path / "FactVisit") == files
    assert rows_of(rerun_df.drop("outcome")) == rows
    assert rows_of(rerun_df.select("outcome").distinct()) == [("kept",)]
    quarantined_df = (
        TableStore(spark, tmp_path).read("RecordsWithoutKey").select("record_id")
    )
    assert_matches_sql(
        quarantined_df,
        "SELECT DISTINCT record_id FROM visit_feed WHERE visit_id IS NULL",
        dirty_dir,
    )


def test_patient_upsert_is_idempotent(spark, dirty_dir, tmp_path):
    merged_rows = rows_of(
        jobs.upsert_dim_patient(spark, dirty_dir, str(tmp_path)).select(
            *PATIENT.columns
        )
    )
    files = list_part_files(tmp_path / "DimPatient")
    assert (
        rows_of(
            jobs.upsert_dim_patient(spark, dirty_dir, str(tmp_path)).select(
                *PATIENT.columns
            )
        )
        == merged_rows
    )
    assert list_part_files(tmp_path / "DimPatient") == files


def test_patient_upsert_merges_into_normalize_output(spark, dirty_dir, tmp_path):
    Snowflake(VISITS, TableStore(spark, tmp_path, "csv")).normalize(
        read_visits(spark, dirty_dir)
    )
    merged_df = jobs.upsert_dim_patient(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(merged_df, duckdb_sql.UPSERT_DIM_PATIENT, dirty_dir)


def test_small_upsert_rewrites_one_bucket_and_preserves_quarantined_records(
    spark, tmp_path
):
    stored_rows = [{"visit_id": str(i)} for i in range(100)]
    fact_dir = tmp_path / "out" / "FactVisit"

    def run_upsert(record_id: int) -> set[Path]:
        feed = [{"record_id": record_id, "visit_id": "7"}, {"record_id": -record_id}]
        input_dir = write_tables(
            tmp_path / str(record_id), stored_fact=stored_rows, visit_feed=feed
        )
        jobs.upsert_stored_fact(spark, input_dir, str(fact_dir.parent))
        return list_part_files(fact_dir)

    first_files = run_upsert(1)
    second_files = run_upsert(2)
    assert (len(first_files), len(second_files), len(first_files & second_files)) == (
        4,
        4,
        3,
    )
    published_rows = rows_of(
        spark.read.parquet(str(fact_dir)).select("visit_id", "record_id")
    )
    assert published_rows == sorted((str(i), 2 if i == 7 else None) for i in range(100))
    assert rows_of(
        spark.read.parquet(str(fact_dir.parent / "RecordsWithoutKey")).select(
            "record_id"
        )
    ) == [(-2,), (-1,)]


def test_late_arriving_record_advances_last_visit_without_overwriting_attributes(
    spark, tmp_path
):
    def run_upsert(batch_name, **overrides):
        patient = {
            "patient_id": "p",
            "patient_city": "Old Town",
            "visit_datetime": "2020-01-01",
        }
        input_dir = write_tables(
            tmp_path / batch_name,
            legacy_visits=[patient],
            visit_feed=[patient | overrides],
        )
        merged_df = jobs.upsert_dim_patient(spark, input_dir, str(tmp_path / "out"))
        return rows_of(merged_df.select("patient_city", "patient_status", "outcome"))

    assert run_upsert("first", record_id=5, patient_city=None) == [
        (None, "Inactive", "updated")
    ]
    assert run_upsert("again", record_id=5, patient_city=None) == [
        (None, "Inactive", "unchanged")
    ]
    assert run_upsert("late", record_id=4, visit_datetime="2025-01-01") == [
        (None, "Active", "updated")
    ]


def test_refresh_moves_visits_between_month_partitions_and_skips_unaffected_partitions(
    any_size, tmp_path
):
    visit_times = {"stays": "2024-01-10", "moves": "2024-02-10", "gets a time": None}
    export_rows = [
        {"visit_id": visit_id, "visit_datetime": time}
        for visit_id, time in visit_times.items()
    ]
    feed = [
        {"record_id": 2, "visit_id": "moves", "visit_datetime": "2024-03-01"},
        {"record_id": 1, "visit_id": "moves", "visit_datetime": "2024-01-01"},
        {"record_id": 3, "visit_id": "gets a time", "visit_datetime": "2024-03-02"},
    ]
    output_dir = tmp_path / "out"
    jobs.refresh_fact_months(
        any_size,
        write_tables(tmp_path / "before", legacy_visits=export_rows),
        str(output_dir),
    )
    january_mtimes = {
        file: file.stat().st_mtime_ns
        for file in output_dir.rglob("visit_month=2024-01-01/*")
    }

    input_dir = write_tables(
        tmp_path / "after", legacy_visits=export_rows, visit_feed=feed
    )
    assert rows_of(jobs.refresh_fact_months(any_size, input_dir, str(output_dir))) == [
        (date(2024, 1, 1), 1, 1, False),
        (date(2024, 2, 1), 1, 0, True),
        (date(2024, 3, 1), 0, 2, True),
        (None, 1, 0, True),
    ]
    assert january_mtimes and january_mtimes == {
        file: file.stat().st_mtime_ns
        for file in output_dir.rglob("visit_month=2024-01-01/*")
    }
    stored_df = any_size.read.parquet(str(output_dir / "FactVisit")).selectExpr(
        "visit_id", "month(visit_month)"
    )
    assert rows_of(stored_df) == [("gets a time", 3), ("moves", 3), ("stays", 1)]
    assert not any(
        rewritten
        for *_, rewritten in rows_of(
            jobs.refresh_fact_months(any_size, input_dir, str(output_dir))
        )
    )


def test_repair_quarantines_fact_rows_missing_from_export(spark, dirty_dir, tmp_path):
    jobs.repair_stored_fact(spark, dirty_dir, str(tmp_path))
    unmatched_rows = rows_of(
        run_sql("FROM stored_fact ANTI JOIN legacy_visits USING (visit_id)", dirty_dir)
    )
    assert (
        unmatched_rows
        and rows_of(TableStore(spark, tmp_path).read("UnknownRows")) == unmatched_rows
    )
