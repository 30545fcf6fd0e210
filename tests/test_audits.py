"""Tests for audit results on a load with data quality issues. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pytest

from snowloom import VISITS, TableStore
from snowloom.audits import jobs
from snowloom.audits.key_values import KeyAudit
from snowloom.functions.duckdb_sql import column_list_sql
from snowloom.plans.visits import LOCATION, LOCATION_CHECK
from snowloom.sources.tables import (
    STORED_DIMENSION_TABLES,
    read_stored_dimensions,
    read_stored_fact,
    read_visits,
)
from tests.support import create_df, rows_of, run_sql, write_tables


def make_visit(visit_id, clinic="North", room="1"):
    return {"visit_id": visit_id, "clinic_name": clinic, "room_number": room}


def test_mismatched_and_unresolved_keys_are_counted_separately_and_written(
    any_size, tmp_path
):
    location_ids = {
        "right": 5,
        "wrong": 5,
        "partial": 5,
        "no id": None,
        "dangling": 6,
        "not exported": 5,
        None: 5,
    }
    source_rows = [
        make_visit("right"),
        make_visit("right"),
        make_visit("wrong", room="2"),
        make_visit("partial", room=None),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        stored_locations=[
            {"location_id": 5, "clinic_name": "North", "room_number": "1"}
        ],
        stored_fact=[
            {"visit_id": visit_id, "location_id": location_id}
            for visit_id, location_id in location_ids.items()
        ],
        legacy_visits=[
            *source_rows,
            make_visit("no id"),
            make_visit("dangling"),
            make_visit(None, room="2"),
        ],
    )
    assert rows_of(jobs.verify_location_keys(any_size, input_dir, str(tmp_path))) == [
        (8, 1, 2)
    ]
    findings = (
        TableStore(any_size, tmp_path)
        .read("KeyFindings")
        .select("visit_id", "mismatched", "unresolved")
    )
    assert rows_of(findings) == [("dangling", 0, 1), ("no id", 0, 1), ("wrong", 1, 0)]
    mismatches = jobs.list_key_mismatches(any_size, input_dir)
    assert rows_of(mismatches) == [
        ("wrong", "location", 5, ("North", "1"), ("North", "2"))
    ]


def test_counts_ten_billion_hot_key_pairs_without_materializing_them(spark):
    n_rows = 100_000
    hot_key_df = spark.range(n_rows).selectExpr(
        "'hot' AS visit_id",
        "id AS location_id",
        "'North' AS clinic_name",
        "string(id) AS room_number",
    )
    audit = KeyAudit(
        hot_key_df,
        hot_key_df,
        {LOCATION: hot_key_df.where("location_id > 0")},
        "visit_id",
    )
    assert rows_of(audit.summary([LOCATION_CHECK])) == [
        ("location", n_rows**2, (n_rows - 1) ** 2, n_rows)
    ]


@pytest.mark.parametrize("copies", [16, 17, 100_000])
def test_findings_include_stored_and_source_values_for_any_duplicate_count(
    spark, copies
):
    visits = spark.range(copies).selectExpr(
        "'v' visit_id", "5L location_id", "'North' clinic_name", "'2' room_number"
    )
    locations = create_df(
        spark,
        [(5, "North", "1")],
        "location_id long, clinic_name string, room_number string",
    )
    findings = KeyAudit(visits, visits, {LOCATION: locations}, "visit_id").findings(
        [LOCATION_CHECK]
    )
    assert rows_of(findings) == [
        ("v", "location", (5,), ("North", "1"), ("North", "2"), copies**2, 0)
    ]


# One scan each for keys, heavily duplicated keys' rows and the rest, plus a hot-key sample if broadcasts are disabled.
@pytest.mark.parametrize(("session", "scans"), [("spark", 3), ("large", 4)])
def test_heavily_duplicated_visits_need_no_extra_scan_per_check(
    request, dirty_dir, session, scans
):
    spark = request.getfixturevalue(session)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    visits = read_visits(spark, dirty_dir).selectExpr("*", "explode(sequence(0, 20))")
    source = visits.mapInArrow(count_rows_read, visits.schema)
    dimensions = read_stored_dimensions(spark, dirty_dir)
    assert rows_of(
        KeyAudit(
            read_stored_fact(spark, dirty_dir), source, dimensions, "visit_id"
        ).findings(VISITS.checks)
    )
    assert rows_read.value == scans * visits.count()


def test_direct_summary_matches_summary_from_findings(spark, dirty_dir):
    dimensions = read_stored_dimensions(spark, dirty_dir)
    audit = KeyAudit(
        read_stored_fact(spark, dirty_dir),
        read_visits(spark, dirty_dir),
        dimensions,
        "visit_id",
    )
    assert rows_of(audit.summary(VISITS.checks)) == rows_of(
        audit.summary(VISITS.checks, audit.findings(VISITS.checks))
    )


def test_completeness_check_detects_missing_visits_despite_equal_counts(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        legacy_visits=[
            make_visit("a"),
            make_visit("b"),
            make_visit("b"),
            make_visit(None),
        ],
        stored_fact=[{"visit_id": "a"}, {"visit_id": "B"}, {"visit_id": None}],
    )
    assert rows_of(jobs.verify_completeness(spark, input_dir)) == [(3, 3, 1, 1, False)]
    assert rows_of(jobs.list_missing_visits(spark, input_dir)) == [("b", 2)]


def test_spot_check_samples_ten_rows_from_reference_join(any_size, dirty_dir):
    all_pairs_sql = """
        SELECT f.visit_id, provider_id, p.doctor_name, v.doctor_name, p.doctor_title, v.doctor_title,
            p.doctor_department, v.doctor_department
        FROM stored_fact f LEFT JOIN stored_providers p USING (provider_id)
        LEFT JOIN legacy_visits v USING (visit_id)"""
    sample = rows_of(jobs.spot_check_sample(any_size, dirty_dir))
    assert len(sample) == 10
    assert Counter(sample) <= Counter(rows_of(run_sql(all_pairs_sql, dirty_dir)))


def test_spot_check_samples_joined_rows_for_every_surrogate_key(spark, dirty_dir):
    sample = rows_of(jobs.spot_check_all_keys(spark, dirty_dir))
    for dimension, table in STORED_DIMENSION_TABLES.items():
        stored_cols, source_cols = (
            column_list_sql(dimension.attributes, prefix) for prefix in ("d.", "v.")
        )
        all_pairs_sql = f"""
            SELECT f.visit_id, {dimension.key}, [{stored_cols}], [{source_cols}] FROM stored_fact f
            LEFT JOIN {table} d USING ({dimension.key}) LEFT JOIN legacy_visits v USING (visit_id)"""
        pairs = Counter(row[1:] for row in sample if row[0] == dimension.role)
        assert pairs.total() == 10 and pairs <= Counter(
            rows_of(run_sql(all_pairs_sql, dirty_dir))
        )


def test_spot_check_returns_all_rows_when_below_sample_size(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        legacy_visits=[make_visit("a")] * 3,
        stored_fact=[{"visit_id": "a"}] * 2 + [{}],
    )
    assert [row[0] for row in rows_of(jobs.spot_check_sample(spark, input_dir))] == [
        "a"
    ] * 6 + [None]
