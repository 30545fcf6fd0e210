"""Test physical plan properties that don't show up in results but determine performance at scale."""

from __future__ import annotations

import re

import pytest

from snowloom import VISITS
from snowloom.audits import jobs as audits
from snowloom.operators.dimensions import build_dimension
from snowloom.operators.facts import build_fact
from snowloom.patients import jobs as patients
from snowloom.plans.visits import PATIENT, PRESCRIPTION
from snowloom.reports import jobs as reports
from snowloom.sources.tables import read_stored_dimensions, read_visits
from tests.support import get_final_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range)partitioning", plan))


def test_dimension_prunes_columns_and_pre_aggregates_before_single_shuffle(
    large, dirty_dir
):
    plan = get_final_plan(build_dimension(read_visits(large, dirty_dir), PRESCRIPTION))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    assert re.findall(r"(\w+)#", scanned_columns) == list(PRESCRIPTION.columns)
    assert "PushedFilters: [IsNotNull(prescription_id)]" in plan
    assert count_shuffles(plan) == 1
    assert "partial" in plan.partition("Exchange")[2].lower()


def test_patient_dimension_with_status_uses_one_scan_and_no_join(large, dirty_dir):
    plan = get_final_plan(build_dimension(read_visits(large, dirty_dir), PATIENT))
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_fact_broadcasts_small_dimensions_and_shuffles_once(spark, dirty_dir):
    plan = get_final_plan(
        build_fact(
            read_visits(spark, dirty_dir),
            VISITS,
            read_stored_dimensions(spark, dirty_dir),
        )
    )
    assert (count_shuffles(plan), plan.count("BroadcastHashJoin")) == (1, 5)


def test_dimensions_above_broadcast_threshold_are_not_broadcast(large, dirty_dir):
    plan = get_final_plan(
        build_fact(
            read_visits(large, dirty_dir),
            VISITS,
            read_stored_dimensions(large, dirty_dir),
        )
    )
    assert "Broadcast" not in plan


def test_fact_with_content_keys_requires_no_join(large, dirty_dir):
    plan = get_final_plan(
        build_fact(read_visits(large, dirty_dir), VISITS.with_content_keys(), {})
    )
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.check_snowflake_paths,
        patients.latest_lab_before_visit,
        patients.overlapping_prescriptions,
        patients.return_visits_30_days,
        patients.rolling_active_patients,
        reports.diagnosis_pairs,
    ],
)
def test_jobs_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    large, dirty_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_final_plan(job(large, dirty_dir))
    )
