"""Check that every job with an exact result matches its DuckDB reference query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from snowloom.catalog import AREAS, get_all_jobs, get_area_jobs
from snowloom.sources.scratch import scratch_scope
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    data_dir,
    new_session,
    write_tables,
)

# Jobs that use hashing, sampling, approximation or ML models are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_charge_quantiles",
    "approx_dimension_sizes",
    "approx_heavy_keys",
    "approx_patients_per_clinic",
    "content_based_provider_keys",
    "content_keyed_fact",
    "spot_check_all_keys",
    "spot_check_sample",
    "suggest_snowflake_layout",
    *get_area_jobs("models"),
}

SQL_BY_JOB = {
    name: getattr(import_module(f"snowloom.{area}.duckdb_sql"), name.upper())
    for area in AREAS
    for name in get_area_jobs(area)
    if name not in JOBS_WITHOUT_SQL
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, dirty_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, because a single small job leaves most cores idle."""
    non_utc_session = new_session(
        spark, LARGE_DATA_CONFIG | {"spark.sql.session.timeZone": "Pacific/Auckland"}
    )
    inputs = {
        "sample": (spark, data_dir("sf0.001")),
        "dirty": (non_utc_session, dirty_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def run_comparison(job: str, tables: str) -> None:
        session, input_dir = inputs[tables]
        with scratch_scope(session):
            assert_matches_sql(
                get_all_jobs()[job](session, input_dir), SQL_BY_JOB[job], input_dir
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
