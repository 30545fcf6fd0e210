"""Registry of built-in jobs: the public functions of the ``jobs`` modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from snowloom.sources.scratch import scratch_scope
from snowloom.sources.store import TableStore

Job = Callable[..., DataFrame]

# Listed in the order they typically run during a migration.
AREAS = (
    "ingest",
    "profiling",
    "warehouse",
    "audits",
    "incremental",
    "reports",
    "patients",
    "models",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs by name. Each job takes a session and a data directory, and returns a DataFrame."""
    module = import_module(f"snowloom.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all areas by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job and return its result, writing it as table ``name`` to ``output_dir`` with any other job outputs."""
    job = get_all_jobs()[name]
    options = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    with scratch_scope(spark):
        return TableStore(spark, output_dir).write(
            name, job(spark, data_dir, **options)
        )
