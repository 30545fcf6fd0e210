"""Test that retrying tasks after a mid-task failure does not change any table or key."""

from __future__ import annotations

from snowloom import VISITS, Snowflake, TableStore
from snowloom.sources.tables import read_visits
from tests.support import fail_first_task_attempt, rows_of


def test_normalize_is_deterministic_under_task_retries(spark, dirty_dir, tmp_path):
    flat_df = read_visits(spark, dirty_dir)
    baseline_store = TableStore(spark, tmp_path / "steady")
    retry_store = TableStore(spark, tmp_path / "retried")
    Snowflake(VISITS, baseline_store).normalize(flat_df)
    Snowflake(VISITS, retry_store).normalize(fail_first_task_attempt(flat_df))
    assert len(retry_store.finished_tables()) == 11
    for name in baseline_store.finished_tables():
        assert rows_of(retry_store.read(name)) == rows_of(
            baseline_store.read(name)
        ), name
