"""Test that each job's main output and side tables together account for all of its input."""

from __future__ import annotations

from snowloom import TableStore
from snowloom.ingest import duckdb_sql as ingest_sql
from snowloom.ingest.jobs import quarantine_export_lines
from snowloom.plans.visits import FLAT_COLUMNS
from snowloom.profiling.jobs import repeatable_visit_survivors
from snowloom.reports.jobs import typed_billing_table
from tests.support import assert_matches_sql, rows_of, write_tables


def test_every_line_is_either_accepted_or_quarantined(spark, dirty_dir, tmp_path):
    rejected_df = quarantine_export_lines(spark, dirty_dir, str(tmp_path))
    reasons = {reason for (reason,) in rows_of(rejected_df.select("reason"))}
    assert reasons == {"bad_header", "malformed", "no_visit_id", "bad_visit_datetime"}
    accepted_sql = f"""
        SELECT {", ".join(FLAT_COLUMNS)} FROM ({ingest_sql.LOAD_EXPORT_FILES})
        ANTI JOIN ({ingest_sql.QUARANTINE_EXPORT_LINES}) USING (file_name, line_no)"""
    assert_matches_sql(
        TableStore(spark, tmp_path).read("AcceptedVisits"), accepted_sql, dirty_dir
    )


def test_every_version_is_either_retained_or_discarded(spark, dirty_dir, tmp_path):
    survivors_df = repeatable_visit_survivors(spark, dirty_dir, str(tmp_path)).select(
        *FLAT_COLUMNS
    )
    discarded_df = (
        TableStore(spark, tmp_path).read("DiscardedVersions").select(*FLAT_COLUMNS)
    )
    assert_matches_sql(
        survivors_df.union(discarded_df),
        "SELECT DISTINCT * FROM legacy_visits",
        dirty_dir,
    )


def test_unparseable_amounts_and_dates_are_preserved_as_strings(spark, tmp_path):
    bill = {
        "billing_id": "b",
        "billing_total_charge": "12,50",
        "billing_amount_paid": "",
        "billing_date": "soon",
    }
    typed_df = typed_billing_table(
        spark,
        write_tables(tmp_path / "data", legacy_visits=[bill, bill]),
        str(tmp_path),
    )
    assert rows_of(typed_df) == [("b", None, None, None, None, None, 2)]
    assert rows_of(TableStore(spark, tmp_path).read("UnreadableBilling")) == [
        ("b", "billing_date", "soon"),
        ("b", "billing_total_charge", "12,50"),
    ]
