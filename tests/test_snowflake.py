"""Test building, writing and verifying a snowflake schema, and resuming runs. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from snowloom import (
    Fact,
    GeneratedDimension,
    Layout,
    NaturalDimension,
    Snowflake,
    StatusRule,
    TableStore,
)
from snowloom.operators.dimensions import build_dimension
from snowloom.operators.status import get_activity_by_key
from snowloom.plans import visits
from snowloom.sources.tables import read_visits
from snowloom.warehouse import jobs
from tests.dirty_tables import generate_dirty_feed, generate_dirty_visits
from tests.support import create_df, create_input_df, new_session, rows_of, write_tables

COUNTRY = NaturalDimension("DimCountry", "country_id", ("country",), drop_null_key=True)
GUEST = NaturalDimension("DimGuest", "guest_id", ("guest", "country_id"))
ROOM = GeneratedDimension("DimRoom", "room_id", ("room", "hotel"), order_by=("hotel",))
STAYS_LAYOUT = Layout(
    (COUNTRY, GUEST, ROOM), Fact("FactStay", "stay_id", ("guest_id", "room_id"))
)


def stays(spark):
    rows = [
        (1, "g1", "Ann", "c1", "Chile", "Ritz", "2"),
        (1, "g1", "Ann", "c1", "Chile", "Ritz", "2"),
        (2, "g1", "Ann", "c1", "Chile", "Ritz", "107"),
        (2, "g2", "Bo", None, None, "Astor", "13"),
        (3, None, None, None, "nowhere", "Ritz", None),
    ]
    string_fields = ", ".join(
        f"{name} string"
        for name in ("guest_id", "guest", "country_id", "country", "hotel", "room")
    )
    return create_df(spark, rows, f"stay_id int, {string_fields}")


def list_files_by_table(snowflake: Snowflake) -> dict[str, list[str]]:
    return {
        name: sorted(snowflake.store.read(name).inputFiles())
        for name in snowflake.store.finished_tables()
    }


def test_normalize_builds_dimensions_and_fact_from_layout(any_size, tmp_path):
    snowflake = Snowflake(STAYS_LAYOUT, TableStore(any_size, tmp_path))
    snowflake.normalize(stays(any_size))
    assert {
        dimension: rows_of(df)
        for dimension, df in snowflake.dimensions(STAYS_LAYOUT.dimensions).items()
    } == {
        COUNTRY: [("c1", "Chile")],
        GUEST: [("g1", "Ann", "c1"), ("g2", "Bo", None), (None, None, None)],
        ROOM: [(1, "13", "Astor"), (2, "107", "Ritz"), (3, "2", "Ritz")],
    }
    assert rows_of(snowflake.fact()) == [(1, "g1", 3), (2, "g1", 2), (3, None, None)]
    wide_df = snowflake.wide_table().select("stay_id", "country", "room")
    assert rows_of(wide_df) == [(1, "Chile", "2"), (2, "Chile", "107"), (3, None, None)]


@pytest.mark.parametrize("copies", [1, 20], ids=["single", "crowded"])
def test_column_names_support_spaces_and_sql_keywords(any_size, tmp_path, copies):
    buyer_dim = NaturalDimension("DimBuyer", "Buyer No", ("select",))
    pack_dim = GeneratedDimension("DimPack", "Pack Key", ("count", "Net-Weight"))
    layout = Layout(
        (buyer_dim, pack_dim),
        Fact("FactOrder", "Order No", ("Buyer No", "Pack Key", "from")),
    )
    schema = ", ".join(f"`{name}` string" for name in layout.flat_columns)
    flat_df = create_df(any_size, [layout.flat_columns] * copies, schema)
    snowflake = Snowflake(layout, TableStore(any_size, tmp_path, "csv"))
    snowflake.normalize(flat_df)
    assert rows_of(snowflake.wide_table().select(*layout.flat_columns)) == [
        layout.flat_columns
    ]
    assert rows_of(snowflake.verify(flat_df, spot_checks=1).key_checks) == [
        ("Pack Key", copies, 0, 0)
    ]
    assert rows_of(snowflake.link_report().select("resolved_rows")) == [(1,), (1,)]
    assert rows_of(snowflake.loss_report(flat_df).select("lost_rows").distinct()) == [
        (0,)
    ]


def test_generated_dimensions_are_optional(spark, tmp_path):
    snowflake = Snowflake(
        Layout((GUEST,), Fact("FactStay", "stay_id", ("guest_id",))),
        TableStore(spark, tmp_path),
    )
    snowflake.normalize(stays(spark))
    verification = snowflake.verify(stays(spark))
    assert (
        verification.key_checks is None and verification.completeness.first().complete
    )


def test_verify_reports_discarded_versions_unless_survivors_only(spark, tmp_path):
    snowflake = Snowflake(STAYS_LAYOUT, TableStore(spark, tmp_path))
    snowflake.normalize(stays(spark))
    verification = snowflake.verify(stays(spark))
    assert rows_of(verification.key_checks) == [("room", 5, 1, 0)]
    findings_df = verification.key_findings.select(
        "stay_id", "stored_values", "source_values"
    )
    assert rows_of(findings_df) == [(2, '["107","Ritz"]', '["13","Astor"]')]
    assert rows_of(verification.completeness) == [(3, 3, 0, 0, True)]
    assert rows_of(snowflake.verify(stays(spark), survivors_only=True).key_checks) == [
        ("room", 3, 0, 0)
    ]


def test_verify_detects_corrupted_output_tables(spark, tmp_path):
    snowflake = Snowflake(STAYS_LAYOUT, TableStore(spark, tmp_path))
    snowflake.normalize(stays(spark))
    corrupted_rows = [(1, "g1", 1), (2, "g1", None), (4, None, None)]
    snowflake.store.write(
        "FactStay",
        create_df(spark, corrupted_rows, "stay_id int, guest_id string, room_id long"),
    )
    verification = snowflake.verify(stays(spark), survivors_only=True)
    assert rows_of(verification.key_checks) == [("room", 3, 1, 1)]
    assert rows_of(verification.completeness) == [(3, 3, 1, 1, False)]
    assert rows_of(verification.missing_keys) == [(3, 1)]


def test_resume_reuses_tables_completed_by_interrupted_run(
    spark, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    interrupted = Snowflake(STAYS_LAYOUT, TableStore(spark, tmp_path))
    interrupted.normalize(stays(spark).limit(1))
    monkeypatch.setattr(interrupted, "write_fact", interrupt)
    with pytest.raises(InterruptedError):
        interrupted.normalize(stays(spark))
    files_by_table = list_files_by_table(interrupted)

    restarted = Snowflake(STAYS_LAYOUT, TableStore(spark, tmp_path))
    assert (
        restarted.normalize(stays(spark), resume=True)
        == {"DimCountry", "DimGuest", "DimRoom"}
        == set(files_by_table)
    )
    assert files_by_table.items() <= list_files_by_table(restarted).items()
    assert rows_of(restarted.fact()) == [(1, "g1", 3), (2, "g1", 2), (3, None, None)]


def test_resume_rebuilds_redefined_dimension_and_dependent_fact(spark, tmp_path):
    Snowflake(STAYS_LAYOUT, TableStore(spark, tmp_path)).normalize(stays(spark))
    updated_layout = replace(
        STAYS_LAYOUT, dimensions=(COUNTRY, GUEST, replace(ROOM, order_by=()))
    )
    restarted = Snowflake(updated_layout, TableStore(spark, tmp_path))
    assert restarted.normalize(stays(spark), resume=True) == {"DimCountry", "DimGuest"}
    assert rows_of(restarted.fact()) == [(1, "g1", 3), (2, "g1", 1), (3, None, None)]


def test_resume_rebuilds_fact_older_than_its_dimension(spark, tmp_path):
    snowflake = Snowflake(STAYS_LAYOUT, TableStore(spark, tmp_path))
    snowflake.normalize(stays(spark))
    assert "FactStay" in snowflake.normalize(stays(spark), resume=True)
    snowflake.write_dimensions(stays(spark), [ROOM])
    assert "FactStay" not in snowflake.normalize(stays(spark), resume=True)


def test_missing_columns_are_reported_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns hotel"):
        Snowflake(STAYS_LAYOUT, TableStore(spark, tmp_path)).normalize(
            stays(spark).drop("hotel")
        )
    assert not any(tmp_path.iterdir())


def test_patient_is_inactive_when_last_visit_is_at_or_before_cutoff(spark):
    visit_times = {
        "at": ["2020-01-01", "2021-12-31 00:00:00", "unknown"],
        "just after": ["2020-01-01", "2021-12-31 00:00:00.000001"],
        "untimed": [None, "2021-02-30"],
        None: ["2020-01-01"],
    }
    rows = [
        {"patient_id": patient, "visit_datetime": time}
        for patient in visit_times
        for time in visit_times[patient]
    ]
    flat_df = create_input_df(spark, "legacy_visits", rows)
    expected = {
        "at": "Inactive",
        "just after": "Active",
        "untimed": "Active",
        None: "Inactive",
    }
    assert (
        dict(
            rows_of(
                get_activity_by_key(
                    flat_df, "patient_id", visits.PATIENT_STATUS, "seen"
                ).drop("seen")
            )
        )
        == expected
    )
    dimension_df = build_dimension(flat_df, visits.PATIENT).select(
        "patient_id", "patient_status"
    )
    assert dict(rows_of(dimension_df)) == expected | {None: None}


def test_status_rule_supports_timezone_aware_cutoff_and_custom_null_timestamp_status(
    spark,
):
    cutoff = datetime(2022, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    df = create_df(
        spark,
        [(1, datetime(2022, 1, 1)), (2, datetime(2022, 1, 1, 1)), (3, None)],
        "id int, at timestamp",
    )
    statuses_df = get_activity_by_key(
        df, "id", StatusRule("status", "at", cutoff, untimed="Unknown"), "seen"
    ).drop("seen")
    assert rows_of(statuses_df) == [(1, "Inactive"), (2, "Active"), (3, "Unknown")]


@pytest.mark.parametrize(("partitions", "adaptive"), [("1", "true"), ("37", "false")])
def test_keys_and_deduplication_do_not_depend_on_row_order_or_partitioning(
    spark, tmp_path, partitions, adaptive
):
    rows = generate_dirty_visits(200, seed=3)
    session = new_session(
        spark,
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": adaptive,
        },
    )
    baseline_df = jobs.fact_visit(
        spark, write_tables(tmp_path / "given", legacy_visits=rows)
    )
    reordered_df = jobs.fact_visit(
        session, write_tables(tmp_path / "other", legacy_visits=rows[::-1] + rows[:50])
    )
    assert rows_of(reordered_df) == rows_of(baseline_df)


def test_fact_content_keys_resolve_to_correct_dimension_members(
    spark, dirty_dir, tmp_path
):
    jobs.content_keyed_fact(spark, dirty_dir, str(tmp_path))
    snowflake = Snowflake(
        visits.VISITS.with_content_keys(), TableStore(spark, tmp_path)
    )
    verification = snowflake.verify(read_visits(spark, dirty_dir), survivors_only=True)
    assert {counts[2:] for counts in rows_of(verification.key_checks)} == {(0, 0)}
    assert verification.completeness.first().complete


def test_provider_content_keys_are_stable_across_loads(spark, dirty_dir, tmp_path):
    other_inputs = {
        "legacy_visits": generate_dirty_visits(50, seed=8),
        "visit_feed": generate_dirty_feed(50, seed=9),
    }
    other_load = rows_of(
        jobs.content_based_provider_keys(spark, write_tables(tmp_path, **other_inputs))
    )
    assert sum(row[-1] for row in other_load) == sum(map(len, other_inputs.values()))
    provider_key_pairs = {
        (row[1:4], row[4])
        for row in other_load
        + rows_of(jobs.content_based_provider_keys(spark, dirty_dir))
    }
    assert all(
        (key is None) == (None in provider) for provider, key in provider_key_pairs
    )
    providers, keys = zip(*(pair for pair in provider_key_pairs if pair[1] is not None))
    assert len(set(providers)) == len(set(keys)) == len(keys)
