"""End-to-end tests of the CLI commands, from input files to output tables. All test data is synthetic."""

from __future__ import annotations

import csv
import io
import logging
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from snowloom import VISITS, Snowflake, TableStore
from snowloom.catalog import get_all_jobs
from snowloom.cli import main
from snowloom.plans.visits import FLAT_COLUMNS
from snowloom.streaming.monitors import FeedQualityMonitor
from snowloom.warehouse import duckdb_sql
from tests.dirty_tables import (
    format_csv_line,
    generate_dirty_feed,
    generate_dirty_visits,
)
from tests.support import assert_matches_sql, rows_of, write_table, write_tables

ORDER_LAYOUT = str(Path(__file__).parents[1] / "examples" / "order_lines.toml")
ORDER_LINES = """\
o_orderkey,o_orderdate,c_custkey,c_name,c_nationkey,c_mktsegment,p_brand,p_type,p_size,l_returnflag,l_linestatus
1,31.12.2000,7,Ann,3,AUTO,B2,TIN,5,N,O
2,01.01.2001,8,Bo,4,AUTO,B1,ZINC,5,N,
"""


def write_export(path: Path, rows: list[dict]) -> str:
    with open(path, "w", newline="", encoding="utf-8") as csv_file:
        writer = csv.DictWriter(csv_file, FLAT_COLUMNS, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_csv_records(path: Path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_load_maps_columns_by_name_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "files"
    store = TableStore(spark, tmp_path / "out")
    input_dir.mkdir()
    empty_fields = "," * (len(FLAT_COLUMNS) - 1)
    (input_dir / "north.csv").write_text(
        f"{format_csv_line(FLAT_COLUMNS)}\nv1{empty_fields}\nv2,cut off\n"
    )
    (input_dir / "south.csv").write_text(
        f"{format_csv_line(reversed(FLAT_COLUMNS))}\n{empty_fields}v3\n"
    )
    (input_dir / "west.csv").write_text("visit_id\nv4\n")
    main(["load", str(input_dir), store.folder.path])
    assert rows_of(store.read("AcceptedVisits").select("visit_id")) == [
        ("v1",),
        ("v3",),
    ]
    assert rows_of(store.read("Quarantine").select("line_no", "reason")) == [
        (2, "bad_header"),
        (3, "malformed"),
    ]
    main(["load", str(input_dir), store.folder.path, "--lenient"])
    assert rows_of(store.read("LoadedVisits").select("visit_id")) == [
        ("v1",),
        ("v2",),
        ("v3",),
    ]


def test_normalize_writes_and_verifies_eleven_tables(spark, tmp_path, caplog):
    rows = generate_dirty_visits(150, seed=5)
    output_dir = tmp_path / "out"
    with caplog.at_level(logging.INFO, "snowloom"):
        main(
            [
                "normalize",
                write_export(tmp_path / "export.csv", rows),
                str(output_dir),
                "--single-files",
            ]
        )

    parsed_rows = [{name: value or None for name, value in row.items()} for row in rows]
    source_dir = write_tables(tmp_path / "source", legacy_visits=parsed_rows)
    store = TableStore(spark, output_dir)
    assert_matches_sql(store.read("FactVisit"), duckdb_sql.FACT_VISIT, source_dir)
    assert_matches_sql(store.read("DimPatient"), duckdb_sql.DIM_PATIENT, source_dir)
    assert_matches_sql(store.read("DimTreatment"), duckdb_sql.DIM_TREATMENT, source_dir)
    assert_matches_sql(
        Snowflake(VISITS, store).row_counts(), duckdb_sql.TABLE_ROW_COUNTS, source_dir
    )
    assert {file.stem for file in output_dir.glob("*.csv")} == {
        dimension.table for dimension in VISITS.generated
    }
    for dimension in VISITS.generated:
        header, *records = read_csv_records(output_dir / f"{dimension.table}.csv")
        assert (tuple(header), len(records)) == (
            dimension.columns,
            store.read(dimension.table).count(),
        )
    assert store.substore("reports").finished_tables() == [
        "Completeness",
        "KeyChecks",
        "KeyFindings",
        "MissingKeys",
    ]
    assert all(
        f"{check} keys:" in caplog.text
        for check in ("provider", "diagnosis", "location", "treatment")
    )
    assert "0 missing, 0 extra" in caplog.text


def test_normalize_parses_backslash_escapes_and_timezone_offsets(
    spark, tmp_path, caplog
):
    def format_record(**fields: str) -> str:
        return ",".join(fields.get(name, "") for name in FLAT_COLUMNS)

    export_path = tmp_path / "export.csv"
    output_dir = tmp_path / "out"
    records = [
        format_record(
            visit_id="1",
            patient_id="a",
            visit_datetime="2020-03-14T10:30:00Z",
            patient_city=r'"say \"hi\", \\"',
        ),
        format_record(
            visit_id="2", patient_id="b", visit_datetime="2021-12-31 00:30+01:00"
        ),
        format_record(
            visit_id="3", patient_id="c", visit_datetime="2021-12-30T23:30:00-05:30"
        ),
        format_record(visit_id="4", visit_datetime="unknown"),
    ]
    export_path.write_text("\n".join([",".join(FLAT_COLUMNS), *records]))
    with caplog.at_level(logging.INFO, "snowloom"):
        main(
            [
                "normalize",
                str(export_path),
                str(output_dir),
                "--escape",
                "\\",
                "--counts-only",
                "--single-files",
                "FactVisit",
            ]
        )

    store = TableStore(spark, output_dir)
    timestamps = [
        datetime(2020, 3, 14, 10, 30),
        datetime(2021, 12, 30, 23, 30),
        datetime(2021, 12, 31, 5),
        None,
    ]
    assert rows_of(store.read("FactVisit").select("visit_id", "visit_date")) == list(
        zip("1234", timestamps)
    )
    patients = rows_of(
        store.read("DimPatient").select("patient_id", "patient_city", "patient_status")
    )
    assert patients[:3] == [
        ("a", 'say "hi", \\', "Inactive"),
        ("b", None, "Inactive"),
        ("c", None, "Active"),
    ]
    assert [file.name for file in output_dir.glob("*.csv")] == ["FactVisit.csv"]
    assert store.substore("reports").finished_tables() == [
        "Completeness",
        "KeyChecks",
        "MissingKeys",
    ]
    assert "visit_datetime: 1 unreadable" in caplog.text


def test_empty_export_produces_empty_tables_with_headers(spark, tmp_path):
    main(
        [
            "normalize",
            write_export(tmp_path / "export.csv", []),
            str(tmp_path / "out"),
            "--single-files",
        ]
    )
    counts_df = Snowflake(VISITS, TableStore(spark, tmp_path / "out")).row_counts()
    assert dict(rows_of(counts_df)) == {table.table: 0 for table in VISITS.tables}
    assert read_csv_records(tmp_path / "out" / "DimLocation.csv") == [
        ["location_id", "clinic_name", "room_number"]
    ]


def test_normalize_supports_custom_layout_and_overwrites_output_on_rerun(
    spark, tmp_path, capsys
):
    export_path = tmp_path / "orders.csv"
    store = TableStore(spark, tmp_path / "out")
    command = [
        "normalize",
        str(export_path),
        store.folder.path,
        "--layout",
        ORDER_LAYOUT,
        "--time-pattern",
        "dd.MM.yyyy",
    ]
    export_path.write_text(ORDER_LINES + "3,01.01.2001,9,Cy,4,AUTO,B1,IRON,5,A,F\n")
    main(command)
    export_path.write_text(ORDER_LINES)
    main([*command, "--format", "parquet", "--show", "2"])
    assert rows_of(store.read("FactOrder").drop("ordered_at")) == [
        ("1", "7", 1, 1),
        ("2", "8", 2, None),
    ]
    assert [row[-1] for row in rows_of(store.read("DimCustomer"))] == [
        "Inactive",
        "Active",
    ]
    assert "DimProductSpotCheck" in capsys.readouterr().out


def test_parquet_export_preserves_types_and_resumes_only_if_unchanged(spark, tmp_path):
    export_path = tmp_path / "orders.parquet"
    store = TableStore(spark, tmp_path / "out")
    command = [
        "normalize",
        str(export_path),
        store.folder.path,
        "--layout",
        ORDER_LAYOUT,
        "--export-format",
        "parquet",
    ]
    orders_pdf = pd.read_csv(io.StringIO(ORDER_LINES))
    orders_pdf[:1].to_parquet(export_path)
    main(command)
    first_write_metadata = store.receipt("FactOrder")
    main([*command, "--resume"])
    assert store.receipt("FactOrder") == first_write_metadata
    orders_pdf.to_parquet(export_path)
    main([*command, "--resume"])
    assert rows_of(store.read("FactOrder").drop("ordered_at")) == [
        (1, 7, 1, 1),
        (2, 8, 2, None),
    ]


def test_merge_upserts_into_tables_with_custom_layout(spark, tmp_path):
    orders_pdf = pd.read_csv(io.StringIO(ORDER_LINES), dtype=str)
    store = TableStore(spark, tmp_path / "out")
    orders_pdf.to_csv(tmp_path / "orders.csv", index=False)
    orders_pdf[:1].assign(
        record_id=1, p_type="GOLD", o_orderdate="1999-01-01"
    ).to_parquet(tmp_path / "later.parquet")
    main(
        [
            "normalize",
            str(tmp_path / "orders.csv"),
            store.folder.path,
            "--layout",
            ORDER_LAYOUT,
        ]
    )
    main(
        [
            "merge",
            str(tmp_path / "later.parquet"),
            store.folder.path,
            "--layout",
            ORDER_LAYOUT,
        ]
    )
    assert rows_of(store.read("FactOrder").select("o_orderkey", "product_id")) == [
        ("1", 3),
        ("2", 2),
    ]
    statuses_df = store.read("DimCustomer").select("c_custkey", "customer_status")
    assert rows_of(statuses_df) == [("7", "Inactive"), ("8", "Active")]


def test_strict_times_fails_before_writing_any_table(spark, tmp_path):
    export_path = tmp_path / "orders.csv"
    output_dir = tmp_path / "out"
    export_path.write_text(ORDER_LINES)
    with pytest.raises((PySparkException, Py4JJavaError), match="Unreadable time"):
        main(
            [
                "normalize",
                str(export_path),
                str(output_dir),
                "--layout",
                ORDER_LAYOUT,
                "--strict-times",
            ]
        )
    assert not output_dir.exists()


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert list(listed_jobs) == list(get_all_jobs())


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in get_all_jobs() if f"| `{name}` |" not in documentation
    ] == []


def test_run_writes_job_tables_and_result(spark, dirty_dir, tmp_path):
    main(["run", "dim_location", dirty_dir, str(tmp_path)])
    store = TableStore(spark, tmp_path)
    assert store.finished_tables() == ["DimLocation", "dim_location"]
    assert_matches_sql(store.read("dim_location"), duckdb_sql.DIM_LOCATION, dirty_dir)


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_table(
        tmp_path / "feed" / "first.parquet",
        "visit_feed",
        generate_dirty_feed(30, seed=6),
    )
    main(
        [
            "stream",
            "feed_quality",
            str(tmp_path / "feed"),
            str(tmp_path / "out"),
            "--state-stores",
            "2",
        ]
    )
    daily_metrics_df = FeedQualityMonitor(TableStore(spark, tmp_path / "out")).result()
    assert rows_of(daily_metrics_df.groupBy().sum("records", "redeliveries")) == [
        (30, 3)
    ]
    state_metadata_df = spark.read.format("state-metadata").load(
        str(tmp_path / "out" / "checkpoint")
    )
    assert (
        state_metadata_df.first().numPartitions,
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (2, "8")
