"""Test CSV I/O, table stores, merged tables and scratch storage."""

from __future__ import annotations

import csv
import gzip
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from snowloom.sources import lines, merged
from snowloom.sources.csv import publish_csv_file, read_flat_csv
from snowloom.sources.merged import BucketedTable, MergedTable
from snowloom.sources.scratch import materialize, scratch_scope, get_scratch_root
from snowloom.sources.store import TableStore, UnfinishedTableError
from tests.dirty_tables import EDGE_CASE_STRINGS
from tests.support import LARGE_DATA_CONFIG, create_df, in_order, new_session, rows_of

JOB_FAILURE = (PySparkException, Py4JJavaError)
LINE_ENDINGS = {"LF": "\n", "CRLF": "\r\n", "CR": "\r"}
RECORDS = {
    '1,"a\r\nb"': ("1", "a\r\nb"),
    '2,5" nail': ("2", '5" nail'),
    '"3","c\rd\ne\r"': ("3", "c\rd\ne\r"),
    '4,"id,note\n5,""x""\n"': ("4", 'id,note\n5,"x"\n'),
    "6,": ("6", None),
}


def create_numbers_df(spark, *values):
    return create_df(spark, zip(values), "n long")


def create_failing_df(spark):
    return spark.range(4).selectExpr(
        "if(id < 3, id, raise_error('lost on the way')) AS n"
    )


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "\r",
        "\n",
        '""',
        "\t",
        "\0",
        "\0a\0",
        "\ufeffmark",
    ]
    rows = [
        (a, b, datetime(2022, 3, 14, 1, 2, 3, 456789)) for a in texts for b in texts
    ]
    rows += [(None, None, None)] * 2
    written_df = TableStore(spark, tmp_path, "csv").write(
        "Texts", create_df(spark, rows, "a string, b string, at timestamp")
    )
    assert rows_of(written_df) == in_order(rows)


def test_csv_columns_are_matched_by_name_and_read_as_strings(spark, tmp_path):
    file = tmp_path / "export.csv"
    file.write_text(
        '\ufeffNOTE,unknown,Id\r\n" a,""b""\nc",x,00417e21\r\n"",x,\r\n',
        encoding="utf-8",
        newline="",
    )
    assert rows_of(read_flat_csv(spark, str(file), ["id", "note"])) == [
        ("00417e21", ' a,"b"\nc'),
        (None, None),
    ]


@pytest.mark.parametrize(
    "header", ["id,other", "id,note,NOTE"], ids=["lacking", "repeating"]
)
def test_rejects_header_with_missing_or_duplicate_columns(spark, tmp_path, header):
    (tmp_path / "export.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="exactly once: note"):
        read_flat_csv(spark, str(tmp_path), ["id", "note"])


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,x\n")
    (tmp_path / "b.csv").write_text("note,id\ny,2\n")
    with pytest.raises(JOB_FAILURE, match="header"):
        read_flat_csv(spark, str(tmp_path), ["id", "note"]).collect()


@pytest.fixture
def splitting(spark):
    """Return a session with the large-data config that splits files into input partitions of at most 20 KB."""
    return new_session(
        spark, LARGE_DATA_CONFIG | {"spark.sql.files.maxPartitionBytes": "20000"}
    )


def test_lines_are_numbered_per_file_across_input_splits(splitting, tmp_path):
    line_counts = {"long": 9000, "short": 3, "tiny": 1}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {number}\r\n" for number in range(1, count + 1)),
            newline="",
        )
    numbered_lines = rows_of(lines.read_lines(splitting, str(tmp_path)))
    assert len(numbered_lines) == sum(line_counts.values())
    assert all(
        text == f"{Path(file).name} {number}" for file, number, text in numbered_lines
    )


@pytest.mark.parametrize("copies", [1, 3000], ids=["small", "large"])
@pytest.mark.parametrize("line_end", LINE_ENDINGS.values(), ids=LINE_ENDINGS)
def test_csv_parsing_is_consistent_across_file_sizes(
    splitting, tmp_path, line_end, copies
):
    (tmp_path / "export.csv").write_text(
        line_end.join(["", "id,note", *list(RECORDS) * copies, ""]), newline=""
    )
    for line_end_option in (None, line_end):
        df = read_flat_csv(
            splitting, str(tmp_path), ["id", "note"], line_end=line_end_option
        )
        assert rows_of(df) == in_order(list(RECORDS.values()) * copies)


def test_reads_compressed_files_with_different_line_endings(spark, tmp_path):
    for name, line_end in LINE_ENDINGS.items():
        (tmp_path / f"with {name}.csv.gz").write_bytes(
            gzip.compress(line_end.join(["id,note", *RECORDS]).encode())
        )
    (tmp_path / "empty.csv").touch()
    assert rows_of(read_flat_csv(spark, str(tmp_path), ["id", "note"])) == in_order(
        list(RECORDS.values()) * 3
    )


def test_csv_is_split_across_tasks_when_multi_line_is_disabled(splitting, tmp_path):
    (tmp_path / "export.csv").write_text("id,note\r" + '1,5" nail\r' * 9000, newline="")
    df = read_flat_csv(splitting, str(tmp_path), ["id", "note"], multi_line=False)
    assert rows_of(df) == [("1", '5" nail')] * 9000
    assert df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_reads_backslash_escaped_quotes_and_backslashes(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a,"\\\n', repeat=length)
    ]
    fields = [
        '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"' for text in texts
    ]
    (tmp_path / "export.csv").write_text(
        "a,b\n" + "".join(f"{field},{field}\n" for field in fields)
    )
    assert rows_of(
        read_flat_csv(spark, str(tmp_path), ["a", "b"], escape="\\")
    ) == in_order(zip(texts, texts))


def test_publish_overwrites_existing_file_and_leaves_no_temp_files(spark, tmp_path):
    output_dir = tmp_path / "new" / "folder"
    for rows in ([(9, "earlier")], [(2, "two\nlines"), (1, 'a,"b"')]):
        publish_csv_file(
            create_df(spark, rows, "id long, name string"),
            str(output_dir),
            "Names.csv",
            order_by=["id"],
        )
    assert [entry.name for entry in output_dir.iterdir()] == ["Names.csv"]
    with open(output_dir / "Names.csv", newline="") as file:
        assert list(csv.reader(file)) == [
            ["id", "name"],
            ["1", 'a,"b"'],
            ["2", "two\nlines"],
        ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_partially_written_table_is_not_marked_finished(spark, tmp_path, file_format):
    store = TableStore(spark, tmp_path, file_format)
    store.write("Numbers", create_numbers_df(spark, 1))
    with pytest.raises(JOB_FAILURE):
        store.write("Numbers", create_failing_df(spark))
    with pytest.raises(UnfinishedTableError):
        store.read("Numbers")
    assert rows_of(store.write("Numbers", create_numbers_df(spark, 2))) == [(2,)]


def test_finished_tables_excludes_previous_runs(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write_all(Old=create_numbers_df(spark, 1), New=create_numbers_df(spark, 1))
    store.begin_run()
    store.write("New", create_numbers_df(spark, 2))
    assert TableStore(spark, tmp_path).finished_tables() == ["New"]


def test_store_does_not_overwrite_tables_it_does_not_own(spark, tmp_path):
    create_numbers_df(spark, 1).write.parquet(str(tmp_path / "Theirs"))
    with pytest.raises(FileExistsError):
        TableStore(spark, tmp_path).write("Theirs", create_numbers_df(spark, 2))
    with pytest.raises(ValueError, match="table name"):
        TableStore(spark, tmp_path / "Theirs" / "inner").write(
            "..", create_numbers_df(spark, 2)
        )
    assert rows_of(spark.read.parquet(str(tmp_path / "Theirs"))) == [(1,)]


def create_parts_df(spark, *rows):
    return create_df(spark, rows, "n long, group int")


def create_partitioned_table(spark, store_dir, file_format="parquet") -> MergedTable:
    return MergedTable(
        TableStore(spark, store_dir, file_format), "Parts", "part", col("group")
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rewrite_handles_empty_and_null_partitions_and_leaves_no_stale_data(
    spark, tmp_path, file_format
):
    table = create_partitioned_table(spark, tmp_path, file_format)
    table.replace(create_parts_df(spark, (1, 1), (2, 2), (3, 3), (4, None)))
    table.rewrite(create_parts_df(spark, (5, 1)), vacated=table.read([1, 2, None]))
    assert rows_of(table.read()) == [(3, 3), (5, 1)]
    for number in (6, 7):
        table.rewrite(create_parts_df(spark, (number, 2)))
    recursive_reader = spark.read.schema("n long, group int").options(
        recursiveFileLookup=True, header=True
    )
    assert rows_of(recursive_reader.load(str(tmp_path / "Parts"), file_format)) == [
        (3, 3),
        (5, 1),
        (7, 2),
    ]
    assert table.store.working_store().read("PartsStaged").isEmpty()


def test_failure_during_staging_leaves_table_unchanged(spark, tmp_path):
    create_partitioned_table(spark, tmp_path).replace(create_parts_df(spark, (1, 1)))
    with pytest.raises(JOB_FAILURE):
        create_partitioned_table(spark, tmp_path).replace(
            create_failing_df(spark).withColumn("group", lit(1))
        )
    assert rows_of(create_partitioned_table(spark, tmp_path).read()) == [(1, 1)]


@pytest.mark.parametrize("change", [MergedTable.replace, MergedTable.rewrite])
def test_next_job_recovers_commit_interrupted_after_deleting_old_files(
    spark, tmp_path, monkeypatch, change
):
    def truncate_partition_and_fail(*_, **__):
        create_numbers_df(spark).write.parquet(
            str(tmp_path / "Parts" / "part=1"), mode="overwrite"
        )
        raise InterruptedError

    table = create_partitioned_table(spark, tmp_path)
    table.replace(create_parts_df(spark, (1, 1), (2, 2)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "write_partitions", truncate_partition_and_fail)
        patch.setattr(MergedTable, "_write_whole", truncate_partition_and_fail)
        change(table, table.read().withColumn("n", col("n") * 10), batch_id=7)
    reopened = create_partitioned_table(spark, tmp_path)
    assert (rows_of(reopened.read()), reopened.notes["batch_id"]) == (
        [(10, 1), (20, 2)],
        7,
    )


def test_bucket_count_increases_as_table_grows(spark, tmp_path, monkeypatch):
    store = TableStore(spark, tmp_path)
    BucketedTable(store, "Numbers", "n").replace(create_numbers_df(spark, *range(200)))
    monkeypatch.setattr(merged, "BYTES_PER_BUCKET", 200)
    table = BucketedTable(store, "Numbers", "n")
    table.merge(create_numbers_df(spark, 199, 200), lambda df: df.distinct())
    assert table.notes["buckets"] > 2 * merged.MIN_BUCKETS
    assert rows_of(table.read()) == list(zip(range(201)))


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path: Path
):
    (tmp_path / "of_another_job").write_text("keep me")
    session = new_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch_scope(session):
        written_df = materialize(create_numbers_df(session, 1))
        assert all(
            str(tmp_path) in file for file in written_df.inputFiles()
        ) and rows_of(written_df) == [(1,)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["of_another_job"]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
