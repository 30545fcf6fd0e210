"""Check that a merge shuffles only changed rows, writes each table once and compacts small files."""

from __future__ import annotations

from snowloom import Snowflake, TableStore
from snowloom.incremental.warehouse import merge_records
from snowloom.plans.layout import Fact, Layout
from snowloom.sources import merged
from snowloom.sources.merged import BucketedTable, MergedTable
from snowloom.sources.scratch import materialize
from tests.support import random_text_exprs, rows_of, measure_shuffle_bytes


def test_small_batch_merge_avoids_full_shuffle_and_writes_table_once(
    large, tmp_path, monkeypatch
):
    flat_df = materialize(
        large.range(10_000).selectExpr(
            "nullif(id, 0) AS sale", *random_text_exprs("id", 8)
        )
    )
    updates_df = materialize(
        large.range(9800, 10_200).selectExpr(
            "id AS sale", *random_text_exprs("-id", 8), "id AS record_id"
        )
    )
    layout = Layout((), Fact("FactSale", "sale", tuple(flat_df.columns[1:])))
    store = TableStore(large, tmp_path)
    Snowflake(layout, store).normalize(flat_df)
    baseline_bytes = measure_shuffle_bytes(large, lambda: flat_df.repartition("sale"))
    staged_tables = []

    def spy_on_stage(table, *args, original_stage=MergedTable._stage, **kwargs):
        staged_tables.append(table.name)
        original_stage(table, *args, **kwargs)

    monkeypatch.setattr(MergedTable, "_stage", spy_on_stage)
    assert (
        measure_shuffle_bytes(
            large,
            lambda: merge_records(store, layout, updates_df.where("sale % 2 = 0")),
        )
        < baseline_bytes / 4
    )
    assert (
        measure_shuffle_bytes(
            large,
            lambda: merge_records(store, layout, updates_df.where("sale % 2 = 1")),
        )
        < baseline_bytes / 4
    )
    assert staged_tables.count("FactSale") == 2
    expected_df = flat_df.where("sale IS NULL OR sale < 9800").unionByName(
        updates_df, allowMissingColumns=True
    )
    assert rows_of(
        large.read.parquet(str(tmp_path / "FactSale")).drop("bucket")
    ) == rows_of(expected_df)


def test_merge_compacts_partitions_that_would_exceed_file_limit(
    large, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_FILES_PER_PARTITION", 1)
    table = BucketedTable(TableStore(large, tmp_path), "Numbers", "id")
    table.replace(large.range(200))
    table.merge(large.range(150, 400), lambda df: df.distinct())
    assert len(table.read().inputFiles()) == merged.MIN_BUCKETS
    assert rows_of(table.read()) == list(zip(range(400)))
