"""Tests that normalizing and denormalizing a snowflake schema avoid repeated shuffles of wide rows."""

from __future__ import annotations

from snowloom import Snowflake, TableStore
from snowloom.operators.facts import build_fact
from snowloom.operators.survivors import first_per_key
from snowloom.plans.layout import Fact, Layout, NaturalDimension
from snowloom.sources.scratch import materialize
from tests.support import new_session, random_text_exprs, rows_of, measure_shuffle_bytes


def test_deduplication_shuffles_only_rows_with_duplicate_keys(large):
    flat_df = materialize(
        large.range(10_000).selectExpr(
            "nullif(id % 9500, 7) AS sale", *random_text_exprs("id", 12)
        )
    )
    text_columns = tuple(flat_df.columns[1:])
    layout = Layout(
        (), Fact("FactSale", "sale", text_columns, survivor_order=text_columns)
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        large, lambda: flat_df.repartition("sale")
    )
    assert (
        measure_shuffle_bytes(large, lambda: build_fact(flat_df, layout, {}))
        < full_shuffle_bytes / 3
    )
    assert rows_of(build_fact(flat_df, layout, {})) == rows_of(
        first_per_key(flat_df, ["sale"], text_columns)
    )


def test_wide_table_shuffles_each_value_once_and_preserves_null_and_skewed_keys(
    large, tmp_path
):
    key_exprs = {
        "shop": "if(id % 2 = 0, 0, id % 301)",
        "till": "nullif(id % 7, 3)",
        "clerk": "id % 53",
        "item": "id % 400",
    }
    text_exprs = (expr for key in key_exprs for expr in random_text_exprs(key, 4, key))
    flat_df = large.range(6000).selectExpr(
        "nullif(id, 5) AS sale",
        *(f"{expr} AS {key}" for key, expr in key_exprs.items()),
    )
    flat_df = materialize(
        flat_df.selectExpr("*", *text_exprs, *random_text_exprs("sale", 4, "note"))
    )
    dimensions = tuple(
        NaturalDimension(key.title(), key, tuple(f"{key}_{n}" for n in range(4)))
        for key in key_exprs
    )
    fact = Fact("FactSale", "sale", (*key_exprs, *flat_df.columns[-4:]))
    snowflake = Snowflake(Layout(dimensions, fact), TableStore(large, tmp_path))
    snowflake.normalize(flat_df)
    assert measure_shuffle_bytes(
        large, snowflake.wide_table
    ) < 1.5 * measure_shuffle_bytes(large, lambda: flat_df.repartition("sale"))
    assert rows_of(snowflake.wide_table().select(flat_df.columns)) == rows_of(flat_df)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    for codec, settings in {
        "zstd": {},
        "snappy": {"spark.sql.parquet.compression.codec": "snappy"},
    }.items():
        session = new_session(spark, settings)
        written_df = TableStore(session, tmp_path).write(codec, session.range(3))
        assert {file.split(".")[-2] for file in written_df.inputFiles()} == {codec}
