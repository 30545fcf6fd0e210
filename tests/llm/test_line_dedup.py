"""Test the perfect hash, and line deduplication with both broadcast and sharded index lookups."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import sha2

from snowloom.llm import line_dedup, line_index
from snowloom.llm.duckdb_sql import DEDUPLICATE_LINES
from snowloom.llm.jobs import deduplicate_lines
from snowloom.llm.line_dedup import drop_repeated_lines
from snowloom.llm.line_index import build_line_index
from snowloom.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, data_dir, get_final_plan, rows_of

PARAMETRIZE_BROADCAST = pytest.mark.parametrize(
    "broadcast_lines", [10**6, -1], ids=["broadcast", "at shards"]
)
LINE = "a line of more than twenty characters"


@pytest.mark.parametrize("n_keys", [0, 1, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.of_keys(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * n_keys + 512


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of_keys(np.ones((2, 2), np.uint64))


@PARAMETRIZE_BROADCAST
def test_matches_reference_sql_with_many_shards_and_skewed_lines(
    large, tmp_path, monkeypatch, broadcast_lines
):
    monkeypatch.setattr(line_index, "LINES_PER_SHARD", 8)
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 50)
    variants = [
        LINE,
        LINE.upper(),
        f" \t{LINE}\r",
        f"\xa0{LINE}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "short",
        "",
    ]
    line_pool = variants * 20 + [generate_text(seed, 6) for seed in range(300)]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(200)),
    ]
    texts.append("\n".join(f"{generate_text(seed, 5)}\n{LINE}" for seed in range(3000)))
    pq.write_table(
        pa.table({"doc_id": range(0, -len(texts), -1), "text": texts}),
        tmp_path / "documents.parquet",
    )
    docs = documents(large, rows_of(pq.read_table(tmp_path / "documents.parquet")))
    deduplicated_df = drop_repeated_lines(
        docs, build_line_index(docs), broadcast_lines=broadcast_lines
    )
    assert deduplicated_df.columns == [*docs.columns, "n_dropped"]
    digests_df = deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
    assert_matches_sql(digests_df, DEDUPLICATE_LINES, str(tmp_path))


@PARAMETRIZE_BROADCAST
def test_handles_duplicate_ids_null_ids_and_empty_input(spark, broadcast_lines):
    def collect_deduplicated(docs, indexed_docs):
        result_df = drop_repeated_lines(
            docs, build_line_index(indexed_docs), broadcast_lines=broadcast_lines
        )
        return rows_of(result_df.select("doc_id", "text", "n_lines", "n_dropped"))

    docs = documents(
        spark, [(-5, LINE), (-5, LINE), (None, f"a\n{LINE}\nb"), (None, None)]
    )
    assert collect_deduplicated(docs, docs) == [
        (-5, LINE, 1, 0),
        (-5, LINE, 1, 0),
        (None, "", 1, 0),
        (None, "a\nb", 3, 1),
    ]
    assert [row[3] for row in collect_deduplicated(docs, docs.limit(0))] == [0, 0, 0, 0]
    assert collect_deduplicated(docs.limit(0), docs) == []


def test_preserves_map_column_with_heavily_duplicated_row(large):
    docs = large.range(3000).selectExpr(
        "bigint(id = 0) AS doc_id", f"'{LINE}' AS text", "map('a', 1) AS tags"
    )
    deduplicated_df = drop_repeated_lines(
        docs, build_line_index(docs), broadcast_lines=-1
    )
    assert rows_of(deduplicated_df.groupBy("doc_id", "text", "tags.a").count()) == [
        (0, "", 1, 2999),
        (1, LINE, 1, 1),
    ]


def test_rejects_threshold_below_index_min_documents(spark):
    docs = documents(spark, [])
    with pytest.raises(ValueError, match="at least 5"):
        drop_repeated_lines(docs, build_line_index(docs, min_documents=5))


def test_job_matches_reference_sql_without_shuffling_text(spark):
    result_df = deduplicate_lines(spark, data_dir("sf0.01"))
    assert_matches_sql(result_df, DEDUPLICATE_LINES, data_dir("sf0.01"))
    plan = get_final_plan(result_df.where("n_dropped > 0"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
