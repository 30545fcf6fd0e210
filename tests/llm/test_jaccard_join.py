"""Test the banded LSH join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat_ws, expr, lit

from snowloom.llm import ids, jaccard_join, links
from snowloom.llm.jaccard_join import (
    Banding,
    JaccardJoin,
    drop_near_duplicates,
    similar_documents,
)
from snowloom.llm.jobs import find_similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_connected_components,
    generate_text,
)
from tests.llm.test_fingerprints import get_shingles
from tests.support import data_dir, create_df, rows_of


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_clusters(rows: list[tuple[int, str | None]]) -> list[tuple]:
    def is_similar(left: tuple, right: tuple) -> bool:
        overlap = len(left[1] & right[1])
        return left[0] == right[0] or (
            overlap > 0 and overlap / (len(left[1]) + len(right[1]) - overlap) >= 0.8
        )

    return brute_force_connected_components(
        {doc_id: (text or "", get_shingles(text)) for doc_id, text in rows}, is_similar
    )


@pytest.fixture(scope="module")
def mixed_rows() -> list[tuple[int, str | None]]:
    """Return many exact duplicates, borderline near-duplicates, a transitive chain, a shared passage, and edge cases."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 80)
    chain = generate_text("chain", 500).split()
    texts = (
        [base] * 60
        + [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(90)]
        + [base.upper()]
    )
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(seed, 5 + seed)}" for seed in range(30)]
    texts += [
        passage,
        *(f"{passage} {generate_text(seed, 19 + seed % 3)}" for seed in range(200)),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "X",
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), 500, 0),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_links_and_clusters_match_brute_force(spark, mixed_rows):
    assert rows_of(
        similar_documents(documents(spark, mixed_rows))
    ) == brute_force_clusters(mixed_rows)


def test_large_bucket_and_multi_block_paths_match_brute_force(
    large, mixed_rows, monkeypatch
):
    monkeypatch.setattr(links, "PANEL_ROWS", 7)
    monkeypatch.setattr(jaccard_join, "LARGE_BUCKET", 5)
    monkeypatch.setattr(ids, "MAX_BROADCAST_IDS", 0)
    result_df = similar_documents(
        documents(large, mixed_rows), join=JaccardJoin(block_bytes=15_000)
    )
    assert rows_of(result_df) == brute_force_clusters(mixed_rows)


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark,
):
    size, base = 50_000, generate_text("base", 150)
    cluster_df = (
        spark.range(size)
        .select("id", concat_ws(" ", lit(base), "id"))
        .toDF("doc_id", "text")
    )
    truncated_rows = [
        (-1, " ".join(base.split()[:125])),
        (-2, " ".join(base.split()[:90])),
    ]
    result_df = similar_documents(
        cluster_df.union(create_df(spark, truncated_rows, "doc_id long, text string"))
    )
    result_df = result_df.groupBy("class_id", "n_links").count()
    assert rows_of(result_df) == [(-2, 0, 1), (-1, size, size + 1)]


def test_finds_single_pair_among_many_texts_sharing_long_passage(spark):
    suffix_words = expr(
        "array_join(transform(sequence(1, 40), n -> concat(greatest(id, 1), 'x', n)), ' ')"
    )
    docs = spark.range(50_000).select(
        "id", concat_ws(" ", lit(generate_text("passage", 120)), suffix_words, "id")
    )
    result_df = similar_documents(docs.toDF("doc_id", "text"))
    assert rows_of(result_df.where("n_links > 0")) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(200):
        words = [f"w{pair}x{index}" for index in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    actual = rows_of(similar_documents(documents(spark, rows)))
    assert [n_links for _, n_links, _, _ in actual] == [1, 1, 0, 0] * 100


def test_chooses_most_selective_banding_for_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= Banding(31, 6).recall(0.8)
    with pytest.raises(ValueError, match="can't reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, apply_random_edits(text_a, 1, 0)),
        (3, text_b),
        (3, text_c),
        (None, text_a),
        (4, None),
    ]
    docs = documents(spark, rows)
    assert rows_of(similar_documents(docs)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df.select("doc_id")) == [(1,), (3,), (4,), (None,)]


def test_handles_empty_input(spark):
    assert rows_of(similar_documents(documents(spark, []))) == []


def test_job_matches_brute_force_on_sample_documents(spark):
    docs = pq.read_table(
        f"{data_dir('sf0.001')}/documents.parquet", columns=["doc_id", "text"]
    )
    assert rows_of(
        find_similar_documents(spark, data_dir("sf0.001"))
    ) == brute_force_clusters(rows_of(docs))
