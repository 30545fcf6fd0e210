"""Test the quantised similarity search against exact all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snowloom.llm import links
from snowloom.llm.duckdb_sql import FIND_SIMILAR_EMBEDDINGS
from snowloom.llm.embedding_dedup import near_duplicate_vectors
from snowloom.llm.jobs import find_similar_embeddings
from tests.llm.corpus import documents, brute_force_connected_components
from tests.support import assert_matches_sql, rows_of

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [math.nan] * 16,
    [math.inf] + [0.0] * 15,
] * 2


def make_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_clusters(vectors: list) -> list[tuple]:
    def normalize(vector: list | None) -> np.ndarray | None:
        values = np.array(vector or [0], float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else None
        )

    def is_similar(left: np.ndarray | None, right: np.ndarray | None) -> bool:
        return (
            left is not None
            and right is not None
            and len(left) == len(right)
            and left @ right >= 0.9
        )

    return brute_force_connected_components(
        dict(enumerate(map(normalize, vectors))), is_similar
    )


@pytest.fixture(scope="module")
def vectors() -> list:
    """Return noise, many exact duplicates, a loose cluster, a transitive chain, and shorter and invalid vectors."""
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    chain = [rng.normal(size=16)]
    for _ in range(30):
        chain.append(make_vector_with_cosine(rng, chain[-1], 0.92))
    cluster = [
        make_vector_with_cosine(rng, centre, 0.95) * rng.uniform(0.01, 100)
        for _ in range(60)
    ]
    valid_vectors = [
        *rng.normal(size=(60, 16)),
        *[centre] * 80,
        *cluster,
        *chain,
        *rng.normal(size=(20, 3)),
    ]
    all_vectors = [vector.tolist() for vector in valid_vectors] + INVALID_EMBEDDINGS
    return [all_vectors[index] for index in rng.permutation(len(all_vectors))]


def test_links_and_clusters_match_brute_force(spark, vectors):
    assert rows_of(
        near_duplicate_vectors(documents(spark, enumerate(vectors), SCHEMA))
    ) == brute_force_clusters(vectors)


def test_small_blocks_and_panels_match_brute_force(large, vectors, monkeypatch):
    monkeypatch.setattr(links, "PANEL_ROWS", 16)
    result_df = near_duplicate_vectors(
        documents(large, enumerate(vectors), SCHEMA), block_bytes=640
    )
    assert rows_of(result_df) == brute_force_clusters(vectors)


@pytest.mark.parametrize("dimensions", [64, 1500])
def test_classifies_pairs_within_quantisation_error_of_threshold(spark, dimensions):
    rng, vectors = np.random.default_rng(1), []
    for pair in range(60):
        # One large component makes the quantisation step coarse for all the others.
        vector = rng.normal(size=dimensions) + 3 * math.sqrt(dimensions) * (
            np.arange(dimensions) == pair
        )
        vectors += [
            vector * 1e200,
            make_vector_with_cosine(rng, vector, 0.9 + (-1) ** pair * 1e-12) * 1e-200,
        ]
    result_df = near_duplicate_vectors(
        documents(spark, enumerate(vector.tolist() for vector in vectors), SCHEMA)
    )
    assert [n_links for _, n_links, _, _ in rows_of(result_df)] == [1, 1, 0, 0] * 30


def test_compares_float_vectors_in_double_precision(spark):
    rng = np.random.default_rng(2)
    pairs = [
        (vector, make_vector_with_cosine(rng, vector, 0.9))
        for vector in rng.normal(size=(60, 64))
    ]
    vectors = np.array(pairs, np.float32).reshape(120, 64).tolist()
    result_df = near_duplicate_vectors(
        documents(spark, enumerate(vectors), "vec_id long, embedding array<float>")
    )
    assert rows_of(result_df) == brute_force_clusters(vectors)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    df = documents(
        spark,
        [
            (1, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (2, None),
            (2, [1.0, 0.1]),
            (None, [1.0, 0.0]),
        ],
        SCHEMA,
    )
    assert rows_of(near_duplicate_vectors(df)) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert rows_of(near_duplicate_vectors(df.limit(0))) == []


def test_job_matches_reference_sql(spark, vectors, tmp_path):
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_matches_sql(
        find_similar_embeddings(spark, str(tmp_path)),
        FIND_SIMILAR_EMBEDDINGS,
        str(tmp_path),
    )
