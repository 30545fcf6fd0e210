"""Test that each pipeline stage processes the previous stage's output and leaves clean documents unchanged."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from corpus_pipeline import STAGES, run
from snowloom.llm.jobs import read_documents, word_vocabulary
from snowloom.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import reference_token_ids
from tests.support import rows_of

BANNER = generate_text("banner", 12)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 120, language), language)
    for doc_id, language in enumerate(["en", "de", "fr"] * 10)
]
CLEAN_ROWS += [
    (30, generate_text("long", 100_000), "en"),
    (31, generate_text("unlabelled", 50), None),
    (None, generate_text("no id", 50), "en"),
]
NO_LANGUAGE_ROWS = [(40, None, "en"), (41, "", "de"), (42, "12 + 34", None)]
BANNER_ROWS = [
    (50, BANNER, "en"),
    *((doc_id, f"{BANNER}\n{generate_text(doc_id, 60)}", "en") for doc_id in (51, 52)),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[2],
    (60, CLEAN_ROWS[0][1], "en"),
    (61, f"{CLEAN_ROWS[1][1]} ein", "de"),
]


def write_data_folder(spark: SparkSession, output_dir: Path, rows: list[tuple]) -> str:
    rows = [
        (doc_id, text, language, None, len(text or ""))
        for doc_id, text, language in rows
    ]
    docs = documents(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + NO_LANGUAGE_ROWS + BANNER_ROWS + DUPLICATE_ROWS,
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, folder):
    source_df = docs = read_documents(spark, folder)
    without_banner = [(51, generate_text(51, 60), "en"), BANNER_ROWS[2]]
    expected = [
        CLEAN_ROWS + BANNER_ROWS + DUPLICATE_ROWS,
        CLEAN_ROWS + without_banner + DUPLICATE_ROWS,
        CLEAN_ROWS + without_banner,
    ]
    for (_, stage), rows in zip(STAGES[:-1], expected, strict=True):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        assert sorted(
            rows_of(docs.select("doc_id", "text", "lang")), key=repr
        ) == sorted(rows, key=repr)
        assert docs.where("n_chars <> length(text) OR n_lines <> 'extra'").isEmpty()


def test_packed_token_ids_match_retained_documents(spark, folder):
    retained_texts = {doc_id: text for doc_id, text, _ in CLEAN_ROWS} | {
        51: generate_text(51, 60),
        52: BANNER_ROWS[2][1],
    }
    token_ids_by_doc: dict[int | None, list[int]] = {}
    for doc_id, _, ids in rows_of(run(spark, folder).select("doc_id", "start", "ids")):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    assert token_ids_by_doc == dict(
        zip(
            retained_texts,
            reference_token_ids(word_vocabulary(), list(retained_texts.values())),
        )
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_data_folder(spark, tmp_path, [])).isEmpty()
