"""Tests that results are unchanged when tasks fail midway and are retried."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowloom.llm.best_fit import pack_best_fit
from snowloom.llm.byte_network import TrainingConfig
from snowloom.llm.embedding_dedup import near_duplicate_vectors
from snowloom.llm.fingerprints import containment_in_corpus, sketch
from snowloom.llm.jaccard_join import similar_documents
from snowloom.llm.jobs import byte_vocabulary, word_vocabulary
from snowloom.llm.language_id import filter_by_language, train_language_model
from snowloom.llm.line_dedup import drop_repeated_lines
from snowloom.llm.line_index import build_line_index
from snowloom.llm.main_text import main_text
from snowloom.llm.ordered_packing import pack_in_order
from snowloom.llm.partial_matching import score_with_ppm, train_ppm
from snowloom.llm.piece_sampling import PieceSampler
from snowloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text
from tests.support import fail_first_task_attempt, rows_of


def sampled_pieces(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        PieceSampler(resolve_tokenizer_path("piece_bpe_32k.model")).encode(
            "text", "doc_id"
        ),
    )


def contained_in_first_five(docs: DataFrame) -> DataFrame:
    sketched = docs.withColumn("sketch", sketch("text"))
    return containment_in_corpus(sketched, sketched.where("doc_id < 5"))


def with_odd_label(docs: DataFrame) -> DataFrame:
    model = train_language_model(
        docs.withColumn("lang", expr("doc_id % 2")), training=TrainingConfig(steps=100)
    )
    return filter_by_language(docs, model, min_score=0.5, languages=["1"])


def similar_directions(docs: DataFrame) -> DataFrame:
    return near_duplicate_vectors(
        docs.selectExpr(
            "doc_id AS vec_id", "array(sin(doc_id), cos(doc_id)) AS embedding"
        )
    )


OPERATORS = {
    "piece sampling": sampled_pieces,
    "main text": lambda docs: docs.select("doc_id", main_text("text")),
    "fingerprints": contained_in_first_five,
    "language filter": with_odd_label,
    "embedding dedup": similar_directions,
    "line dedup": lambda docs: drop_repeated_lines(docs, build_line_index(docs)),
    "jaccard join": similar_documents,
    "scoring": lambda docs: score_with_ppm(docs, train_ppm(docs)),
    "ordered packing": lambda docs: pack_in_order(
        docs, word_vocabulary(), docs_per_shard=16
    ),
    "best fit": lambda docs: pack_best_fit(docs, byte_vocabulary(), docs_per_shard=16),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    docs = documents(
        spark,
        [
            (key, f"{generate_text(key % 10, 200)}\n{generate_text(key, 5)}")
            for key in range(40)
        ],
    )
    assert (
        rows_of(OPERATORS[name](fail_first_task_attempt(docs)))
        == rows_of(OPERATORS[name](docs))
        != []
    )
