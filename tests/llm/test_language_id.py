"""Test language identification: network gradients, held-out accuracy, and the language filter."""

from __future__ import annotations

import numpy as np
import pytest

from snowloom.llm.byte_network import ByteNetwork, TrainingConfig
from snowloom.llm.jobs import identify_languages, read_documents
from snowloom.llm.language_id import (
    LanguageModel,
    filter_by_language,
    predict_language,
    read_language_model,
    train_language_model,
    write_language_model,
)
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import data_dir, rows_of

SCHEMA = "doc_id long, text string, lang string"
LABELLED_ROWS = [
    (seed, generate_text(seed, 20 + 9 * seed, language), language)
    for language in SYLLABLES
    for seed in range(30)
]
INVALID_ROWS = [
    (1, None, "xx"),
    (2, "", "xx"),
    (3, "123", "xx"),
    (None, generate_text(1, 50), None),
]
SHORT_TRAINING = TrainingConfig(steps=200)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        documents(spark, LABELLED_ROWS + INVALID_ROWS, SCHEMA), training=SHORT_TRAINING
    )


def collect_predictions(spark, model: LanguageModel, rows) -> list[tuple]:
    predictions_df = documents(spark, rows).withColumn(
        "found", predict_language("text", model)
    )
    return rows_of(predictions_df.select("doc_id", "found.*"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.5, shape) for shape in [(256, 3), (2, 3, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(0, 6, (5, 7)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in vars(network.gradients(windows, labels)).items():
        weights = getattr(network, name).reshape(-1)
        for index in range(min(len(weights), 24)):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient.ravel()[index], abs=1e-4
            )


def test_identifies_short_unseen_texts(spark, model):
    languages = [language for language in SYLLABLES for _ in range(50)]
    texts = [
        generate_text(f"new {doc_id}", 6, language)
        for doc_id, language in enumerate(languages)
    ]
    predictions = collect_predictions(spark, model, enumerate(texts))
    assert model.languages == tuple(sorted(SYLLABLES))
    assert (
        sum(language == languages[doc_id] for doc_id, language, _ in predictions) >= 198
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    ((_, language, score),) = collect_predictions(
        spark,
        model,
        [(1, f"{generate_text(1, 3000, 'de')} {generate_text(2, 9000, 'fr')}")],
    )
    assert language == "fr"
    assert score == pytest.approx(0.75, abs=0.05)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions = collect_predictions(spark, model, make_edge_case_rows())
    assert len(predictions) == len(make_edge_case_rows())
    assert [doc_id for doc_id, language, _ in predictions if language == "und"] == [
        0,
        1,
        2,
        3,
        5,
        None,
    ]
    assert all(
        0 <= score <= 1 and (score == 0) == (language == "und")
        for _, language, score in predictions
    )
    assert collect_predictions(spark, model, []) == []


def test_training_is_independent_of_ids_row_order_and_partitioning(spark, model):
    renumbered_rows = [
        (7, text, language)
        for _, text, language in reversed(LABELLED_ROWS + INVALID_ROWS)
    ]
    retrained_model = train_language_model(
        documents(spark, renumbered_rows, SCHEMA).repartition(5),
        training=SHORT_TRAINING,
    )
    assert np.array_equal(retrained_model.network.kernel, model.network.kernel)


def test_model_round_trip_preserves_predictions(spark, model, tmp_path):
    for name, original_model in {
        "trained": model,
        "untrained": LanguageModel((), None, 128),
    }.items():
        write_language_model(spark, original_model, str(tmp_path / name))
        loaded_model = read_language_model(spark, str(tmp_path / name))
        rows = [(doc_id, text) for doc_id, text, _ in LABELLED_ROWS]
        assert collect_predictions(spark, loaded_model, rows) == collect_predictions(
            spark, original_model, rows
        )


def test_small_training_sample_includes_rare_language(spark):
    rows = [
        (doc_id, generate_text(doc_id, 40, language), language)
        for doc_id, language in enumerate(["en"] * 2000 + ["ru"] * 5)
    ]
    trained_model = train_language_model(
        documents(spark, rows, SCHEMA), max_examples=20, training=SHORT_TRAINING
    )
    assert trained_model.languages == ("en", "ru")


@pytest.mark.parametrize("rows", [[], INVALID_ROWS])
def test_predicts_undetermined_without_valid_training_rows(spark, rows):
    untrained_model = train_language_model(documents(spark, rows, SCHEMA))
    assert collect_predictions(spark, untrained_model, [(1, "text")]) == [
        (1, "und", 0.0)
    ]
    assert filter_by_language(
        documents(spark, [(1, "text")]), untrained_model
    ).isEmpty()


def test_filter_drops_low_confidence_predictions_and_excluded_languages(spark, model):
    mixed_language_text = " ".join(
        generate_text(1, 200, language) for language in SYLLABLES
    )
    docs = documents(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(2, 50, "de")),
            (3, mixed_language_text),
            (4, "42"),
            (5, None),
        ],
    )
    assert rows_of(filter_by_language(docs, model)) == rows_of(
        docs.where("doc_id <= 2")
    )
    assert rows_of(
        filter_by_language(docs, model, languages=["de"]).select("doc_id")
    ) == [(2,)]


def test_held_out_accuracy_on_sample_documents(spark):
    predictions_df = identify_languages(spark, data_dir("sf0.01")).join(
        read_documents(spark, data_dir("sf0.01")), "doc_id"
    )
    is_correct = rows_of(
        predictions_df.where("held_out").selectExpr("lang_pred = lang")
    )
    assert len(is_correct) > 300
    assert np.mean(is_correct) > 0.95
