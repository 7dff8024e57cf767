"""Tests for language identification: gradients, held-out accuracy and training data selection."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from termlake.llm import queries
from termlake.llm.gru import PADDING, ByteGru
from termlake.llm.language import LanguageTrainingConfig, fit_language_model
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import create_df, get_sample_lake_path

FAST_TRAINING = LanguageTrainingConfig(steps=40)
LATIN_TO_GREEK = str.maketrans("abdefgiklmnoprstuvzé", "αβδεφγικλμνοπρστυωζη")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(generate_text(seed, 40), "latin") for seed in range(30)] + [
        (generate_text(1, 40).translate(LATIN_TO_GREEK), "greek")
    ] * 2
    return create_df(
        spark,
        "text string, lang string",
        *rows,
        (None, "none"),
        ("123", "digits"),
        ("word", None)
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 2, rng))
    )
    symbols = rng.integers(0, 3, (6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 1] = PADDING

    def compute_loss():
        return -np.log(
            network.probabilities(symbols)[:, labels, np.arange(4)][symbols != PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        loss_minus = compute_loss()
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_predicts_language_of_held_out_documents(spark):
    true_labels = dict(sample_rows("sf0.01", columns=("doc_id", "lang")))
    report = queries.language_id(spark, get_sample_lake_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in report) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out]
        )
        >= 0.97
    )


def test_predict_pools_over_full_text_and_handles_edge_cases(spark, labelled):
    model = fit_language_model(labelled, FAST_TRAINING)
    assert model.languages == ("greek", "latin")
    rows = edge_case_rows() + [
        (1, generate_text(1, 2000) + generate_text(2, 6000).translate(LATIN_TO_GREEK)),
        (2, "12 + 34 😀"),
    ]
    predictions = model.predict(create_corpus_df(spark, rows)).collect()
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(rows)
    assert {predictions_by_id[doc_id] for doc_id in (2, 1001, 1002, 1003)} == {
        ("und", 0.0)
    }
    assert predictions_by_id[1006][0] == "latin" and predictions_by_id[1006][1] > 0.95
    assert predictions_by_id[1][0] == "greek" and 0.7 < predictions_by_id[1][1] < 0.9


def test_training_is_independent_of_row_order(labelled):
    model, reordered_model = (
        fit_language_model(df, FAST_TRAINING)
        for df in (labelled, labelled.orderBy(F.desc("text")))
    )
    assert all(map(np.array_equal, model.network, reordered_model.network))


def test_model_without_training_examples_predicts_undetermined(spark, labelled):
    model = fit_language_model(labelled.filter("lang IS NULL"), FAST_TRAINING)
    assert model.predict(create_corpus_df(spark, [(1, "word")])).collect() == [
        (1, "und", 0.0)
    ]
