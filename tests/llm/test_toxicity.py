"""Tests for toxicity severity grading on held-out documents."""

import random

import numpy as np
import pytest

from termlake.llm import queries
from termlake.llm.toxicity import (
    SeverityTrainingConfig,
    SparseMatrix,
    fit_cumulative_logit,
    fit_severity_model,
)
from termlake.sources.lake import ParquetFolder
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import create_df, get_sample_lake_path

# Made-up placeholder words for mild and severe insults.
INSULTS_BY_GRADE = [[], ["whiffler", "joxy"], ["quaxhead", "yuckwit"]]


def grades(spark, rows):
    return create_df(spark, "doc_id long, grade long", *rows)


def generate_graded_text(seed, grade, length=40):
    return " ".join(
        [
            generate_text(seed, length),
            *random.Random(seed).sample(INSULTS_BY_GRADE[grade], min(grade, 1))
            * (length // 40),
        ]
    )


def test_cumulative_logit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = [-0.5, 1.0, 2.5]
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_logit(
        SparseMatrix(*features.nonzero(), np.ones(features.sum())),
        labels,
        4,
        SeverityTrainingConfig(),
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_grades_unseen_documents_including_long_texts_and_edge_cases(spark):
    train_rows = [
        (doc_id, generate_graded_text(doc_id, doc_id % 3, 40 << doc_id % 5))
        for doc_id in range(300)
    ]
    labels = [(doc_id, 5 * (doc_id % 3)) for doc_id, _ in train_rows]
    labels += [(2, 0), (None, 5), (4, None), (1001, 0), (999, 5)]
    model = fit_severity_model(
        create_corpus_df(spark, train_rows + train_rows[:5] + edge_case_rows()),
        grades(spark, labels),
    )
    assert model.grades == (0, 5, 10) and model.thresholds[0] < model.thresholds[1]

    test_rows = [
        (doc_id, generate_graded_text(doc_id, doc_id % 3, 3000 if doc_id < 403 else 40))
        for doc_id in range(400, 460)
    ]
    for row in model.predict(create_corpus_df(spark, test_rows)).collect():
        assert row.grade == 5 * (row.doc_id % 3)
        assert (
            row.expected_severity
            == pytest.approx(5 * sum(row.p_above))
            == pytest.approx(row.grade, abs=1.5)
        )
    assert [
        row.grade
        for row in model.predict(create_corpus_df(spark, edge_case_rows())).collect()
    ] == [0] * len(edge_case_rows())

    single_insult_rows = enumerate(
        f"{generate_text(1, 3000)} {word}"
        for word in ("", INSULTS_BY_GRADE[1][0], INSULTS_BY_GRADE[2][0])
    )
    clean_score, mild_score, severe_score = (
        row.expected_severity
        for row in sorted(
            model.predict(create_corpus_df(spark, single_insult_rows)).collect()
        )
    )
    assert 2 * clean_score < mild_score < severe_score / 2


@pytest.mark.parametrize(
    "labels, severity", [([], 0), ([(1, 3), (2, 3)], 3), ([(1, 0), (2, 1)], 0.5)]
)
def test_predicts_mean_grade_when_labels_are_uninformative(spark, labels, severity):
    docs_df = create_corpus_df(spark, [(1, "one"), (2, "two")])
    predictions = (
        fit_severity_model(docs_df, grades(spark, labels)).predict(docs_df).collect()
    )
    assert [row.expected_severity for row in predictions] == pytest.approx(
        [severity] * 2
    )


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark):
    lake = ParquetFolder(spark, get_sample_lake_path("sf0.1"))
    docs_df = lake.table("documents")
    labels_df = lake.table("labels")
    model = fit_severity_model(
        docs_df,
        labels_df.filter("doc_id % 4 > 0").selectExpr("doc_id", "toxic AS grade"),
    )
    held_out = (
        model.predict(docs_df)
        .join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.grade for row in held_out if row.toxic]) >= 0.9
    assert np.mean([row.grade for row in held_out if not row.toxic]) <= 0.01


def test_report_agrees_with_labels(spark):
    true_labels = dict(sample_rows("sf0.01", "labels", ("doc_id", "toxic")))
    report = queries.toxicity_grades(spark, get_sample_lake_path("sf0.01")).collect()
    assert len(report) == len(sample_rows("sf0.01"))
    assert (
        np.mean(
            [
                row.toxic == true_labels[row.doc_id]
                for row in report
                if row.doc_id in true_labels
            ]
        )
        >= 0.97
    )
