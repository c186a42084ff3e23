"""Tests for toxicity scoring. The insults are made-up words."""

import random

import numpy as np
import pytest

from tests.comparing import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    table,
)
from wardledger.errors import ConvergenceWarning
from wardledger.llm.corpus import read_table
from wardledger.llm.ordinal import SparseRows, fit_ordinal, penalised_loss
from wardledger.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)

INSULTS = {0: [""], 1: ["grumph", "snarkle"], 2: ["vilebog", "rotwort"]}


def make_graded_text(doc_id):
    grade = (0, 0, 0, 1, 2)[doc_id % 5]
    rng = random.Random(doc_id)
    benign_text = random_text(doc_id, rng.randrange(3, 300))
    return grade, " ".join([benign_text, *rng.choices(INSULTS[grade], k=4)])


def make_grades_df(spark, rows):
    return table(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [(n, make_graded_text(n)[1]) for n in range(500)] + EDGE_CASE_DOCUMENTS
    )
    edge_case_grades = [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9007, 0),
        (9008, 0),
        (3, 0),
        (777, 2),
    ]
    return fit_toxicity(
        docs,
        make_grades_df(
            spark, [(n, make_graded_text(n)[0]) for n in range(500)] + edge_case_grades
        ),
    )


def test_predicts_severity_of_unseen_documents(spark, model):
    result = score_toxicity(
        make_documents_df(
            spark, [(n, make_graded_text(n)[1]) for n in range(500, 700)]
        ),
        model,
    )
    for row in result.collect():
        assert row.expected_severity == pytest.approx(
            make_graded_text(row.doc_id)[0], abs=0.4
        )
        assert row.toxic == (make_graded_text(row.doc_id)[0] > 0)


def test_flags_long_document_with_toxic_suffix_but_not_edge_cases(spark, model):
    docs = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (1, LONG_TEXT + " Rotwort!" * 100)]
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) + 1
    assert [row.doc_id for row in scores if row.toxic] == [1]
    assert {
        row.expected_severity for row in scores if row.doc_id in (9001, 9002, 9003)
    } == {0}
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes
    assert values(non_toxic_df, "text") == values(
        docs.where("NOT doc_id <=> 1"), "text"
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "grumph")]], ids=["no examples", "only clean ones"]
)
def test_model_fitted_without_toxic_examples_flags_nothing(spark, rows):
    untrained_model = fit_toxicity(
        make_documents_df(spark, rows),
        make_grades_df(spark, [(1, 0)]),
        split_toxic_into=3,
    )
    scores = score_toxicity(make_documents_df(spark, rows), untrained_model)
    assert values(scores) == [(1, 0, 0, False)] * len(rows)


def test_predicts_held_out_sample_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), t) for t in ("documents", "labels")
    )
    labels = labels.selectExpr("doc_id", "toxic AS grade")
    fitted = fit_toxicity(docs, labels.where("doc_id % 3 > 0"), split_toxic_into=3)
    assert (np.diff(fitted.regression.thresholds) > 0).sum() == 2
    scores = (
        score_toxicity(docs, fitted)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert scores.toxic[scores.grade == 1].mean() > 0.9
    assert scores.toxic[scores.grade == 0].mean() < 0.005


def test_every_sample_document_is_scored(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    scores = toxicity_scores(spark, sample_dir).where(
        "expected_severity BETWEEN 0 AND 3"
    )
    assert values(scores, "doc_id") == values(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )


def simulate_ordinal_data(n_rows, weights, thresholds):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(n_rows, len(weights)))
    features = SparseRows(*np.nonzero(dense), dense.ravel(), dense.shape)
    return features, np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=n_rows)
    )


def test_fit_ordinal_recovers_weights_and_thresholds():
    data = simulate_ordinal_data(20_000, [1.5, -0.5, 0], [-1, 0.5, 2])
    fitted = fit_ordinal(*data, penalty=0.01)
    assert fitted.weights == pytest.approx([1.5, -0.5, 0], abs=0.06)
    assert fitted.thresholds == pytest.approx([-1, 0.5, 2], abs=0.06)
    with pytest.warns(ConvergenceWarning):
        fit_ordinal(*data, penalty=0.01, max_steps=2)


def test_gradient_matches_finite_differences():
    data = (*simulate_ordinal_data(200, [1, -1], [-1, 0, 1]), np.full(5, 0.3))
    params = np.array([0.3, 0.2, -0.4, 0.1, -0.2])
    loss, gradient = penalised_loss(params, *data)
    numerical_gradient = [
        (penalised_loss(params + step, *data)[0] - loss) * 1e6
        for step in np.eye(5) / 1e6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)
