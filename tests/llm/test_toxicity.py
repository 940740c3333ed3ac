"""Tests for ordinal regression on held-out documents. The toxic words are made up for the tests."""

import random

import numpy as np
import pytest

from rinkstats.llm import queries
from rinkstats.llm.toxicity import (
    _maximize_likelihood,
    _SparseMatrix,
    drop_toxic,
    fit_severity,
    score_severity,
)
from tests.comparing import assert_rows_equal
from tests.landing import create_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, grade int"
TOXIC_WORDS_BY_GRADE = [
    [""],
    ["grump", "twerpish"],
    ["blargh", "snarkle"],
    ["gruxx", "wretchling"],
]


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents whose grade is their id modulo 4, and a model trained on the first 600."""
    rng = random.Random(0)
    rows = [
        (n, f"{generate_text(n, 50)} {rng.choice(TOXIC_WORDS_BY_GRADE[n % 4])}")
        for n in range(1000)
    ]
    labels = [(n, n % 4) for n in range(600)] + [
        (None, 3),
        (4, None),
        (7, 0),
        (5000, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[3]]), "grade", "digest"
    )
    return docs, fit_severity(docs, create_df(spark, labels, LABELS_SCHEMA))


def test_predicts_four_grades_on_held_out_documents(graded):
    docs, model = graded
    assert len(model.thresholds) == 3 and all(np.diff(model.thresholds) > 0)
    scored = score_severity(docs.filter("doc_id >= 600"), model).collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in scored]) > 0.97
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in scored]) < 0.1
    )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = [2.0, 0.0, 0.7]
    thresholds = [0.5, 1.5, 3.0]
    features = rng.poisson(0.5, (20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = _maximize_likelihood(
        _SparseMatrix(*features.nonzero(), features[features > 0]), grades, 3, penalty=0
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, large_season_dir):
    docs = queries.read_table(spark, large_season_dir, "documents")
    labels = queries.read_table(spark, large_season_dir, "labels")
    labels = labels.selectExpr("doc_id", "toxic AS grade", "toxic = 1 AS truth")
    model = fit_severity(docs, labels.filter("doc_id % 4 != 0"), split_top_grade=2)
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    y_true, y_pred = np.array(
        score_severity(held_out, model).select("truth", "toxic").collect()
    ).T
    assert model.grades.tolist() == [0, 1, 2]
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.01


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, graded):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (200, "GRUXX!")]), "toxic", "p_toxic"
    )
    result = drop_toxic(docs, graded[1])
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", "text", "toxic"), [(*row, "mine") for row in rows]
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = create_documents_df(spark, [(1, "gruxx"), (2, None)])
    model = fit_severity(
        docs, create_df(spark, labels, LABELS_SCHEMA), split_top_grade=2
    )
    scored = score_severity(docs, model)
    assert_rows_equal(scored.drop("text"), [(n, 0.0, 0, 0.0, False) for n in (1, 2)])


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        score_severity(
            docs, fit_severity(docs, create_df(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )
