"""Tests for the ordinal model using known parameters and held-out documents. Texts and ratings are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import quality_classifier
from tallyhouse.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_ordinal,
    compute_gradients,
)
from tallyhouse.llm.quality_classifier import (
    fit_grader,
    grade_documents,
    load_grader,
    save_grader,
    extract_text_features,
)
from tallyhouse.llm.queries import quality_grades
from tallyhouse.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    edge_case_rows,
    generate_text,
    make_table,
    with_conflicting_columns,
)

RATING_COLUMNS = "doc_id bigint, grade bigint"
GRADE_MARKERS = {1: "dreadful", 2: "dull", 4: "decent", 5: "superb"}


def test_gradients_match_finite_differences():
    ranks = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -1.0, 0.2, 1.5])

    def compute_loss(values):
        thresholds = np.concatenate([[-np.inf], values[5:], [np.inf]])
        p_at_least, p_above = (
            1 / (1 + np.exp(thresholds[rank] - values[:5]))
            for rank in (ranks, ranks + 1)
        )
        return -np.log(p_at_least - p_above).sum()

    numerical_grads = [
        (compute_loss(point + step) - compute_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        compute_gradients(point[:5], point[5:], ranks)
    ) == pytest.approx(numerical_grads, abs=1e-6)


def test_fit_recovers_true_rating_probabilities():
    rng = np.random.default_rng(0)
    features = SparseRows(
        np.arange(0, 24_001, 3), np.tile([0, 1, 2], 8000), rng.normal(0, 0.2, 24_000)
    )
    true_model = OrdinalModel(
        np.array([9.0, -5.0, 0.0]), np.array([-1.5, 0.0, 2.0]), np.arange(4)
    )
    ratings = (rng.random((8000, 1)) < true_model.tails(features)[:, 1:]).sum(axis=1)
    fitted_model = fit_ordinal(features, ratings, 3, l1=0.01, epochs=10)
    assert fitted_model.thresholds == pytest.approx(true_model.thresholds, abs=0.2)
    assert (
        np.abs(fitted_model.tails(features) - true_model.tails(features)).mean() < 0.02
    )


def test_features_do_not_depend_on_neighbouring_rows():
    texts = pa.array([text or "" for text in [*EDGE_CASE_TEXTS, "a b", "a b a b a"]])
    batch_features = extract_text_features(texts)
    for i in range(len(texts)):
        for actual, expected in zip(
            batch_features.between(i, i + 1), extract_text_features(texts[i : i + 1])
        ):
            assert actual.tolist() == expected.tolist()


@pytest.fixture(scope="module")
def rated(spark):
    grades = [(doc_id, list(GRADE_MARKERS)[doc_id % 4]) for doc_id in range(800)]
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {GRADE_MARKERS[grade]}.")
        for doc_id, grade in grades
    ]
    edge_case_grades = [
        (None, 1),
        (1, None),
        (1, 5),
        (999, 4),
        (998, 4),
        (1000, 1),
        (123_456, 3),
    ]
    return with_conflicting_columns(
        make_table(spark, "documents", [*rows, *edge_case_rows()])
    ), make_table(spark, RATING_COLUMNS, [*grades[:600], *edge_case_grades])


def test_grades_held_out_and_edge_case_rows_before_and_after_reload(spark, rated, out):
    docs_df, ratings_df = rated
    model = fit_grader(docs_df, ratings_df)
    assert (
        model.grades.tolist() == list(GRADE_MARKERS)
        and (np.diff(model.thresholds) > 0).all()
    )
    graded_df = grade_documents(docs_df, model, min_grade=3)
    assert collect_multiset(graded_df, "doc_id") == collect_multiset(docs_df, "doc_id")
    for row in graded_df.collect():
        assert 1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        if row.doc_id in range(600, 800):
            grade = list(GRADE_MARKERS)[row.doc_id % 4]
            assert abs(row.expected_grade - grade) < 1 and row.kept == (grade >= 3)
    save_grader(spark, fit_grader(docs_df.repartition(5), ratings_df), out)
    assert collect_multiset(
        grade_documents(docs_df, load_grader(spark, out), min_grade=3)
    ) == collect_multiset(graded_df)


@pytest.mark.parametrize(
    ("bounds", "most"), [({"max_examples": 50}, 50), ({"max_cells": 300}, 20)]
)
def test_training_sample_respects_size_limits(rated, monkeypatch, bounds, most):
    monkeypatch.setattr(
        quality_classifier, "fit_ordinal", lambda features, ratings, *_: len(ratings)
    )
    assert most / 2 < fit_grader(*rated, **bounds) <= most


def test_handles_single_grade_no_ratings_and_no_documents(spark):
    docs_df = make_table(spark, "documents", [(1, "a"), (2, None)])
    for ratings, expected in [([(1, 3)], (3, 0, False)), ([], (None, None, True))]:
        model = fit_grader(docs_df, make_table(spark, RATING_COLUMNS, ratings))
        assert collect_multiset(
            grade_documents(docs_df, model, min_grade=4).drop("doc_id")
        ) == {expected: 2}
        assert grade_documents(docs_df.limit(0), model, min_grade=4).isEmpty()


def test_predictions_agree_with_held_out_sample_labels(spark, large_dir):
    docs_df = read_corpus(spark, large_dir, "documents")
    ratings_df = read_corpus(spark, large_dir, "labels").selectExpr(
        "doc_id", "quality + 1 - toxic AS grade"
    )
    is_held_out = col("doc_id") % 4 == 0
    graded_df = grade_documents(
        docs_df.filter(is_held_out),
        fit_grader(docs_df, ratings_df.filter(~is_held_out)),
        min_grade=2,
    )
    confusion_matrix = collect_multiset(
        graded_df.join(ratings_df, "doc_id"), col("grade") == 2, "kept"
    )
    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_grades_every_sample_document(spark, sample_dir):
    graded_df = quality_grades(spark, sample_dir).dropna()
    assert collect_multiset(graded_df, "doc_id") == collect_multiset(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
