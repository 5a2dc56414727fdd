"""Tests for the quality classifier and positive-unlabelled (PU) learning."""

import numpy as np
import pytest

from siftline.llm.pu_learning import fit_positive_unlabelled
from siftline.llm.quality_classifier import train_quality_classifier
from siftline.llm.queries import score_document_quality
from siftline.storage import materialize
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def test_predicts_held_out_labels_for_both_classes(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = score_document_quality(spark, medium_dir).collect()
    assert len(rows) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_estimates_class_prior_and_minimises_non_negative_risk(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < 0.6
    features = np.c_[
        np.full(4000, 10.0), rng.normal(size=(4000, 2)) + 4 * is_positive[:, None] - 2
    ]
    is_labelled = is_positive & (rng.random(4000) < 0.3)
    rows = zip(features.tolist(), is_labelled.tolist())
    train_df = materialize(
        create_df(spark, rows, "features array<double>, trusted boolean")
    )
    model = fit_positive_unlabelled(train_df, 3, ridge=0.01)
    assert model.prior == pytest.approx(0.6, abs=0.03)
    assert ((features @ model.weights > 0) == is_positive).mean() > 0.98

    def compute_risk(weights):
        positive_loss, negative_loss = (
            np.logaddexp(0, sign * features @ weights) for sign in (-1, 1)
        )
        negative_risk = (
            negative_loss.mean() - model.prior * negative_loss[is_labelled].mean()
        )
        penalty = 0.005 * np.dot(weights, weights)
        return (
            model.prior * positive_loss[is_labelled].mean()
            + max(negative_risk, 0)
            + penalty
        )

    perturbed_weights = model.weights + rng.normal(size=(300, 3)) * [0.01, 0.1, 0.1]
    assert (
        compute_risk(model.weights) <= min(map(compute_risk, perturbed_weights)) + 2e-4
    )


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [
        (i, random_text(i) if i % 5 else "$$$ " * (50 + i)) for i in range(100)
    ] + edge_case_documents()
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "score", "trusted", "traits"
    )
    trusted_df = create_df(
        spark, zip([None, 1, *(i for i in range(60) if i % 5)]), "doc_id long"
    )
    scored_rows = train_quality_classifier(docs_df, trusted_df).score(docs_df).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= r.score <= 1 and r.traits == "mine" for r in scored_rows)
    assert len({(r.text or "", r.score) for r in scored_rows}) == len(
        {r.text or "" for r in scored_rows}
    )
    assert all(r.score < 0.3 for r in scored_rows if "$$$" in (r.text or ""))


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_one_half_without_trusted_documents(spark, rows):
    docs_df = create_df(spark, rows)
    scored_rows = (
        train_quality_classifier(docs_df, create_df(spark, [])).score(docs_df).collect()
    )
    assert [row.score for row in scored_rows] == [0.5] * len(rows)
