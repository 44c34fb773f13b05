"""Test the quality classifier against ground-truth labels not used in training."""

import numpy as np
import pytest

from martline.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    score_quality,
    train_quality_model,
)
from martline.llm.queries import quality_scores, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import to_multiset


def test_label_model_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_predictions_agree_with_ground_truth(spark, medium_tables):
    labels_df = read_table(spark, medium_tables, "labels")
    rows = quality_scores(spark, medium_tables).join(labels_df, "doc_id").collect()
    positive_rates = [
        np.mean([row.predicted for row in rows if row.quality == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.1 and positive_rates[1] >= 0.97


def test_scores_long_document_using_full_text(spark, medium_tables, corpus):
    model = train_quality_model(read_table(spark, medium_tables, "documents"))
    good_labels_df = (
        read_table(spark, medium_tables, "labels")
        .filter("quality = 1")
        .orderBy("doc_id")
    )
    good_text = "\n".join(corpus[row.doc_id] for row in good_labels_df.take(5))
    docs_df = make_documents_df(
        spark, [(1, good_text), (2, good_text + " BUY!! NOW!! cheap$$$" * 100_000)]
    )
    scores = dict(score_quality(docs_df, model).select("doc_id", "score").collect())
    assert scores[1] > 0.9 and scores[2] < 0.1


def test_training_and_scoring_handle_edge_cases(odd_docs):
    model = train_quality_model(odd_docs)
    rows = score_quality(odd_docs, model).select("doc_id", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert len({row.score for row in rows if row.doc_id in (7, -9)}) == 1


def test_returns_neutral_score_without_training_data(spark, no_docs):
    model = train_quality_model(no_docs)
    assert score_quality(no_docs, model).isEmpty()
    assert to_multiset(
        score_quality(make_documents_df(spark, [(1, "word")]), model).select("score")
    ) == {(0.5,): 1}
