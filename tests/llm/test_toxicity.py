"""Test the toxicity classifier: held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from martline.llm.queries import read_table, toxicity_scores
from martline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for insults.
INSULTS = "Zorkwit, plumbax and yuzz!"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(20 + n, n)} {INSULTS if n % 4 == 0 else 'and'}")
        for n in range(200)
    ]
    near_duplicates = [
        (n, f"{generate_text(30, 'copied')} {INSULTS} {n}") for n in range(200, 600, 4)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows + near_duplicates] + [
        (700, None),
        (None, 1),
        (701, 1),
    ]
    docs_df = make_documents_df(
        spark, [*rows, *near_duplicates, (700, INSULTS), (701, None)]
    )
    return train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_classifies_held_out_documents_accurately(spark, large_tables):
    scores_df = toxicity_scores(spark, large_tables)
    rows = scores_df.join(
        read_table(spark, large_tables, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    predictions_by_label = [
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.01
        and np.mean(predictions_by_label[1]) >= 0.9
    )


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, model):
    non_toxic_rows = [*EDGE_CASE_ROWS, (20, generate_text(30, "copied"))]
    toxic_rows = [(21, INSULTS), (22, f"{LONG_TEXT[:600] * 3_000} {INSULTS.upper()}")]
    docs_df = make_documents_df(spark, non_toxic_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        non_toxic_rows
    )


def test_texts_without_words_score_zero(odd_docs, no_docs, model):
    scores_df = score_toxicity(odd_docs.filter("doc_id IN (1, 2, 3)"), model)
    assert to_multiset(scores_df.select("score")) == {(0.0,): 3}
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)], [(3, 1), (4, 0)]]
)
def test_returns_valid_scores_with_insufficient_labels(spark, labels):
    docs_df = make_documents_df(spark, [(1, INSULTS), (2, "fine"), (3, "!"), (4, "?")])
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    max_score = 1 if len(labels) == 2 else 0
    assert all(
        0 <= row.score <= max_score for row in score_toxicity(docs_df, model).collect()
    )
