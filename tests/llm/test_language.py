"""Test language identification: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from martline.llm.gru import PAD, ByteGru
from martline.llm.language import (
    identify_language,
    language_spans,
    train_language_model,
)
from martline.llm.queries import document_languages, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import to_multiset

TO_GREEK = str.maketrans("abcdefghij", "αβγδεζηθικ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, generate_text(40, n), "latin") for n in range(20)]
    rows += [
        (20 + n, generate_text(40, n).translate(TO_GREEK), "greek") for n in range(5)
    ]
    rows += [
        (30, None, "silent"),
        (31, "", "silent"),
        (32, "unlabelled", None),
        rows[0],
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(param.astype(float) for param in ByteGru.untrained(3, 4, rng).parameters)
    )
    windows = rng.integers(0, 5, (7, 6)).astype(np.uint8)
    labels = rng.integers(0, 3, 6)
    windows[4:, 0] = PAD

    def compute_loss() -> float:
        target_probs = network.probabilities(windows)[:, labels, np.arange(6)]
        return -np.log(target_probs[windows != PAD]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    labels_df = read_table(spark, medium_tables, "documents").select("doc_id", "lang")
    rows = document_languages(spark, medium_tables).join(labels_df, "doc_id").collect()
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(5), steps=40)
    assert retrained.languages == model.languages == ["greek", "latin"]
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )


def test_classifies_edge_cases_using_full_text(spark, model):
    mostly_greek = generate_text(300, 1) + generate_text(2_000, 2).translate(TO_GREEK)
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, "12 + 34 = 😀"), (21, mostly_greek)]
    )
    rows = (
        identify_language(docs_df, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    undetermined = {row.doc_id: row.score for row in rows if row.lang_pred == "und"}
    assert undetermined == {1: 0, 2: 0, 3: 0, 20: 0}
    assert {(21, "greek"), (2**62, "latin")} < {row[:2] for row in rows}


def test_spans_cover_text_and_split_at_language_boundaries(spark, model):
    mixed_text = generate_text(64, 1) + " " + generate_text(64, 2).translate(TO_GREEK)
    docs_df = make_documents_df(
        spark, [(1, None), (2, mixed_text), (3, ""), (4, "abc abc"), (5, "abc")]
    )
    rows = language_spans(docs_df, model).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in rows} == {
        1: [],
        2: [("latin", 0, 384), ("greek", 384, len(mixed_text))],
        3: [],
        4: [("latin", 0, 7)],
        5: [("latin", 0, 3)],
    }


def test_predicts_undetermined_without_training_data(spark, no_docs, model):
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "word")]), train_language_model(no_docs)
    )
    assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
        [("und", 0.0)]
    )
    assert identify_language(no_docs, model).isEmpty()
