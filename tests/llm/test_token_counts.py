"""Test token counts against the tokenizers library's unigram model."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from martline.llm.queries import PIECES_FILE, tokenizer_path, unigram_token_counts
from martline.llm.token_counts import UnigramCounter, count_tokens, get_piece_scores
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import to_multiset


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECES_FILE))
    model = build_reference_model(get_piece_scores(processor), byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def test_corpus_counts_match_reference(spark, medium_tables, corpus, library_count):
    expected = [(doc_id, library_count(text)) for doc_id, text in corpus.items()]
    assert to_multiset(unigram_token_counts(spark, medium_tables)) == to_multiset(
        expected
    )


def test_edge_case_counts_match_reference(odd_docs, no_docs, library_count):
    path = tokenizer_path(PIECES_FILE)
    expected = [(doc_id, library_count(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(
        count_tokens(odd_docs, path).select("doc_id", "n_tokens")
    ) == to_multiset(expected)
    assert count_tokens(no_docs, path).isEmpty()


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("aab▁éx😀", max_size=20), min_size=1),
    st.booleans(),
)
def test_counts_match_reference_with_tied_scores_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = build_reference_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).counts(pa.array(texts))
    assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]
