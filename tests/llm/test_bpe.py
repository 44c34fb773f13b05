"""Test BPE encoding and decoding against the tokenizers library."""

import json
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martline.llm import bpe
from martline.llm.queries import BPE_FILE, bpe_round_trip, tokenizer_path
from martline.llm.tokenizer import BpeFile, split_words, word_ids
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import to_multiset, get_physical_plan

TOKENIZER_FILES = [BPE_FILE, "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [*" \n\t  '.,!<|>aAsSéÉßÿЁж19²̸́=", "'ll", "<|endoftext|>"]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def round_trip(name: str, text: str | None) -> tuple[tuple[int, ...], str]:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return tuple(ids), library(name).decode(ids, skip_special_tokens=False)


def encode_by_word(name: str, texts: list[str]) -> list[tuple[int, ...]]:
    words = split_words(pa.array(texts, pa.string()), has_word_ends=name == BPE_FILE)
    return list(
        map(tuple, words.joined(word_ids(library(name), words.distinct)).to_pylist())
    )


def test_corpus_digests_match_reference(spark, medium_tables, corpus):
    expected = []
    for doc_id, text in corpus.items():
        ids, decoded = round_trip(BPE_FILE, text)
        digests = [
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), decoded.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(bpe_round_trip(spark, medium_tables)) == to_multiset(expected)


@pytest.mark.parametrize(
    "name, frequent_words", [(TOKENIZER_FILES[0], 3_925), (TOKENIZER_FILES[1], 0)]
)
def test_edge_cases_match_reference_regardless_of_frequent_words(
    odd_docs, name, frequent_words
):
    path = tokenizer_path(name)
    rows = bpe.decode(bpe.encode(odd_docs, path, frequent_words), path).collect()
    expected = Counter(
        (doc_id, *round_trip(name, text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in rows) == expected
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_by_word(name, texts) == [round_trip(name, text)[0] for text in texts]


def test_word_splitting_matches_reference_for_low_code_points():
    texts = [f"{chr(code)}x{chr(code)}. -{chr(code)}7" for code in range(0x500)]
    assert encode_by_word(BPE_FILE, texts) == [
        round_trip(BPE_FILE, text)[0] for text in texts
    ]


def test_decode_skips_unknown_ids_and_avoids_shuffle(spark, word_bpe):
    rows = [
        (1, None, "x"),
        (2, [], "x"),
        (3, [None, 320, 999_999, 321], "x"),
        (4, [-1], "x"),
    ]
    encoded_df = spark.createDataFrame(rows, "id int, ids array<int>, decoded string")
    decoded_df = bpe.decode(encoded_df, word_bpe)
    assert to_multiset(decoded_df.drop("ids")) == to_multiset(
        [(1, ""), (2, ""), (3, "a</w> b</w>"), (4, "")]
    )
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


def test_empty_input_returns_no_rows(no_docs, word_bpe):
    assert bpe.decode(bpe.encode(no_docs, word_bpe), word_bpe).isEmpty()


def test_rejects_tokenizer_that_merges_across_words(word_bpe, tmp_path):
    spec = json.loads(Path(word_bpe).read_text()) | {"pre_tokenizer": None}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="word by word"):
        BpeFile.read(str(tmp_path / "other.json"))
