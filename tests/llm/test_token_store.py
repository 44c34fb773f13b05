"""Test the token store: shard files, index lookups and write/read round trips."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from martline.llm import token_store
from martline.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from martline.llm.queries import token_store_round_trip
from martline.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import to_multiset


@pytest.fixture(scope="module")
def ids_of(word_bpe):
    tokenizer = Tokenizer.from_file(word_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_corpus_round_trip_matches_reference_encoding(
    spark, medium_tables, corpus, ids_of
):
    expected, offset = [], 0
    for doc_id, text in sorted(corpus.items()):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(token_store_round_trip(spark, medium_tables)) == to_multiset(
        expected
    )


def test_shards_contain_exactly_the_edge_case_rows_in_order(
    odd_docs, word_bpe, warehouse, ids_of
):
    store = write_token_store(odd_docs, warehouse, word_bpe, end_id=70_000, shards=3)
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    expected = [(doc_id, (*ids_of(text), 70_000)) for doc_id, text in sorted_rows]
    shards = [
        np.fromfile(path, "<u4") for path in sorted(Path(warehouse).glob("shard-*"))
    ]
    assert np.concatenate(shards).tolist() == [
        token for _, ids in expected for token in ids
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids)) for row in store.scan().collect()
    ) == to_multiset(expected)
    for doc_id, ids in dict(reversed(expected[:-1])).items():
        assert tuple(store.get(doc_id)) == ids


def test_partitioned_index_finds_exactly_the_stored_keys(
    spark, word_bpe, warehouse, ids_of, monkeypatch
):
    monkeypatch.setattr(token_store, "KEYS_PER_PART", 100)
    texts = {3 * number: f"text {number}" for number in range(-200, 200)}
    write_token_store(
        make_documents_df(spark, texts.items()), warehouse, word_bpe, end_id=2
    )
    store = TokenStore(spark, warehouse)
    assert store.manifest["index_parts"] == 4
    expected = {key: [*ids_of(text), 2] for key, text in texts.items()}
    fetched_rows = store.fetch(spark.range(-700, 700, 2).toDF("doc_id")).collect()
    assert {row.doc_id: row.ids for row in fetched_rows} == {
        key: ids for key, ids in expected.items() if key % 2 == 0
    }
    lookup_results = {key: store.get(key) for key in range(-700, 700)}
    assert {
        key: ids.tolist() for key, ids in lookup_results.items() if ids is not None
    } == expected

    first_shard = min(Path(warehouse).glob("shard-*"))
    first_shard.write_bytes(first_shard.read_bytes()[:3])
    with pytest.raises(OSError, match="shorter"):
        store.get(min(texts))


def test_empty_store_returns_no_rows_and_rejects_overwrite(
    no_docs, odd_docs, word_bpe, warehouse
):
    store = write_token_store(no_docs, warehouse, word_bpe, end_id=2)
    assert (
        store.get(1) is None
        and store.scan().isEmpty()
        and store.fetch(odd_docs).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(no_docs, warehouse, word_bpe, end_id=2)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * 7
    slots = compute_slots(keys, find_pilots(keys)[compute_buckets(keys, size)], size)
    assert sorted(slots) == list(range(size))
