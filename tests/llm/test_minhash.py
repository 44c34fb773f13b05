"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

from martline.llm import minhash, relations
from martline.llm.minhash import (
    DOCUMENT_BYTES,
    SimilarityThreshold,
    drop_near_duplicates,
    find_near_duplicates,
)
from martline.llm.queries import near_duplicate_documents
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    find_connected_components,
)
from tests.support import to_multiset


def brute_force_dedup(
    docs: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    ids_by_size = sorted(
        filter(shingles.get, shingles), key=lambda doc_id: len(shingles[doc_id])
    )
    edges = []
    for left_id, right_id in combinations(ids_by_size, 2):
        smaller = shingles[left_id]
        larger = shingles[right_id]
        if 100 * len(smaller) >= threshold_pct * len(larger):
            num_shared = len(smaller & larger)
            edges += [(left_id, right_id)] * (
                100 * num_shared
                >= threshold_pct * (len(smaller) + len(larger) - num_shared)
            )
    components = find_connected_components(docs, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in docs
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_corpus_clusters_match_brute_force(spark, medium_tables, corpus):
    expected = brute_force_dedup(corpus, 3, 85)
    assert sum(is_kept for *_, is_kept in expected) < len(set(corpus.values()))
    assert to_multiset(near_duplicate_documents(spark, medium_tables)) == to_multiset(
        expected
    )


def test_chains_and_dense_clusters_near_threshold_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(relations, "NARROW_ROWS", 0)
    rng = random.Random(1)
    texts = [generate_text(100, "chain")]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(generate_text(100, "crowd"), rng.randint(1, 3), rng)
        for _ in range(150)
    ]
    texts += [apply_random_edits(text, 2, rng) for text in texts[-60:]]
    texts += [
        f"{generate_text(60, 'notice')} {generate_text(rng.randint(2, 40), n)}"
        for n in range(80)
    ]
    docs = dict(zip(rng.sample(range(10_000), len(texts) + 30), texts + texts[:30]))
    docs_df = make_documents_df(spark, docs.items())
    result_df = find_near_duplicates(
        docs_df, SimilarityThreshold(3, 85), block_bytes=8 * DOCUMENT_BYTES
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(docs, 3, 85))


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    tile_row_counts = []

    def store_and_count(df):
        df = relations.stored(df)
        tile_row_counts.extend([df.count()] if "tile" in df.columns else [])
        return df

    monkeypatch.setattr(minhash, "stored", store_and_count)
    rng = random.Random(2)
    rows = [
        (doc_id, apply_random_edits(generate_text(150, "page"), 1, rng))
        for doc_id in range(3_000)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_bytes=40 * DOCUMENT_BYTES
    )
    assert to_multiset(result_df.select("component_id")) == {(0,): len(rows)}
    assert sum(tile_row_counts) < 8 * len(rows)


def test_handles_edge_cases_and_pair_at_exact_threshold(spark):
    words = generate_text(22, "edge").split()
    boundary_rows = [
        (30, " ".join(words)),
        (31, " ".join(words[:19])),
        (32, " ".join(words[4:])),
    ]
    normalization_rows = [
        (40, "ONE"),
        (41, "one\x0b"),
        (42, "one "),
        (43, "É"),
        (44, "é"),
        (45, "one one"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *normalization_rows,
        (50, f"{LONG_TEXT} and a few more words"),
    ]
    longest_text_by_id = {doc_id: text for doc_id, text in rows if doc_id is not None}
    expected = brute_force_dedup(longest_text_by_id, 3, 85)
    assert {(31, 17, 30, False), (32, 16, 32, True), (2, 0, 2, True)} < set(expected)
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows), SimilarityThreshold(3, 85))
    ) == to_multiset(expected)


def test_keeps_one_row_per_cluster(spark):
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (-9, 2**62)]
    docs_df = make_documents_df(spark, [*rows, (20, "ONE")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        set(rows) - {(8, "one id")}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
