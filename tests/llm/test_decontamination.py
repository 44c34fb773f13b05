"""Test benchmark overlap detection against a brute-force search of all alignments."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from martline.llm import decontamination
from martline.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHES,
    SPAN,
    contamination_report,
    decontaminate,
    find_overlaps,
)
from martline.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs: dict[int, str], items: dict[int, str]) -> list[tuple]:
    item_words = {
        item_id: re.findall(r"[^\W_]+", text.lower()) for item_id, text in items.items()
    }
    inverted_index = defaultdict(list)
    for item_id, words in item_words.items():
        for item_pos, word in enumerate(words):
            inverted_index[word].append((item_id, item_pos))
    overlaps = []
    for doc_id, text in docs.items():
        alignments = defaultdict(list)
        matches = defaultdict(set)
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_pos in inverted_index[word]:
                alignments[item_id, doc_pos - item_pos].append(item_pos)
        for (item_id, offset), positions in alignments.items():
            min_matches = max(
                min(MIN_MATCHES, len(item_words[item_id])), len(SEED_MASKS[0])
            )
            for start in range(len(positions) - min_matches + 1):
                if positions[start + min_matches - 1] - positions[start] < SPAN:
                    matches[item_id] |= {
                        (pos, pos + offset)
                        for pos in positions[start : start + min_matches]
                    }
        for item_id, pairs in matches.items():
            item_positions, doc_pos = zip(*pairs)
            overlaps.append(
                (
                    doc_id,
                    item_id,
                    min(doc_pos),
                    max(doc_pos),
                    len(set(item_positions)),
                    len(item_words[item_id]),
                )
            )
    return overlaps


def test_seed_masks_cover_all_substitution_positions():
    for length in range(MIN_MATCHES, SPAN + 1):
        for substituted in combinations(range(1, length - 1), length - MIN_MATCHES):
            window = "".join(
                "0" if pos in substituted else "1" for pos in range(length)
            )
            assert any(
                re.search(mask.replace("0", "."), window) for mask in SEED_MASKS
            ), window


def test_corpus_contamination_matches_brute_force(spark, medium_tables, corpus):
    table = pq.read_table(f"{medium_tables}/benchmark.parquet").to_pydict()
    match_counts = defaultdict(list)
    for doc_id, *_, num_words, _ in brute_force_overlaps(
        corpus, dict(zip(table["item_id"], table["text"]))
    ):
        match_counts[doc_id].append(num_words)
    assert 0 < len(match_counts) < len(corpus) / 10
    expected = [
        (
            doc_id,
            doc_id in match_counts,
            len(match_counts[doc_id]),
            max(match_counts[doc_id], default=0),
        )
        for doc_id in corpus
    ]
    assert to_multiset(benchmark_contamination(spark, medium_tables)) == to_multiset(
        expected
    )


def test_edited_and_partial_overlaps_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 1 << 14)
    rng = random.Random(0)
    items = {
        item_id: generate_text(size, item_id)
        for item_id, size in enumerate([5, 6, 9, 14, 30, 60, 400])
    }
    docs = {}
    for doc_id in range(150):
        edit_rate, num_skipped = rng.choice([0, 0.1, 0.25, 0.4]), rng.choice(
            [0, 0, 3, 20]
        )
        words = items[doc_id % len(items)].split()[num_skipped:]
        edited = ", ".join(
            "other" if rng.random() < edit_rate else word.upper() for word in words
        )
        docs[doc_id] = (
            f"{generate_text(rng.choice([0, 120]), -doc_id - 1)} {edited}\n{'x ' * num_skipped}"
        )
    expected = brute_force_overlaps(docs, items)
    assert 30 < len(expected) < 120
    benchmark_df = spark.createDataFrame(list(items.items()), ITEM_SCHEMA)
    assert to_multiset(
        find_overlaps(make_documents_df(spark, docs.items()), benchmark_df)
    ) == to_multiset(expected)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    passage = generate_text(12, "passage")
    other_passage = generate_text(12, "other")
    partial_rows = [(22, passage[:35]), (23, passage[36:])]
    contaminated_rows = [
        (20, f"{LONG_TEXT} {passage}"),
        (21, other_passage),
        (21, other_passage),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *partial_rows, *contaminated_rows]
    )
    items = [
        (1, passage),
        (1, passage),
        (2, passage),
        (None, other_passage),
        (3, None),
        (4, ""),
        (5, "a"),
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    expected_clean = [
        (doc_id, False, 0, 0) for doc_id, _ in [*EDGE_CASE_ROWS, *partial_rows]
    ]
    expected_flagged = [(20, True, 2, 12), (21, True, 1, 12), (21, True, 1, 12)]
    assert to_multiset(contamination_report(docs_df, benchmark_df)) == to_multiset(
        expected_clean + expected_flagged
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [*EDGE_CASE_ROWS, *partial_rows]
    )


def test_empty_documents_or_benchmark_return_no_overlaps(spark, no_docs):
    rows = [(1, generate_text(20, 1))]
    assert contamination_report(
        no_docs, spark.createDataFrame(rows, ITEM_SCHEMA)
    ).isEmpty()
    assert find_overlaps(
        make_documents_df(spark, rows), spark.createDataFrame([], ITEM_SCHEMA)
    ).isEmpty()
