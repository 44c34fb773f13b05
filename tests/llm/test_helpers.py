"""Test shared operator helpers: chunking, word caching, sampling and task serialization."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from martline.llm import words
from martline.llm.fitting import labelled_sample, binomial_lower_bound
from martline.llm.minhash import SimilarityThreshold
from martline.llm.tasks import iter_chunk_slices, map_texts
from tests.support import to_multiset


def test_chunks_cover_all_rows_within_the_limit():
    chunks = iter_chunk_slices(np.array([0, 4, 4, 3, 50, 0, 1]), 10)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]


def test_word_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 600)
    cache = words.WordCache(pc.utf8_upper)
    rng = np.random.default_rng(0)
    for _ in range(50):
        batch = pa.array([f"w{number}" for number in rng.permutation(200)[:20]])
        assert cache(batch) == pc.utf8_upper(batch)


def test_invalid_utf8_is_replaced_before_task_runs(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert to_multiset(docs_df.select(map_texts(lambda texts: texts, "string"))) == {
        ("a�b",): 1
    }


def test_sample_is_bounded_and_weights_restore_class_distribution(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 9) AS text", "id % 50 = 0 AS label"
    )
    sample = labelled_sample(docs_df, docs_df, max_rows=120, max_chars=40)
    assert (
        80 < len(sample.texts) <= 120
        and pc.max(pc.utf8_length(sample.texts)).as_py() == 40
    )
    assert sample.labels.mean() == pytest.approx(0.5, abs=0.15)
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.02)


def test_binomial_lower_bound_matches_known_values():
    assert [
        binomial_lower_bound(3, 0.5, miss_rate) for miss_rate in (0.1, 0.2, 0.6, 0.9)
    ] == [0, 1, 2, 3]


def test_pickled_task_runs_without_package_installed():
    script = """
import pickle, sys, pyarrow
sys.modules["martline"] = None
print(len(pickle.load(sys.stdin.buffer).sets(pyarrow.array(["a b c"]))[0]))
"""
    pickled_task = cloudpickle.dumps(SimilarityThreshold(shingle_words=2))
    result = subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, capture_output=True
    )
    assert result.stdout.strip() == b"2", result.stderr
