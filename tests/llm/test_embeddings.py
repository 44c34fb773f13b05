"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import math
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from martline.llm import embeddings
from martline.llm.embeddings import (
    CosineThreshold,
    collision_counts,
    find_near_duplicate_vectors,
)
from martline.llm.queries import near_duplicate_embeddings
from tests.llm.corpora import find_connected_components
from tests.support import to_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        groups[label][vec_id] = np.array(vector) / np.linalg.norm(vector)
    for group in groups.values():
        ids = np.array(list(group))
        matrix = np.array(list(group.values()))
        edges += ids[np.argwhere(np.triu(matrix @ matrix.T >= 0.98, 1))].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components((row[0] for row in rows), edges)
    return [
        (node, degrees[node], component_id, component_id == node)
        for node, component_id in components.items()
    ]


def rotate_vector(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_sample_near_duplicates_match_brute_force(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(
        list(zip(table["vec_id"], table["embedding"], table["label"]))
    )
    assert to_multiset(near_duplicate_embeddings(spark, medium_tables)) == to_multiset(
        expected
    )


def test_counts_each_edge_once_across_cells_and_blocks(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(400, 32)))
    vectors += [
        7 * rotate_vector(vector, rng.choice([0.9799, 0.9801]), rng)
        for vector in vectors[:300]
    ]
    vectors += [
        rotate_vector(vectors[0], cosine, rng) for cosine in [0.99, 0.998, 0.998] * 300
    ]
    for _ in range(30):
        vectors.append(rotate_vector(vectors[-1], 0.985, rng))
    vectors += [vectors[1]] * 50
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 10 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = find_near_duplicate_vectors(
        vectors_df, CosineThreshold(miss=1e-7), block_rows=100
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows))


def test_large_near_duplicate_cluster_scales_linearly(spark):
    rng, size = np.random.default_rng(2), 5_000
    centre = rng.normal(size=16)
    rows = [
        (vec_id, rotate_vector(centre, 0.999, rng).tolist(), 1)
        for vec_id in range(size)
    ]
    with mock.patch.object(embeddings, "_tiles", wraps=embeddings._tiles) as tiles_spy:
        result_df = find_near_duplicate_vectors(
            spark.createDataFrame(rows, VECTOR_SCHEMA), block_rows=100
        )
    assert to_multiset(result_df.select("n_links", "component_id")) == {
        (size - 1, 0): size
    }
    assert embeddings._tiles(
        *tiles_spy.call_args.args
    ).count() == size * CosineThreshold().dealings(7)


def test_collision_threshold_separates_similar_and_dissimilar_pairs():
    rng = np.random.default_rng(1)
    threshold = CosineThreshold()
    points = rng.normal(size=(1_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries = np.array(
        [rotate_vector(point, threshold.cosine, rng) for point in points]
    )
    projection_matrix = rng.normal(size=(64, threshold.projections))
    counts = collision_counts(
        queries @ projection_matrix, points @ projection_matrix, threshold.reach
    )
    distances = np.abs(
        (queries[:50] @ projection_matrix)[:, None] - points @ projection_matrix
    )
    assert np.array_equal(counts[:50], (distances <= threshold.reach).sum(axis=2))
    is_candidate = counts >= threshold.needed
    assert is_candidate.diagonal().mean() >= 0.999 and is_candidate.mean() < 0.002


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    rows += [(33, [1.0, 0.0, 0.0], 1), (34, [-1.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(1, [1e300, 0.0], 1), (2, [1e-300, 0.0], 1), (None, [1.0, 0.0], 1)]
    rows += [(3, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, -0.0], 1)]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {name: lit("extra") for name in ("copies", "cells", "kept", "row")}
    )
    expected_cluster = [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 4)]
    assert to_multiset(find_near_duplicate_vectors(vectors_df)) == to_multiset(
        expected_singletons + expected_cluster
    )
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], VECTOR_SCHEMA)
    ).isEmpty()
