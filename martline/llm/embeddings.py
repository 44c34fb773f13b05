"""Near-duplicate vector detection using collision-counting locality-sensitive hashing (LSH).

Similar vectors stay close under random one-dimensional projections. Each projection is sorted, a
window is centred on each vector, and a pair is verified only if it collides (shares a window) in
enough projections. The required count is calibrated so that pairs at the threshold are rarely missed.

A window holds a fixed fraction of all vectors, so large groups are first bucketed by random
hyperplane LSH, using as many independent hash tables as the same calibration requires. The
``dealing`` column is the hash table index and ``cell`` is the bucket. A pair is counted only in the
first table where it shares a bucket. Oversized buckets are split into blocks, and each pair of
blocks (a tile) is a separate task. Tasks return counts and a spanning forest instead of all pairs.

Vectors within half the threshold angle of a centroid form a clique, stored as ``core``. Links
within the core of an oversized bucket are counted without pairwise comparison, so a large group of
near-duplicates takes linear time.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martline.llm.fitting import binomial_lower_bound
from martline.llm.relations import smallest_reachable, stored, left_join_skewed
from martline.llm.tasks import build_list_array, sizes_to_offsets
from martline.operators.latest import top_per_key

BLOCK_ROWS = 2_048
# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_DEVIATIONS = 2.0
CELL_KEY = ["label", "length", "dealing", "cell"]
CORE_KEY = ["label", "length", "core"]
# Number of largest buckets to estimate centroids for, and the sample size per bucket. These only
# affect performance: vectors outside any core still go through pairwise comparison.
MAX_CENTRES, ROWS_PER_CENTRE = 100, 32


@dataclass(frozen=True)
class CosineThreshold:
    """Minimum ``cosine`` similarity for linking vectors. The false negative rate is at most ``miss``
    at the threshold and much lower above it. Pairs below the threshold are never linked.
    """

    cosine: float = 0.98
    projections: int = 32
    miss: float = 1e-4

    def __post_init__(self):
        if not (0 < self.cosine < 1 and 0 < self.projections < 256):
            raise ValueError(
                "The cosine must lie between 0 and 1, with 1 to 255 projections."
            )

    @property
    def reach(self) -> float:
        """Half-width of the collision window."""
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.cosine)

    @property
    def needed(self) -> int:
        """Minimum number of collisions for a candidate pair."""
        collision_prob = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        return binomial_lower_bound(self.projections, collision_prob, self.miss / 2)

    def dealings(self, n_bits: int) -> int:
        """Return the number of hash tables needed to reach the target recall with ``n_bits`` per hash."""
        collision_prob = (1 - math.acos(self.cosine) / math.pi) ** n_bits
        return (
            math.ceil(math.log(self.miss / 2) / math.log(1 - collision_prob))
            if n_bits
            else 1
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: CosineThreshold = CosineThreshold(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate ``vectors`` (``vec_id``, ``embedding``, ``label``) by cosine similarity.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its
    connected component) and ``kept``. Only vectors with the same label and length are compared, in
    double precision. Rows are never linked if the label is null, or if the vector is null, empty,
    zero or contains a null or non-finite value. Exact duplicates are linked to each other. For a
    repeated id, the row with the greatest (label, embedding) is used. Rows with a null id are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    # Fingerprint with two 64-bit hashes to make collisions between different vectors negligible.
    hashes = [xxhash64(lit(seed), "label", "embedding") for seed in (0, 1)]
    fingerprinted = stored(
        vectors.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
        .withColumn("fingerprint", when(is_valid, array(*hashes)))
    )
    unique_vectors = stored(
        fingerprinted.dropna(subset="fingerprint")
        .groupBy("fingerprint", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumn("length", size("embedding"))
    )
    output_schema = unique_vectors.selectExpr(
        "vec_id", "copies AS n_links", "vec_id AS root"
    ).schema
    bucketed = _with_cores(
        _with_cells(unique_vectors, threshold, block_rows), threshold, block_rows
    )
    tiles = _tiles(bucketed, block_rows).groupBy(*CELL_KEY, "low", "high")
    tile_links = tiles.applyInArrow(
        _make_tile_linker(threshold), output_schema.toNullable()
    )
    all_links = stored(tile_links.union(_links_within_cores(bucketed)))

    edges = all_links.filter(col("vec_id") != col("root")).select("vec_id", "root")
    components = smallest_reachable(edges, "original").toDF("original", "reached")
    degrees = stored(
        all_links.groupBy("vec_id").agg(F.sum("n_links")).toDF("original", "n_others")
    )
    duplicates = unique_vectors.filter(col("copies") > 1)
    duplicates = duplicates.selectExpr(
        "fingerprint", "vec_id AS original", "copies - 1 AS n_copies"
    )
    result = left_join_skewed(fingerprinted, duplicates, "fingerprint").selectExpr(
        "vec_id", "n_copies", "coalesce(original, vec_id) AS original"
    )
    result = left_join_skewed(
        left_join_skewed(result, degrees, "original"), components, "original"
    )
    return result.selectExpr(
        "vec_id",
        "zeroifnull(n_copies) + zeroifnull(n_others) AS n_links",
        "coalesce(reached, original) AS component_id",
    ).withColumn("kept", col("vec_id") == col("component_id"))


def _with_cells(
    vectors: DataFrame, threshold: CosineThreshold, block_rows: int
) -> DataFrame:
    """Add ``cells``: the vector's LSH bucket in each hash table of its (label, length) group."""

    @arrow_udf("array<long>")
    def assign_buckets(embeddings: pa.Array, bit_counts: pa.Array) -> pa.Array:
        shapes = np.column_stack([pc.list_value_length(embeddings), bit_counts])
        shapes, shape_indices = np.unique(shapes, axis=0, return_inverse=True)
        table_counts = np.array(
            [threshold.dealings(n_bits) for n_bits in shapes[:, 1].tolist()]
        )
        offsets = sizes_to_offsets(table_counts[shape_indices.ravel()])
        buckets = np.zeros(offsets[-1], np.int64)
        for shape_idx, (dim, n_bits) in enumerate(shapes.tolist()):
            rows = np.flatnonzero(shape_indices == shape_idx)
            matrix = _to_scaled_matrix(embeddings.take(rows))
            for table_idx in range(table_counts[shape_idx]):
                sign_bits = (
                    matrix @ _random_projections(dim, n_bits, seed=1 + table_idx) > 0
                )
                buckets[offsets[rows] + table_idx] = sign_bits @ (
                    1 << np.arange(n_bits)
                )
        return build_list_array(buckets, offsets)

    n_bits_col = ceil(log2(2 * count("*") / block_rows)).alias("signs")
    large_groups = stored(
        vectors.groupBy("label", "length").agg(n_bits_col).filter(col("signs") > 1)
    )
    buckets = assign_buckets.asNondeterministic()("embedding", zeroifnull("signs"))
    return left_join_skewed(vectors, large_groups, ["label", "length"]).withColumn(
        "cells", buckets
    )


def _with_cores(
    bucketed: DataFrame, threshold: CosineThreshold, block_rows: int
) -> DataFrame:
    """Add ``core``: the index of the first centroid within half the threshold angle, or null."""
    first_table = bucketed.withColumns({"dealing": lit(0), "cell": col("cells")[0]})
    oversized_buckets = (
        first_table.groupBy(*CELL_KEY).count().filter(col("count") > block_rows)
    )
    largest_buckets = stored(
        oversized_buckets.orderBy(desc("count"), *CELL_KEY).limit(MAX_CENTRES)
    )
    if largest_buckets.isEmpty():
        return bucketed.withColumn("core", lit(None).cast("long"))
    members = first_table.join(broadcast(largest_buckets), CELL_KEY)
    sampled_rows = top_per_key(
        members, CELL_KEY, [xxhash64("vec_id")], ROWS_PER_CENTRE, "draw"
    )
    samples = sampled_rows.groupBy("count", *CELL_KEY).agg(
        collect_list("embedding").alias("embeddings")
    )

    min_cosine = math.cos(math.acos(threshold.cosine) / 2) + 1e-9
    centroids = defaultdict(list)
    for sample in sorted(samples.collect(), reverse=True):
        centroid = np.median(_to_unit_vectors(pa.array(sample.embeddings)), axis=0)
        centroid /= np.linalg.norm(centroid) or 1
        if all(
            centroid @ existing < min_cosine for existing in centroids[len(centroid)]
        ):
            centroids[len(centroid)].append(centroid)

    @arrow_udf("long")
    def assign_core(embeddings: pa.Array) -> pa.Array:
        cores = np.full(len(embeddings), -1)
        dims = pc.list_value_length(embeddings).to_numpy()
        for dim in centroids.keys() & set(dims.tolist()):
            rows = np.flatnonzero(dims == dim)
            cosines = _to_unit_vectors(embeddings.take(rows)) @ np.transpose(
                centroids[dim]
            )
            is_close = cosines >= min_cosine
            cores[rows] = np.where(is_close.any(axis=1), is_close.argmax(axis=1), -1)
        return pa.array(cores, mask=cores < 0)

    return stored(bucketed.withColumn("core", assign_core("embedding")))


def _links_within_cores(bucketed: DataFrame) -> DataFrame:
    members = bucketed.dropna(subset="core").select(*CORE_KEY, "vec_id", "copies")
    core_stats = members.groupBy(*CORE_KEY).agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    )
    members_with_stats = left_join_skewed(members, stored(core_stats), CORE_KEY)
    return members_with_stats.select("vec_id", col("size") - col("copies"), "root")


def _tiles(bucketed: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to its bucket in every hash table, once per tile that includes its block.

    The first blocks of an oversized bucket hold its largest core and are not paired with each other.
    """
    exploded = bucketed.select("*", posexplode("cells").alias("dealing", "cell"))
    main_core = F.max(when(col("core").isNotNull(), struct("count", "core")))
    core_size = zeroifnull(main_core["count"])
    block_counts = stored(
        exploded.groupBy(*CELL_KEY, "core")
        .count()
        .groupBy(*CELL_KEY)
        .agg(
            main_core["core"].alias("main"),
            ceil(core_size / block_rows).alias("core_blocks"),
            ceil((F.sum("count") - core_size + 1) / block_rows).alias("other_blocks"),
        )
        .filter("core_blocks + other_blocks > 1")
    )
    in_main_core = col("core") == col("main")
    id_hash = xxhash64("vec_id")
    core_blocks = zeroifnull("core_blocks")
    other_blocks = coalesce("other_blocks", lit(1))
    block = when(in_main_core, pmod(id_hash, core_blocks)).otherwise(
        core_blocks + pmod(id_hash, other_blocks)
    )
    partner_blocks = sequence(
        when(in_main_core, core_blocks).otherwise(0), core_blocks + other_blocks - 1
    )
    return (
        left_join_skewed(exploded, block_counts, CELL_KEY)
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            *CELL_KEY,
            "low",
            "high",
            "block",
            "vec_id",
            "copies",
            "cells",
            "core",
            "embedding",
        )
    )


def _make_tile_linker(threshold: CosineThreshold) -> Callable[[pa.Table], pa.Table]:
    radius = threshold.reach
    min_collisions = threshold.needed

    def link_tile(tile: pa.Table) -> pa.Table:
        table_idx, low, high = (
            tile[name][0].as_py() for name in ("dealing", "low", "high")
        )
        matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        projected = (
            matrix
            @ _random_projections(matrix.shape[1], threshold.projections, seed=0)
            / norms[:, None]
        )
        blocks = tile["block"].to_numpy()
        queries = np.flatnonzero(blocks == low)
        points = np.flatnonzero(blocks == high)

        is_candidate = (
            collision_counts(projected[queries], projected[points], radius)
            >= min_collisions
        )
        if low == high:
            is_candidate = np.triu(is_candidate, 1)
        buckets = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
        for prev_buckets in buckets.T[:table_idx]:
            is_candidate &= prev_buckets[queries, None] != prev_buckets[points]
        cores = tile["core"].fill_null(-1).to_numpy()
        is_candidate &= (cores[queries, None] != cores[points]) | (cores[points] < 0)
        query_mask = is_candidate.any(axis=1)
        point_mask = is_candidate.any(axis=0)
        queries = queries[query_mask]
        points = points[point_mask]
        cosines = (
            matrix[queries] @ matrix[points].T / np.outer(norms[queries], norms[points])
        )
        is_linked = is_candidate[query_mask][:, point_mask] & (
            cosines >= threshold.cosine
        )

        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        n_links[queries] += is_linked @ copies[points]
        n_links[points] += copies[queries] @ is_linked
        roots = np.arange(len(tile))
        for query, is_neighbour in zip(queries, is_linked):
            roots_to_merge = np.append(roots[points[is_neighbour]], roots[query])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        ids = tile["vec_id"]
        result = pa.table({"vec_id": ids, "n_links": n_links, "root": ids.take(roots)})
        return result.filter(n_links > 0)

    return link_tile


def collision_counts(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    """For each (query, point) pair, count the projections in which they are within ``radius``."""
    counts = np.zeros((len(queries), len(points)), np.uint8)
    rank_dtype = np.min_scalar_type(2 * len(points))
    for query_values, point_values in zip(queries.T, points.T):
        order = np.argsort(point_values)
        start = np.searchsorted(point_values[order], query_values - radius).astype(
            rank_dtype
        )
        width = (
            np.searchsorted(point_values[order], query_values + radius, "right").astype(
                rank_dtype
            )
            - start
        )
        # Unsigned subtraction wraps ranks before the window to large values, which fail the check.
        counts += np.argsort(order).astype(rank_dtype) - start[:, None] < width[:, None]
    return counts


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _random_projections(dim: int, n_projections: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((dim, n_projections))
