"""Near-duplicate document detection using an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each document by every (coordinate, value) of its signature. Sufficiently similar
   documents share at least ``needed`` posting lists, so they must share one of either document's
   ``coordinates - needed + 1`` shortest lists (its prefix). This prefix filter skips the long
   lists caused by boilerplate.
3. Partition the candidates into blocks of bounded size. For each pair of blocks (a tile) that
   shares a prefix list, a task merges those lists, counts each candidate's collisions over the
   full signature, and verifies pairs with enough collisions by exact Jaccard similarity. It skips
   pairs that are already connected and returns only edges that merge components.
4. The first pass compares each block with just one block of the largest group in each of its
   lists, which connects a large cluster of near-duplicates in linear time. The second pass
   compares the remaining block pairs whose members are still in different components.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martline.llm.fitting import binomial_lower_bound
from martline.llm.relations import (
    only,
    smallest_reachable,
    stored,
    left_join_skewed,
    without,
)
from martline.llm.tasks import (
    build_list_array,
    sizes_to_offsets,
    map_texts,
    build_struct_array,
    sanitized_text,
)
from martline.llm.words import Words, hash_multipliers
from martline.operators.joins import fan_out_join, look_up

# Target average block size, and the per-document overhead counted on top of its text.
BLOCK_BYTES = 3 << 20
DOCUMENT_BYTES = 4 << 10
SHINGLES_PER_STEP = 1_024


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. ``miss`` is the false negative
    probability for a pair exactly at the threshold; it is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss: float = 1e-6

    def __post_init__(self):
        if self.needed < 1:
            raise ValueError(f"A similarity of {self.percent}% needs more coordinates.")

    @property
    def needed(self) -> int:
        """Minimum number of signature collisions for a pair to be verified."""
        return binomial_lower_bound(self.coordinates, self.percent / 100, self.miss)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return Words.split(pc.ascii_lower(texts)).shingle_sets(self.shingle_words)

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        multipliers = hash_multipliers(range(self.coordinates))[:, None]
        signatures = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                permuted = multipliers * shingles[start : start + SHINGLES_PER_STEP]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text shorter than the shingle size is treated as one shingle; a null or wordless text matches
    nothing. Rows with the same id count as one document, represented by the longest text. Rows
    with a null id are excluded.
    """
    documents = _compute_signatures(docs, similarity)
    return _label_documents(docs, documents, similarity, block_bytes)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, plus rows with a null id."""
    documents = _compute_signatures(docs, similarity)
    labels = _label_documents(docs, documents, similarity, BLOCK_BYTES)
    retained_docs = without(docs, labels.filter(~col("kept")))
    duplicate_ids = documents.filter(col("n_rows") > 1)
    if duplicate_ids.isEmpty():
        return retained_docs
    longest_row = max_by(struct(retained_docs["*"]), _text_rank()).alias("row")
    deduplicated = (
        only(retained_docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )
    return without(retained_docs, duplicate_ids).union(deduplicated)


def _text_rank() -> Column:
    return struct(octet_length(sanitized_text()), xxhash64(sanitized_text()))


def _compute_signatures(docs: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Compute ``n_rows`` and the shingle set's size, fingerprint and signature per ``doc_id``."""

    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        values = similarity.signatures(shingle_sets).ravel().view(np.int64)
        return build_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            signature=build_list_array(
                values, np.arange(len(shingle_sets) + 1) * similarity.coordinates
            ),
        )

    sketch_col = map_texts(
        sketch, "n_shingles long, fingerprint binary, signature array<long>"
    )
    return stored(
        docs.dropna(subset="doc_id")
        .select("doc_id", _text_rank().alias("rank"), sketch_col.alias("sketch"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_rows"), max_by("sketch", "rank").alias("sketch"))
        .select("doc_id", "n_rows", "sketch.*")
    )


def _label_documents(
    docs: DataFrame,
    documents: DataFrame,
    similarity: SimilarityThreshold,
    block_bytes: int,
) -> DataFrame:
    representatives = stored(
        documents.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            any_value("signature").alias("signature"),
        )
    )
    candidates = _with_texts(
        _compute_prefixes(representatives, similarity.needed), docs
    )
    components = _find_components(candidates, similarity, block_bytes).toDF(
        "original", "reached"
    )

    duplicate_sets = representatives.filter(col("copies") > 1).selectExpr(
        "fingerprint", "doc_id AS original"
    )
    labels = left_join_skewed(documents, duplicate_sets, "fingerprint").selectExpr(
        "doc_id", "n_shingles", "coalesce(original, doc_id) AS original"
    )
    return (
        left_join_skewed(labels, components, "original")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(reached, original) AS component_id"
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _compute_prefixes(representatives: DataFrame, min_collisions: int) -> DataFrame:
    """Return the prefix ``keys`` of documents in at least ``min_collisions`` shared posting lists.

    ``home`` is the smallest id in the prefix lists, and is usually the same for near-duplicates.
    """
    postings = representatives.select("doc_id", posexplode("signature")).select(
        "doc_id", xxhash64("pos", "col").alias("key")
    )
    key_stats = postings.groupBy("key").agg(
        count("*").alias("work"), F.min("doc_id").alias("head")
    )
    shared_keys = stored(key_stats.filter(col("work") > 1))
    prefix = F.slice("lists", 1, size("lists") - min_collisions + 1)
    return stored(
        look_up(postings, shared_keys, "key", sizes=shared_keys.drop("head"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("work", "key", "head"))).alias("lists"))
        .filter(size("lists") >= min_collisions)
        .select(
            "doc_id",
            prefix["key"].alias("keys"),
            array_min(prefix["head"]).alias("home"),
        )
    )


def _with_texts(prefixes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = only(docs.select("doc_id", "text"), prefixes).groupBy("doc_id")
    texts = texts.agg(max_by(sanitized_text(), _text_rank()).alias("text"))
    weight = octet_length("text").cast("long") + DOCUMENT_BYTES
    return stored(prefixes.join(texts, "doc_id").withColumn("weight", weight))


def _find_components(
    candidates: DataFrame, similarity: SimilarityThreshold, block_bytes: int
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that has a near-duplicate."""
    singletons = candidates.withColumn("component_id", col("doc_id"))
    cells = _partition_into_cells(
        singletons.withColumn("group", xxhash64("home")), block_bytes
    )
    edges = _find_links(_pair_with_hub_cell(cells), singletons, similarity)
    components = smallest_reachable(edges, "doc_id")
    if cells.groupBy("key").count().filter(col("count") > 2).isEmpty():
        return components

    labelled = left_join_skewed(candidates, components, "doc_id")
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    sizes = labelled.groupBy("component_id").agg(F.sum("weight").alias("size"))
    large_components = stored(sizes.filter(col("size") > block_bytes / 4))
    # Give each large component dedicated blocks, so they need not be compared with each other.
    dedicated_group = when(col("size").isNotNull(), xxhash64("component_id", "size"))
    regrouped = left_join_skewed(labelled, large_components, "component_id").withColumn(
        "group", coalesce(dedicated_group, xxhash64("home"))
    )
    new_edges = _find_links(
        _pair_unconnected_cells(_partition_into_cells(regrouped, block_bytes)),
        labelled,
        similarity,
    )
    if new_edges.isEmpty():
        return components
    merged = smallest_reachable(new_edges, "doc_id")
    remapped = left_join_skewed(
        components, merged.toDF("component_id", "merged"), "component_id"
    )
    remapped = remapped.select(
        "doc_id", coalesce("merged", "component_id").alias("component_id")
    )
    return stored(remapped.union(merged).distinct())


def _partition_into_cells(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each ``group`` into blocks and split each prefix list into one cell per block.

    Each cell has a ``key``, a ``block``, ``pieces`` (the block count if its group was split),
    ``members``, and ``sole`` (the members' component id, or null if they span several).
    """
    n_blocks = ceil(F.sum("weight") / block_bytes).alias("pieces")
    large_groups = stored(
        members.groupBy("group").agg(n_blocks).filter(col("pieces") > 1)
    )
    block = xxhash64("group", pmod(xxhash64("doc_id"), "pieces"))
    min_component = F.min("component_id")
    max_component = F.max("component_id")
    return stored(
        left_join_skewed(members, large_groups, "group")
        .withColumns({"block": block, "key": explode("keys")})
        .groupBy("key", "block", "pieces")
        .agg(
            collect_list("doc_id").alias("members"),
            when(min_component == max_component, min_component).alias("sole"),
        )
    )


def _pair_with_hub_cell(cells: DataFrame) -> DataFrame:
    """Pair each cell with a hub from its list's largest group, in the same block for most lists."""
    rank = struct("pieces", "block", "members")
    hubs = cells.groupBy("key").agg(F.max(rank).alias("hub"), count("*").alias("work"))
    hubs = stored(
        hubs.selectExpr("key", "hub.block AS partner", "hub.members AS guests", "work")
    )
    return look_up(cells, hubs.drop("work"), "key", sizes=hubs.select("key", "work"))


def _pair_unconnected_cells(cells: DataFrame) -> DataFrame:
    """Pair the cells of each posting list, excluding pairs that lie within a single component.

    Each list's dominant component is filtered from one side before the join, so its internal
    pairs are never generated.
    """
    weights = cells.groupBy("key", "sole").agg(F.sum(size("members")).alias("weight"))
    dominant = max_by("sole", when(col("sole").isNotNull(), struct("weight", "sole")))
    dominant_by_key = stored(weights.groupBy("key").agg(dominant.alias("main")))
    is_dominant = coalesce(col("sole") == col("main"), lit(False))
    other_cells = left_join_skewed(cells, dominant_by_key, "key").filter(~is_dominant)
    other_cells = other_cells.selectExpr(
        "key", "block AS partner", "members AS guests", "sole AS theirs"
    )
    is_same_component = coalesce(col("sole") == col("theirs"), lit(False))
    return fan_out_join(cells, stored(other_cells), "key").filter(~is_same_component)


def _find_links(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Group the members of paired cells by tile and return edges between matching components."""
    tile = xxhash64(least("block", "partner"), greatest("block", "partner"))
    doc_ids = array_distinct(flatten(collect_list(array_union("members", "guests"))))
    tile_members = stored(
        pairs.groupBy(tile.alias("tile"))
        .agg(doc_ids.alias("everyone"))
        .filter(size("everyone") > 1)
        .select("tile", explode("everyone").alias("doc_id"))
    )
    tile_docs = look_up(
        tile_members,
        candidates.select("doc_id", "component_id", "keys", "text"),
        "doc_id",
    )
    edge_schema = candidates.selectExpr(
        "doc_id AS one", "doc_id AS other"
    ).schema.toNullable()
    return stored(
        tile_docs.groupBy("tile").applyInArrow(
            _make_tile_linker(similarity), edge_schema
        )
    )


def _make_tile_linker(
    similarity: SimilarityThreshold,
) -> Callable[[pa.Table], pa.Table]:
    min_collisions = similarity.needed

    def link_tile(tile: pa.Table) -> pa.Table:
        """Find the edges in one tile. Posting lists and components are bitsets of row indices."""
        shingle_sets = similarity.sets(tile["text"].combine_chunks().cast(pa.string()))
        signatures = similarity.signatures(shingle_sets)
        overlaps = _OverlapCounter(shingle_sets)
        labels = (
            tile["component_id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .copy()
        )
        posting_lists = defaultdict(int)
        components = defaultdict(int)
        edges = []
        for row, keys in enumerate(tile["keys"].to_numpy()):
            candidate_bits, row_label = 0, labels[row]
            for key in keys.tolist():
                candidate_bits |= posting_lists[key]
                posting_lists[key] |= 1 << row
            components[row_label] |= 1 << row
            candidates = _set_bit_indices(candidate_bits & ~components[row_label])
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1)
                >= min_collisions
            ]
            if not len(candidates):
                continue
            intersection, union = overlaps.sizes(row, candidates)
            candidates = candidates[100 * intersection >= similarity.percent * union]
            for label, first_index in zip(
                *np.unique(labels[candidates], return_index=True)
            ):
                edges.append((row, candidates[first_index]))
                components[row_label] |= components.pop(label)
                labels[labels == label] = row_label
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            [tile["component_id"].take(rows) for rows in endpoints], ["one", "other"]
        )

    return link_tile


def _set_bit_indices(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


class _OverlapCounter:
    """Computes exact overlaps between similar sets. Each set is stored as its symmetric difference
    from the majority shingles, so comparison cost scales with the size of those differences.
    """

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        majority_ids = np.flatnonzero(2 * counts > len(shingle_sets))
        encoded_sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._quirks = [
            np.setxor1d(ids, majority_ids, assume_unique=True) for ids in encoded_sets
        ]
        self._is_marked = np.zeros(len(counts), bool)

    def sizes(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``row`` with each set in ``others``."""
        delta = self._quirks[row]
        other_deltas = [self._quirks[other] for other in others.tolist()]
        lengths = np.fromiter(map(len, other_deltas), np.int64)
        self._is_marked[delta] = True
        match_indices = np.flatnonzero(self._is_marked[np.concatenate(other_deltas)])
        self._is_marked[delta] = False
        symmetric_diff = (
            len(delta)
            + lengths
            - 2 * np.diff(np.searchsorted(match_indices, sizes_to_offsets(lengths)))
        )
        intersection = (self._sizes[row] + self._sizes[others] - symmetric_diff) // 2
        return intersection, intersection + symmetric_diff
