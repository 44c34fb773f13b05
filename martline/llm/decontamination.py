"""Benchmark decontamination by fuzzy n-gram matching that tolerates word substitutions.

Words are lowercased alphanumeric runs. A document overlaps a benchmark item if some alignment of
the two has ``MIN_MATCHES`` matching words within a window of ``SPAN`` words. Shorter items must
match in full, and items shorter than the contiguous seed mask are ignored.

Matching uses seed-and-extend with spaced seeds, where a seed is the hash of the words selected by
a mask. Documents and items are joined on seed, then the words around each hit are compared. A Bloom
filter of the benchmark's seeds drops nearly all non-matching seeds before they become rows, so the
corpus is scanned once and is not shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from martline.llm.relations import NARROW_ROWS, stored, left_join_skewed, without
from martline.llm.tasks import (
    PerWorker,
    build_list_array,
    sizes_to_offsets,
    map_texts,
    build_struct_array,
    sanitized_text,
)
from martline.llm.words import Words, combine_hashes
from martline.operators.joins import look_up

MIN_MATCHES = 11
SPAN = 14
# Zeros in a mask are wildcards. For any placement of three substitutions among eleven matching
# words, at least one of these masks avoids all three, so there are no false negatives.
SEED_MASKS = ("111111", "11101011", "11001000111", "1010010010011")
# Seed hits in the same chunk of this many words are grouped into one excerpt.
EXCERPT_WORDS = 128

FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 1 << 29
FILTER_PROBES = (0, 12, 23, 35)

SEEDS_TYPE = "array<struct<seed: long, at: int>>"
EXCERPTS_TYPE = f"array<struct<first: long, words: array<long>, seeds: {SEEDS_TYPE}>>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` (word positions in the
    document), ``matched_words`` (number of item words matched) and ``item_words`` (item length).
    Null and empty texts never match. Rows with the same id, including null, are aggregated together.
    """
    items = stored(
        benchmark.select("item_id", sanitized_text().alias("text"))
        .distinct()
        .select(
            "item_id",
            xxhash64("item_id", "text").alias("item"),
            _item_seeds().alias("it"),
        )
        .select("item_id", "item", col("it.words").alias("item_words"), "it.seeds")
    )
    item_seeds = stored(
        items.select("item", inline("seeds")).toDF("item", "seed", "item_at")
    )
    filter_bits = _build_bloom_filter(item_seeds)
    bloom_filter = PerWorker(docs.sparkSession, lambda: filter_bits)

    def extract_candidate_excerpts(texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        return _extract_excerpts(words, *_extract_seeds(words, bloom_filter.value))

    excerpts = stored(
        docs.select(
            "doc_id", inline(map_texts(extract_candidate_excerpts, EXCERPTS_TYPE))
        ).withColumn("excerpt", xxhash64("words", "seeds"))
    )
    unique_excerpts = excerpts.select("excerpt", "words", "seeds").dropDuplicates(
        ["excerpt"]
    )
    excerpt_seeds = unique_excerpts.select("excerpt", inline("seeds"))
    hits = look_up(excerpt_seeds, item_seeds, "seed", broadcast_rows=NARROW_ROWS)
    alignments = hits.select(
        "excerpt", "item", expr("at - item_at AS shift")
    ).distinct()
    candidates = stored(alignments.join(unique_excerpts.drop("seeds"), "excerpt"))
    match_results = stored(
        _match_alignments(look_up(candidates, items.drop("seeds"), "item"))
    )
    confirmed = match_results.filter(size("matched") > 0)

    item_offset = col("first") + col("shift")
    return (
        look_up(excerpts.select("doc_id", "excerpt", "first"), confirmed, "excerpt")
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(item_offset + array_min("matched")).alias("first_word"),
            F.max(item_offset + array_max("matched")).alias("last_word"),
            size(array_distinct(flatten(collect_set("matched")))).alias(
                "matched_words"
            ),
            F.max("item_words").alias("item_words"),
        )
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the overlapping item count (``n_items``) and the
    maximum ``matched_words`` for each row of ``docs``. An empty benchmark flags no documents.
    """
    join_key = array("doc_id").alias("null_safe_id")
    doc_stats = stored(
        find_overlaps(docs, benchmark)
        .groupBy(join_key)
        .agg(count("*").alias("n_items"), F.max("matched_words").alias("matched_words"))
    )
    return left_join_skewed(
        docs.select("doc_id", join_key), doc_stats, "null_safe_id"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("matched_words").cast("long").alias("matched_words"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` overlaps a benchmark item. Rows with a null ``doc_id`` are kept."""
    return without(docs, find_overlaps(docs, benchmark).select("doc_id").distinct())


def _item_seeds() -> Column:
    def extract_words_and_seeds(texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        positions, seeds = _extract_seeds(words)
        rel_positions = positions - words.offsets[words.owners[positions]]
        seed_structs = build_struct_array(seed=seeds, at=rel_positions.astype(np.int32))
        return build_struct_array(
            words=build_list_array(words.hashes.view(np.int64), words.offsets),
            seeds=build_list_array(
                seed_structs, np.searchsorted(positions, words.offsets)
            ),
        )

    return map_texts(extract_words_and_seeds, f"words array<long>, seeds {SEEDS_TYPE}")


def _extract_seeds(
    words: Words, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed positions and hashes sorted by position, applying ``bloom_filter`` if given."""
    mask_results = []
    for mask in SEED_MASKS:
        seeds = combine_hashes(
            words.hashes, [offset for offset, flag in enumerate(mask) if flag == "1"]
        )
        positions = np.arange(len(seeds))
        for shift in FILTER_PROBES if bloom_filter is not None else ():
            bit_idx = (seeds >> shift).astype(np.int32) & (8 * len(bloom_filter) - 1)
            passed = np.flatnonzero(
                (bloom_filter.take(bit_idx >> 3) >> (bit_idx & 7)) & 1 > 0
            )
            positions = positions[passed]
            seeds = seeds[passed]
        in_bounds = (
            positions + len(mask)
            <= words.offsets[np.searchsorted(words.offsets, positions, "right")]
        )
        mask_results.append((positions[in_bounds], seeds[in_bounds].view(np.int64)))
    positions, seeds = map(np.concatenate, zip(*mask_results))
    order = np.argsort(positions, kind="stable")
    return positions[order], seeds[order]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter sized to the benchmark. At the size cap, more false positives reach the join."""
    n_bits = min(
        1 << (FILTER_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in FILTER_PROBES
    ]
    nonzero_blocks = (
        item_seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(expr("bit >> 6").alias("place"))
        .agg(expr("bit_or(1L << int(bit & 63))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, "<i8")
    bits[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bits.view(np.uint8)


def _extract_excerpts(
    words: Words, positions: np.ndarray, seeds: np.ndarray
) -> pa.Array:
    """Group each text's nearby seeds into excerpts with enough context to verify any overlap."""
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    chunk_starts = positions - (positions - words.offsets[text_indices]) % EXCERPT_WORDS
    group_starts = np.flatnonzero(np.diff(chunk_starts, prepend=-1))
    seed_offsets = np.append(group_starts, len(positions))
    text_indices = text_indices[group_starts]
    starts = np.maximum(positions[group_starts] - SPAN, words.offsets[text_indices])
    lengths = (
        np.minimum(
            positions[seed_offsets[1:] - 1] + SPAN, words.offsets[text_indices + 1]
        )
        - starts
    )
    word_offsets = sizes_to_offsets(lengths)
    word_indices = np.arange(word_offsets[-1]) + np.repeat(
        starts - word_offsets[:-1], lengths
    )
    rel_positions = positions - np.repeat(starts, np.diff(seed_offsets))
    excerpts = build_struct_array(
        first=starts - words.offsets[text_indices],
        words=build_list_array(words.hashes[word_indices].view(np.int64), word_offsets),
        seeds=build_list_array(
            build_struct_array(seed=seeds, at=rel_positions.astype(np.int32)),
            seed_offsets,
        ),
    )
    return build_list_array(
        excerpts, np.searchsorted(text_indices, np.arange(len(words.offsets)))
    )


def _match_alignments(alignments: DataFrame) -> DataFrame:
    """Verify each alignment, returning the item positions of its overlapping words as ``matched``."""
    shift, matches = col("shift"), col("agreeing")
    min_matches = least(lit(MIN_MATCHES), size("item_words"))
    positions = transform(
        "words",
        lambda word, pos: when(get("item_words", pos - shift) == word, pos - shift),
    )
    match_windows = transform(
        matches,
        lambda start, i: when(
            get(matches, i + min_matches - 1) - start < SPAN,
            F.slice(matches, i + 1, min_matches),
        ),
    )
    return alignments.withColumn("agreeing", array_compact(positions)).select(
        "excerpt",
        "item_id",
        "shift",
        array_distinct(flatten(array_compact(match_windows))).alias("matched"),
        size("item_words").alias("item_words"),
    )
