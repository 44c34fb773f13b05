"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join.

Merging is the expensive step of BPE, and a corpus has far fewer distinct words than occurrences,
so each distinct word is encoded once and its token ids are joined back to its occurrences. The most
frequent words are broadcast, which resolves nearly all occurrences and all hot keys without a
shuffle. Only occurrences of rare words are exploded into rows and joined to the table by word.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from martline.llm.relations import stored
from martline.llm.tasks import (
    PerWorker,
    iter_chunk_slices,
    limit_arrow_batch_size,
    build_list_array,
    sizes_to_offsets,
    map_texts,
    to_python_list,
    build_struct_array,
    iter_text_chunks,
    sanitized_text,
)
from martline.llm.tokenizer import (
    ID_COLUMNS_SCHEMA,
    BpeFile,
    build_id_columns,
    split_words,
    word_ids,
)
from martline.llm.words import Words, hash_texts, lookup_indices

FREQUENT_WORDS = 1 << 19
# Words longer than this count as multiple words against the broadcast limit.
FREQUENT_WORD_BYTES = 48
WORDS_PER_CHUNK = 1 << 18

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    max_broadcast_words: int = FREQUENT_WORDS,
    and_decode: bool = False,
) -> DataFrame:
    """Encode each text as the tokenizers library does, without adding special tokens.

    Returns ``doc_id``, ``ids`` and ``id_bytes`` (the ids as little-endian 32-bit integers) for
    every row, even if its ``doc_id`` is null or duplicated. Null or empty text yields no ids, and
    long text is not truncated. ``max_broadcast_words`` caps the broadcast size and affects only
    the query plan. ``and_decode`` also adds the output of ``decode`` in the same pass.
    """
    tokenizer = BpeFile.read(tokenizer_path)
    has_word_ends = tokenizer.has_word_ends
    word_table = stored(build_word_table(docs, tokenizer))
    is_frequent = _is_frequent(word_table, max_broadcast_words)
    frequent = (
        word_table.filter(is_frequent).toArrow().sort_by([("uses", "descending")])
    )
    frequent_words, frequent_ids = (
        _broadcast(docs, frequent[name]) for name in ("word", "ids")
    )

    def rank_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = split_words(texts, has_word_ends)
        return (
            words,
            (lookup_indices(frequent_words.value, words.distinct) + 1)[words.numbers],
        )

    def encode_ranks(texts: pa.Array) -> pa.Array:
        words, ranks = rank_words(texts)
        packed = _pack_ranks(ranks, words.offsets)
        return build_struct_array(
            digest=hash_texts(texts).view(np.int64), n_words=words.lengths, ranks=packed
        )

    def extract_rare_words(texts: pa.Array) -> pa.Array:
        words, ranks = rank_words(texts)
        rare_positions = np.flatnonzero(ranks == 0)
        offsets = np.searchsorted(rare_positions, words.offsets)
        rare_words = build_list_array(
            words.distinct.take(words.numbers[rare_positions]), offsets
        )
        return build_struct_array(
            digest=hash_texts(texts).view(np.int64), words=rare_words
        )

    def with_join_keys(fields: Column) -> DataFrame:
        """Key ``fields`` by text digest, with a salt to avoid skew from duplicate texts."""
        df = docs.select("doc_id", fields.alias("fields"))
        return df.select("doc_id", F.hash("doc_id").alias("salt"), "fields.*")

    doc_ranks = with_join_keys(
        map_texts(encode_ranks, "digest long, n_words long, ranks binary")
    )
    rare_ids = stored(
        with_join_keys(
            map_texts(extract_rare_words, "digest long, words array<string>")
        )
        .select("digest", "salt", posexplode("words").alias("gap", "word"))
        .join(word_table.filter(~is_frequent), "word")
        .groupBy("digest", "salt")
        .agg(sort_array(collect_set(struct("gap", "ids")))["ids"].alias("fillings"))
    )
    joined = doc_ranks.join(rare_ids, ["digest", "salt"], "left")
    maybe_decode = _make_decoder(docs.sparkSession, tokenizer) if and_decode else iter

    def encode_batches(batches: Batches) -> Batches:
        return maybe_decode(_expand_ranks_to_ids(batches, frequent_ids))

    schema = StructType(
        [joined.schema["doc_id"], *StructType.fromDDL(ID_COLUMNS_SCHEMA)]
    )
    df = joined.drop("digest", "salt")
    return (
        _with_decoded(df, encode_batches, schema)
        if and_decode
        else df.mapInArrow(encode_batches, schema)
    )


def build_word_table(docs: DataFrame, tokenizer: BpeFile) -> DataFrame:
    """Return each distinct ``word`` with its corpus frequency (``uses``) and token ``ids``."""
    has_word_ends = tokenizer.has_word_ends
    worker_tokenizer = PerWorker(docs.sparkSession, tokenizer.load)
    limit_arrow_batch_size(docs.sparkSession)

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for texts in iter_text_chunks(batch.column(0)):
                words = split_words(texts, has_word_ends)
                counts = np.bincount(words.numbers, minlength=len(words.distinct))
                yield pa.record_batch({"word": words.distinct, "uses": counts}).filter(
                    counts > 0
                )

    @arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        return word_ids(worker_tokenizer.value, words)

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return word_counts.withColumn("ids", encode_words("word"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a row with no ids decodes to an empty string.
    The vocabulary is broadcast and joined to the ids within each array, which avoids both a
    shuffle and exploding tokens into rows.
    """
    df = encoded.drop("decoded")
    tokenizer = BpeFile.read(tokenizer_path)
    return _with_decoded(df, _make_decoder(df.sparkSession, tokenizer), df.schema)


def _with_decoded(
    df: DataFrame, transform: BatchTransform, base_schema: StructType
) -> DataFrame:
    decoded_df = df.mapInArrow(
        transform, StructType([*base_schema]).add("decoded", "binary")
    )
    return decoded_df.withColumn(
        "decoded", make_valid_utf8(col("decoded").cast("string"))
    )


def _make_decoder(spark: SparkSession, tokenizer: BpeFile) -> BatchTransform:
    limit_arrow_batch_size(spark)
    vocab = PerWorker(spark, tokenizer.pieces)
    separator = b" " if tokenizer.has_word_ends else b""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for chunk in iter_chunk_slices(sizes, WORDS_PER_CHUNK):
                matches = pc.index_in(batch["ids"][chunk].flatten(), vocab.value["id"])
                unmatched = np.flatnonzero(
                    matches.is_null().to_numpy(zero_copy_only=False)
                )
                offsets = sizes_to_offsets(sizes[chunk])
                offsets -= np.searchsorted(unmatched, offsets)
                pieces = build_list_array(
                    vocab.value["piece"].take(matches.drop_null()), offsets
                )
                yield batch[chunk].append_column(
                    "decoded", pc.binary_join(pieces, separator)
                )

    return decode_batches


def _is_frequent(word_table: DataFrame, budget: int) -> Column:
    """Return a predicate for the most frequent words per unit of size that fit in ``budget``."""
    size = ceil(octet_length("word") / FREQUENT_WORD_BYTES)
    bucket = floor(8 * log2(col("uses") / size))
    for threshold, bucket_size in sorted(
        word_table.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    ):
        budget -= bucket_size
        if budget < 0:
            return bucket > threshold
    return lit(True)


def _broadcast(docs: DataFrame, column: pa.ChunkedArray) -> PerWorker[pa.Array]:
    return PerWorker(docs.sparkSession, lambda: column.combine_chunks())


def _pack_ranks(ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each text's ranks by byte plane. Ranks are small, so each takes under two bytes."""
    planes = ranks.astype("<u4").view(np.uint8).reshape(-1, 4).T
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [
        compress(planes[:, start:end].tobytes())
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(packed, pa.binary())


def _unpack_ranks(packed: pa.Array) -> np.ndarray:
    buffers = map(zstandard.ZstdDecompressor().decompress, to_python_list(packed))
    planes = np.hstack(
        [np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in buffers]
    )
    return planes.T.ravel().view("<u4").astype(np.int64)


def _expand_ranks_to_ids(
    batches: Batches, frequent_ids: PerWorker[pa.Array]
) -> Batches:
    """Map word ranks to token ids. Rare words (rank 0) take their ids from ``fillings`` in order."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["n_words"].to_numpy(), WORDS_PER_CHUNK):
            rows = batch[chunk]
            rare_ids = rows["fillings"].flatten().cast(frequent_ids.value.type)
            indices = _unpack_ranks(rows["ranks"]) - 1
            indices[indices < 0] = len(frequent_ids.value) + np.arange(len(rare_ids))
            ids_per_word = pa.concat_arrays([frequent_ids.value, rare_ids]).take(
                indices
            )
            offsets = ids_per_word.offsets.to_numpy()[
                sizes_to_offsets(rows["n_words"].to_numpy())
            ]
            ids = build_list_array(ids_per_word.values, offsets)
            yield pa.record_batch({"doc_id": rows["doc_id"], **build_id_columns(ids)})
