"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory with the following files (binary values are little-endian):

- ``shard-N.ids``: raw token ids, in ascending ``doc_id`` order within and across shards;
- ``index-N.mph``: one index partition: its key count, the pilots of a minimal perfect hash over
  its keys, and one ``SLOT_DTYPE`` record per key;
- ``catalog``: a Parquet table with the location of every document;
- ``manifest.json``: the id type and shard sizes. This file is written last.

A key's fingerprint is its 64-bit xxHash, which is collision-free for 64-bit keys, so lookups have
no false positives. Each task writes to a temporary file and then renames it. Writes are idempotent:
a retried task produces the same bytes, so losing an executor does not affect the output.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
)

from martline.llm.perfect_hash import (
    PILOT,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from martline.llm.tasks import (
    PerWorker,
    iter_chunk_slices,
    build_list_array,
    sizes_to_offsets,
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
from martline.llm.words import WordCache
from martline.session import shuffle_partitions
from martline.sinks.folders import Folder

HEADER_DTYPE = np.dtype("<u8")
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens int"
KEYS_PER_PART = 1 << 16
IDS_PER_CHUNK = 1 << 20
# Matches the seed used by Spark's ``xxhash64``.
FINGERPRINT_SEED = 42

Batches = Iterator[pa.RecordBatch]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> "TokenStore":
    """Tokenize each text, append ``end_id`` and write a store to ``path``, which must not exist.

    Every row is written; a null or empty text is stored as just ``end_id``. Rows with a duplicate
    ``doc_id`` are stored consecutively, sorted by text, and only the first is indexed. Rows with a
    null ``doc_id`` are stored last and are not indexed. ``shards`` is the maximum number of shards
    and defaults to the number of shuffle partitions.
    """
    spark = docs.sparkSession
    tokenizer = BpeFile.read(tokenizer_path)
    target = Folder(spark, path)
    if target.has():
        raise FileExistsError(f"{path} exists already.")
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is no token id.")
    target.make()
    uri = target.uri
    id_type = (
        "<u2"
        if max(end_id, *tokenizer.load().get_vocab().values()) < 1 << 16
        else "<u4"
    )
    write_shard = partial(
        _write_shard,
        uri=uri,
        ids_of=PerWorker(spark, lambda: WordCache(partial(word_ids, tokenizer.load()))),
        has_word_ends=tokenizer.has_word_ends,
        end_id=end_id,
        id_type=id_type,
    )
    (
        docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        .repartitionByRange(
            shards or shuffle_partitions(spark), asc_nulls_last("doc_id")
        )
        .sortWithinPartitions(asc_nulls_last("doc_id"), "text")
        .mapInArrow(write_shard, LOCATION_SCHEMA)
        .write.parquet(target / "catalog")
    )
    catalog = spark.read.schema(LOCATION_SCHEMA).parquet(target / "catalog")
    shard_stats = (
        catalog.groupBy("shard").agg(F.sum("n_tokens"), count("doc_id")).collect()
    )
    n_parts = max(
        1, math.ceil(sum(n_keys for _, _, n_keys in shard_stats) / KEYS_PER_PART)
    )
    first_location = F.min(struct("shard", "offset", "n_tokens")).alias("place")
    locations = catalog.dropna(subset="doc_id").groupBy("doc_id").agg(first_location)

    def write_part(rows: pa.Table) -> pa.Table:
        return _write_index_part(rows, uri)

    key_counts = _group_by_index_part(
        locations.select("doc_id", "place.*"), n_parts
    ).applyInArrow(write_part, "n long")
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "keys": key_counts.agg(F.sum("n")).first()[0] or 0,
        "index_parts": n_parts,
        "shard_tokens": {shard: n_tokens for shard, n_tokens, _ in sorted(shard_stats)},
    }
    with _open_atomic_output(uri, "manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a completed token store, supporting key lookups and full scans."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._uri = self._folder.uri
        with _open_input_file(self._uri, "manifest.json") as file:
            self.manifest = json.loads(file.read())

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Uses four small reads and no Spark job."""
        if not self.manifest["keys"]:
            return None
        digest = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), FINGERPRINT_SEED
        )
        fingerprints = np.array([digest], np.uint64)
        part = fingerprints.view(np.int64).item() % self.manifest["index_parts"]
        _, slots = _lookup_fingerprints(self._uri, part, fingerprints)
        if not len(slots):
            return None
        with _open_input_file(self._uri, _shard_name(slots["shard"][0])) as file:
            id_type = np.dtype(self.manifest["id_type"])
            return _read_ranges(file, id_type, slots["offset"], slots["n_tokens"])

    def catalog(self) -> DataFrame:
        """Return the ``doc_id``, ``shard``, ``offset`` and ``n_tokens`` of every stored row."""
        return self._spark.read.schema(LOCATION_SCHEMA).parquet(
            self._folder / "catalog"
        )

    def scan(self) -> DataFrame:
        """Read all rows as ``doc_id``, ``start`` (corpus offset), ``ids`` and ``id_bytes``."""
        return self._read(self.catalog())

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` in ``keys``; return matches in the ``scan`` schema."""
        if not self.manifest["keys"]:
            return self.scan().limit(0)
        uri = self._uri

        def lookup_locations(rows: pa.Table) -> pa.Table:
            fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
            is_found, slots = _lookup_fingerprints(
                uri, rows["part"][0].as_py(), fingerprints
            )
            locations = {
                name: slots[name].copy() for name in ("shard", "offset", "n_tokens")
            }
            return pa.table({"doc_id": rows["doc_id"].filter(is_found), **locations})

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        n_parts = self.manifest["index_parts"]
        return self._read(
            _group_by_index_part(distinct_keys, n_parts).applyInArrow(
                lookup_locations, LOCATION_SCHEMA
            )
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        sizes = self.manifest["shard_tokens"]
        starts = dict(
            zip(map(int, sizes), sizes_to_offsets(list(sizes.values())).tolist())
        )
        read = partial(
            _read_ids, uri=self._uri, id_type=self.manifest["id_type"], starts=starts
        )
        return (
            locations.repartition(
                shuffle_partitions(self._spark), "shard", expr("offset >> 20")
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read, f"doc_id long, start long, {ID_COLUMNS_SCHEMA}")
        )


def _group_by_index_part(df: DataFrame, n_parts: int) -> GroupedData:
    fingerprint = xxhash64("doc_id")
    keyed_df = df.withColumns(
        {"fingerprint": fingerprint, "part": pmod(fingerprint, n_parts)}
    )
    return keyed_df.groupBy("part")


def _write_shard(
    batches: Batches,
    uri: str,
    ids_of: PerWorker[WordCache],
    has_word_ends: bool,
    end_id: int,
    id_type: str,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _open_atomic_output(uri, _shard_name(shard)) as file:
        for batch in chain([first_batch], batches):
            lengths = []
            for texts in iter_text_chunks(batch["text"]):
                words = split_words(texts, has_word_ends)
                ids = words.joined(ids_of.value(words.distinct))
                offsets = ids.offsets.to_numpy()
                file.write(
                    np.insert(
                        ids.values.to_numpy().astype(id_type), offsets[1:], end_id
                    )
                )
                lengths.append(np.diff(offsets) + 1)
            lengths = np.concatenate(lengths)
            offsets = tokens_written + sizes_to_offsets(lengths)
            tokens_written = offsets[-1]
            shards = np.full(len(batch), shard, np.int32)
            locations = {"shard": shards, "offset": offsets[:-1], "n_tokens": lengths}
            yield pa.record_batch({"doc_id": batch["doc_id"], **locations})


def _write_index_part(rows: pa.Table, uri: str) -> pa.Table:
    rows = rows.sort_by("fingerprint")
    keys = rows["fingerprint"].to_numpy().view(np.uint64)
    pilots = find_pilots(keys)
    slot_indices = compute_slots(
        keys, pilots[compute_buckets(keys, len(keys))], len(keys)
    )
    slots = np.zeros(len(keys), SLOT_DTYPE)
    for name in SLOT_DTYPE.names:
        slots[name][slot_indices] = rows[name].to_numpy()
    with _open_atomic_output(uri, _part_name(rows["part"][0].as_py())) as file:
        file.write(
            np.array(len(keys), HEADER_DTYPE).tobytes()
            + pilots.tobytes()
            + slots.tobytes()
        )
    return pa.table({"n": [len(keys)]})


def _lookup_fingerprints(
    uri: str, part: int, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``fingerprints`` found in an index partition, and their slots."""
    with _open_input_file(uri, _part_name(part)) as index_file:
        file = (
            pa.BufferReader(index_file.read_buffer())
            if len(fingerprints) > 1
            else index_file
        )
        n_keys = np.frombuffer(
            file.read_at(HEADER_DTYPE.itemsize, 0), HEADER_DTYPE
        ).item()
        ones = np.ones(len(fingerprints), np.int64)
        pilots = _read_ranges(
            file,
            PILOT,
            compute_buckets(fingerprints, n_keys),
            ones,
            HEADER_DTYPE.itemsize,
        )
        slots_offset = HEADER_DTYPE.itemsize + PILOT.itemsize * bucket_count(n_keys)
        slots = _read_ranges(
            file,
            SLOT_DTYPE,
            compute_slots(fingerprints, pilots, n_keys),
            ones,
            slots_offset,
        )
    is_found = slots["fingerprint"] == fingerprints
    return is_found, slots[is_found]


def _read_ids(
    batches: Batches, uri: str, id_type: str, starts: dict[int, int]
) -> Batches:
    for batch in batches:
        shards, first_rows, row_counts = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, first_row, row_count in zip(shards.tolist(), first_rows, row_counts):
            shard_rows = batch.slice(first_row, row_count)
            with _open_input_file(uri, _shard_name(shard)) as file:
                for chunk in iter_chunk_slices(
                    shard_rows["n_tokens"].to_numpy(), IDS_PER_CHUNK
                ):
                    rows = shard_rows[chunk]
                    offsets, lengths = (
                        rows["offset"].to_numpy(),
                        rows["n_tokens"].to_numpy(),
                    )
                    ids = _read_ranges(
                        file, np.dtype(id_type), offsets, lengths
                    ).astype(np.int32)
                    doc_columns = {
                        "doc_id": rows["doc_id"],
                        "start": starts[shard] + offsets,
                    }
                    yield pa.record_batch(
                        doc_columns
                        | build_id_columns(
                            build_list_array(ids, sizes_to_offsets(lengths))
                        )
                    )


def _read_ranges(
    file: pa.NativeFile,
    dtype: np.dtype,
    starts: np.ndarray,
    lengths: np.ndarray,
    base: int = 0,
) -> np.ndarray:
    """Read ranges of the array at byte offset ``base``, coalescing adjacent ranges into one read."""
    ends = starts + lengths
    breaks = np.flatnonzero(starts[1:] != ends[:-1])
    spans = zip(
        starts[np.append(0, breaks + 1)].tolist(), ends[np.append(breaks, -1)].tolist()
    )
    width = dtype.itemsize
    data = b"".join(
        file.read_at((end - start) * width, base + start * width)
        for start, end in spans
    )
    if len(data) != lengths.sum() * width:
        raise OSError("A file of the token store is shorter than its index says.")
    return np.frombuffer(data, dtype)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06}.ids"


def _part_name(part: int) -> str:
    return f"index-{part:06}.mph"


def _open_input_file(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{path}/{name}")


@contextmanager
def _open_atomic_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}/_pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")
