"""How the operators run array code inside Spark tasks, in bounded memory."""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# The text that a task works on at a time. Its arrays take some twenty times as much.
CHUNK_BYTES = 3 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Value = TypeVar("Value")


class PerWorker(Generic[Value]):
    """Broadcasts the recipe of a model, which each Python worker builds once for all its tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Value]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    @property
    def value(self) -> Value:
        slot = self._slot.value
        if "value" not in slot:
            slot["value"] = cloudpickle.loads(slot["build"])()
            del slot["build"]
        return slot["value"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand over about one chunk at a time, unless the session's owner chose a size.

    The setting stays, since it counts when a plan is run and not when it is made.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, CHUNK_BYTES * 15 // 16)


def release_memory() -> None:
    """Give freed memory back. Python workers are reused, and would stay as large as they grew."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitized_text() -> Column:
    """The ``text`` column as valid UTF-8, and empty where it is null."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def map_texts(compute: Callable[[pa.Array], pa.Array], returns: str) -> Column:
    """A column of what ``compute`` gives for each ``whole_text``, a chunk of texts at a time.

    It is marked non-deterministic only so that Spark never copies it into a filter, which would
    compute it twice.
    """

    def for_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(chunk) for chunk in iter_text_chunks(texts)])

    limit_arrow_batch_size(SparkSession.active())
    for_batch.__name__ = getattr(compute, "__name__", for_batch.__name__)
    return arrow_udf(for_batch, returns).asNondeterministic()(sanitized_text())


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``CHUNK_BYTES``."""
    for rows in iter_chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield texts[rows].cast(pa.string())


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose ``sizes`` stay within ``limit``. A larger row is a run by itself.

    The memory that the work on the runs has freed is released after the last.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some items starts if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` laid end to end, without copying them, and their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``text_bytes``, as strings or as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_python_list(texts: pa.Array) -> list:
    """Like ``to_pylist``, but several times as fast for strings and bytes."""
    return texts.to_numpy(zero_copy_only=False).tolist()
