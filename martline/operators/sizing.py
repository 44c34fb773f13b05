"""Size-based broadcast and repartitioning helpers."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

# Minimum compressed input size that justifies a separate task when every row needs parsing.
MIN_BYTES_PER_TASK = 200_000
# Target compressed input size per cached partition. Decoded messages are about 15x larger.
PORTION_BYTES = 4_000_000
# Estimates above this threshold mean that Spark does not know the size.
UNKNOWN_BYTES = 2**50


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate from the source files, or a huge value if it is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, fraction: float = 1) -> bool:
    """Whether ``rows`` are within a ``share`` of ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold * fraction


def repartition_for_parallelism(records: DataFrame, key: str = "msg_seq") -> DataFrame:
    """Repartition newly read ``records`` to use idle cores if they have too few partitions.

    Parsing parallelism would otherwise be limited by the number of files or Kafka partitions in
    the batch. Input that already saturates the cluster is unchanged. ``key`` must be unique.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        cores, math.ceil(estimated_bytes(records) / MIN_BYTES_PER_TASK)
    )
    if num_partitions < 2 or records.rdd.getNumPartitions() >= num_partitions:
        return records
    return records.repartition(num_partitions, key)


def repartition_for_caching(records: DataFrame, key: str = "msg_seq") -> DataFrame:
    """Repartition ``records`` for decoding and caching, scaling partition count with input size.

    Spark splits files by compressed size, which leaves each task with over a gigabyte of decoded
    messages to cache and reread. Small batches and those of unknown size (e.g. from Kafka) fall
    back to ``repartition_for_parallelism``; the source must limit the size of the latter.
    """
    size_bytes = estimated_bytes(records)
    cores = records.sparkSession.sparkContext.defaultParallelism
    if not cores * PORTION_BYTES < size_bytes < UNKNOWN_BYTES:
        return repartition_for_parallelism(records, key)
    min_partitions = math.ceil(size_bytes / PORTION_BYTES)
    if records.rdd.getNumPartitions() >= min_partitions:
        return records
    return records.repartition(cores * math.ceil(min_partitions / cores), key)


def packed_by_day(
    df: DataFrame,
    day: str,
    sizes: Mapping[date | None, int],
    num_partitions: int,
    salt: Sequence[str],
) -> DataFrame:
    """Repartition ``df`` evenly, keeping each ``day`` in as few partitions as possible.

    Days get consecutive position ranges based on their known ``sizes``, and each row's position
    within its day comes from the hash of its ``salt`` columns. This balances like range
    partitioning, even with heavily duplicated rows, but avoids the extra sampling pass.
    """
    days = sorted(d for d in sizes if d is not None)
    if not days:
        return df
    counts = [sizes[d] for d in days]
    *offsets, total = accumulate(counts, initial=0)
    day_ranges = pa.table({day: days, "start": offsets, "size": counts})
    position = col("start") + pmod(row_salt(salt), "size")
    return (
        df.join(broadcast(df.sparkSession.createDataFrame(day_ranges)), day, "left")
        .withColumn("task", zeroifnull(position / total * num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .select(*df.columns)
    )


def row_salt(columns: Sequence[str]) -> Column:
    """Hash ``columns`` with the partition ID to distinguish duplicate rows across partitions.

    Unlike a random salt, the result is the same when a failed task is retried.
    """
    return xxhash64(*columns, spark_partition_id())
