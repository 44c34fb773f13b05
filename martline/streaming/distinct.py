"""Exact distinct counts over a stream, which Spark's streaming aggregations do not support."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from martline.sinks.keyed import KeyedTable

_TOTALS = 0


@dataclass(frozen=True)
class RunningCounts:
    """Computes per-batch increments for each group of ``keys``.

    ``totals`` are aggregates over the current batch. Each entry in ``distinct`` counts the
    non-null values that the group has not seen in any earlier batch, so the increments sum
    to exact distinct counts.

    State is keyed by group and value, which spreads a hot group across all tasks. It uses an
    aggregation rather than ``dropDuplicates``, so duplicates of a hot value are combined
    before the shuffle. A value is new if it has appeared only in the current batch. Batches
    are identified by their start time, which Spark checkpoints and reuses on retry. Totals
    are stored as one extra value per group, keyed by the batch time.
    """

    keys: Sequence[str]
    totals: Mapping[str, Column]
    distinct: Mapping[str, Column]

    def new_values(self, stream: DataFrame) -> DataFrame:
        """Return the stream of first-seen values for ``add_to``. Run it in update mode."""
        batch_time = unix_micros(current_timestamp())
        members = [
            struct(
                lit(measure_id).alias("measure"), value.cast("string").alias("member")
            )
            for measure_id, value in enumerate(
                [batch_time, *self.distinct.values()], _TOTALS
            )
        ]
        return (
            stream.select("*", batch_time.alias("batch_time"), inline(array(*members)))
            .filter("member IS NOT NULL")
            .groupBy(*self.keys, "measure", "member")
            .agg(
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
                *(value.alias(name) for name, value in self.totals.items()),
            )
            .filter("is_new")
        )

    def add_to(self, table: KeyedTable, batch_df: DataFrame, load: str) -> None:
        """Merge one batch of ``new_values`` into ``table``, as one row per group."""
        if load in table.loads():
            # Spark commits state as the batch is consumed, so a retry must consume it too.
            batch_df.count()
            return
        measure = col("measure")
        totals = [
            F.max(when(measure == _TOTALS, col(name))).alias(name)
            for name in self.totals
        ]
        counts = [
            count_if(measure == measure_id).alias(name)
            for measure_id, name in enumerate(self.distinct, _TOTALS + 1)
        ]
        table.merge_folded(batch_df.groupBy(*self.keys).agg(*totals, *counts), load)
        table.discard_folded()
