"""Streaming key lookups whose cost does not grow with the size of the table.

Spark's state store tracks when each key was first seen, and table rows record their write time.
A batch of only new keys reads nothing; any other reads only the files written since its oldest
key was first seen.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros, when

from martline.sinks.keyed import KeyedTable
from martline.workspace import cached

STORED_AT = "stored_at"


@dataclass(frozen=True)
class KeyArrivalTimes:
    """A batch's start time and the earliest first-seen time of its previously seen keys, if any."""

    now: int | None
    since: int | None

    def stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(STORED_AT, lit(self.now).cast("bigint"))

    def earlier_rows(
        self, table: KeyedTable, batch_df: DataFrame, key: str, load: str
    ) -> DataFrame:
        """Look up the keys of ``batch_df`` in a table of ``stamped`` rows, prior to this load."""
        time_filter = lit(False) if self.since is None else col(STORED_AT) >= self.since
        return table.read_for(batch_df, key, before=load, where=time_filter)


def with_key_arrival_times(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Union ``records`` with the first- and last-seen times of ``keys``. Run it in update mode.

    Batches are identified by their start time, which Spark checkpoints and reuses on retry.
    """
    timestamped_df = keys.dropna().withColumn(
        "batch_time", unix_micros(current_timestamp())
    )
    arrivals_df = timestamped_df.groupBy(*keys.columns).agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )
    return records.unionByName(
        arrivals_df.drop(*keys.columns), allowMissingColumns=True
    )


@contextmanager
def sighted(batch_df: DataFrame) -> Iterator[tuple[DataFrame, KeyArrivalTimes]]:
    """Split a batch from ``with_key_arrival_times`` into its records and key arrival times."""
    first_seen = col("first_seen")
    last_seen = col("last_seen")
    with cached(batch_df):
        now, since = batch_df.agg(
            F.max(last_seen), F.min(when(first_seen < last_seen, first_seen))
        ).first()
        yield batch_df.filter(first_seen.isNull()).drop(
            first_seen, last_seen
        ), KeyArrivalTimes(now, since)
