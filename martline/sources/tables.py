"""JDBC and Parquet source tables. Each ``read`` reflects the table's current contents."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import chain, pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from martline.functions.times import EPOCH, time_literal
from martline.operators.batching import batch_ends

DEFAULT_CONNECTIONS = 8
SEARCH_SPANS = (timedelta(days=1), timedelta(days=32))


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or directory with a declared schema."""

    spark: SparkSession
    path: str
    schema: str

    cheap_to_reread: ClassVar[bool] = True

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return (
            self.spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)
        )

    def batch_ends(
        self, column: str, after: datetime, limit: int
    ) -> Iterator[datetime]:
        """Yield the end timestamp of each successive batch of ``limit`` rows later than ``after``.

        The search range widens incrementally, so finding one batch skips most row groups.
        """
        timestamp = col(column)
        splits = [
            after + min(span, datetime.max - after)
            for span in SEARCH_SPANS
            if after > EPOCH
        ]
        range_dfs = (
            self.read_between(column, *bounds) for bounds in pairwise([after, *splits])
        )
        remaining_df = self.read().filter(
            timestamp > time_literal(max([after, *splits]))
        )
        return batch_ends(chain(range_dfs, [remaining_df]), column, limit)

    def read_between(self, column: str, after: datetime, until: datetime) -> DataFrame:
        """Read the rows where ``after < column <= until``."""
        in_range = (col(column) > time_literal(after)) & (
            col(column) <= time_literal(until)
        )
        return self.read().filter(in_range)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``options`` (URL, credentials, partitioning) configure Spark's connector."""

    spark: SparkSession
    name: str
    schema: str
    options: Mapping[str, str] = field(repr=False)

    cheap_to_reread: ClassVar[bool] = False

    def read(self) -> DataFrame:
        """Read all rows, in equal ranges of a bigint ``id`` unless ``partitionColumn`` is set."""
        schema = StructType.fromDDL(self.schema)
        has_bigint_id = "id" in schema.names and schema["id"].dataType == LongType()
        partition_by_id = has_bigint_id and "partitionColumn" not in self.options
        return self._load(self.name, self._id_ranges() if partition_by_id else None).to(
            schema
        )

    def batch_ends(
        self, column: str, after: datetime, limit: int
    ) -> Iterator[datetime]:
        """Yield the end timestamp of each successive batch of ``limit`` rows later than ``after``."""
        while after := self.batch_end(column, after, limit):
            yield after

    def batch_end(self, column: str, after: datetime, limit: int) -> datetime | None:
        """Return the max timestamp of the ``limit`` oldest rows later than ``after``, or None.

        The database answers this from its index, so the backlog is not transferred over JDBC.
        """
        batch_query = (
            f"SELECT {column} FROM {self.name} WHERE {column} > {_jdbc_timestamp_literal(after)} "
            f"ORDER BY {column} FETCH FIRST {limit:d} ROWS ONLY"
        )
        max_query = f"SELECT MAX({column}) AS {column} FROM ({batch_query}) oldest"
        return self._load(f"({max_query}) newest", conditions=["1 = 1"]).first()[0]

    def read_between(self, column: str, after: datetime, until: datetime) -> DataFrame:
        """Read the rows where ``after < column <= until``.

        The read uses ``numPartitions`` connections. The time range is split starting from the
        oldest matching row, because ``after`` may be decades in the past.
        """
        num_partitions = self._connections
        min_ts = min(self.batch_end(column, after, 1) or until, until)
        splits = {
            min_ts + (until - min_ts) * i / num_partitions
            for i in range(1, num_partitions)
        }
        predicates = [
            f"{column} > {_jdbc_timestamp_literal(start)} AND {column} <= {_jdbc_timestamp_literal(end)}"
            for start, end in pairwise([after, *sorted(splits | {until})])
        ]
        return self._load(self.name, predicates).to(StructType.fromDDL(self.schema))

    @property
    def _connections(self) -> int:
        return int(self.options.get("numPartitions", DEFAULT_CONNECTIONS))

    def _id_ranges(self) -> list[str]:
        """Build ``id`` range predicates covering all rows, including any inserted mid-read."""
        bounds_query = (
            f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {self.name}) bounds"
        )
        low, high = (
            int(bound or 0) for bound in self._load(bounds_query, ["1 = 1"]).first()
        )
        num_partitions = self._connections
        splits = sorted(
            {
                low + (high - low) * i // num_partitions
                for i in range(1, max(num_partitions, 2))
            }
        )
        inner_ranges = [
            f"id >= {start} AND id < {end}" for start, end in pairwise(splits)
        ]
        return [f"id < {splits[0]} OR id IS NULL", *inner_ranges, f"id >= {splits[-1]}"]

    def _load(self, table: str, conditions: list[str] | None = None) -> DataFrame:
        """Read ``table`` with one partition per condition, or as configured in ``options``."""
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        url = options.pop("url")
        return self.spark.read.options(**options).jdbc(
            url, table, predicates=conditions
        )


def _jdbc_timestamp_literal(timestamp: datetime) -> str:
    """Format a timestamp literal using the database-independent JDBC escape syntax."""
    return f"{{ts '{timestamp}'}}"


Table = ParquetTable | DatabaseTable
