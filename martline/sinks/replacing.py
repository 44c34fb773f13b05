"""Parquet sinks that are overwritten in full or by daily partition.

Spark's overwrite mode clears a directory before the new rows are computed, and dynamic partition
overwrite leaves stale rows in a partition that has no new ones. These sinks stage new data in
full before swapping it in. Data published by an earlier run is archived under ``_replaced``, so
that restated figures can be compared with those originally reported.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martline.sinks.folders import Folder, partition_value


def _new_archive_entry(folder: Folder) -> str:
    """Create an empty archive directory for replaced data, hidden from readers."""
    archive_dir = f"_replaced/{uuid.uuid4().hex}"
    folder.make(archive_dir)
    return archive_dir


class Snapshot:
    """A Parquet snapshot at ``<path>/current`` that holds only the latest published rows.

    New rows are staged in ``<path>/next`` until the old ones are archived or removed. ``read``
    checks there first, so it still finds data after an interrupted swap.

    ``replace`` partitions by the low-cardinality column ``split_by``, so a filter on that column
    reads only the matching files. Empty strings in that column would be read back as null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: str | None = None
    ):
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._split_by = split_by
        self._wrote_current = False

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Overwrite the snapshot with ``df``, even if it is empty.

        This is a no-op if the snapshot already holds the given ``load``.
        """
        load_marker = f"_load-{load}"
        if load and any(
            self._folder.has(f"{name}/{load_marker}") for name in self._content()
        ):
            return
        if self._split_by:
            staging_dir = self._folder.write_hidden_by(
                df.to(self._schema), self._split_by
            )
        else:
            staging_dir = self._folder.write_hidden(df.to(self._schema))
        if load:
            self._folder.make(f"{staging_dir}/{load_marker}")
        self._publish(staging_dir)

    def replace_daily(
        self, df: DataFrame, day_column: str, days: Sequence[date]
    ) -> None:
        """Publish a snapshot for each of ``days`` in order. All days are staged in one write."""
        daily_df = df.select(*self._schema.names, day_column)
        staging_dir = self._folder.write_hidden(daily_df, [day_column])
        for day in days:
            partition_dir = f"{staging_dir}/{day_column}={day}"
            if self._folder.has(partition_dir):
                self._publish(partition_dir)
            else:
                self.replace(df.limit(0))
        self._folder.remove(staging_dir)

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return bool(self._content())

    def read(self) -> DataFrame:
        return self._folder.read(self._content(), self._schema)

    def _content(self) -> list[str]:
        return [name for name in ("next", "current") if self._folder.has(name)][:1]

    def _publish(self, staging_dir: str) -> None:
        if self._folder.has("next"):
            self._finish_swap()
        self._folder.rename(staging_dir, "next")
        self._finish_swap()
        self._wrote_current = True

    def _finish_swap(self) -> None:
        if self._wrote_current:
            self._folder.remove("current")
        elif self._folder.has("current"):
            self._folder.rename(
                "current", f"{_new_archive_entry(self._folder)}/current"
            )
        self._folder.rename("next", "current")


class DailyTable:
    """A Parquet table partitioned by the date column ``day`` and sorted by ``sort_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str,
        sort_by: Sequence[str],
    ):
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._day = day
        self._order = [day, *sort_by]

    def replace(self, df: DataFrame, covers: Callable[[date], bool]) -> None:
        """Overwrite the days present in ``df``, and clear any other day that matches ``covers``.

        Each partition of ``df`` writes one sorted file per day that it contains.
        """
        sorted_df = df.to(self._schema).sortWithinPartitions(*self._order)
        staging_dir = self._folder.write_hidden(sorted_df, [self._day])
        staged = set(self._folder.names(f"{staging_dir}/*"))
        stale = {
            name
            for name in self._folder.names()
            if name in staged or covers(_parse_partition_date(name))
        }
        archive_dir = _new_archive_entry(self._folder) if stale else None
        for name in sorted(staged | stale):
            if name in stale:
                self._folder.rename(name, f"{archive_dir}/{name}")
            if name in staged:
                self._folder.rename(f"{staging_dir}/{name}", name)
        self._folder.remove(staging_dir)

    def days(self) -> list[date]:
        """Return the dates of the non-empty partitions, oldest first."""
        return [_parse_partition_date(name) for name in self._folder.names()]

    def read(self) -> DataFrame:
        return self._folder.read(["."] if self._folder.has() else [], self._schema)


def _parse_partition_date(partition: str) -> date:
    return date.fromisoformat(partition_value(partition))
