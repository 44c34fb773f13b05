"""Caller-owned tables that external consumers read directly. No metadata columns are added."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martline.sinks import database
from martline.sinks.folders import WRITE_OPTIONS
from martline.sinks.replacing import Snapshot
from martline.sources.tables import DatabaseTable, ParquetTable


class DatabaseTarget(DatabaseTable):
    """An existing JDBC table used as a write target."""

    def insert(self, df: DataFrame) -> None:
        """Append rows. A failure can leave a partial write."""
        database.insert(df.to(StructType.fromDDL(self.schema)), self.name, self.options)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Atomically upsert rows by ``key``."""
        database.upsert(
            df.to(StructType.fromDDL(self.schema)), self.name, key, self.options
        )


class AppendOnlyFolder(ParquetTable):
    """A plain Parquet directory used in place of an append-only database table."""

    def insert(self, df: DataFrame) -> None:
        writer = df.to(StructType.fromDDL(self.schema)).write.options(**WRITE_OPTIONS)
        writer.mode("append").parquet(self.path)


class KeyedFolder(Snapshot):
    """A plain Parquet snapshot at ``<path>/current``, used in place of a keyed database table.

    Each upsert rewrites the whole table, so it is best suited to small tables and trial runs.
    """

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        unchanged = self.read().join(df, list(key), "left_anti")
        self.replace(unchanged.union(df.select(*unchanged.columns)))


AppendTarget = DatabaseTarget | AppendOnlyFolder
KeyedTarget = DatabaseTarget | KeyedFolder
