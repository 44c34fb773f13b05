"""Append-only tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martline.sinks.folders import Folder, partition_value


class AppendTable:
    """A Parquet table with one ``load=<name>`` partition per load, each written at most once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._folder.make()

    def append(self, df: DataFrame, load: str) -> None:
        """Append ``df``, conformed to the table schema, unless ``load`` is already committed."""
        if not self._folder.has(f"load={load}"):
            temp_dir = self._folder.write_hidden(
                df.to(self._schema), self._partition_by
            )
            self._folder.rename(temp_dir, f"load={load}")

    def loads(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the committed loads that start with ``prefix``."""
        return [partition_value(name) for name in self._folder.names(f"load={prefix}*")]

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given committed ``loads``."""
        if loads is None:
            return self._folder.read(["."] if self._folder.has() else [], self._schema)
        return self._folder.read([f"load={load}" for load in loads], self._schema)
