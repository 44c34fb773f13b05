"""Resolve command-line addresses to sources and sinks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martline.schemas import SOURCE_TABLES, TOPIC_RECORD
from martline.sinks.append import AppendTable
from martline.sinks.database import DatabaseAppendTable, upsert
from martline.sinks.external import (
    DatabaseTarget,
    AppendOnlyFolder,
    AppendTarget,
    KeyedFolder,
    KeyedTarget,
)
from martline.sources.tables import DatabaseTable, ParquetTable, Table
from martline.sources.topics import FolderTopic, KafkaTopic, Topic


@dataclass(frozen=True)
class AddressBook:
    """Resolves ``kafka:<topic>``, ``jdbc:<table>``, ``export:<path>`` and plain paths.

    ``connections`` holds the connector options, which keeps hosts and credentials out of
    addresses, logs and the process list. Its ``kafka`` and ``jdbc`` sections apply to all
    addresses with that scheme; a section keyed by a full address adds options for that address.
    """

    spark: SparkSession
    connections: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )

    def topic(self, address: str, export_source: str | None = None) -> Topic:
        """Resolve a Kafka topic, a topic directory, or an export with ``export_source``'s schema."""
        scheme, _, name = address.partition(":")
        if scheme == "kafka":
            return KafkaTopic(self.spark, name, self._options(address))
        if scheme == "export":
            if export_source is None:
                raise ValueError(f"{address} can only be read, not published to")
            return FolderTopic(self.spark, name, SOURCE_TABLES[export_source])
        return FolderTopic(self.spark, address, TOPIC_RECORD)

    def outgoing_topic(self, address: str) -> Topic:
        """Resolve an output topic. A directory is created eagerly so its consumer can start."""
        topic = self.topic(address)
        return topic.create() if isinstance(topic, FolderTopic) else topic

    def table(self, address: str, source: str) -> Table:
        """Resolve a database table or Parquet path with the declared schema of ``source``."""
        scheme, _, name = address.partition(":")
        if scheme == "jdbc":
            return DatabaseTable(
                self.spark, name, SOURCE_TABLES[source], self._options(address)
            )
        return ParquetTable(self.spark, address, SOURCE_TABLES[source])

    def growing_table(
        self, address: str, schema: str, key_columns: Sequence[str]
    ) -> AppendTable | DatabaseAppendTable:
        """Resolve an append-only database table or Parquet directory."""
        scheme, _, name = address.partition(":")
        if scheme == "jdbc":
            return DatabaseAppendTable(
                name, schema, key_columns, self._options(address)
            )
        return AppendTable(self.spark, address, schema)

    def keyed_target(self, address: str, schema: str) -> KeyedTarget:
        """Resolve an upsert target: an external table or its file-backed equivalent."""
        scheme, _, name = address.partition(":")
        if scheme == "jdbc":
            return DatabaseTarget(self.spark, name, schema, self._options(address))
        return KeyedFolder(self.spark, address, schema)

    def growing_target(self, address: str, schema: str) -> AppendTarget:
        """Resolve an append target: an external table or its file-backed equivalent."""
        scheme, _, name = address.partition(":")
        if scheme == "jdbc":
            return DatabaseTarget(self.spark, name, schema, self._options(address))
        return AppendOnlyFolder(self.spark, address, schema)

    def save(
        self, df: DataFrame, address: str, key_columns: Sequence[str] = ()
    ) -> None:
        """Upsert ``df`` into a database table on ``key_columns``, or write it to a new directory."""
        scheme, _, name = address.partition(":")
        if scheme != "jdbc":
            df.write.parquet(address)
        elif key_columns:
            upsert(df, name, key_columns, self._options(address))
        else:
            raise ValueError(f"Saving to {address} needs the columns of its key")

    def _options(self, address: str) -> dict[str, str]:
        scheme = address.partition(":")[0]
        options = {
            **self.connections.get(scheme, {}),
            **self.connections.get(address, {}),
        }
        if not options:
            raise ValueError(
                f'{address} needs a "{scheme}" section in the connections file'
            )
        return options
