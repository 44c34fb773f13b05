"""A directory of exported source tables and topics, one ``<name>.parquet`` each."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martline.schemas import SOURCE_TABLES
from martline.sources.tables import ParquetTable
from martline.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Opens the exports in ``folder`` by name, with their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/{name}.parquet", SOURCE_TABLES[name]
        )

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(
            self.spark, f"{self.folder}/{name}.parquet", SOURCE_TABLES[name]
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
