"""File operations used by the sinks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martline.session import configured

WRITE_OPTIONS = {
    # Compresses IDs and JSON to half the size of Spark's default codec, at about the same speed.
    "compression": "zstd",
    # Writes are committed by rename, so a _SUCCESS marker would only add another small file.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Maximum concurrent file writers per task. They split a single file's row group buffer budget.
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 128 * 2**20


class Folder:
    """A directory whose entries are addressed by relative path. It is created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, for use outside the JVM."""
        return (
            self._files.makeQualified(self._entry("."))
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def make(self, name: str = ".") -> None:
        self._files.mkdirs(self._entry(name))

    def has(self, name: str = ".") -> bool:
        return self._files.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the non-hidden entries that match the glob ``pattern``."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they wrote in this run."""
        self._files.delete(self._entry(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like ``remove``, but deferred until the Spark application exits."""
        self._files.deleteOnExit(self._entry(name))

    def read(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given Parquet entries, or return an empty DataFrame if ``names`` is empty."""
        if not names:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self / name for name in names)).selectExpr(
            *schema.names
        )

    def write_hidden(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
    ) -> str:
        """Write ``df`` to a new hidden directory that readers ignore, and return its name."""
        temp_dir = f"_pending-{uuid.uuid4().hex}"
        file_size_options = (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        writer = df.write.options(**WRITE_OPTIONS, **file_size_options)
        writer.parquet(self / temp_dir, partitionBy=list(partition_by) or None)
        return temp_dir

    def write_hidden_by(self, df: DataFrame, partition_column: str) -> str:
        """Like ``write_hidden``, but partitioned by a low-cardinality ``partition_column``.

        Each task keeps one file open per value, which avoids buffering and sorting its rows.
        """
        temp_dir = f"_pending-{uuid.uuid4().hex}"
        options = {
            **WRITE_OPTIONS,
            "parquet.block.size": ROW_GROUP_BYTES // MAX_OPEN_FILES,
        }
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
        }
        with configured(df.sparkSession, writer_settings):
            df.write.options(**options).parquet(
                self / temp_dir, partitionBy=partition_column
            )
        return temp_dir


def partition_value(name: str) -> str:
    """Extract the value from a partition directory name such as ``day=2024-01-31``."""
    return name.partition("=")[2]
