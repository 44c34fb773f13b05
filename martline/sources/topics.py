"""Topics backed by Kafka or by a directory of Parquet files.

Both provide a stream of ``schemas.TOPIC_RECORD`` rows and accept batches with that schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    raise_error,
    shiftleft,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from martline.functions.times import from_epoch_micros
from martline.schemas import TOPIC_RECORD
from martline.sinks.append import AppendTable

DEFAULT_FILES_PER_BATCH = 2_000
DEFAULT_RECORDS_PER_BATCH = 5_000_000

# Column identifying the batch in which a martline job produced a record to Kafka.
PRODUCER_BATCH = "sent_in"
# Bit layout of a Kafka record's 64-bit sequence number. Milliseconds are relative to the start
# of 2040, which covers the years 2006 to 2073.
TIME_BITS, PARTITION_BITS, OFFSET_BITS = 41, 9, 14
TIME_ORIGIN = 2_208_988_800_000


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Exports of typed messages specify their own ``schema``."""

    spark: SparkSession
    path: str
    schema: str = TOPIC_RECORD

    publishes_once: ClassVar[bool] = True

    def stream(self, max_batch_size: int | None = None) -> DataFrame:
        """Stream the records, reading at most ``max_batch_size`` files per micro-batch."""
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_batch_size or DEFAULT_FILES_PER_BATCH)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Read all records published so far."""
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)

    def create(self) -> "FolderTopic":
        """Create the directory so that consumers can start before the first message."""
        AppendTable(self.spark, self.path, self.schema).create()
        return self

    def publish(self, records: DataFrame, load: str) -> None:
        """Publish a batch atomically. Republishing the same load is a no-op."""
        AppendTable(self.spark, self.path, self.schema).append(records, load)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` configure the connector: brokers, credentials, start offsets."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)

    publishes_once: ClassVar[bool] = False

    def _read_options(self) -> dict[str, str]:
        overrides = {"subscribe": self.name, "includeHeaders": "true"}
        return {"startingOffsets": "earliest", **self.options, **overrides}

    def stream(self, max_batch_size: int | None = None) -> DataFrame:
        """Stream the records, reading at most ``max_batch_size`` records per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(**self._read_options())
        rate_limited = reader.option(
            "maxOffsetsPerTrigger", max_batch_size or DEFAULT_RECORDS_PER_BATCH
        )
        return from_kafka(rate_limited.load())

    def read(self) -> DataFrame:
        """Read all records that the brokers still retain."""
        return from_kafka(
            self.spark.read.format("kafka").options(**self._read_options()).load()
        )

    def publish(self, records: DataFrame, load: str) -> None:
        """Publish a batch at least once. Duplicates from a retried batch have the same headers."""
        writer = to_kafka(records, load).write.format("kafka")
        writer.options(**self.options).option("topic", self.name).save()


Topic = FolderTopic | KafkaTopic


def drop_resent_records(records: DataFrame, source: Topic) -> DataFrame:
    """Drop duplicates caused by producer retries from a batch read of a service's output topic."""
    return records if source.publishes_once else records.dropDuplicates(["msg_seq"])


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records.

    Messages forwarded by a martline job keep their original sequence number and timestamp. All
    others get a sequence number ordered by timestamp, partition and offset.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return get(matches, 0)["value"].cast("string")

    kafka_ts = from_epoch_micros(unix_micros("timestamp"))
    return df.select(
        coalesce(get_header("msg_seq").try_cast("bigint"), _arrival_number()).alias(
            "msg_seq"
        ),
        coalesce(get_header("msg_ts").try_cast("timestamp_ntz"), kafka_ts).alias(
            "msg_ts"
        ),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        get_header("load").alias(PRODUCER_BATCH),
    )


def _arrival_number() -> Column:
    """Build a sequence number, unique for up to 16,384 records per partition and millisecond."""
    millis_limit = 1 << (TIME_BITS - 1)
    partition = col("partition")
    millis = unix_millis("timestamp") - TIME_ORIGIN
    millis = greatest(lit(-millis_limit), least(millis, lit(millis_limit - 1)))
    overflow_error = raise_error(
        f"A topic can have at most {1 << PARTITION_BITS} partitions."
    )
    partition = when(partition < 1 << PARTITION_BITS, partition).otherwise(
        overflow_error
    )
    high_bits = shiftleft(shiftleft(millis, PARTITION_BITS) + partition, OFFSET_BITS)
    return high_bits + col("offset") % (1 << OFFSET_BITS)


def to_kafka(records: DataFrame, load: str) -> DataFrame:
    """Convert topic records to Kafka rows with sequence number, timestamp and load ID headers."""
    header_values = {
        "msg_seq": col("msg_seq"),
        "msg_ts": col("msg_ts"),
        "load": lit(load),
    }
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return records.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*headers).alias("headers"),
    )
