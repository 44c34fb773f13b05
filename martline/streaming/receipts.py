"""Deduplicate the records that an upstream service resends to Kafka when it retries a batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import md5
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martline.sinks.folders import Folder
from martline.sources.topics import PRODUCER_BATCH, Topic
from martline.streaming.service import (
    BatchHandler,
    Pace,
    progress_folder,
    start_service,
)
from martline.workspace import cached


def start_deduplicating_consumer(
    source: Topic, handler: BatchHandler, warehouse: str, service: str, polling: Pace
) -> StreamingQuery:
    """Run ``start_service`` on another service's output topic, processing each record once.

    A duplicate has the same producer batch as the original. Received sequence numbers (receipts)
    are therefore partitioned by producer batch, and new records are checked only against the
    matching partitions. The stream is stateless, and duplicates are dropped however late they are.
    """
    receipts = Folder(source.spark, f"{warehouse}/receipts/{service}")

    def deduplicate_and_handle(records: DataFrame, load: str) -> None:
        with cached(records.dropDuplicates(["msg_seq"])) as distinct_df:
            seen_df = _record_and_fetch_receipts(receipts, distinct_df, load)
            handler(distinct_df.join(seen_df, "msg_seq", "left_anti"), load)

    batch_handler = handler if source.publishes_once else deduplicate_and_handle
    checkpoint_dir = progress_folder(warehouse, service)
    return start_service(
        source.stream(polling.batch_bound), batch_handler, checkpoint_dir, polling
    )


def _record_and_fetch_receipts(
    receipts: Folder, records: DataFrame, load: str
) -> DataFrame:
    """Write this load's receipts and return those of prior loads for the same producer batches."""
    load_partition = f"load={load}"
    receipts_df = records.select(
        md5(PRODUCER_BATCH).alias(PRODUCER_BATCH), "msg_seq"
    ).dropna()
    staging_dir = receipts.write_hidden(receipts_df, [PRODUCER_BATCH])
    prior_paths = []
    for batch_dir in receipts.names(f"{staging_dir}/*"):
        recorded_loads = receipts.names(f"{batch_dir}/*")
        prior_paths += [
            f"{batch_dir}/{name}" for name in recorded_loads if name != load_partition
        ]
        if load_partition not in recorded_loads:
            receipts.make(batch_dir)
            receipts.rename(
                f"{staging_dir}/{batch_dir}", f"{batch_dir}/{load_partition}"
            )
    receipts.remove(staging_dir)
    return receipts.read(prior_paths, StructType.fromDDL("msg_seq bigint"))
