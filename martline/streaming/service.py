"""Run streaming queries that can restart without losing or duplicating rows."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martline.session import configured, job_settings

log = logging.getLogger(__name__)

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming service.

    ``batch_bound`` caps a micro-batch, in records for Kafka and in files for a directory. With
    ``drain``, the service processes all available data in batches and then stops.
    """

    batch_bound: int | None = None
    interval: str = "25 seconds"
    drain: bool = False

    @property
    def trigger(self) -> dict[str, bool | str]:
        return (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )


CONTINUOUS = Pace()
DRAIN = Pace(drain=True)


def start_service(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    polling: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, load)`` for each micro-batch, checkpointing to ``checkpoint_dir``.

    On restart, Spark replays the unfinished batch with the same rows and the same ``load`` ID.
    Sinks that have already committed that load skip it. If ``stream`` is stateful, ``handler``
    must still consume the whole batch, because doing so commits the state.
    """
    # Spark disables adaptive query execution for stateful streams. Batch writes run after the
    # stateful operator and need it, or each would produce one file per shuffle partition.
    aqe_conf = {ADAPTIVE_SETTING: stream.sparkSession.conf.get(ADAPTIVE_SETTING)}

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        with configured(batch_df.sparkSession, aqe_conf):
            handler(batch_df, f"batch-{batch_id:09d}-{query_id}")
        log.info(
            "%s: batch %d took %.1f s",
            checkpoint_dir,
            batch_id,
            time.monotonic() - start_time,
        )

    with job_settings(stream.sparkSession):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**polling.trigger)
            .foreachBatch(run_batch)
            .start()
        )


def progress_folder(warehouse: str, service: str) -> str:
    """Return a service's checkpoint directory, located alongside the tables it writes."""
    return f"{warehouse}/progress/{service}"
