"""Structured Streaming jobs for offers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martline.offers import messages, triggers
from martline.offers.backfill import ExistingFeedback
from martline.offers.pushes import SentPushes
from martline.operators.decoding import decode_json
from martline.operators.joins import fetched_for
from martline.operators.sizing import repartition_for_caching
from martline.sinks.append import AppendTable
from martline.sinks.database import DatabaseAppendTable
from martline.sinks.quarantine import Quarantine
from martline.sinks.replacing import Snapshot
from martline.sources.tables import Table
from martline.sources.topics import Topic
from martline.streaming.service import CONTINUOUS, Pace, progress_folder, start_service
from martline.streaming.sightings import (
    KeyArrivalTimes,
    sighted,
    with_key_arrival_times,
)
from martline.workspace import run_concurrently, write_all


def trigger_archive(spark: SparkSession, warehouse: str) -> AppendTable:
    """Return the append-only table of all triggers, partitioned by batch."""
    return AppendTable(spark, f"{warehouse}/offer_triggers", triggers.TRIGGER_SCHEMA)


def latest_triggers(spark: SparkSession, warehouse: str) -> Snapshot:
    """Return the snapshot holding the most recent batch of triggers."""
    return Snapshot(spark, f"{warehouse}/latest_triggers", triggers.TRIGGER_SCHEMA)


def feedback_table(spark: SparkSession, warehouse: str) -> AppendTable:
    """Return a file-backed substitute for the database feedback table."""
    return AppendTable(
        spark, f"{warehouse}/subscribers_feedback", triggers.FEEDBACK_SCHEMA
    )


@dataclass(frozen=True)
class TriggerOutputs:
    """Trigger sinks: a Parquet directory (``archive`` or ``latest``), a table and a topic."""

    archive: AppendTable | None = None
    latest: Snapshot | None = None
    feedback: AppendTable | DatabaseAppendTable | ExistingFeedback | None = None
    topic: Topic | None = None

    def deliver(self, df: DataFrame, load: str) -> None:
        """Write one batch of triggers to the configured sinks.

        The table and topic are written from the Parquet output, so offers are matched only once and
        all sinks stay consistent even if the subscribers change before a retry.
        """
        if self.archive:
            self.archive.append(df, load)
            df = self.archive.read([load])
        if self.latest:
            self.latest.replace(df, load)
            df = self.latest.read()
        writes = []
        if self.feedback:
            writes.append(
                lambda: self.feedback.append(triggers.with_feedback_column(df), load)
            )
        if self.topic:
            writes.append(
                lambda: self.topic.publish(triggers.to_push_records(df), load)
            )
        run_concurrently(df.sparkSession, *writes)


def start_offer_service(
    source: Topic,
    subscribers: Table,
    outputs: TriggerOutputs,
    clock: Column,
    warehouse: str,
    polling: Pace = CONTINUOUS,
    push_once: bool = False,
) -> StreamingQuery:
    """Start a stream that emits a trigger per offer active at ``clock`` and restaurant subscriber.

    Malformed offers go to the quarantine table. The subscriber table is reloaded for each
    micro-batch, so changes apply without a restart. With ``push_once``, pushes are deduplicated by
    campaign and client, no matter how often or how late the campaign is resent.
    """
    quarantine = Quarantine(source.spark, warehouse, "offer")
    sent_pushes = SentPushes(source.spark, warehouse)

    def emit_triggers(
        active_offers: DataFrame, load: str, arrivals: KeyArrivalTimes | None
    ) -> None:
        with fetched_for(
            subscribers.read(), active_offers, "restaurant_id"
        ) as audience:
            if arrivals:
                outputs.deliver(
                    sent_pushes.record(active_offers, audience, arrivals, load), load
                )
            else:
                outputs.deliver(
                    triggers.match_subscribers(active_offers, audience), load
                )

    def process_batch(
        records: DataFrame, load: str, arrivals: KeyArrivalTimes | None = None
    ) -> None:
        offers = messages.validate_offers(
            messages.decode_offers(repartition_for_caching(records))
        )
        write_all(
            offers,
            lambda: emit_triggers(
                triggers.filter_active_offers(offers), load, arrivals
            ),
            lambda: quarantine.add(offers, load),
        )

    def process_with_dedup(batch: DataFrame, load: str) -> None:
        with sighted(batch) as (records, arrivals):
            process_batch(records, load, arrivals)

    stream = source.stream(polling.batch_bound).withColumn(messages.CLOCK, clock)
    checkpoint = progress_folder(warehouse, "offers")
    if not push_once:
        return start_service(stream, process_batch, checkpoint, polling)
    campaigns = decode_json(stream, "adv_campaign_id string").select("adv_campaign_id")
    return start_service(
        with_key_arrival_times(stream, campaigns),
        process_with_dedup,
        checkpoint,
        polling,
        "update",
    )


def start_inspection(
    source: Topic,
    warehouse: str,
    polling: Pace = CONTINUOUS,
    output_format: str = "console",
    output_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append every record, with its raw and decoded fields, to a Structured Streaming sink."""
    return (
        messages.decode_offers(source.stream(polling.batch_bound))
        .drop("readable")
        .writeStream.outputMode("append")
        .format(output_format)
        .options(**(output_options or {}))
        .option("checkpointLocation", progress_folder(warehouse, "inspection"))
        .trigger(**polling.trigger)
        .start()
    )
