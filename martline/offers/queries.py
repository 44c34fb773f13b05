"""Offer jobs that run once over a directory of exported tables.

Each job takes a Spark session and the input directory, writes any outputs to a new directory in
the shared workspace and returns the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from martline import schemas
from martline.offers import messages, reports, service, triggers
from martline.offers.pushes import SentPushes
from martline.offers.snapshots import publish_daily_snapshots
from martline.offers.subscribers import distinct_subscriptions, preview_subscribers
from martline.operators.sizing import repartition_for_parallelism
from martline.sinks.quarantine import Quarantine
from martline.sources.dataset import Dataset
from martline.sources.topics import FolderTopic
from martline.streaming.service import DRAIN
from martline.workspace import cached, new_temp_path

OFFERS = "offer_messages"
SUBSCRIBERS = "subscribers_restaurants"

# Default evaluation times for offer validity: midnight UTC on 15 and 16 January 2024.
FIRST_CLOCK = 1705276800
SECOND_CLOCK = 1705363200


def _read_offer_records(dataset: Dataset) -> DataFrame:
    return repartition_for_parallelism(dataset.read(OFFERS))


def _run_at(dataset: Dataset, clock: int, outputs: service.TriggerOutputs) -> None:
    offers = messages.decode_offers_at(
        _read_offer_records(dataset), messages.fixed_clock(clock)
    )
    with cached(triggers.filter_active_offers(offers)) as active_offers:
        triggers_df = triggers.match_subscribers(
            active_offers, dataset.read(SUBSCRIBERS)
        )
        outputs.deliver(triggers_df, f"clock-{clock}")


def _drain_service(
    dataset: Dataset,
    outputs: service.TriggerOutputs,
    clock: Column,
    warehouse: str,
    push_once: bool = False,
) -> None:
    service.start_offer_service(
        dataset.topic(OFFERS),
        dataset.table(SUBSCRIBERS),
        outputs,
        clock,
        warehouse,
        DRAIN,
        push_once,
    ).awaitTermination()


def _deliver_to_all_outputs(
    spark: SparkSession, data_dir: str, clock: Column
) -> DataFrame:
    warehouse = new_temp_path(spark, "offers")
    archive = service.trigger_archive(spark, warehouse)
    outputs = service.TriggerOutputs(
        archive=archive,
        feedback=service.feedback_table(spark, warehouse),
        topic=FolderTopic(spark, f"{warehouse}/topics/pushes"),
    )
    _drain_service(Dataset(spark, data_dir), outputs, clock, warehouse)
    return archive.read().drop("msg_ts")


def offer_trigger_stream(
    spark: SparkSession, data_dir: str, clock: int = FIRST_CLOCK
) -> DataFrame:
    """Stream the offers active at ``clock`` to the archive, feedback table and push topic."""
    return _deliver_to_all_outputs(spark, data_dir, messages.fixed_clock(clock))


def offer_triggers_live_clock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offers that are active at each micro-batch's processing time.

    Stops once the export is consumed. The ``trigger-offers`` command runs the service continuously.
    """
    return _deliver_to_all_outputs(spark, data_dir, messages.live_clock())


def offer_triggers_on_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offers that were active at their arrival time and return one row per trigger."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_temp_path(spark, "offers")
    archive = service.trigger_archive(spark, warehouse)
    _drain_service(
        dataset,
        service.TriggerOutputs(archive=archive),
        messages.arrival_clock(),
        warehouse,
    )
    return archive.read().select(
        "msg_seq", "restaurant_id", "adv_campaign_id", "client_id", messages.CLOCK
    )


def offer_push_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offers and record pushes, deduplicated by campaign and client."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_temp_path(spark, "offers")
    _drain_service(
        dataset,
        service.TriggerOutputs(),
        messages.arrival_clock(),
        warehouse,
        push_once=True,
    )
    return SentPushes(spark, warehouse).read()


def offer_inspect_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record in the offer topic into typed columns, keeping the raw payload."""
    source = Dataset(spark, data_dir).topic(OFFERS)
    warehouse = new_temp_path(spark, "offers")
    path = f"{warehouse}/decoded_offers"
    service.start_inspection(
        source, warehouse, DRAIN, "parquet", {"path": path}
    ).awaitTermination()
    return spark.read.schema(f"{schemas.TOPIC_RECORD}, {schemas.OFFER}").parquet(path)


def offer_trigger_messages(
    spark: SparkSession, data_dir: str, clock: int = FIRST_CLOCK
) -> DataFrame:
    """Publish one JSON message per active offer and subscriber for the push service."""
    topic = FolderTopic(spark, new_temp_path(spark, "pushes"))
    _run_at(Dataset(spark, data_dir), clock, service.TriggerOutputs(topic=topic))
    return topic.read().selectExpr(
        "msg_seq", "msg_key AS client_id", "msg_value AS value"
    )


def offer_feedback_append(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[int] = (FIRST_CLOCK, SECOND_CLOCK, SECOND_CLOCK),
) -> DataFrame:
    """Append the triggers for each of ``clocks`` to the feedback table. Repeats act as retries."""
    feedback = service.feedback_table(spark, new_temp_path(spark, "offers"))
    for clock in clocks:
        _run_at(
            Dataset(spark, data_dir), clock, service.TriggerOutputs(feedback=feedback)
        )
    return feedback.read().drop("msg_seq")


def offer_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the snapshot with each day's triggers in turn and return the final snapshot."""
    dataset = Dataset(spark, data_dir)
    snapshot = service.latest_triggers(spark, new_temp_path(spark, "offers"))
    publish_daily_snapshots(
        _read_offer_records(dataset), dataset.read(SUBSCRIBERS), snapshot
    )
    return snapshot.read().drop("msg_ts")


def offer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed offer messages with their rejection reason and raw payload."""
    quarantine = Quarantine(spark, new_temp_path(spark, "offers"), "offer")
    offers = messages.decode_offers(_read_offer_records(Dataset(spark, data_dir)))
    quarantine.add(messages.validate_offers(offers), "backlog")
    return quarantine.read()


def subscribers_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated subscriptions with their source row counts.

    The ``list-subscribers`` command does the same for a database table.
    """
    return distinct_subscriptions(Dataset(spark, data_dir).read(SUBSCRIBERS))


def subscribers_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 subscriptions to confirm that the source is readable."""
    return preview_subscribers(Dataset(spark, data_dir).read(SUBSCRIBERS))


def offer_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and pushes by day and outcome, evaluating offers at their arrival time."""
    dataset = Dataset(spark, data_dir)
    offers = messages.decode_offers_at(
        _read_offer_records(dataset), messages.arrival_clock()
    )
    return reports.daily_outcomes(offers, dataset.read(SUBSCRIBERS))


def active_campaign_reach(
    spark: SparkSession, data_dir: str, clock: int = FIRST_CLOCK
) -> DataFrame:
    """Return the campaigns active at ``clock`` with their remaining time and audience size."""
    dataset = Dataset(spark, data_dir)
    offers = messages.decode_offers_at(
        _read_offer_records(dataset), messages.fixed_clock(clock)
    )
    return reports.campaign_reach(offers, dataset.read(SUBSCRIBERS))


def offer_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients notified per day and over the trailing week."""
    dataset = Dataset(spark, data_dir)
    offers = messages.decode_offers_at(
        _read_offer_records(dataset), messages.arrival_clock()
    )
    return reports.estimated_audience(offers, dataset.read(SUBSCRIBERS))
