"""Streaming order jobs: the staging service and the intake monitor."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from martline.functions.times import HOUR, epoch_micros, truncate, whole_seconds
from martline.operators.decoding import filter_valid_messages
from martline.operators.joins import cached_census, fetched_for
from martline.operators.latest import latest_per_key
from martline.operators.sizing import repartition_for_caching
from martline.orders.enrichment import enrich_orders
from martline.orders.messages import EVENT_SCHEMA, decode_orders, order_events
from martline.orders.quarantine import OrderQuarantine
from martline.schemas import TOPIC_RECORD
from martline.sinks.external import KeyedTarget
from martline.sinks.keyed import KeyedTable
from martline.sinks.replacing import Snapshot
from martline.sources.tables import Table
from martline.sources.topics import Topic
from martline.streaming.distinct import RunningCounts
from martline.streaming.service import CONTINUOUS, Pace, progress_folder, start_service
from martline.workspace import cached, run_concurrently

LATE_AFTER_SECONDS = 3600

OUTBOX_SCHEMA = f"{TOPIC_RECORD}, object_id bigint, reason string"
INTAKE_SCHEMA = """
    sent_hour timestamp_ntz, messages bigint, distinct_orders bigint, late_messages bigint,
    max_delay_seconds bigint
"""


def order_events_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table that holds each order's latest raw event, by arrival order."""
    deduplicate = partial(latest_per_key, keys=["object_id"])
    return KeyedTable(spark, f"{warehouse}/order_events", EVENT_SCHEMA, deduplicate)


class OrderRouter:
    """Routes each order to exactly one destination: the output topic or the quarantine."""

    def __init__(self, output: Topic, warehouse: str):
        self._output = output
        self._quarantine = OrderQuarantine(output.spark, warehouse)
        self._outbox = Snapshot(
            output.spark, f"{warehouse}/order_outbox", OUTBOX_SCHEMA, split_by="reason"
        )

    def route(
        self, orders: DataFrame, users: DataFrame, restaurants: DataFrame, load: str
    ) -> None:
        """Enrich a cached batch of ``orders`` into the outbox, then publish or quarantine each.

        Retries reuse the stored results. Re-enriching after the lookup documents change could
        send an order to both destinations or to neither. The outbox is partitioned by failure
        reason, so the topic and the quarantine each read only their own rows.
        """
        with (
            cached_census(orders, "user_id", "restaurant_id") as frequencies,
            fetched_for(users, orders, "user_id", frequencies) as batch_users,
            fetched_for(
                restaurants, orders, "restaurant_id", frequencies
            ) as batch_restaurants,
        ):
            self._outbox.replace(
                enrich_orders(orders, batch_users, batch_restaurants, frequencies), load
            )
        enriched = self._outbox.read()
        run_concurrently(
            enriched.sparkSession,
            lambda: self._output.publish(filter_valid_messages(enriched), load),
            lambda: self._quarantine.add(enriched, orders, load),
        )


def start_staging_service(
    source: Topic,
    users: Table,
    restaurants: Table,
    output: Topic,
    warehouse: str,
    polling: Pace = CONTINUOUS,
    target: KeyedTarget | None = None,
) -> StreamingQuery:
    """Store each raw order event, then publish the enriched order or quarantine it.

    Events are stored first, whether or not they can be enriched. The lookup documents are
    reloaded for each batch, so a running service picks up changes. If ``target`` is given, the
    latest event of each order is also upserted into it.
    """
    events = order_events_table(source.spark, warehouse)
    router = OrderRouter(output, warehouse)

    def process_batch(batch: DataFrame, load: str) -> None:
        with cached(decode_orders(repartition_for_caching(batch))) as orders:
            records = orders.selectExpr("msg_seq", "raw_value AS msg_value")
            events.merge(order_events(records), load)
            if target:
                target.upsert(events.latest_of(load, ["object_id"]), ["object_id"])
            router.route(orders, users.read(), restaurants.read(), load)
        events.discard_folded()

    checkpoint = progress_folder(warehouse, "staging")
    return start_service(
        source.stream(polling.batch_bound), process_batch, checkpoint, polling
    )


def hourly_intake_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of message volume, distinct orders and late messages by hour sent."""

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("sent_hour").agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", "distinct_orders", "late_messages")
            ),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )

    return KeyedTable(
        spark, f"{warehouse}/order_intake_hourly", INTAKE_SCHEMA, aggregate_by_hour
    )


def start_intake_monitor(
    source: Topic, warehouse: str, polling: Pace = CONTINUOUS
) -> StreamingQuery:
    """Start the query that updates the hourly intake table. Late messages are never dropped."""
    sent_at = col("sent_dttm")
    delay = whole_seconds(epoch_micros(col("msg_ts")) - epoch_micros(sent_at))
    events = (
        order_events(source.stream(polling.batch_bound))
        .filter(sent_at.isNotNull())
        .select(
            truncate(sent_at, HOUR).alias("sent_hour"),
            "object_id",
            delay.alias("delay"),
        )
    )
    counts = RunningCounts(
        keys=["sent_hour"],
        totals={
            "messages": count("*"),
            "late_messages": count_if(col("delay") > LATE_AFTER_SECONDS),
            "max_delay_seconds": F.max("delay"),
        },
        distinct={"distinct_orders": col("object_id")},
    )
    process_batch = partial(counts.add_to, hourly_intake_table(source.spark, warehouse))
    checkpoint = progress_folder(warehouse, "intake")
    return start_service(
        counts.new_values(events),
        process_batch,
        checkpoint,
        polling,
        output_mode="update",
    )
