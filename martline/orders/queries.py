"""Order staging jobs that run once over a folder of exported tables.

Each function takes the Spark session and the input folder, writes its outputs to a new folder in
the shared workspace and returns the result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martline import schemas
from martline.functions.times import time_literal
from martline.operators.decoding import decode_json, filter_valid_messages
from martline.operators.latest import latest_per_key
from martline.operators.sizing import (
    repartition_for_caching,
    repartition_for_parallelism,
)
from martline.orders import reports, service
from martline.orders.enrichment import enrich_orders, extract_menu_items
from martline.orders.messages import (
    decode_orders,
    order_events,
    order_lines,
    order_versions,
)
from martline.orders.quarantine import OrderQuarantine
from martline.sources.dataset import Dataset
from martline.sources.topics import FolderTopic
from martline.streaming.service import DRAIN
from martline.workspace import cached, new_temp_path

ORDERS = "order_messages"
USERS = "user_documents"
RESTAURANTS = "restaurant_documents"


def _read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return decode_orders(
        repartition_for_parallelism(Dataset(spark, folder).read(ORDERS))
    )


def order_staging_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staging service on the order topic and return one flat row per published message."""
    data = Dataset(spark, folder)
    warehouse = new_temp_path(spark, "orders")
    output = FolderTopic(spark, f"{warehouse}/topics/enriched_orders").create()
    service.start_staging_service(
        data.topic(ORDERS),
        data.table(USERS),
        data.table(RESTAURANTS),
        output,
        warehouse,
        DRAIN,
    ).awaitTermination()
    return decode_json(
        output.read(), schemas.enriched_order_schema("string")
    ).selectExpr(
        "msg_seq",
        "object_id",
        "object_type",
        "payload.date AS order_date",
        "payload.cost",
        "payload.payment",
        "payload.status",
        "payload.restaurant.id AS restaurant_id",
        "payload.restaurant.name AS restaurant_name",
        "payload.user.id AS user_id",
        "payload.user.name AS user_name",
        "payload.products",
    )


def order_events_upsert(
    spark: SparkSession, folder: str, second_load_from: date = date(2024, 1, 12)
) -> DataFrame:
    """Upsert the order topic into the latest raw events table in two loads, split by arrival."""
    records = repartition_for_parallelism(Dataset(spark, folder).read(ORDERS))
    events = service.order_events_table(spark, new_temp_path(spark, "orders"))
    in_first_load = col("msg_ts") < time_literal(second_load_from)
    events.merge(order_events(records.filter(in_first_load)), "first")
    events.merge(order_events(records.filter(~in_first_load)), "second")
    return events.read()


def order_lines_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten orders into one typed row per item, without enrichment."""
    return order_lines(_read_orders(spark, folder))


def menu_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the menu items available for enrichment, keeping the first entry for each."""
    return extract_menu_items(Dataset(spark, folder).read(RESTAURANTS))


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orders that fail enrichment, with the failure reason and raw message."""
    data = Dataset(spark, folder)
    quarantine = OrderQuarantine(spark, new_temp_path(spark, "orders"))
    with cached(decode_orders(repartition_for_caching(data.read(ORDERS)))) as orders:
        enriched = enrich_orders(orders, data.read(USERS), data.read(RESTAURANTS))
        with cached(enriched.filter("reason IS NOT NULL").drop("msg_value")) as failed:
            quarantine.add(failed, orders, "backlog")
    return quarantine.read().drop("msg_ts")


def missing_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys missing from the lookup documents and how many order messages each blocks."""
    data = Dataset(spark, folder)
    return reports.find_missing_keys(
        _read_orders(spark, folder), data.read(USERS), data.read(RESTAURANTS)
    )


def enriched_orders_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the vault service's topic from the latest event of every order."""
    data = Dataset(spark, folder)
    orders = (
        _read_orders(spark, folder).filter("object_id IS NOT NULL").drop("raw_value")
    )
    topic = FolderTopic(spark, new_temp_path(spark, "enriched-orders"))
    with cached(latest_per_key(orders, ["object_id"])) as latest:
        enriched = enrich_orders(latest, data.read(USERS), data.read(RESTAURANTS))
        topic.publish(filter_valid_messages(enriched), "refill")
    return topic.read().selectExpr(
        "bigint(msg_key) AS object_id", "msg_seq", "msg_value AS value"
    )


def order_stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders whose stored event is stale because an older version arrived last."""
    return reports.find_stale_overwrites(
        order_versions(repartition_for_parallelism(Dataset(spark, folder).read(ORDERS)))
    )


def order_intake_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the order topic's volume, distinct orders and late messages by hour sent."""
    warehouse = new_temp_path(spark, "orders")
    source = Dataset(spark, folder).topic(ORDERS)
    service.start_intake_monitor(source, warehouse, DRAIN).awaitTermination()
    return service.hourly_intake_table(spark, warehouse).read()
