"""Parse raw order messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    posexplode,
    to_json,
    transform,
    try_multiply,
)

from martline import schemas
from martline.functions.json_text import STRICT_JSON, as_json_text
from martline.functions.times import parse_time
from martline.operators.decoding import decode_json

EVENT_SCHEMA = """
    object_id bigint, msg_seq bigint, object_type string, sent_dttm timestamp_ntz, payload string
"""
PLAIN_EVENT_SCHEMA = (
    "object_id bigint, object_type string, sent_dttm timestamp_ntz, payload string"
)


def decode_orders(records: DataFrame) -> DataFrame:
    """Decode records to flat rows, with nulls for missing or mistyped fields and invalid times."""
    return decode_json(records, schemas.RAW_ORDER).select(
        "msg_seq",
        "msg_ts",
        col("msg_value").alias("raw_value"),
        "readable",
        "object_id",
        "object_type",
        parse_time(col("sent_dttm")).alias("sent_dttm"),
        col("payload.user.id").alias("user_id"),
        col("payload.restaurant.id").alias("restaurant_id"),
        col("payload.date").alias("order_date"),
        "payload.cost",
        "payload.payment",
        col("payload.final_status").alias("status"),
        coalesce(
            "payload.order_items", _parse_items_individually(col("msg_value"))
        ).alias("items"),
    )


def _parse_items_individually(raw_json: Column) -> Column:
    """Parse items one by one: a slow fallback, as Spark nulls an array with a non-object entry."""
    parsed = from_json(
        raw_json, "payload struct<order_items array<variant>>", STRICT_JSON
    )
    return transform(
        parsed["payload"]["order_items"],
        lambda entry: from_json(to_json(entry), schemas.ORDER_ITEM),
    )


def order_events(records: DataFrame) -> DataFrame:
    """Return the records that have an order ID, with the full ``payload`` as a JSON string."""
    return (
        decode_json(records, f"{schemas.ORDER_ENVELOPE}, payload string")
        .filter("object_id IS NOT NULL")
        .withColumn("sent_dttm", parse_time(col("sent_dttm")))
        .withColumn("payload", as_json_text(col("msg_value"), "payload"))
        .drop("msg_key", "msg_value", "readable")
    )


def order_versions(records: DataFrame) -> DataFrame:
    """Extract each record's order ID, send time and status without parsing its items."""
    schema = "object_id bigint, sent_dttm string, payload struct<final_status string>"
    return decode_json(records, schema).select(
        "msg_seq",
        "object_id",
        parse_time(col("sent_dttm")).alias("sent_dttm"),
        col("payload.final_status").alias("status"),
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per item. ``line_amount`` is null on 64-bit overflow."""
    return orders.select("*", posexplode("items").alias("index", "item")).select(
        "msg_seq",
        (col("index") + 1).alias("line_no"),
        "object_id",
        "user_id",
        "restaurant_id",
        "status",
        parse_time(col("order_date")).alias("order_dt"),
        col("item.id").alias("product_id"),
        "item.price",
        "item.quantity",
        try_multiply("item.price", "item.quantity").alias("line_amount"),
    )
