"""Decode the vault's input (enriched orders) and encode its output (orders with hub keys)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    posexplode,
    sort_array,
    struct,
    transform,
)

from martline import schemas
from martline.functions.json_text import to_json_with_nulls
from martline.functions.rules import first_matching_rule
from martline.functions.times import parse_time
from martline.operators.decoding import typed_messages, with_rejection_reason
from martline.vault.model import CATEGORY, ORDER, PRODUCT, USER


def decode_enriched(records: DataFrame) -> DataFrame:
    """Flatten each message to one row, setting ``reason`` and ``raw_value`` if it is rejected."""
    messages = typed_messages(records, schemas.enriched_order_schema("string"))
    date = col("payload.date")
    order_dt = parse_time(date) if "msg_value" in records.columns else date
    return (
        with_rejection_reason(messages, _missing_key_reason())
        .withColumn("order_dt", order_dt)
        .selectExpr(
            "msg_seq",
            "msg_ts",
            "reason",
            "raw_value",
            "object_type",
            "payload.id AS order_id",
            "order_dt",
            "payload.cost",
            "payload.payment",
            "payload.status",
            "payload.user.id AS user_id",
            "payload.user.name AS user_name",
            "payload.user.login AS user_login",
            "payload.restaurant.id AS restaurant_id",
            "payload.restaurant.name AS restaurant_name",
            "payload.products",
        )
    )


def _missing_key_reason() -> Column:
    """Return the rejection reason for the first missing business key, if any. All are required."""
    return first_matching_rule(
        {
            "no_payload": expr("payload IS NULL"),
            "no_order_id": expr("payload.id IS NULL"),
            "no_user": expr("payload.user.id IS NULL"),
            "no_restaurant": expr("payload.restaurant.id IS NULL"),
            "no_products": expr("payload.products.id IS NULL"),
            "no_product_id": expr("exists(payload.products.id, id -> id IS NULL)"),
            "no_category": expr(
                "exists(payload.products.category, name -> name IS NULL)"
            ),
        }
    )


def product_lines(orders: DataFrame) -> DataFrame:
    """Explode ``products`` into one row per order line, keeping the order-level columns."""
    exploded_df = orders.select("*", posexplode("products").alias("index", "product"))
    return exploded_df.selectExpr(
        *(name for name in orders.columns if name != "products"),
        "index + 1 AS line_no",
        "product.id AS product_id",
        "product.name AS product_name",
        "product.category AS category_name",
        "product.quantity",
    )


def extract_business_keys(orders: DataFrame) -> DataFrame:
    """Return the five business keys of each order line. An order without lines yields one row."""
    return orders.select("*", explode_outer("products").alias("product")).selectExpr(
        "order_id",
        "user_id",
        "restaurant_id",
        "product.id AS product_id",
        "product.category AS category_name",
    )


def keyed_records(orders: DataFrame) -> DataFrame:
    """Convert orders to topic records for the counter service, using derived hub keys as IDs."""

    def to_keyed_product(product: Column) -> Column:
        category, name, quantity = (
            product[field] for field in ("category", "name", "quantity")
        )
        product_key = PRODUCT.key_of(product["id"])
        return _keyed_product(
            CATEGORY.key_of(category), category, product_key, name, quantity
        )

    hub_keys = {
        entity.hub_key: entity.key_of(col(entity.business_key))
        for entity in (ORDER, USER)
    }
    return _to_topic_records(
        orders.withColumns(hub_keys), transform("products", to_keyed_product)
    )


def keyed_lines_to_records(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Like ``keyed_records``, but for orders and order lines that already have hub keys."""
    fields = (
        CATEGORY.hub_key,
        "category_name",
        PRODUCT.hub_key,
        "product_name",
        "quantity",
    )
    entry = struct("line_no", _keyed_product(*map(col, fields)).alias("product"))
    entries_df = lines.groupBy("msg_seq").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return _to_topic_records(
        orders.join(entries_df, "msg_seq", "left"), coalesce("entries.product", array())
    )


def _keyed_product(*values: Column) -> Column:
    names = ("category_id", "category_name", "product_id", "product_name", "quantity")
    return struct(*(value.alias(name) for name, value in zip(names, values)))


def _to_topic_records(orders: DataFrame, products: Column) -> DataFrame:
    payload = struct(
        col(ORDER.hub_key).alias("order_id"),
        col(USER.hub_key).alias("user_id"),
        products.alias("products"),
    )
    object_id = col("order_id").alias("object_id")
    message = struct(object_id, "object_type", payload.alias("payload"))
    return orders.select(
        "msg_seq",
        "msg_ts",
        col("order_id").cast("string").alias("msg_key"),
        to_json_with_nulls(message).alias("msg_value"),
    )
