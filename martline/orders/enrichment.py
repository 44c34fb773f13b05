"""Enrich orders with user, restaurant and menu item data from the lookup documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    transform,
    when,
)

from martline.functions.json_text import to_json_with_nulls
from martline.functions.rules import first_matching_rule
from martline.operators.joins import KeyFrequencies, look_up

MAX_BROADCAST_FAILURES = 1_000_000


def extract_menu_items(restaurants: DataFrame) -> DataFrame:
    """Return one row per restaurant and item ID, keeping the first of any duplicate entries."""
    return (
        restaurants.selectExpr(
            "restaurant_id", "name", "posexplode(menu) AS (index, entry)"
        )
        .filter("entry._id IS NOT NULL")
        .groupBy("restaurant_id", col("entry._id").alias("product_id"))
        .agg(
            min_by("name", "index").alias("restaurant_name"),
            min_by("entry.name", "index").alias("product_name"),
            min_by("entry.category", "index").alias("category"),
            (F.min("index") + 1).alias("menu_position"),
            count("*").cast("int").alias("entry_count"),
        )
    )


def enrich_orders(
    orders: DataFrame,
    users: DataFrame,
    restaurants: DataFrame,
    census: KeyFrequencies | None = None,
) -> DataFrame:
    """Add a failure ``reason`` or an output record (``msg_key``, ``msg_value``) to each order.

    ``reason`` names the first check that failed. Items are looked up in the menu embedded in the
    restaurant document, which avoids exploding and regrouping orders. ``orders`` should be
    cached: if the documents are too large to broadcast, it is also scanned for hot user and
    restaurant keys, unless ``census`` provides those counts. The ``raw_value`` column is dropped
    before the joins.
    """
    orders = orders.drop("raw_value")
    user_lookup = users.selectExpr("user_id", "name AS user_name", "true AS has_user")
    restaurant_lookup = restaurants.selectExpr(
        "restaurant_id",
        "name AS restaurant_name",
        "coalesce(menu._id, array()) AS menu_ids",
        "menu.name AS menu_names",
        "menu.category AS menu_categories",
    )
    with_user = look_up(orders, user_lookup, "user_id", "left", census=census)
    with_menu = look_up(
        with_user,
        restaurant_lookup,
        "restaurant_id",
        "left",
        counted=orders,
        census=census,
    )
    reason = first_matching_rule(
        {
            "unreadable": ~col("readable"),
            "no_object_id": col("object_id").isNull(),
            "unknown_user": col("has_user").isNull(),
            "unknown_restaurant": col("menu_ids").isNull(),
            "no_items": col("items").isNull(),
            "unknown_item": array_contains("places", -1),
        }
    )
    return (
        with_menu.withColumn("places", transform("items", _menu_item_index))
        .withColumn("reason", reason)
        .select(
            *orders.columns,
            "reason",
            col("object_id").cast("string").alias("msg_key"),
            when(col("reason").isNull(), _enriched_json()).alias("msg_value"),
        )
    )


def get_failed_orders(enriched: DataFrame, orders: DataFrame) -> DataFrame:
    """Return failed orders with their ``raw_value``. ``enriched`` should be stored or cached."""
    failed = enriched.filter("reason IS NOT NULL").select(
        "msg_seq", "msg_ts", "object_id", "reason"
    )
    raw_values = orders.select("msg_seq", "raw_value")
    return look_up(raw_values, failed, "msg_seq", broadcast_rows=MAX_BROADCAST_FAILURES)


def _menu_item_index(item: Column) -> Column:
    """Return the index of the first menu entry matching the item's ID, or -1 if there is none."""
    return coalesce(array_position("menu_ids", item["id"]), lit(0)).cast("int") - 1


def _enriched_json() -> Column:
    """Build the JSON message consumed by the vault service."""
    message = """
        struct(object_id, object_type, struct(
            object_id AS id, order_date AS date, cost, payment, status,
            struct(restaurant_id AS id, restaurant_name AS name) AS restaurant,
            struct(user_id AS id, user_name AS name) AS user,
            zip_with(items, places, (item, place) -> struct(
                item.id AS id, item.price AS price, item.quantity AS quantity,
                get(menu_names, place) AS name, get(menu_categories, place) AS category
            )) AS products
        ) AS payload)
    """
    return to_json_with_nulls(expr(message))
