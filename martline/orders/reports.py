"""Data quality reports for order staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from martline.operators.joins import look_up
from martline.workspace import materialized

MISSING_KEY = ["kind", "missing_id", "menu_of"]


def find_stale_overwrites(orders: DataFrame) -> DataFrame:
    """Find orders whose last-arriving message was sent before another of their messages."""
    version = struct("sent_dttm", "msg_seq", "status")
    return (
        orders.filter("object_id IS NOT NULL")
        .groupBy("object_id")
        .agg(max_by(version, "msg_seq").alias("stored"), F.max(version).alias("newest"))
        .filter("stored.sent_dttm < newest.sent_dttm")
        .selectExpr(
            "object_id",
            "stored.msg_seq AS stored_seq",
            "stored.sent_dttm AS stored_sent",
            "stored.status AS stored_status",
            "newest.msg_seq AS newest_seq",
            "newest.sent_dttm AS newest_sent",
            "newest.status AS newest_status",
        )
    )


def find_missing_keys(
    orders: DataFrame, users: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Find users, restaurants and menu items referenced by orders but missing from the lookups.

    References are pre-aggregated per key before the shuffle, so hot keys do not cause skew.
    An item is reported as missing only if its restaurant has a lookup document.
    """
    references = orders.selectExpr(
        "msg_ts",
        """stack(3,
            'user', array(user_id), '',
            'restaurant', array(restaurant_id), '',
            'menu_item', array_distinct(items.id), restaurant_id
        ) AS (kind, ids, menu_of)""",
    )
    referenced_keys = (
        references.selectExpr("msg_ts", "kind", "explode(ids) AS missing_id", "menu_of")
        .dropna()
        .groupBy(*MISSING_KEY)
        .agg(
            count("*").alias("blocked_messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    known_keys = (
        users.selectExpr("'user' AS kind", "user_id AS missing_id", "'' AS menu_of")
        .union(restaurants.selectExpr("'restaurant'", "restaurant_id", "''"))
        .union(
            restaurants.selectExpr("'menu_item'", "explode(menu._id)", "restaurant_id")
        )
    )
    missing_keys = materialized(
        referenced_keys.join(known_keys, MISSING_KEY, "left_anti")
    )
    known_restaurants = restaurants.selectExpr(
        "restaurant_id AS menu_of", "true AS documented"
    )
    return (
        look_up(missing_keys, known_restaurants, "menu_of", "left")
        .filter("kind != 'menu_item' OR documented")
        .select(*referenced_keys.columns)
    )
