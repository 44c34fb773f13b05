"""Build triggers: one row per active offer and subscriber of its restaurant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from martline import schemas
from martline.offers.messages import CLOCK, OFFER_FIELDS, is_active
from martline.offers.subscribers import distinct_subscriptions
from martline.operators.joins import fan_out_join

MESSAGE_SCHEMA = f"{schemas.OFFER}, client_id string, {CLOCK} bigint"

TRIGGER_KEY = ("msg_seq", "client_id")
TRIGGER_SCHEMA = f"msg_seq bigint, msg_ts timestamp_ntz, {MESSAGE_SCHEMA}"
PLAIN_FEEDBACK_SCHEMA = f"{MESSAGE_SCHEMA}, feedback string"
FEEDBACK_SCHEMA = f"msg_seq bigint, {PLAIN_FEEDBACK_SCHEMA}"


def filter_active_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that are active at their evaluation time, without the raw payload."""
    return offers.filter(is_active()).select("msg_seq", "msg_ts", *OFFER_FIELDS, CLOCK)


def match_subscribers(active_offers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Join offers to deduplicated subscriptions. Duplicate offers each produce their own triggers.

    Cache ``active_offers``: it is read twice when the subscriber table is too large to broadcast.
    """
    audience = distinct_subscriptions(subscribers).select("restaurant_id", "client_id")
    return fan_out_join(active_offers, audience, "restaurant_id")


def with_feedback_column(triggers: DataFrame) -> DataFrame:
    """Add a null ``feedback`` string column as a placeholder for the client's response."""
    return triggers.withColumn("feedback", lit(None).cast("string"))


def to_push_records(triggers: DataFrame) -> DataFrame:
    """Serialize triggers as JSON push records keyed by client, omitting null fields."""
    payload = to_json(
        struct(*OFFER_FIELDS, "client_id", CLOCK), {"ignoreNullFields": "true"}
    )
    return triggers.select(
        "msg_seq",
        "msg_ts",
        col("client_id").alias("msg_key"),
        payload.alias("msg_value"),
    )
