"""Track sent pushes to deduplicate notifications per campaign and client."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from martline.offers.messages import CLOCK
from martline.offers.triggers import match_subscribers
from martline.operators.joins import look_up
from martline.operators.latest import earliest_per_key
from martline.sinks.keyed import KeyedTable
from martline.streaming.sightings import STORED_AT, KeyArrivalTimes

PUSH_KEY = ["adv_campaign_id", "client_id"]
PUSH_SCHEMA = f"""
    adv_campaign_id string, client_id string, msg_seq bigint, restaurant_id string, {CLOCK} bigint,
    pushed_seq bigint, {STORED_AT} bigint
"""


class SentPushes:
    """State table holding the earliest matching message for each campaign and client.

    ``pushed_seq`` identifies the message that triggered the push. It differs from ``msg_seq`` only
    if an earlier message arrives late, which updates the record without triggering another push.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        deduplicate = partial(earliest_per_key, keys=PUSH_KEY)
        self._table = KeyedTable(
            spark, f"{warehouse}/sent_pushes", PUSH_SCHEMA, deduplicate
        )

    def record(
        self,
        active_offers: DataFrame,
        subscribers: DataFrame,
        arrivals: KeyArrivalTimes,
        load: str,
    ) -> DataFrame:
        """Upsert the matched campaign-client pairs and return triggers for the new pairs."""
        stored_rows = arrivals.earlier_rows(
            self._table, active_offers, "adv_campaign_id", load
        )
        previous_pushes = stored_rows.selectExpr(
            *PUSH_KEY, "msg_seq AS known_seq", "pushed_seq"
        )
        changes = (
            _earliest_offer_per_client(active_offers, subscribers)
            .join(previous_pushes, PUSH_KEY, "left")
            .filter("known_seq IS NULL OR msg_seq < known_seq")
            .withColumn("pushed_seq", coalesce("pushed_seq", "msg_seq"))
        )
        self._table.merge_folded(arrivals.stamped(changes), load)
        self._table.discard_folded()
        new_pushes = self._table.changes(load).filter("pushed_seq = msg_seq")
        return look_up(
            new_pushes.select("msg_seq", "client_id"), active_offers, "msg_seq"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("pushed_seq", STORED_AT)


def _earliest_offer_per_client(
    active_offers: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return the earliest active offer for each non-null campaign and client.

    Offers are deduplicated by campaign and restaurant before the join, so that duplicates of a
    frequently resent campaign do not fan out across its subscribers.
    """
    offers = active_offers.select(
        "adv_campaign_id", "restaurant_id", "msg_seq", CLOCK
    ).dropna()
    first_offers = earliest_per_key(offers, ["adv_campaign_id", "restaurant_id"])
    clients = subscribers.filter("client_id IS NOT NULL")
    return earliest_per_key(match_subscribers(first_offers, clients), PUSH_KEY)
