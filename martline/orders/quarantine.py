"""Quarantine for orders that failed enrichment, stored with their raw messages for replay."""

from pyspark.sql import DataFrame, SparkSession

from martline.operators.decoding import filter_valid_messages
from martline.operators.sizing import repartition_for_caching
from martline.orders.enrichment import enrich_orders, get_failed_orders
from martline.orders.messages import decode_orders
from martline.schemas import TOPIC_RECORD
from martline.sinks.append import AppendTable
from martline.sources.topics import Topic
from martline.workspace import cached

ENTRY_SCHEMA = """
    msg_seq bigint, msg_ts timestamp_ntz, object_id bigint, reason string, raw_value string
"""


class OrderQuarantine:
    """Holds order messages that failed enrichment until a replay releases them.

    Quarantined and released messages are recorded in separate tables, so a replay can run while
    the staging service keeps adding messages.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        path = f"{warehouse}/order_quarantine"
        self._entered = AppendTable(spark, f"{path}/entered", ENTRY_SCHEMA)
        self._resolved = AppendTable(
            spark, f"{path}/resolved", f"{TOPIC_RECORD}, item_count int"
        )
        self._released = AppendTable(
            spark, f"{path}/released", "msg_seq bigint, item_count int"
        )

    def add(self, enriched: DataFrame, orders: DataFrame, load: str) -> None:
        """Quarantine the ``orders`` that failed enrichment. No file is written if none failed."""
        if not enriched.filter("reason IS NOT NULL").isEmpty():
            self._entered.append(get_failed_orders(enriched, orders), load)

    def read(self) -> DataFrame:
        """Return the unresolved messages with their original failure reasons."""
        quarantined = self._entered.read()
        if not self._released.loads():
            return quarantined
        return quarantined.join(self._released.read(), "msg_seq", "left_anti")

    def outcomes(self) -> DataFrame:
        """Return every message ever quarantined, with its ``released`` flag and item count."""
        return (
            self._entered.read()
            .join(self._released.read(), "msg_seq", "left")
            .selectExpr(
                "msg_seq",
                "object_id",
                "item_count IS NOT NULL AS released",
                "item_count",
            )
        )

    def replay(
        self, users: DataFrame, restaurants: DataFrame, output: Topic
    ) -> DataFrame:
        """Retry enrichment, then publish, release and return the messages that succeed.

        Resolved messages are persisted before publishing and released only afterwards. If a
        replay is interrupted, the next one completes it from the persisted records, even if the
        lookup documents have changed again, so no message is lost or published twice.
        """
        for pending_load in sorted(
            set(self._resolved.loads()) - set(self._released.loads())
        ):
            self._release(pending_load, output)
        load = f"replay-{len(self._released.loads()) + 1:09d}"
        records = self.read().selectExpr("msg_seq", "msg_ts", "raw_value AS msg_value")
        with cached(decode_orders(repartition_for_caching(records))) as orders:
            resolved = filter_valid_messages(enrich_orders(orders, users, restaurants))
            self._resolved.append(
                resolved.selectExpr("*", "size(items) AS item_count"), load
            )
        self._release(load, output)
        return self._resolved.read([load])

    def _release(self, load: str, output: Topic) -> None:
        resolved = self._resolved.read([load])
        output.publish(resolved, load)
        self._released.append(resolved, load)
