"""Incremental sync to an external counter table, adding to any counts it already contains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from martline.counters.marts import CounterMart
from martline.operators.joins import prefilter_by_batch_keys
from martline.sinks.external import KeyedTarget
from martline.sinks.keyed import KeyedTable
from martline.sinks.replacing import Snapshot


class CounterMirror:
    """Applies each load's deltas to a ``target`` with the mart's four-column ``plain_schema``."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        mart: CounterMart,
        target: KeyedTarget,
    ):
        self._mart, self._target = mart, target
        self._outbox = Snapshot(
            spark, f"{warehouse}/{mart.name}_outbox", mart.plain_schema
        )

    def follow(self, table: KeyedTable, load: str) -> None:
        """Upsert the counters affected by a merged ``load``.

        The new totals are saved to an outbox before the target is written. Retries are idempotent:
        they resend the same totals instead of applying the deltas again.
        """
        self._outbox.replace(self._new_values(table, load), load)
        self._target.upsert(self._outbox.read(), self._mart.key)

    def _new_values(self, table: KeyedTable, load: str) -> DataFrame:
        key, deltas = self._mart.key, table.changes(load)
        item_names = table.latest_of(load, key).select(*key, self._mart.item_name)
        existing = prefilter_by_batch_keys(
            self._target.read(), deltas, "user_id"
        ).selectExpr(*key, "order_cnt AS held")
        return (
            item_names.join(deltas.select(*key, "order_cnt"), key)
            .join(existing, key, "left")
            .withColumn(
                "order_cnt", (zeroifnull("held") + col("order_cnt")).try_cast("bigint")
            )
        )
