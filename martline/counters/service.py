"""The streaming counter jobs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from martline.counters.marts import (
    EXACT_SUM,
    MARTS,
    CounterMart,
    decode_keyed,
    order_entries,
)
from martline.counters.mirror import CounterMirror
from martline.functions.aggregates import total
from martline.operators.decoding import typed_messages
from martline.operators.latest import latest_per_key
from martline.operators.sizing import (
    repartition_for_caching,
    repartition_for_parallelism,
)
from martline.sinks.external import KeyedTarget
from martline.sinks.keyed import KeyedTable
from martline.sinks.quarantine import Quarantine
from martline.sources.topics import Topic
from martline.streaming.receipts import start_deduplicating_consumer
from martline.streaming.service import CONTINUOUS, Pace, progress_folder, start_service
from martline.streaming.sightings import STORED_AT, sighted, with_key_arrival_times
from martline.workspace import cached, run_concurrently, write_all

COUNTED_ORDER_SCHEMA = f"""
    order_id string, msg_seq bigint, user_id string, product_ids array<string>,
    quantities array<bigint>, {STORED_AT} bigint
"""
ORDER_TOTALS_SCHEMA = f"""
    user_id string, product_id string, total_quantity {EXACT_SUM}, distinct_orders bigint
"""


def start_counter_service(
    source: Topic,
    warehouse: str,
    polling: Pace = CONTINUOUS,
    targets: Mapping[CounterMart, KeyedTarget] | None = None,
) -> StreamingQuery:
    """Apply each keyed message to both marts exactly once, even if it repeats an earlier order.

    After each micro-batch, the same updates are replicated to ``targets``, if provided.
    """
    spark = source.spark
    tables = {mart: mart.table(spark, warehouse) for mart in MARTS}
    mirrors = {
        mart: CounterMirror(spark, warehouse, mart, target)
        for mart, target in (targets or {}).items()
    }
    quarantine = Quarantine(spark, warehouse, "counter")

    def update_mart(mart: CounterMart, entries: DataFrame, load_id: str) -> None:
        tables[mart].merge(mart.additions(entries), load_id)
        if mart in mirrors:
            mirrors[mart].follow(tables[mart], load_id)
        tables[mart].discard_folded()

    def process_batch(records: DataFrame, load_id: str) -> None:
        messages = decode_keyed(repartition_for_caching(records))
        updates = [
            partial(update_mart, mart, order_entries(messages), load_id)
            for mart in MARTS
        ]
        write_all(messages, *updates, lambda: quarantine.add(messages, load_id))

    return start_deduplicating_consumer(
        source, process_batch, warehouse, "counters", polling
    )


def order_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the once-per-order counters. Totals that overflow a bigint are returned as null."""
    totals = order_totals_table(spark, warehouse).read()
    return totals.withColumn("total_quantity", col("total_quantity").try_cast("bigint"))


def order_totals_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the user-product counter table, which counts only each order's latest version."""

    def sum_counters(df: DataFrame) -> DataFrame:
        agg_exprs = [
            total(name).alias(name) for name in ("total_quantity", "distinct_orders")
        ]
        totals = df.groupBy("user_id", "product_id").agg(*agg_exprs)
        return totals.filter("total_quantity != 0 OR distinct_orders != 0")

    return KeyedTable(
        spark, f"{warehouse}/user_product_totals", ORDER_TOTALS_SCHEMA, sum_counters
    )


def start_once_per_order_service(
    source: Topic, warehouse: str, polling: Pace = CONTINUOUS
) -> StreamingQuery:
    """Maintain counters in which a resent or amended order replaces its previous contribution.

    The currently counted version of each order is stored alongside the counters. A newer
    version adds its own line items and retracts those of the version it supersedes.
    """
    deduplicate = partial(latest_per_key, keys=["order_id"])
    counted_orders = KeyedTable(
        source.spark, f"{warehouse}/counted_orders", COUNTED_ORDER_SCHEMA, deduplicate
    )
    totals = order_totals_table(source.spark, warehouse)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with (
            sighted(batch) as (records, key_arrivals),
            cached(
                deduplicate(
                    _order_versions(decode_keyed(repartition_for_parallelism(records)))
                ),
                eager=True,
            ) as incoming,
        ):
            existing = key_arrivals.earlier_rows(
                counted_orders, incoming, "order_id", load_id
            )
            run_concurrently(
                source.spark,
                lambda: totals.merge(
                    _compute_counter_deltas(incoming, existing), load_id
                ),
                lambda: counted_orders.merge_folded(
                    key_arrivals.stamped(incoming), load_id
                ),
            )
        totals.discard_folded()
        counted_orders.discard_folded()

    records = source.stream(polling.batch_bound)
    order_ids = typed_messages(records, "payload struct<order_id string>").select(
        "payload.order_id"
    )
    checkpoint_dir = progress_folder(warehouse, "once-per-order")
    return start_service(
        with_key_arrival_times(records, order_ids),
        process_batch,
        checkpoint_dir,
        polling,
        "update",
    )


def _order_versions(messages: DataFrame) -> DataFrame:
    return messages.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        "msg_seq",
        "user_id",
        "products.product_id AS product_ids",
        "products.quantity AS quantities",
    )


def _compute_counter_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return signed deltas that add each newer order version and retract the one it supersedes."""
    return (
        incoming.alias("new")
        .join(existing.alias("old"), "order_id", "left")
        .filter("old.msg_seq IS NULL OR old.msg_seq < new.msg_seq")
        .selectExpr("""stack(2,
                1, new.user_id, new.product_ids, new.quantities,
                -1, old.user_id, old.product_ids, old.quantities
            ) AS (sign, user_id, product_ids, quantities)""")
        .selectExpr("*", "posexplode(product_ids) AS (index, product_id)")
        .filter("user_id IS NOT NULL AND product_id IS NOT NULL")
        .selectExpr(
            "user_id",
            "product_id",
            "sign * CAST(quantities[index] AS decimal(19,0)) AS total_quantity",
            "if(array_position(product_ids, product_id) = index + 1, sign, 0) AS distinct_orders",
        )
    )
