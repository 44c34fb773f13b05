"""Backfill the counter marts with orders the service missed, resolving keys through the vault."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from martline.counters.marts import CATEGORY_MART, MARTS, PRODUCT_MART, CounterMart
from martline.vault import model, views
from martline.vault.store import Vault

ITEM_HUBS = {PRODUCT_MART: model.H_PRODUCT, CATEGORY_MART: model.H_CATEGORY}
_RESOLVERS = {
    PRODUCT_MART: views.product_entries,
    CATEGORY_MART: views.category_entries,
}
_MAX_LINE_NO = 2**31 - 1


def add_missed_lines(
    lines: DataFrame,
    vault: Vault,
    warehouse: str,
    load: str,
    marts: Sequence[CounterMart] = MARTS,
) -> None:
    """Backfill counts for order lines identified only by ``order_id`` and product or category name.

    Lines are resolved to hub keys, so they increment the same counters that the service maintains
    under ``warehouse``, and overwrite their item names. Idempotent per ``load``. Tables support
    only one writer at a time, so run this while the service is paused.
    """
    for mart in marts:
        table = mart.table(lines.sparkSession, warehouse)
        if load in table.loads():
            continue
        increments_df = mart.fold(mart.additions(_RESOLVERS[mart](lines, vault)))
        existing_df = table.read().selectExpr(*mart.key, "msg_seq AS held_seq")
        ordering_overrides = {
            "msg_seq": greatest("msg_seq", "held_seq"),
            "line_no": lit(_MAX_LINE_NO),
        }
        table.merge_folded(
            increments_df.join(existing_df, mart.key, "left").withColumns(
                ordering_overrides
            ),
            load,
        )


def marts_by_business_key(
    vault: Vault, warehouse: str, marts: Sequence[CounterMart] = MARTS
) -> DataFrame:
    """Return the stored counters, with ``user_id`` and ``item_id`` resolved from ``user_pk`` and
    ``item_pk`` through the hubs."""
    mart_dfs = []
    for mart in marts:
        user_hub, item_hub = model.H_USER, ITEM_HUBS[mart]
        counters_df = mart.listing(vault.spark, warehouse).withColumnsRenamed(
            {"user_id": user_hub.primary_key, "item_id": item_hub.primary_key}
        )
        mart_dfs.append(
            vault.with_business_keys(counters_df, user_hub, item_hub).selectExpr(
                "mart",
                "user_id",
                f"{item_hub.business_keys[0]} AS item_id",
                f"{user_hub.primary_key} AS user_pk",
                f"{item_hub.primary_key} AS item_pk",
                "item_name",
                "order_cnt",
            )
        )
    return reduce(DataFrame.union, mart_dfs)
