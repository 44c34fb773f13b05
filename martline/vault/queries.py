"""One-off vault jobs that run over a folder of exported tables.

Each function takes the session and that folder, stores its outputs in a new folder of the shared
workspace and returns the result. A job loads only the vault tables that it needs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martline import schemas
from martline.counters.marts import CATEGORY_MART, PRODUCT_MART, CounterMart
from martline.counters.service import start_counter_service
from martline.functions.times import time_literal
from martline.operators.decoding import decode_json, filter_valid_messages
from martline.sinks.quarantine import Quarantine
from martline.sources.dataset import Dataset
from martline.sources.topics import FolderTopic
from martline.streaming.service import DRAIN
from martline.vault import model, reports, views
from martline.vault.fallback import ITEM_HUBS, add_missed_lines, marts_by_business_key
from martline.vault.messages import decode_enriched, keyed_records, product_lines
from martline.vault.service import start_vault_service
from martline.vault.store import Vault
from martline.vault.takeover import (
    DUMP_TABLES,
    VaultDump,
    migrate_vault,
    list_vault_rows,
)
from martline.workspace import cached, new_temp_path

ENRICHED_ORDERS = "enriched_order_messages"


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode_enriched(Dataset(spark, folder).read(ENRICHED_ORDERS))


def _read_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_messages(_read_messages(spark, folder))


def _load_vault(
    spark: SparkSession, folder: str, tables: Sequence[model.VaultTable]
) -> Vault:
    vault = Vault(spark, new_temp_path(spark, "vault"), tables)
    vault.load(_read_valid_orders(spark, folder), "backlog")
    return vault


def _load_vault_table(
    spark: SparkSession, folder: str, table: model.VaultTable
) -> DataFrame:
    return _load_vault(spark, folder, [table]).read(table)


def _read_vault_dump(spark: SparkSession, folder: str) -> VaultDump:
    return VaultDump(*map(Dataset(spark, folder).read, DUMP_TABLES))


def _drain_service(spark: SparkSession, folder: str, warehouse: str) -> FolderTopic:
    output = FolderTopic(spark, f"{warehouse}/topics/keyed_orders").create()
    source = Dataset(spark, folder).topic(ENRICHED_ORDERS)
    start_vault_service(source, output, warehouse, DRAIN).awaitTermination()
    return output


def _build_mart_by_name(
    spark: SparkSession,
    folder: str,
    mart: CounterMart,
    lookup_tables: Sequence[model.VaultTable],
) -> DataFrame:
    vault = _load_vault(spark, folder, [*lookup_tables, model.H_USER, ITEM_HUBS[mart]])
    warehouse = new_temp_path(spark, "counters")
    add_missed_lines(
        product_lines(_read_valid_orders(spark, folder)),
        vault,
        warehouse,
        "backlog",
        [mart],
    )
    return marts_by_business_key(vault, warehouse, [mart])


def vault_load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the vault service and return each published order line with its hub business keys."""
    warehouse = new_temp_path(spark, "vault")
    published = decode_json(
        _drain_service(spark, folder, warehouse).read(), schemas.KEYED_ORDER
    )
    exploded = published.selectExpr(
        "*", "posexplode(payload.products) AS (index, entry)"
    )
    lines = exploded.selectExpr(
        "msg_seq",
        "index + 1 AS line_no",
        "object_id",
        "object_type",
        "entry.product_name",
        "entry.category_name",
        "entry.quantity",
        "payload.order_id AS h_order_pk",
        "payload.user_id AS h_user_pk",
        "entry.product_id AS h_product_pk",
        "entry.category_id AS h_category_pk",
    )
    vault = Vault(spark, warehouse, [model.H_USER, model.H_PRODUCT])
    resolved = vault.with_business_keys(lines, model.H_USER, model.H_PRODUCT)
    return resolved.select(
        *lines.columns[:4], "user_id", "product_id", *lines.columns[4:]
    )


def vault_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the enriched messages that the vault rejects, recording which key is missing."""
    quarantine = Quarantine(spark, new_temp_path(spark, "vault"), "vault")
    quarantine.add(_read_messages(spark, folder), "backlog")
    return quarantine.read().drop("raw_value")


def keyed_orders_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish every valid order to the counter service's topic as JSON with surrogate keys."""
    topic = FolderTopic(spark, new_temp_path(spark, "keyed-orders"))
    topic.publish(keyed_records(_read_valid_orders(spark, folder)), "refill")
    return topic.read().selectExpr("msg_seq", "msg_value AS value")


def vault_hub_user(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user hub: one row per user who placed an order, with a stable surrogate key."""
    return _load_vault_table(spark, folder, model.H_USER)


def vault_hub_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product hub: one row per ordered product, regardless of restaurant or name."""
    return _load_vault_table(spark, folder, model.H_PRODUCT)


def vault_hub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Load the category hub: one row per category name, deduplicated by exact match."""
    return _load_vault_table(spark, folder, model.H_CATEGORY)


def vault_hub_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Load the restaurant hub: one row per restaurant with at least one order."""
    return _load_vault_table(spark, folder, model.H_RESTAURANT)


def vault_hub_order(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order hub: one row per order, with the date from its latest message."""
    return _load_vault_table(spark, folder, model.H_ORDER)


def vault_link_order_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link between orders and products, across all versions of each order."""
    return _load_vault_table(spark, folder, model.L_ORDER_PRODUCT)


def vault_link_product_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link between products and the restaurants that sold them."""
    return _load_vault_table(spark, folder, model.L_PRODUCT_RESTAURANT)


def vault_link_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link between products and every category they were sold under."""
    return _load_vault_table(spark, folder, model.L_PRODUCT_CATEGORY)


def vault_link_order_user(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link between orders and users, across all versions of each order."""
    return _load_vault_table(spark, folder, model.L_ORDER_USER)


def vault_sat_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Load the satellite with each user's latest name and login."""
    return _load_vault_table(spark, folder, model.S_USER_NAMES)


def vault_sat_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Load the satellite with each product's latest name."""
    return _load_vault_table(spark, folder, model.S_PRODUCT_NAMES)


def vault_sat_restaurant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Load the satellite with each restaurant's latest name."""
    return _load_vault_table(spark, folder, model.S_RESTAURANT_NAMES)


def vault_sat_order_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Load the satellite with each order's latest cost and payment."""
    return _load_vault_table(spark, folder, model.S_ORDER_COST)


def vault_sat_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Load the satellite with each order's latest status."""
    return _load_vault_table(spark, folder, model.S_ORDER_STATUS)


def vault_incremental_merge(
    spark: SparkSession, folder: str, second_load_from: date = date(2023, 12, 22)
) -> DataFrame:
    """Load the earlier messages, upsert the later ones and report merge counts per table."""
    in_first_load = col("msg_ts") < time_literal(second_load_from)
    vault = Vault(spark, new_temp_path(spark, "vault"))
    for load_id, condition in (("first", in_first_load), ("second", ~in_first_load)):
        with cached(
            _read_valid_orders(spark, folder).filter(condition), eager=True
        ) as orders:
            vault.load(orders, load_id)
    return reports.merge_report(vault, "second")


def vault_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check the referential integrity of a vault dump's links and satellites against its hubs.

    The ``check-vault`` command runs the same check on the vault in a warehouse.
    """
    return reports.integrity_report(_read_vault_dump(spark, folder))


def vault_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a vault dump, preserving its keys, then run the vault service and return all rows."""
    warehouse = new_temp_path(spark, "vault")
    vault = migrate_vault(_read_vault_dump(spark, folder), warehouse)
    _drain_service(spark, folder, warehouse)
    return list_vault_rows(vault)


def vault_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the catalogue's users, restaurants, products and categories to their hub keys."""
    dataset = Dataset(spark, folder)
    lookup_keys = views.extract_catalogue_keys(
        dataset.read("user_documents"), dataset.read("restaurant_documents")
    )
    return views.resolve_keys(
        lookup_keys, _load_vault(spark, folder, views.CATALOGUE_HUBS)
    )


def vault_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build a denormalized, current view of all orders from hubs, links and satellites."""
    return views.get_current_orders(
        _load_vault(spark, folder, views.CURRENT_ORDER_TABLES)
    )


def vault_product_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Build user-product counters by resolving order ids and product names in the vault."""
    counters = _build_mart_by_name(
        spark, folder, PRODUCT_MART, views.PRODUCT_COUNTER_TABLES
    )
    return counters.selectExpr(
        "user_id", "item_id AS product_id", "item_name AS product_name", "order_cnt"
    )


def vault_category_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Build user-category counters by resolving order ids and category names in the vault."""
    counters = _build_mart_by_name(
        spark, folder, CATEGORY_MART, views.CATEGORY_COUNTER_TABLES
    )
    return counters.selectExpr("user_id", "item_id AS category_name", "order_cnt")


def counter_marts_fallback_merge(
    spark: SparkSession, folder: str, missed_from: date = date(2023, 12, 22)
) -> DataFrame:
    """Run the counter service on the earlier orders and backfill the later ones via the vault."""
    warehouse = new_temp_path(spark, "vault")
    is_missed = col("msg_ts") >= time_literal(missed_from)
    tables = {
        *views.PRODUCT_COUNTER_TABLES,
        *views.CATEGORY_COUNTER_TABLES,
        *ITEM_HUBS.values(),
    }
    vault = Vault(spark, warehouse, [model.H_USER, *tables])
    keyed_topic = FolderTopic(spark, f"{warehouse}/topics/keyed_orders")
    with cached(_read_valid_orders(spark, folder), eager=True) as orders:
        vault.load(orders, "backlog")
        keyed_topic.publish(vault.keyed_records(orders.filter(~is_missed)), "backlog")
        start_counter_service(keyed_topic, warehouse, DRAIN).awaitTermination()
        add_missed_lines(
            product_lines(orders.filter(is_missed)), vault, warehouse, "missed"
        )
    return marts_by_business_key(vault, warehouse).drop("item_name")


def vault_link_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders and products that are linked to more than one user, category or restaurant."""
    return reports.find_link_conflicts(_read_valid_orders(spark, folder))


def vault_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status changes with their validity periods."""
    return reports.status_history(_read_valid_orders(spark, folder))


def restaurant_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, cancellations, buyers and revenue per restaurant and day."""
    return reports.daily_revenue(_read_valid_orders(spark, folder))
