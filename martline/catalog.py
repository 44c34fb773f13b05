"""Catalog of named queries over exported tables, and of the tables stored in the warehouse."""

import inspect
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martline.banking import queries as banking
from martline.banking import streams as bank_streams
from martline.banking.feeds import FEEDS
from martline.banking.mart import MetricsMart
from martline.banking.staging import StagingArea
from martline.counters import queries as counters
from martline.counters.marts import MARTS
from martline.counters.service import order_totals
from martline.offers import queries as offers
from martline.offers import service as offer_service
from martline.offers.pushes import SentPushes
from martline.orders import queries as orders
from martline.orders import service as order_service
from martline.orders.quarantine import OrderQuarantine
from martline.plans import queries as plans
from martline.plans.bank_flow import restatements_table
from martline.sinks.quarantine import Quarantine
from martline.vault import queries as vault
from martline.vault.store import Vault
from martline.vault.takeover import get_rejected_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (offers, orders, vault, counters, banking, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def stored_tables(
    spark: SparkSession, warehouse: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map each warehouse table name to its reader. Tables not yet written are read as empty."""
    staging = StagingArea(spark, warehouse)
    mart = MetricsMart(spark, warehouse)
    tables = {
        "offer_triggers": offer_service.trigger_archive(spark, warehouse),
        "latest_triggers": offer_service.latest_triggers(spark, warehouse),
        "subscribers_feedback": offer_service.feedback_table(spark, warehouse),
        "sent_pushes": SentPushes(spark, warehouse),
        "offer_quarantine": Quarantine(spark, warehouse, "offer"),
        "order_events": order_service.order_events_table(spark, warehouse),
        "order_intake_hourly": order_service.hourly_intake_table(spark, warehouse),
        "order_quarantine": OrderQuarantine(spark, warehouse),
        "vault_quarantine": Quarantine(spark, warehouse, "vault"),
        "takeover_quarantine": get_rejected_table(spark, warehouse),
        "counter_quarantine": Quarantine(spark, warehouse, "counter"),
        **{feed.name: staging.staged(feed) for feed in FEEDS},
        **{f"{feed.name}_rej": staging.rejects(feed) for feed in FEEDS},
        "srv_wf_settings": staging.settings,
        "global_metrics": mart.accepted,
        "global_metrics_rej": mart.rejects,
        "restatements": restatements_table(spark, warehouse),
        "live_metrics": bank_streams.live_metrics_table(spark, warehouse),
        "operations": bank_streams.operations_table(spark, warehouse),
    }
    data_vault = Vault(spark, warehouse)
    return {
        **{name: table.read for name, table in tables.items()},
        **{table.name: partial(data_vault.read, table) for table in data_vault.stored},
        **{
            counter_mart.name: partial(counter_mart.read, spark, warehouse)
            for counter_mart in MARTS
        },
        **{
            f"{counter_mart.name}_overflow": partial(
                counter_mart.overflowing, spark, warehouse
            )
            for counter_mart in MARTS
        },
        "user_product_totals": partial(order_totals, spark, warehouse),
    }


def query_warehouse(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement, registering the warehouse tables it names as temporary views."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name, read_table in stored_tables(spark, warehouse).items():
        if name in tokens:
            read_table().createOrReplaceTempView(name)
    return spark.sql(statement)
