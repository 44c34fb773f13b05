"""Pipeline from raw order events to user marts through the staging, vault and counter services."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martline.counters.service import start_counter_service
from martline.orders.service import start_staging_service
from martline.sources.tables import Table
from martline.sources.topics import Topic
from martline.streaming.service import CONTINUOUS, Pace
from martline.vault.fallback import marts_by_business_key
from martline.vault.service import start_vault_service
from martline.vault.store import Vault


@dataclass(frozen=True)
class OrderChain:
    """Three services connected by two topics. Each checkpoints and can restart independently."""

    raw_orders: Topic
    users: Table
    restaurants: Table
    enriched_orders: Topic
    keyed_orders: Topic
    warehouse: str

    def start(self, polling_policy: Pace = CONTINUOUS) -> list[StreamingQuery]:
        """Start all services. In drain mode, each one finishes before the next starts."""
        lookup_tables = self.users, self.restaurants
        start_functions = (
            partial(
                start_staging_service,
                self.raw_orders,
                *lookup_tables,
                self.enriched_orders
            ),
            partial(start_vault_service, self.enriched_orders, self.keyed_orders),
            partial(start_counter_service, self.keyed_orders),
        )
        queries = []
        for start_service in start_functions:
            queries.append(start_service(self.warehouse, polling_policy))
            if polling_policy.drain:
                queries[-1].awaitTermination()
        return queries

    def marts(self) -> DataFrame:
        """Return both marts, with surrogate keys resolved to business keys through the hubs."""
        vault = Vault(self.raw_orders.spark, self.warehouse)
        return marts_by_business_key(vault, self.warehouse).drop("user_pk", "item_pk")
