"""Streaming service that loads enriched orders into the vault."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martline.operators.decoding import filter_valid_messages
from martline.operators.sizing import repartition_for_caching
from martline.sinks.quarantine import Quarantine
from martline.sources.topics import Topic
from martline.streaming.receipts import start_deduplicating_consumer
from martline.streaming.service import CONTINUOUS, Pace
from martline.vault.messages import decode_enriched
from martline.vault.store import Vault
from martline.workspace import cached, run_concurrently


def start_vault_service(
    source: Topic, output: Topic, warehouse: str, polling_policy: Pace = CONTINUOUS
) -> StreamingQuery:
    """Load enriched orders into the vault and publish each with its surrogate keys.

    A batch is published only after it is loaded, so consumers can resolve every key in its hub.
    Messages that lack a business key go to the quarantine table.
    """
    vault = Vault(source.spark, warehouse)
    quarantine = Quarantine(source.spark, warehouse, "vault")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(
            decode_enriched(repartition_for_caching(batch_df)), eager=True
        ) as messages:
            orders = filter_valid_messages(messages)
            with vault.census_of(orders) as batch_summary:
                run_concurrently(
                    source.spark,
                    lambda: vault.load(orders, load_id, batch_summary),
                    lambda: quarantine.add(messages, load_id),
                )
                output.publish(vault.keyed_records(orders, batch_summary), load_id)
        vault.discard_folded()

    return start_deduplicating_consumer(
        source, process_batch, warehouse, "vault", polling_policy
    )
