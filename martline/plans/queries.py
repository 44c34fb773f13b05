"""One-off runs of the end-to-end pipelines and replay plans over a directory of exported tables.

Each function takes the session and that directory, writes its outputs to a new directory in the
shared workspace and returns the result.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martline.banking.feeds import RATES, TRANSACTIONS
from martline.plans.bank_flow import run_bank_flow
from martline.plans.order_chain import OrderChain
from martline.plans.replay import plan_poll_ranges, plan_reload_batches
from martline.sources.dataset import Dataset
from martline.sources.topics import FolderTopic
from martline.streaming.service import DRAIN
from martline.workspace import new_temp_path, run_concurrently

# Records per poll for each order topic.
POLL_SIZES = {
    "order_messages": 100,
    "enriched_order_messages": 30,
    "keyed_order_messages": 100,
}


def order_chain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the raw orders through all three services and return both marts by business key."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_temp_path(spark, "order-chain")
    chain = OrderChain(
        raw_orders=dataset.topic("order_messages"),
        users=dataset.table("user_documents"),
        restaurants=dataset.table("restaurant_documents"),
        enriched_orders=FolderTopic(
            spark, f"{warehouse}/topics/enriched_orders"
        ).create(),
        keyed_orders=FolderTopic(spark, f"{warehouse}/topics/keyed_orders").create(),
        warehouse=warehouse,
    )
    chain.start(DRAIN)
    return chain.marts()


def bank_source_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and validate rates and transactions, then build the daily metrics mart from them."""
    dataset = Dataset(spark, data_dir)
    rates = dataset.table("currency_rates")
    transactions = dataset.table("bank_transactions")
    return run_bank_flow(
        rates, transactions, new_temp_path(spark, "bank")
    ).accepted.read()


def topic_poll_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounded poll ranges needed to drain each order topic's backlog."""

    def plan_topic(topic: str) -> DataFrame:
        ranges = plan_poll_ranges(
            Dataset(spark, data_dir).read(topic), POLL_SIZES[topic]
        )
        return ranges.select(lit(topic).alias("topic"), "*")

    topic_plans = run_concurrently(
        spark, *(partial(plan_topic, topic) for topic in POLL_SIZES)
    )
    return reduce(DataFrame.union, topic_plans)


def load_batch_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermarks and size of each batch in a full reload of rates and transactions."""
    dataset = Dataset(spark, data_dir)
    rate_batches, transaction_batches = run_concurrently(
        spark,
        lambda: plan_reload_batches(dataset.read("currency_rates"), RATES),
        lambda: plan_reload_batches(dataset.read("bank_transactions"), TRANSACTIONS),
    )
    return rate_batches.union(transaction_batches)
