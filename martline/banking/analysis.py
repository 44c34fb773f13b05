"""Transaction history analyses that supplement the daily mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, theta_sketch_estimate

from martline.banking.metrics import concat_operation_key, report_key, filter_settled
from martline.functions.aggregates import distinct_sketch
from martline.functions.times import MINUTE, epoch_micros, floor_to, from_epoch_micros
from martline.operators.components import connected_components
from martline.operators.joins import look_up
from martline.operators.ordering import with_preceding_max

# About six years of per-minute watermarks (two numbers per row) fit in executor memory.
MAX_BROADCAST_MINUTES = 3_000_000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def find_missed_transactions(transactions: DataFrame) -> DataFrame:
    """Return the rows missed by an incremental load that runs at the start of every minute.

    ``mark`` is the watermark at arrival: the latest ``transaction_dt`` received in an earlier
    minute. It is computed from per-minute aggregates to avoid sorting the transactions.
    """
    event_time = col("transaction_dt")
    arrivals_df = transactions.withColumn(
        "minute", floor_to(epoch_micros(col("arrived_at")), MINUTE)
    )
    minute_max_df = arrivals_df.groupBy("minute").agg(
        epoch_micros(F.max(event_time)).alias("newest")
    )
    watermarks_df = with_preceding_max(
        minute_max_df, order="minute", value="newest", floor=0, name="mark"
    )
    watermarks_df = watermarks_df.select(
        "minute", from_epoch_micros(col("mark")).alias("mark")
    )
    return (
        look_up(
            arrivals_df,
            watermarks_df,
            "minute",
            "left",
            broadcast_rows=MAX_BROADCAST_MINUTES,
        )
        .filter(event_time.isNull() | (event_time <= col("mark")))
        .select(*transactions.columns, "mark")
    )


def estimate_daily_counts(transactions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct transactions and senders per report date and currency."""
    operation_sketch = distinct_sketch(concat_operation_key())
    sender_sketch = distinct_sketch(col("account_number_from"))
    return (
        filter_settled(transactions)
        .groupBy(*report_key())
        .agg(
            count("*").alias("row_count"),
            theta_sketch_estimate(operation_sketch).alias("approx_transactions"),
            theta_sketch_estimate(sender_sketch).alias("approx_accounts"),
        )
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Return min, max and approximate percentiles of completed amounts per currency and type."""
    group_cols = ["currency_code", "transaction_type"]
    completed_df = transactions.filter("status = 'done' AND account_number_from > 0")
    percentiles = percentile_approx(
        "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        completed_df.dropna(subset=[*group_cols, "amount"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def find_linked_account_groups(transactions: DataFrame) -> DataFrame:
    """Group accounts into connected components of the completed transfer graph.

    Returns each account with its component's lowest account number (``group_id``) and size.
    """
    transfers_df = transactions.filter(
        "status = 'done' AND account_number_from > 0 AND account_number_to > 0"
    )
    components_df = connected_components(
        transfers_df.select("account_number_from", "account_number_to")
    )
    group_stats_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return look_up(components_df, group_stats_df, "component").select(
        col("node").alias("account_number"), "group_id", "group_size"
    )
