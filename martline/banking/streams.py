"""Streaming banking jobs that handle out-of-order and arbitrarily late records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from martline.banking import metrics
from martline.banking.mart import MART_SCHEMA
from martline.banking.metrics import OPERATION_KEY, RATE_KEY
from martline.functions.times import EPOCH, time_literal
from martline.operators.decoding import typed_messages
from martline.schemas import TRANSACTION
from martline.sinks.keyed import KeyedTable
from martline.sinks.replacing import Snapshot
from martline.sources.tables import Table
from martline.sources.topics import Topic
from martline.streaming.distinct import RunningCounts
from martline.streaming.service import CONTINUOUS, Pace, progress_folder, start_service

# Tie-breaker for statuses with equal timestamps, highest priority first. Unknown ones rank last.
STATUS_PRECEDENCE = ["chargeback", "done", "blocked", "in_progress", "queued"]

DAY_TOTALS_SCHEMA = """
    transaction_day date, currency_code bigint, amount decimal(38,0), cnt_transactions bigint,
    cnt_accounts_make_transactions bigint
"""
OPERATIONS_SCHEMA = """
    operation_id string, account_number_from bigint, account_number_to bigint, status string,
    first_dt timestamp_ntz, last_dt timestamp_ntz, status_rows bigint
"""


def _read_transaction_stream(source: Topic, polling_policy: Pace) -> DataFrame:
    return typed_messages(source.stream(polling_policy.batch_bound), TRANSACTION)


def live_metrics_table(spark: SparkSession, warehouse: str) -> Snapshot:
    """Return the snapshot of metrics per day and currency as of the last completed micro-batch."""
    return Snapshot(spark, f"{warehouse}/live_metrics", MART_SCHEMA)


def start_live_metrics(
    source: Topic, rates: Table, warehouse: str, polling_policy: Pace = CONTINUOUS
) -> StreamingQuery:
    """Update the live metrics after every micro-batch, with exact distinct counts.

    Amounts are summed in their original currency and reconverted after each batch, so a
    late-arriving exchange rate still applies to all of that day's transactions.
    """
    counts = RunningCounts(
        keys=RATE_KEY,
        totals={"amount": F.sum(metrics.signed_amount())},
        distinct={
            "cnt_transactions": metrics.concat_operation_key(),
            "cnt_accounts_make_transactions": col("account_number_from"),
        },
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in (*counts.totals, *counts.distinct)]
        return df.groupBy(*RATE_KEY).agg(*sums)

    totals = KeyedTable(
        source.spark,
        f"{warehouse}/live_day_totals",
        DAY_TOTALS_SCHEMA,
        aggregate_totals,
    )
    snapshot = live_metrics_table(source.spark, warehouse)

    def process_batch(batch_df: DataFrame, load: str) -> None:
        counts.add_to(totals, batch_df, load)
        daily_rates_df = metrics.all_rates_per_day(rates.read())
        snapshot.replace(metrics.convert_daily_totals(totals.read(), daily_rates_df))

    stream_df = counts.new_values(
        metrics.filter_settled(_read_transaction_stream(source, polling_policy))
    )
    checkpoint_dir = progress_folder(warehouse, "live-metrics")
    return start_service(
        stream_df, process_batch, checkpoint_dir, polling_policy, output_mode="update"
    )


def _precedence(status: Column) -> Column:
    position = array_position(lit(STATUS_PRECEDENCE), status)
    return when(position > 0, position).otherwise(len(STATUS_PRECEDENCE) + 1)


def operations_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table holding each operation's current status, time range and row count."""

    def aggregate_operations(df: DataFrame) -> DataFrame:
        negated_time = time_literal(EPOCH) - col("last_dt")
        latest = F.min(struct(negated_time, _precedence(col("status")), "status"))
        return df.groupBy(*OPERATION_KEY).agg(
            latest["status"].alias("status"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("status_rows").alias("status_rows"),
        )

    return KeyedTable(
        spark, f"{warehouse}/operations", OPERATIONS_SCHEMA, aggregate_operations
    )


def start_operation_tracking(
    source: Topic, warehouse: str, polling_policy: Pace = CONTINUOUS
) -> StreamingQuery:
    """Upsert each micro-batch of status rows into the operations table."""
    operations = operations_table(source.spark, warehouse)

    def process_batch(batch_df: DataFrame, load: str) -> None:
        operations.merge(batch_df, load)
        operations.discard_folded()

    status_df = _read_transaction_stream(source, polling_policy).selectExpr(
        *OPERATION_KEY,
        "status",
        "transaction_dt AS first_dt",
        "transaction_dt AS last_dt",
        "1L AS status_rows",
    )
    checkpoint_dir = progress_folder(warehouse, "operations")
    return start_service(
        status_df.dropna(), process_batch, checkpoint_dir, polling_policy
    )
