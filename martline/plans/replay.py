"""Plan the replay of a backlog in bounded batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit

from martline.banking.feeds import Feed
from martline.functions.times import EPOCH, time_literal
from martline.operators.batching import plan_batches
from martline.operators.ordering import with_global_row_number

POLL_SECONDS = 25


def plan_poll_ranges(records: DataFrame, poll_size: int) -> DataFrame:
    """Split a topic into polls of ``poll_size`` records, each with its start delay in seconds."""
    numbered = with_global_row_number(
        records.select("msg_seq"), ["msg_seq"], "position"
    )
    return (
        numbered.groupBy(expr(f"(position - 1) div {poll_size:d} + 1").alias("poll_no"))
        .agg(
            F.min("msg_seq").alias("first_seq"),
            F.max("msg_seq").alias("last_seq"),
            count("*").alias("messages"),
        )
        .withColumn("due_seconds", (col("poll_no") - 1) * POLL_SECONDS)
    )


def plan_reload_batches(source: DataFrame, feed: Feed) -> DataFrame:
    """Return the watermarks and size of each batch in a full reload.

    ``tie_rows`` counts the rows tied on the boundary timestamp that a hard limit would drop.
    """
    initial_watermark = time_literal(EPOCH)
    loadable = source.filter(col(feed.time_column) > initial_watermark)
    return plan_batches(loadable, feed.time_column, feed.batch_limit).select(
        lit(feed.name).alias("dest_table"),
        "batch_no",
        coalesce("previous_end", initial_watermark).alias("mark_before"),
        col("batch_end").alias("mark_after"),
        "batch_rows",
        greatest(col("batch_rows") - feed.batch_limit, lit(0)).alias("tie_rows"),
    )
