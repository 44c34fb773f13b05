"""Replay a backlog of offers into the latest-triggers snapshot, one day at a time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martline.offers.messages import end_of_day_clock, decode_offers_at
from martline.offers.triggers import filter_active_offers, match_subscribers
from martline.sinks.replacing import Snapshot
from martline.workspace import cached


def publish_daily_snapshots(
    records: DataFrame, subscribers: DataFrame, snapshot: Snapshot
) -> None:
    """Overwrite ``snapshot`` once per arrival day, oldest first, evaluating offers at end of day.

    All days are matched in one join to avoid rescanning the backlog and subscribers for each day.
    """
    day_col = col("msg_ts").cast("date").alias("arrival_day")
    days = sorted(
        row.arrival_day for row in records.select(day_col).distinct().collect()
    )
    with cached(
        filter_active_offers(decode_offers_at(records, end_of_day_clock()))
    ) as active_offers:
        triggers = match_subscribers(active_offers, subscribers)
        snapshot.replace_daily(triggers.select("*", day_col), "arrival_day", days)
