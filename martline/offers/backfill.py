"""Backfill an existing feedback table that has only the trigger fields and a feedback column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martline.functions.keys import row_hash
from martline.offers.messages import CLOCK, OFFER_FIELDS, fixed_clock, decode_offers_at
from martline.offers.triggers import (
    MESSAGE_SCHEMA,
    filter_active_offers,
    with_feedback_column,
    match_subscribers,
)
from martline.operators.differences import find_missing_rows, replicate_rows
from martline.operators.joins import look_up
from martline.sinks.external import AppendTarget
from martline.sinks.replacing import Snapshot
from martline.workspace import materialized

OFFER_KEY = ["offer_high", "offer_low"]


class ExistingFeedback:
    """Idempotent sink that appends the offer service's triggers to an existing feedback table."""

    def __init__(self, spark: SparkSession, warehouse: str, target: AppendTarget):
        self._target = target
        self._wanted = Snapshot(
            spark, f"{warehouse}/feedback_outbox/wanted", MESSAGE_SCHEMA
        )
        self._missing = Snapshot(
            spark, f"{warehouse}/feedback_outbox/missing", MESSAGE_SCHEMA
        )

    def append(self, df: DataFrame, load: str) -> None:
        """Snapshot the expected rows for the batch's trigger time range and insert any missing."""
        min_time, max_time = map(lit, df.agg(F.min(CLOCK), F.max(CLOCK)).first())
        existing = (
            self._target.read()
            .filter(col(CLOCK).between(min_time, max_time))
            .drop("feedback")
        )
        self._wanted.replace(existing.union(df.select(*existing.columns)), load)
        self._missing.replace(find_missing_rows(self._wanted.read(), existing))
        self._target.insert(with_feedback_column(self._missing.read()))


def backfill_feedback(
    records: DataFrame, subscribers: DataFrame, target: AppendTarget, trigger_time: int
) -> None:
    """Append the triggers missing from ``target`` for offers active at ``trigger_time``.

    The table needs no metadata columns. A trigger expected n times and stored m times gets n - m
    new rows, so existing rows and their feedback are never modified, and rerunning an interrupted
    backfill inserts only the remainder. Offers can be large, so they are compared by a 128-bit hash
    and their fields are joined back at the end.
    """
    hash_columns = {
        name: row_hash(OFFER_FIELDS, seed) for seed, name in enumerate(OFFER_KEY)
    }
    active = filter_active_offers(decode_offers_at(records, fixed_clock(trigger_time)))
    offers = materialized(
        active.groupBy(*OFFER_FIELDS, CLOCK)
        .agg(count("*").alias("copies"))
        .withColumns(hash_columns)
    )
    expected = match_subscribers(
        offers.select(*OFFER_KEY, "restaurant_id", "copies"), subscribers
    )
    existing = (
        target.read().filter(col(CLOCK) == trigger_time).withColumns(hash_columns)
    )
    missing = materialized(
        expected.select(*OFFER_KEY, "client_id", "copies")
        .union(existing.select(*OFFER_KEY, "client_id", lit(-1)))
        .groupBy(*OFFER_KEY, "client_id")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    triggers = look_up(
        replicate_rows(missing, "copies"), offers.drop("copies"), OFFER_KEY
    )
    target.insert(with_feedback_column(triggers))
