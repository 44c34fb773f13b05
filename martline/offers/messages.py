"""Decode and validate offer messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, date_add, lit, unix_micros

from martline import schemas
from martline.functions.rules import first_matching_rule
from martline.functions.times import SECOND, epoch_micros, whole_seconds
from martline.operators.decoding import decode_json, with_rejection_reason

START = "adv_campaign_datetime_start"
END = "adv_campaign_datetime_end"
CLOCK = "trigger_datetime_created"

# Offer fields, in the order they appear in outgoing messages.
OFFER_FIELDS = (
    "restaurant_id",
    "adv_campaign_id",
    "adv_campaign_content",
    "adv_campaign_owner",
    "adv_campaign_owner_contact",
    START,
    END,
    "datetime_created",
)


def fixed_clock(epoch_seconds: int) -> Column:
    """Return a constant trigger time for all offers."""
    return lit(epoch_seconds).cast("bigint")


def arrival_clock() -> Column:
    """Use each offer's arrival time as its trigger time, so replays are deterministic."""
    return _round_to_second(epoch_micros(col("msg_ts")))


def live_clock() -> Column:
    """Use the batch start as the trigger time. Spark checkpoints it, so retries are consistent."""
    return _round_to_second(unix_micros(current_timestamp()))


def end_of_day_clock() -> Column:
    """Use midnight at the end of each offer's arrival date as its trigger time."""
    midnight = date_add(col("msg_ts").cast("date"), 1).cast("timestamp_ntz")
    return whole_seconds(epoch_micros(midnight))


def _round_to_second(micros: Column) -> Column:
    return whole_seconds(micros + SECOND // 2)


def decode_offers(records: DataFrame) -> DataFrame:
    """Cast each topic record's key and value to strings; add ``readable`` and the offer fields."""
    string_key_df = records.withColumn("msg_key", col("msg_key").cast("string"))
    return decode_json(string_key_df, schemas.OFFER)


def is_active() -> Column:
    """Check that the trigger time is strictly within the offer period. Null bounds never match."""
    return (col(START) < col(CLOCK)) & (col(CLOCK) < col(END))


def decode_offers_at(records: DataFrame, trigger_time: Column) -> DataFrame:
    """Decode all offers and add the trigger time at which each is evaluated."""
    return decode_offers(records).withColumn(CLOCK, trigger_time)


def validate_offers(offers: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` and the raw message to offers that cannot trigger at any time."""
    reason = first_matching_rule(
        {
            "unreadable": ~col("readable"),
            "no_restaurant": col("restaurant_id").isNull(),
            "no_period": col(START).isNull() | col(END).isNull(),
            "empty_period": col(END) <= col(START),
        }
    )
    return with_rejection_reason(offers, reason).drop(
        "msg_key", "msg_value", "readable"
    )
