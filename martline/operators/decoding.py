"""Decode topic records into typed messages and flag invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, when

from martline.functions.json_text import (
    unwrap_json_object,
    parse_wrapped_json,
    to_json_with_nulls,
)


def decode_json(records: DataFrame, schema: str) -> DataFrame:
    """Parse ``msg_value`` into the ``schema`` columns and flag JSON objects as ``readable``.

    ``msg_value`` is cast to string. Exploding a single-element array blocks predicate pushdown;
    otherwise every filter on a field would parse the JSON again.
    """
    return (
        records.withColumn("msg_value", col("msg_value").cast("string"))
        .withColumn(
            "frame", explode(array(parse_wrapped_json(col("msg_value"), schema)))
        )
        .withColumn("message", unwrap_json_object(col("frame")))
        .selectExpr(*records.columns, "message IS NOT NULL AS readable", "message.*")
    )


def typed_messages(records: DataFrame, schema: str) -> DataFrame:
    """Apply ``decode_json`` to raw topic records; return already typed exports unchanged."""
    return decode_json(records, schema) if "msg_value" in records.columns else records


def with_rejection_reason(messages: DataFrame, reason: Column) -> DataFrame:
    """Add the rejection ``reason`` and a ``raw_value`` that is set only for rejected messages.

    ``raw_value`` is the original payload or, for a typed export, the message serialized as JSON.
    """
    if "msg_value" in messages.columns:
        payload = col("msg_value")
    else:
        payload = to_json_with_nulls(
            struct(*messages.drop("msg_seq", "msg_ts").columns)
        )
    validated = messages.withColumn("reason", reason)
    return validated.withColumn("raw_value", when(col("reason").isNotNull(), payload))


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages with no rejection ``reason``."""
    return messages.filter("reason IS NULL").drop("reason", "raw_value")
