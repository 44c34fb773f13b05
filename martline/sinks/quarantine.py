"""Quarantine (dead-letter) storage for the messages that a service rejects."""

from pyspark.sql import DataFrame, SparkSession

from martline.sinks.append import AppendTable

QUARANTINE_SCHEMA = (
    "msg_seq bigint, msg_ts timestamp_ntz, reason string, raw_value string"
)


class Quarantine:
    """The ``<kind>_quarantine`` table, holding each rejected message's reason and raw value."""

    def __init__(self, spark: SparkSession, warehouse: str, kind: str):
        self._table = AppendTable(
            spark, f"{warehouse}/{kind}_quarantine", QUARANTINE_SCHEMA
        )

    def add(self, messages: DataFrame, load: str) -> None:
        """Append the ``messages`` that have a rejection ``reason``. Idempotent per load."""
        rejected_df = messages.filter("reason IS NOT NULL")
        if not rejected_df.isEmpty():
            self._table.append(rejected_df, load)

    def read(self) -> DataFrame:
        return self._table.read()
