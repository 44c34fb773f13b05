"""High watermarks: the timestamp up to which each loader has processed its source."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    replace,
    struct,
    substring,
    when,
)

from martline.functions.times import EPOCH, OPTIONAL_SECONDS, parse_time, time_literal
from martline.operators.decoding import decode_json
from martline.schemas import SETTINGS
from martline.sinks.replacing import Snapshot

WATERMARK_FIELD = "last_loaded_id"


def read_watermarks(settings: DataFrame) -> DataFrame:
    """Return each workflow's watermark from its first row, ordered by ID and then settings text.

    Settings are plain or CSV-quoted JSON. If the selected row has no valid watermark,
    ``mark`` defaults to the Unix epoch and ``is_default`` is true.
    """
    deduped_df = settings.groupBy("workflow_key").agg(
        F.min(struct("id", "workflow_settings")).alias("chosen"),
        count("*").alias("stored_rows"),
    )
    text = col("chosen.workflow_settings")
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    json_text = when(text.startswith('"') & text.endswith('"'), unquoted).otherwise(
        text
    )
    watermark = parse_time(col(WATERMARK_FIELD), OPTIONAL_SECONDS)
    return decode_json(
        deduped_df.withColumn("msg_value", json_text), f"{WATERMARK_FIELD} string"
    ).select(
        "workflow_key",
        "chosen.id",
        coalesce(watermark, time_literal(EPOCH)).alias("mark"),
        watermark.isNull().alias("is_default"),
        "stored_rows",
    )


class _Setting(NamedTuple):
    id: str
    mark: datetime

    @property
    def text(self) -> str:
        timestamp = self.mark.isoformat(" ", "microseconds")
        return json.dumps({WATERMARK_FIELD: timestamp}, separators=(",", ":"))


class SettingsTable:
    """Persisted loader state. Reads fall back to ``initial``, if provided, until the first save.

    Each save replaces the whole table, so an interruption never leaves a workflow without a row.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._spark = spark
        self._stored = Snapshot(spark, path, SETTINGS)
        self._initial = initial
        self._known: dict[str, _Setting] = {}

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self._stored.exists():
            self._stored.replace(self.read())

    def read(self) -> DataFrame:
        use_initial = self._initial is not None and not self._stored.exists()
        return self._initial if use_initial else self._stored.read()

    def mark(self, workflow_key: str) -> datetime:
        """Return the workflow's saved watermark, defaulting to the Unix epoch."""
        self._fetch([workflow_key])
        return self._known[workflow_key].mark

    def save(self, watermarks: Mapping[str, datetime]) -> None:
        """Upsert watermarks, leaving each given workflow one row that keeps its lowest ID."""
        if not watermarks:
            return
        self._fetch(watermarks)
        updates = {
            key: self._known[key]._replace(mark=watermark)
            for key, watermark in watermarks.items()
        }
        rows = [
            struct(*map(lit, (setting.id, key, setting.text)))
            for key, setting in updates.items()
        ]
        updates_df = self._spark.range(1, numPartitions=1).select(inline(array(*rows)))
        unchanged_df = self.read().filter(~col("workflow_key").isin(list(watermarks)))
        self._stored.replace(unchanged_df.union(updates_df))
        self._known.update(updates)

    def _fetch(self, workflow_keys: Iterable[str]) -> None:
        uncached_keys = [key for key in workflow_keys if key not in self._known]
        if uncached_keys and (self._initial is not None or self._stored.exists()):
            for row in read_watermarks(
                self.read().filter(col("workflow_key").isin(uncached_keys))
            ).collect():
                self._known[row.workflow_key] = _Setting(row.id, row.mark)
        for key in uncached_keys:
            self._known.setdefault(key, _Setting(str(uuid.uuid4()), EPOCH))
