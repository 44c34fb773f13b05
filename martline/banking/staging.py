"""Load the staging tables incrementally from their sources, or in bulk from CSV."""

import logging
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import starmap, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from martline.banking.feeds import FEEDS, RATES, TRANSACTIONS, Feed
from martline.banking.marks import SettingsTable
from martline.banking.validation import validate_lines, validate_rows, csv_line
from martline.functions.times import EPOCH, MILLISECOND, truncate
from martline.operators.differences import find_missing_rows, find_mismatched_days
from martline.operators.sizing import packed_by_day, repartition_for_caching
from martline.session import shuffle_partitions
from martline.sinks.append import AppendTable
from martline.sinks.periods import CompactingTable
from martline.sources.tables import Table
from martline.workspace import cached, materialized, run_concurrently

log = logging.getLogger(__name__)

# Batch limit for full backfills, where each increment should saturate the cluster.
BULK_LIMIT = 50_000_000_000
# Larger Parquet increments are re-read to extract rejected rows instead of being cached.
MAX_CACHED_ROWS = 10_000_000
# Target minimum rows per file within a day, to avoid writing small files.
MIN_ROWS_PER_FILE = 250_000

MISSED_LOAD_PREFIX = "missed-"
_LOAD_NAME_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class Increment:
    """A single load covering source rows in the time range (``after``, ``until``]."""

    after: datetime
    until: datetime
    rows_found: int | None = None

    @staticmethod
    def load_prefix(after: datetime) -> str:
        return f"after-{after:{_LOAD_NAME_TIME_FORMAT}}-until-"

    @property
    def load(self) -> str:
        return f"{self.load_prefix(self.after)}{self.until:{_LOAD_NAME_TIME_FORMAT}}"

    @staticmethod
    def end_of(load: str) -> datetime:
        """Parse ``until`` from a load name. Non-incremental loads are treated as unbounded."""
        match = re.fullmatch(r"after-[\dT.]+-until-([\dT.]+)", load)
        return (
            datetime.strptime(match[1], _LOAD_NAME_TIME_FORMAT)
            if match
            else datetime.max
        )


class StagingArea:
    """The staging, rejects and settings tables under ``warehouse``."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        initial_settings: DataFrame | None = None,
    ):
        self._spark = spark
        self._path = f"{warehouse}/staging"
        self.settings = SettingsTable(
            spark, f"{self._path}/srv_wf_settings", initial_settings
        )

    def staged(self, feed: Feed) -> CompactingTable:
        """Return the staging table, partitioned by ``data_day``. Only CSV rows have ``line_id``."""
        schema = f"line_id bigint, {feed.schema}, data_day date"
        path = f"{self._path}/{feed.name}"
        return CompactingTable(self._spark, path, schema, "data_day", feed.order)

    def rejects(self, feed: Feed) -> AppendTable:
        """Return the table of rejected rows with their errors, CSV lines and parseable values."""
        error_schema = "reason string, bad_column string, csv_line string"
        schema = f"line_id bigint, {error_schema}, {feed.schema}, data_day date"
        return AppendTable(self._spark, f"{self._path}/{feed.name}_rej", schema)

    def staged_since(self, feed: Feed, start_date: date) -> DataFrame:
        """Read accepted rows from ``start_date`` on, pruning older increments before listing."""
        table = self.staged(feed)
        df = table.read_with_periods(
            _filter_loads_since(table.loose_loads(), start_date), start_date
        )
        return df.filter(col("data_day") >= start_date)

    def taken(
        self, feed: Feed, *columns: str, loads: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``columns`` from both staged and rejected rows, with an ``accepted`` flag."""
        accepted_df = (
            self.staged(feed).read(loads).selectExpr(*columns, "true AS accepted")
        )
        return accepted_df.union(
            self.rejects(feed).read(loads).selectExpr(*columns, "false")
        )

    def load_increment(
        self, feed: Feed, source: Table, limit: int | None = None
    ) -> Increment | None:
        """Stage the oldest ``limit`` source rows after the saved watermark, then advance it.

        Rows tied on the last timestamp are included, since the next run starts strictly after
        the watermark. The watermark is saved after the data; a run interrupted in between is
        resumed with its original bounds, so no rows are duplicated or skipped even if the source
        or the limit has changed. Returns None, and writes nothing, if there are no new rows.
        """
        return next(self._increments(feed, source, limit or feed.batch_limit), None)

    def load_backlog(self, feed: Feed, source: Table, limit: int = BULK_LIMIT) -> None:
        """Load increments until one is under ``limit``, to terminate even on a growing source."""
        for increment in self._increments(feed, source, limit):
            if increment.rows_found < limit:
                break

    def load_next(
        self,
        rates: Table,
        transactions: Table,
        rate_limit: int = RATES.batch_limit,
        transaction_limit: int = TRANSACTIONS.batch_limit,
    ) -> bool:
        """Load one increment of rates, then of transactions. Return True if either had new rows."""
        rate_increment = self.load_increment(RATES, rates, rate_limit)
        transaction_increment = self.load_increment(
            TRANSACTIONS, transactions, transaction_limit
        )
        return bool(rate_increment or transaction_increment)

    def catch_up(
        self,
        rates: Table,
        transactions: Table,
        rate_limit: int = RATES.batch_limit,
        transaction_limit: int = TRANSACTIONS.batch_limit,
    ) -> None:
        """Load increments, starting at the saved watermarks, until neither source has new rows.

        Creates any missing tables, even if there was nothing to load.
        """
        feed_args = (RATES, rates, rate_limit), (
            TRANSACTIONS,
            transactions,
            transaction_limit,
        )
        while list(zip_longest(*starmap(self._increments, feed_args))):
            pass
        for feed in FEEDS:
            self.staged(feed).create()
            self.rejects(feed).create()
        self.settings.create()

    def load_missed(
        self, feed: Feed, source: Table, start_date: date = EPOCH.date()
    ) -> str | None:
        """Stage late-arriving rows behind the watermark, from ``start_date`` on.

        Loads the multiset difference between source rows up to the watermark and rows already
        ingested, so the job is idempotent and safe to interrupt. Only days with mismatched
        checksums are compared row by row. Returns the load name, or None if no rows are missing.
        """
        microsecond = timedelta(microseconds=1)
        after = max(EPOCH, datetime.combine(start_date, time()) - microsecond)
        watermark = self.settings.mark(feed.workflow_key)
        rejects = self.rejects(feed)
        day_col = col(feed.time_column).cast("date")
        ingested_df = self.staged_since(feed, start_date).unionByName(
            rejects.read(_filter_loads_since(rejects.loads(), start_date)),
            allowMissingColumns=True,
        )
        ingested_df = ingested_df.filter(
            col("line_id").isNull() & (col("data_day") >= start_date)
        )

        def read_source(after: datetime, until: datetime) -> DataFrame:
            df = source.read_between(feed.time_column, after, until).select(
                *feed.columns
            )
            return feed.at_stored_precision(df).to(StructType.fromDDL(feed.schema))

        days = find_mismatched_days(read_source(after, watermark), ingested_df, day_col)
        if not days:
            return None
        after = max(after, datetime.combine(days[0], time.min) - microsecond)
        candidates_df = read_source(
            after, min(watermark, datetime.combine(days[-1], time.max))
        ).filter(day_col.isin(days))
        missing_df = materialized(
            find_missing_rows(
                candidates_df, ingested_df.filter(col("data_day").isin(days))
            )
        )
        if missing_df.isEmpty():
            return None
        load = MISSED_LOAD_PREFIX + uuid.uuid4().hex
        self.load_rows(feed, missing_df, load)
        return load

    def compact(self, run_date: date) -> None:
        """Compact both tables by day, month or year, depending on data age at ``run_date``."""
        run_concurrently(
            self._spark,
            *(partial(self.staged(feed).compact, run_date) for feed in FEEDS),
        )

    def period_report(self) -> DataFrame:
        """Return the row count and the first and last timestamps of each compacted period."""
        rates_df, transactions_df = (
            self.staged(feed)
            .read_by_period()
            .groupBy(lit(feed.name).alias("dest_table"), "period_start", "grain")
            .agg(
                F.count("*").alias("stored_rows"),
                truncate(F.min(feed.time_column), MILLISECOND).alias("first_dt"),
                truncate(F.max(feed.time_column), MILLISECOND).alias("last_dt"),
            )
            for feed in FEEDS
        )
        return rates_df.union(transactions_df)

    def load_rows(self, feed: Feed, df: DataFrame, load: str) -> None:
        """Validate and stage typed rows under the name ``load``, ignoring the watermark."""
        self._store(feed, validate_rows(df.select(*feed.columns), feed), load)

    def load_csv(self, feed: Feed, lines_df: DataFrame, load: str) -> None:
        """Bulk load ``lines_df`` (``line_id``, ``csv_line``). Invalid lines never fail the load."""
        with cached(
            validate_lines(repartition_for_caching(lines_df, "line_id"), feed)
        ) as validated_df:
            self._store(feed, validated_df, load)

    def _increments(self, feed: Feed, source: Table, limit: int) -> Iterator[Increment]:
        """Lazily load and yield increments. The backlog is scanned for batch bounds only once."""
        prefix = Increment.load_prefix(self.settings.mark(feed.workflow_key))
        if interrupted_loads := self.staged(feed).loads(prefix) + self.rejects(
            feed
        ).loads(prefix):
            yield self._load_until(
                Increment.end_of(interrupted_loads[0]), feed, source, limit
            )
        watermark = self.settings.mark(feed.workflow_key)
        for until in source.batch_ends(feed.time_column, watermark, limit):
            yield self._load_until(until, feed, source, limit)
        log.info(
            "%s: found 0 rows after %s",
            feed.name,
            self.settings.mark(feed.workflow_key),
        )

    def _load_until(
        self, until: datetime, feed: Feed, source: Table, limit: int
    ) -> Increment:
        increment = Increment(self.settings.mark(feed.workflow_key), until)
        df = source.read_between(feed.time_column, increment.after, until).select(
            *feed.columns
        )
        skip_cache = source.cheap_to_reread and limit > MAX_CACHED_ROWS
        with nullcontext() if skip_cache else cached(df):
            row_count = self._store(feed, validate_rows(df, feed), increment.load)
        self.settings.save({feed.workflow_key: until})
        return replace(increment, rows_found=row_count)

    def _store(self, feed: Feed, validated_df: DataFrame, load: str) -> int:
        """Write rows with a ``reason`` to rejects and the rest to staging. Return the total count.

        Each task writes one sorted file per day. A large, roughly time-ordered source already
        produces large files; any other is repartitioned by day first to avoid small files.
        """
        with_day_df = validated_df.withColumn(
            "data_day", col(feed.time_column).cast("date")
        )
        df = feed.at_stored_precision(with_day_df)
        partition_counts_df = df.groupBy("data_day", spark_partition_id()).count()
        day_stats = (
            partition_counts_df.groupBy("data_day")
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        rows_per_day = {day: count for day, count, _ in day_stats}
        row_count = sum(rows_per_day.values())
        files_without_shuffle = sum(files for *_, files in day_stats)
        log.info("%s: found %d rows for load %s", feed.name, row_count, load)

        accepted_df = df.filter("reason IS NULL").select(
            "line_id", *feed.columns, "data_day"
        )
        target_files = math.ceil(row_count / MIN_ROWS_PER_FILE)
        if files_without_shuffle > target_files:
            num_partitions = min(
                max(target_files, len(day_stats)), shuffle_partitions(self._spark)
            )
            accepted_df = packed_by_day(
                accepted_df, "data_day", rows_per_day, num_partitions, salt=feed.order
            )
        sorted_df = accepted_df.sortWithinPartitions("data_day", *feed.order)
        run_concurrently(
            self._spark,
            lambda: self.staged(feed).append(sorted_df, load),
            lambda: self.rejects(feed).append(df.filter("reason IS NOT NULL"), load),
        )
        return row_count


def _filter_loads_since(loads: Sequence[str], start_date: date) -> list[str]:
    return [load for load in loads if Increment.end_of(load).date() >= start_date]


def read_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files in ``directory`` as lines, with a ``line_id`` unique within this read."""
    return spark.read.text(directory).select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("csv_line")
    )


def export_csv(df: DataFrame, feed: Feed, directory: str) -> DataFrame:
    """Write ``df`` to a new ``directory`` as headerless UTF-8 CSV and return the lines."""
    lines_df = df.select(csv_line(feed).alias("csv_line"))
    lines_df.write.text(directory)
    return lines_df
