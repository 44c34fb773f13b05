"""End-to-end pipeline from the bank sources to the daily metrics mart."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from martline.banking.feeds import FEEDS, RATES, TRANSACTIONS
from martline.banking.mart import FIRST_RUN_DATE, MART_KEY, MetricsMart
from martline.banking.staging import BULK_LIMIT, StagingArea
from martline.sinks.append import AppendTable
from martline.sinks.folders import Folder
from martline.sources.tables import Table

ONE_DAY = timedelta(days=1)

PREVIOUS_METRICS_SCHEMA = """
    date_update date, currency_from bigint, amount_before double, accounts_before bigint
"""
RESTATEMENT_SCHEMA = (
    f"{PREVIOUS_METRICS_SCHEMA}, amount_after double, accounts_after bigint"
)


def run_bank_flow(
    rates: Table,
    transactions: Table,
    warehouse: str,
    batch_limit: int = BULK_LIMIT,
    settings: DataFrame | None = None,
) -> MetricsMart:
    """Stage all new rates, then all new transactions, and refresh the mart.

    Watermarks are initialized from an existing ``settings`` table, which is copied, not modified.
    Rerunning after a failure at any point resumes from the saved watermarks and overwrites the
    affected dates, so no rows are duplicated.
    """
    updater = MartUpdater(rates.spark, warehouse, settings)
    for feed, source in ((RATES, rates), (TRANSACTIONS, transactions)):
        updater.staging.load_backlog(feed, source, batch_limit)
    updater.run("flow")
    return updater.mart


def resume_bank_flow(
    rates: Table, transactions: Table, warehouse: str, settings: DataFrame | None = None
) -> DataFrame:
    """Like ``run_bank_flow``, but also stage missed rates at or before their watermark.

    Returns the amount before and after for every date and real currency (``currency_from > 0``)
    in the mart. If there is nothing new since a previous call, returns that call's metrics again.
    """
    updater = MartUpdater(rates.spark, warehouse, settings)
    updater.staging.load_missed(RATES, rates)
    for feed, source in ((RATES, rates), (TRANSACTIONS, transactions)):
        updater.staging.load_backlog(feed, source)
    updater.staging.settings.create()
    updates = updater.run("resume") or [
        u for u in updater.log.loads()[-1:] if u.endswith("resume")
    ]
    metrics = updater.mart.figures("after").withColumn(
        "amount_before", col("amount_after")
    )
    for update in reversed(updates):
        previous = updater.log.read([update]).selectExpr(
            *MART_KEY, "struct(amount_before) AS was"
        )
        prior_amount = expr("if(was IS NULL, amount_before, was.amount_before)")
        metrics = metrics.join(previous, MART_KEY, "left").withColumn(
            "amount_before", prior_amount
        )
        metrics = metrics.drop("was")
    return metrics.filter("currency_from > 0").select(
        *MART_KEY, "amount_before", "amount_after"
    )


def repair_late_rows(
    rates: Table, transactions: Table, warehouse: str, start_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Stage late rates and transactions missed by the watermarks, and restate the affected dates.

    Looks back to the run date ``start_date`` and returns the restated metrics before and after.
    """
    updater = MartUpdater(rates.spark, warehouse)
    for feed, source in ((RATES, rates), (TRANSACTIONS, transactions)):
        updater.staging.load_missed(feed, source, start_date - ONE_DAY)
    return updater.log.read(updater.run("repair"))


def load_run_dates(
    staging: StagingArea, mart: MetricsMart, start_date: date, end_date: date = date.max
) -> None:
    """Load the mart for run dates ``start_date`` to ``end_date`` from the staging tables."""
    mart.load(*_read_staged_inputs(staging, start_date), start_date, end_date)


def restatements_table(spark: SparkSession, warehouse: str) -> AppendTable:
    """Return the audit log of changes to published metrics, with one load per mart update."""
    return AppendTable(spark, f"{warehouse}/restatements", RESTATEMENT_SCHEMA)


class MartUpdater:
    """Recomputes the run dates that have newly staged rows, using the mart's own calculation.

    An update first records the staged loads it covers, then snapshots the metrics it is about to
    overwrite, and commits by appending to the log. An interrupted update can therefore be resumed
    and still report the previously published values.
    """

    def __init__(
        self, spark: SparkSession, warehouse: str, settings: DataFrame | None = None
    ):
        path = f"{warehouse}/mart_updates"
        self.staging = StagingArea(spark, warehouse, settings)
        self.mart = MetricsMart(spark, warehouse)
        self.log = restatements_table(spark, warehouse)
        self._covered = Folder(spark, f"{path}/covered")
        self._replaced = AppendTable(spark, f"{path}/replaced", PREVIOUS_METRICS_SCHEMA)

    def run(self, reason: str) -> list[str]:
        """Resume interrupted updates, run one for any new loads, and return the update names."""
        staged = {
            f"{feed.name}-{load}": (feed, load)
            for feed in FEEDS
            for load in self.staging.staged(feed).loads()
        }
        self._begin(staged.keys() - set(self._covered.names("update-*/*")), reason)
        pending_updates = sorted(set(self._covered.names()) - set(self.log.loads()))
        for update in pending_updates:
            loads = [staged[name] for name in self._covered.names(f"{update}/*")]
            days = {
                day
                for feed, load in loads
                for day in self.staging.staged(feed).days_of(load)
            }
            reporting_days = (
                day for day in days if FIRST_RUN_DATE - ONE_DAY <= day < date.max
            )
            self._restate(update, sorted(day + ONE_DAY for day in reporting_days))
        return pending_updates

    def _begin(self, loads: set[str], reason: str) -> None:
        temp_dir = f"_pending-{uuid.uuid4().hex}"
        for load in loads:
            self._covered.make(f"{temp_dir}/{load}")
        if loads:
            self._covered.rename(
                temp_dir, f"update-{len(self._covered.names()) + 1:09d}-{reason}"
            )

    def _restate(self, update: str, dates: list[date]) -> None:
        self._replaced.append(self.mart.figures("before", dates), update)
        if dates:
            self.mart.load_dates(*_read_staged_inputs(self.staging, dates[0]), dates)
        before = self._replaced.read([update])
        after = self.mart.figures("after", dates)
        self.log.append(before.join(after, MART_KEY, "full"), update)


def _read_staged_inputs(
    staging: StagingArea, start_date: date
) -> tuple[DataFrame, DataFrame]:
    first_day = start_date - ONE_DAY
    return staging.staged_since(TRANSACTIONS, first_day), staging.staged_since(
        RATES, first_day
    )
