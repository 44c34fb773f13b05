"""Entry points that run each banking job once against a directory of exported tables.

Each function takes the Spark session and the data directory, writes any outputs to a new
directory in the shared workspace and returns the result.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from martline.banking import analysis, metrics, streams
from martline.banking.feeds import RATES, TRANSACTIONS, Feed
from martline.banking.marks import SettingsTable, read_watermarks
from martline.banking.mart import FIRST_RUN_DATE, MetricsMart, filter_by_run_dates
from martline.banking.risk import score_chargeback_risk
from martline.banking.staging import BULK_LIMIT, StagingArea, export_csv
from martline.banking.validation import constraint_report
from martline.functions.times import EPOCH, time_literal
from martline.sources.dataset import Dataset
from martline.streaming.service import DRAIN
from martline.workspace import new_temp_path

SOURCES = {RATES: "currency_rates", TRANSACTIONS: "bank_transactions"}
SETTINGS = "srv_wf_settings"


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(SOURCES[TRANSACTIONS])


def _read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(SOURCES[RATES])


def _next_increment(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    staging = StagingArea(spark, new_temp_path(spark, "bank"), dataset.read(SETTINGS))
    increment = staging.load_increment(feed, dataset.table(SOURCES[feed]))
    new_watermark = time_literal(increment.until if increment else EPOCH)
    return staging.taken(feed, *feed.columns).withColumn("new_mark", new_watermark)


def rates_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the next 10,000 rates after the watermark and return them with ``new_mark``."""
    batch_df = _next_increment(spark, data_dir, RATES)
    return batch_df.withColumn(
        "currency_with_div", col("currency_with_div").cast("decimal(12,6)")
    )


def transactions_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the next 50,000 transactions after the watermark and return them with ``new_mark``."""
    return _next_increment(spark, data_dir, TRANSACTIONS)


def staging_catch_up(
    spark: SparkSession, data_dir: str, limit: int = BULK_LIMIT
) -> DataFrame:
    """Backfill both staging tables from empty and return daily staged and rejected row counts."""
    dataset = Dataset(spark, data_dir)
    staging = StagingArea(spark, new_temp_path(spark, "bank"))
    staging.catch_up(
        dataset.table(SOURCES[RATES]),
        dataset.table(SOURCES[TRANSACTIONS]),
        limit,
        limit,
    )

    def count_daily_rows(feed: Feed) -> DataFrame:
        return (
            staging.taken(feed, "data_day")
            .groupBy(lit(feed.name).alias("dest_table"), "data_day")
            .agg(
                count_if("accepted").alias("staged_rows"),
                count_if(~col("accepted")).alias("rejected_rows"),
            )
            .withColumn(
                "final_mark", time_literal(staging.settings.mark(feed.workflow_key))
            )
        )

    return count_daily_rows(RATES).union(count_daily_rows(TRANSACTIONS))


def staging_compaction(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2023, 1, 15), date(2024, 1, 15)),
    num_batches: int = 3,
) -> DataFrame:
    """Stage both sources in batches, compact on each run date and return the period reports."""
    dataset = Dataset(spark, data_dir)
    staging = StagingArea(spark, new_temp_path(spark, "bank"))
    for feed, table_name in SOURCES.items():
        staging.load_backlog(
            feed,
            dataset.table(table_name),
            dataset.read(table_name).count() // num_batches + 1,
        )
    reports = []
    for run_date in run_dates:
        staging.compact(run_date)
        reports.append(
            staging.period_report().select(lit(run_date).alias("run_date"), "*")
        )
    return reduce(DataFrame.union, reports)


def _run_bulk_load(spark: SparkSession, data_dir: str, feed: Feed) -> StagingArea:
    lines_df = (
        Dataset(spark, data_dir)
        .read("staging_csv_lines")
        .filter(col("dest_table") == feed.name)
    )
    staging = StagingArea(spark, new_temp_path(spark, "bank"))
    staging.load_csv(feed, lines_df.select("line_id", "csv_line"), "delivery")
    return staging


def transactions_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load transaction CSV lines and return the accepted lines as typed rows."""
    return (
        _run_bulk_load(spark, data_dir, TRANSACTIONS)
        .staged(TRANSACTIONS)
        .read()
        .drop("data_day")
    )


def transactions_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load transaction CSV lines and return each reject with its reason and failing column."""
    rejects = _run_bulk_load(spark, data_dir, TRANSACTIONS).rejects(TRANSACTIONS)
    return rejects.read().select("line_id", "reason", "bad_column", "csv_line")


def rates_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load rate CSV lines and return one row per line, with typed values if accepted."""
    batch_df = _run_bulk_load(spark, data_dir, RATES).taken(
        RATES, "line_id", *RATES.columns
    )
    value_cols = [
        when(col("accepted"), col(name)).alias(name) for name in RATES.columns
    ]
    return batch_df.select("line_id", "accepted", *value_cols)


def transactions_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all source transactions as headerless CSV and return one row per line written."""
    return export_csv(
        _read_transactions(spark, data_dir), TRANSACTIONS, new_temp_path(spark, "csv")
    )


def staging_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each staging constraint, including primary keys."""
    transactions_report_df = constraint_report(
        _read_transactions(spark, data_dir), TRANSACTIONS
    )
    return transactions_report_df.union(
        constraint_report(_read_rates(spark, data_dir), RATES)
    )


def workflow_marks_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loader's saved watermark, or the default if it is missing or invalid."""
    return read_watermarks(Dataset(spark, data_dir).read(SETTINGS))


def workflow_marks_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set both watermarks to the latest source times, as after a full load; return all settings."""
    dataset = Dataset(spark, data_dir)
    watermarks = {
        feed.workflow_key: dataset.read(table_name)
        .agg(F.max(feed.time_column))
        .first()[0]
        for feed, table_name in SOURCES.items()
    }
    settings = SettingsTable(
        spark, new_temp_path(spark, "settings"), dataset.read(SETTINGS)
    )
    settings.save(
        {
            key: watermark
            for key, watermark in watermarks.items()
            if watermark is not None
        }
    )
    return settings.read()


def transactions_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving transactions missed by a once-per-minute incremental load."""
    return analysis.find_missed_transactions(_read_transactions(spark, data_dir))


def global_metrics_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = date(2022, 10, 16)
) -> DataFrame:
    """Load one run date into the mart and return both accepted and rejected rows."""
    mart = MetricsMart(spark, new_temp_path(spark, "bank"))
    mart.load(
        _read_transactions(spark, data_dir),
        _read_rates(spark, data_dir),
        run_date,
        run_date,
    )
    return mart.read_all()


def global_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = date.max,
) -> DataFrame:
    """Backfill the mart for a range of run dates and return the accepted rows."""
    mart = MetricsMart(spark, new_temp_path(spark, "bank"))
    mart.load(
        _read_transactions(spark, data_dir), _read_rates(spark, data_dir), first, last
    )
    return mart.accepted.read()


def global_metrics_late_restatement(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = date(2022, 11, 1),
) -> DataFrame:
    """Load the mart from on-time rows, restate with late rows and return before/after metrics."""
    transactions = filter_by_run_dates(_read_transactions(spark, data_dir), first, last)
    rates = _read_rates(spark, data_dir)
    is_late = col("arrived_at").cast("date") > col("transaction_dt").cast("date")
    mart = MetricsMart(spark, new_temp_path(spark, "bank"))
    mart.load(transactions.filter(~is_late), rates, first, last)
    return mart.restate(transactions, rates, transactions.filter(is_late))


def global_metrics_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrected daily metrics using each day's latest rate and the composite key."""
    transactions = _read_transactions(spark, data_dir)
    rates = _read_rates(spark, data_dir)
    return metrics.daily_metrics(transactions, rates, corrected=True)


def global_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily metrics from the transaction stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_temp_path(spark, "bank")
    source = dataset.topic(SOURCES[TRANSACTIONS])
    rates = dataset.table(SOURCES[RATES])
    streams.start_live_metrics(source, rates, warehouse, DRAIN).awaitTermination()
    return streams.live_metrics_table(spark, warehouse).read()


def operation_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per operation from the stream of status updates."""
    warehouse = new_temp_path(spark, "bank")
    source = Dataset(spark, data_dir).topic(SOURCES[TRANSACTIONS])
    streams.start_operation_tracking(source, warehouse, DRAIN).awaitTermination()
    return streams.operations_table(spark, warehouse).read()


def dashboard_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four weekly dashboard metrics, by currency and overall."""
    return metrics.weekly_metrics(
        _read_transactions(spark, data_dir), _read_rates(spark, data_dir)
    )


def transactions_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settled transaction's signed base-currency amount, to reconcile daily totals."""
    return metrics.convert_transactions(
        _read_transactions(spark, data_dir), _read_rates(spark, data_dir)
    )


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and currencies with null or inflated totals due to missing or multiple rates."""
    return metrics.find_rate_gaps(
        _read_transactions(spark, data_dir), _read_rates(spark, data_dir)
    )


def global_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost estimates of distinct transactions and senders per day and currency."""
    return analysis.estimate_daily_counts(_read_transactions(spark, data_dir))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of completed payments per currency and type."""
    return analysis.amount_percentiles(_read_transactions(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by completed transfers."""
    return analysis.find_linked_account_groups(_read_transactions(spark, data_dir))


def chargeback_risk_scores(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2022, 11, 1)
) -> DataFrame:
    """Train on payments completed before the cutoff and score the rest for chargeback risk."""
    return score_chargeback_risk(_read_transactions(spark, data_dir), training_cutoff)
