"""Load, restate and read the daily metrics mart."""

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martline.banking.metrics import (
    BASE_CURRENCY,
    daily_metrics,
    report_key,
    filter_settled,
)
from martline.functions.rules import first_matching_rule
from martline.functions.times import time_literal
from martline.session import shuffle_partitions
from martline.sinks.external import KeyedTarget
from martline.sinks.replacing import DailyTable, Snapshot
from martline.workspace import materialized, write_all

FIRST_RUN_DATE = date(2022, 10, 2)

MART_KEY = ["date_update", "currency_from"]
MART_SCHEMA = """
    date_update date, currency_from bigint, amount_total double, cnt_transactions bigint,
    avg_transactions_per_account double, cnt_accounts_make_transactions bigint
"""
FORMULA_SCHEMA = "corrected boolean, base_currency bigint"
DEFAULT_FORMULA = {"corrected": False, "base_currency": BASE_CURRENCY}


class MetricsMart:
    """Daily metrics stored under ``warehouse``, with a reject table for constraint violations.

    ``corrected`` and ``base_currency`` are passed to ``daily_metrics`` and persisted with the
    mart. Omitted options keep their stored values, so all dates use the same formula. Accepted
    rows are also upserted into ``target``, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        corrected: bool | None = None,
        base_currency: int | None = None,
        target: KeyedTarget | None = None,
    ):
        self._target = target
        self._saved_formula = Snapshot(
            spark, f"{warehouse}/global_metrics_formula", FORMULA_SCHEMA
        )
        overrides = {"corrected": corrected, "base_currency": base_currency}
        self._chosen = {
            name: value for name, value in overrides.items() if value is not None
        }
        path = f"{warehouse}/global_metrics"
        layout = ("date_update", ["currency_from"])
        self.accepted = DailyTable(spark, path, MART_SCHEMA, *layout)
        self.rejects = DailyTable(
            spark, f"{path}_rej", f"{MART_SCHEMA}, reason string", *layout
        )

    def load(
        self,
        transactions: DataFrame,
        rates: DataFrame,
        first: date = FIRST_RUN_DATE,
        last: date = date.max,
    ) -> None:
        """Compute run dates ``first`` through ``last`` in one pass and overwrite only those."""
        in_range_df = filter_by_run_dates(transactions, first, last)
        self._replace(in_range_df, rates, lambda run_date: first <= run_date <= last)

    def load_dates(
        self, transactions: DataFrame, rates: DataFrame, run_dates: Collection[date]
    ) -> None:
        """Compute the given run dates in one pass and overwrite only those."""
        data_days = [run_date - timedelta(days=1) for run_date in run_dates]
        in_range_df = filter_by_run_dates(transactions, min(run_dates), max(run_dates))
        data_day = col(
            "data_day" if "data_day" in in_range_df.columns else "transaction_dt"
        ).cast("date")
        self._replace(
            in_range_df.filter(data_day.isin(data_days)),
            rates,
            lambda run_date: run_date in run_dates,
        )

    def restate(
        self, transactions: DataFrame, rates: DataFrame, late_df: DataFrame
    ) -> DataFrame:
        """Recompute only the run dates affected by the late-arriving rows in ``late_df``.

        ``transactions`` must already include those rows. Returns the metrics before and after
        restatement for each affected date and currency.
        """
        late_counts_df = (
            filter_settled(late_df)
            .groupBy(*report_key())
            .agg(count("*").alias("late_rows"))
        )
        before_df = materialized(
            late_counts_df.join(self.figures("before"), MART_KEY, "left")
        )
        run_dates = {
            row.date_update
            for row in before_df.select("date_update").distinct().collect()
        }
        if run_dates:
            self.load_dates(transactions, rates, run_dates)
        account_cols = ["accounts_before", "accounts_after"]
        return (
            before_df.join(self.figures("after"), MART_KEY, "left")
            .fillna(0, account_cols)
            .select(
                *MART_KEY, "late_rows", "amount_before", "amount_after", *account_cols
            )
        )

    def figures(
        self, suffix: str, run_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Return ``amount_<suffix>`` and ``accounts_<suffix>`` per date and currency.

        If ``run_dates`` is provided, only those dates are included.
        """
        date_filter = (
            lit(True) if run_dates is None else col("date_update").isin(list(run_dates))
        )
        amount = col("amount_total")
        account_count = col("cnt_accounts_make_transactions")
        metric_cols = [
            amount.alias(f"amount_{suffix}"),
            account_count.alias(f"accounts_{suffix}"),
        ]
        return self.read_all().filter(date_filter).select(*MART_KEY, *metric_cols)

    def read_all(self) -> DataFrame:
        """Return the union of accepted and rejected rows, with an ``accepted`` flag."""
        accepted_df = self.accepted.read().withColumn("accepted", lit(True))
        rejected_df = (
            self.rejects.read().drop("reason").withColumn("accepted", lit(False))
        )
        return accepted_df.union(rejected_df)

    def _formula_for(self, should_replace: Callable[[date], bool]) -> dict:
        """Resolve the formula and persist any change. A change requires replacing every date."""
        snapshot = self._saved_formula
        current_formula = (
            snapshot.read().first().asDict() if snapshot.exists() else DEFAULT_FORMULA
        )
        formula = current_formula | self._chosen
        if formula != current_formula:
            if not all(map(should_replace, self.accepted.days() + self.rejects.days())):
                raise ValueError(
                    f"The mart follows {current_formula}. Load all dates to change that."
                )
            formula_cols = [lit(value).alias(name) for name, value in formula.items()]
            snapshot.replace(
                snapshot.read()
                .sparkSession.range(1, numPartitions=1)
                .select(*formula_cols)
            )
        return formula

    def _replace(
        self,
        transactions: DataFrame,
        rates: DataFrame,
        should_replace: Callable[[date], bool],
    ) -> None:
        metrics_df = daily_metrics(
            transactions, rates, **self._formula_for(should_replace)
        )
        reject_reason = first_matching_rule(
            {
                "no_amount": col("amount_total").isNull(),
                "bad_currency": col("currency_from") <= 0,
                "no_transactions": col("cnt_transactions") <= 0,
            }
        )
        num_partitions = shuffle_partitions(metrics_df.sparkSession)
        validated_df = metrics_df.withColumn("reason", reject_reason).repartition(
            num_partitions, "date_update"
        )
        write_all(
            validated_df,
            lambda: self.accepted.replace(
                validated_df.filter(col("reason").isNull()), should_replace
            ),
            lambda: self.rejects.replace(
                validated_df.filter(col("reason").isNotNull()), should_replace
            ),
        )
        if self._target:
            is_replaced = col("date_update").isin(
                list(filter(should_replace, self.accepted.days()))
            )
            self._target.upsert(self.accepted.read().filter(is_replaced), MART_KEY)


def filter_by_run_dates(transactions: DataFrame, first: date, last: date) -> DataFrame:
    """Select transactions for run dates ``first`` through ``last``; each covers the previous day.

    Predicates use the untransformed columns to allow index scans in a source database and
    partition pruning in a staging table.
    """
    first_day = first - timedelta(days=1)
    event_time = col("transaction_dt")
    if "data_day" in transactions.columns:
        return transactions.filter(
            (col("data_day") >= first_day) & (col("data_day") < last)
        )
    return transactions.filter(
        (event_time >= time_literal(first_day)) & (event_time < time_literal(last))
    )
