"""Compute the four transaction metrics in the base currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_sub,
    lit,
    struct,
    try_multiply,
    weekday,
    when,
)

from martline.functions.aggregates import total
from martline.operators.joins import look_up

BASE_CURRENCY = 420

# Settled statuses: a payment and its reversal. Amounts are stored unsigned for both.
PAID, RETURNED = "done", "chargeback"

METRICS = (
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
)

# Operation IDs are not unique, so the composite key also includes both account numbers.
OPERATION_KEY = ("operation_id", "account_number_from", "account_number_to")

RATE_KEY = ["transaction_day", "currency_code"]
# Decades of daily rates for every currency fit in executor memory.
MAX_BROADCAST_RATES = 2_000_000


def filter_settled(transactions: DataFrame) -> DataFrame:
    """Keep valid settled rows and add ``transaction_day``. Senders <= 0 are test accounts."""
    return transactions.filter(
        col("status").isin(PAID, RETURNED)
        & (col("account_number_from") > 0)
        & col("currency_code").isNotNull()
        & col("transaction_dt").isNotNull()
    ).withColumn("transaction_day", col("transaction_dt").cast("date"))


def base_rates(rates: DataFrame, base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Return every published ``rate`` to the base currency, with its effective date."""
    return rates.filter(col("currency_code_with") == base_currency).select(
        col("date_update").cast("date").alias("transaction_day"),
        "currency_code",
        col("date_update").alias("published_at"),
        col("currency_with_div").alias("rate"),
    )


def all_rates_per_day(
    rates: DataFrame, base_currency: int = BASE_CURRENCY
) -> DataFrame:
    """Sum rates per day and currency, so a transaction's amount counts once per rate row."""
    rate = col("rate")
    exact_sum = when(
        count(_to_exact_decimal(rate)) == count(rate), F.sum(_to_exact_decimal(rate))
    )
    return (
        base_rates(rates, base_currency)
        .groupBy(*RATE_KEY)
        .agg(
            exact_sum.alias("rate"),
            F.sum(rate.cast("double")).alias("float_rate"),
            count("*").alias("rate_rows"),
        )
    )


def latest_rate_per_day(
    rates: DataFrame, base_currency: int = BASE_CURRENCY
) -> DataFrame:
    """Return the latest non-null rate per day and currency, breaking ties by highest rate."""
    latest_rate = F.max(struct("published_at", "rate"))["rate"]
    return (
        base_rates(rates, base_currency)
        .filter(col("rate").isNotNull())
        .groupBy(*RATE_KEY)
        .agg(
            _to_exact_decimal(latest_rate).alias("rate"),
            latest_rate.cast("double").alias("float_rate"),
        )
        .withColumn("rate_rows", lit(1))
    )


def _to_exact_decimal(rate: Column) -> Column:
    """Cast a rate to decimal so that totals do not depend on summation order.

    Returns null on overflow or precision loss, in which case ``float_rate`` is used instead.
    """
    decimal_rate = rate.try_cast("decimal(18,6)")
    return when(decimal_rate == rate, decimal_rate)


def signed_amount() -> Column:
    """Return the amount, negated for chargebacks, as a decimal to avoid overflow in sums."""
    amount = col("amount").cast("decimal(19,0)")
    return when(col("status") == RETURNED, -amount).otherwise(amount)


def convert_to_base_currency(
    amount: Column, base_currency: int = BASE_CURRENCY
) -> Column:
    """Convert an amount at the joined daily rate. Returns null if a required rate is missing."""
    unconverted = (amount * coalesce("rate_rows", lit(1))).cast("decimal(38,6)")
    converted = try_multiply(amount, "rate").try_cast("decimal(38,6)")
    return when(col("currency_code") == base_currency, unconverted).otherwise(converted)


def _convert_amount_parts(amount: Column, base_currency: int) -> tuple[Column, Column]:
    """Return the converted decimal amount and a double fallback, set only where it is null."""
    decimal_amount = convert_to_base_currency(amount, base_currency)
    return decimal_amount, when(
        decimal_amount.isNull(), amount.cast("double") * col("float_rate")
    )


def _combine_amount_parts(decimal_amount: Column, float_amount: Column) -> Column:
    return coalesce(
        decimal_amount.cast("double") + float_amount,
        decimal_amount.cast("double"),
        float_amount,
    )


def concat_operation_key() -> Column:
    """Concatenate the operation key columns without a separator, as in the published metrics."""
    return concat(*(col(name).cast("string") for name in OPERATION_KEY))


def _distinct_counts(*operation_key: Column | str) -> list[Column]:
    return [
        count_distinct(*operation_key).alias("cnt_transactions"),
        count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
    ]


def _finalize_metrics(
    aggregated_df: DataFrame, amount_total: Column, *keys: Column | str
) -> DataFrame:
    avg_per_account = col("cnt_transactions") / col("cnt_accounts_make_transactions")
    derived_cols = {
        "amount_total": amount_total.cast("double"),
        "avg_transactions_per_account": avg_per_account,
    }
    return aggregated_df.withColumns(derived_cols).select(*keys, *METRICS)


def report_key() -> list[Column]:
    """Return the report key columns: run date (the day after the transaction) and currency."""
    run_date = date_add("transaction_day", 1)
    return [run_date.alias("date_update"), col("currency_code").alias("currency_from")]


def daily_metrics(
    transactions: DataFrame,
    rates: DataFrame,
    corrected: bool = False,
    base_currency: int = BASE_CURRENCY,
) -> DataFrame:
    """Compute the four metrics per ``date_update`` and ``currency_from``.

    The default matches the published metrics: amounts count once per rate row for the day, and
    transactions are identified by a concatenated key. ``corrected`` uses one rate per day and a
    composite key. Rates are joined after aggregating to one row per day and currency.
    """
    operation_key = OPERATION_KEY if corrected else [concat_operation_key()]
    daily_rates_df = (latest_rate_per_day if corrected else all_rates_per_day)(
        rates, base_currency
    )
    totals_df = (
        filter_settled(transactions)
        .groupBy(*RATE_KEY)
        .agg(F.sum(signed_amount()).alias("amount"), *_distinct_counts(*operation_key))
    )
    return convert_daily_totals(totals_df, daily_rates_df, base_currency)


def convert_daily_totals(
    totals_df: DataFrame, daily_rates_df: DataFrame, base_currency: int = BASE_CURRENCY
) -> DataFrame:
    """Build metrics from the unconverted ``amount`` and distinct counts per day and currency."""
    joined_df = totals_df.join(daily_rates_df, RATE_KEY, "left")
    return _finalize_metrics(
        joined_df,
        _combine_amount_parts(*_convert_amount_parts(col("amount"), base_currency)),
        *report_key(),
    )


def weekly_metrics(
    transactions: DataFrame, rates: DataFrame, base_currency: int = BASE_CURRENCY
) -> DataFrame:
    """Compute the four metrics per week (starting Monday) and currency, plus an ``all`` rollup.

    Amounts are summed from daily totals. Distinct counts are not additive, so they are computed
    from the transaction rows.
    """
    week_cols = {"week_start": date_sub("transaction_day", weekday("transaction_day"))}
    group_cols = ["week_start", "currency"]

    def aggregate_by_week(df: DataFrame, *aggregates: Column) -> DataFrame:
        keyed_df = df.withColumns(
            {**week_cols, "currency": col("currency_code").cast("string")}
        )
        grouped = keyed_df.groupingSets([group_cols, ["week_start"]], *group_cols)
        return grouped.agg(*aggregates).fillna({"currency": "all"})

    settled_df = filter_settled(transactions)
    daily_amounts_df = (
        settled_df.groupBy(*RATE_KEY)
        .agg(F.sum(signed_amount()).alias("amount"))
        .join(all_rates_per_day(rates, base_currency), RATE_KEY, "left")
    )
    sums = map(F.sum, _convert_amount_parts(col("amount"), base_currency))
    amounts_df = aggregate_by_week(
        daily_amounts_df, _combine_amount_parts(*sums).alias("amount")
    )
    counts_df = aggregate_by_week(settled_df, *_distinct_counts(concat_operation_key()))
    return _finalize_metrics(
        counts_df.join(amounts_df, group_cols), col("amount"), *group_cols
    )


def convert_transactions(
    transactions: DataFrame, rates: DataFrame, base_currency: int = BASE_CURRENCY
) -> DataFrame:
    """Join settled transactions to every rate for their day and add a signed ``base_amount``."""
    base_rates_df = base_rates(rates, base_currency).drop("published_at")
    joined_df = look_up(
        filter_settled(transactions),
        base_rates_df,
        RATE_KEY,
        "left",
        broadcast_rows=MAX_BROADCAST_RATES,
    )
    return joined_df.withColumn("rate_rows", lit(1)).select(
        *OPERATION_KEY,
        "currency_code",
        "status",
        "amount",
        "transaction_dt",
        "rate",
        convert_to_base_currency(signed_amount(), base_currency).alias("base_amount"),
    )


def find_rate_gaps(
    transactions: DataFrame, rates: DataFrame, base_currency: int = BASE_CURRENCY
) -> DataFrame:
    """Find days and currencies that need a rate but have none (``missing``) or ``multiple``."""
    base_rates_df = base_rates(rates, base_currency)
    rate_counts_df = base_rates_df.groupBy(*RATE_KEY).agg(
        count("rate").alias("rate_rows")
    )
    return (
        filter_settled(transactions)
        .filter(col("currency_code") != base_currency)
        .groupBy(*RATE_KEY)
        .agg(
            count("*").alias("affected_rows"), total("amount").alias("affected_amount")
        )
        .join(rate_counts_df, RATE_KEY, "left")
        .fillna({"rate_rows": 0})
        .filter(col("rate_rows") != 1)
        .withColumn(
            "problem", when(col("rate_rows") == 0, "missing").otherwise("multiple")
        )
        .select(*RATE_KEY, "problem", "rate_rows", "affected_rows", "affected_amount")
    )
