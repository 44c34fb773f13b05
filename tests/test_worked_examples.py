"""Small synthetic test cases with hand-calculated expected results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from martline.banking import metrics
from martline.banking import queries as banking
from martline.banking.feeds import RATES, TRANSACTIONS
from martline.banking.mart import FIRST_RUN_DATE, MetricsMart
from martline.banking.staging import StagingArea
from martline.operators import batching, differences
from martline.orders import queries as orders
from martline.plans import bank_flow
from martline.sources.dataset import Dataset
from martline.vault import queries as vault
from tests.awkward_tables import OPERATION_IDS, write_empty_tables, write_table
from tests.support import (
    to_multiset,
    max_partition_fraction,
    run_with_restarts,
    stop_after,
    list_parquet_files,
)

DAY = datetime(2022, 10, 5)
RUN_DATE = date(2022, 10, 6)


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes the specified tables into an initially empty dataset."""
    data_dir = write_empty_tables(tmp_path)

    def write_dataset(**tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return Dataset(spark, data_dir)

    return write_dataset


def make_payment(amount, currency=430, time=DAY, status="done", sender=1):
    values = [
        OPERATION_IDS[sender],
        sender,
        9,
        currency,
        "Utopia",
        status,
        "transfer",
        amount,
        time,
    ]
    return {**dict(zip(TRANSACTIONS.columns, values)), "arrived_at": time}


def make_rate(rate, currency=430, time=DAY):
    return dict(zip(RATES.columns, [time, currency, 420, Decimal(rate)]))


def get_bank_sources(dataset):
    return dataset.table("currency_rates"), dataset.table("bank_transactions")


def test_two_daily_rates_double_count_amounts_and_chargebacks_are_subtracted(
    spark, given
):
    dataset = given(
        bank_transactions=[
            make_payment(100),
            make_payment(30, status="chargeback"),
            make_payment(5, sender=2),
        ],
        currency_rates=[make_rate("2"), make_rate("3", time=DAY + timedelta(hours=9))],
    )
    published_df = banking.global_metrics_backfill(spark, dataset.folder)
    assert to_multiset(published_df) == to_multiset(
        [(RUN_DATE, 430, (100 - 30 + 5) * (2 + 3), 2, 1.0, 2)]
    )
    assert (
        banking.global_metrics_latest_rate(spark, dataset.folder).first().amount_total
        == 75 * 3
    )


@pytest.mark.parametrize("corrected", [False, True])
def test_daily_metrics_handle_extreme_exchange_rates(spark, given, corrected):
    rates = {430: 1e12, 440: 1e-13, 450: 0.1}
    payments_df = given(
        bank_transactions=[make_payment(3, currency) for currency in rates]
    ).read("bank_transactions")
    rates_df = spark.createDataFrame(
        [(DAY, currency, 420, rates[currency]) for currency in rates], RATES.schema
    )
    totals_df = metrics.daily_metrics(payments_df, rates_df, corrected)[
        "currency_from", "amount_total"
    ]
    assert dict(totals_df.collect()) == {430: 3e12, 440: 3 * 1e-13, 450: 0.3}


def test_late_row_repair_preserves_formula_and_restatements_across_restarts(
    spark, given, warehouse
):
    noon = DAY + timedelta(hours=12)
    payments = [make_payment(100, time=noon), make_payment(7, 440)]
    rates = [make_rate("2"), make_rate("3", time=noon)]
    sources = get_bank_sources(given(bank_transactions=payments, currency_rates=rates))
    staging = StagingArea(spark, warehouse)
    staging.catch_up(*sources)
    bank_flow.load_run_dates(
        staging, MetricsMart(spark, warehouse, corrected=True), FIRST_RUN_DATE
    )
    with pytest.raises(ValueError, match="all dates"):
        bank_flow.load_run_dates(
            staging, MetricsMart(spark, warehouse, False), date(2022, 11, 1)
        )

    given(
        bank_transactions=[*payments, make_payment(1)],
        currency_rates=[*rates, make_rate("10", 440)],
    )
    run_with_restarts(
        lambda: bank_flow.repair_late_rows(*sources, warehouse), 2, 2, 1, 1, 1, 2
    )
    restatements_df = bank_flow.restatements_table(spark, warehouse).read()
    changes_df = restatements_df.select(
        "currency_from", "amount_before", "amount_after"
    )
    assert to_multiset(changes_df) == to_multiset([(430, 300, 303), (440, None, 70)])
    metrics_df = MetricsMart(spark, warehouse).read_all()
    assert to_multiset(metrics_df.select("amount_total", "accepted")) == to_multiset(
        [(303, True), (70, True)]
    )


def test_resume_bank_flow_returns_same_report_on_rerun(spark, given, warehouse):
    payments = [
        make_payment(1, 420, DAY - timedelta(days=1)),
        make_payment(7),
        make_payment(2, 440),
    ]
    sources = get_bank_sources(
        given(bank_transactions=payments, currency_rates=[make_rate("2")])
    )
    bank_flow.run_bank_flow(*sources, warehouse)
    unaffected_files = list_parquet_files(
        f"{warehouse}/global_metrics/date_update={DAY.date()}"
    )

    new_payment = make_payment(3, time=DAY + timedelta(hours=1))
    given(
        bank_transactions=[*payments, new_payment],
        currency_rates=[make_rate("2"), make_rate("5", 440)],
    )
    with stop_after(8):
        bank_flow.resume_bank_flow(*sources, warehouse)
    expected = [
        (DAY.date(), 420, 1, 1),
        (RUN_DATE, 430, 14, 20),
        (RUN_DATE, 440, None, 10),
    ]
    for _ in range(2):
        assert to_multiset(
            bank_flow.resume_bank_flow(*sources, warehouse)
        ) == to_multiset(expected)
    assert unaffected_files and unaffected_files <= list_parquet_files(warehouse)


def test_incremental_loads_keep_tied_timestamps_together_and_compute_one_histogram(
    spark, given, warehouse
):
    timestamps = [DAY + timedelta(hours=hours) for hours in (0, 1, 1, 1, 2, 3, 4)]
    _, source = get_bank_sources(
        given(bank_transactions=[make_payment(1, time=ts) for ts in timestamps])
    )
    staging = StagingArea(spark, warehouse)
    with mock.patch.object(
        batching, "_histogram", wraps=batching._histogram
    ) as histogram_spy:
        staging.load_backlog(TRANSACTIONS, source, limit=2)
    staged_table = staging.staged(TRANSACTIONS)
    assert [
        staged_table.read([load_id]).count() for load_id in staged_table.loads()
    ] == [4, 2, 1]
    assert histogram_spy.call_count == 1


def test_compaction_merges_by_age_and_skips_compacted_periods(spark, given, warehouse):
    staging = StagingArea(spark, warehouse)
    amounts = count()
    staged_table = staging.staged(TRANSACTIONS)

    def stage_payments(load_id, *days):
        timestamps = [datetime.fromisoformat(day) for day in days]
        rows = [
            make_payment(next(amounts), time=ts, sender=n)
            for n in (2, 1)
            for ts in timestamps
        ]
        _, source = get_bank_sources(given(bank_transactions=rows))
        staging.load_rows(TRANSACTIONS, source.read(), load_id)

    stage_payments("first", "2021-12-31", "2022-10-31", "2022-11-01")
    stage_payments("second", "2021-01-01", "2022-10-01", "2022-11-02")
    expected_rows = to_multiset(staged_table.read())
    with stop_after(0):
        staged_table.compact(date(2023, 1, 15))
    assert to_multiset(staged_table.read()) == expected_rows
    staged_table.compact(date(2023, 1, 15))
    periods = [f"{period.grain} {period.start}" for period in staged_table.periods()]
    assert periods == [
        "year 2021-01-01",
        "month 2022-10-01",
        "day 2022-11-01",
        "day 2022-11-02",
    ]
    stage_payments("first", "2021-12-31")
    assert to_multiset(staged_table.read()) == expected_rows

    stage_payments("third", "2022-10-15")
    assert staging.staged_since(TRANSACTIONS, date(2022, 10, 15)).count() == 8
    expected_rows = to_multiset(staged_table.read())
    staged_table.compact(date(2022, 11, 3))
    assert [period.compaction for period in staged_table.periods()] == [1, 2, 1, 1]
    assert (
        to_multiset(staged_table.read()) == expected_rows
        and len(staged_table.superseded()) == 4
    )
    for file in staged_table.read().inputFiles():
        arrow_table = pq.ParquetFile(file.removeprefix("file://")).read(
            TRANSACTIONS.order
        )
        assert arrow_table == arrow_table.sort_by(
            [(name, "ascending") for name in TRANSACTIONS.order]
        )


def test_diff_finds_mismatched_days_and_spreads_replicated_rows_across_partitions(
    spark, as_if_large
):
    schema = "day date, a int, b int"
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    source_rows = [
        (days[0], 1, 1),
        (days[1], 1, None),
        (days[2], 1, None),
        (days[2], 1, None),
    ]
    target_rows = [(days[0], 1, 1), (days[1], None, 1), (days[2], 1, None)]
    tables = [
        spark.createDataFrame(rows, schema) for rows in (source_rows, target_rows)
    ]
    assert differences.find_mismatched_days(*tables, col("day")) == days[1:]
    assert to_multiset(differences.find_missing_rows(*tables)) == to_multiset(
        source_rows[1:3]
    )
    replicated_df = differences.replicate_rows(
        spark.sql("SELECT 1 AS id, 2000001L AS n"), "n"
    )
    assert (
        replicated_df.count() == 2_000_001
        and max_partition_fraction(replicated_df) < 0.4
    )


def test_rejected_csv_line_reports_leftmost_validation_error(spark, given):
    errors_by_line = {
        "no uuid,x": ("field_count", None),
        "no uuid,x,,420,a,done,t,1,2022-10-05 00:00:00": ("bad_value", "operation_id"),
        f"{OPERATION_IDS[0]},1,,x,a,done,t,1,never": ("missing", "account_number_to"),
        f"{OPERATION_IDS[0]},1,2,420,{'я' * 26},done,t,1.5,": ("too_long", "country"),
    }
    rows = [
        dict(line_id=n, dest_table="transactions", csv_line=line)
        for n, line in enumerate(errors_by_line)
    ]
    rejected_df = banking.transactions_csv_rejects(
        spark, given(staging_csv_lines=rows).folder
    )
    assert {
        row.csv_line: (row.reason, row.bad_column) for row in rejected_df.collect()
    } == errors_by_line


def test_order_item_uses_first_matching_menu_entry(spark, given):
    menu = [
        {"_id": item_id, "name": name, "category": "c"}
        for item_id, name in ("ax", "by", "bz")
    ]
    payload = {
        "user": {"id": "u"},
        "restaurant": {"id": "r"},
        "order_items": [{"id": "b"}],
    }
    message = json.dumps({"object_id": 1, "payload": payload})
    dataset = given(
        order_messages=[{"msg_seq": 1, "msg_ts": DAY, "msg_value": message}],
        user_documents=[{"user_id": "u"}],
        restaurant_documents=[{"restaurant_id": "r", "menu": menu}],
    )
    assert (
        orders.order_staging_stream(spark, dataset.folder).first().products[0].name
        == "y"
    )


def test_order_line_joined_by_name_counts_toward_all_matching_products(spark, given):
    lines = [("p1", "Tea", 2), ("p2", "Tea", 3), ("p3", "Pie", 10)]
    products = [
        dict(id=product_id, name=name, quantity=qty, category="c")
        for product_id, name, qty in lines
    ]
    payload = {
        "id": 1,
        "user": {"id": "u"},
        "restaurant": {"id": "r"},
        "products": products,
    }
    dataset = given(
        enriched_order_messages=[{"msg_seq": 1, "msg_ts": DAY, "payload": payload}]
    )
    counters_df = vault.vault_product_counters(spark, dataset.folder).select(
        "product_id", "order_cnt"
    )
    assert dict(counters_df.collect()) == {"p1": 5, "p2": 5, "p3": 10}
