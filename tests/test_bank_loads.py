"""Staging and the metrics mart, through stops, repeats and late rows."""

import csv
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martline.banking import sql, streams
from martline.banking.feeds import RATES, TRANSACTIONS
from martline.banking.marks import SettingsTable
from martline.banking.mart import MetricsMart
from martline.banking.staging import StagingArea, export_csv, read_csv_lines
from martline.plans.bank_flow import repair_late_rows, restatements_table, run_bank_flow
from martline.plans.sql import MART_OF_STAGED_ROWS
from martline.schemas import SOURCE_TABLES
from martline.sources.tables import ParquetTable
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_matches_sql,
    to_multiset,
    run_with_restarts,
    make_shuffled_topic,
    list_parquet_files,
)


@pytest.fixture
def rates(awkward):
    return awkward.table("currency_rates")


@pytest.fixture
def transactions(awkward):
    return awkward.table("bank_transactions")


@pytest.fixture
def growing_source(spark, transactions, tmp_path):
    """A transactions table, and a function that lets the rows meeting a condition arrive in it."""
    path = str(tmp_path / "source")

    def arrive(condition):
        transactions.read().filter(condition).write.mode("append").parquet(path)

    return ParquetTable(spark, path, SOURCE_TABLES["bank_transactions"]), arrive


def assert_transactions_loaded_exactly_once(staging, folder):
    taken = staging.taken(TRANSACTIONS, "operation_id", "amount")
    assert_matches_sql(taken, sql.LOADABLE_TRANSACTIONS, folder)


def assert_partitioned_by_day_and_sorted(warehouse):
    for file in list_parquet_files(f"{warehouse}/staging/transactions"):
        rows = pq.ParquetFile(file).read(TRANSACTIONS.order)
        assert rows == rows.sort_by(
            [(name, "ascending") for name in TRANSACTIONS.order]
        )
        assert {f"data_day={time.date()}" for time in rows[0].to_pylist()} == {
            file.parent.name
        }


def test_catching_up_survives_stops_and_changed_limits(
    awkward, rates, transactions, warehouse
):
    limits = iter([(30, 100), (10, 250), (60, 300)])

    def catch_up():
        StagingArea(awkward.spark, warehouse).catch_up(
            rates, transactions, *next(limits)
        )

    run_with_restarts(catch_up, 5, 6)
    staging = StagingArea(awkward.spark, warehouse)
    assert_transactions_loaded_exactly_once(staging, awkward.folder)
    assert len(staging.staged(TRANSACTIONS).loads()) > 2
    newest_rate = rates.read().agg(F.max("date_update")).first()[0]
    assert staging.settings.mark(RATES.workflow_key) == newest_rate
    assert_partitioned_by_day_and_sorted(warehouse)


def test_a_source_that_needs_no_shuffle_is_staged_alike(
    awkward, transactions, warehouse
):
    staging = StagingArea(awkward.spark, warehouse)
    with mock.patch.multiple(
        "martline.banking.staging", MIN_ROWS_PER_FILE=1, packed_by_day=None
    ):
        staging.load_backlog(TRANSACTIONS, transactions)
    assert_transactions_loaded_exactly_once(staging, awkward.folder)
    assert_partitioned_by_day_and_sorted(warehouse)


def test_a_run_without_new_rows_writes_nothing(spark, empty_tables, warehouse):
    schema = SOURCE_TABLES["currency_rates"]
    source = ParquetTable(spark, f"{empty_tables}/currency_rates.parquet", schema)
    assert StagingArea(spark, warehouse).load_increment(RATES, source) is None
    assert not Path(warehouse).exists()


def test_rates_can_be_held_to_a_range(spark, rates, warehouse):
    staging = StagingArea(spark, warehouse)
    staging.load_backlog(RATES.bounded("currency_with_div", 0.01, 2.0), rates, limit=60)
    rejects = staging.rejects(RATES).read().filter("reason = 'out_of_range'")
    assert set(
        to_multiset(staging.staged(RATES).read().select("currency_with_div"))
    ) == {
        (1.234567,),
        (None,),
    }
    assert set(to_multiset(rejects.select("currency_with_div"))) == {
        (0.0,),
        (0.000001,),
        (999999.999999,),
    }


def test_a_mark_keeps_its_precision_and_its_row_keeps_its_id(spark, warehouse):
    SettingsTable(spark, warehouse).save({"loader": datetime(2022, 10, 1)})
    first = SettingsTable(spark, warehouse).read().first()
    assert first.workflow_settings == '{"last_loaded_id":"2022-10-01 00:00:00.000000"}'

    mark = datetime(2022, 10, 2, 2, 30, 0, 1)
    SettingsTable(spark, warehouse).save({"loader": mark})
    reopened = SettingsTable(spark, warehouse)
    assert reopened.mark("loader") == mark
    assert [row.id for row in reopened.read().collect()] == [first.id]


def test_exported_csv_files_load_back_unchanged(
    spark, transactions, tmp_path, warehouse
):
    valid = transactions.read().dropna().filter("length(operation_id) = 36")
    plain = valid.filter("country = 'Utopia' AND transaction_type = 'transfer'")
    export_csv(plain, TRANSACTIONS, str(tmp_path / "csv"))
    staging = StagingArea(spark, warehouse)
    for _ in range(2):
        staging.load_csv(
            TRANSACTIONS, read_csv_lines(spark, str(tmp_path / "csv")), "delivery"
        )

    expected = to_multiset(
        TRANSACTIONS.at_stored_precision(plain).select(*TRANSACTIONS.columns)
    )
    assert (
        to_multiset(staging.staged(TRANSACTIONS).read().select(*TRANSACTIONS.columns))
        == expected
    )
    assert expected and staging.rejects(TRANSACTIONS).read().isEmpty()


def test_a_csv_reader_gets_awkward_text_back_from_the_export(transactions, tmp_path):
    export_csv(transactions.read(), TRANSACTIONS, str(tmp_path / "csv"))
    countries = []
    for file in (tmp_path / "csv").glob("part-*"):
        with file.open(newline="", encoding="utf-8") as lines:
            countries += [[row[4]] for row in csv.reader(lines)]
    assert to_multiset(countries) == to_multiset(
        transactions.read().select("country").fillna("")
    )


def test_loading_dates_in_any_order_equals_one_backfill(
    awkward, rates, transactions, warehouse
):
    mart = MetricsMart(awkward.spark, warehouse)

    def load(first, last):
        mart.load(transactions.read(), rates.read(), first, last)

    load(date(2022, 10, 4), date.max)
    untouched = list_parquet_files(warehouse)
    run_with_restarts(lambda: load(date(2022, 10, 2), date(2022, 10, 3)), 1, 2)
    load(date(2022, 10, 3), date(2022, 10, 3))

    assert_matches_sql(mart.accepted.read(), sql.BACKFILLED_MART, awkward.folder)
    all_groups = f"FROM ({sql.DAILY_METRICS}) WHERE date_update >= '2022-10-02'"
    assert_matches_sql(mart.read_all().drop("accepted"), all_groups, awkward.folder)
    assert untouched <= list_parquet_files(warehouse)


def test_any_currency_can_be_the_base_currency(awkward, rates, transactions, warehouse):
    def renumbered(rows, *columns):
        return rows.replace(420, 840, list(columns))

    mart = MetricsMart(awkward.spark, warehouse, corrected=True, base_currency=840)
    mart.load(
        renumbered(transactions.read(), "currency_code"),
        renumbered(rates.read(), "currency_code", "currency_code_with"),
        first=date(1960, 1, 1),
    )
    groups = mart.read_all().drop("accepted").replace(840, 420, "currency_from")
    assert_matches_sql(groups, sql.CORRECTED_METRICS, awkward.folder)


def test_the_flow_resumes_and_computes_only_new_dates(
    awkward, rates, growing_source, warehouse
):
    source, arrive = growing_source
    arrive("transaction_dt < '2022-10-03 01:00'")
    run_with_restarts(lambda: run_bank_flow(rates, source, warehouse), 6, 4)
    first_date = list_parquet_files(
        f"{warehouse}/global_metrics/date_update=2022-10-02"
    )
    arrive("transaction_dt >= '2022-10-03 01:00'")
    mart = run_bank_flow(rates, source, warehouse)
    assert_matches_sql(mart.accepted.read(), MART_OF_STAGED_ROWS, awkward.folder)

    files = list_parquet_files(warehouse)
    assert first_date and first_date <= files
    run_bank_flow(rates, source, warehouse)
    assert list_parquet_files(warehouse) == files


def test_late_rows_are_picked_up_once_and_restated(
    awkward, rates, growing_source, warehouse
):
    spark, (source, arrive) = awkward.spark, growing_source
    arrive("arrived_at < transaction_dt + INTERVAL 1 HOUR")
    mart = run_bank_flow(rates, source, warehouse)
    arrive("arrived_at >= transaction_dt + INTERVAL 1 HOUR")

    run_with_restarts(
        lambda: repair_late_rows(rates, source, warehouse, date(2022, 9, 1)), 2
    )
    assert repair_late_rows(rates, source, warehouse).isEmpty()
    assert not restatements_table(spark, warehouse).read().isEmpty()
    assert_transactions_loaded_exactly_once(
        StagingArea(spark, warehouse), awkward.folder
    )
    assert_matches_sql(mart.accepted.read(), MART_OF_STAGED_ROWS, awkward.folder)


def test_live_metrics_take_rows_in_any_order(
    spark, awkward, rates, tmp_path, warehouse
):
    source = make_shuffled_topic(awkward, "bank_transactions", tmp_path)

    def stream():
        streams.start_live_metrics(
            source, rates, warehouse, ONE_FILE_PER_BATCH
        ).awaitTermination()

    run_with_restarts(stream, 0, 4)
    metrics = streams.live_metrics_table(spark, warehouse).read()
    assert_matches_sql(metrics, sql.DAILY_METRICS, awkward.folder)


def test_operations_take_status_rows_in_any_order(spark, awkward, tmp_path, warehouse):
    source = make_shuffled_topic(awkward, "bank_transactions", tmp_path)

    def stream():
        streams.start_operation_tracking(
            source, warehouse, ONE_FILE_PER_BATCH
        ).awaitTermination()

    run_with_restarts(stream, 2)
    operations = streams.operations_table(spark, warehouse).read()
    assert_matches_sql(operations, sql.CURRENT_OPERATIONS, awkward.folder)
