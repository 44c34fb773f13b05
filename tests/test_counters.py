"""Tests for the counter marts across multiple batches, crashes and reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from martline.counters import service, sql
from martline.counters.daily import change_log, merge_by_day, rebuild
from martline.counters.marts import (
    CATEGORY_MART,
    ENTRY_ORDER,
    PRODUCT_MART,
    decode_keyed,
    order_entries,
)
from martline.sinks.keyed import KeyedTable
from martline.sources.topics import FolderTopic
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_matches_sql,
    to_multiset,
    run_with_restarts,
    make_shuffled_topic,
)


@pytest.fixture
def source(awkward, tmp_path):
    return make_shuffled_topic(awkward, "keyed_order_messages", tmp_path)


@pytest.fixture
def entries(awkward):
    return order_entries(decode_keyed(awkward.read("keyed_order_messages")))


@pytest.fixture
def stored(spark, warehouse):
    return lambda mart: mart.read(spark, warehouse).drop(*ENTRY_ORDER)


def test_each_message_is_counted_exactly_once(awkward, source, stored, warehouse):
    def run_service():
        service.start_counter_service(
            source, warehouse, ONE_FILE_PER_BATCH
        ).awaitTermination()

    run_with_restarts(run_service, 2, 4)
    assert_matches_sql(stored(PRODUCT_MART), sql.PRODUCT_COUNTERS, awkward.folder)
    assert_matches_sql(stored(CATEGORY_MART), sql.CATEGORY_COUNTERS, awkward.folder)


@pytest.mark.usefixtures("as_if_large")
def test_counts_latest_order_version_regardless_of_batch_order(
    spark, awkward, source, warehouse
):
    def run_service():
        service.start_once_per_order_service(
            source, warehouse, ONE_FILE_PER_BATCH
        ).awaitTermination()

    run_with_restarts(run_service, 3, 2)
    totals = service.order_totals(spark, warehouse)
    assert_matches_sql(totals, sql.ONCE_PER_ORDER_TOTALS, awkward.folder)


def test_daily_merge_resumes_from_stored_counters(
    spark, awkward, entries, stored, warehouse
):
    merge_by_day(
        entries.filter(col("msg_ts") < date(2023, 12, 5)), CATEGORY_MART, warehouse
    )
    run_with_restarts(lambda: merge_by_day(entries, CATEGORY_MART, warehouse), 1, 3, 2)
    merge_by_day(entries, CATEGORY_MART, warehouse)

    changes = change_log(spark, warehouse, CATEGORY_MART)
    assert_matches_sql(changes, sql.DAILY_CATEGORY_CHANGES, awkward.folder)
    assert_matches_sql(stored(CATEGORY_MART), sql.CATEGORY_COUNTERS, awkward.folder)


def test_rebuild_overwrites_existing_mart_rows(
    spark, awkward, entries, stored, warehouse
):
    table = PRODUCT_MART.table(spark, warehouse)
    increments = PRODUCT_MART.additions(entries)
    table.merge(increments.withColumn("user_id", lit("stray")), "mistake")
    table.replace(increments)
    table.replace(increments)
    assert_matches_sql(stored(PRODUCT_MART), sql.PRODUCT_COUNTERS, awkward.folder)


@pytest.mark.parametrize("begin", [merge_by_day, rebuild])
def test_daily_merge_adds_only_unprocessed_entries(
    awkward, entries, stored, warehouse, begin
):
    merge_by_day(entries.filter("msg_seq % 5 = 0"), CATEGORY_MART, warehouse)
    begin(entries.filter("msg_seq % 3 = 0"), CATEGORY_MART, warehouse)
    merge_by_day(entries, CATEGORY_MART, warehouse)
    assert_matches_sql(stored(CATEGORY_MART), sql.CATEGORY_COUNTERS, awkward.folder)


def test_mart_remains_readable_after_counter_overflow(spark, stored, warehouse):
    schema = "user_id string, product_id string, product_name string, quantity long, msg_seq long"
    for batch_id, quantity in enumerate([2**63 - 1, 5]):
        rows = [("u", "huge", "", quantity, batch_id), ("u", "usual", "", 1, batch_id)]
        entries = spark.createDataFrame(rows, schema).withColumn("line_no", lit(1))
        PRODUCT_MART.table(spark, warehouse).merge(
            PRODUCT_MART.additions(entries), str(batch_id)
        )
    assert to_multiset(stored(PRODUCT_MART)) == to_multiset(
        [("u", "huge", "", None), ("u", "usual", "", 2)]
    )
    assert to_multiset(
        PRODUCT_MART.overflowing(spark, warehouse).select("order_cnt")
    ) == {(2**63 + 4,): 1}


def test_batch_prunes_stored_data_before_its_oldest_order(
    spark, warehouse, monkeypatch
):
    original_read_for = KeyedTable.read_for
    row_counts = []

    def spy_read_for(*args, **kwargs):
        df = original_read_for(*args, **kwargs)
        row_counts.append(df.count() if df.inputFiles() else None)
        return df

    monkeypatch.setattr(KeyedTable, "read_for", spy_read_for)
    topic = FolderTopic(spark, f"{warehouse}/topic")
    for batch_id, id_range in enumerate(
        [(0, 5_000), (5_000, 5_010), (5_009, 5_020), (0, 1)]
    ):
        records = spark.range(*id_range, numPartitions=1).selectExpr(
            f"id + {batch_id} * 10000 AS msg_seq",
            "localtimestamp() AS msg_ts",
            "'' AS msg_key",
            "to_json(struct(struct(string(id) AS order_id) AS payload)) AS msg_value",
        )
        topic.publish(records, str(batch_id))
    service.start_once_per_order_service(
        topic, warehouse, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert row_counts == [None, None, 10, 5_020]
