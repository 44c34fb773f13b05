"""Test the vault service and the end-to-end order pipeline across batches and restarts."""

import uuid

import pytest
from pyspark.sql.functions import col, lit

from martline.counters.marts import PRODUCT_MART, decode_keyed, order_entries
from martline.operators.decoding import filter_valid_messages
from martline.plans.order_chain import OrderChain
from martline.plans.sql import CHAIN_MARTS
from martline.schemas import TOPIC_RECORD
from martline.sinks.quarantine import Quarantine
from martline.sources.topics import PRODUCER_BATCH, FolderTopic
from martline.streaming.receipts import start_deduplicating_consumer
from martline.vault import model, reports, sql
from martline.vault.fallback import add_missed_lines, marts_by_business_key
from martline.vault.messages import decode_enriched, product_lines
from martline.vault.service import start_vault_service
from martline.vault.store import Vault
from martline.vault.takeover import (
    DUMP_TABLES,
    VaultDump,
    get_rejected_table,
    migrate_vault,
    list_vault_rows,
)
from martline.vault.views import PRODUCT_COUNTER_TABLES
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_matches_sql,
    to_multiset,
    run_with_restarts,
    make_shuffled_topic,
)

REFERENCE_SQL_BY_TABLE = {
    model.H_USER: sql.USER_HUB,
    model.H_PRODUCT: sql.PRODUCT_HUB,
    model.H_CATEGORY: sql.CATEGORY_HUB,
    model.H_RESTAURANT: sql.RESTAURANT_HUB,
    model.H_ORDER: sql.ORDER_HUB,
    model.L_ORDER_PRODUCT: sql.ORDER_PRODUCT_LINK,
    model.L_ORDER_USER: sql.ORDER_USER_LINK,
    model.L_PRODUCT_RESTAURANT: sql.PRODUCT_RESTAURANT_LINK,
    model.L_PRODUCT_CATEGORY: sql.PRODUCT_CATEGORY_LINK,
    model.S_USER_NAMES: sql.USER_NAMES,
    model.S_PRODUCT_NAMES: sql.PRODUCT_NAMES,
    model.S_RESTAURANT_NAMES: sql.RESTAURANT_NAMES,
    model.S_ORDER_COST: sql.ORDER_COSTS,
    model.S_ORDER_STATUS: sql.ORDER_STATUSES,
}


class DuplicatingTopic(FolderTopic):
    """A topic that publishes every batch twice to simulate Kafka producer retries."""

    publishes_once = False

    def __init__(self, spark, path):
        super().__init__(spark, path, f"{TOPIC_RECORD}, {PRODUCER_BATCH} string")

    def publish(self, records, load):
        batch_df = records.withColumn(PRODUCER_BATCH, lit(load)).coalesce(1)
        for _ in range(2):
            super().publish(batch_df, f"copy-{uuid.uuid4().hex}")


def test_vault_tables_match_sql_across_batches_and_restarts(
    spark, awkward, tmp_path, warehouse
):
    source = make_shuffled_topic(awkward, "enriched_order_messages", tmp_path, files=2)
    output = FolderTopic(spark, f"{warehouse}/keyed")

    def run_service():
        start_vault_service(
            source, output, warehouse, ONE_FILE_PER_BATCH
        ).awaitTermination()

    run_with_restarts(run_service, 7, 9)
    vault = Vault(spark, warehouse)
    for table, reference_sql in REFERENCE_SQL_BY_TABLE.items():
        assert_matches_sql(vault.read(table), reference_sql, awkward.folder)
    published_df = output.read().selectExpr("msg_seq", "msg_value AS value")
    assert_matches_sql(published_df, sql.MESSAGES_WITH_KEYS, awkward.folder)

    quarantined_df = Quarantine(spark, warehouse, "vault").read()
    assert_matches_sql(
        quarantined_df.drop("raw_value"), sql.SKIPPED_MESSAGES, awkward.folder
    )
    replayed_df = decode_enriched(
        quarantined_df.selectExpr("msg_seq", "msg_ts", "raw_value AS msg_value")
    )
    assert to_multiset(replayed_df.select(*quarantined_df.columns)) == to_multiset(
        quarantined_df
    )


def test_replaying_messages_preserves_rows_and_keys(spark, awkward, warehouse):
    orders = filter_valid_messages(
        decode_enriched(awkward.read("enriched_order_messages"))
    )
    vault = Vault(
        spark, warehouse, [model.H_PRODUCT, model.S_PRODUCT_NAMES, model.L_ORDER_USER]
    )
    vault.load(orders, "first")
    vault.load(orders.filter("msg_seq < 1000"), "older-messages-again")
    for table in vault.stored:
        assert_matches_sql(
            vault.read(table), REFERENCE_SQL_BY_TABLE[table], awkward.folder
        )


def test_integrity_report_detects_missing_hub_rows(spark, awkward, warehouse):
    orders = filter_valid_messages(
        decode_enriched(awkward.read("enriched_order_messages"))
    )
    Vault(spark, warehouse, [model.H_USER]).load(
        orders.filter("user_id != 'u1'"), "partial"
    )
    Vault(spark, warehouse, [model.S_USER_NAMES]).load(
        orders.filter("user_id != 'u2'"), "partial"
    )

    report = reports.integrity_report(Vault(spark, warehouse)).filter(
        "vault_table = 's_user_names'"
    )
    user_count = orders.select("user_id").distinct().count()
    assert to_multiset(report) == to_multiset(
        [("s_user_names", "h_user", user_count - 1, 1, 1)]
    )


def test_order_chain_counts_exactly_once_despite_restarts_and_duplicate_batches(
    spark, awkward, warehouse
):
    chain = OrderChain(
        raw_orders=awkward.topic("order_messages"),
        users=awkward.table("user_documents"),
        restaurants=awkward.table("restaurant_documents"),
        enriched_orders=DuplicatingTopic(spark, f"{warehouse}/enriched").create(),
        keyed_orders=DuplicatingTopic(spark, f"{warehouse}/keyed").create(),
        warehouse=warehouse,
    )
    run_with_restarts(lambda: chain.start(ONE_FILE_PER_BATCH), 12, 29)
    assert_matches_sql(chain.marts(), CHAIN_MARTS, awkward.folder)


def test_consumer_deduplicates_late_redeliveries_without_state_store(spark, warehouse):
    topic = DuplicatingTopic(spark, f"{warehouse}/topic")
    processed_seqs = []
    for load_id, msg_seqs in [("a", [1]), ("b", [3, 4]), ("a", [1, 2])]:
        records = [(msg_seq, None, "", "") for msg_seq in msg_seqs]
        topic.publish(spark.createDataFrame(records, TOPIC_RECORD), load_id)

    def process_batch(records, load):
        processed_seqs.extend(row.msg_seq for row in records.collect())

    consumer = start_deduplicating_consumer(
        topic, process_batch, warehouse, "test", ONE_FILE_PER_BATCH
    )
    consumer.awaitTermination()
    assert sorted(processed_seqs) == [1, 2, 3, 4]
    assert not consumer.lastProgress.stateOperators


def test_migrated_vault_preserves_surrogate_keys_in_tables_and_messages(
    spark, awkward, tmp_path, warehouse
):
    dump = VaultDump(*map(awkward.read, DUMP_TABLES))
    run_with_restarts(lambda: migrate_vault(dump, warehouse), 5)
    source = make_shuffled_topic(awkward, "enriched_order_messages", tmp_path, files=2)
    output = FolderTopic(spark, f"{warehouse}/keyed")
    vault = Vault(spark, warehouse)

    def run_service():
        start_vault_service(
            source, output, warehouse, ONE_FILE_PER_BATCH
        ).awaitTermination()

    run_with_restarts(run_service, 20)
    vault_df = list_vault_rows(vault).cache()
    assert_matches_sql(vault_df, sql.MIGRATED_VAULT, awkward.folder)
    migrated = to_multiset(
        vault_df.filter("kept_pk IS NOT NULL").selectExpr("left(vault_table, 1)")
    )
    rejected = to_multiset(get_rejected_table(spark, warehouse).read().select("reason"))
    assert (len(migrated), len(rejected), (migrated + rejected).total()) == (
        3,
        7,
        dump.rows().count(),
    )
    assert reports.integrity_report(vault).filter("orphan_rows > 0").isEmpty()

    hubs = [model.H_ORDER, model.H_USER, model.H_PRODUCT, model.H_CATEGORY]
    key_columns = [
        col(f"{hub.entities[0].name}_id").alias(hub.primary_key) for hub in hubs
    ]
    published_df = order_entries(decode_keyed(output.read())).select(
        "msg_seq", "line_no", *key_columns
    )
    columns = ["msg_seq", "line_no", *(hub.business_keys[0] for hub in hubs)]
    lines_df = product_lines(filter_valid_messages(decode_enriched(source.read())))
    assert to_multiset(
        vault.with_business_keys(published_df, *hubs)[columns]
    ) == to_multiset(lines_df[columns])


def test_unmigrated_surrogate_keys_are_reported_as_changed(spark, awkward, warehouse):
    orders = filter_valid_messages(
        decode_enriched(awkward.read("enriched_order_messages"))
    )
    vault = Vault(spark, warehouse, [model.H_USER])
    external_hub_df = spark.createDataFrame(
        [("foreign", "u1", None, -999)], model.H_USER.schema
    )
    vault.stored[model.H_USER].merge_folded(external_hub_df, "by-hand")
    vault.load(orders, "next")
    assert reports.merge_report(vault, "next").first().changed_surrogates == 1
    with pytest.raises(ValueError, match="without loads"):
        vault.adopt({model.H_USER: external_hub_df})


def test_fallback_load_is_idempotent_and_updates_item_names(spark, awkward, warehouse):
    orders = filter_valid_messages(
        decode_enriched(awkward.read("enriched_order_messages"))
    )
    vault = Vault(
        spark, warehouse, [*PRODUCT_COUNTER_TABLES, model.H_USER, model.H_PRODUCT]
    )
    vault.load(orders, "backlog")
    stale_df = order_entries(decode_keyed(vault.keyed_records(orders))).withColumns(
        {"product_name": lit("stale"), "quantity": lit(0), "msg_seq": lit(2**40)}
    )
    PRODUCT_MART.table(spark, warehouse).merge(
        PRODUCT_MART.additions(stale_df), "service"
    )
    for _ in range(2):
        add_missed_lines(
            product_lines(orders), vault, warehouse, "missed", [PRODUCT_MART]
        )
    counters_df = marts_by_business_key(vault, warehouse, [PRODUCT_MART]).selectExpr(
        "user_id", "item_id AS product_id", "item_name AS product_name", "order_cnt"
    )
    updated_df = counters_df.filter("product_name != 'stale'")
    assert_matches_sql(updated_df, sql.PRODUCT_COUNTERS_BY_NAME, awkward.folder)
    assert max(to_multiset(counters_df.select("user_id", "product_id")).values()) == 1
