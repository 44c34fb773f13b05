"""Test order staging across micro-batches, restarts and document updates."""

import pytest
from pyspark.sql.functions import col

from martline.orders import service, sql
from martline.orders.messages import PLAIN_EVENT_SCHEMA
from martline.orders.quarantine import OrderQuarantine
from martline.schemas import SOURCE_TABLES
from martline.sinks.external import KeyedFolder
from martline.sinks.replacing import Snapshot
from martline.sources.topics import FolderTopic
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_matches_sql,
    to_multiset,
    run_with_restarts,
    make_shuffled_topic,
    stop_after,
)

VALID_MESSAGES_SQL = f"SELECT msg_seq FROM ({sql.ENRICHED_ORDERS})"


@pytest.fixture
def output(spark, warehouse):
    return FolderTopic(spark, f"{warehouse}/enriched").create()


@pytest.fixture
def quarantine(spark, warehouse):
    return OrderQuarantine(spark, warehouse)


@pytest.fixture
def stage(awkward, output, warehouse):
    def run(source, users, target=None):
        restaurants = awkward.table("restaurant_documents")
        service.start_staging_service(
            source, users, restaurants, output, warehouse, ONE_FILE_PER_BATCH, target
        ).awaitTermination()

    return run


@pytest.fixture
def outdated_users(spark, awkward, tmp_path):
    """Return a snapshot of the user documents that omits the most active user."""
    users = Snapshot(spark, str(tmp_path / "users"), SOURCE_TABLES["user_documents"])
    users.replace(awkward.read("user_documents").filter(col("user_id") != "u1"))
    return users


def test_batching_and_restarts_do_not_affect_output(
    awkward, tmp_path, stage, output, quarantine, warehouse
):
    source = make_shuffled_topic(awkward, "order_messages", tmp_path)
    run_with_restarts(lambda: stage(source, awkward.table("user_documents")), 2, 4)

    events = service.order_events_table(awkward.spark, warehouse).read()
    assert_matches_sql(events, sql.LATEST_EVENTS, awkward.folder)
    assert_matches_sql(
        output.read().select("msg_seq"), VALID_MESSAGES_SQL, awkward.folder
    )
    assert_matches_sql(
        quarantine.read().drop("msg_ts"), sql.QUARANTINED_ORDERS, awkward.folder
    )


def test_upserts_latest_events_to_external_table_in_any_batch_order(
    spark, awkward, tmp_path, stage
):
    target = KeyedFolder(spark, str(tmp_path / "events"), PLAIN_EVENT_SCHEMA)
    source = make_shuffled_topic(awkward, "order_messages", tmp_path, files=2)
    stage(source, awkward.table("user_documents"), target)
    expected_sql = f"SELECT * EXCLUDE (msg_seq) FROM ({sql.LATEST_EVENTS})"
    assert_matches_sql(target.read(), expected_sql, awkward.folder)


def test_events_are_stored_before_publishing(awkward, stage, output, warehouse):
    with stop_after(1):
        stage(awkward.topic("order_messages"), awkward.table("user_documents"))
    events = service.order_events_table(awkward.spark, warehouse).read()
    assert_matches_sql(events, sql.LATEST_EVENTS, awkward.folder)
    assert output.read().isEmpty()


def test_orders_are_routed_exactly_once_when_documents_change_before_retry(
    awkward, stage, outdated_users, output, quarantine
):
    steps_before_failure = (
        4  # Covers the events, the outbox and only one of the two sinks
    )
    with stop_after(steps_before_failure):
        stage(awkward.topic("order_messages"), outdated_users)
    assert output.read().isEmpty() != quarantine.read().isEmpty()
    outdated_users.replace(awkward.read("user_documents"))
    stage(awkward.topic("order_messages"), outdated_users)

    routed = output.read().select("msg_seq").union(quarantine.read().select("msg_seq"))
    assert to_multiset(routed) == to_multiset(
        awkward.read("order_messages").select("msg_seq")
    )


def test_quarantine_replay_publishes_each_order_once(
    awkward, stage, outdated_users, output, quarantine
):
    def replay():
        documents = awkward.read("user_documents"), awkward.read("restaurant_documents")
        return quarantine.replay(*documents, output)

    stage(awkward.topic("order_messages"), outdated_users)
    count_before_replay = output.read().count()
    run_with_restarts(replay, 1, 1)
    assert replay().isEmpty()

    assert output.read().count() > count_before_replay
    assert_matches_sql(
        output.read().select("msg_seq"), VALID_MESSAGES_SQL, awkward.folder
    )
    unresolved_sql = f"SELECT msg_seq, raw_value FROM ({sql.QUARANTINED_ORDERS})"
    assert_matches_sql(
        quarantine.read().select("msg_seq", "raw_value"), unresolved_sql, awkward.folder
    )


def test_intake_monitor_does_not_double_count_messages(
    spark, awkward, tmp_path, warehouse
):
    source = make_shuffled_topic(awkward, "order_messages", tmp_path)

    def run_monitor():
        service.start_intake_monitor(
            source, warehouse, ONE_FILE_PER_BATCH
        ).awaitTermination()

    run_with_restarts(run_monitor, 2, 0)
    intake = service.hourly_intake_table(spark, warehouse).read()
    assert_matches_sql(intake, sql.HOURLY_INTAKE, awkward.folder)
    assert len(intake.inputFiles()) == len(source.read().inputFiles())
