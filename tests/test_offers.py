"""Test the offer service across micro-batches, restarts and subscriber updates."""

import json
import time
from datetime import datetime

import pytest
from pyspark.sql.functions import typeof

from martline.offers import messages, queries, service, sql
from martline.offers.pushes import PUSH_KEY, SentPushes
from martline.schemas import SOURCE_TABLES, TOPIC_RECORD
from martline.sinks.quarantine import Quarantine
from martline.sinks.replacing import Snapshot
from martline.sources.topics import FolderTopic
from tests.awkward_tables import CLOCK_EPOCH_SECONDS
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_matches_sql,
    to_multiset,
    fetch,
    run_with_restarts,
    make_shuffled_topic,
    stop_after,
)


@pytest.fixture
def outputs(spark, warehouse):
    return service.TriggerOutputs(
        archive=service.trigger_archive(spark, warehouse),
        feedback=service.feedback_table(spark, warehouse),
        topic=FolderTopic(spark, f"{warehouse}/pushes"),
    )


@pytest.fixture
def drain(outputs, warehouse):
    def run(source, subscribers, clock, push_once=False):
        service.start_offer_service(
            source,
            subscribers,
            outputs,
            clock,
            warehouse,
            ONE_FILE_PER_BATCH,
            push_once,
        ).awaitTermination()

    return run


class RestaurantScenario:
    """Test helper that publishes offers and sets subscribers for a single restaurant."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._schema = SOURCE_TABLES["subscribers_restaurants"]
        self.offers = FolderTopic(spark, str(folder / "offers"))
        self.subscribers = Snapshot(spark, str(folder / "subscribers"), self._schema)

    def subscribe(self, *client_ids):
        rows = [(row_id, client_id, "r") for row_id, client_id in enumerate(client_ids)]
        self.subscribers.replace(
            self._spark.createDataFrame(rows, self._schema).coalesce(1)
        )

    def send(self, msg_seq, start=0, end=2**40):
        offer = {"restaurant_id": "r", "adv_campaign_id": "c"}
        msg_value = json.dumps({**offer, messages.START: start, messages.END: end})
        records = [(msg_seq, datetime(2024, 1, 1), None, msg_value)]
        df = self._spark.createDataFrame(records, TOPIC_RECORD)
        self.offers.publish(df.coalesce(1), f"offer-{msg_seq}")


@pytest.fixture
def restaurant(spark, tmp_path):
    return RestaurantScenario(spark, tmp_path)


def get_delivered_triggers(outputs):
    """Return each trigger's (msg_seq, client_id), asserting that all outputs match."""
    archived = to_multiset(outputs.archive.read().select("msg_seq", "client_id"))
    assert (
        to_multiset(outputs.feedback.read().select("msg_seq", "client_id")) == archived
    )
    assert to_multiset(outputs.topic.read().select("msg_seq", "msg_key")) == archived
    return archived


def test_batching_and_restarts_do_not_affect_output(
    spark, awkward, tmp_path, drain, outputs, warehouse
):
    source = make_shuffled_topic(awkward, "offer_messages", tmp_path)
    subscribers = awkward.table("subscribers_restaurants")
    clock = messages.fixed_clock(CLOCK_EPOCH_SECONDS)
    run_with_restarts(lambda: drain(source, subscribers, clock), 2, 1, 3)

    pushes = outputs.topic.read().drop("msg_ts").toDF("msg_seq", "client_id", "value")
    quarantined = Quarantine(spark, warehouse, "offer").read()
    assert_matches_sql(
        outputs.archive.read().drop("msg_ts"), sql.TRIGGERS_AT_CLOCK, awkward.folder
    )
    assert_matches_sql(pushes, sql.PUSH_MESSAGES, awkward.folder)
    assert_matches_sql(quarantined, sql.MALFORMED_OFFERS, awkward.folder)
    assert get_delivered_triggers(outputs)
    feedback = spark.read.parquet(f"{warehouse}/subscribers_feedback")
    assert set(to_multiset(feedback.select(typeof("feedback"), "feedback"))) == {
        ("string", None)
    }


def test_subscriber_updates_apply_to_new_batches_but_not_retries(
    restaurant, drain, outputs
):
    def run():
        drain(
            restaurant.offers,
            restaurant.subscribers,
            messages.fixed_clock(CLOCK_EPOCH_SECONDS),
        )

    restaurant.subscribe("old", "old")
    restaurant.send(1)
    with stop_after(2):
        run()
    restaurant.subscribe("new")
    restaurant.send(2)
    run()
    assert get_delivered_triggers(outputs) == to_multiset([(1, "old"), (2, "new")])


def test_live_clock_triggers_only_active_offers(restaurant, drain, outputs):
    now = int(time.time())
    restaurant.subscribe("a")
    restaurant.send(1, start=now - 7200, end=now - 3600)
    restaurant.send(2, start=now - 3600, end=now + 3600)
    restaurant.send(3, start=now + 3600, end=now + 7200)
    drain(restaurant.offers, restaurant.subscribers, messages.live_clock())
    assert get_delivered_triggers(outputs) == to_multiset([(2, "a")])
    assert now <= outputs.archive.read().first()[messages.CLOCK] <= time.time() + 1


def test_live_clock_query_matches_fixed_clock_at_same_timestamp(spark, awkward_tables):
    triggers = queries.offer_triggers_live_clock_stream(spark, awkward_tables)
    trigger_ts = triggers.first()[messages.CLOCK]
    assert to_multiset(triggers) == to_multiset(
        queries.offer_trigger_stream(spark, awkward_tables, trigger_ts)
    )


@pytest.mark.usefixtures("as_if_large")
def test_pushes_are_deduplicated_per_client_and_campaign(
    awkward, tmp_path, drain, outputs, warehouse
):
    source = make_shuffled_topic(awkward, "offer_messages", tmp_path)
    subscribers = awkward.table("subscribers_restaurants")
    clock = messages.arrival_clock()
    run_with_restarts(lambda: drain(source, subscribers, clock, push_once=True), 2, 6)

    sent = SentPushes(awkward.spark, warehouse).read()
    assert_matches_sql(sent, sql.FIRST_PUSHES, awkward.folder)
    assert to_multiset(outputs.archive.read().select(*PUSH_KEY)) == to_multiset(
        sent.select(*PUSH_KEY)
    )
    assert get_delivered_triggers(outputs)


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables", "empty_tables"])
def test_approx_audience_counts_are_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    estimated = sorted(queries.offer_audience_approx(spark, folder).collect())
    exact = sorted(fetch(sql.EXACT_AUDIENCES, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03)
