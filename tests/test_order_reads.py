"""Test that routing a batch avoids redundant scans of its orders and validation results."""

import json

import pytest

from martline.orders.messages import decode_orders
from martline.orders.quarantine import OrderQuarantine
from martline.orders.service import OUTBOX_SCHEMA, OrderRouter
from martline.schemas import SOURCE_TABLES
from martline.sinks.replacing import Snapshot
from martline.sources.topics import FolderTopic
from martline.workspace import materialized
from tests.support import to_multiset, count_input_rows

NUM_ROWS = 6_000

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_order_json(user_id, restaurant_id="r"):
    payload = {
        "user": {"id": user_id},
        "restaurant": {"id": restaurant_id},
        "order_items": [],
    }
    return json.dumps({"object_id": 1, "payload": payload})


def make_orders_df(spark, messages):
    records = [(msg_seq, None, msg_value) for msg_seq, msg_value in messages]
    batch = spark.createDataFrame(records, SOURCE_TABLES["order_messages"])
    return materialized(decode_orders(batch))


@pytest.fixture
def output(spark, warehouse):
    return FolderTopic(spark, f"{warehouse}/enriched").create()


@pytest.fixture
def quarantined(spark, warehouse):
    quarantine = OrderQuarantine(spark, warehouse)
    return lambda: to_multiset(
        quarantine.read().select("msg_seq", "reason", "raw_value")
    )


@pytest.fixture
def route(spark, output, warehouse):
    def make_documents_df(table_name, row):
        return materialized(spark.createDataFrame([row], SOURCE_TABLES[table_name]))

    users = make_documents_df("user_documents", ("u", None))
    restaurants = make_documents_df("restaurant_documents", ("r", None, None))
    router = OrderRouter(output, warehouse)
    return lambda orders, load_id: router.route(orders, users, restaurants, load_id)


def test_counts_keys_once_and_reads_valid_results_once(
    spark, route, output, quarantined
):
    orders = make_orders_df(
        spark,
        enumerate([make_order_json("stranger"), *[make_order_json("u")] * NUM_ROWS]),
    )
    expected_scans = (
        4  # Count keys, enrich, publish, and fetch the raw values of failed orders
    )
    scans = count_input_rows(spark, lambda: route(orders, "batch")) / NUM_ROWS
    assert scans < expected_scans + 0.1
    assert output.read().count() == NUM_ROWS
    assert quarantined() == to_multiset(
        [(0, "unknown_user", make_order_json("stranger"))]
    )


def test_routes_empty_invalid_and_duplicate_only_batches(
    spark, route, output, quarantined
):
    invalid_orders = [
        (1, "unreadable", None),
        (2, "unknown_user", make_order_json(None)),
        (3, "unknown_user", make_order_json("r", "u")),
        (4, "unknown_restaurant", make_order_json("u", None)),
    ]
    route(make_orders_df(spark, []), "empty")
    route(
        make_orders_df(
            spark, [(msg_seq, msg_value) for msg_seq, _, msg_value in invalid_orders]
        ),
        "failing",
    )
    route(make_orders_df(spark, [(5, make_order_json("u"))] * 2), "repeated")
    assert to_multiset(output.read().select("msg_seq")) == to_multiset([(5,), (5,)])
    assert quarantined() == to_multiset(invalid_orders)


def test_retry_reuses_results_from_unpartitioned_outbox(
    spark, warehouse, route, output, quarantined
):
    outbox_rows = [
        (1, None, "1", "{}", 1, None),
        (2, None, "1", None, 1, "unknown_user"),
    ]
    outbox = Snapshot(spark, f"{warehouse}/order_outbox", OUTBOX_SCHEMA)
    outbox.replace(spark.createDataFrame(outbox_rows, OUTBOX_SCHEMA), "batch")
    route(
        make_orders_df(spark, [(1, make_order_json("u")), (2, make_order_json("u"))]),
        "batch",
    )
    assert to_multiset(output.read().select("msg_seq", "msg_value")) == to_multiset(
        [(1, "{}")]
    )
    assert quarantined() == to_multiset([(2, "unknown_user", make_order_json("u"))])
