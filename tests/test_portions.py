"""A larger backlog is cached in more partitions, and gives the same results."""

from unittest import mock

import pytest

from martline.counters import service as counter_service
from martline.operators import sizing
from martline.orders import quarantine, queries, service, sql
from martline.orders.messages import decode_orders
from martline.plans.queries import order_chain_stream
from martline.plans.sql import CHAIN_MARTS
from martline.sources.topics import FolderTopic
from martline.vault import service as vault_service
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def partitions_given_to(monkeypatch, cores):
    """Let every batch seem to hold two portions a core, and note how a decoder receives it."""
    monkeypatch.setattr(
        sizing, "estimated_bytes", lambda _: 2 * cores * sizing.PORTION_BYTES
    )

    def watch(module, decoder):
        decode, partitions = getattr(module, decoder), []

        def noting(records):
            partitions.append(records.rdd.getNumPartitions())
            return decode(records)

        monkeypatch.setattr(module, decoder, noting)
        return partitions

    return watch


@pytest.mark.parametrize("per_core", [1, 3, 6])
def test_portions_grow_in_number_and_not_in_size(spark, cores, monkeypatch, per_core):
    monkeypatch.setattr(
        sizing, "PORTION_BYTES", sizing.estimated_bytes(spark.range(100))
    )
    records = spark.range(100 * cores * per_core)
    portions = sizing.repartition_for_caching(records, "id")
    assert portions.rdd.getNumPartitions() == cores * per_core
    assert to_multiset(portions) == to_multiset(records)
    assert sizing.repartition_for_caching(portions, "id") is portions


def test_a_batch_of_unknown_size_is_only_shared_among_the_cores(spark, cores):
    with mock.patch.object(sizing, "estimated_bytes", return_value=2**63 - 1):
        portions = sizing.repartition_for_caching(
            spark.range(0, 100, numPartitions=1), "id"
        )
    assert portions.rdd.getNumPartitions() == cores


def test_a_backlog_is_judged_in_portions(
    spark, awkward_tables, cores, partitions_given_to
):
    partitions = partitions_given_to(queries, "decode_orders")
    failed = queries.order_quarantine(spark, awkward_tables)
    assert partitions == [2 * cores]
    assert_matches_sql(failed, sql.QUARANTINED_ORDERS, awkward_tables)


def test_a_batch_is_staged_in_portions(
    spark, awkward_tables, cores, partitions_given_to
):
    partitions = partitions_given_to(service, "decode_orders")
    published = queries.order_staging_stream(spark, awkward_tables)
    assert partitions == [2 * cores]
    assert_matches_sql(published, sql.ENRICHED_ORDERS, awkward_tables)


def test_a_quarantine_is_retried_in_portions(
    spark, awkward, warehouse, cores, partitions_given_to
):
    users = awkward.read(queries.USERS)
    restaurants = awkward.read(queries.RESTAURANTS)
    output = FolderTopic(spark, f"{warehouse}/enriched")
    orders = decode_orders(awkward.read(queries.ORDERS))
    service.OrderRouter(output, warehouse).route(
        orders, users.limit(0), restaurants, "backlog"
    )
    partitions = partitions_given_to(quarantine, "decode_orders")
    quarantine.OrderQuarantine(spark, warehouse).replay(users, restaurants, output)
    assert partitions == [2 * cores]
    passing = f"SELECT msg_seq FROM ({sql.ENRICHED_ORDERS})"
    assert_matches_sql(output.read().select("msg_seq"), passing, awkward.folder)


def test_the_whole_chain_works_in_portions(
    spark, awkward_tables, cores, partitions_given_to
):
    partitions = [
        partitions_given_to(service, "decode_orders"),
        partitions_given_to(vault_service, "decode_enriched"),
        partitions_given_to(counter_service, "decode_keyed"),
    ]
    marts = order_chain_stream(spark, awkward_tables)
    assert partitions == [[2 * cores]] * 3
    assert_matches_sql(marts, CHAIN_MARTS, awkward_tables)
