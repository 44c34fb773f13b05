"""Test physical plan properties that go unnoticed on small tables but matter at scale."""

import re
from datetime import date
from functools import partial

import pytest

from martline.banking import queries as banking
from martline.banking.feeds import TRANSACTIONS
from martline.banking.mart import filter_by_run_dates
from martline.banking.metrics import daily_metrics
from martline.banking.staging import StagingArea
from martline.counters import queries as counters
from martline.offers import queries as offers
from martline.offers.messages import fixed_clock, decode_offers_at
from martline.offers.triggers import filter_active_offers
from martline.operators.joins import fetched_for, look_up, prefilter_by_batch_keys
from martline.operators.latest import latest_per_key
from martline.operators.sizing import estimated_bytes, fits_broadcast
from martline.orders import queries as orders
from martline.orders.enrichment import enrich_orders
from martline.orders.messages import decode_orders
from martline.session import configured
from martline.sinks.keyed import KeyedTable
from martline.vault import queries as vault
from martline.vault.model import H_USER, USER
from martline.vault.store import Vault
from martline.vault.takeover import list_vault_rows
from martline.workspace import materialized
from tests.support import get_physical_plan

REPORTS = [
    offers.offer_outcomes_daily,
    offers.offer_audience_approx,
    orders.order_lines_flatten,
    orders.order_stale_overwrites,
    vault.vault_link_conflicts,
    vault.restaurant_daily_revenue,
    counters.counters_reconcile,
    counters.product_popularity,
    counters.user_favourite_categories,
    banking.global_metrics_latest_rate,
    banking.dashboard_weekly_metrics,
    banking.rate_coverage_gaps,
]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_forced_broadcasts_single_partitions_and_python_udfs(
    spark, medium_tables, report
):
    plan = get_physical_plan(report(spark, medium_tables))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|InPandas", plan)


def test_daily_run_pushes_down_filters_and_prunes_columns(awkward):
    run_date = date(2022, 10, 16)
    transactions = filter_by_run_dates(
        awkward.read("bank_transactions"), run_date, run_date
    )
    plan = get_physical_plan(
        daily_metrics(transactions, awkward.read("currency_rates"))
    )
    assert "GreaterThanOrEqual(transaction_dt,2022-10-15T00:00)" in plan
    assert "LessThan(transaction_dt,2022-10-16T00:00)" in plan
    assert "EqualTo(currency_code_with,420)" in plan
    assert "country" not in plan


def test_staged_since_skips_old_increments_and_prunes_partitions(
    spark, awkward, warehouse
):
    staging = StagingArea(spark, warehouse)
    source = awkward.table("bank_transactions")
    staging.load_increment(TRANSACTIONS, source, limit=100)
    latest_increment = staging.load_increment(TRANSACTIONS, source)
    df = staging.staged_since(TRANSACTIONS, date(2022, 10, 15))
    assert df.inputFiles() and all(
        latest_increment.load in file for file in df.inputFiles()
    )
    assert re.search(
        r"PartitionFilters: .*data_day#\d+ >= 2022-10-15", get_physical_plan(df)
    )


def test_json_is_parsed_once_when_filtering_on_multiple_fields(awkward):
    active_offers = filter_active_offers(
        decode_offers_at(awkward.read("offer_messages"), fixed_clock(0))
    )
    assert get_physical_plan(active_offers).count("from_json") == 1


def test_unused_nested_fields_are_pruned(spark, medium_tables):
    plan = get_physical_plan(vault.restaurant_daily_revenue(spark, medium_tables))
    schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "payment" in schemas and "login" not in schemas and "quantity" not in schemas


def test_ranking_applies_partial_limit_before_shuffle(spark, medium_tables):
    plan = get_physical_plan(counters.product_popularity(spark, medium_tables))
    assert "row_number(), 10, Partial" in plan


def test_small_batch_lookup_in_large_table_uses_broadcast_join(spark):
    lookup_df = spark.range(2_000_000).selectExpr("id AS key", "string(id) AS name")
    batch = spark.range(0, 2_000_000, 1_000).toDF("key")
    assert not fits_broadcast(lookup_df)
    with fetched_for(lookup_df, batch, "key") as prefiltered_df:
        joined = look_up(batch, prefiltered_df, "key", "left")
        assert "BroadcastHashJoin LeftOuter" in get_physical_plan(joined)
        assert joined.where("name = string(key)").count() == 2_000


@pytest.mark.usefixtures("as_if_large")
def test_keyed_table_is_prefiltered_before_shuffle(spark, warehouse):
    deduplicate = partial(latest_per_key, keys=["key"])
    table = KeyedTable(
        spark, warehouse, "key bigint, msg_seq bigint, name string", deduplicate
    )
    for msg_seq in (1, 2):
        df = spark.range(10).selectExpr(
            "id AS key", f"{msg_seq}L AS msg_seq", "'a' AS name"
        )
        table.merge(df, f"load-{msg_seq}")
    plan = get_physical_plan(
        table.read_for(spark.range(3_000).toDF("key"), "key", before="load-3")
    )
    assert (
        plan.index("Exchange")
        < plan.index("BroadcastHashJoin LeftSemi")
        < plan.index("Scan")
    )


@pytest.mark.usefixtures("as_if_large")
def test_backlog_keys_are_broadcast_only_when_table_is_much_larger(spark):
    backlog = spark.range(100_000)
    assert "Broadcast" not in get_physical_plan(
        prefilter_by_batch_keys(spark.range(200_000), backlog, "id")
    )
    assert "Broadcast" in get_physical_plan(
        prefilter_by_batch_keys(spark.range(200_000_000), backlog, "id")
    )


@pytest.mark.parametrize(
    "user", ["id", "if(id % 2 = 0, 0, id)"], ids=["even", "hot key"]
)
def test_adopted_table_is_not_broadcast_at_half_the_threshold(spark, warehouse, user):
    vault_store = Vault(spark, warehouse, [H_USER])
    hub_df = spark.range(6_000).selectExpr(
        "md5(string(id)) AS h_user_pk", "string(id) AS user_id"
    )
    vault_store.adopt({H_USER: hub_df})
    df = spark.range(6_000).selectExpr(f"string({user}) AS user_id")
    threshold = 2 * estimated_bytes(vault_store.adopted(H_USER))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        keyed_df = vault_store.with_hub_keys(df, USER)
        vault_rows = list_vault_rows(vault_store)
        assert "SortMergeJoin" in get_physical_plan(keyed_df)
        assert "Broadcast" not in get_physical_plan(vault_rows)
        assert keyed_df.where("h_user_pk = md5(user_id)").count() == 6_000
        assert vault_rows.where("kept_pk = md5(key_1)").count() == 6_000


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_pushes_down_small_key_sets_and_skips_scan_for_empty_batch(
    spark, awkward
):
    subscribers = awkward.read("subscribers_restaurants")
    batch = spark.sql("SELECT explode(array('r1', 'r2')) AS restaurant_id")
    assert "In(restaurant_id" in get_physical_plan(
        prefilter_by_batch_keys(subscribers, batch, "restaurant_id")
    )
    assert not prefilter_by_batch_keys(
        subscribers, batch.limit(0), "restaurant_id"
    ).inputFiles()


@pytest.mark.usefixtures("as_if_large")
def test_raw_value_is_pruned_from_enrichment_joins(awkward):
    decoded = materialized(decode_orders(awkward.read("order_messages")))
    documents = awkward.read("user_documents"), awkward.read("restaurant_documents")
    assert "raw_value" not in get_physical_plan(enrich_orders(decoded, *documents))


def test_reports_scan_once_and_parse_only_required_fields(spark, awkward_tables):
    for report in (counters.counters_reconcile, vault.vault_link_conflicts):
        assert get_physical_plan(report(spark, awkward_tables)).count("ReadSchema") == 1
    assert "order_items" not in get_physical_plan(
        orders.order_stale_overwrites(spark, awkward_tables)
    )
