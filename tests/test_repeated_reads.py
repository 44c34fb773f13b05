"""Jobs reuse scans and key frequency counts without changing their results."""

import re

import pytest

from martline.operators import joins
from martline.operators.joins import (
    KeyFrequencies,
    cached_census,
    look_up,
    prefilter_by_batch_keys,
)
from martline.schemas import SOURCE_TABLES
from martline.sinks import keyed
from martline.vault import model
from martline.vault.queries import vault_takeover
from martline.vault.sql import MIGRATED_VAULT
from martline.vault.store import Vault
from martline.vault.takeover import (
    DUMP_TABLES,
    VaultDump,
    get_rejected_table,
    migrate_vault,
    list_vault_rows,
)
from martline.workspace import materialized, materialize_partitioned
from tests.support import (
    assert_matches_sql,
    to_multiset,
    max_partition_fraction,
    get_physical_plan,
    count_input_rows,
)

NUM_ROWS = 6_000


@pytest.fixture
def orders(spark):
    """Return one order per user. Every other order has no products."""
    product = "struct('p' AS id, 1L AS quantity, 'soup' AS name, 'soups' AS category)"
    return spark.range(NUM_ROWS).selectExpr(
        "id AS msg_seq",
        "timestamp_ntz '2024-01-01 00:00:00' AS msg_ts",
        "id AS order_id",
        "string(id) AS user_id",
        "'new' AS user_name",
        "string(NULL) AS user_login",
        "'r' AS restaurant_id",
        f"array_repeat({product}, int(id % 2)) AS products",
    )


def make_dump(spark, hubs=(), links=(), satellites=()):
    tables = zip((hubs, links, satellites), DUMP_TABLES)
    return VaultDump(
        *(spark.createDataFrame(rows, SOURCE_TABLES[name]) for rows, name in tables)
    )


def make_user_hub_row(row_id, surrogate_key, user_id):
    return row_id, "h_user", surrogate_key, user_id, None, None


@pytest.mark.usefixtures("as_if_large")
def test_lookups_share_one_scan_for_prefiltering_and_hot_key_detection(spark):
    df = spark.range(10 * NUM_ROWS).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS hot", "if(id % 3 = 0, id % 30, NULL) AS sparse"
    )
    lookups = {
        key: spark.range(NUM_ROWS).selectExpr(f"id AS {key}", "-id")
        for key in ("hot", "sparse")
    }
    joined = {}
    with cached_census(df, *lookups) as frequencies:

        def plan_joins():
            for key, lookup_df in lookups.items():
                filtered_df = prefilter_by_batch_keys(lookup_df, df, key, frequencies)
                joined[key] = look_up(df, filtered_df, key, "left", census=frequencies)

        assert count_input_rows(spark, plan_joins) < 11 * NUM_ROWS
        for key, lookup_df in lookups.items():
            assert to_multiset(joined[key]) == to_multiset(
                df.join(lookup_df, key, "left")
            )
            assert max_partition_fraction(joined[key]) < 0.35


def test_key_frequencies_are_not_computed_for_small_tables(spark):
    df = spark.range(NUM_ROWS)
    lookup_df = spark.range(10)
    frequencies = KeyFrequencies(df, "id")
    assert not count_input_rows(
        spark, lambda: look_up(df, lookup_df, "id", census=frequencies)
    )
    assert not count_input_rows(
        spark, lambda: prefilter_by_batch_keys(lookup_df, df, "id", frequencies)
    )


@pytest.mark.usefixtures("as_if_large")
def test_prefilters_in_one_plan_share_cached_key_frequencies(spark):
    batch_df = spark.range(NUM_ROWS).selectExpr("id % 2000 AS key", "id % 3 AS other")
    tables = [spark.range(size).toDF("key") for size in (3_000, 4_000)]
    with cached_census(batch_df, "key", "other") as frequencies:
        left_df, right_df = (
            prefilter_by_batch_keys(table, batch_df, "key", frequencies)
            for table in tables
        )
        joined_df = left_df.join(right_df, "key")
        assert count_input_rows(spark, joined_df.collect) < 7_000 + NUM_ROWS // 2
        assert to_multiset(joined_df) == to_multiset(spark.range(2_000))


def test_materialize_partitioned_enables_partition_pruning(spark):
    df = spark.range(NUM_ROWS).selectExpr("nullif(string(id % 3), '0') AS kind", "id")
    partitioned_df = materialize_partitioned(df, "kind")
    assert to_multiset(partitioned_df) == to_multiset(df)
    for predicate in ("kind = '1'", "kind IS NULL"):
        assert (
            count_input_rows(spark, partitioned_df.filter(predicate).collect)
            == NUM_ROWS // 3
        )
    assert materialize_partitioned(df.limit(0), "kind").isEmpty()


def test_migration_does_not_rescan_dump_per_table(spark, awkward, warehouse):
    dump = VaultDump(*map(awkward.read, DUMP_TABLES))
    assert (
        count_input_rows(spark, lambda: migrate_vault(dump, warehouse))
        < 7 * dump.rows().count()
    )


@pytest.mark.usefixtures("as_if_large")
def test_migration_finds_duplicate_surrogate_and_business_keys_in_one_scan(
    spark, warehouse
):
    hubs = [(n, "h_order", f"o{n}", str(n), None, None) for n in range(NUM_ROWS)]
    links = [(n, "l_order_user", f"l{n}", f"o{n}", "a", None) for n in range(NUM_ROWS)]
    dump = make_dump(spark, [*hubs, make_user_hub_row(NUM_ROWS, "a", "busy")], links)
    dump = VaultDump(*map(materialized, (dump.hubs, dump.links, dump.satellites)))
    assert (
        count_input_rows(spark, lambda: migrate_vault(dump, warehouse))
        < 5 * dump.rows().count()
    )
    migrated_df = (
        Vault(spark, warehouse).read(model.L_ORDER_USER).select("order_id", "user_id")
    )
    assert to_multiset(migrated_df) == to_multiset((n, "busy") for n in range(NUM_ROWS))


def test_list_vault_rows_prunes_link_foreign_key_columns(spark, warehouse):
    vault = Vault(spark, warehouse, [model.L_ORDER_USER])
    link = ("k", "o", "a", 7, "u", None, 0)
    vault.adopt(
        {model.L_ORDER_USER: spark.createDataFrame([link], model.L_ORDER_USER.schema)}
    )
    vault_df = list_vault_rows(vault)
    assert not re.search("h_order_pk|h_user_pk", get_physical_plan(vault_df))
    assert to_multiset(
        vault_df.select("key_1", "key_2", "row_pk", "kept_pk")
    ) == to_multiset([("7", "u", "k", "k")])


@pytest.mark.usefixtures("as_if_large")
def test_migration_handles_null_duplicate_and_orphan_links_and_satellites(
    spark, warehouse
):
    hubs = [make_user_hub_row(1, "a", "0"), (2, "h_order", "o", "7", None, None)]
    links = [
        (1, "l_order_user", "k", "o", "a", None),
        (1, "l_order_user", "k", "o", "a", None),
        (2, "l_order_user", "k", "o", "lost", None),
        (3, "l_order_user", "m", "o", "", None),
        (4, "l_order_user", "n", "a", "a", None),
        (5, None, "p", "o", "a", None),
    ]
    satellites = [
        (row_id, "s_user_names", key, hub_key, *[None] * 6)
        for row_id, key, hub_key in [
            (6, "k", "a"),
            (7, "q", "a"),
            (8, "r", "o"),
            (9, "s", None),
        ]
    ]
    vault = migrate_vault(make_dump(spark, hubs, links, satellites), warehouse)
    assert to_multiset(vault.read(model.L_ORDER_USER)) == to_multiset(
        [("k", "o", "a", 7, "0", None)] * 2
    )
    assert to_multiset(vault.read(model.S_USER_NAMES)) == to_multiset(
        [("k", "a", "0", None, None, None)]
    )
    assert sorted(
        get_rejected_table(spark, warehouse).read().select("row_id", "reason").collect()
    ) == [
        (2, "repeated_key"),
        (3, "no_hub_row"),
        (4, "no_hub_row"),
        (7, "repeated_identity"),
        (8, "no_hub_row"),
        (9, "no_identity"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_list_vault_rows_scans_and_shuffles_each_row_once(spark, orders, warehouse):
    vault = Vault(spark, warehouse, [model.H_USER])
    vault.adopt(
        {model.H_USER: orders.selectExpr("md5(user_id) AS h_user_pk", "user_id")}
    )
    vault.load(orders, "batch")
    vault_df = list_vault_rows(vault)
    assert len(re.findall(r"\) Exchange", get_physical_plan(vault_df))) == 1
    assert count_input_rows(spark, vault_df.collect) == 2 * NUM_ROWS
    preserved_df = vault_df.filter(
        "row_pk = md5(key_1) AND kept_pk = row_pk AND load_dt IS NOT NULL"
    )
    assert preserved_df.count() == NUM_ROWS


def test_migrated_keys_are_listed_after_compaction(
    spark, orders, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_EVERY", 2)
    vault = Vault(spark, warehouse, [model.H_USER])
    hub_df = spark.sql(
        "FROM VALUES ('a', '0'), ('b', 'idle') AS hub (h_user_pk, user_id)"
    )
    vault.adopt({model.H_USER: hub_df.coalesce(1)})
    vault.load(orders.filter("msg_seq < 2"), "batch")
    assert all("1-000000002-" in file for file in vault.read(model.H_USER).inputFiles())
    keys_df = list_vault_rows(vault).selectExpr("key_1", "kept_pk", "kept_pk = row_pk")
    assert to_multiset(keys_df) == to_multiset(
        [("0", "a", True), ("1", None, None), ("idle", "b", True)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_migration_handles_nulls_and_duplicate_row_ids(spark, orders, warehouse):
    hubs = [
        make_user_hub_row(1, "a", "0"),
        make_user_hub_row(1, "a", "0"),
        make_user_hub_row(2, "b", "0"),
        make_user_hub_row(3, None, "1"),
        make_user_hub_row(4, "c", None),
        (5, "", "d", "2", None, None),
    ]
    links = [
        (6, "l_order_user", "e", "a", None, None),
        (7, "h_user", "f", "a", "a", None),
    ]
    migrate_vault(make_dump(spark, hubs, links), warehouse)
    vault = Vault(spark, warehouse, [model.H_USER])
    vault.load(orders.filter("msg_seq < 2"), "batch")
    keys_df = list_vault_rows(vault).select("key_1", "kept_pk")
    assert to_multiset(keys_df) == to_multiset([("0", "a"), ("0", "a"), ("1", None)])
    assert dict(
        get_rejected_table(spark, warehouse).read().select("row_id", "reason").collect()
    ) == {
        2: "repeated_identity",
        3: "no_key",
        4: "no_identity",
        5: "unknown_table",
        6: "no_identity",
        7: "unknown_table",
    }


@pytest.mark.usefixtures("as_if_large")
def test_migration_matches_sql_with_hot_keys_and_prefiltering(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(joins, "STRIPE_ROWS", 10)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 10)
    assert_matches_sql(
        vault_takeover(spark, awkward_tables), MIGRATED_VAULT, awkward_tables
    )
