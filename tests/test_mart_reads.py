"""Resolving business keys scans each mart twice: once to count keys and once to join."""

import pytest

from martline.counters.marts import MARTS
from martline.vault import model
from martline.vault.fallback import marts_by_business_key
from martline.vault.store import Vault
from tests.support import (
    to_multiset,
    max_partition_fraction,
    get_physical_plan,
    count_input_rows,
)

NUM_ROWS = 30_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def vault(spark, warehouse):
    """Create a vault with three single-row hubs that share the same surrogate key."""
    business_keys = {
        model.H_USER: "ann",
        model.H_PRODUCT: "soup",
        model.H_CATEGORY: "soups",
    }
    vault_store = Vault(spark, warehouse, list(business_keys))
    for hub, business_key in business_keys.items():
        hub_df = spark.createDataFrame([("k", business_key, None, 0)], hub.schema)
        vault_store.stored[hub].merge_folded(hub_df, "batch")
    return vault_store


def store_in_both_marts(counters, warehouse):
    for mart in MARTS:
        mart_df = counters.toDF(*mart.key, "order_cnt")
        mart.table(counters.sparkSession, warehouse).merge_folded(mart_df, "batch")


def test_marts_are_counted_once_and_skewed_user_is_salted(spark, vault, warehouse):
    store_in_both_marts(
        spark.range(NUM_ROWS).selectExpr("'k'", "string(id)", "1"), warehouse
    )

    def resolve_and_check_skew():
        assert max_partition_fraction(marts_by_business_key(vault, warehouse)) < 0.35

    assert count_input_rows(spark, resolve_and_check_skew) < 2.1 * len(MARTS) * NUM_ROWS
    assert "stripe" in get_physical_plan(marts_by_business_key(vault, warehouse))


def test_preserves_counters_with_null_unmatched_or_duplicate_keys(
    spark, vault, warehouse
):
    rows = [
        ("k", "k", 1),
        ("k", "k", 1),
        (None, "k", 2),
        ("k", None, 3),
        ("lost", "lost", None),
    ]
    store_in_both_marts(
        spark.createDataFrame(rows, "user string, item string, n int"), warehouse
    )
    expected = []
    for mart, item in (("product", "soup"), ("category", "soups")):
        expected += [
            *[(mart, "ann", item, "k", "k", None, 1)] * 2,
            (mart, None, item, None, "k", None, 2),
            (mart, "ann", None, "k", None, None, 3),
            (mart, None, None, "lost", "lost", None, None),
        ]
    assert to_multiset(marts_by_business_key(vault, warehouse)) == to_multiset(expected)


def test_empty_marts_return_no_rows(vault, warehouse):
    assert marts_by_business_key(vault, warehouse).isEmpty()
