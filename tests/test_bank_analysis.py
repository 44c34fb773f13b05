"""Tests that compare banking jobs with no SQL equivalent against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from martline.banking import analysis, queries, sql
from tests.support import to_multiset, fetch


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_counts_are_within_tolerance(spark, folder):
    estimated = sorted(queries.global_metrics_approx(spark, folder).collect())
    exact = sorted(fetch(sql.EXACT_DAILY_COUNTS, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.03)


def test_approx_counts_for_large_group_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    payments = spark.range(1, 300_001).selectExpr(
        "string(id) AS operation_id",
        "id % 100000 + 1 AS account_number_from",
        "7L AS account_number_to",
        "420L AS currency_code",
        "'done' AS status",
        "TIMESTAMP_NTZ '2022-10-01 12:00:00' AS transaction_dt",
    )
    baseline = analysis.estimate_daily_counts(payments).first()
    with_duplicates = analysis.estimate_daily_counts(
        payments.union(payments).repartition(3)
    ).first()
    assert baseline[3:] == pytest.approx((300_000, 100_000), rel=0.03)
    assert with_duplicates[3:] == baseline[3:]


def test_approx_percentiles_are_input_amounts_within_rank_tolerance(spark, folder):
    amounts_by_group = {row[:2]: row[2] for row in fetch(sql.SORTED_AMOUNTS, folder)}
    rows = queries.amount_quantiles_approx(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row[:2]]
        assert row[2:5] == (len(amounts), amounts[0], amounts[-1])
        tolerance = 0.01 * len(amounts) + 1
        for name, quantile in analysis.PERCENTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_account_groups_match_bfs_connected_components(spark, folder):
    adjacency = defaultdict(set)
    for sender, receiver in fetch(sql.COMPLETED_TRANSFERS, folder):
        adjacency[sender].add(receiver)
        adjacency[receiver].add(sender)
    expected = {}
    for min_account in sorted(adjacency):
        component, frontier = set(), {min_account} - expected.keys()
        while frontier:
            component |= frontier
            frontier = {
                neighbour for account in frontier for neighbour in adjacency[account]
            } - component
        expected.update(
            {account: (account, min_account, len(component)) for account in component}
        )
    assert to_multiset(queries.linked_account_groups(spark, folder)) == to_multiset(
        expected.values()
    )
