"""Test the operators on multi-partition data against plain Python reference results."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from martline.operators import joins, ordering
from martline.operators.batching import nth_oldest_time, plan_batches
from martline.operators.components import connected_components
from martline.operators.history import build_validity_periods
from martline.operators.latest import earliest_per_key, latest_per_key
from martline.operators.sizing import packed_by_day
from tests.support import to_multiset, max_partition_fraction

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows, id_col):
    """Build a DataFrame where a third of the keys are 0, a third are null and the rest are 0-499."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(num_rows).selectExpr(f"id AS {id_col}", key_expr)


def assert_same_rows(actual, expected):
    sort_keys = [(name, "ascending") for name in expected.columns]
    assert actual.select(expected.columns).toArrow().sort_by(sort_keys).to_pydict() == (
        expected.toArrow().sort_by(sort_keys).to_pydict()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_look_up_matches_plain_join_and_reduces_skew(spark, how):
    df = make_skewed_df(spark, 240_000, "row")
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 7 AS value")
    joined = joins.look_up(df, lookup_df, "key", how)
    assert_same_rows(joined, df.join(lookup_df, "key", how))
    assert (
        max_partition_fraction(joined)
        < 0.22
        < 0.33
        < max_partition_fraction(df.join(lookup_df, "key", how))
    )


def test_look_up_salts_duplicate_rows_and_supports_composite_keys(spark):
    duplicates = spark.range(0, 240_000, numPartitions=64).selectExpr(
        "1 AS day", "'a' AS code"
    )
    lookup_df = spark.range(4).selectExpr(
        "int(id % 2) AS day", "'a' AS code", "id AS rate"
    )
    joined = joins.look_up(duplicates, lookup_df, ["day", "code"])
    assert to_multiset(joined.groupBy("rate").count()) == to_multiset(
        [(1, 240_000), (3, 240_000)]
    )
    assert max_partition_fraction(joined) < 0.33


def test_repartition_by_day_balances_partitions_and_limits_file_count(spark):
    day_expr = "date_add(DATE '2024-01-01', if(id % 3 = 0, 9, int(id % 20))) AS day"
    df = spark.range(30_000).selectExpr("id", day_expr)
    repartitioned = packed_by_day(
        df, "day", dict(df.groupBy("day").count().collect()), 8, ["id"]
    )
    assert_same_rows(repartitioned, df)
    assert max_partition_fraction(repartitioned) < 0.14
    assert repartitioned.select("day", spark_partition_id()).distinct().count() < 20 + 8


def test_fan_out_join_matches_plain_join_and_reduces_skew(spark):
    left = make_skewed_df(spark, 1_800, "offer")
    right = make_skewed_df(spark, 4_500, "client")
    joined = joins.fan_out_join(left, right, "key")
    assert_same_rows(joined, left.join(right, "key"))
    assert (
        max_partition_fraction(joined)
        < 0.35
        < 0.95
        < max_partition_fraction(left.join(right, "key"))
    )


def test_keys_beyond_hot_key_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    df = spark.range(15_000).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "-id AS value")
    assert_same_rows(joins.look_up(df, lookup_df, "key"), df.join(lookup_df, "key"))
    assert_same_rows(
        joins.fan_out_join(df, lookup_df, "key"), df.join(lookup_df, "key")
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    lookup_df = spark.range(200_000).selectExpr("string(id) AS key")
    batch = spark.range(0, 200_000, 10).selectExpr("nullif(string(id), '0') AS key")
    retained_keys = {
        row.key
        for row in joins.prefilter_by_batch_keys(lookup_df, batch, "key").collect()
    }
    assert retained_keys >= {str(number) for number in range(10, 200_000, 10)}
    assert len(retained_keys) < 20_200


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    rows = [
        ("a", 2, 20, "x"),
        ("a", 3, None, None),
        ("a", 1, 10, "z"),
        (None, 5, 50, "y"),
    ]
    df = spark.createDataFrame(
        rows, "key string, msg_seq bigint, n bigint, text string"
    )
    assert to_multiset(latest_per_key(df, ["key"])) == to_multiset([rows[1], rows[3]])
    assert to_multiset(latest_per_key(df.drop("text"), ["key"])) == to_multiset(
        [rows[1][:3], rows[3][:3]]
    )
    assert to_multiset(earliest_per_key(df, ["key"])) == to_multiset(rows[2:])
    assert to_multiset(latest_per_key(df, ["key"], sums=["n"])) == to_multiset(
        [("a", 3, 30, None), rows[3]]
    )


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(1)
    values = [rng.randint(-50, position) for position in range(300)]
    df = spark.createDataFrame(
        rng.sample(list(enumerate(values)), 300), "at long, value long"
    )

    def collect_in_order(result_df):
        return [row.result for row in sorted(result_df.collect())]

    assert collect_in_order(
        ordering.with_global_row_number(df, ["at"], "result")
    ) == list(range(1, 301))
    totals = ordering.with_running_total(df, "at", "value", "result")
    assert collect_in_order(totals) == list(itertools.accumulate(values))
    maxima = ordering.with_preceding_max(df, "at", "value", 0, "result")
    assert collect_in_order(maxima) == list(
        itertools.accumulate(values[:-1], max, initial=0)
    )


@pytest.mark.parametrize("change_rate", [0.01, 0.6])
def test_validity_periods_for_key_spanning_many_partitions(spark, change_rate):
    rng, rows, status = random.Random(2), [], None
    for seq in range(600):
        if rng.random() < change_rate:
            status = rng.choice(["open", "closed", None])
        rows.append((5 if rng.random() < 0.8 else rng.randrange(10), seq, status, -seq))
    expected = []
    for key, history in itertools.groupby(sorted(rows), lambda row: row[0]):
        starts = [
            next(run) for _, run in itertools.groupby(history, lambda row: row[2])
        ]
        ends = [start[3] for start in starts[1:]] + [None]
        for version, (start, end) in enumerate(zip(starts, ends), 1):
            expected.append((key, version, start[2], start[3], end))

    df = spark.createDataFrame(rows, "key long, seq long, status string, time long")
    assert to_multiset(
        build_validity_periods(df, "key", "seq", "status", "time")
    ) == to_multiset(expected)


@pytest.fixture
def tied_times(spark):
    """Yield sorted timestamps and their DataFrame. Ties vary in size; one covers a third of the rows."""
    rng = random.Random(3)
    start = datetime(2022, 10, 1)
    step_micros = [1, 7, 100_000, 250_000, 3_600_000_000]
    offsets = itertools.accumulate(rng.choices(step_micros, k=60))
    tie_sizes = rng.choices([1, 1, 1, 2, 3, 9], k=60)
    tie_sizes[25] = sum(tie_sizes) // 2
    timestamps = [
        start + timedelta(microseconds=offset)
        for offset, count in zip(offsets, tie_sizes)
        for _ in range(count)
    ]
    df = spark.createDataFrame(
        [(ts,) for ts in [None, *timestamps[::-1]]], "time timestamp_ntz"
    )
    yield timestamps, df.cache()
    df.unpersist()


@pytest.mark.parametrize("max_bars", [30, 100_000])
def test_nth_oldest_time(tied_times, monkeypatch, max_bars):
    monkeypatch.setattr("martline.operators.batching._MAX_BARS", max_bars)
    timestamps, df = tied_times
    for n in [
        1,
        2,
        17,
        40,
        len(timestamps) // 2,
        len(timestamps) - 1,
        len(timestamps),
        len(timestamps) + 1,
    ]:
        assert nth_oldest_time(df, "time", n) == timestamps[:n][-1]
    assert nth_oldest_time(df.filter("time IS NULL"), "time", 1) is None


@pytest.mark.parametrize("limit", [1, 7, 64, 10_000])
def test_plan_batches_matches_incremental_load_without_splitting_ties(
    tied_times, limit
):
    remaining, df = tied_times
    expected, watermark = [], None
    while remaining:
        batch_end = remaining[:limit][-1]
        batch_size = sum(ts <= batch_end for ts in remaining)
        expected.append((len(expected) + 1, watermark, batch_end, batch_size))
        remaining, watermark = remaining[batch_size:], batch_end
    assert to_multiset(plan_batches(df, "time", limit)) == to_multiset(expected)


def test_connected_components_of_long_chain_star_self_loop_and_pair(spark):
    chain = random.Random(4).sample(range(1_000), 400)
    leaves = range(2_001, 2_300)
    edges = [*itertools.pairwise(chain), *((leaf, 2_000) for leaf in leaves)]
    edges += [(-1, -1), (2**62, 3_000), (3_000, 2**62)]
    labelled = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (
        labelled.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        [-1],
        sorted(chain),
        [2_000, *leaves],
        [3_000, 2**62],
    ]
