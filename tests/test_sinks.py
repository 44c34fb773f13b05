"""Test idempotency and crash recovery of the Parquet sinks."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date

from martline.sinks import keyed
from martline.sinks.append import AppendTable
from martline.sinks.keyed import KeyedTable
from martline.sinks.quarantine import QUARANTINE_SCHEMA, Quarantine
from martline.sinks.replacing import DailyTable, Snapshot
from tests.support import to_multiset, stop_after, list_parquet_files

SCHEMA = "key string, n bigint"
DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame with ``SCHEMA`` from keyword arguments."""

    def make_df(**values):
        values_sql = ", ".join(f"('{key}', {n}L)" for key, n in values.items())
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS given(key, n)")

    return make_df


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def with_date(rows):
    """Add a ``day`` column holding the ``n``-th date in ``DAYS`` (1-based)."""
    return rows.withColumn("day", make_date(lit(2024), lit(1), "n"))


def test_append_is_idempotent_and_atomic(spark, rows, warehouse):
    table = AppendTable(spark, warehouse, SCHEMA)
    assert table.read().isEmpty()
    table.append(rows(a=1), "first")
    with stop_after(0):
        table.append(rows(b=2), "second")
    assert to_multiset(table.read()) == to_multiset([("a", 1)])

    table.append(rows(b=2), "second")
    table.append(rows(c=3), "second")
    assert table.loads() == ["first", "second"]
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    assert to_multiset(table.read(["second"])) == to_multiset([("b", 2)])


def test_keyed_merge_is_idempotent_and_supports_time_travel(spark, rows, warehouse):
    table = KeyedTable(spark, warehouse, SCHEMA, add_up)
    table.merge(rows(a=1), "first")
    table.merge(rows(a=10, b=20), "second")
    KeyedTable(spark, warehouse, SCHEMA, add_up).merge(rows(a=10, b=20), "second")
    assert to_multiset(table.read()) == to_multiset([("a", 11), ("b", 20)])
    assert to_multiset(table.read(before="second")) == to_multiset([("a", 1)])
    assert to_multiset(table.changes("second")) == to_multiset([("a", 10), ("b", 20)])

    table.replace(rows(c=5))
    table.merge(rows(c=1), "third")
    assert to_multiset(table.read()) == to_multiset([("c", 6)])


def test_many_loads_are_compacted_into_few_parts(spark, rows, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_EVERY", 2)
    KeyedTable(spark, warehouse, SCHEMA, add_up).merge(rows(a=1), "earlier-run")
    previous_run_files = list_parquet_files(warehouse)

    table = KeyedTable(spark, warehouse, SCHEMA, add_up)
    for load_number in range(2, 13):
        table.merge(rows(a=load_number), f"load-{load_number}")
        table.discard_folded()
    assert to_multiset(table.read()) == to_multiset([("a", 78)])
    assert to_multiset(table.read(before="load-12")) == to_multiset([("a", 66)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert "load-3" not in table.loads()
    assert previous_run_files <= list_parquet_files(warehouse)


def test_compacting_small_loads_does_not_rewrite_backfill(
    spark, rows, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_EVERY", 4)
    table = KeyedTable(spark, warehouse, SCHEMA, add_up)
    table.merge(
        spark.range(5_000).selectExpr("md5(string(id)) AS key", "1L AS n"), "backfill"
    )
    backfill_files = set(table.read().inputFiles())
    for load_id in ("two", "three", "four"):
        table.merge(rows(a=1), load_id)
    assert table.read().agg(count("*"), F.sum("n")).first() == (5_001, 5_003)
    assert len(set(table.read().inputFiles()) ^ backfill_files) == 1


def test_crash_between_load_and_compaction_loses_no_data(
    spark, rows, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_EVERY", 2)
    table = KeyedTable(spark, warehouse, SCHEMA, add_up)
    table.merge(rows(a=1), "one")
    with stop_after(1):
        table.merge(rows(a=1), "two")
    for load_id in ("two", "three", "four"):
        table.merge(rows(a=1), load_id)
    assert to_multiset(table.read()) == to_multiset([("a", 4)])


@pytest.mark.parametrize("commits, shown", [(0, 1), (1, 2), (2, 2), (3, 2)])
def test_interrupted_replace_leaves_complete_snapshot(
    spark, rows, warehouse, commits, shown
):
    def open_snapshot():
        return Snapshot(spark, warehouse, SCHEMA)

    open_snapshot().replace(rows(a=1))
    with stop_after(commits):
        open_snapshot().replace(rows(a=2))
    assert to_multiset(open_snapshot().read()) == to_multiset([("a", shown)])
    open_snapshot().replace(open_snapshot().read().withColumn("n", col("n") + 10))
    assert to_multiset(spark.read.parquet(f"{warehouse}/current")) == to_multiset(
        [("a", shown + 10)]
    )


def test_snapshot_replace_is_idempotent_and_allows_empty_results(
    spark, rows, warehouse
):
    snapshot = Snapshot(spark, warehouse, SCHEMA)
    snapshot.replace(rows(a=1), "first")
    snapshot.replace(rows(a=2), "first")
    assert to_multiset(snapshot.read()) == to_multiset([("a", 1)])

    snapshot.replace_daily(with_date(rows(a=1, b=2)), "day", DAYS[:2])
    assert to_multiset(snapshot.read()) == to_multiset([("b", 2)])
    snapshot.replace_daily(with_date(rows(a=1, b=2)), "day", DAYS)
    assert spark.read.parquet(f"{warehouse}/current").isEmpty()


def test_daily_table_overwrites_only_selected_partitions(spark, rows, warehouse):
    table = DailyTable(spark, warehouse, f"{SCHEMA}, day date", "day", ["key"])
    table.replace(with_date(rows(a=1, b=2, c=3)), covers=lambda day: True)
    first_day_files = list_parquet_files(f"{warehouse}/day={DAYS[0]}")

    table.replace(with_date(rows(x=2)), covers=lambda day: day > DAYS[0])
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, DAYS[0]), ("x", 2, DAYS[1])]
    )
    assert table.days() == DAYS[:2]
    assert first_day_files <= list_parquet_files(warehouse)


def test_valid_batch_writes_nothing_to_quarantine(spark, warehouse):
    valid_df = spark.createDataFrame([(1, None, None, None)], QUARANTINE_SCHEMA)
    Quarantine(spark, warehouse, "offer").add(valid_df, "load")
    assert not Path(warehouse).exists()
