"""Tests for JDBC sources and sinks, Kafka record conversion and address resolution.

JDBC tests use the embedded, in-memory Derby database that ships with Spark. There is no Kafka
broker, so Kafka tests only cover the rows passed to and returned by the connector.
"""

import json
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, spark_partition_id

from martline.banking.feeds import RATES
from martline.banking.staging import StagingArea
from martline.counters.marts import PRODUCT_MART
from martline.counters.service import start_counter_service
from martline.offers.backfill import ExistingFeedback, backfill_feedback
from martline.offers.messages import fixed_clock, decode_offers_at
from martline.offers.service import TriggerOutputs, start_offer_service, trigger_archive
from martline.offers.sql import DISTINCT_SUBSCRIPTIONS, TRIGGERS_AT_CLOCK
from martline.offers.subscribers import distinct_subscriptions
from martline.offers.triggers import (
    FEEDBACK_SCHEMA,
    PLAIN_FEEDBACK_SCHEMA,
    TRIGGER_KEY,
    filter_active_offers,
    match_subscribers,
)
from martline.schemas import SOURCE_TABLES, TOPIC_RECORD
from martline.sinks.database import execute
from martline.sinks.external import DatabaseTarget
from martline.sources.addresses import AddressBook
from martline.sources.tables import DEFAULT_CONNECTIONS
from martline.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from martline.streaming.service import DRAIN
from tests.awkward_tables import CLOCK_EPOCH_SECONDS
from tests.support import (
    ONE_FILE_PER_BATCH,
    SimulatedStop,
    assert_matches_sql,
    to_multiset,
    make_shuffled_topic,
)


@pytest.fixture
def database():
    return {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}


def create_source_table(database, name, df):
    """Create a Derby source table from ``df``.

    Derby uppercases unquoted identifiers and cannot compare CLOBs, so column names are
    uppercased and a view casts string columns to VARCHAR.
    """
    uppercased_df = df.toDF(*map(str.upper, df.columns))
    uppercased_df.coalesce(1).write.jdbc(database["url"], f"{name}_rows")
    columns = [
        f"CAST({column} AS VARCHAR(99)) AS {column}" if dtype == "string" else column
        for column, dtype in df.dtypes
    ]
    view_ddl = f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM {name}_rows"
    execute(df.sparkSession, view_ddl, database)


JDBC_PARTITION_OPTIONS = {
    "partitionColumn": "id",
    "lowerBound": "0",
    "upperBound": "999",
    "numPartitions": "4",
}


@pytest.mark.parametrize(
    "split, tasks", [(JDBC_PARTITION_OPTIONS, 4), ({}, DEFAULT_CONNECTIONS)]
)
def test_subscribers_are_read_over_jdbc_in_parallel(
    spark, awkward, database, split, tasks
):
    create_source_table(database, "fans", awkward.read("subscribers_restaurants"))
    resolver = AddressBook(spark, {"jdbc": database, "jdbc:fans": split})
    subscribers = resolver.table("jdbc:fans", "subscribers_restaurants").read()
    assert subscribers.select(spark_partition_id()).distinct().count() == tasks
    assert_matches_sql(
        distinct_subscriptions(subscribers), DISTINCT_SUBSCRIPTIONS, awkward.folder
    )


def test_offer_service_reads_and_writes_jdbc_tables(
    spark, awkward, database, warehouse
):
    create_source_table(database, "fans", awkward.read("subscribers_restaurants"))
    resolver = AddressBook(spark, {"jdbc": database})
    feedback = resolver.growing_table("jdbc:feedback", FEEDBACK_SCHEMA, TRIGGER_KEY)
    start_offer_service(
        awkward.topic("offer_messages"),
        resolver.table("jdbc:fans", "subscribers_restaurants"),
        TriggerOutputs(trigger_archive(spark, warehouse), feedback=feedback),
        fixed_clock(CLOCK_EPOCH_SECONDS),
        warehouse,
        DRAIN,
    ).awaitTermination()
    stored_df = spark.read.jdbc(database["url"], "feedback").drop(
        "feedback", "load_name"
    )
    assert_matches_sql(stored_df, TRIGGERS_AT_CLOCK, awkward.folder)


def test_jdbc_incremental_load_keeps_equal_timestamps_in_one_batch(
    spark, database, warehouse
):
    start = datetime(2022, 10, 1, 0, 0, 0, 1)
    timestamps = [start + timedelta(hours=hours) for hours in (0, 1, 1, 1, 30, 31, 32)]
    rates = [(ts, 430, 420, Decimal("1.25")) for ts in [*timestamps, None]]
    create_source_table(
        database, "rates", spark.createDataFrame(rates, SOURCE_TABLES["currency_rates"])
    )
    source = AddressBook(spark, {"jdbc": database}).table(
        "jdbc:rates", "currency_rates"
    )

    staging = StagingArea(spark, warehouse)
    increments = list(
        iter(lambda: staging.load_increment(RATES, source, limit=2), None)
    )
    assert [increment.rows_found for increment in increments] == [4, 2, 1]
    assert (
        sorted(row.date_update for row in staging.staged(RATES).read().collect())
        == timestamps
    )


def test_retried_jdbc_load_inserts_only_missing_rows(spark, database):
    schema = "seq bigint, client string"
    rows = [(1, "a"), (1, None), (2, "a")]
    resolver = AddressBook(spark, {"jdbc": database})
    table = resolver.growing_table("jdbc:feedback", schema, ["seq", "client"])
    table.append(spark.createDataFrame(rows[:2], schema), "first")
    table.append(spark.createDataFrame(rows, schema), "first")
    table.append(spark.createDataFrame(rows[:1], schema), "second")
    stored_df = spark.read.jdbc(database["url"], "feedback").drop("load_name")
    assert to_multiset(stored_df) == to_multiset(rows + rows[:1])


def test_jdbc_save_upserts_by_key(spark, database):
    options = {**database, "createTableColumnTypes": "name VARCHAR(20)"}
    resolver = AddressBook(spark, {"jdbc": options})
    schema = "name string, n bigint"
    resolver.save(
        spark.createDataFrame([("a", 1), ("b", 2)], schema), "jdbc:mart", ["name"]
    )
    for _ in range(2):
        resolver.save(
            spark.createDataFrame([("b", None), ("c", 3)], schema),
            "jdbc:mart",
            ["name"],
        )
    assert to_multiset(spark.read.jdbc(database["url"], "mart")) == to_multiset(
        [("a", 1), ("b", None), ("c", 3)]
    )
    tables = spark.read.jdbc(database["url"], "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert [row.TABLENAME for row in tables.collect()] == ["MART"]


class FaultInjectingTarget(DatabaseTarget):
    """Crashes the service after an upsert or a partial insert, before progress is checkpointed."""

    def upsert(self, df, key):
        super().upsert(df, key)
        raise SimulatedStop

    def insert(self, df):
        super().insert(df.limit(5))
        raise SimulatedStop


def test_jdbc_mart_is_up_to_date_after_restart(spark, database, warehouse):
    existing_rows = [("u", "tea", "held", 1_000), ("other", "tea", "held", 7)]
    column_types = "user_id VARCHAR(9), product_id VARCHAR(9), product_name VARCHAR(9)"
    target_args = (
        spark,
        "mart",
        PRODUCT_MART.plain_schema,
        database | {"createTableColumnTypes": column_types},
    )
    DatabaseTarget(*target_args).insert(
        spark.createDataFrame(existing_rows, PRODUCT_MART.plain_schema)
    )
    source = FolderTopic(spark, f"{warehouse}/keyed")
    for msg_seq, product_id, name in [
        (20, "tea", "newest"),
        (3, "tea", "late"),
        (5, "pie", "new"),
    ]:
        entry = {"product_id": product_id, "product_name": name, "quantity": msg_seq}
        record = (
            msg_seq,
            None,
            None,
            json.dumps({"payload": {"user_id": "u", "products": [entry]}}),
        )
        source.publish(spark.createDataFrame([record], TOPIC_RECORD).coalesce(1), name)

    def run_service(target):
        targets = {PRODUCT_MART: target}
        start_counter_service(
            source, warehouse, ONE_FILE_PER_BATCH, targets
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        run_service(FaultInjectingTarget(*target_args))
    run_service(DatabaseTarget(*target_args))
    expected = [("u", "tea", "newest", 1_023), ("u", "pie", "new", 5), existing_rows[1]]
    assert to_multiset(spark.read.jdbc(database["url"], "mart")) == to_multiset(
        expected
    )


def test_offer_service_writes_to_existing_table_exactly_once(
    spark, awkward, database, tmp_path
):
    target_args = (spark, "feedback", PLAIN_FEEDBACK_SCHEMA, database)
    warehouse = f"{tmp_path}/out"
    DatabaseTarget(*target_args).insert(
        spark.createDataFrame([], PLAIN_FEEDBACK_SCHEMA)
    )
    source = make_shuffled_topic(awkward, "offer_messages", tmp_path, files=2)

    def run_service(target):
        feedback = ExistingFeedback(spark, warehouse, target)
        outputs = TriggerOutputs(trigger_archive(spark, warehouse), feedback=feedback)
        subscribers = awkward.table("subscribers_restaurants")
        clock = fixed_clock(CLOCK_EPOCH_SECONDS)
        query = start_offer_service(
            source, subscribers, outputs, clock, warehouse, ONE_FILE_PER_BATCH
        )
        query.awaitTermination()

    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        run_service(FaultInjectingTarget(*target_args))
    run_service(DatabaseTarget(*target_args))
    expected_sql = f"SELECT * EXCLUDE (msg_seq), NULL::VARCHAR AS feedback FROM ({TRIGGERS_AT_CLOCK})"
    assert_matches_sql(
        spark.read.jdbc(database["url"], "feedback"), expected_sql, awkward.folder
    )


def test_backfill_inserts_missing_rows_and_preserves_existing_feedback(
    spark, awkward, database
):
    records = awkward.read("offer_messages")
    subscribers = awkward.read("subscribers_restaurants")
    active_df = filter_active_offers(
        decode_offers_at(
            records.filter("msg_seq % 2 = 0"), fixed_clock(CLOCK_EPOCH_SECONDS)
        )
    )
    existing_df = match_subscribers(active_df, subscribers).withColumn(
        "feedback", lit("seen")
    )
    feedback = DatabaseTarget(spark, "feedback", PLAIN_FEEDBACK_SCHEMA, database)
    feedback.insert(spark.createDataFrame([], PLAIN_FEEDBACK_SCHEMA))
    feedback.insert(existing_df)
    for source_df in (records, records.union(records), records):
        backfill_feedback(source_df, subscribers, feedback, CLOCK_EPOCH_SECONDS)
    stored_df = spark.read.jdbc(database["url"], "feedback")
    expected_sql = f"SELECT * EXCLUDE (msg_seq) FROM ({TRIGGERS_AT_CLOCK} UNION ALL {TRIGGERS_AT_CLOCK})"
    assert_matches_sql(stored_df.drop("feedback"), expected_sql, awkward.folder)
    assert to_multiset(stored_df.select("feedback"))["seen",] == existing_df.count() > 0


def with_kafka_metadata(df, offset, partition, day=1):
    """Simulate a broker by adding timestamp, offset and partition, with a binary key and value."""
    timestamp = lit(datetime(2030, 1, day, tzinfo=timezone.utc))
    position_columns = {"offset": lit(offset).cast("long"), "partition": lit(partition)}
    binary_columns = {name: col(name).cast("binary") for name in ("key", "value")}
    return df.withColumns(
        {"timestamp": timestamp, **position_columns, **binary_columns}
    )


def test_kafka_round_trip_preserves_sequence_number_and_timestamp(spark):
    records = [
        (7, datetime(2024, 1, 5, 10, 0, 0, 1), "ключ", "{}"),
        (-1, datetime.min, None, None),
    ]
    sent_df = to_kafka(spark.createDataFrame(records, TOPIC_RECORD), "batch-1")
    received_df = from_kafka(with_kafka_metadata(sent_df, offset=99, partition=3))
    assert to_multiset(received_df) == to_multiset(
        (*record, "batch-1") for record in records
    )


def test_external_kafka_records_are_sequenced_by_timestamp_then_partition_then_offset(
    spark,
):
    headers = "CAST(NULL AS array<struct<key string, value binary>>) AS headers"
    df = spark.range(1).selectExpr("'k' AS key", "'v' AS value", headers)
    positions = [
        (900, 0, 1),
        (901, 0, 1),
        (0, 1, 1),
        (2**40 - 1, 511, 1),
        (902, 0, 2),
        (5, 1, 2),
    ]
    records = [
        from_kafka(with_kafka_metadata(df, *position)).first() for position in positions
    ]
    sequence_numbers = [record.msg_seq for record in records]
    assert sequence_numbers == sorted(set(sequence_numbers))
    assert records[0].msg_ts == datetime(2030, 1, 1)


def test_resolver_dispatches_on_scheme_and_omits_options_from_repr(spark):
    # Dummy password used only by this test.
    resolver = AddressBook(spark, {"kafka": {"kafka.ssl.key.password": "not-a-secret"}})
    assert isinstance(resolver.topic("kafka:orders"), KafkaTopic)
    assert "not-a-secret" not in repr(resolver) + repr(resolver.topic("kafka:orders"))
    assert resolver.topic("hdfs://cluster/orders") == FolderTopic(
        spark, "hdfs://cluster/orders"
    )
    with pytest.raises(ValueError, match="jdbc"):
        resolver.table("jdbc:fans", "subscribers_restaurants")
    with pytest.raises(ValueError, match="only be read"):
        resolver.outgoing_topic("export:/orders")
