"""End-to-end tests for every CLI command."""

import shlex

import pytest

from martline.banking import sql as banking_sql
from martline.catalog import QUERIES, query_warehouse, stored_tables
from martline.cli import main
from martline.counters import sql as counters_sql
from martline.offers import sql as offers_sql
from martline.offers.triggers import PLAIN_FEEDBACK_SCHEMA
from martline.orders import sql as orders_sql
from martline.plans import sql as plans_sql
from tests.awkward_tables import CLOCK_EPOCH_SECONDS
from tests.support import assert_matches_sql

DOCUMENT_ARGS = (
    "--users $IN/user_documents.parquet --restaurants $IN/restaurant_documents.parquet"
)
SUBSCRIBER_ARGS = "--subscribers $IN/subscribers_restaurants.parquet"
RATE_ARGS = "--rates $IN/currency_rates.parquet"
TRANSACTION_ARGS = "--transactions $IN/bank_transactions.parquet"
DRAIN_ARGS = "--warehouse $OUT --drain"

CATEGORY_TOTALS_SQL = (
    "SELECT category_name AS item_name, order_cnt FROM user_category_counters"
)
CHAIN_CATEGORY_TOTALS_SQL = f"""
    SELECT item_name, order_cnt FROM ({plans_sql.CHAIN_MARTS}) WHERE mart = 'category'
"""


@pytest.fixture
def run(awkward_tables, warehouse):
    """Return a CLI runner that expands $IN to the exports directory and $OUT to the warehouse."""

    def run_command(*parts):
        args = shlex.split(" ".join(parts))
        main(
            [
                arg.replace("$IN", awkward_tables).replace("$OUT", warehouse)
                for arg in args
            ]
        )

    return run_command


@pytest.fixture
def assert_stored(spark, awkward_tables, warehouse):
    def compare(query, expected_sql):
        assert_matches_sql(
            query_warehouse(spark, warehouse, query), expected_sql, awkward_tables
        )

    return compare


def test_offer_commands(spark, run, assert_stored, warehouse):
    source = "--source export:$IN/offer_messages.parquet"
    options = f"--output $OUT/pushes --clock {CLOCK_EPOCH_SECONDS} --latest-only"
    run("trigger-offers", source, SUBSCRIBER_ARGS, options, DRAIN_ARGS)
    assert_stored(
        "SELECT * EXCEPT (msg_ts) FROM latest_triggers", offers_sql.TRIGGERS_AT_CLOCK
    )

    spark.createDataFrame([], PLAIN_FEEDBACK_SCHEMA).write.parquet(f"{warehouse}/mine")
    run(
        "backfill-triggers",
        source,
        SUBSCRIBER_ARGS,
        f"--existing $OUT/mine --clock {CLOCK_EPOCH_SECONDS}",
    )
    expected_sql = f"SELECT * EXCLUDE (msg_seq) FROM ({offers_sql.TRIGGERS_AT_CLOCK})"
    assert_stored(
        f"SELECT * EXCEPT (feedback) FROM parquet.`{warehouse}/mine`", expected_sql
    )

    run("inspect-offers", source, "--format json --path $OUT/decoded", DRAIN_ARGS)
    assert spark.read.json(f"{warehouse}/decoded").count() == 250
    run("list-subscribers", SUBSCRIBER_ARGS, "--to $OUT/fans")
    assert_stored(f"FROM parquet.`{warehouse}/fans`", offers_sql.DISTINCT_SUBSCRIPTIONS)


def test_order_services_run_individually_then_chained(run, assert_stored, capsys):
    source = "--source export:$IN/order_messages.parquet"
    run("stage-orders", source, DOCUMENT_ARGS, "--output $OUT/enriched", DRAIN_ARGS)
    run("load-vault --source $OUT/enriched --output $OUT/keyed", DRAIN_ARGS)
    run("count-orders --source $OUT/keyed", DRAIN_ARGS)
    run(
        "order-chain",
        source,
        DOCUMENT_ARGS,
        "--enriched $OUT/enriched --keyed $OUT/keyed",
        DRAIN_ARGS,
    )
    assert_stored(CATEGORY_TOTALS_SQL, CHAIN_CATEGORY_TOTALS_SQL)

    run("replay-quarantine", DOCUMENT_ARGS, "--output $OUT/enriched --warehouse $OUT")
    assert "released 0 messages" in capsys.readouterr().out
    run("monitor-orders", source, DRAIN_ARGS)
    assert_stored("FROM order_intake_hourly", orders_sql.HOURLY_INTAKE)


@pytest.mark.parametrize(
    "command", ["count-days --before 2024-01-01", "rebuild-counters"]
)
def test_batch_counter_commands(run, assert_stored, command):
    run(command, "--source export:$IN/keyed_order_messages.parquet --warehouse $OUT")
    counters_query = "SELECT * EXCEPT (msg_seq, line_no) FROM user_product_counters"
    assert_stored(counters_query, counters_sql.PRODUCT_COUNTERS)


def test_bank_commands(run, assert_stored, warehouse):
    run(
        "stage-bank",
        RATE_ARGS,
        TRANSACTION_ARGS,
        "--warehouse $OUT --transaction-limit 300",
    )
    run("load-metrics --warehouse $OUT --run-date 2022-10-02 --metrics-to $OUT/mine")
    first_date_sql = (
        f"FROM ({plans_sql.MART_OF_STAGED_ROWS}) WHERE date_update = '2022-10-02'"
    )
    assert_stored("FROM global_metrics", first_date_sql)
    assert_stored(f"FROM parquet.`{warehouse}/mine/current`", first_date_sql)

    run("bank-flow", RATE_ARGS, TRANSACTION_ARGS, "--warehouse $OUT")
    run("compact-staging --warehouse $OUT --as-of 2023-01-15")
    run("list-superseded --warehouse $OUT")
    run("resume-bank", RATE_ARGS, TRANSACTION_ARGS, "--warehouse $OUT")
    run("repair-late", RATE_ARGS, TRANSACTION_ARGS, "--warehouse $OUT")
    assert_stored("FROM global_metrics", plans_sql.MART_OF_STAGED_ROWS)
    run(
        "stream-bank --source export:$IN/bank_transactions.parquet",
        RATE_ARGS,
        DRAIN_ARGS,
    )
    assert_stored("FROM live_metrics", banking_sql.DAILY_METRICS)


def test_staging_resumes_from_watermarks_in_existing_table(run, assert_stored):
    settings = "--settings $IN/srv_wf_settings.parquet"
    run("stage-bank", RATE_ARGS, TRANSACTION_ARGS, settings, "--warehouse $OUT")
    expected_sql = (
        f"SELECT amount FROM ({banking_sql.NEXT_TRANSACTIONS}) WHERE accepted"
    )
    assert_stored("SELECT amount FROM transactions", expected_sql)


def test_commands_on_migrated_vault(run, assert_stored, warehouse):
    dump_args = [
        f"--{kind} $IN/stored_{kind}.parquet"
        for kind in ("hubs", "links", "satellites")
    ]
    source = "--source export:$IN/enriched_order_messages.parquet"
    run("take-over-vault", *dump_args, source, "--output $OUT/keyed", DRAIN_ARGS)
    run("check-vault --warehouse $OUT --to $OUT/report")
    orphan_count_query = (
        f"SELECT sum(orphan_rows) AS n FROM parquet.`{warehouse}/report`"
    )
    assert_stored(orphan_count_query, "SELECT 0::BIGINT AS n")
    run("count-missed", source, "--warehouse $OUT --delivery outage")
    resolved_keys_query = """
        SELECT DISTINCT h_user_pk IS NOT NULL AS is_known, h_user_pk LIKE 'key-%' AS is_adopted
        FROM user_category_counters counters LEFT JOIN h_user ON h_user_pk = counters.user_id
    """
    assert_stored(
        resolved_keys_query,
        "SELECT true AS is_known, unnest([true, false]) AS is_adopted",
    )


def test_csv_commands(run, capsys):
    run("export-transactions", TRANSACTION_ARGS, "--csv $OUT/csv")
    run(
        "load-csv --table transactions --csv $OUT/csv --delivery monday --warehouse $OUT"
    )
    run(
        "sql --warehouse $OUT --statement 'SELECT DISTINCT reason FROM transactions_rej'"
    )
    assert "too_long" in capsys.readouterr().out


def test_named_queries_are_listed_and_run(run, assert_stored, warehouse, capsys):
    run("list-queries")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run("query --name menu_catalog --tables $IN --to $OUT/menu")
    assert_stored(f"FROM parquet.`{warehouse}/menu`", orders_sql.MENU_ITEMS)


def test_all_tables_are_empty_in_new_warehouse(spark, warehouse):
    assert all(read().isEmpty() for read in stored_tables(spark, warehouse).values())
