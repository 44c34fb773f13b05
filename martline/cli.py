"""Command-line interface with one subcommand per service or scheduled job."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from martline.banking import streams as bank_streams
from martline.banking.feeds import FEEDS, RATES, TRANSACTIONS
from martline.banking.mart import FIRST_RUN_DATE, MART_SCHEMA, MetricsMart
from martline.banking.staging import StagingArea, export_csv, read_csv_lines
from martline.catalog import QUERIES, query_warehouse
from martline.counters import service as counters
from martline.counters.daily import merge_by_day, rebuild
from martline.counters.marts import MARTS, decode_keyed, order_entries
from martline.offers import messages as offer_messages
from martline.offers import service as offers
from martline.offers.backfill import ExistingFeedback, backfill_feedback
from martline.offers.subscribers import distinct_subscriptions
from martline.offers.triggers import FEEDBACK_SCHEMA, PLAIN_FEEDBACK_SCHEMA, TRIGGER_KEY
from martline.operators.decoding import filter_valid_messages
from martline.orders import service as orders
from martline.orders.messages import PLAIN_EVENT_SCHEMA
from martline.orders.quarantine import OrderQuarantine
from martline.plans import bank_flow as bank
from martline.plans.order_chain import OrderChain
from martline.session import build_session
from martline.sources.addresses import AddressBook
from martline.sources.tables import Table
from martline.sources.topics import drop_resent_records
from martline.streaming.service import Pace
from martline.vault.fallback import add_missed_lines
from martline.vault.messages import decode_enriched, product_lines
from martline.vault.reports import integrity_report
from martline.vault.service import start_vault_service
from martline.vault.store import Vault
from martline.vault.takeover import DUMP_TABLES, VaultDump, migrate_vault

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "folder for the stored tables and saved progress",
    },
    "source": {"required": True, "help": "topic to read"},
    "output": {"required": True, "help": "topic to publish to"},
    "enriched": {
        "required": True,
        "help": "topic from the staging to the vault service",
    },
    "keyed": {"required": True, "help": "topic from the vault to the counter service"},
    "subscribers": {"required": True, "help": "table of subscriptions"},
    "users": {"required": True, "help": "table of user documents"},
    "restaurants": {"required": True, "help": "table of restaurant documents"},
    "rates": {"required": True, "help": "source table of currency rates"},
    "transactions": {"required": True, "help": "source table of transactions"},
    "feedback": {"help": "feedback table (default: a folder in the warehouse)"},
    "clock": {
        "default": "live",
        "help": "'live' (default), 'arrival' or fixed epoch seconds",
    },
    "push-once": {
        "action": "store_true",
        "help": "notify a client only once per campaign",
    },
    "latest-only": {
        "action": "store_true",
        "help": "keep only the last batch's triggers on file",
    },
    "once-per-order": {
        "action": "store_true",
        "help": "count only each order's last version",
    },
    "batch-bound": {"type": int, "help": "records (Kafka) or files (folder) per batch"},
    "interval": {
        "default": Pace.interval,
        "help": "time between polls (default: %(default)s)",
    },
    "drain": {"action": "store_true", "help": "work off what is there, then stop"},
    "format": {
        "default": "console",
        "help": "Spark stream output (default: %(default)s)",
    },
    "path": {"help": "folder to write the rows to"},
    "rate-limit": {
        "type": int,
        "default": RATES.batch_limit,
        "help": "rates per increment",
    },
    "transaction-limit": {
        "type": int,
        "default": TRANSACTIONS.batch_limit,
        "help": "transactions per increment",
    },
    "table": {
        "required": True,
        "choices": FEEDS_BY_NAME,
        "help": "staging table to load",
    },
    "csv": {"required": True, "help": "folder of CSV files"},
    "delivery": {
        "required": True,
        "help": "name of the delivery; a name is loaded only once",
    },
    "first": {
        "type": date.fromisoformat,
        "default": FIRST_RUN_DATE,
        "help": "first run date",
    },
    "last": {"type": date.fromisoformat, "default": date.max, "help": "last run date"},
    "run-date": {"type": date.fromisoformat, "help": "compute only this date"},
    "corrected": {
        "action": argparse.BooleanOptionalAction,
        "help": "use one rate per day and a three-part key (default: as the mart has it)",
    },
    "base-currency": {"type": int, "help": "default: as the mart has it, at first 420"},
    "settings": {"help": "existing settings table whose marks to start from"},
    "as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "date by which rows age",
    },
    "hubs": {"required": True, "help": "table of the existing vault's hub rows"},
    "links": {"required": True, "help": "table of its link rows"},
    "satellites": {"required": True, "help": "table of its satellite rows"},
    "existing": {
        "help": "existing feedback table that has only the eleven plain columns"
    },
    "events-to": {"help": "your table of order events, to keep current"},
    "products-to": {"help": "your table of user-product counters, to keep current"},
    "categories-to": {"help": "your table of user-category counters, to keep current"},
    "metrics-to": {"help": "your table of daily metrics, to keep current"},
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "tables": {"required": True, "help": "folder of exported tables"},
    "statement": {"required": True, "help": "Spark SQL over the stored tables"},
    "before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day to leave out",
    },
    "to": {
        "help": "new Parquet folder or jdbc:NAME for all rows (default: show the first rows)"
    },
    "key": {
        "nargs": "+",
        "default": (),
        "help": "columns by which a database table is upserted",
    },
}

Command = Callable[[AddressBook, Namespace], None]
COMMANDS: dict[Command, Sequence[str]] = {}
PACE = ("batch-bound", "interval", "drain")
RESULT = ("to", "key")
BANK = ("rates", "transactions", "warehouse")
TRIGGERING = ("feedback", "existing", "clock", "push-once", "latest-only")


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the named ``OPTIONS``."""

    def register(function: Command) -> Command:
        COMMANDS[function] = options
        return function

    return register


def _pace(args: Namespace) -> Pace:
    return Pace(args.batch_bound, args.interval, args.drain)


def _clock(choice: str) -> Column:
    clocks = {
        "live": offer_messages.live_clock,
        "arrival": offer_messages.arrival_clock,
    }
    return (
        clocks[choice]()
        if choice in clocks
        else offer_messages.fixed_clock(int(choice))
    )


def _documents(resolver: AddressBook, args: Namespace) -> tuple[Table, Table]:
    users = resolver.table(args.users, "user_documents")
    return users, resolver.table(args.restaurants, "restaurant_documents")


def _read_keyed_entries(resolver: AddressBook, args: Namespace) -> DataFrame:
    topic = resolver.topic(args.source, "keyed_order_messages")
    return order_entries(decode_keyed(drop_resent_records(topic.read(), topic)))


def _bank_sources(resolver: AddressBook, args: Namespace) -> tuple[Table, Table]:
    rates = resolver.table(args.rates, "currency_rates")
    return rates, resolver.table(args.transactions, "bank_transactions")


def _read_settings(resolver: AddressBook, args: Namespace) -> DataFrame | None:
    return (
        resolver.table(args.settings, "srv_wf_settings").read()
        if args.settings
        else None
    )


def _save_or_show(df: DataFrame, resolver: AddressBook, args: Namespace) -> None:
    if args.to:
        resolver.save(df, args.to, args.key)
    else:
        df.show(truncate=40)


def _await_termination(*services: StreamingQuery) -> None:
    """Block until all services terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([service.awaitTermination(1) for service in services]):
            pass
    finally:
        for service in services:
            service.stop()


@command("source", "subscribers", "output", "warehouse", *TRIGGERING, *PACE)
def trigger_offers(resolver: AddressBook, args: Namespace) -> None:
    """Write push triggers for offers to a folder, a feedback table and an output topic."""
    spark, warehouse = resolver.spark, args.warehouse
    if args.existing:
        existing_table = resolver.growing_target(args.existing, PLAIN_FEEDBACK_SCHEMA)
        feedback = ExistingFeedback(spark, warehouse, existing_table)
    else:
        address = args.feedback or f"{warehouse}/subscribers_feedback"
        feedback = resolver.growing_table(address, FEEDBACK_SCHEMA, TRIGGER_KEY)
    outputs = offers.TriggerOutputs(
        archive=None if args.latest_only else offers.trigger_archive(spark, warehouse),
        latest=offers.latest_triggers(spark, warehouse) if args.latest_only else None,
        feedback=feedback,
        topic=resolver.outgoing_topic(args.output),
    )
    service = offers.start_offer_service(
        resolver.topic(args.source, "offer_messages"),
        resolver.table(args.subscribers, "subscribers_restaurants"),
        outputs,
        _clock(args.clock),
        warehouse,
        _pace(args),
        push_once=args.push_once,
    )
    _await_termination(service)


@command("source", "subscribers", "existing", "clock")
def backfill_triggers(resolver: AddressBook, args: Namespace) -> None:
    """Backfill missing triggers into an existing feedback table for a fixed --clock."""
    if not (args.existing and args.clock.isdigit()):
        raise ValueError("A backfill needs --existing, and --clock in epoch seconds")
    backfill_feedback(
        resolver.topic(args.source, "offer_messages").read(),
        resolver.table(args.subscribers, "subscribers_restaurants").read(),
        resolver.growing_target(args.existing, PLAIN_FEEDBACK_SCHEMA),
        int(args.clock),
    )


@command("source", "warehouse", "format", "path", *PACE)
def inspect_offers(resolver: AddressBook, args: Namespace) -> None:
    """Show or save every decoded offer record alongside its raw text."""
    source = resolver.topic(args.source, "offer_messages")
    options = {"path": args.path} if args.path else {}
    _await_termination(
        offers.start_inspection(
            source, args.warehouse, _pace(args), args.format, options
        )
    )


@command("subscribers", *RESULT)
def list_subscribers(resolver: AddressBook, args: Namespace) -> None:
    """Show or save the deduplicated subscriptions."""
    subscribers = resolver.table(args.subscribers, "subscribers_restaurants")
    _save_or_show(distinct_subscriptions(subscribers.read()), resolver, args)


@command("source", "users", "restaurants", "output", "warehouse", "events-to", *PACE)
def stage_orders(resolver: AddressBook, args: Namespace) -> None:
    """Stage raw order events, publish enriched orders and quarantine failures."""
    source = resolver.topic(args.source, "order_messages")
    output = resolver.outgoing_topic(args.output)
    documents = _documents(resolver, args)
    policy = _pace(args)
    target = args.events_to and resolver.keyed_target(
        args.events_to, PLAIN_EVENT_SCHEMA
    )
    _await_termination(
        orders.start_staging_service(
            source, *documents, output, args.warehouse, policy, target
        )
    )


@command("users", "restaurants", "output", "warehouse")
def replay_quarantine(resolver: AddressBook, args: Namespace) -> None:
    """Retry the quarantined orders and publish those that now resolve."""
    quarantine = OrderQuarantine(resolver.spark, args.warehouse)
    users, restaurants = _documents(resolver, args)
    released = quarantine.replay(
        users.read(), restaurants.read(), resolver.outgoing_topic(args.output)
    )
    print(f"released {released.count()} messages")


@command("source", "warehouse", *PACE)
def monitor_orders(resolver: AddressBook, args: Namespace) -> None:
    """Track hourly volume and lateness metrics for raw orders."""
    source = resolver.topic(args.source, "order_messages")
    _await_termination(orders.start_intake_monitor(source, args.warehouse, _pace(args)))


@command("source", "output", "warehouse", *PACE)
def load_vault(resolver: AddressBook, args: Namespace) -> None:
    """Load enriched orders into the vault and publish them with surrogate keys."""
    source = resolver.topic(args.source, "enriched_order_messages")
    output = resolver.outgoing_topic(args.output)
    _await_termination(start_vault_service(source, output, args.warehouse, _pace(args)))


@command("hubs", "links", "satellites", "source", "output", "warehouse", *PACE)
def take_over_vault(resolver: AddressBook, args: Namespace) -> None:
    """Migrate another system's vault, preserving its surrogate keys, then run load-vault."""
    tables = map(resolver.table, (args.hubs, args.links, args.satellites), DUMP_TABLES)
    migrate_vault(VaultDump(*(table.read() for table in tables)), args.warehouse)
    load_vault(resolver, args)


@command("warehouse", *RESULT)
def check_vault(resolver: AddressBook, args: Namespace) -> None:
    """Count orphaned link and satellite rows, whose hub keys are missing from the hubs."""
    _save_or_show(
        integrity_report(Vault(resolver.spark, args.warehouse)), resolver, args
    )


@command("source", "warehouse", "once-per-order", "products-to", "categories-to", *PACE)
def count_orders(resolver: AddressBook, args: Namespace) -> None:
    """Maintain running totals of ordered quantities per user."""
    source = resolver.topic(args.source, "keyed_order_messages")
    addresses = zip(MARTS, (args.products_to, args.categories_to))
    targets = {
        mart: resolver.keyed_target(address, mart.plain_schema)
        for mart, address in addresses
        if address
    }
    if not args.once_per_order:
        _await_termination(
            counters.start_counter_service(source, args.warehouse, _pace(args), targets)
        )
    elif targets:
        raise ValueError("--once-per-order keeps no table of yours current")
    else:
        _await_termination(
            counters.start_once_per_order_service(source, args.warehouse, _pace(args))
        )


@command("source", "warehouse", "delivery")
def count_missed(resolver: AddressBook, args: Namespace) -> None:
    """Backfill the marts with enriched orders that count-orders missed, using the vault's keys."""
    topic = resolver.topic(args.source, "enriched_order_messages")
    lines = product_lines(
        filter_valid_messages(decode_enriched(drop_resent_records(topic.read(), topic)))
    )
    add_missed_lines(
        lines, Vault(resolver.spark, args.warehouse), args.warehouse, args.delivery
    )


@command("source", "warehouse", "before")
def count_days(resolver: AddressBook, args: Namespace) -> None:
    """Merge uncounted messages into the marts by day. A batch alternative to count-orders."""
    entries = _read_keyed_entries(resolver, args)
    for mart in MARTS:
        merge_by_day(
            entries.filter(entries.msg_ts.cast("date") < args.before),
            mart,
            args.warehouse,
        )


@command("source", "warehouse")
def rebuild_counters(resolver: AddressBook, args: Namespace) -> None:
    """Rebuild both counter marts from a topic. Let count-orders drain the topic first."""
    for mart in MARTS:
        rebuild(_read_keyed_entries(resolver, args), mart, args.warehouse)


@command("source", "users", "restaurants", "enriched", "keyed", "warehouse", *PACE)
def order_chain(resolver: AddressBook, args: Namespace) -> None:
    """Run the staging, vault and counter services as one pipeline."""
    source = resolver.topic(args.source, "order_messages")
    topics = resolver.outgoing_topic(args.enriched), resolver.outgoing_topic(args.keyed)
    _await_termination(
        *OrderChain(source, *_documents(resolver, args), *topics, args.warehouse).start(
            _pace(args)
        )
    )


@command(*BANK, "settings", "rate-limit", "transaction-limit", "drain")
def stage_bank(resolver: AddressBook, args: Namespace) -> None:
    """Stage the next increment of rates and then of transactions. Schedule it every minute."""
    staging = StagingArea(
        resolver.spark, args.warehouse, _read_settings(resolver, args)
    )
    load = staging.catch_up if args.drain else staging.load_next
    load(*_bank_sources(resolver, args), args.rate_limit, args.transaction_limit)


@command("table", "csv", "delivery", "warehouse")
def load_csv(resolver: AddressBook, args: Namespace) -> None:
    """Bulk load a folder of CSV files into a staging table and its rejects table."""
    feed = FEEDS_BY_NAME[args.table]
    lines = read_csv_lines(resolver.spark, args.csv)
    StagingArea(resolver.spark, args.warehouse).load_csv(feed, lines, args.delivery)


@command("transactions", "csv")
def export_transactions(resolver: AddressBook, args: Namespace) -> None:
    """Export the source transactions to a new folder as headerless CSV."""
    export_csv(
        resolver.table(args.transactions, "bank_transactions").read(),
        TRANSACTIONS,
        args.csv,
    )


@command("warehouse", "as-of", *RESULT)
def compact_staging(resolver: AddressBook, args: Namespace) -> None:
    """Compact staged loads into sorted day, month and year partitions. Schedule it daily."""
    staging = StagingArea(resolver.spark, args.warehouse)
    staging.compact(args.as_of)
    _save_or_show(staging.period_report(), resolver, args)


@command("warehouse")
def list_superseded(resolver: AddressBook, args: Namespace) -> None:
    """List the staging folders superseded by compaction, for a retention policy to delete."""
    for feed in FEEDS:
        for path in (
            StagingArea(resolver.spark, args.warehouse).staged(feed).superseded()
        ):
            print(path)


@command(
    "warehouse", "run-date", "first", "last", "corrected", "base-currency", "metrics-to"
)
def load_metrics(resolver: AddressBook, args: Namespace) -> None:
    """Compute metrics from the staging tables for a run date or date range. Schedule it daily."""
    staging = StagingArea(resolver.spark, args.warehouse)
    target = args.metrics_to and resolver.keyed_target(args.metrics_to, MART_SCHEMA)
    mart = MetricsMart(
        resolver.spark, args.warehouse, args.corrected, args.base_currency, target
    )
    bank.load_run_dates(
        staging, mart, args.run_date or args.first, args.run_date or args.last
    )


@command(*BANK, "settings")
def bank_flow(resolver: AddressBook, args: Namespace) -> None:
    """Stage all new rates and transactions, then update the metrics mart."""
    bank.run_bank_flow(
        *_bank_sources(resolver, args),
        args.warehouse,
        settings=_read_settings(resolver, args),
    )


@command(*BANK, "settings", *RESULT)
def resume_bank(resolver: AddressBook, args: Namespace) -> None:
    """Run bank-flow, including late rates behind the watermark, and report changed amounts."""
    sources = _bank_sources(resolver, args)
    settings = _read_settings(resolver, args)
    _save_or_show(
        bank.resume_bank_flow(*sources, args.warehouse, settings), resolver, args
    )


@command(*BANK, "first", *RESULT)
def repair_late(resolver: AddressBook, args: Namespace) -> None:
    """Stage late rates and transactions behind the watermarks and restate the affected dates."""
    changes = bank.repair_late_rows(
        *_bank_sources(resolver, args), args.warehouse, args.first
    )
    _save_or_show(changes, resolver, args)


@command("source", "rates", "warehouse", *PACE)
def stream_bank(resolver: AddressBook, args: Namespace) -> None:
    """Maintain live daily metrics and the current status of every operation."""
    source = resolver.topic(args.source, "bank_transactions")
    rates = resolver.table(args.rates, "currency_rates")
    _await_termination(
        bank_streams.start_live_metrics(source, rates, args.warehouse, _pace(args)),
        bank_streams.start_operation_tracking(source, args.warehouse, _pace(args)),
    )


@command("statement", "warehouse", *RESULT)
def sql(resolver: AddressBook, args: Namespace) -> None:
    """Query the warehouse tables, or export a mart for a dashboard."""
    _save_or_show(
        query_warehouse(resolver.spark, args.warehouse, args.statement), resolver, args
    )


@command("name", "tables", *RESULT)
def query(resolver: AddressBook, args: Namespace) -> None:
    """Run a named query over exported tables."""
    _save_or_show(QUERIES[args.name](resolver.spark, args.tables), resolver, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martline",
        epilog="A topic is kafka:NAME, a folder or export:PATH. A table is jdbc:NAME or a path.",
    )
    parser.add_argument(
        "--connections", type=Path, help="JSON file of kafka and jdbc options"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in COMMANDS.items():
        name = function.__name__.replace("_", "-")
        summary = inspect.getdoc(function)
        subparser = subcommands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=function)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subcommands.add_parser("list-queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martline").setLevel(logging.INFO)
    connections = json.loads(args.connections.read_text()) if args.connections else {}
    args.run(
        AddressBook(build_session(f"martline {args.run.__name__}"), connections), args
    )
