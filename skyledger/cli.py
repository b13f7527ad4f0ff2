"""Run the weather network's jobs, streams and queries."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_HISTORY_HOURS, MAX_LAG, RETENTION
from skyledger.functions.times import HOUR, MINUTE, SECOND, as_utc, utc_now
from skyledger.jobs import (
    catch_up,
    dashboard,
    end_to_end,
    maintenance,
    producer,
    relational,
    reports,
)
from skyledger.operators.stations import Register
from skyledger.plans import (
    alerting,
    analytics,
    data_quality,
    enrichment,
    ingest,
    serving,
    storage,
    streams,
)
from skyledger.runtime import scratch_scope
from skyledger.session import build_session
from skyledger.sources.jdbc import Database
from skyledger.sources.landed import read_landed
from skyledger.sources.starter_network import land_starter_network
from skyledger.sources.store import RETIRED_FOLDER, Store
from skyledger.sources.topic import open_topic
from skyledger.streaming import delivery, rollups
from skyledger.streaming.consumer import Consumer
from skyledger.streaming.runner import EVERY_30_SECONDS, UNTIL_CAUGHT_UP, await_stream

QUERIES = {
    name: function
    for module in (
        ingest,
        enrichment,
        storage,
        alerting,
        data_quality,
        serving,
        analytics,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_TOPIC_STREAMS = {
    "hourly-rollup": rollups.start_hourly_rollup,
    "sessions": rollups.start_sessions,
    "unique-readings": delivery.start_deduplication,
}

_ARGUMENTS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": sorted(_TOPIC_STREAMS)},
    "--data": {"required": True, "help": "folder of landed tables"},
    "--store": {"required": True, "help": "folder of the tables that the jobs keep"},
    "--topic": {"required": True, "help": "a folder, or kafka://host:port[/name]"},
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "ISO time to take as now, by default in UTC",
    },
    "--once": {
        "dest": "trigger",
        "action": "store_const",
        "const": UNTIL_CAUGHT_UP,
        "default": EVERY_30_SECONDS,
        "help": "stop when caught up, instead of running every 30 seconds",
    },
    "--adopt": {
        "action": "store_true",
        "help": "first import stored_current and stored_alerts",
    },
    "--sync": {
        "action": "store_true",
        "help": "send each batch to the database that spark.skyledger.jdbc.url names",
    },
    "--retention-hours": {"type": float, "default": RETENTION / HOUR},
    "--expire-every-seconds": {
        "type": float,
        "default": 1,
        "help": "least time between deletions of old rows",
    },
    "--max-lag-minutes": {"type": float, "default": MAX_LAG / MINUTE},
    "--hours": {
        "type": int,
        "default": DEFAULT_HISTORY_HOURS,
        "help": "hours of history, from 1 to 24",
    },
    "--cities": {"help": "comma-separated city filter"},
    "--compare": {
        "nargs": 2,
        "metavar": "CITY",
        "default": (None, None),
        "help": "the two cities to compare",
    },
}

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[CommandHandler, tuple[str, ...]]] = {}


def _register_command(
    name: str, *arguments: str
) -> Callable[[CommandHandler], CommandHandler]:
    def decorator(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, arguments
        return handler

    return decorator


def _resolve_now(args: Namespace) -> datetime:
    return as_utc(args.now) if args.now else utc_now()


def _get_retention(args: Namespace) -> timedelta:
    return args.retention_hours * HOUR


def _load_station_registry(spark: SparkSession, args: Namespace) -> Register:
    return Register.of(read_landed(spark, args.data, "stations"))


@_register_command("init", "--store")
def _init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create any missing weather tables and show a summary of each table."""
    return maintenance.start_up(Store(spark, args.store))


@_register_command("starter-network", "--data")
def _starter_network(spark: SparkSession, args: Namespace) -> None:
    """Seed the landing folder with a station registry and a poll list of 17 African cities."""
    land_starter_network(spark, args.data)


@_register_command("produce", "--data", "--topic", "--store")
def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish newly landed provider responses to the topic."""
    responses_df = read_landed(spark, args.data, "provider_responses", spread=True)
    poll_lists_df = read_landed(spark, args.data, "poll_lists")
    store = Store(spark, args.store)
    topic = open_topic(spark, args.topic)
    producer.produce(
        store, topic, responses_df, poll_lists_df, _load_station_registry(spark, args)
    )


@_register_command(
    "consume",
    *(
        "--data",
        "--topic",
        "--store",
        "--now",
        "--once",
        "--sync",
        "--retention-hours",
        "--expire-every-seconds",
    ),
)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the weather tables and outboxes."""
    consumer = Consumer(
        Store(spark, args.store),
        _load_station_registry(spark, args),
        clock=lambda: _resolve_now(args),
        retention=_get_retention(args),
        expiry_step=args.expire_every_seconds * SECOND,
        database=Database.from_config(spark) if args.sync else None,
    )
    await_stream(
        consumer.start(open_topic(spark, args.topic).stream(), args.trigger),
        consumer.store,
    )


@_register_command("follow", "stream", "--topic", "--store", "--once")
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run the hourly rollup, sessionization or deduplication stream on the topic."""
    store = Store(spark, args.store)
    messages_df = open_topic(spark, args.topic).stream()
    await_stream(_TOPIC_STREAMS[args.stream](messages_df, store, args.trigger), store)


@_register_command("subscribe", "--topic", "--store", "--once")
def _subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track the topic's consumed and lost offsets from now on."""
    store = Store(spark, args.store)
    await_stream(
        delivery.start_subscription(open_topic(spark, args.topic), store, args.trigger),
        store,
    )
    return delivery.read_subscription(store)


@_register_command(
    "catch-up", "--data", "--store", "--now", "--adopt", "--retention-hours"
)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill the weather tables from the landed observations in a single batch."""
    store = Store(spark, args.store)
    registry = _load_station_registry(spark, args)
    if args.adopt:
        current_df, alerts_df = (
            read_landed(spark, args.data, table)
            for table in ("stored_current", "stored_alerts")
        )
        catch_up.adopt(store, current_df, alerts_df, registry)
    catch_up.run_backfill(
        store,
        read_landed(spark, args.data, "observations"),
        registry,
        _resolve_now(args),
        _get_retention(args),
    )


@_register_command("run-all", "--data", "--topic", "--store", "--now")
def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the producer and then the consumer on a file-based topic, and show each city's status."""
    return end_to_end.run_end_to_end(
        spark, args.data, args.topic, args.store, _resolve_now(args)
    )


@_register_command("monitor", "--store", "--now", "--max-lag-minutes")
def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Raise an incident if any city's data is stale."""
    return reports.monitor_freshness(
        Store(spark, args.store), _resolve_now(args), args.max_lag_minutes * MINUTE
    )


@_register_command("summary", "--store", "--now")
def _summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write today's summary to the outbox."""
    return reports.write_daily_summary(
        Store(spark, args.store), _resolve_now(args).date()
    )


@_register_command(
    "dashboard", "--store", "--output", "--now", "--hours", "--cities", "--compare"
)
def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh all dashboard panel tables and show the headline KPIs."""
    filters = dashboard.Controls(args.hours, args.cities, *args.compare)
    return dashboard.refresh_dashboard(
        Store(spark, args.store), Store(spark, args.output), _resolve_now(args), filters
    )


@_register_command("export", "--store", "--output", "--now", "--hours", "--cities")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export current conditions and filtered history as CSV."""
    store = Store(spark, args.store)
    now = _resolve_now(args)
    current_path = dashboard.export_current(store, args.output, now)
    history_path = dashboard.export_history(
        store, args.output, now, dashboard.Controls(args.hours, args.cities)
    )
    print(
        current_path or "No current conditions to export",
        history_path or "No history to export",
        sep="\n",
    )


@_register_command("sync", "--store", "--now", "--retention-hours")
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Deliver the weather tables to the database that spark.skyledger.jdbc.url names."""
    relational.sync_store(
        Database.from_config(spark),
        Store(spark, args.store),
        _resolve_now(args),
        _get_retention(args),
    )


@_register_command("expire", "--store", "--now", "--retention-hours")
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete history and alerts older than the retention period."""
    maintenance.enforce_retention(
        Store(spark, args.store), _resolve_now(args), _get_retention(args)
    )


@_register_command("compact", "--store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate history, keeping the latest version of each reading."""
    maintenance.compact_history(Store(spark, args.store))


@_register_command("tidy", "--store")
def _tidy(spark: SparkSession, args: Namespace) -> None:
    """Compact a stopped consumer's small files, and list the replaced files that can be deleted."""
    store = Store(spark, args.store)
    maintenance.merge_small_files(store)
    print(
        *(
            store.root / f"{RETIRED_FOLDER}/{name}"
            for name in store.root.list(RETIRED_FOLDER)
        ),
        sep="\n",
    )


@_register_command("query", "name", "--data", "--save")
def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query on the landed tables."""
    result_df = QUERIES[args.name](spark, args.data)
    return result_df.write.parquet(args.save) if args.save else result_df


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"skyledger {args.command}"
    )
    with scratch_scope(spark):
        result_df = args.run(spark, args)
        if result_df is not None:
            result_df.show(truncate=40)
