"""Run the monitoring service, its upkeep jobs and the reports from a shell or a scheduler."""

import inspect
import logging
import pkgutil
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from harborspark import tables
from harborspark.functions.time import as_utc
from harborspark.jobs import anomalies, compaction, lake, loading, setup
from harborspark.operators.alerts import AlertChannel
from harborspark.operators.listings import container_history
from harborspark.plans.index import discover_plans
from harborspark.plans.workspace import get_exported_port_state, get_exported_tables
from harborspark.session import build_session
from harborspark.settings import Limits, PortBounds
from harborspark.sources.catalog import publish
from harborspark.sources.dataset import Dataset
from harborspark.sources.relational import Database
from harborspark.sources.store import Store
from harborspark.sources.topic import FileSource, Topic
from harborspark.streaming.service import MonitoringService, ServiceSettings

LIMIT_OPTIONS = (
    "max_temperature",
    "min_battery",
    "max_speed_kmh",
    "max_movement_m",
    "offline_minutes",
)
PARTITIONED_TABLES = {
    table.name: table
    for table in (
        tables.SENSOR_EVENTS,
        tables.ANOMALIES,
        tables.QUARANTINE,
        *tables.LAKE_TIERS,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(arguments)
    options.command(options)


def plans(_: Namespace) -> None:
    """List the plans that run can execute."""
    for name, plan in discover_plans().items():
        print(f"{name:32}{_get_docstring_summary(plan)}")


def run(options: Namespace) -> None:
    """Run one plan over a dataset folder."""
    _write_or_show(
        discover_plans()[options.plan](build_session(), options.dataset), options
    )


def init(options: Namespace) -> None:
    """Create a store's missing tables and load registry lines into it."""
    store = _store(options)
    if options.dataset:
        setup.create_tables(
            store, **get_exported_tables(Dataset(store.spark, options.dataset))
        )
    sensor_lines = _read_table(
        store.spark, tables.SENSOR_REGISTRATIONS, options.sensors
    )
    vessel_lines = _read_table(
        store.spark, tables.VESSEL_REGISTRATIONS, options.vessels
    )
    setup.init_store(store, sensor_lines, vessel_lines, datetime.now(UTC))


def serve(options: Namespace) -> None:
    """Consume messages into a store, with sweeps, gold refreshes and alerts."""
    source = (
        Topic(options.brokers, options.topic)
        if options.topic
        else FileSource(options.folder)
    )
    send = options.sender and pkgutil.resolve_name(options.sender)
    settings = ServiceSettings(
        options.store,
        options.replica,
        _build_limits(options),
        alerts=AlertChannel(send, options.bot_id, options.chat_id) if send else None,
        partitions=options.partitions,
        accept_disorder=options.accept_disorder,
    )
    service = MonitoringService(source.stream(build_session()), settings)
    if options.once:
        service.run_once(options.at)
        return
    asked_to_stop = threading.Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: asked_to_stop.set())
    service.start()
    try:
        service.wait(asked_to_stop.is_set)
    finally:
        service.stop()


def sql(options: Namespace) -> None:
    """Query a store's five tables and five views."""
    store = _store(options)
    publish(store, options.as_of)
    _write_or_show(store.spark.sql(options.query), options)


def history(options: Namespace) -> None:
    """Show the newest stored events of one container."""
    events = _store(options).read(tables.SENSOR_EVENTS)
    _write_or_show(container_history(events, options.container, options.limit), options)


def sweep(options: Namespace) -> None:
    """Deactivate and report the sensors that have gone silent."""
    anomalies.sweep_offline_sensors(
        _store(options), options.at or datetime.now(UTC), _build_limits(options)
    )


def resolve(options: Namespace) -> None:
    """Apply operators' requests to resolve anomalies."""
    store = _store(options)
    anomalies.resolve(
        store, _read_table(store.spark, tables.RESOLUTION_REQUESTS, options.requests)
    )


def release(options: Namespace) -> None:
    """Process the quarantined messages whose vessel has since been registered."""
    loading.replay_quarantine(_store(options), apply_under=_build_limits(options))


def backfill(options: Namespace) -> None:
    """Rebuild the tables from an earlier export and a store's bronze files."""
    source = _store(options)
    loading.backfill(
        source.snapshot(),
        get_exported_port_state(Dataset(source.spark, options.dataset)),
        Store(source.spark, options.target),
        options.first_day,
        options.last_day,
        _build_limits(options),
    )


def replicate(options: Namespace) -> None:
    """Copy one day of the lake, or each, to a second root."""
    source = _store(options).snapshot()
    target = Store(source.store.spark, options.target)
    days = [options.day] if options.day else lake.list_lake_days(source)
    failed = [
        day
        for day in days
        if "failed" in lake.replicate_day(source, target, day).values()
    ]
    if failed:
        raise SystemExit(f"incomplete copies of {', '.join(map(str, failed))}")


def compact(options: Namespace) -> None:
    """Merge the small files of a table."""
    table = PARTITIONED_TABLES[options.table]
    compaction.compact(_store(options), table, options.partition, options.drop_copies)


def export(options: Namespace) -> None:
    """Bring a relational mirror of the five tables up to date."""
    Database(options.jdbc_url).export(_store(options).snapshot())


def _build_parser() -> ArgumentParser:
    store = ArgumentParser(add_help=False)
    store.add_argument(
        "store", help="root folder of the store, as a path or Hadoop URI"
    )

    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    limits = ArgumentParser(add_help=False)
    for name in LIMIT_OPTIONS:
        default = getattr(Limits, name)
        flag = f"--{name.replace('_', '-')}"
        limits.add_argument(
            flag, type=type(default), default=default, help="default %(default)s"
        )
    edges = ("SOUTH", "NORTH", "WEST", "EAST")
    limits.add_argument("--bounds", type=float, nargs=4, metavar=edges, default=())

    parser = ArgumentParser(prog="harborspark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__
        about = _get_docstring_summary(command)
        added = commands.add_parser(
            name, parents=parents, help=about, description=about
        )
        added.set_defaults(command=command)
        return added

    add(plans)

    command = add(run, output)
    command.add_argument("plan", choices=discover_plans(), metavar="plan")
    command.add_argument(
        "dataset", help="folder with one Parquet file or folder per table"
    )

    command = add(init, store)
    command.add_argument(
        "--dataset", help="start from the tables exported to this folder"
    )
    command.add_argument("--sensors", help="Parquet registry lines of sensors")
    command.add_argument("--vessels", help="Parquet registry lines of vessels")

    command = add(serve, store, limits)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="Kafka topic to consume")
    source.add_argument("--folder", help="folder of Parquet message files to consume")
    command.add_argument(
        "--brokers", default="localhost:9092", help="Kafka bootstrap servers"
    )
    command.add_argument("--replica", help="second root to copy the lake to")
    command.add_argument(
        "--once", action="store_true", help="catch up, sweep, tidy and exit"
    )
    command.add_argument(
        "--at", type=_moment, help="time that --once sweeps to; default now"
    )
    command.add_argument(
        "--partitions", type=int, default=1, help="partitions that sweeps await"
    )
    command.add_argument(
        "--accept-disorder", action="store_true", help="let late files through"
    )
    command.add_argument(
        "--sender", help="function that sends one alert, as module:name"
    )
    command.add_argument("--bot-id")
    command.add_argument("--chat-id")

    command = add(sql, store, output)
    command.add_argument("query")
    command.add_argument(
        "--as-of", type=_moment, help="time to look back from; default now"
    )

    command = add(history, store, output)
    command.add_argument("container")
    command.add_argument(
        "--limit", type=int, default=50, help="default %(default)s, at most 500"
    )

    add(sweep, store, limits).add_argument("--at", type=_moment, help="default now")
    add(resolve, store).add_argument("requests", help="Parquet resolve requests")
    add(release, store, limits)

    command = add(backfill, store, limits)
    command.add_argument(
        "dataset", help="export of the tables as they were before the first day"
    )
    command.add_argument("target", help="store whose tables are replaced by the result")
    command.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    command.add_argument("--last-day", type=date.fromisoformat, default=date.max)

    command = add(replicate, store)
    command.add_argument("target")
    command.add_argument("--day", type=date.fromisoformat)

    command = add(compact, store)
    command.add_argument("table", choices=PARTITIONED_TABLES)
    command.add_argument(
        "--partition", action="append", help="a month or day; default all"
    )
    command.add_argument(
        "--drop-copies", action="store_true", help="also remove resent copies"
    )

    add(export, store).add_argument("jdbc_url")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _store(options: Namespace) -> Store:
    return Store(build_session(), options.store)


def _build_limits(options: Namespace) -> Limits:
    values = {name: getattr(options, name) for name in LIMIT_OPTIONS}
    return Limits(**values, bounds=PortBounds(*options.bounds))


def _read_table(
    spark: SparkSession, table: tables.Table, location: str | None
) -> DataFrame:
    return (
        spark.read.schema(table.ddl).parquet(location)
        if location
        else table.empty(spark)
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
