"""Command-line interface: `python -m roadpulse <command> ...`."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadpulse.catalog import discover_queries
from roadpulse.ingest.messages import quarantine_table
from roadpulse.ingest.repair import repair_quarantine
from roadpulse.plans import compaction, maintenance, system
from roadpulse.schemas import POLL_RESPONSE_SCHEMA, READING_SCHEMA, TABLE_SCHEMAS
from roadpulse.scratch import scratch_scope
from roadpulse.serving.api import TrafficApi
from roadpulse.serving.rules import NotFound
from roadpulse.session import build_session
from roadpulse.sources import link_list, service
from roadpulse.sources.brokers import READINGS_TOPIC, open_broker
from roadpulse.sources.database import DatabaseTable
from roadpulse.sources.datasets import stream_files
from roadpulse.sources.store import Store
from roadpulse.streaming import aggregates, monitors, processor, state
from roadpulse.streaming.jobs import Until

NOT_FOUND_STATUS = 1
BAD_ARGUMENT_STATUS = 2

# Read secrets from environment variables to keep them out of process listings.
SERVICE_URL_ENV_VAR = "ROADPULSE_SERVICE_URL"
DATABASE_PASSWORD_ENV_VAR = "ROADPULSE_DATABASE_PASSWORD"

# Streaming jobs for `watch`, each paired with its topic (None for all) or the schema of its Parquet source.
TOPIC_JOBS = {
    "feeds": (processor.FeedRouter, None),
    "latest": (state.LatestReadings, READINGS_TOPIC),
    "statistics": (aggregates.LinkStatistics, READINGS_TOPIC),
    "sliding-speed": (aggregates.SlidingSpeed, READINGS_TOPIC),
}
FOLDER_JOBS = {
    "incidents": (state.IncidentStates, TABLE_SCHEMAS["incident_reports"]),
    "poll-health": (aggregates.PollHealth, POLL_RESPONSE_SCHEMA),
    "alerts": (monitors.CongestionAlerts, READING_SCHEMA),
    "silences": (monitors.SilentLinks, READING_SCHEMA),
}

_LOCATION_HELP = {
    "store": "the store's folder",
    "link_list": "text file with one link id per line",
    "responses": "folder of landed responses",
    "broker": "kafka://host:port[,host:port], or a folder that stands in for a broker",
    "work": "folder for rejects, counts and progress",
    "reports": "folder in which incident reports land",
    "output": "folder for the job's tables and progress",
    "context": "data folder with the roads, incident reports, forecasts, cameras and requests",
    "generations": "folder below which each generation gets its own",
}


def parse_settings(function: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into kwargs for `function`, decoding non-string parameters as JSON."""
    parameters = inspect.signature(function).parameters
    kwargs = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise ValueError(f"unknown parameter {name!r}")
        annotation = parameters[name].annotation
        kwargs[name] = (
            value if str in (annotation, *get_args(annotation)) else json.loads(value)
        )
    return kwargs


def _build_database_table(
    spark: SparkSession, args: argparse.Namespace
) -> DatabaseTable:
    password = os.environ.get(DATABASE_PASSWORD_ENV_VAR)
    return DatabaseTable(
        spark,
        args.jdbc_url,
        args.jdbc_table,
        args.jdbc_user,
        password,
        args.jdbc_connections,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job by name on a data directory."""
    job = discover_queries().get(args.job)
    if job is None:
        raise ValueError(f"unknown job {args.job!r}; `jobs` lists them")
    return job(spark, args.data_dir, **parse_settings(job, args.set))


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the store's tables and load cameras."""
    system.init_store(spark, args.store, args.cameras)


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll $ROADPULSE_SERVICE_URL, a URL template with {link_id}, and write the responses to the landing table."""
    if SERVICE_URL_ENV_VAR not in os.environ:
        raise ValueError(f"set {SERVICE_URL_ENV_VAR}")
    links = link_list.assign_poll_order(
        link_list.read_numbered_lines(spark, args.link_list)
    )
    landing_table = service.open_landing_table(spark, args.responses)
    service.run_poll_cycles(
        service.TrafficService(os.environ[SERVICE_URL_ENV_VAR]),
        links,
        landing_table,
        args.cycles,
    )


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate landed responses and publish their readings."""
    broker = open_broker(spark, args.broker)
    system.collect(
        spark,
        args.link_list,
        args.responses,
        broker,
        args.work,
        args.until,
        args.batch_size,
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the readings topic into the store or a database."""
    store = Store(spark, args.store)
    table = _build_database_table(spark, args) if args.jdbc_url else store.traffic
    broker = open_broker(spark, args.broker, args.batch_size)
    system.ingest(
        spark,
        broker,
        table,
        f"{store.path}/processor",
        args.until,
        args.progress,
        args.strict,
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a derived table from a broker or a directory."""
    if args.job in TOPIC_JOBS:
        job_cls, topic = TOPIC_JOBS[args.job]
        stream = open_broker(spark, args.source, args.batch_size).stream(topic)
    else:
        job_cls, schema = FOLDER_JOBS[args.job]
        stream = stream_files(spark, args.source, schema, args.batch_size)
    job_cls(spark, args.output, **parse_settings(job_cls, args.set)).run(
        stream, args.until
    )


def match(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table of the stored readings around each incident's start time."""
    reports = stream_files(
        spark, args.reports, TABLE_SCHEMAS["incident_reports"], args.batch_size
    )
    readings = stream_files(
        spark, Store(spark, args.store).traffic.path, READING_SCHEMA, args.batch_size
    )
    job = monitors.IncidentReadings(spark, args.output)
    job.run(job.both_streams(reports, readings), args.until)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the pipeline end to end: setup, collector, processor and statistics report."""
    backlog = open_broker(spark, args.backlog) if args.backlog else None
    return system.run_system(spark, args.store, args.link_list, args.responses, backlog)


def ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Serve a single API request from the store."""
    endpoint = getattr(TrafficApi(Store(spark, args.store)), args.endpoint)
    return endpoint(**parse_settings(endpoint, args.set))


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy readings and cameras from a database into the store."""
    system.migrate(_build_database_table(spark, args), Store(spark, args.store))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing readings in the store from landed responses."""
    maintenance.backfill(
        Store(spark, args.store).traffic,
        spark.read.schema(POLL_RESPONSE_SCHEMA).parquet(args.responses),
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest all feeds, refresh the store's fused table, and serve the logged link requests from it."""
    broker = open_broker(spark, args.broker)
    return system.run_dashboard(
        broker, Store(spark, args.store), args.context, args.progress
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recover quarantined readings and report counts by outcome."""
    store = Store(spark, args.store)
    quarantine = quarantine_table(
        spark, args.quarantine or f"{store.path}/processor/quarantine"
    )
    return (
        repair_quarantine(store.traffic, quarantine)
        .read()
        .groupBy("outcome", "timestamp_substituted")
        .count()
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in the store's completed daily partitions."""
    return compaction.compact_readings(
        Store(spark, args.store).traffic, args.rows_per_file
    )


def republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish all stored readings to a broker."""
    maintenance.republish(
        Store(spark, args.store).traffic.readings(), open_broker(spark, args.broker)
    )


def retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the store's next generation, with old readings rolled up by hour, and print its path."""
    print(
        maintenance.next_generation(
            Store(spark, args.store), args.generations, args.keep_hours
        ).path
    )


def _add_command(
    subparsers, handler: Callable, *location_args: str
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        handler.__name__, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(command=handler)
    for name in location_args:
        parser.add_argument(name, help=_LOCATION_HELP[name])
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result there as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )


def _add_settings_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a parameter",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--until",
        type=Until,
        default=Until.DRAINED,
        help="drained (default), stopped or first-batch",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help="messages from Kafka, or files from a folder, per batch",
    )


def _add_database_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--jdbc-url",
        required=required,
        help="address of the database that holds the readings",
    )
    parser.add_argument("--jdbc-table", default="traffic_data")
    parser.add_argument(
        "--jdbc-user", help=f"the password is read from ${DATABASE_PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--jdbc-connections", type=int, default=8, help="most connections open at once"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadpulse", description="Road-traffic telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        command=None
    )

    command = _add_command(subparsers, run)
    command.add_argument("job", help="a name that `jobs` lists")
    command.add_argument(
        "data_dir", help="a store, or any folder with tables at <name>.parquet"
    )
    _add_settings_option(command)
    _add_result_options(command)

    command = _add_command(subparsers, init, "store")
    command.add_argument("--cameras", metavar="PARQUET", help="camera rows to load")

    command = _add_command(subparsers, poll, "link_list", "responses")
    command.add_argument("--cycles", type=int, help="default: for ever")

    command = _add_command(
        subparsers, collect, "link_list", "responses", "broker", "work"
    )
    _add_stream_options(command)

    command = _add_command(subparsers, ingest, "broker", "store")
    command.add_argument(
        "--progress", metavar="FOLDER", help="default: below the store"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="stop at a bad message instead of setting it aside",
    )
    _add_database_options(command, required=False)
    _add_stream_options(command)

    command = _add_command(subparsers, watch)
    command.add_argument("job", choices=[*TOPIC_JOBS, *FOLDER_JOBS])
    command.add_argument(
        "source",
        help=f"a broker for {', '.join(TOPIC_JOBS)}; else a folder of Parquet files",
    )
    command.add_argument("output", help=_LOCATION_HELP["output"])
    _add_settings_option(command)
    _add_stream_options(command)

    command = _add_command(subparsers, match, "store", "reports", "output")
    _add_stream_options(command)

    command = _add_command(subparsers, report, "store", "link_list", "responses")
    command.add_argument(
        "--backlog", metavar="BROKER", help="messages to ingest before the collector's"
    )
    _add_result_options(command)

    command = _add_command(subparsers, ask, "store")
    command.add_argument(
        "endpoint",
        choices=[name for name in vars(TrafficApi) if not name.startswith("_")],
    )
    _add_settings_option(command)
    _add_result_options(command)

    command = _add_command(subparsers, migrate, "store")
    _add_database_options(command, required=True)

    command = _add_command(subparsers, dashboard, "broker", "store", "context")
    command.add_argument(
        "--progress", metavar="FOLDER", help="default: below the store"
    )
    _add_result_options(command)

    command = _add_command(subparsers, repair, "store")
    command.add_argument(
        "--quarantine", metavar="FOLDER", help="default: the one that `ingest` writes"
    )
    _add_result_options(command)

    command = _add_command(subparsers, compact, "store")
    command.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    _add_result_options(command)

    _add_command(subparsers, backfill, "store", "responses")
    _add_command(subparsers, republish, "store", "broker")

    command = _add_command(subparsers, retain, "store", "generations")
    command.add_argument(
        "--keep-hours",
        type=int,
        default=maintenance.KEEP_HOURS,
        help="hours to keep unsummarised",
    )
    return parser


def _report_error(error: Exception, status: int) -> int:
    print(f"roadpulse: {error}", file=sys.stderr)
    return status


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadpulse").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            result = args.command(spark, args)
            if result is not None and args.save:
                result.write.parquet(args.save)
            elif result is not None:
                result.show(args.show, truncate=False)
    except (NotFound, FileNotFoundError) as error:
        return _report_error(error, NOT_FOUND_STATUS)
    except ValueError as error:
        return _report_error(error, BAD_ARGUMENT_STATUS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _report_error(error, NOT_FOUND_STATUS)
    return 0
