"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from citymetrics.functions.times import THREE_HOURS, now, utc
from citymetrics.plans.facts import (
    backfill,
    database_jobs,
    flows,
    traffic_jobs,
    weather_jobs,
)
from citymetrics.plans.ingest import compaction, exports, hourly, polling, sweeps
from citymetrics.plans.ingest.database_loads import TrafficDatabase
from citymetrics.plans.models import queries as models
from citymetrics.plans.networks import queries as networks
from citymetrics.plans.quality import queries as quality
from citymetrics.plans.reports import queries as reports
from citymetrics.schemas import REQUEST_SCHEMA, TRAFFIC, VERTICES, WEATHER
from citymetrics.session import build_session
from citymetrics.sources.database import DatabaseTable, append_together
from citymetrics.sources.services import HttpTransport
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    Staging,
)
from citymetrics.sources.tables import (
    read_roads,
    read_weather,
    read_weather_covering_day,
    stream_table,
)
from citymetrics.streaming import alerts, ingest, jams, traffic, weather
from citymetrics.streaming.running import StreamOptions

Arguments = argparse.Namespace

_WEATHER_ROLLUP_JOBS = {
    "weather-3h": weather_jobs.run_three_hourly,
    "weather-daily": weather_jobs.run_daily,
    "weather-daily-gated": weather_jobs.run_daily_gated,
}
_TRAFFIC_ROLLUP_JOBS = {
    "traffic-daily": traffic_jobs.run_segment_rollup,
    "traffic-3h": partial(traffic_jobs.run_segment_rollup, grain=THREE_HOURS),
    "traffic-weighted": traffic_jobs.run_vertex_weighted_rollup,
}
# Streaming job name -> (start function, input table layouts).
_STREAMS = {
    "weather-3h": (weather.start_three_hour_facts, [WEATHER]),
    "weather-daily": (weather.start_gated_daily_facts, [WEATHER]),
    "weather-dedup": (weather.start_deduplication, [WEATHER]),
    "current-conditions": (weather.start_current_conditions, [WEATHER]),
    "sliding-speeds": (traffic.start_sliding_speeds, [TRAFFIC]),
    "traffic-daily": (traffic.start_segment_facts, [TRAFFIC, VERTICES]),
    "jams": (jams.start_sessions, [TRAFFIC]),
    "alerts": (alerts.start_jam_alerts, [TRAFFIC, WEATHER]),
}
_REPORTS = {
    name: query
    for module in (quality, reports, networks, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _poll(spark: SparkSession, args: Arguments) -> None:
    """Poll an API for every configured location and log the responses."""
    polling.poll(
        spark.read.parquet(args.targets),
        args.feed,
        HttpTransport(args.key_parameter, os.environ.get(args.key_variable, "")),
        Staging(spark, args.log),
        args.scheduled or now().replace(minute=0, second=0, microsecond=0),
        addresses={args.feed: args.address},
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Validate logged responses and append them to staging."""
    feed = hourly.FEEDS[args.feed]
    hourly.run_hourly_ingest(
        spark, feed, args.requests, args.landing, args.staging, args.since
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load pending CSV files from the landing directory into staging."""
    sweeps.sweep_landing(args.feed, args.landing, Staging(spark, args.staging))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small staging batches of each day before a cutoff date."""
    compaction.compact_staging(spark, args.staging, args.before or now().date())


def _database_load(spark: SparkSession, args: Arguments) -> None:
    """Load one staging batch into a SQL database exactly once."""
    url = os.environ[args.url_variable]
    staging = Staging(spark, args.staging)
    if args.feed == "weather":
        weather_df = staging.read(STAGED_WEATHER, [args.batch]).select(*WEATHER.columns)
        append_together(
            [(DatabaseTable(url, args.schema, WEATHER.table), weather_df)], args.batch
        )
    else:
        road_dfs = (
            staging.read(table, [args.batch])
            for table in (STAGED_TRAFFIC, STAGED_VERTICES)
        )
        TrafficDatabase(DatabaseTable(url, args.schema, TRAFFIC.table)).load(
            *road_dfs, args.batch
        )


def _database_rollup(spark: SparkSession, args: Arguments) -> None:
    """Upsert both weather fact tables in a SQL database from its weather staging table."""
    staging_table = DatabaseTable(
        os.environ[args.url_variable], args.schema, WEATHER.table
    )
    run_args = (args.first_day, args.last_day, args.run_time)
    database_jobs.run_database_rollup(spark, staging_table, args.fact_schema, *run_args)


def _rollup(spark: SparkSession, args: Arguments) -> None:
    """Recompute and upsert the facts for a run date."""
    days = args.run_date and [args.run_date]
    if args.table in _TRAFFIC_ROLLUP_JOBS:
        staged_dfs = read_roads(spark, args.staging, days)
    elif args.table == "weather-daily-gated":
        staged_dfs = [read_weather_covering_day(spark, args.staging, args.run_date)]
    else:
        staged_dfs = [read_weather(spark, args.staging, days)]
    rollup = (_WEATHER_ROLLUP_JOBS | _TRAFFIC_ROLLUP_JOBS)[args.table]
    rollup(*staged_dfs, args.warehouse, args.run_date, args.run_time)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Add the day-to-date traffic facts to the snapshot history."""
    run_time = args.run_time or now()
    road_dfs = read_roads(
        spark, args.staging, [traffic_jobs.get_snapshot_day(run_time)]
    )
    traffic_jobs.take_snapshot(*road_dfs, args.warehouse, run_time)


def _flow(spark: SparkSession, args: Arguments) -> None:
    """Ingest new responses and refresh the facts for every affected day."""
    run_flow = (
        flows.run_weather_flow if args.feed == "weather" else flows.run_traffic_flow
    )
    requests_df = polling.read_request_log(spark, args.requests, args.feed, args.since)
    run_flow(requests_df, Staging(spark, args.staging), args.warehouse, args.run_time)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill both weather fact tables, skipping days completed by an earlier backfill."""
    weather_df = read_weather(spark, args.staging)
    backfill.run_backfill(
        weather_df, args.warehouse, args.first_day, args.last_day, args.run_time
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export staged data as CSV."""
    if args.feed == "weather":
        exports.export_weather(read_weather(spark, args.staging), args.output)
    else:
        exports.export_traffic(*read_roads(spark, args.staging), args.output)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report, quality check or model on a directory of tables and write it as Parquet."""
    _REPORTS[args.name](spark, args.tables).write.parquet(args.output)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table by streaming Parquet files from <inbox>/<table name>."""
    start_query, layouts = _STREAMS[args.job]
    streams = [
        stream_table(spark, f"{args.inbox}/{layout.table}", layout.schema)
        for layout in layouts
    ]
    options = StreamOptions(args.checkpoint, args.every)
    start_query(*streams, args.warehouse, options).awaitTermination()


def _stream_answers(spark: SparkSession, args: Arguments) -> None:
    """Stream logged responses from Parquet files in the inbox directory into staging."""
    requests_df = stream_table(spark, args.inbox, REQUEST_SCHEMA)
    staging = Staging(spark, args.staging)
    options = StreamOptions(args.checkpoint, args.every)
    feed = hourly.FEEDS[args.feed]
    ingest.start_request_ingest(requests_df, feed, staging, options).awaitTermination()


def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV files from the landing directory into staging."""
    staging = Staging(spark, args.staging)
    options = StreamOptions(args.checkpoint, args.every)
    ingest.start_landing_ingest(
        args.feed, args.landing, staging, options
    ).awaitTermination()


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_ARGUMENTS = {
    "feed": {"choices": hourly.FEEDS},
    "table": {"choices": [*_WEATHER_ROLLUP_JOBS, *_TRAFFIC_ROLLUP_JOBS]},
    "job": {"choices": _STREAMS},
    "name": {
        "choices": sorted(_REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--address": {"help": "the request address, with {location} and without the key"},
    "--key-parameter": {"help": "the query parameter that carries the API key"},
    "--key-variable": {"help": "the environment variable that holds the API key"},
    "--url-variable": {"help": "the environment variable that holds the JDBC address"},
    "--batch": {"help": "the name of a batch in staging"},
    "--before": {"type": date.fromisoformat, "help": "default: today"},
    "--scheduled": {
        "type": utc,
        "help": "the hour to poll for; default: the current one",
    },
    "--since": {
        "type": utc,
        "help": "the first poll to look at; default: the whole log",
    },
    "--run-date": {"type": date.fromisoformat, "help": "default: all days"},
    "--run-time": {"type": utc, "help": "default: now"},
    "--first-day": {"type": date.fromisoformat},
    "--last-day": {"type": date.fromisoformat},
    "--every": {
        "type": _minutes,
        "metavar": "MINUTES",
        "help": "default: stop when all is read",
    },
}

# Command name -> (handler, required arguments, optional arguments).
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str, str]] = {
    "poll": (
        _poll,
        "feed --targets --log --address --key-parameter --key-variable",
        "--scheduled",
    ),
    "ingest": (_ingest, "feed --requests --staging", "--landing --since"),
    "load": (_load, "feed --landing --staging", ""),
    "compact": (_compact, "--staging", "--before"),
    "database-load": (
        _database_load,
        "feed --staging --batch --url-variable --schema",
        "",
    ),
    "database-rollup": (
        _database_rollup,
        "--url-variable --schema --fact-schema",
        "--first-day --last-day --run-time",
    ),
    "rollup": (_rollup, "table --staging --warehouse", "--run-date --run-time"),
    "snapshot": (_snapshot, "--staging --warehouse", "--run-time"),
    "flow": (_flow, "feed --requests --staging --warehouse", "--since --run-time"),
    "backfill": (
        _backfill,
        "--staging --warehouse",
        "--first-day --last-day --run-time",
    ),
    "export": (_export, "feed --staging --output", ""),
    "report": (_report, "name --tables --output", ""),
    "stream": (_stream, "job --inbox --warehouse --checkpoint", "--every"),
    "stream-answers": (
        _stream_answers,
        "feed --inbox --staging --checkpoint",
        "--every",
    ),
    "stream-files": (_stream_files, "feed --landing --staging --checkpoint", "--every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citymetrics")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in required.split():
            subparser.add_argument(
                argument, **_ARGUMENTS.get(argument, {})
            ).required = True
        for argument in optional.split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.action(spark or build_session(), args)
