"""Command-line interface: run ``python -m layover COMMAND`` or ``spark-submit layover/__main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from layover import catalog, schemas, session
from layover.analytics import observed_schedule
from layover.ingest import compaction, layout, schedules, weather
from layover.lake import LANDING_TIME_COLUMNS, Lake
from layover.plans import (
    arrivals,
    cleaned_layer,
    live,
    mart,
    publishing,
    raw_layer,
    refresh,
    upkeep,
)
from layover.plans.trip_store import TripStore
from layover.sinks.packs import TARGET_FILE_BYTES
from layover.sinks.versions import VersionedLake
from layover.sources import landing
from layover.streaming import control, ingestion

Arguments = argparse.Namespace

PATH_HELP = {
    "landed": "folder of the landed tables",
    "raw": "root of the raw tables",
    "lake": "root of a raw layer with versions",
    "data": "folder of the tables to read",
    "source": "folder that holds gtfs/ and weather/",
    "polls": "folder in which polls land",
    "output": "where to write",
    "checkpoint": "folder in which the stream keeps its progress",
}

DATES_OPTION = {
    "nargs": "+",
    "type": date.fromisoformat,
    "metavar": "DATE",
    "help": "default: all",
}
STATIONS_OPTION = {
    "nargs": "+",
    "metavar": "STATION",
    "help": "of the daily weather; default: all",
}
RUN_ID_OPTION = {
    "required": True,
    "help": "the same id resumes a stopped run; a new one runs again",
}

# Data is assumed to land within this interval of being fetched.
SETTLING_TIME = timedelta(minutes=15)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the landed tables into the raw layer."""
    raw_layer.load(
        Lake(spark, args.landed, args.since, args.until),
        args.raw,
        args.run_id,
        args.jobs,
        args.stations,
    )
    raw_layer.get_table_sizes(spark, args.raw).orderBy("table_name").show(
        truncate=False
    )


def load_arrivals(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load newly landed data into a versioned raw layer."""
    until = args.until or datetime.now(UTC) - SETTLING_TIME
    print(
        "version",
        arrivals.load(spark, args.landed, args.lake, args.since, until, args.stations),
    )


def load_stragglers(spark: SparkSession, args: Arguments) -> None:
    """Load late-arriving data for already processed time ranges into a versioned raw layer."""
    print(
        "version",
        arrivals.load_late_arrivals(spark, args.landed, args.lake, args.since),
    )


def stream_all(spark: SparkSession, args: Arguments) -> None:
    """Stream all three feeds into a versioned raw layer, along with their rejects and audit records."""
    polls = control.read_stream(spark, args.polls, schemas.FEED_POLLS)
    trigger = control.Trigger(args.interval, args.catch_up)
    files_per_batch = {feed: int(count) for feed, count in args.files}
    ingestion.start(
        polls, args.lake, args.checkpoint, trigger, files_per_batch
    ).awaitTermination()


def poll_report(spark: SparkSession, args: Arguments) -> None:
    """Show the ingestion outcomes of the polls in a versioned raw layer."""
    report = ingestion.report(spark, args.lake, args.version)
    report.orderBy("endpoint", "feed", "outcome").show(args.rows, truncate=False)


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a versioned lake from raw tables without copying them. The tables must not change afterwards."""
    raw_tables = [
        name
        for name in (*schemas.TABLE_SCHEMAS, layout.WEATHER)
        if name not in LANDING_TIME_COLUMNS
    ]
    print(
        "version",
        publishing.adopt(
            VersionedLake(spark, args.lake),
            args.name,
            Lake(spark, args.raw),
            raw_tables,
        ),
    )


def list_versions(spark: SparkSession, args: Arguments) -> None:
    """List the versions of a lake."""
    for commit in VersionedLake(spark, args.lake).log():
        print(
            commit.version,
            "rolled back" if commit.is_rollback else "published",
            commit.batch.name,
            sep="\t",
        )


def roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back a batch by publishing a new lake version that excludes it."""
    print("version", VersionedLake(spark, args.lake).roll_back(args.batch))


def pack(spark: SparkSession, args: Arguments) -> None:
    """Compact a lake's small batches into large files. Versions are unchanged, so a stream can keep writing."""
    for table, batch_count in upkeep.pack(
        VersionedLake(spark, args.lake), file_bytes=args.file_mb << 20
    ).items():
        print(f"{table}: {batch_count} batches")


def list_spent(spark: SparkSession, args: Arguments) -> None:
    """List obsolete folders that no retained lake version needs. Nothing is deleted."""
    for folder in upkeep.find_obsolete_folders(
        VersionedLake(spark, args.lake),
        args.keep_from,
        timedelta(hours=args.longest_job),
    ):
        print(folder)


def refresh_tables(spark: SparkSession, args: Arguments) -> None:
    """Refresh the cleaned tables and the route-day table from a lake's latest version."""
    for table, dates in refresh.refresh(
        VersionedLake(spark, args.lake), args.output
    ).items():
        print(f"{table}: {len(dates)} dates from {dates[0]} to {dates[-1]}")


def follow(spark: SparkSession, args: Arguments) -> None:
    """Continuously refresh downstream tables and compact the lake as new versions are published."""
    lake = VersionedLake(spark, args.lake)
    trigger = control.Trigger(args.interval, args.catch_up)
    upkeep.follow(
        lake, args.output, args.checkpoint, trigger, args.pack_every
    ).awaitTermination()


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the observed schedule as GTFS files, one folder per service day."""
    lake = Lake(spark, args.raw, cleaned=args.cleaned)
    observed_schedule.export(
        lake.stop_events, lake.stops, lake.routes, args.output, args.dates
    )


def store_by_trip(spark: SparkSession, args: Arguments) -> None:
    """Write stop events and stop times bucketed by trip, then compute delays with a shuffle-free join."""
    store = TripStore(spark, args.output)
    store.write(Lake(spark, args.raw), args.buckets, args.dates)
    store.write_delays(f"{args.output}/stop_delays", args.dates)


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of downloaded CSV files."""
    files = landing.read_files(spark, args.source)
    if args.kind == "weather":
        weather.load_history(files, args.raw)
    elif args.only_new:
        schedules.load_new_versions(files, args.raw)
    else:
        schedules.load_history(files, args.raw)


def daily_weather(spark: SparkSession, args: Arguments) -> None:
    """Load runs of the daily weather backfill."""
    responses = Lake(spark, args.landed).table("weather_responses")
    path = f"{args.raw}/{layout.DAILY_WEATHER}"
    quarantine_path = f"{args.raw}/{layout.QUARANTINE}/daily_weather"
    weather.load_daily(
        responses,
        path,
        args.run_dates,
        args.days,
        args.skip_stored,
        quarantine_path,
        args.stations,
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest one feed continuously."""
    if args.bodies:
        polls = landing.read_feed_files(spark, args.polls, args.feed, stream=True)
    else:
        polls = control.read_stream(spark, args.polls, schemas.FEED_POLLS)
    trigger = control.Trigger(args.interval, args.catch_up)
    raw_layer.start_feed_stream(
        polls, args.feed, args.raw, args.checkpoint, trigger
    ).awaitTermination()


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a live table as new data arrives."""
    trigger = control.Trigger(args.interval, args.catch_up)
    live.start(
        Lake(spark, args.data), args.job, args.output, args.checkpoint, trigger
    ).awaitTermination()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a realtime table into large files partitioned by date."""
    compaction.compact(Lake(spark, args.raw).table(args.feed), args.output, args.dates)


def clean(spark: SparkSession, args: Arguments) -> None:
    """Build the cleaned layer from the raw layer."""
    cleaned_layer.build(
        Lake(spark, args.raw), args.output, args.run_id, args.jobs, args.dates
    )


def route_days(spark: SparkSession, args: Arguments) -> None:
    """Build the route-day mart (one row per route and day) and its upstream tables."""
    mart.build(
        Lake(spark, args.raw, cleaned=args.cleaned),
        args.output,
        args.run_id,
        args.dates,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query."""
    result = catalog.queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_trigger_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--interval",
        type=int,
        default=control.EVERY_MINUTE.interval_seconds,
        metavar="SECONDS",
    )
    command.add_argument(
        "--catch-up", action="store_true", help="process what has landed, then stop"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="layover", description="Ingest, clean and model transit and weather data."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg, help=PATH_HELP[path_arg])
        return command

    command = add_command("ingest", ingest, "landed", "raw")
    command.add_argument("--run-id", **RUN_ID_OPTION)
    command.add_argument(
        "--jobs", nargs="+", choices=list(raw_layer.JOBS), default=list(raw_layer.JOBS)
    )
    command.add_argument(
        "--since",
        type=_parse_timestamp,
        metavar="TIME",
        help="load only what landed from this time on",
    )
    command.add_argument(
        "--until",
        type=_parse_timestamp,
        metavar="TIME",
        help="load only what landed before this time",
    )
    command.add_argument("--stations", **STATIONS_OPTION)

    command = add_command("arrivals", load_arrivals, "landed", "lake")
    command.add_argument(
        "--since",
        type=_parse_timestamp,
        metavar="TIME",
        help="default: from the beginning",
    )
    command.add_argument(
        "--until",
        type=_parse_timestamp,
        metavar="TIME",
        help="default: a quarter of an hour ago",
    )
    command.add_argument("--stations", **STATIONS_OPTION)

    command = add_command("stragglers", load_stragglers, "landed", "lake")
    command.add_argument(
        "--since",
        type=_parse_timestamp,
        metavar="TIME",
        help="how far back to look; default: all history",
    )

    command = add_command("stream-all", stream_all, "polls", "lake", "checkpoint")
    command.add_argument(
        "--files",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "COUNT"),
        help="per batch",
    )
    _add_trigger_arguments(command)

    command = add_command("poll-report", poll_report, "lake")
    command.add_argument("--version", type=int, help="default: the latest")
    command.add_argument("--rows", type=int, default=200, help="how many rows to show")

    add_command("adopt", adopt, "raw", "lake").add_argument(
        "--name", default="history", help="of the batch"
    )
    add_command("versions", list_versions, "lake")
    add_command("roll-back", roll_back, "lake").add_argument(
        "batch", help="its name, as the command 'versions' lists it"
    )
    add_command("refresh", refresh_tables, "lake", "output")
    add_command("pack", pack, "lake").add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size to aim at",
    )

    command = add_command("follow", follow, "lake", "output", "checkpoint")
    command.add_argument(
        "--pack-every", type=int, default=upkeep.COMPACTION_INTERVAL, metavar="BATCHES"
    )
    _add_trigger_arguments(command)

    command = add_command("spent", list_spent, "lake")
    command.add_argument(
        "--keep-from",
        type=int,
        default=0,
        metavar="VERSION",
        help="default: keep all versions",
    )
    command.add_argument(
        "--longest-job",
        type=float,
        default=upkeep.MAX_JOB_DURATION / timedelta(hours=1),
        metavar="HOURS",
    )

    command = add_command("export", export, "raw", "output")
    command.add_argument("--dates", **DATES_OPTION)
    command.add_argument(
        "--cleaned",
        metavar="FOLDER",
        help="a cleaned layer to read the stop events from",
    )

    command = add_command("store-by-trip", store_by_trip, "raw", "output")
    command.add_argument(
        "--buckets",
        type=int,
        required=True,
        help="as many as jobs on the store should have tasks",
    )
    command.add_argument("--dates", **DATES_OPTION)

    command = add_command("load-files", load_files, "source", "raw")
    command.add_argument(
        "--kind", choices=["schedules", "weather"], default="schedules"
    )
    command.add_argument(
        "--only-new",
        action="store_true",
        help="skip the schedule versions that are stored",
    )

    command = add_command("daily-weather", daily_weather, "landed", "raw")
    command.add_argument("--run-dates", **DATES_OPTION)
    command.add_argument(
        "--days",
        type=int,
        default=weather.BACKFILL_DAYS,
        help="how many days each run reaches back",
    )
    command.add_argument("--stations", **STATIONS_OPTION)
    command.add_argument(
        "--skip-stored",
        action="store_true",
        help="skip the station days that are stored",
    )

    command = add_command("stream", stream, "polls", "raw", "checkpoint")
    command.add_argument("--feed", required=True, choices=list(schemas.FEED_SCHEMAS))
    command.add_argument(
        "--bodies",
        action="store_true",
        help="the polls are .pb files instead of Parquet",
    )
    _add_trigger_arguments(command)

    command = add_command("watch", watch, "data", "output", "checkpoint")
    command.add_argument("--job", required=True, choices=list(live.JOBS))
    _add_trigger_arguments(command)

    command = add_command("compact", compact, "raw", "output")
    command.add_argument(
        "--feed", choices=list(schemas.FEED_SCHEMAS), default="trip_updates"
    )
    command.add_argument("--dates", **DATES_OPTION)

    command = add_command("clean", clean, "raw", "output")
    command.add_argument("--run-id", **RUN_ID_OPTION)
    command.add_argument(
        "--jobs",
        nargs="+",
        choices=list(cleaned_layer.JOBS),
        default=list(cleaned_layer.JOBS),
    )
    command.add_argument("--dates", **DATES_OPTION)

    command = add_command("mart", route_days, "raw", "output")
    command.add_argument("--run-id", **RUN_ID_OPTION)
    command.add_argument("--dates", **DATES_OPTION)
    command.add_argument(
        "--cleaned", metavar="FOLDER", help="a cleaned layer to read the fixes from"
    )

    command = add_command("query", query)
    command.add_argument(
        "name",
        choices=list(catalog.queries()),
        metavar="name",
        help="see the command 'queries'",
    )
    command.add_argument("data", help=PATH_HELP["data"])
    command.add_argument(
        "--output",
        help="a new Parquet folder for the result; default: show its first rows",
    )

    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in catalog.queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("layover").setLevel(logging.INFO)
    args.run(session.build(f"layover {args.command}", args.local), args)
