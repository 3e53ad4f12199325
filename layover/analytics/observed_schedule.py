"""Export observed service as GTFS schedule files, one folder per service day, for tools that read timetables."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover.functions.times import SECONDS_PER_HOUR, bucket, service_day_start
from layover.functions.values import day, is_in
from layover.operators.frames import Workspace
from layover.operators.snapshots import VersionedTable
from layover.sinks import csv_folders
from layover.sinks.csv_folders import CsvFile
from layover.sources.landing import SNAPSHOT_PREFIX, snapshot_key

RUN_KEY = ["service_date", "trip_id"]

# The columns of each file. In GTFS, a timepoint of 0 marks an approximate time.
GTFS_FILE_COLUMNS = {
    "stop_times.txt": (
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
        "timepoint",
    ),
    "trips.txt": ("route_id", "service_id", "trip_id"),
    "stops.txt": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "routes.txt": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
    ),
    "calendar_dates.txt": ("service_id", "date", "exception_type"),
}


def format_gtfs_time(seconds: Column) -> Column:
    """Format non-negative seconds as ``HH:MM:SS``. Hours may exceed 23 and have more than two digits."""
    hours, *rest = (
        part.cast("string")
        for part in (
            bucket(seconds, SECONDS_PER_HOUR),
            bucket(seconds % SECONDS_PER_HOUR, 60),
            seconds % 60,
        )
    )
    return F.concat_ws(
        ":",
        *[
            F.when(F.length(p) < 2, F.concat(F.lit("0"), p)).otherwise(p)
            for p in (hours, *rest)
        ],
    )


def build_observed_stop_times(events: DataFrame, stops: VersionedTable) -> DataFrame:
    """Convert stop events to valid GTFS stop times, each with its run's ``route_id``.

    A run needs a route and at least two events at stops with coordinates. A missing arrival or departure defaults to
    the other. Stop times must be non-decreasing, so each is raised to the running maximum within its run, and to at
    least zero; ``adjusted`` flags the rows this changed.
    """
    run_window = Window.partitionBy(*RUN_KEY)
    sequence_window = run_window.orderBy("stop_sequence")
    day_start = service_day_start("service_date")
    has_coordinates = F.isnotnull("latitude")
    calls = (
        stops.select("stop_id", "latitude")
        .attach(events, "service_date", ["stop_id"], "left")
        .withColumns(
            {
                "route_id": F.min("route_id").over(run_window),
                "calls": F.count_if(has_coordinates).over(run_window),
            }
        )
        .filter(has_coordinates & F.isnotnull("route_id") & (F.col("calls") >= 2))
        .withColumn(
            "arrives", F.unix_seconds(F.coalesce("arrival", "departure")) - day_start
        )
        .withColumn(
            "leaves", F.unix_seconds(F.coalesce("departure", "arrival")) - day_start
        )
    )
    previous_max = F.max(F.greatest("arrives", "leaves")).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    arrival = F.greatest("arrives", "before", F.lit(0))
    departure = F.greatest("leaves", arrival)
    return calls.withColumn("before", previous_max).select(
        *RUN_KEY,
        "stop_sequence",
        "route_id",
        "stop_id",
        format_gtfs_time(arrival).alias("arrival_time"),
        format_gtfs_time(departure).alias("departure_time"),
        ((arrival > F.col("arrives")) | (departure > F.col("leaves"))).alias(
            "adjusted"
        ),
    )


def _files(
    calls: DataFrame, stops: VersionedTable, routes: VersionedTable
) -> dict[str, CsvFile]:
    """Build GTFS files for the stop times and the trips, stops and routes they reference, with one service per day."""
    date_key = F.replace(F.col("service_date").cast("string"), F.lit("-"), F.lit(""))
    date_columns = {
        "folder": F.concat(F.lit(SNAPSHOT_PREFIX), date_key),
        "service_id": date_key,
        "date": date_key,
    }

    def select_distinct(*keys: str) -> DataFrame:
        return calls.select("service_date", *keys).distinct()

    tables = {
        "stop_times.txt": (
            calls.withColumn("timepoint", (~F.col("adjusted")).cast("int")),
            "trip_id",
            "stop_sequence",
        ),
        "trips.txt": (select_distinct("trip_id", "route_id"), "trip_id"),
        "stops.txt": (
            stops.attach(select_distinct("stop_id"), "service_date", ["stop_id"]),
            "stop_id",
        ),
        "routes.txt": (
            routes.attach(
                select_distinct("route_id"), "service_date", ["route_id"], "left"
            ),
            "route_id",
        ),
        "calendar_dates.txt": (
            select_distinct().withColumn("exception_type", F.lit(1)),
            "date",
        ),
    }
    return {
        name: CsvFile(
            df.withColumns(date_columns).select("folder", *GTFS_FILE_COLUMNS[name]),
            sort_columns,
        )
        for name, (df, *sort_columns) in tables.items()
    }


def export(
    events: DataFrame,
    stops: VersionedTable,
    routes: VersionedTable,
    root: str,
    dates: Iterable[date] | None = None,
) -> list[str]:
    """Write a ``GTFSyyyymmdd`` folder for each service day in ``dates`` (default: all) and return the folder names.

    Each exported day's folder is fully overwritten, and other days are left untouched. A requested day with no valid
    runs has its folder removed. A route missing from the schedule is written with only its id.
    """
    if dates is not None:
        dates = list(dates)
        events = events.filter(is_in(RUN_KEY[0], dates))
        stops = stops.covering(dates)
        routes = routes.covering(dates)
    expected_folders = [
        SNAPSHOT_PREFIX + service_date.isoformat().replace("-", "")
        for service_date in dates or ()
    ]
    with Workspace(events.sparkSession) as workspace:
        calls = workspace.keep(build_observed_stop_times(events, stops))
        return csv_folders.replace_folders(
            _files(calls, stops, routes), root, expected_folders
        )


def read_exported_stop_times(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read exported folders back into the schema of :func:`build_observed_stop_times`."""
    stop_times, trips = (
        csv_folders.read_csv_file(spark, root, folders, name, GTFS_FILE_COLUMNS[name])
        for name in ("stop_times.txt", "trips.txt")
    )
    return stop_times.join(trips, ["folder", "trip_id"]).select(
        day(snapshot_key("folder")).alias("service_date"),
        "trip_id",
        F.col("stop_sequence").cast("long"),
        "route_id",
        "stop_id",
        "arrival_time",
        "departure_time",
        (F.col("timepoint") == "0").alias("adjusted"),
    )
