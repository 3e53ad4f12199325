"""Parse and deduplicate the schedule tables.

A row is valid if its ``partition_date`` parses as a date and it has a key. Deduplication is deterministic: it keeps
the first row per key and snapshot, ordering by the other columns as strings from left to right with nulls last.
A *call* is a trip's visit to a stop (a ``stop_times`` row); its times are seconds from the start of the service day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from layover import schemas
from layover.functions.geo import is_valid_coordinate
from layover.functions.values import clock, day, is_present, number, present, whole
from layover.operators.frames import with_computed
from layover.operators.ranking import first_per_key
from layover.operators.snapshots import VersionedTable
from layover.sinks.tables import overwrite_with_quarantine

# The id column of each keyed table. The stop_times key also includes stop_sequence.
ID_COLUMNS = {
    "stops": "stop_id",
    "routes": "route_id",
    "trips": "trip_id",
    "stop_times": "trip_id",
    "calendar": "service_id",
}

SERVICE_ADDED, SERVICE_REMOVED = "1", "2"


def key_columns(table_name: str) -> list[Column]:
    """Return the key expressions for a raw table. Each is null if its value is missing or invalid."""
    return [
        present(ID_COLUMNS[table_name]),
        *([whole("stop_sequence")] if table_name == "stop_times" else []),
    ]


def in_snapshots(rows: DataFrame) -> DataFrame:
    """Replace ``partition_date`` with a parsed ``snapshot_date``, dropping rows with an invalid date."""
    parsed = with_computed(rows, snapshot_date=day("partition_date"))
    return parsed.filter(F.isnotnull("snapshot_date")).drop("partition_date")


def _kept(raw: DataFrame, table_name: str, *extra_keys: str) -> DataFrame:
    id_column = ID_COLUMNS[table_name]
    value_columns = [
        name
        for name in schemas.SCHEDULE_SCHEMAS[table_name].names
        if name not in (id_column, "partition_date")
    ]
    keys = [id_column, "partition_date", *extra_keys]
    rows_with_id = raw.filter(is_present(id_column)).select(*keys, *value_columns)
    return in_snapshots(
        first_per_key(rows_with_id, keys, list(map(F.asc_nulls_last, value_columns)))
    )


def stops(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse stops. ``latitude`` and ``longitude`` are both null if the coordinates are invalid."""
    parsed = with_computed(
        _kept(raw, "stops"), latitude=number("stop_lat"), longitude=number("stop_lon")
    )
    has_valid_coordinates = is_valid_coordinate("latitude", "longitude")
    return parsed.withColumns(
        {
            name: F.when(has_valid_coordinates, F.col(name))
            for name in ("latitude", "longitude")
        }
    )


def placed(kept_stops: DataFrame) -> DataFrame:
    """Return the stops that have valid coordinates."""
    return kept_stops.filter(F.isnotnull("latitude")).drop(
        "stop_name", "stop_lat", "stop_lon"
    )


def routes(raw: DataFrame) -> DataFrame:
    return _kept(raw, "routes").withColumn("agency_id", present("agency_id"))


def trips(raw: DataFrame) -> DataFrame:
    return _kept(raw, "trips").withColumns(
        {name: present(name) for name in ("route_id", "service_id")}
    )


def calls(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse stop times. ``arrives`` and ``leaves`` each fall back to the other time when null."""
    sequenced = with_computed(raw, sequence=whole("stop_sequence")).filter(
        F.isnotnull("sequence")
    )
    deduplicated = with_computed(
        _kept(sequenced, "stop_times", "sequence"),
        arrival_clock=clock("arrival_time"),
        departure_clock=clock("departure_time"),
    )
    return deduplicated.withColumns(
        {
            "stop_sequence": F.col("sequence"),
            "stop_id": present("stop_id"),
            "arrives": F.coalesce("arrival_clock", "departure_clock"),
            "leaves": F.coalesce("departure_clock", "arrival_clock"),
        }
    ).drop("sequence")


def calendar(raw: DataFrame) -> DataFrame:
    return with_computed(
        _kept(raw, "calendar"), start_date=day("start_date"), end_date=day("end_date")
    )


def calendar_exceptions(raw: DataFrame) -> DataFrame:
    """Parse the ``calendar_dates`` rows that have a service id. The table has no key, so duplicates are retained."""
    return with_computed(
        in_snapshots(raw.filter(is_present("service_id"))), date=day("date")
    )


def trip_window() -> WindowSpec:
    """Return a window over a trip's calls in stop order. After deduplication each partition is one trip, so it is small."""
    return Window.partitionBy("trip_id", "snapshot_date").orderBy("stop_sequence")


def previous_non_null(value: Column, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def interpolated(stop_times: DataFrame) -> DataFrame:
    """Fill missing times by linear interpolation, spacing calls evenly between the nearest calls that have times."""
    reverse_window = Window.partitionBy("trip_id", "snapshot_date").orderBy(
        F.desc("stop_sequence")
    )

    def build_anchor(time_column: str) -> Column:
        return F.when(
            F.isnotnull(time_column),
            F.struct("position", F.col(time_column).alias("time")),
        )

    with_anchors = (
        stop_times.withColumn("position", F.row_number().over(trip_window()))
        .withColumn("earlier", previous_non_null(build_anchor("leaves"), trip_window()))
        .withColumn("later", previous_non_null(build_anchor("arrives"), reverse_window))
    )
    gap_seconds = F.col("later.time") - F.col("earlier.time")
    step_offset = F.col("position") - F.col("earlier.position")
    total_steps = F.col("later.position") - F.col("earlier.position")
    interpolated_time = F.col("earlier.time") + F.floor(
        gap_seconds * step_offset / total_steps
    )
    return with_anchors.select(
        "snapshot_date",
        "trip_id",
        "stop_sequence",
        "stop_id",
        F.coalesce("arrives", interpolated_time).alias("arrival_seconds"),
        F.coalesce("leaves", interpolated_time).alias("departure_seconds"),
        (F.isnull("arrives") & interpolated_time.isNotNull()).alias("interpolated"),
    )


def get_rejected_stop_times(raw: DataFrame) -> DataFrame:
    """Return the raw ``stop_times`` rows that fail validation, with a rejection ``reason``."""
    reason = (
        F.when(day("partition_date").isNull(), "no_snapshot")
        .when(~is_present("trip_id"), "no_trip")
        .when(whole("stop_sequence").isNull(), "no_sequence")
    )
    return with_computed(raw, reason=reason).filter(F.isnotnull("reason"))


def write_stop_times(raw: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write cleaned stop times partitioned by snapshot, quarantine rows with invalid keys, and return the table."""
    cleaned = interpolated(calls(raw))
    return overwrite_with_quarantine(
        cleaned,
        path,
        "snapshot_date",
        get_rejected_stop_times(raw),
        quarantine_path,
        "partition_date",
    )


def service_days(
    weekly_calendar: VersionedTable, exceptions: VersionedTable
) -> DataFrame:
    """Return the dates on which each service operates, using the snapshot in effect on each date.

    ``by_exception`` flags dates that come only from a calendar exception. Removals always take precedence.
    """
    snapshot_end_date = F.date_sub(weekly_calendar.snapshots.after("snapshot_date"), 1)
    weekday_flag = F.get(F.array(*schemas.WEEKDAYS), F.weekday("service_date"))
    regular_dates = (
        weekly_calendar.rows.dropna(subset=["start_date", "end_date"])
        .withColumns(
            {
                "first": F.greatest("start_date", "snapshot_date"),
                "last": F.least("end_date", snapshot_end_date),
            }
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("service_date", F.explode(F.sequence("first", "last")))
        .filter(weekday_flag == "1")
        .select("service_id", "service_date", F.lit("weekly").alias("rule"))
    )
    exception_dates = exceptions.rows.filter(
        F.col("exception_type").isin(SERVICE_ADDED, SERVICE_REMOVED)
        & (exceptions.snapshots.in_force("date") == F.col("snapshot_date"))
    ).select(
        "service_id",
        F.col("date").alias("service_date"),
        F.col("exception_type").alias("rule"),
    )

    return (
        regular_dates.unionByName(exception_dates)
        .groupBy("service_id", "service_date")
        .agg(
            F.bool_and(F.col("rule") != "weekly").alias("by_exception"),
            F.bool_or(F.col("rule") == SERVICE_REMOVED).alias("removed"),
        )
        .filter(~F.col("removed"))
        .drop("removed")
    )


def planned_runs(service_dates: DataFrame, cleaned_trips: VersionedTable) -> DataFrame:
    """Join each service date to its scheduled trips, using the snapshot in effect on that date."""
    return cleaned_trips.attach(
        service_dates.select("service_date", "service_id"),
        "service_date",
        ["service_id"],
    )
