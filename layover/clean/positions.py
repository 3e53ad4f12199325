"""Parse and deduplicate string-typed vehicle reports into GPS fixes.

A *fix* is a vehicle's position at a given second. Feeds repeat a report across polls, sometimes with different values,
so deduplication keeps the earliest ingested report and breaks ties by the lowest raw string values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.geo import is_valid_coordinate
from layover.functions.ordering import least_row
from layover.functions.times import utc_date
from layover.functions.values import (
    ColumnOrName,
    epoch,
    is_present,
    number,
    present,
    whole,
)
from layover.operators.frames import with_computed
from layover.operators.ranking import first_per_key
from layover.sinks.tables import overwrite_with_quarantine

# Sort order for deduplicating reports with the same vehicle and second.
PRECEDENCE_COLUMNS = (
    "ingestion_time",
    "trip_id",
    "route_id",
    "latitude",
    "longitude",
    "bearing",
    "speed",
    "timestamp",
)


def parsed(raw: DataFrame) -> DataFrame:
    """Add parsed ``lat``, ``lon`` and ``fix_time`` columns, and a rejection ``reason`` that is null for valid rows."""
    typed_reports = with_computed(
        raw,
        lat=number("latitude"),
        lon=number("longitude"),
        fix_time=whole("timestamp"),
    )
    reason = (
        F.when(~is_present("vehicle_id"), "no_vehicle")
        .when(~is_valid_coordinate("lat", "lon"), "no_place")
        .when(F.isnull("fix_time"), "no_time")
    )
    return typed_reports.withColumn(
        "fix_time", F.timestamp_seconds(epoch("fix_time"))
    ).withColumn("reason", reason)


def get_valid_reports(raw: DataFrame) -> DataFrame:
    return parsed(raw).filter(F.isnull("reason")).drop("reason")


def pick_preferred_report() -> Column:
    """Return an aggregate that selects the highest-precedence valid report for a vehicle and second."""
    return least_row(*PRECEDENCE_COLUMNS, carry=("lat", "lon"))


def parse_speed(column: ColumnOrName) -> Column:
    """Parse a reported speed in metres per second. Negative values become null, as feeds send -1 for "unknown"."""
    return F.when(number(column) >= 0, number(column))


def typed_columns(prefix: str = "") -> list[Column]:
    """Return a valid report's ID and coordinate columns. Use ``prefix`` to read them from a struct."""
    return [
        present(f"{prefix}trip_id").alias("trip_id"),
        present(f"{prefix}route_id").alias("route_id"),
        F.col(f"{prefix}lat").alias("latitude"),
        F.col(f"{prefix}lon").alias("longitude"),
    ]


def _fix_columns(prefix: str = "") -> list[Column | str]:
    bearing = number(f"{prefix}bearing")
    motion_columns = [
        F.when(bearing.between(0, 360), bearing).alias("bearing"),
        parse_speed(f"{prefix}speed").alias("speed"),
    ]
    return [
        "vehicle_id",
        "fix_time",
        *typed_columns(prefix),
        *motion_columns,
        f"{prefix}ingestion_time",
    ]


def fixes(raw: DataFrame) -> DataFrame:
    """Deduplicate valid reports to one typed row per vehicle and second."""
    deduplicated = first_per_key(
        get_valid_reports(raw),
        ["fix_time", "vehicle_id"],
        list(map(F.asc_nulls_last, PRECEDENCE_COLUMNS)),
    )
    return deduplicated.select(*_fix_columns())


def get_reports_with_precedence(raw: DataFrame) -> DataFrame:
    """Return all valid reports in the fix schema, plus a ``precedence`` struct of raw values for deduplication."""
    return get_valid_reports(raw).select(
        *_fix_columns(), F.struct(*PRECEDENCE_COLUMNS).alias("precedence")
    )


def first_of(reports: DataFrame) -> DataFrame:
    """Deduplicate any mix of :func:`get_reports_with_precedence` rows and fixes previously selected from such rows.

    The result is range-partitioned by time, so it can be written by date without repartitioning. Only the raw values
    are shuffled; the typed columns are re-parsed from them after deduplication.
    """
    keys = ["fix_time", "vehicle_id"]
    sort_order = [F.asc_nulls_last(f"precedence.{name}") for name in PRECEDENCE_COLUMNS]
    raw = reports.drop(
        "trip_id",
        "route_id",
        "latitude",
        "longitude",
        "bearing",
        "speed",
        "ingestion_time",
    )
    deduplicated = first_per_key(
        raw.repartitionByRange(*keys), keys, sort_order
    ).select("*", "precedence.*")
    with_coordinates = deduplicated.withColumns(
        {"lat": number("latitude"), "lon": number("longitude")}
    )
    return with_coordinates.select(
        *_fix_columns(), *[name for name in raw.columns if name not in keys]
    )


def get_fixes_with_report_counts(raw: DataFrame) -> DataFrame:
    """Return the :func:`fixes` with a ``copies`` column counting the valid reports for each."""
    return (
        get_valid_reports(raw)
        .groupBy("fix_time", "vehicle_id")
        .agg(pick_preferred_report().alias("report"), F.count("*").alias("copies"))
        .select(*_fix_columns("report."), "copies")
    )


def write_fixes(raw: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write the fixes partitioned by UTC date, quarantine invalid rows, and return the table. Idempotent."""
    cleaned = get_fixes_with_report_counts(raw).withColumn(
        "fix_date", utc_date("fix_time")
    )
    parsed_reports = parsed(raw).withColumn(
        "ingestion_date", utc_date("ingestion_time")
    )
    invalid = parsed_reports.filter(F.isnotnull("reason")).select(
        *raw.columns, "reason", "ingestion_date"
    )
    return overwrite_with_quarantine(
        cleaned, path, "fix_date", invalid, quarantine_path, "ingestion_date"
    )
