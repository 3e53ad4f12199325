"""Date and timestamp functions that are independent of the Spark session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from layover import settings
from layover.functions.values import ColumnOrName, to_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def bucket(value: ColumnOrName, width: int) -> Column:
    """Return the index of the fixed-width bucket that contains the value."""
    return F.floor(to_column(value) / width)


def timestamp_literal(value: datetime) -> Column:
    """Build a timestamp literal with microsecond precision for any year."""
    return F.timestamp_micros(
        F.lit((value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1))
    )


def micros_to_datetime(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        bucket(F.unix_seconds(instant), SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(instant: ColumnOrName) -> Column:
    return F.timestamp_seconds(
        bucket(F.unix_seconds(instant), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def local_date(instant: ColumnOrName) -> Column:
    return utc_date(F.from_utc_timestamp(instant, settings.local_zone()))


def local_hour(instant: ColumnOrName) -> Column:
    local_seconds = F.unix_seconds(F.from_utc_timestamp(instant, settings.local_zone()))
    return F.pmod(bucket(local_seconds, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def service_day_start(service_date: ColumnOrName) -> Column:
    """Return the start of a service day in epoch seconds. Schedule times are offsets from it.

    GTFS defines it as local noon minus twelve hours, which is midnight except on daylight saving transition days.
    """
    noon = F.timestamp_seconds(
        F.unix_date(service_date).cast("long") * SECONDS_PER_DAY + 12 * SECONDS_PER_HOUR
    )
    return (
        F.unix_seconds(F.to_utc_timestamp(noon, settings.local_zone()))
        - 12 * SECONDS_PER_HOUR
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each timestamp to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)
