"""Explicit schemas for the landed and raw tables.

Schemas are never inferred, so a batch with an all-null column has the same schema as any other.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_schedule_schema(*columns: str) -> StructType:
    return _build_schema(**dict.fromkeys([*columns, "partition_date"], TEXT))


LANDED_FILES = _build_schema(path=TEXT, modified_at=INSTANT, content=BinaryType())
FEED_POLLS = _build_schema(
    payload_id=TEXT,
    endpoint=TEXT,
    feed=TEXT,
    fetched_at=INSTANT,
    status_code=IntegerType(),
    content=BinaryType(),
)
WEATHER_RESPONSES = _build_schema(
    payload_id=TEXT,
    fetched_at=INSTANT,
    status_code=IntegerType(),
    content=BinaryType(),
    request_date=DateType(),
    request_station=TEXT,
)

VEHICLE_POSITIONS = _build_schema(
    vehicle_id=TEXT,
    trip_id=TEXT,
    route_id=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    bearing=TEXT,
    speed=TEXT,
    timestamp=TEXT,
    ingestion_time=INSTANT,
)
TRIP_UPDATES = _build_schema(
    trip_id=TEXT,
    route_id=TEXT,
    start_time=TEXT,
    start_date=TEXT,
    schedule_relationship=LONG,
    stop_id=TEXT,
    stop_sequence=LONG,
    arrival_time=LONG,
    departure_time=LONG,
    vehicle_id=TEXT,
    ingestion_time=INSTANT,
)
ALERTS = _build_schema(
    cause=LONG,
    effect=LONG,
    header=TEXT,
    description=TEXT,
    severity=LONG,
    start=LONG,
    end=LONG,
    ingestion_time=INSTANT,
    agency_id=TEXT,
    route_id=TEXT,
    stop_id=TEXT,
)
DAILY_WEATHER = _build_schema(
    station=TEXT,
    datatype=TEXT,
    value=DoubleType(),
    date=DateType(),
    ingestion_time=INSTANT,
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# GTFS columns required for cleaning. Raw schedule tables also retain any extra columns in the feed.
SCHEDULE_SCHEMAS = {
    "agency": _build_schedule_schema(
        "agency_id", "agency_name", "agency_url", "agency_timezone"
    ),
    "stops": _build_schedule_schema("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "routes": _build_schedule_schema(
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_type"
    ),
    "trips": _build_schedule_schema(
        "route_id", "service_id", "trip_id", "trip_headsign", "direction_id"
    ),
    "stop_times": _build_schedule_schema(
        "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"
    ),
    "calendar": _build_schedule_schema(
        "service_id", *WEEKDAYS, "start_date", "end_date"
    ),
    "calendar_dates": _build_schedule_schema("service_id", "date", "exception_type"),
}

# Trip geometries. These are versioned like the schedule tables, but their columns are already typed.
SHAPE_SCHEMAS = {
    "shapes": _build_schema(
        shape_id=LONG,
        shape_pt_sequence=LONG,
        shape_pt_lat=DoubleType(),
        shape_pt_lon=DoubleType(),
        partition_date=TEXT,
    ),
    "trip_shapes": _build_schema(trip_id=TEXT, shape_id=LONG, partition_date=TEXT),
}

FEED_SCHEMAS = {
    "vehicle_positions": VEHICLE_POSITIONS,
    "trip_updates": TRIP_UPDATES,
    "alerts": ALERTS,
}

TABLE_SCHEMAS = {
    "landed_files": LANDED_FILES,
    "feed_polls": FEED_POLLS,
    "weather_responses": WEATHER_RESPONSES,
    "noaa_daily_weather": DAILY_WEATHER,
    **FEED_SCHEMAS,
    **SCHEDULE_SCHEMAS,
    **SHAPE_SCHEMAS,
}
