"""Cross-record consistency checks for stop times, stations, agencies and frequencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.geo import distance, is_valid_coordinate
from layover.functions.times import SECONDS_PER_DAY
from layover.functions.values import clock, number, null_to_zero, whole
from layover.operators.ranking import first_per_key
from layover.quality.conformance import spec
from layover.quality.conformance.findings import (
    FEED,
    LOCATION_COLUMNS,
    lookup_by_file,
    get_cell,
    finding_when,
    found,
)

# Upper bound on train speed, in metres per second. Scheduled times are rounded, so allow an extra minute between stops.
TOP_SPEED, ROUNDING_SECONDS = 140, 60

STOP = 0
STATION = 1
ENTRANCE = 2
BOARDING_AREA = 4


def deduplicate_file_records(
    records: DataFrame, file_name: str, key: list[str], **columns: Column
) -> DataFrame:
    """Return a file's first record per key. Duplicates are reported separately and would bloat window partitions."""
    file_records = (
        records.filter(F.col("file_name") == file_name)
        .withColumns(columns)
        .select(*LOCATION_COLUMNS, *columns)
    )
    return first_per_key(
        file_records.dropna(subset=key), [*FEED, *key], [F.col("line")]
    )


def build_stop_table(records: DataFrame) -> DataFrame:
    latitude = number(get_cell("stop_lat"))
    longitude = number(get_cell("stop_lon"))
    return deduplicate_file_records(
        records,
        "stops.txt",
        ["stop_id"],
        stop_id=get_cell("stop_id"),
        place=F.when(
            is_valid_coordinate(latitude, longitude),
            F.struct(latitude.alias("latitude"), longitude.alias("longitude")),
        ),
        kind=null_to_zero(whole(get_cell("location_type"))),
        parent=get_cell("parent_station"),
    )


def _calls(records: DataFrame) -> DataFrame:
    arrival = clock(get_cell("arrival_time"))
    departure = clock(get_cell("departure_time"))
    stop_times = deduplicate_file_records(
        records,
        "stop_times.txt",
        ["trip_id", "sequence"],
        trip_id=get_cell("trip_id"),
        sequence=whole(get_cell("stop_sequence")),
        stop_id=get_cell("stop_id"),
        arrives=F.coalesce(arrival, departure),
        leaves=F.coalesce(departure, arrival),
        untimed=F.coalesce(
            get_cell("arrival_time"), get_cell("start_pickup_drop_off_window")
        ).isNull(),
        travelled=number(get_cell("shape_dist_traveled")),
    )
    return stop_times.join(
        build_stop_table(records).select(*FEED, "stop_id", "place", "kind"),
        [*FEED, "stop_id"],
        "left",
    )


def check_trips(records: DataFrame) -> DataFrame:
    """Report single-stop trips, untimed trip ends, decreasing times, non-increasing distances and excessive speeds."""
    trip_window = Window.partitionBy(*FEED, "trip_id").orderBy("sequence")
    preceding_window = trip_window.rowsBetween(Window.unboundedPreceding, -1)
    stop_times = _calls(records).withColumns(
        {
            "is_first": F.lag("line").over(trip_window).isNull(),
            "is_last": F.lead("line").over(trip_window).isNull(),
            "left": F.last(
                F.when(F.isnotnull("leaves"), F.struct("leaves", "place")),
                ignorenulls=True,
            ).over(preceding_window),
            "farthest": F.max("travelled").over(preceding_window),
        }
    )
    travel_seconds = F.col("arrives") - F.col("left.leaves")
    distance_m = distance(
        "left.place.latitude",
        "left.place.longitude",
        "place.latitude",
        "place.longitude",
    )
    rules = {
        "trip_too_short": F.col("is_first") & F.col("is_last"),
        "trip_end_without_time": (F.col("is_first") | F.col("is_last"))
        & F.col("untimed"),
        "time_goes_backwards": travel_seconds < 0,
        "distance_does_not_grow": F.col("travelled") <= F.col("farthest"),
        "travel_too_fast": (travel_seconds >= 0)
        & (distance_m > TOP_SPEED * (travel_seconds + ROUNDING_SECONDS)),
    }
    return found(
        stop_times,
        *[
            finding_when(is_violated, rule, "trip_id", F.col("trip_id"))
            for rule, is_violated in rules.items()
        ],
        finding_when(
            F.col("kind") != STOP, "call_not_at_a_stop", "stop_id", F.col("stop_id")
        ),
    )


def check_stations(records: DataFrame) -> DataFrame:
    """Check that a boarding area's parent is a platform, and that any other location's parent is a station."""
    stops = build_stop_table(records)
    parents = stops.select(
        *FEED, F.col("stop_id").alias("parent"), F.col("kind").alias("parent_kind")
    )
    has_wrong_parent_type = F.col("parent_kind") != F.when(
        F.col("kind") == BOARDING_AREA, STOP
    ).otherwise(STATION)
    children = stops.join(parents, [*FEED, "parent"])
    return found(
        children,
        finding_when(
            has_wrong_parent_type,
            "wrong_parent_type",
            "parent_station",
            F.col("parent"),
        ),
    )


def check_agencies(records: DataFrame) -> DataFrame:
    """Check that all agencies share one time zone, and that ``agency_id`` is set in feeds with multiple agencies."""
    timezone = get_cell("agency_timezone")
    agency_summary = (
        records.filter(F.col("file_name") == "agency.txt")
        .groupBy(*FEED)
        .agg(
            F.count("*").alias("agencies"),
            F.min_by(timezone, "line").alias("first_zone"),
        )
    )
    agency_scoped_records = records.filter(
        F.col("file_name").isin("agency.txt", "routes.txt", "fare_attributes.txt")
    )
    return found(
        agency_scoped_records.join(agency_summary, FEED),
        finding_when(
            (F.col("agencies") > 1) & get_cell("agency_id").isNull(),
            "missing_value",
            "agency_id",
        ),
        finding_when(
            timezone != F.col("first_zone"),
            "mixed_time_zones",
            "agency_timezone",
            timezone,
        ),
    )


def check_frequencies(records: DataFrame) -> DataFrame:
    """Report overlapping headway intervals within a trip."""
    bounds = {name: clock(get_cell(f"{name}_time")) for name in ("start", "end")}
    intervals = deduplicate_file_records(
        records,
        "frequencies.txt",
        ["trip_id", "start"],
        trip_id=get_cell("trip_id"),
        **bounds,
    )
    preceding_window = (
        Window.partitionBy(*FEED, "trip_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_intervals = intervals.withColumn(
        "overlaps", F.col("start") < F.max("end").over(preceding_window)
    )
    return found(
        flagged_intervals,
        finding_when(
            F.col("overlaps"), "overlapping_frequencies", "trip_id", F.col("trip_id")
        ),
    )


def check_timeframes(records: DataFrame) -> DataFrame:
    """Report overlapping timeframes within a group and service. A timeframe without times covers the whole day."""
    group_key = ["timeframe_group_id", "service_id"]
    bounds = {
        name: F.when(get_cell(f"{name}_time").isNull(), default).otherwise(
            clock(get_cell(f"{name}_time"))
        )
        for name, default in (("start", 0), ("end", SECONDS_PER_DAY))
    }
    intervals = deduplicate_file_records(
        records,
        "timeframes.txt",
        [*group_key, *bounds],
        **{field: get_cell(field) for field in group_key},
        **bounds,
    )
    preceding_window = (
        Window.partitionBy(*FEED, *group_key)
        .orderBy(*bounds)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_intervals = intervals.withColumn(
        "overlaps", F.col("start") < F.max("end").over(preceding_window)
    )
    return found(
        flagged_intervals,
        finding_when(
            F.col("overlaps"),
            "overlapping_timeframes",
            group_key[0],
            F.col(group_key[0]),
        ),
    )


def check_networks(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Report routes that set ``network_id`` in a feed that also has networks.txt or route_networks.txt."""
    network_files = headers.filter(
        F.col("file_name").isin("networks.txt", "route_networks.txt")
    )
    routes = select_file_records(records, "routes.txt", "network_id").join(
        network_files, FEED, "left_semi"
    )
    return found(
        routes,
        finding_when(
            F.isnotnull("network_id"),
            "forbidden_value",
            "network_id",
            F.col("network_id"),
        ),
    )


def select_file_records(records: DataFrame, file_name: str, *fields: str) -> DataFrame:
    """Select the source location columns and the given fields from one file's records."""
    file_records = records.filter(F.col("file_name") == file_name)
    return file_records.select(
        *LOCATION_COLUMNS, *[get_cell(field).alias(field) for field in fields]
    )


def translation_findings(records: DataFrame) -> DataFrame:
    """Report translations whose ``record_id`` does not exist in the referenced table."""
    id_columns = {
        f"{table}.txt": get_cell(field)
        for table, field in spec.TRANSLATION_ID_COLUMNS.items()
        if field
    }
    defined_ids = records.filter(F.col("file_name").isin(*id_columns)).select(
        *FEED,
        F.col("file_name").alias("target"),
        lookup_by_file(id_columns).alias("record_id"),
    )
    translations = select_file_records(
        records, "translations.txt", "table_name", "record_id"
    ).dropna()
    translations = translations.withColumn(
        "target", F.concat("table_name", F.lit(".txt"))
    ).filter(F.col("target").isin(*id_columns))
    unmatched = translations.join(
        defined_ids.distinct(), [*FEED, "target", "record_id"], "left_anti"
    )
    return found(
        unmatched,
        finding_when(F.lit(True), "unknown_id", "record_id", F.col("record_id")),
    )


def stop_time_translation_findings(records: DataFrame) -> DataFrame:
    """Report stop time translations whose ``record_sub_id`` is not a ``stop_sequence`` of the referenced trip."""
    stop_times = select_file_records(
        records, "stop_times.txt", "trip_id", "stop_sequence"
    ).select(
        *FEED,
        F.col("trip_id").alias("record_id"),
        whole("stop_sequence").alias("sequence"),
    )
    translations = select_file_records(
        records, "translations.txt", "table_name", "record_id", "record_sub_id"
    ).dropna()
    translations = translations.filter(F.col("table_name") == "stop_times").withColumn(
        "sequence", whole("record_sub_id")
    )
    known_trip_translations = translations.join(
        stop_times, [*FEED, "record_id"], "left_semi"
    )
    unmatched = known_trip_translations.join(
        stop_times, [*FEED, "record_id", "sequence"], "left_anti"
    )
    return found(
        unmatched,
        finding_when(
            F.lit(True), "unknown_id", "record_sub_id", F.col("record_sub_id")
        ),
    )


def continuous_stopping_findings(records: DataFrame) -> DataFrame:
    """Check that trips with continuous stopping have a shape and, if the route sets it, no pickup/drop-off windows."""
    flags = ("continuous_pickup", "continuous_drop_off")
    window_field = "start_pickup_drop_off_window"
    is_continuous = F.coalesce(
        *[F.when(F.trim(flag).isin("0", "2", "3"), True) for flag in flags]
    )
    continuous_routes = (
        select_file_records(records, "routes.txt", "route_id", *flags)
        .filter(is_continuous)
        .select(*FEED, "route_id")
        .distinct()
    )
    trip_flags = (
        select_file_records(records, "stop_times.txt", "trip_id", window_field, *flags)
        .filter(is_continuous | F.isnotnull(window_field))
        .groupBy(*FEED, "trip_id")
        .agg(
            F.bool_or(is_continuous).alias("by_call"),
            F.bool_or(F.isnotnull(window_field)).alias("windowed"),
        )
    )
    trips = (
        select_file_records(records, "trips.txt", "trip_id", "route_id", "shape_id")
        .join(
            continuous_routes.withColumn("by_route", F.lit(True)),
            [*FEED, "route_id"],
            "left",
        )
        .join(trip_flags, [*FEED, "trip_id"], "left")
    )
    return found(
        trips,
        finding_when(
            F.coalesce("by_route", "by_call") & F.isnull("shape_id"),
            "missing_value",
            "shape_id",
        ),
        finding_when(
            F.col("by_route") & F.col("windowed"),
            "continuous_stopping_with_window",
            "trip_id",
            F.col("trip_id"),
        ),
    )
