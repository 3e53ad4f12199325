"""Schedule analytics: trips, route patterns, service levels, headways and changes between snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.clean.timetable import trip_window, previous_non_null
from layover.functions.geo import distance
from layover.functions.times import service_day_start
from layover.functions.values import null_to_empty, null_to_zero
from layover.operators.snapshots import SnapshotIndex, VersionedTable
from layover.sinks.tables import replace_partitions

TRIP_KEY = ["trip_id", "snapshot_date"]


def collect_in_stop_order(*columns: Column | str) -> Column:
    """Collect a trip's cleaned stop times into an array of structs, ordered by ``stop_sequence``."""
    return F.sort_array(F.collect_list(F.struct("stop_sequence", *columns)))


def _trip_span_columns() -> list[Column]:
    """Return aggregates for a trip's departure from its first timed stop and arrival at its last."""
    timed_sequence = F.when(F.isnotnull("leaves"), F.col("stop_sequence"))
    return [
        F.min_by("leaves", timed_sequence).alias("start_seconds"),
        F.max_by("arrives", timed_sequence).alias("end_seconds"),
    ]


def trip_spans(calls: DataFrame) -> DataFrame:
    """Return the scheduled start and end time of each trip with at least one timed stop."""
    return (
        calls.filter(F.isnotnull("leaves"))
        .groupBy(*TRIP_KEY)
        .agg(*_trip_span_columns())
    )


def diff_snapshots(calls: VersionedTable) -> DataFrame:
    """Return the trips added, removed, rerouted or retimed in each snapshot, ignoring ``stop_sequence`` renumbering."""
    diff_columns = ("stop_id", "arrival_clock", "departure_clock")
    itineraries = (
        calls.rows.groupBy(*TRIP_KEY)
        .agg(collect_in_stop_order(*diff_columns).alias("calls"))
        .select(
            *TRIP_KEY,
            F.struct(
                *[F.col("calls")[name].alias(name) for name in diff_columns]
            ).alias("itinerary"),
        )
    )
    new = itineraries.withColumnRenamed("itinerary", "new")
    old = itineraries.select(
        "trip_id",
        calls.snapshots.after("snapshot_date").alias("snapshot_date"),
        F.col("itinerary").alias("old"),
    )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old.stop_id") != F.col("new.stop_id"), "rerouted")
        .when(F.col("old") != F.col("new"), "retimed")
    )
    has_previous_snapshot = calls.snapshots.in_force(
        F.date_sub("snapshot_date", 1)
    ).isNotNull()
    stop_counts = [
        null_to_zero(F.array_size(f"{side}.stop_id"))
        .cast("long")
        .alias(f"{side}_calls")
        for side in ("old", "new")
    ]
    return (
        old.join(new, TRIP_KEY, "full")
        .select("snapshot_date", "trip_id", change_type.alias("change"), *stop_counts)
        .filter(F.isnotnull("change") & has_previous_snapshot)
    )


def build_trip_dimension(
    trips: DataFrame, routes: DataFrame, calls: DataFrame, stops: DataFrame
) -> DataFrame:
    """Build one row per trip and snapshot with its agency, terminals, times and straight-line stop-to-stop length."""
    coordinates = F.when(F.isnotnull("latitude"), F.struct("latitude", "longitude"))
    segment_length = distance(
        "before.latitude", "before.longitude", "latitude", "longitude"
    )
    trip_stats = (
        calls.join(
            stops.select("snapshot_date", "stop_id", "latitude", "longitude"),
            ["snapshot_date", "stop_id"],
            "left",
        )
        .withColumn("before", previous_non_null(coordinates, trip_window()))
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("calls"),
            F.min_by("stop_id", "stop_sequence").alias("first_stop_id"),
            F.max_by("stop_id", "stop_sequence").alias("last_stop_id"),
            *_trip_span_columns(),
            F.sum(
                F.when(F.isnotnull("before") & F.isnotnull("latitude"), segment_length)
            ).alias("length_m"),
        )
    )
    return (
        trips.join(
            routes.select("snapshot_date", "route_id", "agency_id"),
            ["snapshot_date", "route_id"],
            "left",
        )
        .select("snapshot_date", "trip_id", "route_id", "service_id", "agency_id")
        .join(trip_stats, ["snapshot_date", "trip_id"], "left")
        .fillna({"calls": 0, "length_m": 0.0})
    )


def write_trip_dimension(
    trips: VersionedTable,
    routes: VersionedTable,
    calls: VersionedTable,
    stops: VersionedTable,
    path: str,
) -> DataFrame:
    """Write the output of :func:`build_trip_dimension` partitioned by snapshot date, and return the table."""
    return replace_partitions(
        build_trip_dimension(trips.rows, routes.rows, calls.rows, stops.rows),
        path,
        "snapshot_date",
    )


def _select_trips_with_route(
    trips: VersionedTable, snapshots: SnapshotIndex
) -> DataFrame:
    trips_with_route = trips.at(snapshots).filter(F.isnotnull("route_id"))
    return trips_with_route.select(
        *TRIP_KEY,
        "service_id",
        "route_id",
        null_to_empty("direction_id").alias("direction_id"),
    )


def _map_days_to_snapshots(
    service_days: DataFrame, snapshots: SnapshotIndex
) -> DataFrame:
    return service_days.select(
        "service_date",
        "service_id",
        snapshots.in_force("service_date").alias("snapshot_date"),
    )


def compute_service_levels(
    service_days: DataFrame, trips: VersionedTable, calls: VersionedTable
) -> DataFrame:
    """Compute the scheduled run count, service seconds, first start and last end per date and route.

    Trips are pre-aggregated by service before joining to dates, which avoids materializing one row per run.
    """
    snapshots = trips.snapshots | calls.snapshots
    service_stats = (
        _select_trips_with_route(trips, snapshots)
        .join(calls.transform(trip_spans).at(snapshots), TRIP_KEY)
        .groupBy("snapshot_date", "service_id", "route_id")
        .agg(
            F.count("*").alias("runs"),
            F.sum(
                F.greatest(F.col("end_seconds") - F.col("start_seconds"), F.lit(0))
            ).alias("service_seconds"),
            F.min("start_seconds").alias("start_seconds"),
            F.max("end_seconds").alias("end_seconds"),
        )
    )
    day_start = service_day_start("service_date")
    return (
        service_stats.join(
            _map_days_to_snapshots(service_days, snapshots),
            ["snapshot_date", "service_id"],
        )
        .groupBy("service_date", "route_id")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("service_seconds").alias("service_seconds"),
            F.timestamp_seconds(day_start + F.min("start_seconds")).alias(
                "first_start"
            ),
            F.timestamp_seconds(day_start + F.max("end_seconds")).alias("last_end"),
        )
    )


def compute_planned_headways(
    service_days: DataFrame, trips: VersionedTable, calls: VersionedTable
) -> DataFrame:
    """Compute the departure count, first and last departure, and maximum headway per date, route, direction and stop.

    A route has the same schedule on all dates that share snapshots and services, as most weekdays do. Results are
    computed once per such *day type* and then joined back to its dates.
    """
    snapshots = trips.snapshots | calls.snapshots
    trips_with_route = _select_trips_with_route(trips, snapshots)
    route_services = trips_with_route.select(
        "snapshot_date", "service_id", "route_id"
    ).distinct()
    active_services = route_services.join(
        _map_days_to_snapshots(service_days, snapshots), ["snapshot_date", "service_id"]
    )

    # Use an order-independent 128-bit hash of a route's services on a date to avoid collecting them into a list.
    services_hash = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "service_id")).alias(f"half_{seed}")
            for seed in (1, 2)
        ]
    )
    day_types = (
        active_services.groupBy("route_id", "snapshot_date", "service_date")
        .agg(services_hash.alias("services"))
        .withColumn(
            "day_type",
            F.min("service_date").over(
                Window.partitionBy("route_id", "snapshot_date", "services")
            ),
        )
        .select("route_id", "service_date", "day_type")
    )
    day_type_services = active_services.join(
        day_types.filter(F.col("service_date") == F.col("day_type")),
        ["route_id", "service_date"],
    )

    def select_departures(stop_times: DataFrame) -> DataFrame:
        flagged = stop_times.withColumn(
            "goes_on", F.lead(F.lit(True)).over(trip_window())
        )
        return flagged.filter("goes_on").select(*TRIP_KEY, "stop_id", "leaves").dropna()

    group_keys = ["route_id", "day_type", "direction_id", "stop_id"]
    headway = F.col("leaves") - F.lag("leaves").over(
        Window.partitionBy(*group_keys).orderBy("leaves")
    )
    day_type_stats = (
        calls.transform(select_departures)
        .at(snapshots)
        .join(trips_with_route, TRIP_KEY)
        .join(day_type_services, ["snapshot_date", "service_id", "route_id"])
        .groupBy(*group_keys, "leaves")
        .count()
        .withColumn("gap", F.coalesce(headway, F.when(F.col("count") > 1, 0)))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("departures"),
            F.min("leaves").alias("first_seconds"),
            F.max("leaves").alias("last_seconds"),
            F.max("gap").alias("max_gap_seconds"),
        )
    )
    return day_type_stats.join(day_types, ["route_id", "day_type"]).select(
        "service_date",
        "route_id",
        "direction_id",
        "stop_id",
        "departures",
        "first_seconds",
        "last_seconds",
        "max_gap_seconds",
    )


def find_route_patterns(trips: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one snapshot's distinct stop sequences per route and direction. ``is_main`` flags the most common."""
    route_keys = ["route_id", "direction_id"]
    pattern = F.array_join(collect_in_stop_order("stop_id")["stop_id"], ">", "?")
    patterns = (
        calls.groupBy("trip_id")
        .agg(pattern.alias("pattern"))
        .join(trips.filter(F.isnotnull("route_id")), "trip_id")
        .groupBy(
            "route_id", null_to_empty("direction_id").alias("direction_id"), "pattern"
        )
        .agg(F.count("*").alias("trips"))
    )
    main_patterns = patterns.groupBy(*route_keys).agg(
        F.min(F.struct(-F.col("trips"), "pattern"))["pattern"].alias("main")
    )
    return patterns.join(main_patterns, route_keys).select(
        *route_keys,
        "pattern",
        "trips",
        (F.col("pattern") == F.col("main")).alias("is_main"),
    )
