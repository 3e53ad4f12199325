"""Vehicle analytics from GPS fixes: jumps, distances, halts, speeds and stop passings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.clean.predictions import event_time
from layover.clean.timetable import placed
from layover.functions.geo import distance
from layover.functions.times import (
    bucket,
    local_date,
    local_hour,
    seconds_between,
    utc_date,
)
from layover.functions.values import null_to_zero
from layover.operators.frames import with_computed
from layover.operators.joins import salted_join
from layover.operators.proximity import cell, with_cells_around
from layover.operators.ranking import first_per_key
from layover.operators.sequences import as_of_join, find_chains, with_neighbours
from layover.operators.snapshots import VersionedTable

FIX_KEY = ["vehicle_id", "fix_time"]
COORDINATE_COLUMNS = ["latitude", "longitude"]

# Maximum plausible transit vehicle speed, and maximum gap between consecutive fixes of a continuous track.
MAX_SPEED_MPS = 40
MAX_STEP_SECONDS = 300

# Stops per salt bucket. Spark handles skew from cells with many fixes, but cells with many stops fan out the join.
STOPS_PER_PART = 16

CELLS_PER_DEGREE = 256
SLOW_SPEED_THRESHOLD_MPS = 2


def _distance_metres(a: Column, b: Column) -> Column:
    return distance(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def _elapsed_seconds(a: Column, b: Column) -> Column:
    return seconds_between(a["fix_time"], b["fix_time"])


def _with_adjacent_fixes(fixes: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``previous``, ``this`` and ``next`` structs. With at most one fix per second, a vehicle-day fits one task."""
    tracks = with_neighbours(
        fixes.select(*FIX_KEY, *COORDINATE_COLUMNS, *extra_columns),
        ["vehicle_id"],
        ["fix_time"],
        utc_date("fix_time"),
    )
    return tracks.withColumn("this", F.struct("fix_time", *COORDINATE_COLUMNS))


def detect_gps_jumps(
    fixes: DataFrame, max_speed_mps: float = MAX_SPEED_MPS
) -> DataFrame:
    """Return the outlier fixes whose implied inbound and outbound speeds both exceed the limit, with those speeds."""
    previous_fix = F.col("previous")
    current_fix = F.col("this")
    next_fix = F.col("next")
    speeds = with_computed(
        _with_adjacent_fixes(fixes).dropna(subset=["previous", "next"]),
        speed_in=_distance_metres(previous_fix, current_fix)
        / _elapsed_seconds(previous_fix, current_fix),
        speed_out=_distance_metres(current_fix, next_fix)
        / _elapsed_seconds(current_fix, next_fix),
    )
    return speeds.filter(F.least("speed_in", "speed_out") > max_speed_mps).select(
        *FIX_KEY, *COORDINATE_COLUMNS, "speed_in", "speed_out"
    )


def compute_daily_distance(fixes: DataFrame) -> DataFrame:
    """Compute distance and tracked time per vehicle and local date, excluding reporting gaps and GPS jumps."""
    previous_fix = F.col("previous")
    current_fix = F.col("this")
    segments = with_computed(
        _with_adjacent_fixes(fixes, "trip_id"),
        metres=_distance_metres(previous_fix, current_fix),
        seconds=_elapsed_seconds(previous_fix, current_fix),
    )
    is_valid_segment = (F.col("seconds") <= MAX_STEP_SECONDS) & (
        F.col("metres") <= MAX_SPEED_MPS * F.col("seconds")
    )
    return segments.groupBy(
        "vehicle_id", local_date("fix_time").alias("local_date")
    ).agg(
        F.count("*").alias("fixes"),
        F.count_distinct("trip_id").alias("trips"),
        null_to_zero(F.sum(F.when(is_valid_segment, F.col("metres")))).alias(
            "distance_m"
        ),
        null_to_zero(F.sum(F.when(is_valid_segment, F.col("seconds")))).alias(
            "tracked_seconds"
        ),
    )


def halts(
    fixes: DataFrame, max_step_m: float = 30, min_duration_seconds: int = 180
) -> DataFrame:
    """Find where and for how long vehicles were stationary, based on coordinates rather than reported speed."""

    def is_stationary(earlier: Column, later: Column) -> Column:
        return (_elapsed_seconds(earlier, later) <= MAX_STEP_SECONDS) & (
            _distance_metres(earlier, later) <= max_step_m
        )

    meets_min_duration = (
        _elapsed_seconds(F.col("first"), F.col("last")) >= min_duration_seconds
    )
    positions = fixes.select(*FIX_KEY, *COORDINATE_COLUMNS, "route_id")
    return find_chains(
        positions,
        ["vehicle_id"],
        "fix_time",
        utc_date("fix_time"),
        is_stationary,
        meets_min_duration,
    ).select(
        "vehicle_id",
        F.col("first.fix_time").alias("halt_start"),
        F.col("last.fix_time").alias("halt_end"),
        F.col("size").alias("fixes"),
        "first.latitude",
        "first.longitude",
        "first.route_id",
    )


def _build_stop_grid_index(stops: DataFrame, radius_m: float) -> DataFrame:
    stop_cells = with_cells_around(
        stops, *COORDINATE_COLUMNS, radius_m, size_m=2 * radius_m
    )
    return stop_cells.withColumnsRenamed(
        {"latitude": "stop_lat", "longitude": "stop_lon"}
    )


def find_nearest_stop(
    fixes: DataFrame, stops: VersionedTable, radius_m: float = 200
) -> DataFrame:
    """Return every fix with the nearest stop within the radius in the effective snapshot, if any. The search is exact.

    Ties are broken by the lowest stop ID, so stops with identical coordinates are deduplicated before the search.
    """

    def build_candidate_index(stops_df: DataFrame) -> DataFrame:
        return _build_stop_grid_index(
            placed(stops_df)
            .groupBy("snapshot_date", *COORDINATE_COLUMNS)
            .agg(F.min("stop_id").alias("stop_id")),
            radius_m,
        )

    indexed_fixes = fixes.select(
        *FIX_KEY,
        *COORDINATE_COLUMNS,
        cell(*COORDINATE_COLUMNS, 2 * radius_m).alias("cell"),
    )
    indexed_fixes = indexed_fixes.withColumn(
        "snapshot_date", stops.snapshots.in_force(local_date("fix_time"))
    )
    distance_m = distance(*COORDINATE_COLUMNS, "stop_lat", "stop_lon")
    stop_cells = build_candidate_index(stops.rows)
    pairs = salted_join(
        indexed_fixes,
        stop_cells,
        ["snapshot_date", "cell"],
        STOPS_PER_PART,
        "left",
        distance_m <= radius_m,
        stop_cells,
    )
    stop_distances = pairs.select(*FIX_KEY, "stop_id", distance_m.alias("distance_m"))
    return first_per_key(
        stop_distances,
        ["fix_time", "vehicle_id"],
        [F.col("distance_m"), F.col("stop_id")],
    )


def infer_stop_passings(
    fixes: DataFrame,
    calls: VersionedTable,
    stops: VersionedTable,
    radius_m: float = 100,
) -> DataFrame:
    """Estimate when each vehicle passed each stop on its trip, using its nearest fix within the radius."""
    snapshots = calls.snapshots | stops.snapshots
    trip_stop_cells = (
        calls.select("trip_id", "stop_sequence", "stop_id")
        .at(snapshots)
        .join(
            _build_stop_grid_index(stops.transform(placed).at(snapshots), radius_m),
            ["snapshot_date", "stop_id"],
        )
    )
    indexed_fixes = (
        fixes.filter(F.isnotnull("trip_id"))
        .select(
            *FIX_KEY,
            *COORDINATE_COLUMNS,
            "trip_id",
            local_date("fix_time").alias("local_date"),
            cell(*COORDINATE_COLUMNS, 2 * radius_m).alias("cell"),
        )
        .withColumn("snapshot_date", snapshots.in_force("local_date"))
    )
    group_keys = ["local_date", "vehicle_id", "trip_id", "stop_sequence", "stop_id"]
    return (
        indexed_fixes.join(trip_stop_cells, ["snapshot_date", "trip_id", "cell"])
        .transform(
            with_computed,
            distance_m=distance(*COORDINATE_COLUMNS, "stop_lat", "stop_lon"),
        )
        .filter(F.col("distance_m") <= radius_m)
        .groupBy(*group_keys)
        .agg(
            F.min(F.struct("distance_m", "fix_time")).alias("nearest"),
            F.count("*").alias("near_fixes"),
        )
        .select(
            *group_keys,
            F.col("nearest.fix_time").alias("passed_at"),
            "nearest.distance_m",
            "near_fixes",
        )
    )


def build_speed_grid(fixes: DataFrame) -> DataFrame:
    """Aggregate reported speeds by grid cell (about 400 metres) and local hour to identify congestion."""
    y, x = (
        F.floor(F.col(axis) * CELLS_PER_DEGREE).cast("int")
        for axis in COORDINATE_COLUMNS
    )
    return (
        with_computed(fixes, speed=F.col("speed"))
        .filter(F.isnotnull("speed"))
        .groupBy(
            y.alias("cell_y"),
            x.alias("cell_x"),
            local_hour("fix_time").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.avg("speed").alias("mean_speed"),
            F.avg((F.col("speed") < SLOW_SPEED_THRESHOLD_MPS).cast("int")).alias(
                "slow_share"
            ),
        )
    )


def with_next_stop_prediction(
    fixes: DataFrame, predictions: DataFrame, max_age_seconds: int = 180
) -> DataFrame:
    """Return every fix with its trip's latest next-stop prediction as of the fix time, or nulls if missing or stale."""
    # Fix times have whole-second precision, so only the last poll within each second can match.
    valid_from = -bucket(-F.unix_micros("ingestion_time"), 1_000_000)
    sort_key = F.struct(
        "ingestion_time",
        F.bitwise_not("stop_sequence").alias("nearness"),
        event_time().alias("time"),
        "stop_id",
    )
    latest_predictions = (
        predictions.groupBy(valid_from.alias("known_from"), "trip_id")
        .agg(F.max(sort_key).alias("prediction"))
        .withColumn(
            "known_to", F.unix_seconds("prediction.ingestion_time") + max_age_seconds
        )
    )
    joined = as_of_join(
        fixes.select(*FIX_KEY, "trip_id"),
        latest_predictions,
        ["trip_id"],
        F.unix_seconds("fix_time"),
        "known_from",
        "known_to",
        width=900,
    )
    return joined.select(
        *FIX_KEY,
        "trip_id",
        F.col("prediction.ingestion_time").alias("predicted_at"),
        F.bitwise_not("prediction.nearness").alias("stop_sequence"),
        "prediction.stop_id",
        seconds_between("fix_time", "prediction.time").alias("seconds_to_stop"),
    )
