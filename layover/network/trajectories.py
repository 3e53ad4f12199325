"""Map-match each vehicle's GPS fixes to monotonic progress along its trip's path.

A *trace* is a session of fixes for one vehicle and trip, ended by a long gap. A trip's *path* is its shape, falling
back to the polyline through its stops, and a *leg* is one segment of it. Nearest-leg matching often fails where a path
doubles back, so each trace is matched as a whole, minimising total distance subject to non-decreasing legs.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.clean import timetable
from layover.functions.geo import EARTH_RADIUS_M, distance, wrap_longitude
from layover.functions.times import local_date, seconds_between
from layover.network import forward_search
from layover.network.forward_search import FIX_COLUMNS, MATCH_COLUMNS, TRACE_KEY
from layover.operators.frames import (
    Workspace,
    run_concurrently,
    materialized,
    with_computed,
)
from layover.operators.joins import SALT_COLUMN, copartition_with_salt
from layover.operators.proximity import cell, with_cells_around
from layover.operators.snapshots import VersionedTable
from layover.session import setting

# A longer gap between fixes starts a new trace.
GAP_SECONDS = 1800

# Penalty for an unmatched fix. It also bounds the search radius, since a more distant leg would cost more.
UNMATCHED_COST_M = 100.0

CELL_M = 400

# Legs up to this length are indexed by grid cell. Longer legs are checked against every fix on their path.
LONG_LEG_M = 20_000
_WILDCARD_CELL = -(2**63)

# Target number of fixes per task for the candidate join and search.
FIXES_PER_TASK = 200_000

TRIP_DAY_KEY = ["local_date", "trip_id"]
COORDINATE_COLUMNS = ["latitude", "longitude"]
ENDPOINT_COLUMNS = ["from_lat", "from_lon", "to_lat", "to_lon"]


def traces(fixes: DataFrame) -> DataFrame:
    """Sessionise fixes that have a trip ID into traces, adding each trace's ``trace_start`` and ``local_date``.

    A vehicle has at most one fix per second, so window size is bounded by elapsed time, regardless of feed duplicates.
    """
    trip_window = Window.partitionBy("vehicle_id", "trip_id").orderBy("fix_time")
    is_same_trace = (
        seconds_between(F.lag("fix_time").over(trip_window), "fix_time") <= GAP_SECONDS
    )
    return (
        fixes.filter(F.isnotnull("trip_id"))
        .withColumn("opens", F.when(is_same_trace, None).otherwise(F.col("fix_time")))
        .withColumn(
            "trace_start",
            F.max("opens").over(trip_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select(
            *FIX_COLUMNS,
            *COORDINATE_COLUMNS,
            local_date("trace_start").alias("local_date"),
        )
    )


def _resolve_trip_paths(
    trip_days: DataFrame,
    points: VersionedTable,
    shapes: VersionedTable,
    calls: VersionedTable,
    stops: VersionedTable,
) -> DataFrame:
    """Resolve the ``path`` ID and geometry source for each trip and date. Trips with the same shape share a path."""
    valid_shapes = points.transform(
        lambda df: df.groupBy("snapshot_date", "shape_id").count().filter("count >= 2")
    )
    with_shape_ids = shapes.attach(trip_days, "local_date", ["trip_id"], "left")
    with_point_counts = valid_shapes.attach(
        with_shape_ids, "local_date", ["shape_id"], "left"
    )

    def effective_snapshot(
        table: VersionedTable, alias: str = "snapshot_date"
    ) -> Column:
        return table.snapshots.in_force("local_date").alias(alias)

    by_shape = F.when(
        F.isnotnull("count"), F.struct(effective_snapshot(points), "shape_id")
    )
    by_stops = F.when(
        F.isnull("count"),
        F.struct(
            effective_snapshot(calls),
            "trip_id",
            effective_snapshot(stops, "stops_date"),
        ),
    )
    sources = with_point_counts.select(
        *trip_days.columns, by_shape.alias("by_shape"), by_stops.alias("by_stops")
    )
    return sources.withColumn(
        "path", F.xxhash64(F.to_json(F.struct("by_shape", "by_stops")))
    )


def _build_legs(
    paths: DataFrame,
    points: VersionedTable,
    calls: VersionedTable,
    stops: VersionedTable,
) -> DataFrame:
    """Build numbered legs for each path in use, with cumulative distance ``before_m`` and length bound ``span_m``."""

    def join_geometry(source_col: str, geometry: DataFrame, join_key: str) -> DataFrame:
        return (
            paths.select("path", f"{source_col}.*")
            .dropna()
            .distinct()
            .join(geometry, ["snapshot_date", join_key])
        )

    stop_locations = stops.transform(timetable.placed).rows.withColumnRenamed(
        "snapshot_date", "stops_date"
    )
    stop_vertices = join_geometry("by_stops", calls.rows, "trip_id").join(
        stop_locations, ["stops_date", "stop_id"]
    )
    vertices = join_geometry("by_shape", points.rows, "shape_id").select(
        "path", "sequence", *COORDINATE_COLUMNS
    )
    vertices = vertices.union(
        stop_vertices.select("path", "stop_sequence", *COORDINATE_COLUMNS)
    )

    path_window = Window.partitionBy("path").orderBy("sequence")
    endpoints = [
        *map(F.col, COORDINATE_COLUMNS),
        *[F.lead(name).over(path_window) for name in COORDINATE_COLUMNS],
    ]
    span_degrees = F.hypot(
        F.col("to_lat") - F.col("from_lat"), F.col("to_lon") - F.col("from_lon")
    )
    cumulative_distance = F.sum(distance(*ENDPOINT_COLUMNS)).over(
        path_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        vertices.withColumns(
            {
                "leg": F.row_number().over(path_window),
                **dict(zip(ENDPOINT_COLUMNS, endpoints)),
            }
        )
        .filter(F.isnotnull("to_lat"))
        .withColumns(
            {
                "before_m": F.coalesce(cumulative_distance, F.lit(0.0)),
                "span_m": F.radians(span_degrees) * EARTH_RADIUS_M,
            }
        )
        .select("path", "leg", *ENDPOINT_COLUMNS, "before_m", "span_m")
    )


def _interpolate_position(share: Column) -> list[Column]:
    """Linearly interpolate latitude and longitude at the fraction ``share`` along a leg."""
    return [
        F.col(start) + share * (F.col(end) - F.col(start))
        for start, end in zip(ENDPOINT_COLUMNS[:2], ENDPOINT_COLUMNS[2:])
    ]


def _explode_leg_cells(legs: DataFrame) -> DataFrame:
    """Explode each leg to one row per grid ``cell`` that could contain a nearby fix, by sampling points along it."""
    is_long = F.col("span_m") > LONG_LEG_M
    num_samples = F.when(is_long, 1).otherwise(
        F.floor(F.col("span_m") / UNMATCHED_COST_M) + 1
    )
    samples = legs.withColumn("step", F.explode(F.sequence(F.lit(1), num_samples)))
    nearby_cells = with_cells_around(
        samples,
        *_interpolate_position((F.col("step") - 0.5) / num_samples),
        1.5 * UNMATCHED_COST_M,
        CELL_M,
    )
    leg_cells = nearby_cells.withColumn(
        "cell", F.when(is_long, _WILDCARD_CELL).otherwise(F.col("cell"))
    )
    return leg_cells.drop("step", "span_m").distinct()


def _projection_fraction() -> Column:
    """Return the fraction along a leg of the point closest to a fix, using a local planar approximation."""
    lon_scale = F.col("squeeze")
    delta_lon = F.col("to_lon") - F.col("from_lon")
    dx = delta_lon * lon_scale
    dy = F.col("to_lat") - F.col("from_lat")
    x = (_longitude_offset_from_midpoint() + delta_lon / 2) * lon_scale
    y = F.col("latitude") - F.col("from_lat")
    return F.least(
        F.greatest(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )


def _longitude_offset_from_midpoint() -> Column:
    return wrap_longitude(
        F.col("longitude") - (F.col("from_lon") + F.col("to_lon")) / 2
    )


def _find_candidate_legs(
    trace_fixes: DataFrame, paths: DataFrame, legs: DataFrame
) -> DataFrame:
    """Join each fix to the legs of its path within the search radius. A fix may also have any number of null-leg rows.

    All rows of a trace share a partition. Fixes and legs are co-partitioned before the explode and join fan them out.
    """
    long_leg_paths = (
        legs.filter(F.col("span_m") > LONG_LEG_M)
        .select("path", F.lit(_WILDCARD_CELL).alias("anywhere"))
        .distinct()
    )
    path_fixes = trace_fixes.join(
        paths.select(*TRIP_DAY_KEY, "path").join(long_leg_paths, "path", "left"),
        TRIP_DAY_KEY,
    ).drop("local_date")
    fix_counts = paths.groupBy("path").agg(F.sum("fixes").alias("count"))
    path_fixes, legs, num_partitions = copartition_with_salt(
        path_fixes, legs, ["path"], fix_counts, TRACE_KEY, FIXES_PER_TASK
    )
    cells = F.array_compact(F.array(cell(*COORDINATE_COLUMNS, CELL_M), "anywhere"))
    fix_cells = (
        path_fixes.withColumnsRenamed({"path": "own_path", SALT_COLUMN: "own_part"})
        .withColumn("own_cell", F.explode(cells))
        .withColumn("squeeze", F.cos(F.radians("latitude")))
    )
    buffer_degrees = 1.1 * math.degrees(UNMATCHED_COST_M / EARTH_RADIUS_M)
    join_conditions = [
        F.col("own_path") == F.col("path"),
        F.col("own_part") == F.col(SALT_COLUMN),
        F.col("own_cell") == F.col("cell"),
        F.col("latitude").between(
            F.least("from_lat", "to_lat") - buffer_degrees,
            F.greatest("from_lat", "to_lat") + buffer_degrees,
        ),
        (
            F.abs(_longitude_offset_from_midpoint())
            - F.abs(F.col("to_lon") - F.col("from_lon")) / 2
        )
        * F.col("squeeze")
        <= buffer_degrees,
    ]
    nearest_point = _interpolate_position(F.col("share"))
    candidates = with_computed(
        fix_cells.join(_explode_leg_cells(legs), join_conditions, "left"),
        share=_projection_fraction(),
    )
    candidates = with_computed(
        candidates, offset_m=distance(*COORDINATE_COLUMNS, *nearest_point)
    )
    leg = F.when(F.col("offset_m") < UNMATCHED_COST_M, F.col("leg")).alias("leg")
    progress = F.col("before_m") + distance(*ENDPOINT_COLUMNS[:2], *nearest_point)
    # This adds no shuffle if the join preserved the existing partitioning.
    partitioned = candidates.repartition(num_partitions, "own_path", "own_part")
    return partitioned.select(
        *FIX_COLUMNS, leg, "offset_m", progress.alias("progress_m")
    )


def build_trajectories(
    fixes: DataFrame,
    shape_points: VersionedTable,
    trip_shapes: VersionedTable,
    calls: VersionedTable,
    stops: VersionedTable,
) -> DataFrame:
    """Match each fix that has a trip ID to a ``leg``, with ``offset_m`` from the leg and ``progress_m`` along the path.

    A fix's cost is its distance from its leg, or ``UNMATCHED_COST_M`` if unmatched. Each trace's cost is minimised
    subject to non-decreasing legs, and progress is also non-decreasing. Fixes without a leg or path get nulls.

    Each trace uses the path in effect on its local start date, and a fix is joined only to that path's legs in its grid
    cell. The candidates for one trace must fit in task memory, at a few hundred bytes each.
    """
    spark = fixes.sparkSession
    with Workspace(spark) as workspace:
        trace_fixes, points = run_concurrently(
            spark,
            [partial(workspace.keep, df) for df in (traces(fixes), shape_points.rows)],
        )
        points = VersionedTable(points, lambda df: df, shape_points.snapshots)
        trip_days = trace_fixes.groupBy(*TRIP_DAY_KEY).agg(F.count("*").alias("fixes"))
        paths = workspace.keep(
            _resolve_trip_paths(trip_days, points, trip_shapes, calls, stops)
        )
        candidates = _find_candidate_legs(
            trace_fixes, paths, workspace.keep(_build_legs(paths, points, calls, stops))
        )
        sorted_candidates = candidates.sortWithinPartitions(
            *TRACE_KEY, "fix_time", "leg"
        )
        match_legs = partial(
            forward_search.choose_legs, unmatched_cost_m=UNMATCHED_COST_M
        )
        with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            return materialized(
                sorted_candidates.mapInArrow(
                    match_legs, candidates.select(*FIX_COLUMNS, *MATCH_COLUMNS).schema
                )
            )
