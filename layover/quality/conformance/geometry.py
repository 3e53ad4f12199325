"""Validate a feed's spatial data: shapes, on-demand service zones and station pathways."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.geo import EARTH_RADIUS_M, wrap_longitude
from layover.functions.values import number, whole
from layover.operators.frames import Workspace, materialized, union_all, with_computed
from layover.operators.joins import salted_join
from layover.quality.conformance import spec
from layover.quality.conformance.findings import (
    FEED,
    LOCATION_COLUMNS,
    get_cell,
    finding_when,
    found,
)
from layover.quality.conformance.relations import (
    BOARDING_AREA,
    ENTRANCE,
    STOP,
    deduplicate_file_records,
    select_file_records,
    build_stop_table,
)

# Maximum allowed distance between a stop and its trip's shape, in metres.
SHAPE_TOLERANCE_M = 100

_ZONES_SCHEMA = """array<struct<type: string, features: array<struct<
    type: string, id: string, properties: string, geometry: struct<type: string, coordinates: string>>>>>"""


def check_shapes(records: DataFrame) -> DataFrame:
    """Report decreasing distances along a shape, and stops that are too far from the shape of a trip serving them."""
    shape_window = Window.partitionBy(*FEED, "shape_id").orderBy("sequence")
    points = deduplicate_file_records(
        records,
        "shapes.txt",
        ["shape_id", "sequence"],
        shape_id=get_cell("shape_id"),
        sequence=whole(get_cell("shape_pt_sequence")),
        lat=number(get_cell("shape_pt_lat")),
        lon=number(get_cell("shape_pt_lon")),
        travelled=number(get_cell("shape_dist_traveled")),
    ).withColumns(
        {
            "farthest": F.max("travelled").over(
                shape_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_lat": F.coalesce(F.lead("lat").over(shape_window), "lat"),
            "next_lon": F.coalesce(F.lead("lon").over(shape_window), "lon"),
        }
    )
    decreasing_finding = finding_when(
        F.col("travelled") < F.col("farthest"),
        "distance_does_not_grow",
        "shape_id",
        F.col("shape_id"),
    )

    trip_shapes = (
        select_file_records(records, "trips.txt", "trip_id", "shape_id")
        .select(*FEED, "trip_id", "shape_id")
        .dropna()
    )
    stop_shapes = select_file_records(
        records, "stop_times.txt", "trip_id", "stop_id"
    ).join(trip_shapes, [*FEED, "trip_id"])
    stops = build_stop_table(records).join(
        stop_shapes.select(*FEED, "stop_id", "shape_id").distinct(), [*FEED, "stop_id"]
    )
    segments = points.select(*FEED, "shape_id", "lat", "lon", "next_lat", "next_lon")
    lon_scale = F.cos(F.radians("place.latitude"))
    dx = wrap_longitude(F.col("next_lon") - F.col("lon")) * lon_scale
    dy = F.col("next_lat") - F.col("lat")
    x = wrap_longitude(F.col("place.longitude") - F.col("lon")) * lon_scale
    y = F.col("place.latitude") - F.col("lat")
    segment_fraction = F.least(
        F.greatest(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    distance_m = (
        F.radians(F.hypot(x - segment_fraction * dx, y - segment_fraction * dy))
        * EARTH_RADIUS_M
    )
    min_distances = (
        salted_join(stops, segments, [*FEED, "shape_id"])
        .groupBy(*LOCATION_COLUMNS, "shape_id")
        .agg(F.min(distance_m).alias("metres"))
    )
    too_far_finding = finding_when(
        F.col("metres") > SHAPE_TOLERANCE_M,
        "stop_far_from_shape",
        "shape_id",
        F.col("shape_id"),
    )
    return found(points, decreasing_finding).unionByName(
        found(min_distances, too_far_finding)
    )


def _is_ring(positions: Column) -> Column:
    """Return whether the positions form a closed ring of at least four valid (longitude, latitude) coordinates."""
    in_bounds = F.forall(
        positions,
        lambda position: (F.abs(F.get(position, 0)) <= 180)
        & (F.abs(F.get(position, 1)) <= 90),
    )
    return (
        (F.size(positions) >= 4)
        & (F.get(positions, 0) == F.try_element_at(positions, F.lit(-1)))
        & in_bounds
    )


def _parse_polygons(geometry: Column) -> Column:
    """Parse Polygon or MultiPolygon coordinates into an array of polygons. Return null for anything else."""
    geometry_type = geometry["type"]
    coordinates_json = geometry["coordinates"]
    polygons_json = F.when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates_json, F.lit("]"))
    ).when(geometry_type == "MultiPolygon", coordinates_json)
    return F.from_json(polygons_json, "array<array<array<array<double>>>>")


def _has_invalid_rings(geometry: Column) -> Column:
    """Return whether Polygon or MultiPolygon coordinates are unparseable or contain an invalid ring."""
    has_polygon_coordinates = (
        geometry["type"].isin("Polygon", "MultiPolygon")
        & geometry["coordinates"].isNotNull()
    )
    return has_polygon_coordinates & ~F.forall(
        _parse_polygons(geometry), lambda rings: F.forall(rings, _is_ring)
    ).eqNullSafe(True)


def _check_self_intersections(zones: DataFrame) -> DataFrame:
    """Report zones that contain a self-intersecting polygon.

    Each polygon's edges are bucketed into longitude strips as wide as their mean longitude span, and only edges that
    share a strip are compared.
    """
    polygon_key = [*LOCATION_COLUMNS, "part"]
    geometry = F.col("zone.geometry")

    def build_edge(start: Column, end: Column) -> Column:
        return F.array(
            *[F.get(position, axis) for position in (start, end) for axis in (0, 1)]
        )

    def straddles(edge_column: str, other_column: str) -> Column:
        (x, y, end_x, end_y), other_coords = (
            [F.col(name)[index] for index in range(4)]
            for name in (edge_column, other_column)
        )
        cross_products = [
            (end_x - x) * (other_coords[i + 1] - y)
            - (end_y - y) * (other_coords[i] - x)
            for i in (0, 2)
        ]
        return cross_products[0] * cross_products[1] < 0

    min_lon, max_lon = (
        bound_fn(F.col("edge")[0], F.col("edge")[2])
        for bound_fn in (F.least, F.greatest)
    )
    endpoints = [
        F.slice("ring", start_index, F.size("ring") - 1) for start_index in (1, 2)
    ]
    bucketed_edges = (
        zones.select(
            *LOCATION_COLUMNS,
            F.posexplode(
                F.when(~_has_invalid_rings(geometry), _parse_polygons(geometry))
            ),
        )
        .select(
            *LOCATION_COLUMNS,
            F.col("pos").alias("part"),
            F.explode("col").alias("ring"),
        )
        .select(
            *polygon_key, F.explode(F.zip_with(*endpoints, build_edge)).alias("edge")
        )
        .withColumn(
            "width",
            F.avg(max_lon - min_lon).over(Window.partitionBy(*polygon_key)) + 1e-9,
        )
        .withColumn(
            "strip",
            F.explode(
                F.sequence(
                    F.floor(min_lon / F.col("width")), F.floor(max_lon / F.col("width"))
                )
            ),
        )
    )
    edge_pairs = bucketed_edges.join(
        bucketed_edges.select(*polygon_key, "strip", F.col("edge").alias("other")),
        [*polygon_key, "strip"],
    )
    self_intersecting = (
        edge_pairs.filter(straddles("edge", "other") & straddles("other", "edge"))
        .select(*LOCATION_COLUMNS)
        .distinct()
    )
    return found(
        self_intersecting, finding_when(F.lit(True), "crossing_edges", "geometry")
    )


def check_locations(files: DataFrame, records: DataFrame) -> DataFrame:
    """Check that zones are a GeoJSON FeatureCollection of polygons with unique ids, and stop times use known zones.

    A zone's ``line`` is its 1-based index in the collection.
    """
    wrapped_json = F.concat(
        F.lit("["),
        F.regexp_replace(F.col("content").cast("string"), r"\A\x{FEFF}", ""),
        F.lit(",{}]"),
    )
    parsed = with_computed(
        files.filter(F.col("file_name") == spec.LOCATIONS_FILE).select(
            *FEED, "file_name", "content"
        ),
        parsed=F.from_json(wrapped_json, _ZONES_SCHEMA, {"allowSingleQuotes": "false"}),
    )
    is_json = F.size("parsed").eqNullSafe(2)
    body = F.get("parsed", 0)
    is_collection = (
        body["type"].eqNullSafe("FeatureCollection") & body["features"].isNotNull()
    )
    file_findings = found(
        parsed,
        finding_when(~is_json, "invalid_json"),
        finding_when(is_json & ~is_collection, "not_a_feature_collection"),
    )

    zones = parsed.filter(is_json).select(
        *FEED, "file_name", F.posexplode(body["features"]).alias("line", "zone")
    )
    zones = zones.withColumns({"line": F.col("line") + 1, "id": F.col("zone.id")})
    other_id_sources = [
        ("stops.txt", "stop_id"),
        ("location_groups.txt", "location_group_id"),
    ]
    all_ids = union_all(
        [zones.select(*FEED, "id", "line")]
        + [
            select_file_records(records, *source).select(
                *FEED, F.col(source[1]).alias("id"), F.lit(0).alias("line")
            )
            for source in other_id_sources
        ]
    )
    first_occurrences = all_ids.groupBy(*FEED, "id").agg(F.min("line").alias("first"))
    geometry_type = F.col("zone.geometry.type")
    required_fields = {
        "id": "id",
        "properties": "zone.properties",
        "geometry": "zone.geometry.coordinates",
    }
    zone_findings = found(
        zones.join(first_occurrences, [*FEED, "id"], "left"),
        *[
            finding_when(F.isnull(column), "missing_value", field)
            for field, column in required_fields.items()
        ],
        finding_when(
            ~F.col("zone.type").eqNullSafe("Feature"),
            "invalid_code",
            "type",
            F.col("zone.type"),
        ),
        finding_when(
            ~geometry_type.isin("Polygon", "MultiPolygon"),
            "invalid_code",
            "geometry",
            geometry_type,
        ),
        finding_when(
            _has_invalid_rings(F.col("zone.geometry")),
            "invalid_polygon",
            "geometry",
            geometry_type,
        ),
        finding_when(F.col("line") > F.col("first"), "repeated_key", "id", F.col("id")),
    )
    zone_references = (
        select_file_records(records, "stop_times.txt", "location_id")
        .dropna()
        .withColumnRenamed("location_id", "id")
    )
    unknown_id_finding = finding_when(
        F.lit(True), "unknown_id", "location_id", F.col("id")
    )
    reference_findings = found(
        zone_references.join(zones, [*FEED, "id"], "left_anti"), unknown_id_finding
    )
    return union_all(
        [
            file_findings,
            zone_findings,
            _check_self_intersections(zones),
            reference_findings,
        ]
    )


def check_pathways(records: DataFrame) -> DataFrame:
    """Check that every boarding location in a station with pathways has a path both from and to an entrance."""
    pathways = select_file_records(
        records, "pathways.txt", "from_stop_id", "to_stop_id", "is_bidirectional"
    )
    from_stop = F.col("from_stop_id")
    to_stop = F.col("to_stop_id")
    is_bidirectional = F.trim("is_bidirectional").eqNullSafe("1")
    # Breadth-first search from the entrances uses forward edges to find paths in, and reversed edges to find paths out.
    edge_structs = [
        F.when(
            allowed,
            F.struct(
                F.lit(inward).alias("inward"),
                start.alias("stop_id"),
                end.alias("onward"),
            ),
        )
        for inward, start, end, allowed in [
            (True, from_stop, to_stop, F.lit(True)),
            (True, to_stop, from_stop, is_bidirectional),
        ]
        + [
            (False, to_stop, from_stop, F.lit(True)),
            (False, from_stop, to_stop, is_bidirectional),
        ]
    ]
    with Workspace(records.sparkSession) as workspace:
        edges = workspace.keep(
            pathways.select(*FEED, F.inline(F.array(*edge_structs))).dropna()
        )
        if edges.isEmpty():
            return found(
                pathways.limit(0), finding_when(F.lit(True), "unreachable_platform")
            )
        stops = workspace.keep(build_stop_table(records))
        join_key = [*FEED, "inward", "stop_id"]
        stops_by_direction = stops.withColumn("inward", F.explode(F.lit([True, False])))
        visited = frontier = stops_by_direction.filter(
            F.col("kind") == ENTRANCE
        ).select(*join_key)
        while not frontier.isEmpty():
            neighbours = (
                frontier.join(edges, join_key)
                .select(*FEED, "inward", F.col("onward").alias("stop_id"))
                .distinct()
            )
            frontier = workspace.keep(neighbours.join(visited, join_key, "left_anti"))
            visited = visited.union(frontier)

        parents = stops.select(
            *FEED,
            F.col("stop_id").alias("parent"),
            F.col("parent").alias("grandparent"),
        )
        station = F.when(
            F.col("kind") == BOARDING_AREA, F.col("grandparent")
        ).otherwise(F.col("parent"))
        station_stops = stops_by_direction.join(parents, [*FEED, "parent"]).withColumn(
            "station", station
        )
        stations_with_pathways = (
            station_stops.join(edges, [*FEED, "stop_id"], "left_semi")
            .select(*FEED, "station")
            .distinct()
        )
        boarding_area_parents = stops.filter(F.col("kind") == BOARDING_AREA).select(
            *FEED, F.col("parent").alias("stop_id")
        )
        unreachable_stops = (
            station_stops.filter(F.col("kind").isin(STOP, BOARDING_AREA))
            .join(stations_with_pathways, [*FEED, "station"], "left_semi")
            .join(boarding_area_parents, [*FEED, "stop_id"], "left_anti")
            .join(visited, join_key, "left_anti")
        )
        rule = F.when(F.col("inward"), "unreachable_platform").otherwise(
            "platform_without_exit"
        )
        return materialized(
            found(
                unreachable_stops,
                finding_when(F.lit(True), rule, "stop_id", F.col("stop_id")),
            )
        )
