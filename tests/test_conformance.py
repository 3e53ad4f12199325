"""GTFS conformance tests on synthetic feeds: one valid feed, and copies of it with injected errors."""

import json

import pytest

from layover.quality.conformance import cells, spec
from layover.quality.conformance.check import validate_snapshots
from tests import support
from tests.support import at, collect_sorted

VALID_FEED = {
    "agency.txt": "agency_id,agency_name,agency_url,agency_timezone\nX,Transit,https://example.org,America/Chicago\n",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon,location_type,parent_station\n"
    + 'A,"Main, ""N""",38,-98,,P\nB,Oak,38.01,-98,0,\nP,Hall,38,-98,1,\n',
    "routes.txt": "route_id,route_short_name,route_type,route_color\nR,1,3,00ff00\n",
    "trips.txt": "route_id,service_id,trip_id\nR,S,T\n",
    "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
    + "T,24:00:00,24:00:00,A,0\nT,,,B,1\nT,24:09:00,24:09:00,B,2\n",
    "calendar_dates.txt": "service_id,date,exception_type\nS,20250301,1\n",
    "frequencies.txt": "trip_id,start_time,end_time,headway_secs\nT,6:00:00,7:00:00,600\n",
}


def more(file_name: str, *lines: str) -> dict[str, str]:
    return {file_name: VALID_FEED[file_name] + "\n".join(lines)}


def changed(file_name: str, old: str, new: str) -> dict[str, str]:
    return {file_name: VALID_FEED[file_name].replace(old, new)}


def zones(*geometries: tuple[str, list]) -> dict[str, str]:
    features = [
        {
            "type": "Feature",
            "id": f"Z{index}",
            "properties": {},
            "geometry": {"type": geom_type, "coordinates": rings},
        }
        for index, (geom_type, rings) in enumerate(geometries, 1)
    ]
    return {
        "locations.geojson": json.dumps(
            {"type": "FeatureCollection", "features": features}
        )
    }


RING = [[-98, 38], [-97.5, 38], [-98, 38.5], [-98, 38]]

# Maps each case to its file overrides and all its expected findings, as (file, line, rule, field, value).
CASES = {
    "correct": ({}, []),
    "files": (
        {
            "agency.txt": None,
            "notes.md": "x",
            "old/stops.txt": "",
            "levels.txt": "",
            "areas.txt": b"area_id\n\xff",
        },
        [
            ("agency.txt", None, "missing_file", None, None),
            ("levels.txt", None, "empty_file", None, None),
        ]
        + [
            ("areas.txt", None, "invalid_encoding", None, None),
            *[
                (name, None, "unknown_file", None, None)
                for name in ("notes.md", "old/stops.txt")
            ],
        ],
    ),
    "header": (
        {"levels.txt": "level_id,level_id,colour\nL,L,red\n"},
        [
            ("levels.txt", 1, f"{violation}_column", column, None)
            for violation, column in [
                ("missing", "level_index"),
                ("repeated", "level_id"),
                ("unknown", "colour"),
            ]
        ],
    ),
    "form": (
        {"areas.txt": 'area_id,area_name\r\n\r\na\r\nb,say "hi"\r\n,c\r\nd, e\r\n'},
        [
            ("areas.txt", 3, "wrong_cell_count", None, "-1"),
            ("areas.txt", 4, "broken_quoting", None, None),
        ]
        + [
            ("areas.txt", 5, "missing_value", "area_id", None),
            ("areas.txt", 6, "padded_value", "area_name", " e"),
        ],
    ),
    "types": (
        changed("routes.txt", "3,00ff00", "9,green")
        | changed("calendar_dates.txt", "0301", "0231")
        | changed("agency.txt", "America/", ""),
        [
            ("routes.txt", 2, "invalid_code", "route_type", "9"),
            ("routes.txt", 2, "invalid_color", "route_color", "green"),
        ]
        + [
            ("calendar_dates.txt", 2, "invalid_date", "date", "20250231"),
            ("agency.txt", 2, "invalid_timezone", "agency_timezone", "Chicago"),
        ],
    ),
    "ids": (
        more("trips.txt", "ghost,S,T", "R,S,idle"),
        [
            ("trips.txt", 3, "unknown_id", "route_id", "ghost"),
            ("trips.txt", 3, "repeated_key", "trip_id", "T"),
            ("trips.txt", 4, "unused_id", "trip_id", "idle"),
        ],
    ),
    "shapes": (
        {
            "trips.txt": "route_id,service_id,trip_id,shape_id\nR,S,T,H\n",
            "shapes.txt": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence,shape_dist_traveled\n"
            + "H,37.99,-98,1,5\nH,38.005,-98,2,4\n",
        },
        [
            ("shapes.txt", 3, "distance_does_not_grow", "shape_id", "H"),
            ("stops.txt", 3, "stop_far_from_shape", "shape_id", "H"),
        ],
    ),
    "transfers and translations": (
        {
            "transfers.txt": "from_stop_id,to_stop_id\nA,B\n",
            "translations.txt": "table_name,field_name,language,translation,record_id\n"
            + "halts,stop_name,fr,x,A\nstops,stop_name,fr,x,A\nstops,stop_name,fr,x,ghost\n",
        },
        [
            ("transfers.txt", 1, "missing_column", "transfer_type", None),
            ("translations.txt", 2, "invalid_code", "table_name", "halts"),
            ("translations.txt", 4, "unknown_id", "record_id", "ghost"),
            ("feed_info.txt", None, "missing_file", None, None),
        ],
    ),
    "zones that are not JSON": (
        {"locations.geojson": "<kml/>"},
        [("locations.geojson", None, "invalid_json", None, None)],
    ),
    "zones": (
        {
            "locations.geojson": '{"type": "FeatureCollection", "features": ['
            + '{"type": "Feature", "id": "Z", "properties": {}, "geometry": {"type": "Polygon", "coordinates": []}},'
            + '{"type": "Feature", "id": "A", "geometry": {"type": "Point", "coordinates": [0, 0]}}]}'
        },
        [
            ("locations.geojson", 2, "missing_value", "properties", None),
            ("locations.geojson", 2, "invalid_code", "geometry", "Point"),
            ("locations.geojson", 2, "repeated_key", "id", "A"),
        ],
    ),
    "rings": (
        zones(
            ("Polygon", [RING]),
            ("MultiPolygon", [[RING], [[[*position, 400] for position in RING]]]),
            ("Polygon", [[*RING, [-97, 38]]]),
            ("Polygon", [[RING[0], RING[1], RING[0]]]),
            ("Polygon", [[position[::-1] for position in RING]]),
            ("Polygon", RING),
            ("MultiPolygon", [RING]),
        ),
        [
            ("locations.geojson", line, "invalid_polygon", "geometry", "Polygon")
            for line in range(3, 7)
        ]
        + [("locations.geojson", 7, "invalid_polygon", "geometry", "MultiPolygon")],
    ),
    "service on demand": (
        zones(("Polygon", [RING]))
        | {
            "routes.txt": "route_id,route_short_name,route_type,continuous_pickup\nR,1,3,0\n",
            "stop_times.txt": "trip_id,stop_sequence,location_id,pickup_type,drop_off_type,"
            + "start_pickup_drop_off_window,end_pickup_drop_off_window\n"
            + "T,0,Z1,2,1,8:00:00,9:00:00\nT,1,ghost,1,2,8:00:00,9:00:00\n",
        },
        [
            ("stop_times.txt", 3, "unknown_id", "location_id", "ghost"),
            ("stops.txt", 2, "unused_id", "stop_id", "A"),
            ("stops.txt", 3, "unused_id", "stop_id", "B"),
            ("trips.txt", 2, "missing_value", "shape_id", None),
            ("trips.txt", 2, "continuous_stopping_with_window", "trip_id", "T"),
        ],
    ),
    "translated calls": (
        {
            "translations.txt": "table_name,field_name,language,translation,record_id,record_sub_id\n"
            + "".join(
                f"stop_times,stop_headsign,fr,x,{key}\n"
                for key in ("T,1", "T,02", "T,7", "ghost,1")
            ),
        },
        [
            ("translations.txt", 4, "unknown_id", "record_sub_id", "7"),
            ("translations.txt", 5, "unknown_id", "record_id", "ghost"),
            ("feed_info.txt", None, "missing_file", None, None),
        ],
    ),
    "pathways": (
        more("stops.txt", "E,Door,38,-98,2,P", "N,Stairs,38,-98,3,P")
        | {
            "pathways.txt": "pathway_id,from_stop_id,to_stop_id,pathway_mode,is_bidirectional\n"
            + "p,E,N,1,1\nq,N,A,4,0\n"
        },
        [("stops.txt", 2, "platform_without_exit", "stop_id", "A")],
    ),
    "continuous stopping": (
        {
            "routes.txt": "route_id,route_short_name,route_type,continuous_pickup\nR,1,3,0\n"
        },
        [("trips.txt", 2, "missing_value", "shape_id", None)],
    ),
    "conditions": (
        changed("stops.txt", "B,Oak,38.01,-98,0,", "B,,38.01,-98,0,A")
        | changed("routes.txt", "R,1", "R,"),
        [
            ("stops.txt", 3, "missing_value", "stop_name", None),
            ("stops.txt", 3, "wrong_parent_type", "parent_station", "A"),
        ]
        + [("routes.txt", 2, "missing_value", "route_short_name", None)],
    ),
    "times": (
        more("stop_times.txt", "T,24:08:00,24:07:00,A,3", "T,,,P,4"),
        [
            ("stop_times.txt", 5, "time_goes_backwards", "trip_id", "T"),
            ("stop_times.txt", 5, "ends_before_start", "departure_time", "24:07:00"),
        ]
        + [
            ("stop_times.txt", 6, "trip_end_without_time", "trip_id", "T"),
            ("stop_times.txt", 6, "call_not_at_a_stop", "stop_id", "P"),
        ],
    ),
    "speed": (
        changed("stops.txt", "38.01", "48.01"),
        [("stop_times.txt", 4, "travel_too_fast", "trip_id", "T")],
    ),
    "agencies": (
        more("agency.txt", "Y,Other,https://example.com,Europe/Paris"),
        [
            ("agency.txt", 3, "mixed_time_zones", "agency_timezone", "Europe/Paris"),
            ("routes.txt", 2, "missing_value", "agency_id", None),
        ],
    ),
    "frequencies": (
        more("frequencies.txt", "T,6:59:00,8:00:00,600"),
        [("frequencies.txt", 3, "overlapping_frequencies", "trip_id", "T")],
    ),
    "timeframes": (
        {
            "timeframes.txt": "timeframe_group_id,start_time,end_time,service_id\n"
            + "peak,6:00:00,9:00:00,S\npeak,9:00:00,10:00:00,S\npeak,9:59:00,24:00:00,S\nnight,9:00:00,27:00:00,S"
        },
        [
            (
                "timeframes.txt",
                4,
                "overlapping_timeframes",
                "timeframe_group_id",
                "peak",
            ),
            ("timeframes.txt", 5, "timeframe_past_midnight", "end_time", "27:00:00"),
        ],
    ),
    "networks named twice": (
        {
            "routes.txt": "route_id,route_short_name,route_type,network_id\nR,1,3,N",
            "route_networks.txt": "network_id,route_id\nN,R",
        },
        [("routes.txt", 2, "forbidden_value", "network_id", "N")],
    ),
    "bow tie": (
        zones(
            ("MultiPolygon", [[RING], [RING]]),
            ("Polygon", [[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]]),
        ),
        [("locations.geojson", 2, "crossing_edges", "geometry", None)],
    ),
    "large": (
        {
            "areas.txt": "area_id,area_name\n"
            + "".join(f"a{number},{'n' * 500}\n" for number in range(5000))
            + "a0,again"
        },
        [("areas.txt", 5002, "repeated_key", "area_id", "a0")],
    ),
}


@pytest.fixture(scope="module")
def findings(spark) -> list[tuple]:
    files = [
        {
            "path": f"{case}/gtfs/GTFS20250301/{file_name}",
            "modified_at": at(0),
            "content": content if isinstance(content, bytes) else content.encode(),
        }
        for case, (overrides, _) in CASES.items()
        for file_name, content in (VALID_FEED | overrides).items()
        if content is not None
    ]
    return collect_sorted(
        validate_snapshots(support.make_df(spark, "landed_files", files)),
        "root",
        "file_name",
        "line",
        "rule",
        "field",
        "value",
    )


@pytest.mark.parametrize("case", CASES)
def test_reports_exactly_the_expected_findings(findings, case):
    assert [finding[1:] for finding in findings if finding[0] == case] == sorted(
        CASES[case][1], key=repr
    )


def test_file_specs_are_consistent():
    for file_spec in spec.FILE_SPECS.values():
        assert set(file_spec.key) <= set(file_spec.fields)
        for field_type in file_spec.fields.values():
            if isinstance(field_type, str):
                assert field_type == "text" or field_type in cells.FORMAT_VALIDATORS
            elif isinstance(field_type, spec.ForeignKey):
                assert all(
                    field_type.field in spec.FILE_SPECS[file_name].fields
                    for file_name in field_type.files
                )
