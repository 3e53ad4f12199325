"""A tiny synthetic transit network full of dirty data. All of it is test data, including the corrupt bytes and text.

It covers a daylight saving weekend, trips past midnight, and two stops on either side of the antimeridian. Every
table gets nulls, empty strings, padded and malformed values, duplicate rows, and duplicate keys with different values.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

from layover.schemas import WEEKDAYS
from tests import wire
from tests.support import at

HOME_STATION = "GHCND:ZZ000000001"
DAYS = [date(2025, 3, day) for day in (3, 4, 8, 9, 10, 11)]
SNAPSHOTS = ["20250301", "20250307", "20250310"]

STOPS = {
    f"S{number}": (38 + number * 0.002, -98 + number % 3 * 0.001) for number in range(9)
}
STOPS |= {
    "twin": STOPS["S4"],
    "east": (10.0, 179.9995),
    "west": (10.0, -179.9995),
    "Ünï": (89.9999, 10.0),
    "pole": (89.9999, -170.0),
}
ROUTES = {
    "A": ["S0", "S1", "S2", "S3", "S4"],
    "B": ["S4", "S5", "S6", "S5", "S2"],
    "C": ["S2", "S7", "S8", "twin"],
    "D": ["east", "west"],
}
START_HOURS = {
    "A": [1.9, 6.0, 6.3, 23.95],
    "B": [6.1, 6.2, 6.45, 25.0],
    "C": [6.15, 6.4],
    "D": [6.0],
}
TRIPS = {
    f"{route}{number}": (route, round(hour * 3600))
    for route, hours in START_HOURS.items()
    for number, hour in enumerate(hours)
}
HOP_SECONDS = 150

DIRTY_IDS = [None, "", " ", "ghost"]
DIRTY_NUMBERS = [
    None,
    "",
    "0",
    "NaN",
    "Infinity",
    "1e999",
    " 38.001 ",
    "999",
    "-1",
    "1d",
    ".5",
    "0x10",
]
DIRTY_CLOCK_TIMES = [None, "", " 6:07:00 ", "6:60:00", "06:00", "100:00:00", "5:00:00"]
DIRTY_DATES = ["", "20250230", "2025-03-07", " 20250307", "20240101", "02020310"]
DIRTY_TIMESTAMPS = [None, 0, -5, 1_741_300_000_000]


def _inject_dirty_rows(
    rows: list[dict], rate: float, **dirty_values: list
) -> list[dict]:
    """Return the rows with some corrupted in one column, some duplicated, and some followed by a corrupted copy."""
    rng, result = random.Random(len(rows)), []
    for row in rows:
        column = rng.choice(list(dirty_values))
        dirty_row = row | {column: rng.choice(dirty_values[column])}
        result += rng.choices(
            [[row], [dirty_row], [row, row], [row, dirty_row]],
            [1 - 3 * rate, rate, rate, rate],
        )[0]
    return result


def _clock(seconds: int) -> str:
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def _service_day_start(day: date) -> int:
    return (
        int(
            datetime(
                day.year, day.month, day.day, 12, tzinfo=ZoneInfo("America/Chicago")
            ).timestamp()
        )
        - 43_200
    )


def _make_schedule_tables() -> dict[str, list[dict]]:
    def make_snapshots(
        make_rows, rate: float = 0.08, **dirty_values: list
    ) -> list[dict]:
        rows = [
            row | {"partition_date": snapshot}
            for version, snapshot in enumerate(SNAPSHOTS)
            for row in make_rows(version)
        ]
        return _inject_dirty_rows(
            rows, rate, partition_date=[None, "latest", "20250231"], **dirty_values
        )

    def make_stops(version: int) -> list[dict]:
        active_stops = {
            stop: coords
            for stop, coords in STOPS.items()
            if (stop, version) != ("S7", 1)
        }
        return [
            {
                "stop_id": stop,
                "stop_name": stop * (1 + version // 2),
                "stop_lat": str(lat),
                "stop_lon": str(lon),
            }
            for stop, (lat, lon) in active_stops.items()
        ]

    def make_trips(version: int) -> list[dict]:
        return [
            {
                "route_id": route,
                "service_id": "WK" if trip == "A2" else "ALL",
                "trip_id": trip,
                "direction_id": "0",
            }
            for trip, (route, _) in TRIPS.items()
        ]

    def make_stop_times(version: int) -> list[dict]:
        return [
            {"trip_id": trip, "stop_id": stop, "stop_sequence": str(index * 5)}
            | (
                {}
                if (trip, index) == ("B1", 2)
                else {
                    "arrival_time": _clock(arrival),
                    "departure_time": _clock(arrival + 20),
                }
            )
            for trip, (route, start) in TRIPS.items()
            for index, stop in enumerate(ROUTES[route])
            if (trip, version) != ("C1", 2)
            for arrival in [start + index * HOP_SECONDS + 60 * (trip == "A1") * version]
        ]

    def make_calendar(_: int) -> list[dict]:
        services = {
            "ALL": ("1111111", "20250201", "20250320"),
            "WK": ("1111100", "20250305", "20250311"),
            "REV": ("1111111", "20250320", "20250301"),
        }
        return [
            {
                "service_id": service_id,
                **dict(zip(WEEKDAYS, day_flags)),
                "start_date": start_date,
                "end_date": end_date,
            }
            for service_id, (day_flags, start_date, end_date) in services.items()
        ]

    def make_calendar_dates(_: int) -> list[dict]:
        exceptions = [
            ("WK", "20250308", "1"),
            ("WK", "20250307", "2"),
            ("WK", "20250307", "1"),
            ("XTRA", "20250401", "1"),
            ("ALL", "20250306", "3"),
        ]
        return [
            dict(zip(("service_id", "date", "exception_type"), exception))
            for exception in exceptions
        ]

    return {
        "stops": make_snapshots(
            make_stops, stop_id=DIRTY_IDS, stop_name=[None, ""], stop_lat=DIRTY_NUMBERS
        ),
        "routes": make_snapshots(
            lambda _: [
                {"route_id": route, "agency_id": "X" if route < "C" else "Y"}
                for route in ROUTES
            ],
            agency_id=DIRTY_IDS,
        ),
        "trips": make_snapshots(
            make_trips,
            trip_id=DIRTY_IDS,
            route_id=DIRTY_IDS,
            service_id=DIRTY_IDS,
            direction_id=[None, "", "1"],
        ),
        "stop_times": make_snapshots(
            make_stop_times,
            stop_id=DIRTY_IDS,
            arrival_time=DIRTY_CLOCK_TIMES,
            departure_time=DIRTY_CLOCK_TIMES,
            stop_sequence=[None, "05", " 10", "-1"],
        ),
        "calendar": make_snapshots(make_calendar, rate=0.03, monday=[None, "0", "1 "]),
        "calendar_dates": make_snapshots(
            make_calendar_dates, date=[None, *DIRTY_DATES], service_id=DIRTY_IDS
        ),
    }


def _make_shape_tables() -> dict[str, list[dict]]:
    """Build shapes: route B's doubles back, C's has one point and D has none. `trip_shapes` starts a snapshot late."""
    points = [
        {
            "shape_id": shape_id,
            "shape_pt_sequence": 7 * index + step,
            "partition_date": snapshot,
        }
        | {"shape_pt_lat": start[0] + (end[0] - start[0]) * step / 3}
        | {"shape_pt_lon": start[1] + (end[1] - start[1]) * step / 3 + 0.0002 * version}
        for version, snapshot in enumerate(SNAPSHOTS[::2])
        for shape_id, route in enumerate("ABC")
        for index, (start, end) in enumerate(pairwise(map(STOPS.get, ROUTES[route])))
        for step in range(4)
        if route != "C" or index == step == 0
    ]
    trip_shapes = [
        {"trip_id": trip, "shape_id": "ABCD".index(route), "partition_date": snapshot}
        for snapshot in SNAPSHOTS[1:]
        for trip, (route, _) in TRIPS.items()
    ]
    dirty_latitudes = [None, float("nan"), 999.0, 38.0005]
    return {
        "shapes": _inject_dirty_rows(
            points[::-1],
            0.08,
            shape_id=[None],
            shape_pt_sequence=[None, 7],
            shape_pt_lat=dirty_latitudes,
        ),
        "trip_shapes": _inject_dirty_rows(
            trip_shapes,
            0.1,
            trip_id=DIRTY_IDS,
            shape_id=[None, 0, 9],
            partition_date=[None, "latest"],
        ),
    }


def _make_realtime_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    updates = []
    positions = []
    alerts = []
    for day, (trip, (route, start)) in (
        (day, trip) for day in DAYS for trip in TRIPS.items() if rng.random() < 0.9
    ):
        actual_start = (
            _service_day_start(day)
            + start
            + rng.choice([-90, -60, 0, 45, 300, 301, 500])
        )
        ids = {"trip_id": trip, "route_id": route, "vehicle_id": f"V{route}"}
        for poll_time in range(
            (actual_start - 420) // 60 * 60,
            actual_start + HOP_SECONDS * len(ROUTES[route]),
            60,
        ):
            poll_fields = {"ingestion_time": at(poll_time + rng.choice([0, 0, 0.5]))}
            current_stop_index = min(
                max((poll_time - actual_start) // HOP_SECONDS, 0),
                len(ROUTES[route]) - 1,
            )
            for index, stop in list(enumerate(ROUTES[route]))[
                current_stop_index : current_stop_index + 2
            ]:
                arrival = actual_start + index * (HOP_SECONDS + rng.choice([0, 0, 10]))
                trip_fields = {
                    "start_time": "",
                    "start_date": f"{day:%Y%m%d}",
                    "schedule_relationship": 0,
                }
                updates.append(
                    ids
                    | poll_fields
                    | trip_fields
                    | {
                        "stop_id": stop,
                        "stop_sequence": index * 5,
                        "arrival_time": arrival,
                        "departure_time": arrival + 20,
                    }
                )
            latitude, longitude = STOPS[ROUTES[route][current_stop_index]]
            coords = {
                "latitude": str(
                    latitude
                    - rng.choice([0, 0, 0.0001, 0.0001, 0.0004, 0.0004, 0.0004, 0.05])
                ),
                "longitude": str(longitude),
            }
            age_seconds = rng.choice([0, 0, 0, 0, 0, 60, 60, -60, -61, 900, 901])
            positions.append(
                ids
                | poll_fields
                | coords
                | {
                    "bearing": "10.0",
                    "speed": rng.choice(["0.0", "5.5"]),
                    "timestamp": str(poll_time - age_seconds),
                }
            )
            if route in "AB" and rng.random() < 0.7:
                informed_entity = rng.choice(
                    [
                        {"route_id": route, "stop_id": ""},
                        {"route_id": "", "stop_id": "S2"},
                        {"route_id": route, "stop_id": "S4"},
                        {},
                    ]
                )
                alert_fields = {
                    "cause": 6,
                    "effect": 3 + (route == "B"),
                    "header": f"Trouble on {route}",
                    "description": f"Since {day}",
                }
                alerts.append(
                    poll_fields
                    | informed_entity
                    | alert_fields
                    | {"severity": 2, "start": 0, "end": 0}
                )
    ids = dict.fromkeys(("stop_id", "vehicle_id"), DIRTY_IDS) | dict.fromkeys(
        ("trip_id", "route_id"), DIRTY_IDS[1:]
    )
    dirty_times = dict.fromkeys(("arrival_time", "departure_time"), DIRTY_TIMESTAMPS)
    dirty_numbers = dict.fromkeys(
        ("latitude", "longitude", "bearing", "speed"), DIRTY_NUMBERS
    )
    return {
        "trip_updates": _inject_dirty_rows(
            updates,
            0.1,
            **ids,
            **dirty_times,
            start_date=DIRTY_DATES,
            stop_sequence=[None, 7],
            schedule_relationship=[1, 3, 3],
        ),
        "vehicle_positions": _inject_dirty_rows(
            positions,
            0.1,
            **dirty_numbers,
            vehicle_id=DIRTY_IDS,
            trip_id=DIRTY_IDS,
            route_id=DIRTY_IDS,
            timestamp=[None, "0", "1.5", "x"],
        ),
        "alerts": _inject_dirty_rows(
            alerts,
            0.1,
            cause=[None, 8],
            effect=[None],
            header=[None, "", "TROUBLE\n😀"],
            description=[None],
            start=[None],
            severity=[None, 4],
        ),
    }


def _polls() -> list[dict]:
    rng, now = random.Random(2), 1_741_737_300
    headers = [
        {},
        {"translations": [{}]},
        {
            "translations": [
                {"text": "Desvío", "language": "es"},
                {"text": "Detour", "language": "en"},
            ]
        },
    ]
    periods = [
        {},
        {"start": now},
        {"start": now, "end": now + 120},
        {"end": now - 1},
        {"start": now + 60, "end": 0},
    ]
    trip = {"trip_id": "A1", "start_date": "20250311", "route_id": "A"}
    stop_updates = [
        {},
        {"sequence": 0, "stop_id": "", "arrival": {"time": 0}},
        {"sequence": 5, "arrival": {"delay": 30}, "relationship": 1},
    ]
    stop_updates += [
        {"sequence": 10, "stop_id": "S2", "departure": {"time": now + delay}}
        for delay in (0, 40)
    ]
    positions = [
        {},
        {"latitude": 44.9778, "longitude": -93.265, "speed": 0.0},
        {"latitude": 1e-5, "bearing": 3e8, "speed": float("inf")},
    ]
    entity_factories = {
        "vehicle": lambda: rng.choice(
            [
                {},
                {"timestamp": 1 << 63},
                {"vehicle": {"id": ""}, "timestamp": 0, "trip": trip},
            ]
            + [{"position": p} for p in positions]
        ),
        "trip_update": lambda: rng.choice(
            [
                {},
                {"trip": trip},
                {"trip": trip | {"relationship": 3}},
                {"trip": trip, "vehicle": {"id": "VA"}},
            ]
        )
        | {"stops": rng.sample(stop_updates, rng.randrange(4))},
        "alert": lambda: {
            "header": rng.choice(headers),
            "periods": rng.sample(periods, rng.randrange(4)),
        }
        | rng.choice(
            [
                {},
                {"cause": 99, "effect": 0},
                {"informed": [{}, {"route_id": "A"}, {"route_id": "A"}]},
                {"informed": [{"trip": {"trip_id": b"\xff"}}]},
            ]
        ),
    }
    polls, body = [], b""
    for index in range(150):
        feed, primary_type = [
            ("vehicle_positions", "vehicle"),
            ("trip_updates", "trip_update"),
            ("alerts", "alert"),
        ][index // 5 % 3]
        entity_types = rng.choices(
            [primary_type, "alert", "vehicle"], [8, 1, 1], k=rng.randrange(5)
        )
        id_variants = [
            {},
            {"id": ""},
            {"id": b"\xc3("},
            {"id": "a", "is_deleted": 1},
        ] + [{"id": entity_id} for entity_id in "aabbcc"]
        new_body = wire.feed(
            *[
                rng.choice(id_variants) | {entity_type: entity_factories[entity_type]()}
                for entity_type in entity_types
            ],
            timestamp=rng.choice([now, 1 << 63]),
        )
        body = rng.choices(
            [new_body, body, new_body[:-1], None, b"", b"<html>Busy</html>"],
            [14, 2, 1, 1, 1, 1],
        )[0]
        status = rng.choices([200, 204, 503, None], [17, 1, 1, 1])[0]
        fetched_at = at(now - 60 + index // 2 * 9.75)
        polls.append(
            {
                "payload_id": f"p{index}",
                "endpoint": rng.choice("eef"),
                "feed": feed,
                "fetched_at": fetched_at,
                "status_code": status,
                "content": body,
            }
        )
    return polls


def _files() -> list[dict]:
    def make_weather_csv(header: str, tmax_offset: int) -> str:
        rows = [
            {
                "STATION": station,
                "NAME": '"Field, ""North"""',
                "DATE": str(date(2023, 12, 20) + timedelta(day)),
                "TMAX": str(25 + (day + tmax_offset) % 11),
            }
            | {
                "TMIN": str(day % 7),
                "SNOW": "T" if day % 5 else "1.5",
                "PRCP": "" if day % 3 else " 0.1",
            }
            for station in ("ZZ000000001", "ZZ000000002")
            for day in [*range(20), *range(430, 445)]
        ]
        rows = _inject_dirty_rows(
            rows,
            0.08,
            STATION=[""],
            DATE=["2023-02-30", "20231221"],
            TMAX=["", "NaN", "1e2"],
        )
        return "\n".join(
            [
                header,
                *[
                    ",".join(row[column] for column in header.split(","))
                    for row in rows
                ],
            ]
        )

    contents = {
        "a/weather/2024-first.csv": make_weather_csv(
            "STATION,NAME,DATE,TMAX,TMIN,SNOW,PRCP", 0
        ),
        "b/weather/again.csv": make_weather_csv("DATE,TMAX,STATION", 3).replace(
            "\n", "\r\n"
        ),
        "a/weather/-.csv": "STATION,DATE\nZZ000000003",
        "a/weather/2024-upper.CSV": "STATION\nX",
        "a/weather/old/2019-x.csv": "STATION\nX",
        "a/gtfs/GTFS20250310/stops.txt": "stop_id,stop_name,stop_lat\n001,Main,38.0\n",
        "a/gtfs/GTFS20250317/stops.txt": "\r\n".join(
            [
                '\ufeff"stop_name",stop_id,zone_id',
                "",
                '"a ""b"", c",002,',
                " x ,003,7,surplus",
                ",",
                "short",
            ]
        ),
        "b/gtfs/GTFS20250317/stops.txt": "stop_id\n002\n002\n",
        "a/gtfs/GTFS20250317/stop_times.txt": "trip_id,arrival_time\nT,25:10:00\n",
        "a/gtfs/GTFS20250317/routes.txt": "route_id\n",
        "a/gtfs/GTFS20250324/stops.txt": "",
        "a/gtfs/GTFS20250317/trips.TXT": "trip_id\nT\n",
        "a/gtfs/GTFS20250317/old/trips.txt": "trip_id\nT\n",
        "a/gtfs/GTFS/agency.txt": "agency_id\nX\n",
        "a/gtfs/GTFSGTFS a=b/agency.txt": "agency_id\nY\n",
        "a/gtfs/gtfs20250317/agency.txt": "agency_id\nZ\n",
        "a/gtfs/GTFS20250401": "a plain file",
    }
    return [
        {
            "path": path,
            "modified_at": at(1_741_000_000 + len(path)),
            "content": text.encode(),
        }
        for path, text in contents.items()
    ]


def _make_weather_responses() -> list[dict]:
    rng, responses = random.Random(3), []
    malformed_bodies = [
        None,
        b"",
        b"{}",
        b"[]",
        b'{"results": null}',
        b'{"results": {}}',
        b'{"results": [',
        b'{"results": []} x',
        b'{"results": [null, 5]}',
    ]
    for run_day, lookback, station in (
        (run_day, lookback, station)
        for run_day in range(7, 14)
        for lookback in range(7)
        for station in (HOME_STATION, "GHCND:ZZ000000002")
    ):
        day = date(2025, 3, run_day) - timedelta(lookback)
        values = {
            "TMAX": 30 + day.day + (lookback == 5),
            "PRCP": day.day % 3 * 0.2,
            "SNOW": day.day % 4 // 3 * 2.5,
        }
        records = [
            {
                "station": station,
                "datatype": datatype,
                "value": value,
                "date": f"{day}T00:00:00",
            }
            for datatype, value in values.items()
        ]
        dirty_values = {
            "station": [None, 5, HOME_STATION],
            "datatype": [None, ["TMAX"]],
            "value": [None, " 1.5", "T", True, 7],
            "date": [None, "2025-02-30", 20250301],
        }
        body = json.dumps(
            {
                "metadata": {},
                "results": _inject_dirty_rows(
                    records * (1 + (run_day + lookback) % 5), 0.12, **dirty_values
                ),
            }
        ).encode()
        if run_day != 10 and rng.random() < 0.9:
            responses.append(
                {
                    "payload_id": f"w{len(responses)}",
                    "fetched_at": at(
                        1_740_787_200
                        + (run_day - 1) * 86_400
                        + rng.choice([0, 86_399.5])
                    ),
                }
                | {
                    "status_code": rng.choices([200, 429, None], [18, 1, 1])[0],
                    "request_date": day,
                    "request_station": station,
                }
                | {
                    "content": (
                        body if rng.random() < 0.75 else rng.choice(malformed_bodies)
                    )
                }
            )
    return responses


def tables() -> dict[str, list[dict]]:
    return (
        _make_schedule_tables()
        | _make_shape_tables()
        | _make_realtime_tables()
        | {
            "feed_polls": _polls(),
            "landed_files": _files(),
            "weather_responses": _make_weather_responses(),
        }
    )
