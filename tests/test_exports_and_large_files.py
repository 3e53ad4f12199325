"""Tests for exporting GTFS schedule folders and reading CSV files by byte range."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layover import session
from layover.analytics import observed_schedule
from layover.ingest import layout, schedules, weather
from layover.lake import Lake
from layover.sinks import csv_folders
from layover.sources import landing, large_files
from tests import odd_lake, support
from tests.support import at, stopping, collect_sorted

NOON_OF_MARCH_3 = 1_741_024_800
EDGE_CASE_NAMES = [
    'a "b", c',
    " padded ",
    "007",
    '"',
    "back\\slash",
    "null",
    "#1",
    "Ünï 😀",
    "\ufeffmark",
]


def records(path: Path) -> list[dict]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def make_lake(
    spark, folder: Path, names: list[str], days=(3, 4), late: int = 0
) -> Lake:
    """Build a lake with one route, trip and stop per name.

    Every trip serves every stop. Only the first route is in the routes table.
    """
    version = {"partition_date": "20250301"}
    updates = [
        {
            "trip_id": trip,
            "route_id": trip,
            "start_date": f"2025030{day}",
            "stop_id": stop,
            "stop_sequence": 5 * index,
        }
        | {
            "arrival_time": NOON_OF_MARCH_3 + (day - 3) * 86_400 + index + late,
            "ingestion_time": at(0),
        }
        for day in days
        for trip in names
        for index, stop in enumerate(names)
    ]
    coordinates = {"stop_lat": "38", "stop_lon": "-98"}
    stops = [
        version | coordinates | {"stop_id": stop, "stop_name": stop[1:]}
        for stop in [*names, "idle"]
    ]
    routes = [
        version | {"route_id": names[0], "route_long_name": names[1], "route_type": "3"}
    ]
    return Lake(
        spark,
        support.write_lake(folder, trip_updates=updates, stops=stops, routes=routes),
    )


def export(lake: Lake, root: Path, dates=None) -> list[str]:
    return observed_schedule.export(
        lake.stop_events, lake.stops, lake.routes, str(root), dates
    )


def test_daily_export_has_exactly_the_referenced_entities_and_values_round_trip(
    spark, tmp_path
):
    names = [*EDGE_CASE_NAMES, "two\nlines", "cr\r\nlf", "ends\r"]
    folders = export(make_lake(spark, tmp_path / "raw", names), tmp_path / "gtfs")
    assert folders == ["GTFS20250303", "GTFS20250304"]
    exported = {
        path.name: records(path)
        for path in (tmp_path / "gtfs" / folders[0]).glob("[!.]*")
    }
    assert set(exported) == set(observed_schedule.GTFS_FILE_COLUMNS)
    assert [(row["trip_id"], row["stop_id"]) for row in exported["stop_times.txt"]] == [
        (trip, stop) for trip in sorted(names) for stop in names
    ]
    assert [tuple(row.values()) for row in exported["stops.txt"]] == [
        (s, s[1:], "38", "-98") for s in sorted(names)
    ]
    assert [tuple(row.values()) for row in exported["trips.txt"]] == [
        (name, "20250303", name) for name in sorted(names)
    ]
    assert [tuple(row.values()) for row in exported["routes.txt"]] == [
        (name, "", "", *((names[1], "3") if name == names[0] else ("", "")))
        for name in sorted(names)
    ]
    assert exported["calendar_dates.txt"] == [
        {"service_id": "20250303", "date": "20250303", "exception_type": "1"}
    ]

    stop_times = observed_schedule.read_exported_stop_times(
        spark, f"{tmp_path}/gtfs", folders[:1]
    )
    assert set(collect_sorted(stop_times, "trip_id", "route_id", "stop_id")) == {
        (t, t, s) for t in names for s in names
    }
    stops = csv_folders.read_csv_file(
        spark,
        f"{tmp_path}/gtfs",
        folders[:1],
        "stops.txt",
        list(exported["stops.txt"][0]),
    )
    assert set(collect_sorted(stops, "stop_id", "stop_name")) == {
        (name, name[1:]) for name in names
    }


def test_export_round_trips_through_schedule_loader(spark, tmp_path):
    folders = export(
        make_lake(spark, tmp_path / "raw", EDGE_CASE_NAMES), tmp_path / "city/gtfs"
    )
    schedules.load_history(
        landing.read_files(spark, f"{tmp_path}/city"), f"{tmp_path}/loaded"
    )
    columns = ("trip_id", "stop_id", "arrival_time", "departure_time")
    exported = observed_schedule.read_exported_stop_times(
        spark, f"{tmp_path}/city/gtfs", folders
    )
    loaded = Lake(spark, f"{tmp_path}/loaded").calls.rows
    assert collect_sorted(loaded, "snapshot_date", *columns) == collect_sorted(
        exported, "service_date", *columns
    )
    assert loaded.count() == 2 * len(EDGE_CASE_NAMES) ** 2


def test_rerun_overwrites_only_requested_dates_and_failed_run_changes_nothing(
    spark, tmp_path
):
    def get_published_state() -> dict[str, tuple]:
        files = (tmp_path / "gtfs").glob("GTFS*/stop_times.txt")
        return {
            path.parent.name[-1]: (
                records(path)[0]["arrival_time"],
                path.stat().st_mtime_ns,
            )
            for path in files
        }

    export(
        make_lake(spark, tmp_path / "first", ["a", "b"], days=(3, 4, 5)),
        tmp_path / "gtfs",
    )
    before = get_published_state()
    corrected_lake = make_lake(spark, tmp_path / "second", ["a", "b"], late=100 * 3600)
    with stopping(csv_folders, "_stage", after=4):
        export(corrected_lake, tmp_path / "gtfs")
    assert get_published_state() == before
    export(corrected_lake, tmp_path / "gtfs", [date(2025, 3, 4), date(2025, 3, 5)])
    after = get_published_state()
    assert (
        set(after) == {"3", "4"}
        and after["3"] == before["3"]
        and after["4"][0] == "112:00:00"
    )


@pytest.fixture(scope="module")
def downloads(tmp_path_factory) -> Path:
    """Write the edge-case files plus two large files that span many byte ranges.

    The data is synthetic and deliberately includes an invalid UTF-8 byte.
    """
    folder = tmp_path_factory.mktemp("downloads") / "city"
    lines = b"".join(
        b'%d,"Stop, %d \xc3\xa9\xff"\r\n%s' % (n, n, b"\r\n" * (n % 7 == 0))
        for n in range(60_000)
    )
    files = {
        row["path"][2:]: row["content"] for row in odd_lake.tables()["landed_files"]
    } | {
        "gtfs/GTFS [1] %20*/stops.txt": b"\xef\xbb\xbf\r\n\nstop_id,stop_name\r\n"
        + lines
        + b"stop_id,stop_name",
        "weather/2020-large.csv": b"STATION,NAME\n" + lines,
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def test_byte_range_reads_match_whole_file_reads(spark, downloads, tmp_path):
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", "200001"):
        for split_threshold in (0, 1 << 30):
            files = landing.read_files(spark, str(downloads), split_threshold)
            schedules.load_history(files, f"{tmp_path}/{split_threshold}")
            weather.load_history(files, f"{tmp_path}/{split_threshold}")
    for table in ("stops", "agency", "stop_times", "routes", layout.WEATHER):
        paths = [
            f"{tmp_path}/{split_threshold}/{table}" for split_threshold in (0, 1 << 30)
        ]
        split_df, whole_file_df = (
            layout.read_csv_table(spark, path, layout.PARTITION_COLUMNS[table])
            for path in paths
        )
        assert sorted(split_df.columns) == sorted(whole_file_df.columns)
        assert collect_sorted(split_df, *whole_file_df.columns) == collect_sorted(
            whole_file_df
        )
    assert whole_file_df.count() > 60_000


def test_large_file_is_split_across_tasks(spark, downloads, monkeypatch):
    files = landing.read_files(spark, str(downloads), whole_bytes=100_000).filter(
        F.col("path").endswith("large.csv")
    )
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", "200001"):
        partition_bytes = (
            large_files.chunk_large_files(files)
            .groupBy(F.spark_partition_id())
            .agg(F.sum(F.octet_length("content")))
        )
        sizes = [size for _, size in collect_sorted(partition_bytes)]
        assert len(sizes) >= 7 and max(sizes) < 201_000
        chunks = collect_sorted(large_files.chunk_large_files(files))
        monkeypatch.setattr(large_files, "BROADCAST_BYTES", 0)
        assert collect_sorted(large_files.chunk_large_files(files)) == chunks
