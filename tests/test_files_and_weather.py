"""Tests for loading CSV files and weather responses. All inputs are synthetic, including the corrupt ones."""

import csv
import io
import json
import logging
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layover import schemas
from layover.ingest import layout, schedules, stages, weather
from layover.lake import Lake
from layover.sinks.tables import read_table
from layover.sources import csv_files, landing, weather_service
from tests import support
from tests.support import at, parquet_file_mtimes, collect_sorted

MARCH_1 = 1_740_787_200


def landed(contents: dict[str, str]) -> list[dict]:
    return [
        {"path": path, "modified_at": at(0), "content": text.encode()}
        for path, text in contents.items()
    ]


def files(spark, contents: dict[str, str]):
    return support.make_df(spark, "landed_files", landed(contents))


def response(
    run_day: int, day: int, *values, status: int = 200, station: str = "S"
) -> dict:
    records = [
        {
            "station": station,
            "datatype": "TMAX",
            "value": value,
            "date": f"2025-03-{day:02}T00:00:00",
        }
        for value in values
    ]
    return {
        "payload_id": f"{run_day}-{day}",
        "fetched_at": at(MARCH_1 + (run_day - 1) * 86_400),
        "status_code": status,
    } | {
        "content": json.dumps({"results": records}).encode(),
        "request_date": date(2025, 3, day),
        "request_station": "S",
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' ,"a\\é😀$', max_size=5), min_size=3, max_size=3),
        min_size=30,
        max_size=60,
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trips_when_split_into_blocks(spark, records, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([["c", "a,b", "d"], *records])
    blocks = csv_files.blocks(
        files(spark, {"f": "\ufeff" + buffer.getvalue()}), block_chars=50
    )
    expected = [tuple(cell or None for cell in record) for record in records]
    assert blocks.count() > 1
    assert collect_sorted(csv_files.read_columns(blocks, ["c", "a,b", "d"])) == sorted(
        expected, key=repr
    )


def test_each_snapshot_uses_its_own_header_and_rerun_appends(spark, tmp_path, caplog):
    snapshots = {
        "a/gtfs/GTFS20250101/stops.txt": "stop_id,stop_name\n001,Main",
        "b/gtfs/GTFS20250201/stops.txt": "zone,stop_name,stop_id\n7,Oak,002",
    }
    with caplog.at_level(logging.WARNING):
        schedules.load_history(files(spark, snapshots), str(tmp_path))
    mtimes_before = parquet_file_mtimes(tmp_path)
    schedules.load_history(files(spark, snapshots), str(tmp_path))

    stored = layout.read_csv_table(spark, f"{tmp_path}/stops", "partition_date")
    assert (
        collect_sorted(stored, "stop_id", "stop_name", "zone", "partition_date")
        == [("001", "Main", None, "20250101")] * 2
        + [("002", "Oak", "7", "20250201")] * 2
    )
    assert mtimes_before.items() < parquet_file_mtimes(tmp_path).items()
    assert "skipping trips.txt in 2 snapshot folders" in caplog.text
    assert [path.name for path in tmp_path.iterdir()] == ["stops"]


def test_loads_only_new_versions_and_retries_partial_loads(spark, tmp_path):
    def make_version(day: str, *stop_ids: str) -> dict[str, str]:
        return {f"a/gtfs/GTFS{day}/stops.txt": "\n".join(["stop_id", *stop_ids])}

    schedules.load_history(
        files(
            spark, make_version("20250101", "old") | make_version("20250201", "half")
        ),
        str(tmp_path),
    )
    (tmp_path / "stops/_load_started").mkdir()
    (tmp_path / "stops/_load_started/20250201").touch()

    all_files = files(
        spark,
        make_version("20250101", "changed")
        | make_version("20250201", "half", "rest")
        | make_version("20250231", "no day"),
    )
    assert schedules.load_new_versions(all_files, str(tmp_path), ["stops"]) == {
        "stops": {"20250201"}
    }
    mtimes_before = parquet_file_mtimes(tmp_path)
    assert schedules.load_new_versions(all_files, str(tmp_path), ["stops"]) == {
        "stops": set()
    }
    assert parquet_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted(
        layout.read_csv_table(spark, f"{tmp_path}/stops", "partition_date"), "stop_id"
    ) == [
        ("half",),
        ("old",),
        ("rest",),
    ]


def test_download_folder_is_read_as_landed_files_table(spark, tmp_path, caplog):
    folder = tmp_path / "city data/weather"
    folder.mkdir(parents=True)
    (folder / "2024-a b+c.csv").write_text("STATION,TMAX\nX,031\n")
    (folder / "notes.md").write_text("hello")
    weather.load_history(
        landing.read_files(spark, str(folder.parent)), f"{tmp_path}/raw"
    )
    stored = layout.read_csv_table(spark, f"{tmp_path}/raw/weather", "partition_year")
    mtime_micros = str(
        (folder / "2024-a b+c.csv").stat().st_mtime_ns // 1_000_000 * 1000
    )
    assert collect_sorted(stored) == [("X", "031", mtime_micros, "2024")]
    assert "skipping 1 weather files" in caplog.text


def test_latest_archive_takes_precedence_with_or_without_landed_files(spark, tmp_path):
    downloads = [
        {
            "path": f"a/weather/2024-{name}.csv",
            "modified_at": modified_at,
            "content": text.encode(),
        }
        for name, modified_at, text in [
            ("first", at(10.000001), "STATION,DATE,TMAX,TMIN\nX,2024-01-01,50,20"),
            ("revised", at(10.000002), "STATION,DATE,TMAX\nX,2024-01-01,40"),
            ("undated", None, "STATION,DATE,TMAX,TMIN\nX,2024-01-01,60,30"),
        ]
    ]
    weather.load_history(
        support.make_df(spark, "landed_files", downloads), f"{tmp_path}/raw"
    )
    for folder in (
        f"{tmp_path}/raw",
        support.write_lake(tmp_path / "landed", landed_files=downloads),
    ):
        assert collect_sorted(Lake(spark, folder).archive_days, "tmax", "tmin") == [
            (40, 20)
        ]


def test_archives_stored_without_modification_time_are_treated_as_oldest(
    spark, tmp_path
):
    legacy_df = spark.createDataFrame(
        [("X", "2024-01-01", "50", "20")], ["STATION", "DATE", "TMAX", "TMIN"]
    )
    legacy_df.write.parquet(f"{tmp_path}/weather/partition_year=2024")
    assert collect_sorted(Lake(spark, str(tmp_path)).archive_days, "tmax", "tmin") == [
        (50, 20)
    ]
    weather.load_history(
        files(spark, {"a/weather/2024-x.csv": "STATION,DATE,TMAX\nX,2024-01-01,40"}),
        str(tmp_path),
    )
    assert collect_sorted(Lake(spark, str(tmp_path)).archive_days, "tmax", "tmin") == [
        (40, 20)
    ]


def test_file_load_stages(spark, tmp_path):
    contents = {
        "a/gtfs/GTFS1GTFS/trips.txt": "x,y\n1,",
        "a/gtfs/GTFS1GTFS/shapes.txt": "z\n2",
        "a/gtfs/GTFS": "",
        "a/gtfs/old/trips.txt": "x\n3",
    }
    contents |= {
        "a/weather/2020-a-b.csv": "w\n4",
        "a/weather/all.csv": "",
        "a/weather/x.CSV": "w\n5",
    }
    folder = support.write_lake(tmp_path, landed_files=landed(contents))
    assert collect_sorted(stages.schedule_snapshot_discovery(spark, folder)) == [
        ("a", "GTFS1GTFS", 2)
    ]
    assert collect_sorted(stages.schedule_table_selection(spark, folder)) == [
        ("a/gtfs/GTFS1GTFS/trips.txt", "trips")
    ]
    assert collect_sorted(stages.snapshot_date_key(spark, folder)) == [
        ("GTFS1GTFS", "1")
    ]
    assert collect_sorted(
        stages.weather_file_discovery(spark, folder), "file_name", "is_csv"
    ) == [
        ("2020-a-b.csv", True),
        ("all.csv", True),
        ("x.CSV", False),
    ]
    assert collect_sorted(stages.weather_year_key(spark, folder), "partition_year") == [
        ("2020",),
        ("all.csv",),
    ]
    assert collect_sorted(
        stages.csv_raw_scan(spark, folder), "column_name", "value"
    ) == [("w", "4"), ("x", "1"), ("y", None)]


def test_daily_weather_load_stages(spark, tmp_path):
    responses = [
        response(7, 6, " 1.5", "T"),
        response(7, 7, 2),
        response(7, 1, 3, status=500),
        response(9, 6, 4),
        response(9, 8, 5),
    ]
    folder = support.write_lake(tmp_path, weather_responses=responses)
    first_run = collect_sorted(stages.weather_backfill_dates(spark, folder))[:5]
    assert first_run == [
        (date(2025, 3, 7), offset, date(2025, 3, 6 - offset)) for offset in range(5)
    ]
    assert collect_sorted(
        stages.weather_response_scan(spark, folder), "payload_id"
    ) == [("7-6",), ("9-6",), ("9-8",)]
    assert collect_sorted(stages.response_status_gate(spark, folder), "payload_id") == [
        ("7-6",),
        ("7-7",),
        ("9-6",),
        ("9-8",),
    ]
    assert collect_sorted(stages.weather_results_explode(spark, folder))[:3] == [
        ("7-6", 0, None),
        ("7-6", 1, "value"),
        ("7-7", 0, None),
    ]
    assert collect_sorted(
        stages.observation_value(spark, folder), "value_text", "value"
    )[::4] == [(" 1.5", 1.5), ("T", None)]
    assert collect_sorted(stages.observation_date(spark, folder), "date_text", "date")[
        0
    ] == (
        "2025-03-06T00:00:00",
        date(2025, 3, 6),
    )
    assert collect_sorted(stages.weather_observation_rows(spark, folder), "value") == [
        (1.5,),
        (2.0,),
        (4.0,),
        (5.0,),
    ]
    assert collect_sorted(stages.append_partitioned(spark, folder), "value") == sorted(
        [(1.5,), (2.0,), (4.0,), (5.0,)] * 2
    )
    assert collect_sorted(stages.skip_existing_partitions(spark, folder), "value") == [
        (1.5,),
        (2.0,),
        (5.0,),
    ]


def test_response_body_must_be_exactly_one_json_object(spark):
    well_formed = [b"{}", b' {"results": null}\n', b'{"results": []}']
    malformed = [
        None,
        b"",
        b"[]",
        b"null",
        b"{} x",
        b"{}{}",
        b"{},{}",
        b'{"results": 5}',
        b'{"results": [',
        b"{'results': []}",
        b'{"a": "\xff"}',
    ]
    rows = [
        response(2, 1) | {"payload_id": repr(body), "content": body}
        for body in well_formed + malformed
    ]
    reasons = collect_sorted(
        weather_service.records(
            support.make_df(spark, "weather_responses", rows), ["payload_id"]
        ),
        "payload_id",
        "reason",
    )
    assert dict(reasons) == {repr(body): "malformed" for body in malformed}


def test_daily_load_respects_run_dates_and_lookback_days(spark, tmp_path):
    responses = support.make_df(
        spark,
        "weather_responses",
        [
            response(run_day, day, run_day * 10 + day)
            for run_day in (7, 8)
            for day in range(1, 9)
        ],
    )
    assert weather.load_daily(responses, str(tmp_path), [date(2025, 3, 8)], days=2)
    assert collect_sorted(
        read_table(spark, str(tmp_path), schemas.DAILY_WEATHER), "value"
    ) == [(86.0,), (87.0,)]
    assert not weather.load_daily(responses, f"{tmp_path}/none", [date(2025, 3, 20)])
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == [
        "date=2025-03-06",
        "date=2025-03-07",
    ]
    with pytest.raises(ValueError, match="at least one day"):
        weather.load_daily(responses, str(tmp_path), days=0)


def test_stored_station_days_are_skipped_and_rerun_is_idempotent(spark, tmp_path):
    def load(*responses: dict) -> bool:
        return weather.load_daily(
            support.make_df(spark, "weather_responses", responses),
            str(tmp_path),
            skip_stored=True,
        )

    assert load(response(7, 6, 1, 1))
    assert load(response(8, 6, 2), response(8, 6, 3, station="other"))
    mtimes_before = parquet_file_mtimes(tmp_path)
    assert not load(response(8, 6, 2), response(8, 6, 3, station="other"))
    assert parquet_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted(
        read_table(spark, str(tmp_path), schemas.DAILY_WEATHER), "station", "value"
    ) == [
        ("S", 1.0),
        ("S", 1.0),
        ("other", 3.0),
    ]
