"""Tests for incremental refresh of downstream layers from a versioned raw layer, checked against a full SQL rebuild."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest

from layover import schemas, sql
from layover.analytics import queries
from layover.ingest import layout
from layover.lake import Lake
from layover.plans import publishing, refresh, upkeep
from layover.plans.bearings import PartitionLineage
from layover.sinks import tables
from layover.sinks.folders import HadoopPath
from layover.sinks.versions import VersionedLake
from layover.streaming.control import CATCH_UP
from tests import brute_force, odd_lake, support
from tests.support import assert_rows_equal, at, stopping, collect_sorted

NOON_OF_MARCH_3, DAY = 1_741_024_800, 86_400


def rebuild_route_days(lake_dir: Path, *batches: dict[str, list[dict]]):
    """Rebuild the route-day table in DuckDB from all rows in the given batches."""
    rows = {
        name: [row for batch in batches for row in batch.get(name, [])]
        for name in support.INPUT_TABLES
    }
    return (
        support.connect_duckdb(support.write_lake(lake_dir, **rows))
        .sql(sql.load_statement("route_day_mart"))
        .to_arrow_table()
    )


def landed_rows(
    lake_dir: str, stored_rows: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Return raw rows by table for all landed polls and any schedule versions not yet stored."""
    oracle = brute_force.PollOracle(lake_dir)
    rows = {feed: getattr(oracle, f"ingest_{feed}")() for feed in schemas.FEED_SCHEMAS}
    for file in support.read_rows(lake_dir, "landed_files"):
        match = re.fullmatch(
            rf"[^/]*/gtfs/GTFS(\d+)/({'|'.join(refresh.SCHEDULE_TABLES)})\.txt",
            file["path"],
        )
        if (
            match
            and support.parse_date(match[1])
            and match[1] not in {row["partition_date"] for row in stored_rows[match[2]]}
        ):
            for record in csv.DictReader(
                filter(None, file["content"].decode("utf-8-sig").splitlines())
            ):
                fields = {name: value or None for name, value in record.items() if name}
                rows.setdefault(match[2], []).append(
                    fields | {"partition_date": match[1]}
                )
    return rows


def publish(versions: VersionedLake, name: str, batch: dict[str, list[dict]]) -> None:
    def write_batch(path_for) -> None:
        for table, rows in batch.items():
            support.make_df(versions.root.spark, table, rows).write.parquet(
                path_for(layout.relative_table_path(table))
            )

    versions.publish(name, write_batch)


def test_refresh_query_matches_full_rebuild(spark, sample, tmp_path):
    stored_rows = {
        name: support.read_rows(sample, name) for name in support.INPUT_TABLES
    }
    existing_keys = {
        (row["service_date"], row["route_id"])
        for row in rebuild_route_days(tmp_path / "old", stored_rows).to_pylist()
    }
    expected = [
        row | {"is_new": (row["service_date"], row["route_id"]) not in existing_keys}
        for row in rebuild_route_days(
            tmp_path / "new", stored_rows, landed_rows(sample, stored_rows)
        ).to_pylist()
    ]
    assert {row["is_new"] for row in expected} == {False, True}
    assert_rows_equal(queries.refresh_lake(spark, sample), expected)


def test_refresh_is_independent_of_batch_boundaries(spark, tmp_path):
    """Alternate rows arrive late, splitting conflicting rows from the same poll or snapshot across batches."""
    versions = VersionedLake(spark, f"{tmp_path}/raw")
    root = f"{tmp_path}/tables"
    rows_by_table = {
        name: rows
        for name, rows in odd_lake.tables().items()
        if name in refresh.SOURCE_TABLES
    }
    for offset in (1, 0):
        publish(
            versions,
            str(offset),
            {name: rows[offset::2] for name, rows in rows_by_table.items()},
        )
        refresh.refresh(versions, root)
    assert_rows_equal(
        refresh.route_days(spark, root),
        rebuild_route_days(tmp_path / "all", rows_by_table),
    )
    fixes_df = Lake(spark, f"{tmp_path}/all").fixes
    assert collect_sorted(
        spark.read.parquet(f"{root}/fixes"), *fixes_df.columns
    ) == collect_sorted(fixes_df)


def update(day: int, route_id: str, polled: int = 0) -> dict:
    """Build a trip update in which trip T arrives at 12:01 on the given day in March."""
    noon = NOON_OF_MARCH_3 + (day - 3) * DAY
    trip_fields = {
        "trip_id": "T",
        "start_date": f"2025030{day}",
        "schedule_relationship": 0,
        "route_id": route_id,
    }
    return trip_fields | {
        "stop_sequence": 1,
        "arrival_time": noon + 60,
        "ingestion_time": at(noon + polled),
    }


def call(snapshot_date: str, arrival_time: str) -> dict:
    return {
        "trip_id": "T",
        "stop_sequence": "1",
        "arrival_time": arrival_time,
        "partition_date": snapshot_date,
    }


HISTORY = {
    "trip_updates": [update(day, "old") for day in (3, 4, 5)],
    "stop_times": [call("20250301", "12:00:00"), call("20250305", "12:00:30")],
    "trips": [
        {
            "trip_id": "T",
            "route_id": "old",
            "service_id": "S",
            "partition_date": "20250301",
        }
    ],
}
LATE_ROWS = {
    "trip_updates": [update(3, "new", polled=3 * DAY), update(6, "new")],
    "vehicle_positions": [
        {"vehicle_id": "V", "route_id": "old", "latitude": "38", "longitude": "-98"}
        | {
            "timestamp": str(NOON_OF_MARCH_3 + DAY),
            "ingestion_time": at(NOON_OF_MARCH_3 + 3 * DAY),
        }
    ],
}
SNAPSHOT = {
    "stop_times": [call("20250304", "11:00:00")],
    "calendar_dates": [
        {
            "service_id": "S",
            "date": "20250305",
            "exception_type": "1",
            "partition_date": "20250305",
        }
    ],
}


def test_refresh_overwrites_only_affected_partitions(spark, tmp_path):
    versions = VersionedLake(spark, f"{tmp_path}/raw")
    root = f"{tmp_path}/tables"

    def refresh_and_verify(*active_batches: dict) -> dict[str, list[int]]:
        mtimes_before = support.parquet_file_mtimes(root)
        overwritten = refresh.refresh(versions, root)
        changed_partitions = {
            str(Path(name).parent)
            for name, _ in mtimes_before.items()
            ^ support.parquet_file_mtimes(root).items()
        }
        assert changed_partitions <= {
            f"{table}/service_date={day}"
            for table, days in overwritten.items()
            for day in days
        }
        assert_rows_equal(
            refresh.route_days(spark, root),
            rebuild_route_days(tmp_path / "all", *active_batches),
        )
        return {table: [day.day for day in days] for table, days in overwritten.items()}

    publish(versions, "history", HISTORY)
    refresh_and_verify(HISTORY)
    publish(versions, "late", LATE_ROWS)
    assert refresh_and_verify(HISTORY, LATE_ROWS) == {
        "stop_events": [3, 6],
        "fixes": [4],
        "planned_runs": [3, 6],
        "route_days": [3, 4, 6],
    }
    assert (date(2025, 3, 3), "old") not in collect_sorted(
        refresh.route_days(spark, root), "service_date", "route_id"
    )
    publish(versions, "late", LATE_ROWS)
    assert refresh_and_verify(HISTORY, LATE_ROWS) == {}
    publish(versions, "snapshot", SNAPSHOT)
    assert refresh_and_verify(HISTORY, LATE_ROWS, SNAPSHOT) == {
        "stop_events": [4],
        "planned_runs": [4, 5, 6],
        "route_days": [4, 5, 6],
    }
    versions.roll_back("late")
    assert refresh_and_verify(HISTORY, SNAPSHOT)["route_days"] == [3, 4, 6]
    versions.roll_back("snapshot")
    assert refresh_and_verify(HISTORY)["stop_events"] == [4]


def test_interrupted_refresh_recovers_after_its_batch_is_rolled_back(spark, tmp_path):
    versions = VersionedLake(spark, f"{tmp_path}/raw")
    root = f"{tmp_path}/tables"
    publish(versions, "history", HISTORY)
    refresh.refresh(versions, root)
    publish(versions, "late", LATE_ROWS)
    with stopping(tables, "_swap_in"):
        refresh.refresh(versions, root)
    with stopping(refresh._IncrementalRefresh, "_route_days"):
        refresh.refresh(versions, root)
    assert refresh.get_refreshed_version(spark, root) == 1
    versions.roll_back("late")
    publish(versions, "snapshot", SNAPSHOT)
    refresh.refresh(versions, root)
    assert_rows_equal(
        refresh.route_days(spark, root),
        rebuild_route_days(tmp_path / "all", HISTORY, SNAPSHOT),
    )
    assert (
        collect_sorted(spark.read.parquet(f"{root}/stop_events"), "route_id")
        == [("old",)] * 3
    )
    with pytest.raises(ValueError, match="does not follow"):
        refresh.refresh(VersionedLake(spark, f"{tmp_path}/other"), root)


@pytest.mark.parametrize("has_notes", [True, False])
def test_rollback_reads_only_batches_for_affected_dates(spark, tmp_path, has_notes):
    """All batches are read if lineage is unavailable, as with a lost or older refresh record."""
    versions = VersionedLake(spark, f"{tmp_path}/raw")
    root = f"{tmp_path}/tables"
    unrelated_batch = {"trip_updates": [update(7, "other")]}
    bad_batch = {"trip_updates": [update(3, "bad", polled=DAY)]}
    for name, batch in (
        ("history", HISTORY),
        ("unrelated", unrelated_batch),
        ("bad", bad_batch),
    ):
        publish(versions, name, batch)
        refresh.refresh(versions, root)
    if has_notes:
        # Corrupt the unrelated batch so that any attempt to read it fails.
        batch_dir = versions.log()[1].batch.folders["realtime_gtfs/trip_updates"]
        for file in (tmp_path / "raw/realtime_gtfs/trip_updates" / batch_dir).glob(
            "*.parquet"
        ):
            file.write_bytes(b"unreadable")
    else:
        HadoopPath(spark, f"{root}/_refreshed.json").touch('{"version": 3}')
        assert upkeep.pack(versions) == {"realtime_gtfs/trip_updates": 3}
    versions.roll_back("bad")
    assert refresh.refresh(versions, root)["stop_events"] == [date(2025, 3, 3)]
    assert_rows_equal(
        refresh.route_days(spark, root),
        rebuild_route_days(tmp_path / "all", HISTORY, unrelated_batch),
    )


def test_follow_refreshes_and_compacts_on_new_versions(spark, tmp_path):
    versions = VersionedLake(spark, f"{tmp_path}/raw")
    root = f"{tmp_path}/tables"

    def run_stream() -> None:
        upkeep.follow(
            VersionedLake(spark, versions.root.uri),
            root,
            f"{tmp_path}/progress",
            CATCH_UP,
            2,
        ).awaitTermination()

    with pytest.raises(ValueError, match="no lake with versions"):
        run_stream()
    publish(versions, "history", HISTORY)
    run_stream()
    publish(versions, "late", LATE_ROWS)
    run_stream()
    assert_rows_equal(
        refresh.route_days(spark, root),
        rebuild_route_days(tmp_path / "all", HISTORY, LATE_ROWS),
    )
    assert len(Lake(spark, versions.root.uri).table("trip_updates").inputFiles()) == 1


def test_partition_lineage_merges_adjacent_version_ranges(spark, tmp_path):
    file = HadoopPath(spark, f"{tmp_path}/record.json")
    day = date(2025, 3, 3)
    for latest_version, dates in (
        (2, [day]),
        (3, [day]),
        (5, [day]),
        (8, [date(2025, 3, 4)]),
        (9, [day]),
    ):
        lineage = PartitionLineage.read(file)
        lineage.note("fixes", dates, latest_version)
        lineage.write(file, latest_version)
    stored = PartitionLineage.read(file)
    assert stored.spans["fixes"]["2025-03-03"] == [[1, 5], [9, 9]]
    assert (
        stored.versions("fixes", [day]) == {1, 2, 3, 4, 5, 9}
        and stored.versions("stop_events", [day]) == set()
    )


def test_publish_schedules_is_idempotent(spark, odd, tmp_path):
    versions = VersionedLake(spark, str(tmp_path))
    source = Lake(spark, odd)
    publishing.adopt(versions, "history", source, ["stops"])
    assert [
        publishing.publish_schedules(versions, source.table("landed_files"), ["stops"])
        for _ in range(2)
    ] == [2, 2]
    added_df = (
        Lake(spark, str(tmp_path)).table("stops").exceptAll(source.table("stops"))
    )
    assert collect_sorted(added_df, "partition_date") == [("20250317",)] * 6


def test_fixes_are_deduplicated_and_partitioned_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    report = {
        "vehicle_id": "V",
        "longitude": "-98",
        "timestamp": str(NOON_OF_MARCH_3),
        "speed": "-1",
        "trip_id": "",
    }
    reports = [
        report | {"latitude": f"38.{second}", "ingestion_time": at(second)}
        for second in (5, 7)
    ]
    versions = VersionedLake(spark, str(tmp_path / "lake"))
    plans = {}
    original_overwrite = tables.overwrite_partitions

    def overwrite_spy(df, path, partition):
        plans[Path(path).name] = support.get_physical_plan(df)
        original_overwrite(df, path, partition)

    monkeypatch.setattr(tables, "overwrite_partitions", overwrite_spy)
    publish(versions, "reports", {"vehicle_positions": reports})
    refresh.refresh(versions, str(tmp_path / "tables"))
    assert plans["fixes"].count("Exchange ") == 1
    fixes_df = spark.read.parquet(str(tmp_path / "tables/fixes"))
    assert collect_sorted(
        fixes_df,
        "service_date",
        "latitude",
        "longitude",
        "speed",
        "trip_id",
        "ingestion_time",
    ) == [(date(2025, 3, 3), 38.5, -98.0, None, None, at(5))]
