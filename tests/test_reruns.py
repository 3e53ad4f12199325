"""Tests for the idempotency and crash recovery of write jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from layover import catalog, schemas, sql
from layover.clean import positions, predictions, stop_history, timetable, weather
from layover.ingest import compaction, stages
from layover.lake import Lake
from layover.operators.batches import split_by_time
from layover.operators.snapshots import VersionedTable
from layover.plans import mart, raw_layer
from layover.plans.progress import RunProgress
from layover.sinks import tables
from layover.sinks.folders import HadoopPath
from tests import odd_lake, support
from tests.support import assert_rows_equal, parquet_file_mtimes, collect_sorted


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def lake(spark, odd) -> Lake:
    return Lake(spark, odd)


def test_write_fixes_accounts_for_every_raw_row_and_is_idempotent(
    spark, lake, tmp_path
):
    raw_df = lake.table("vehicle_positions")
    for _ in range(2):
        fixes_df = positions.write_fixes(
            raw_df, f"{tmp_path}/fixes", f"{tmp_path}/rejects"
        )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert (
        fixes_df.agg(F.sum("copies")).first()[0] + rejected_df.count() == raw_df.count()
    )
    assert collect_sorted(rejected_df.select("reason").distinct()) == [
        ("no_place",),
        ("no_time",),
        ("no_vehicle",),
    ]
    assert all(
        name.startswith("fix_date=") for name in parquet_file_mtimes(tmp_path / "fixes")
    )


def test_invalid_predictions_and_stop_times_are_quarantined(spark, lake, tmp_path):
    raw_df = lake.table("trip_updates")
    for _ in range(2):
        events_df = predictions.write_stop_events(
            raw_df, f"{tmp_path}/events", f"{tmp_path}/rejects"
        )
    assert events_df.count() == lake.stop_events.count()
    assert (
        spark.read.parquet(f"{tmp_path}/rejects").count()
        + predictions.predictions(raw_df).count()
        == raw_df.count()
    )

    timetable.write_stop_times(
        lake.table("stop_times"), f"{tmp_path}/calls", f"{tmp_path}/bad_calls"
    )
    matched_df = lake.table("stop_times").join(
        lake.calls.rows.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    valid_df = matched_df.filter(
        F.col("partition_date").isin(odd_lake.SNAPSHOTS)
        & F.col("stop_sequence").rlike(r"^ ?\d+$")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/bad_calls").count() + valid_df.count()
        == lake.table("stop_times").count()
    )


def test_compaction_writes_one_file_per_small_partition_and_overwrites_only_given_dates(
    spark, lake, tmp_path
):
    raw_df = lake.table("trip_updates").repartition(40)
    compaction.compact(raw_df, str(tmp_path))
    mtimes_before = parquet_file_mtimes(tmp_path)
    recompacted_df = compaction.compact(raw_df, str(tmp_path), [date(2025, 3, 9)])
    assert (
        len(mtimes_before) == recompacted_df.select("ingestion_date").distinct().count()
    )
    assert [
        name.split("/")[0]
        for name in mtimes_before.keys() - parquet_file_mtimes(tmp_path).keys()
    ] == ["ingestion_date=2025-03-09"]
    assert_rows_equal(recompacted_df.drop("ingestion_date"), raw_df.toArrow())


def test_backfill_respects_max_rows_per_file(spark, tmp_path):
    assert (
        tables.append(spark.range(1000), str(tmp_path), files=1, rows_per_file=300)
        == 1000
    )
    assert len(parquet_file_mtimes(tmp_path)) == 4


@pytest.mark.parametrize(
    ("stage", "files"),
    [
        (stages.append_single_file, 1),
        (stages.append_repartitioned, 4),
        (stages.append_unpartitioned, 2),
    ],
)
def test_files_per_batch(spark, odd, stage, files):
    assert stage(spark, odd).count() == files


def test_merges_are_idempotent_and_independent_of_batch_order(spark, lake, tmp_path):
    early_df, late_df = split_by_time(lake.table("trip_updates"), "ingestion_time", 2)
    for batch_df in (late_df, early_df, late_df):
        predictions.merge_stop_events(batch_df, f"{tmp_path}/events")
    assert_rows_equal(
        tables.read_table(spark, f"{tmp_path}/events", lake.stop_events.schema),
        lake.stop_events.toArrow(),
    )

    responses_df = lake.table("weather_responses")
    early_df, late_df = split_by_time(responses_df, "fetched_at", 2)
    for batch_df in (late_df, early_df, late_df):
        weather.merge_responses(batch_df, f"{tmp_path}/weather")
    expected_df = weather.build_value_histories(responses_df)
    assert_rows_equal(
        tables.read_table(spark, f"{tmp_path}/weather", expected_df.schema),
        expected_df.toArrow(),
    )


def test_merge_loses_no_data_on_crash_after_dropping_partition(
    spark, tmp_path, monkeypatch
):
    def merge(*rows: tuple) -> None:
        batch_df = spark.createDataFrame(rows, "key int, value int, part int")
        tables.merge(
            batch_df,
            str(tmp_path),
            "part",
            lambda df: df.groupBy("key", "part").agg(F.max("value").alias("value")),
        )

    def drop_partition_and_crash(*_) -> None:
        for file in (tmp_path / "part=0").iterdir():
            file.unlink()
        raise SimulatedCrash

    merge((1, 1, 0), (2, 1, 0))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "overwrite_partitions", drop_partition_and_crash)
        merge((2, 5, 0))
    merge((3, 1, 1))
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [
        (1, 1, 0),
        (2, 5, 0),
        (3, 1, 1),
    ]


def test_incrementally_merged_stop_dimension_matches_full_rebuild(lake, tmp_path):
    stops = lake.stops
    initial_stops = VersionedTable(
        stops.raw.filter(F.col("partition_date") == "20250301"), timetable.stops
    )
    stop_history.write_history(initial_stops, str(tmp_path))
    _, second_date, third_date = stops.snapshots.dates
    for snapshot_date in (
        second_date,
        second_date,
        third_date,
        second_date,
        third_date,
    ):
        merged_df = stop_history.merge_snapshot(stops, snapshot_date, str(tmp_path))
    assert_rows_equal(merged_df, stop_history.versions(stops).toArrow())


def test_raw_layer_load_resumes_without_duplicates(
    spark, odd, lake, tmp_path, monkeypatch
):
    def write_and_crash(source: Lake, root: str, job=raw_layer.JOBS["alerts"]) -> None:
        job(source, root)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setitem(raw_layer.JOBS, "alerts", write_and_crash)
        raw_layer.load(lake, str(tmp_path), "run", ["alerts", "daily_weather"])
    assert RunProgress(spark, str(tmp_path), "run").finished() == ["daily_weather"]
    assert not (tmp_path / "realtime_gtfs/alerts").exists()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopPath, "move_into", stop)
        raw_layer.load(lake, str(tmp_path), "run", ["trip_updates"])
    raw_layer.load(lake, str(tmp_path), "run")

    sizes = {
        name: counts
        for name, *counts in collect_sorted(
            raw_layer.get_table_sizes(spark, str(tmp_path))
        )
    }
    for feed in schemas.FEED_SCHEMAS:
        assert sizes.pop(f"realtime_gtfs/{feed}") == [
            catalog.queries()[f"ingest_{feed}"](spark, odd).count(),
            0,
        ]
    connection = support.connect_duckdb(odd)
    for table, query, key in [
        ("weather", "ingest_weather_history", "partition_year"),
        ("noaa_daily_weather", "ingest_daily_weather", "date"),
    ]:
        assert [tuple(sizes.pop(table))] == connection.sql(
            sql.load_statement(query)
        ).aggregate(f'count(*), count(DISTINCT "{key}")').fetchall()
    assert sizes == dict.fromkeys(schemas.SCHEDULE_SCHEMAS, [0, 0]) | {
        "agency": [2, 1],
        "stops": [7, 2],
        "stop_times": [1, 1],
    }


def test_mart_resumes_at_first_incomplete_table_and_overwrites_only_given_dates(
    lake, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(mart, "route_days", stop)
        mart.build(lake, str(tmp_path), "first")
    mtimes_after_crash = parquet_file_mtimes(tmp_path)
    full_mart = mart.build(lake, str(tmp_path), "first").toArrow()
    assert mtimes_after_crash.items() < parquet_file_mtimes(tmp_path).items()

    mtimes_before = parquet_file_mtimes(tmp_path / mart.MART_TABLE)
    assert_rows_equal(
        mart.build(lake, str(tmp_path), "second", [date(2025, 3, 9)]), full_mart
    )
    assert {
        name.split("/")[0]
        for name in mtimes_before.keys()
        - parquet_file_mtimes(tmp_path / mart.MART_TABLE).keys()
    } == {"service_date=2025-03-09"}
