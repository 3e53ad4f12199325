"""Tests for incremental loads by period, station and date, and for isolating bad inputs from valid ones."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from layover.ingest import csv_tables, weather
from layover.lake import Lake
from layover.operators.frames import Workspace
from layover.operators.snapshots import SnapshotIndex
from layover.plans import cleaned_layer, raw_layer
from layover.sinks.folders import HadoopPath
from layover.sources import weather_service
from tests import support
from tests.support import collect_sorted

FETCHED_AT = datetime(2025, 3, 2, tzinfo=UTC)


def response(payload_id: str, *records: str, station: str = "S") -> dict:
    """Build a synthetic weather service response."""
    body = f'{{"results": [{", ".join(records)}]}}'.encode()
    request_params = {"request_date": date(2025, 3, 1), "request_station": station}
    return {
        "payload_id": payload_id,
        "fetched_at": FETCHED_AT,
        "status_code": 200,
        "content": body,
    } | request_params


def record(value: str, extra_fields: str = "") -> str:
    return f'{{"station": "S", "datatype": "TMAX", "date": "2025-03-01", "value": {value}{extra_fields}}}'


def test_records_with_duplicate_json_keys_load_and_responses_are_quarantined_once(
    spark, tmp_path
):
    responses = [
        response(
            "repeats",
            record("1", ', "note": 1, "note": 2'),
            record("2", ', "value": 3'),
            "7",
        ),
        response("bad", *[record('"T"')] * 50, record("4")),
        response("elsewhere", record("5"), station="other"),
    ]
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    responses_df = support.make_df(spark, "weather_responses", responses)
    weather.load_daily(
        responses_df, table_path, quarantine=quarantine_path, stations=["S"]
    )
    assert collect_sorted(spark.read.parquet(table_path), "value") == [(1,), (3,), (4,)]
    quarantined_df = spark.read.parquet(quarantine_path).select(
        "payload_id", F.size("rejects")
    )
    assert collect_sorted(quarantined_df) == [("bad", 50), ("repeats", 1)]


def test_headerless_files_are_quarantined_and_most_common_column_casing_is_used(
    spark, tmp_path
):
    valid = ["stop_id\na", "stop_id\nb", "STOP_ID\nc"]
    headerless = [
        ",".join(f"v{file}_{cell}" for cell in range(50)) + "\nx" for file in range(201)
    ]
    rows = [("stops", "1", text.encode()) for text in valid + headerless]
    files = spark.createDataFrame(rows, "table_name string, p string, content binary")
    csv_tables.append_tables(files, str(tmp_path), "p")
    stops = spark.read.parquet(str(tmp_path / "stops"))
    assert stops.columns == ["stop_id", "p"] and collect_sorted(stops, "stop_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine/csv_stops")).count() == 201


def test_files_with_valid_headers_load_despite_headerless_files(spark, tmp_path):
    valid = ["stop_id,level2\na,rare", "code,label\nb,unheard of"]
    headerless = [
        ",".join(f"{file}.{cell}" for cell in range(50)) + "\nx" for file in range(201)
    ]
    rows = [("stops", "1", text.encode()) for text in valid + headerless]
    files = spark.createDataFrame(rows, "table_name string, p string, content binary")
    csv_tables.append_tables(files, str(tmp_path), "p")
    stops = spark.read.parquet(str(tmp_path / "stops")).select(
        "stop_id", "level2", "code", "label"
    )
    assert collect_sorted(stops) == [
        ("a", "rare", None, None),
        (None, None, "b", "unheard of"),
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine/csv_stops")).count() == 201


def test_weather_quarantine_plan_has_one_scan_and_no_join(spark, sample):
    validated_df = weather_service.validate_responses(
        Lake(spark, sample).table("weather_responses")
    )
    plan = support.get_physical_plan(weather.build_response_quarantine(validated_df))
    assert (
        plan.count("FileScan") == 1 and "Join" not in plan and "Aggregate" not in plan
    )


def test_incremental_loads_match_full_load(spark, sample, tmp_path):
    cutoff = datetime(2025, 3, 18, tzinfo=UTC)
    periods = {
        "before": Lake(spark, sample, until=cutoff),
        "after": Lake(spark, sample, since=cutoff),
    }
    assert "GreaterThanOrEqual(fetched_at" in support.get_physical_plan(
        periods["after"].table("feed_polls")
    )
    for run_id, source_lake in periods.items():
        assert not source_lake.table("feed_polls").isEmpty()
        raw_layer.load(source_lake, f"{tmp_path}/parts", run_id, ["alerts"])
    raw_layer.load(Lake(spark, sample), f"{tmp_path}/whole", "all", ["alerts"])
    incremental_rows, full_rows = (
        collect_sorted(Lake(spark, f"{tmp_path}/{name}").table("alerts"))
        for name in ("parts", "whole")
    )
    assert incremental_rows == full_rows


def test_single_day_is_cleaned_and_read_with_partition_pruning(spark, sample, tmp_path):
    day, raw = date(2025, 3, 5), Lake(spark, sample)
    cleaned_layer.build(
        raw, str(tmp_path), "one", ["fixes", "stop_events", "stop_delays"], [day]
    )
    cleaned = Lake(spark, sample, cleaned=str(tmp_path))
    assert collect_sorted(cleaned.stop_events) == collect_sorted(
        raw.stop_events.filter(F.col("service_date") == day)
    )
    assert collect_sorted(cleaned.dated_fixes) == collect_sorted(
        raw.dated_fixes.filter(F.col("fix_date") == day)
    )
    assert "PartitionFilters: [isnotnull(fix_date" in support.get_physical_plan(
        cleaned.dated_fixes.filter(F.col("fix_date") == day)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/stop_delays").count()
        == cleaned.delays.count()
        > 0
    )


def test_snapshot_lookup_plan_does_not_grow_with_snapshot_count(spark):
    dates = [date(2020, 1, 1) + timedelta(3 * i) for i in range(1500)]
    days_df = spark.range(-2, 4600).select(
        F.date_add(F.lit(dates[0]), F.col("id").cast("int")).alias("day")
    )
    result_df = days_df.select("day", SnapshotIndex(tuple(dates)).in_force("day"))
    assert all(
        actual == max((d for d in dates if d <= day), default=None)
        for day, actual in collect_sorted(result_df)
    )
    assert support.get_physical_plan(result_df).count("CASE") <= 2


def test_workspace_deletes_replaced_results_and_cleans_up_on_exit(spark):
    with Workspace(spark) as workspace:
        first_df = workspace.keep(spark.range(3))
        old_path = HadoopPath(spark, first_df.inputFiles()[0])
        second_df = workspace.keep(
            first_df.withColumn("id", F.col("id") + 1), replacing=first_df
        )
        new_path = HadoopPath(spark, second_df.inputFiles()[0])
        assert not old_path.exists() and collect_sorted(second_df) == [(1,), (2,), (3,)]
    assert not new_path.exists()
