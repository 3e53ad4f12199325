import shutil

import pytest

from layover import catalog, cli, session
from layover.lake import Lake
from layover.plans import cleaned_layer
from tests import odd_lake, support, wire


@pytest.fixture(scope="module")
def run(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(session, "build", lambda *_: spark)
        yield lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def raw(run, sample, tmp_path_factory):
    """Ingest the sample landing data and return the root of the resulting raw layer."""
    root = tmp_path_factory.mktemp("raw")
    run("ingest", sample, root, "--run-id", "first")
    return root


def test_mart_builds_from_ingested_lake(spark, run, raw, tmp_path):
    run("mart", raw, tmp_path, "--run-id", "first")
    mart_df = spark.read.parquet(f"{tmp_path}/route_days")
    assert (
        mart_df.dropna(subset=["mean_delay", "tmax"])
        .filter("planned_runs > 0 AND vehicles > 0")
        .count()
        > 0
    )


def test_clean_is_idempotent_per_run_id(spark, run, raw, sample, tmp_path):
    run("clean", raw, tmp_path, "--run-id", "first")
    mtimes_before = support.parquet_file_mtimes(tmp_path)
    run("clean", raw, tmp_path, "--run-id", "first")
    assert support.parquet_file_mtimes(tmp_path) == mtimes_before
    assert {path.split("/")[0] for path in mtimes_before} == {
        *cleaned_layer.JOBS,
        "quarantine",
    }
    assert (
        Lake(spark, str(raw)).archive_days.count()
        == Lake(spark, sample).archive_days.count()
    )


def test_compaction_preserves_row_count(spark, run, raw, tmp_path):
    run("compact", raw, tmp_path, "--feed", "alerts")
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == Lake(spark, str(raw)).table("alerts").count()
        > 0
    )


@pytest.mark.parametrize("job", ["latest_positions", "late_run_alarms"])
def test_watch_streams_raw_tables_into_live_tables(spark, run, raw, tmp_path, job):
    run(
        "watch",
        raw,
        tmp_path / "table",
        tmp_path / "checkpoint",
        "--job",
        job,
        "--catch-up",
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() > 0


def test_downloaded_files_and_saved_polls_are_ingested_once(spark, run, tmp_path):
    (tmp_path / "city/gtfs/GTFS20250301").mkdir(parents=True)
    (tmp_path / "city/gtfs/GTFS20250301/stops.txt").write_text("stop_id\n001\n")
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls/1.pb").write_bytes(wire.feed({"alert": {"cause": 2}}))
    for _ in range(2):
        run("load-files", tmp_path / "city", tmp_path / "raw", "--only-new")
        run(
            "stream",
            tmp_path / "polls",
            tmp_path / "raw",
            tmp_path / "checkpoint",
            "--feed",
            "alerts",
            "--bodies",
            "--catch-up",
        )
    lake = Lake(spark, f"{tmp_path}/raw")
    assert support.collect_sorted(lake.table("stops"), "stop_id", "partition_date") == [
        ("001", "20250301")
    ]
    assert support.collect_sorted(lake.table("alerts"), "cause") == [(2,)]


def test_daily_weather_accepts_run_dates_and_lookback_days(
    spark, run, sample, tmp_path
):
    run("daily-weather", sample, tmp_path, "--run-dates", "2025-03-05", "--days", 1)
    assert (
        str(
            Lake(spark, str(tmp_path))
            .table("noaa_daily_weather")
            .select("date")
            .first()[0]
        )
        == "2025-03-04"
    )


def test_queries_are_listed_and_run_by_name(spark, run, sample, tmp_path, capsys):
    run("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())
    run("query", "service_days", sample, "--output", tmp_path / "days")
    assert spark.read.parquet(f"{tmp_path}/days").count() > 0


def test_versioned_lake_load_refresh_and_rollback(spark, run, odd, tmp_path, capsys):
    lake_dir = tmp_path / "lake"
    tables_dir = tmp_path / "tables"
    (tmp_path / "polls").mkdir()
    shutil.copy(f"{odd}/feed_polls.parquet", tmp_path / "polls")
    run("adopt", odd, lake_dir)
    run(
        "arrivals",
        odd,
        lake_dir,
        "--until",
        "2025-03-11",
        "--stations",
        odd_lake.HOME_STATION,
    )
    run(
        "stream-all",
        tmp_path / "polls",
        lake_dir,
        tmp_path / "checkpoint",
        "--files",
        "alerts",
        2,
        "--catch-up",
    )
    run("refresh", lake_dir, tables_dir)
    assert spark.read.parquet(f"{tables_dir}/route_days").dropna().count() > 0
    run("export", lake_dir, tmp_path / "gtfs", "--dates", "2025-03-04")
    assert (tmp_path / "gtfs/GTFS20250304/stop_times.txt").exists()
    run(
        "store-by-trip",
        lake_dir,
        tmp_path / "store",
        "--buckets",
        2,
        "--dates",
        "2025-03-04",
    )
    assert spark.read.parquet(f"{tmp_path}/store/stop_delays").count() > 0
    run("roll-back", lake_dir, "arrivals-2")
    run("poll-report", lake_dir, "--version", 3)
    run("versions", lake_dir)
    stdout = capsys.readouterr().out
    assert "undecodable" in stdout and stdout.endswith("4\trolled back\tarrivals-2\n")
