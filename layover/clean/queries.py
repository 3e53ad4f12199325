"""Queries that run each cleaning job on a data directory, write to a new location and return the output."""

from pyspark.sql import DataFrame, SparkSession

from layover.clean import predictions, timetable, weather
from layover.clean import stop_history as history
from layover.functions.values import date_literal, day
from layover.ingest import realtime
from layover.lake import Lake
from layover.operators.batches import split_by_time
from layover.operators.snapshots import SnapshotIndex, VersionedTable
from layover.plans import cleaned_layer
from layover.plans.trip_store import TripStore
from layover.sinks import tables
from layover.sinks.folders import work_folder


def _run_cleaning_job(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    return cleaned_layer.write(
        Lake(spark, data_dir), work_folder(spark, "cleaned"), job_name
    )


def clean_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid, typed GPS fix per vehicle and second."""
    return _run_cleaning_job(spark, data_dir, "fixes").drop("fix_date")


def clean_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final arrival and departure per run and stop."""
    return _run_cleaning_job(spark, data_dir, "stop_events")


def merge_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stop events from the raw history, then upsert the newly landed polls in two batches."""
    lake = Lake(spark, data_dir)
    path = work_folder(spark, "merged-events")
    tables.replace_partitions(lake.stop_events, path, "service_date")
    for batch in split_by_time(lake.table("feed_polls"), "fetched_at", 2):
        predictions.merge_stop_events(
            realtime.decode_to_raw_rows(batch, "trip_updates"), path
        )
    return tables.read_table(spark, path, lake.stop_events.schema)


def clean_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alert episode, a continuous period in which the alert appears in the feed."""
    return _run_cleaning_job(spark, data_dir, "alert_episodes").drop("first_date")


def clean_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed stop times of every snapshot, with missing times filled in."""
    return _run_cleaning_job(spark, data_dir, "stop_times")


def upsert_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weather responses in two batches and return the first and current value per station, day and measure."""
    responses = Lake(spark, data_dir).table("weather_responses")
    path = work_folder(spark, "current-weather")
    for batch in split_by_time(responses, "fetched_at", 2):
        weather.merge_responses(batch, path)
    return tables.read_table(
        spark, path, weather.build_value_histories(responses).schema
    )


def weather_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the weather archives and daily API responses into one typed row per station and day."""
    return _run_cleaning_job(spark, data_dir, "weather_days").drop("year")


def stop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stop's version history from the earlier snapshots, then merge in the latest snapshot."""
    stops = Lake(spark, data_dir).stops
    path = work_folder(spark, "stop-history")
    if not stops.snapshots.dates:
        return history.write_history(stops, path)
    *earlier_dates, latest_date = stops.snapshots.dates
    earlier_rows = stops.raw.filter(day("partition_date") < date_literal(latest_date))
    history.write_history(
        VersionedTable(
            earlier_rows, timetable.stops, SnapshotIndex(tuple(earlier_dates))
        ),
        path,
    )
    return history.merge_snapshot(stops, latest_date, path)


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service operates, based on the weekly calendars and their exceptions."""
    return Lake(spark, data_dir).service_days


def stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay fact table by comparing each stop event with the schedule in effect on its service date."""
    return _run_cleaning_job(spark, data_dir, "stop_delays")


def bucketed_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay fact table with a shuffle-free join of stop events and stop times bucketed by trip."""
    store = TripStore(spark, work_folder(spark, "trip-store"))
    store.write(Lake(spark, data_dir), buckets=spark.sparkContext.defaultParallelism)
    return store.write_delays(work_folder(spark, "delays"))
