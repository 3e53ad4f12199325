"""Entry points that run each data quality audit on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import schemas
from layover.ingest import schedules as schedule_ingest
from layover.ingest import weather
from layover.lake import Lake
from layover.quality import landed, raw_tables, schedules
from layover.quality.conformance.check import validate_snapshots
from layover.sinks.folders import work_folder
from layover.sinks.tables import replace_partitions
from layover.sources import feeds, weather_service


def _read_realtime_tables(lake: Lake) -> dict[str, DataFrame]:
    return {feed: lake.table(feed) for feed in schemas.FEED_SCHEMAS}


def schedule_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the seven schedule files are present or missing in each snapshot folder."""
    return schedule_ingest.build_file_inventory(
        Lake(spark, data_dir).table("landed_files")
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that were added, dropped or reordered between versions of a schedule file."""
    return landed.detect_header_drift(Lake(spark, data_dir).table("landed_files"))


def feed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid entities in each successful poll, with their ID, deletion flag and feed timestamp."""
    return landed.list_feed_entities(Lake(spark, data_dir).table("feed_polls"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed polls, undecodable payloads and invalid entities with their raw bytes, and list the reasons."""
    decoded_df = feeds.decode_all_polls(
        Lake(spark, data_dir).table("feed_polls"), schemas.FEED_POLLS.names
    )
    stored_df = replace_partitions(
        feeds.get_rejected_polls(decoded_df),
        work_folder(spark, "feed-quarantine"),
        "reason",
    )
    return stored_df.select(
        "payload_id",
        F.explode("entity_indexes").alias("entity_index"),
        "feed",
        "status_code",
        "reason",
    )


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid weather responses and records with their response body, and list the reasons."""
    responses_df = Lake(spark, data_dir).table("weather_responses")
    rejected_df = weather.build_response_quarantine(
        weather_service.validate_responses(responses_df)
    )
    dated_df = rejected_df.withColumn("run_date", weather.run_date())
    stored_df = replace_partitions(
        dated_df, work_folder(spark, "weather-quarantine"), "run_date"
    )
    stored_df = stored_df.select("*", F.inline("rejects"))
    return stored_df.select(
        "payload_id", "record_index", "request_station", "request_date", "reason"
    )


def weather_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request in each daily run as missing, failed, empty or loaded."""
    return landed.find_backfill_gaps(Lake(spark, data_dir).table("weather_responses"))


def alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period of each polled alert, flagging whether it was active and whether ingestion selected it."""
    return landed.alert_periods(Lake(spark, data_dir).table("feed_polls"))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, undecodable, empty and unchanged polls per endpoint, feed and hour."""
    return landed.summarize_poll_health(Lake(spark, data_dir).table("feed_polls"))


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals longer than three minutes in which a realtime table received no rows."""
    return raw_tables.find_ingestion_gaps(_read_realtime_tables(Lake(spark, data_dir)))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, distinct values and lengths for each realtime column, by day."""
    return raw_tables.profile_columns(_read_realtime_tables(Lake(spark, data_dir)))


def realtime_id_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ID matches and mismatches between the trip update feed and the schedule, by day."""
    lake = Lake(spark, data_dir)
    return raw_tables.count_id_matches(
        lake.table("trip_updates"), lake.trips, lake.calls
    )


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion latency of vehicle reports, by hour."""
    return raw_tables.summarize_report_latency(
        Lake(spark, data_dir).table("vehicle_positions")
    )


def schedule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in each loaded schedule snapshot."""
    return schedules.validate(
        Lake(spark, data_dir), work_folder(spark, "schedule-findings")
    )


def schedule_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List GTFS specification violations in the landed schedule folders, with their file and line number."""
    return validate_snapshots(Lake(spark, data_dir).table("landed_files"))
