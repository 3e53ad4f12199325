"""Run each ingestion job on a directory's landing tables, write to a fresh location, and return the output."""

from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover import schemas
from layover.functions.times import micros_to_datetime, utc_date
from layover.ingest import compaction, csv_tables, layout, realtime, schedules, weather
from layover.lake import LANDING_TIME_COLUMNS, Lake
from layover.operators.frames import run_concurrently, union_all
from layover.plans import arrivals, publishing, raw_layer, upkeep
from layover.sinks import tables
from layover.sinks.folders import work_folder
from layover.sinks.versions import VersionedLake


def ingest_schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all schedule snapshots and return the records of the seven raw tables."""
    root = work_folder(spark, "schedules")
    schedules.load_history(Lake(spark, data_dir).table("landed_files"), root)

    def read_records(table: str) -> DataFrame:
        stored_df = layout.read_csv_table(
            spark, f"{root}/{table}", schedules.PARTITION_COLUMN
        )
        return csv_tables.to_cells(stored_df, schedules.PARTITION_COLUMN).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(read_records, table) for table in schedules.TABLES]
        )
    )


def ingest_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all yearly weather archives and return the records of the raw table."""
    root = work_folder(spark, "weather")
    weather.load_history(Lake(spark, data_dir).table("landed_files"), root)
    stored_df = layout.read_csv_table(
        spark, f"{root}/{layout.WEATHER}", "partition_year"
    )
    return csv_tables.to_cells(
        stored_df.drop(layout.FILE_MTIME_COLUMN), "partition_year"
    )


def ingest_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every daily five-day backfill. A day appears once for each run that fetched it."""
    root = work_folder(spark, "daily-weather")
    raw_layer.JOBS["daily_weather"](Lake(spark, data_dir), root)
    return tables.read_table(
        spark, f"{root}/{layout.DAILY_WEATHER}", schemas.DAILY_WEATHER
    )


def ingest_new_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily backfills in two incremental loads, each skipping dates that are already stored."""
    responses_df = Lake(spark, data_dir).table("weather_responses")
    path = work_folder(spark, "new-weather-days")
    run_dates = sorted(
        row[0] for row in responses_df.select(weather.run_date()).distinct().collect()
    )
    for batch_run_dates in (
        run_dates[: len(run_dates) // 2],
        run_dates[len(run_dates) // 2 :],
    ):
        weather.load_daily(responses_df, path, batch_run_dates, skip_stored=True)
    return tables.read_table(spark, path, schemas.DAILY_WEATHER)


def _ingest_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    root = work_folder(spark, feed)
    raw_layer.JOBS[feed](Lake(spark, data_dir), root)
    return tables.read_table(
        spark, f"{root}/{layout.feed_table(feed)}", schemas.FEED_SCHEMAS[feed]
    )


def ingest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vehicle position polls as one row per report, with the report's fields as strings."""
    return _ingest_feed(spark, data_dir, "vehicle_positions")


def ingest_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip update polls as one row per stop time update."""
    return _ingest_feed(spark, data_dir, "trip_updates")


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load service alert polls as one row per alert and informed entity, with the period active at poll time."""
    return _ingest_feed(spark, data_dir, "alerts")


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six ingestion jobs against one root and return row and partition counts for its twelve tables."""
    root = work_folder(spark, "raw")
    raw_layer.load(Lake(spark, data_dir), root, run_id="initial")
    return raw_layer.get_table_sizes(spark, root)


def ingest_new_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed data in three incremental runs and report the rows added per date and raw table."""
    lake = Lake(spark, data_dir)
    root = work_folder(spark, "raw")
    landing_times_df = union_all(
        lake.table(name).select(F.unix_micros(time_col).alias("at"))
        for name, time_col in LANDING_TIME_COLUMNS.items()
    )
    terciles, max_micros = landing_times_df.agg(
        F.approx_percentile("at", [1 / 3, 2 / 3]), F.max("at")
    ).first()
    cutoffs = (
        []
        if max_micros is None
        else [micros_to_datetime(micros) for micros in (*terciles, max_micros + 1)]
    )
    for since, until in pairwise([None, *cutoffs]):
        arrivals.load(spark, data_dir, root, since, until)
    return arrivals.compute_table_growth(spark, root)


def _publish_by_date(
    spark: SparkSession, data_dir: str
) -> tuple[VersionedLake, list[date]]:
    """Publish the realtime tables to a new lake in one batch per UTC date, and return the lake and the dates."""
    lake = Lake(spark, data_dir)
    versioned_lake = VersionedLake(spark, work_folder(spark, "versions"))
    feed_dfs = {feed: lake.table(feed) for feed in schemas.FEED_SCHEMAS}
    dates = publishing.get_ingestion_dates(feed_dfs)
    publishing.publish_dates(versioned_lake, feed_dfs, dates)
    return versioned_lake, dates


def publish_lake_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one version of the realtime tables per date, roll back the last date, and return counts per version."""
    versioned_lake, dates = _publish_by_date(spark, data_dir)
    if dates:
        versioned_lake.roll_back(dates[-1].isoformat())
    history_df = publishing.get_feed_history(versioned_lake)
    return history_df.withColumn(
        "batch", F.col("batch").cast("date")
    ).withColumnRenamed("batch", "batch_date")


def pack_lake_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a lake's daily batches, roll back the first if there are several, and count the remaining rows."""
    versioned_lake, dates = _publish_by_date(spark, data_dir)
    upkeep.pack(versioned_lake)
    if len(dates) > 1:
        versioned_lake.roll_back(dates[0].isoformat())
    lake = Lake(spark, versioned_lake.root.uri, contents=versioned_lake.at())
    stored_df = union_all(
        lake.table(feed).withColumn("table_name", F.lit(feed))
        for feed in schemas.FEED_SCHEMAS
    )
    by_date = stored_df.groupBy(
        "table_name", utc_date("ingestion_time").alias("batch_date")
    )
    return by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ingestion_time").alias("polls"),
    )


def load_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly landed schedule versions to a copy of the loaded history and return row counts per version."""
    lake = Lake(spark, data_dir)
    root = work_folder(spark, "schedule-history")
    table_names = [table for table in schedules.TABLES if table != "agency"]
    copy_actions = [
        partial(
            tables.append_partitioned,
            lake.table(name),
            f"{root}/{name}",
            schedules.PARTITION_COLUMN,
        )
        for name in table_names
    ]
    run_concurrently(spark, copy_actions)
    new_versions = schedules.load_new_versions(
        lake.table("landed_files"), root, table_names
    )

    def read_row_versions(table: str) -> DataFrame:
        stored_df = tables.read_table(
            spark,
            f"{root}/{table}",
            StructType().add(schedules.PARTITION_COLUMN, "string"),
        ).dropna()
        is_new = F.col(schedules.PARTITION_COLUMN).isin(sorted(new_versions[table]))
        return stored_df.select(
            F.lit(table).alias("table_name"),
            schedules.PARTITION_COLUMN,
            is_new.alias("is_new"),
        )

    counts_df = (
        union_all(map(read_row_versions, table_names))
        .groupBy("table_name", schedules.PARTITION_COLUMN, "is_new")
        .count()
    )
    return counts_df.select(
        "table_name",
        schedules.PARTITION_COLUMN,
        F.col("count").alias("row_count"),
        "is_new",
    )


def compact_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw trip updates into a few large files per UTC date."""
    return compaction.compact(
        Lake(spark, data_dir).table("trip_updates"), work_folder(spark, "compacted")
    )


def alerts_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each polled alert's affected routes, stops and active period directly from the landed payloads."""
    return realtime.decode_to_raw_rows(
        Lake(spark, data_dir).table("feed_polls"), "alerts"
    )
