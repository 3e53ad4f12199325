"""Run individual ingestion stages on a directory's landing tables.

Use these to inspect intermediate results when debugging a raw table. They call the same functions as the jobs
and preserve each row's lineage to its source file, poll or record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import schemas
from layover.functions.values import null_to_empty, null_to_zero, present
from layover.ingest import realtime, schedules, weather
from layover.lake import Lake
from layover.operators.batches import split_by_time
from layover.operators.frames import cached, spread, union_all
from layover.sinks import tables
from layover.sinks.folders import work_folder
from layover.sources import csv_files, feeds, landing, weather_service

ENTITY = ["payload_id", "entity_index"]
RECORD = ["payload_id", "record_index"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).table("landed_files")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).table("feed_polls")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).table("weather_responses")


def _entities(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Return a feed's valid entities of the type expected for that feed."""
    polls_df = feeds.filter_by_feed(_polls(spark, data_dir), feed)
    return feeds.extract_entity_part(
        feeds.entities(feeds.decode_valid_polls(polls_df)), feeds.ENTITY_PARTS[feed]
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both valid and invalid records from all parseable weather responses."""
    records_df = weather_service.records(
        _responses(spark, data_dir), ["payload_id"], with_text=True
    )
    return records_df.filter(F.col("record_index") != feeds.WHOLE_PAYLOAD_INDEX)


def _size() -> Column:
    return F.octet_length("content").alias("size_bytes")


def schedule_snapshot_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot folders, each with its number of files."""
    return (
        landing.snapshot_files(_files(spark, data_dir))
        .groupBy("root", "folder")
        .agg(F.count("*").alias("files"))
    )


def schedule_table_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files selected for a schedule load and their target tables."""
    return landing.schedule_files(_files(spark, data_dir)).select("path", "table_name")


def snapshot_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition value derived from each snapshot folder name."""
    return (
        landing.snapshot_files(_files(spark, data_dir))
        .select("folder", schedules.PARTITION_COLUMN)
        .distinct()
    )


def weather_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in weather folders, flagging those eligible for loading."""
    return landing.weather_files(_files(spark, data_dir)).select(
        "path", "file_name", "is_csv"
    )


def weather_year_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition value derived from each weather archive name."""
    return landing.weather_archives(_files(spark, data_dir)).select(
        "path", "partition_year"
    )


def csv_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every schedule and weather archive cell as a string, with the column name from its file's header."""
    files_df = _files(spark, data_dir)
    selected_df = union_all(
        select_files(files_df).select("path", "content")
        for select_files in (landing.schedule_files, landing.weather_archives)
    )
    records_df = csv_files.records(
        spread(csv_files.blocks(selected_df)), ["path", "block", "names"]
    )
    cells_df = records_df.select(
        "path",
        "block",
        "line",
        "cells",
        F.posexplode("names").alias("position", "column_name"),
    )
    return cells_df.select(
        "path",
        "block",
        "line",
        "column_name",
        present(F.get("cells", "position")).alias("value"),
    )


def feed_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed polls with their payload sizes."""
    return _polls(spark, data_dir).withColumn("size_bytes", _size()).drop("content")


def response_status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polls and weather responses with a successful HTTP status."""
    landing_dfs = {
        "feed_polls": _polls(spark, data_dir),
        "weather_responses": _responses(spark, data_dir),
    }
    return union_all(
        df.filter(feeds.succeeded()).select(
            F.lit(name).alias("table_name"), "payload_id"
        )
        for name, df in landing_dfs.items()
    )


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid poll and serialize its entities as JSON, omitting unset fields."""
    decoded_df = feeds.decode_valid_polls(_polls(spark, data_dir), ["payload_id"])
    return decoded_df.select(
        "payload_id",
        "feed_timestamp",
        "entity_count",
        F.to_json("entities").alias("entities"),
    )


def bad_record_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's validity flag and its accepted and rejected entity counts."""
    invalid_count = F.when(
        feeds.is_good(), F.size(F.filter("entities.bad", lambda is_bad: is_bad))
    )
    return feeds.decode_all_polls(_polls(spark, data_dir), ["payload_id"]).select(
        "payload_id",
        feeds.is_good().alias("is_good"),
        null_to_zero(F.col("entity_count") - invalid_count).alias("kept"),
        null_to_zero(invalid_count).alias("set_aside"),
    )


def feed_entity_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid polls to one row per valid entity."""
    return feeds.entities(feeds.decode_valid_polls(_polls(spark, data_dir))).select(
        *ENTITY, F.col("entity.id").alias("entity_id")
    )


def entity_kind_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities whose type matches their feed, dropping those that belong to another feed."""
    return union_all(
        _entities(spark, data_dir, feed).select(*ENTITY, F.lit(part).alias("part"))
        for feed, part in feeds.ENTITY_PARTS.items()
    )


def vehicle_stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric vehicle position field alongside its stored string representation."""
    positions_df = _entities(spark, data_dir, "vehicle_positions").select(
        *ENTITY, "vehicle.position.*"
    )
    unpivoted_df = positions_df.unpivot(ENTITY, None, "field", "number").dropna()
    return unpivoted_df.select(
        *ENTITY,
        "field",
        F.col("number").cast("double"),
        realtime.float_to_string("number").alias("text")
    )


def vehicle_position_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle report, with the report's fields as strings."""
    return realtime.vehicle_position_rows(
        _entities(spark, data_dir, "vehicle_positions")
    )


def stop_update_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop time update, before defaults are applied."""
    return realtime.stop_updates(_entities(spark, data_dir, "trip_updates")).select(
        "fetched_at", "trip.trip_id", "stop.stop_sequence"
    )


def optional_field_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop time update fields that stay null when unset and preserve an explicit '' or 0."""
    return trip_update_rows(spark, data_dir).select(
        "fetched_at",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        "vehicle_id",
    )


def default_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and stored values of the trip fields that default to '' when unset."""
    trips_df = _entities(spark, data_dir, "trip_updates").select(
        *ENTITY, "trip_update.trip.*"
    )
    unpivoted_df = trips_df.unpivot(
        ENTITY, list(realtime.TRIP_STRING_FIELDS), "field", "sent"
    )
    return unpivoted_df.withColumn("stored", null_to_empty("sent"))


def trip_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per stop time update."""
    return realtime.trip_update_rows(_entities(spark, data_dir, "trip_updates"))


def enum_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per enum field and code, including codes not defined in the GTFS-Realtime spec."""
    enum_fields = {
        "alerts": ["cause", "effect", "severity"],
        "trip_updates": ["schedule_relationship"],
    }
    code_dfs = [
        realtime.decode_to_raw_rows(_polls(spark, data_dir), feed).unpivot(
            [], fields, "field", "code"
        )
        for feed, fields in enum_fields.items()
    ]
    return (
        union_all(code_dfs)
        .groupBy("field", "code")
        .agg(F.count("*").alias("row_count"))
    )


def first_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's stored header and the number of available translations."""
    translation_count = null_to_zero(
        F.array_size("alert.header_text.translation")
    ).alias("translations")
    return _entities(spark, data_dir, "alerts").select(
        *ENTITY,
        translation_count,
        realtime.first_translation("alert.header_text").alias("header")
    )


def active_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's periods that were active at poll time."""
    periods_df = _entities(spark, data_dir, "alerts").select(
        *ENTITY, F.inline(realtime.periods("alert", "fetched_at"))
    )
    return periods_df.filter("is_active").drop("is_active")


def latest_active_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period stored for each alert, or null if none was active."""
    latest_period = realtime.chosen_period(realtime.periods("alert", "fetched_at"))
    return (
        _entities(spark, data_dir, "alerts")
        .withColumn("period", latest_period)
        .select(*ENTITY, "period.start", "period.end")
    )


def informed_entity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's informed entities as a JSON array in source order."""
    return _entities(spark, data_dir, "alerts").select(
        *ENTITY, F.to_json(realtime.informed_entity_ids("alert")).alias("informed")
    )


def informed_entity_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode alerts to one row per informed entity. Alerts with none keep one row with a null position."""
    exploded_df = _entities(spark, data_dir, "alerts").select(
        *ENTITY,
        F.posexplode_outer(realtime.informed_entity_ids("alert")).alias(
            "position", "ids"
        )
    )
    return exploded_df.select(*ENTITY, "position", "ids.*")


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alert, active or not, with its informed entity count."""
    return realtime.build_alert_summaries(
        _entities(spark, data_dir, "alerts")
    ).withColumn("informed", null_to_zero(F.array_size("informed")))


def informed_entity_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alert and informed entity, with the agency, route and stop IDs as columns."""
    return realtime.alert_rows(_entities(spark, data_dir, "alerts"))


def ingestion_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set every vehicle report's ingestion time to the batch's latest fetch time instead of its own."""
    loaded_at = F.timestamp_micros(
        F.lit(
            _polls(spark, data_dir).agg(F.unix_micros(F.max("fetched_at"))).first()[0]
        ).cast("long")
    )
    return realtime.with_ingestion_time(
        vehicle_position_rows(spark, data_dir), loaded_at
    )


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip updates conformed to the raw table's column names, order and types, ready to write."""
    return realtime.decode_to_raw_rows(_polls(spark, data_dir), "trip_updates")


def weather_backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates requested by each daily run, newest first."""
    runs_df = (
        _responses(spark, data_dir)
        .select(weather.run_date().alias("run_date"))
        .distinct()
    )
    return runs_df.select(
        "run_date",
        F.posexplode(weather.backfill_dates("run_date")).alias(
            "position", "request_date"
        ),
    )


def weather_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses within their run's backfill window, with their payload sizes."""
    return (
        weather.filter_backfill_responses(_responses(spark, data_dir))
        .withColumn("size_bytes", _size())
        .drop("content")
    )


def weather_results_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parseable responses to one row per record, with its rejection reason, if any."""
    return _records(spark, data_dir).select(*RECORD, "reason")


def observation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each record."""
    return _records(spark, data_dir).select(*RECORD, "date_text", "date")


def observation_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each record."""
    return _records(spark, data_dir).select(*RECORD, "value_text", "value")


def weather_observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one observation row per valid record, across all runs."""
    return weather.to_observation_rows(
        weather_service.records(_responses(spark, data_dir), ["fetched_at"])
    )


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append observations to a date-partitioned table twice, showing that rerunning an append duplicates rows."""
    path = work_folder(spark, "appended")
    with cached(weather_observation_rows(spark, data_dir)) as observations_df:
        for _ in range(2):
            tables.append_partitioned(observations_df, path, "date")
    return tables.read_table(spark, path, schemas.DAILY_WEATHER)


def skip_existing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append observations in two batches, with the second skipping dates already written by the first."""
    path = work_folder(spark, "appended")
    for responses_df in split_by_time(_responses(spark, data_dir), "fetched_at", 2):
        tables.append_new(
            weather.to_observation_rows(
                weather_service.records(responses_df, ["fetched_at"])
            ),
            path,
            ["date"],
            "date",
        )
    return tables.read_table(spark, path, schemas.DAILY_WEATHER)


def _appended(
    spark: SparkSession, data_dir: str, feed: str, batches: int = 1
) -> DataFrame:
    """Load a feed in batches and return the row count and latest ingestion time of each output file."""
    path = work_folder(spark, "appended")
    for polls_df in split_by_time(_polls(spark, data_dir), "fetched_at", batches):
        realtime.load_feed(polls_df, feed, path)
    stored_df = tables.read_table(spark, path, schemas.FEED_SCHEMAS[feed])
    file_stats_df = stored_df.groupBy(F.input_file_name()).agg(
        F.count("*").alias("row_count"), F.max("ingestion_time").alias("last_ingested")
    )
    return file_stats_df.select("row_count", "last_ingested")


def append_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file statistics for the unpartitioned alerts table after two batches, each appending its own files."""
    return _appended(spark, data_dir, "alerts", batches=2)


def append_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file statistics for one batch of trip updates repartitioned across multiple files."""
    return _appended(spark, data_dir, "trip_updates")


def append_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file statistics for one batch of vehicle positions, written as a single file unless it is too large."""
    return _appended(spark, data_dir, "vehicle_positions")


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts table after loading the failed polls, which writes nothing, and then the successful polls."""
    polls_df = _polls(spark, data_dir)
    path = work_folder(spark, "appended")
    for batch_df in (
        polls_df.filter(~feeds.succeeded()),
        polls_df.filter(feeds.succeeded()),
    ):
        realtime.load_feed(batch_df, "alerts", path)
    return tables.read_table(spark, path, schemas.ALERTS)
