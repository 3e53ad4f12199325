"""Pre-ingestion audits of landed files, polls and weather responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.times import utc_hour_start
from layover.functions.values import date_literal, day, null_to_zero
from layover.ingest import realtime, weather
from layover.operators.frames import spread, union_all
from layover.operators.sequences import with_neighbours
from layover.sources import csv_files, feeds, gtfs_realtime, landing, weather_service


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return the columns added, dropped or moved between consecutive dated snapshots of each source file."""
    snapshots = landing.snapshot_files(files).filter(
        landing.is_dated_snapshot()
        & day("partition_date").isNotNull()
        & F.col("file_name").rlike(r"^[^/]*\.txt\z")
    )
    file_window = Window.partitionBy("root", "file_name").orderBy("partition_date")

    def get_position(header_column: str) -> Column:
        return F.nullif(
            F.array_position(header_column, F.col("column_name")), F.lit(0)
        ).cast("int")

    change_type = (
        F.when(F.isnull("old_position"), "added")
        .when(F.isnull("new_position"), "dropped")
        .otherwise("moved")
    )
    return (
        csv_files.with_header_names(snapshots)
        .select(
            "root",
            "file_name",
            "partition_date",
            "names",
            F.lag("names").over(file_window).alias("old_names"),
        )
        .withColumn(
            "column_name",
            F.explode(F.array_remove(F.array_union("old_names", "names"), "")),
        )
        .withColumns(
            {
                "old_position": get_position("old_names"),
                "new_position": get_position("names"),
            }
        )
        .filter(~F.col("old_position").eqNullSafe(F.col("new_position")))
        .select(
            "root",
            "file_name",
            "partition_date",
            "column_name",
            change_type.alias("change"),
            "old_position",
            "new_position",
        )
    )


def list_feed_entities(polls: DataFrame) -> DataFrame:
    """Return one row per valid entity in any feed, with the id, deletion flag and feed time that ingestion omits."""
    return feeds.entities(feeds.decode_valid_polls(polls, ["payload_id"])).select(
        "payload_id",
        "entity_index",
        F.col("entity.id").alias("entity_id"),
        F.coalesce("entity.is_deleted", F.lit(False)).alias("is_deleted"),
        *[
            F.isnotnull(f"entity.{part}").alias(f"has_{part}")
            for part in feeds.ENTITY_PARTS.values()
        ],
        null_to_zero(F.array_size("entity.trip_update.stop_time_update")).alias(
            "stop_updates"
        ),
        "feed_timestamp",
    )


def alert_periods(polls: DataFrame) -> DataFrame:
    """Return one row per polled alert period, flagging whether it was active at poll time and stored by ingestion."""
    alerts = feeds.extract_entity_part(
        feeds.entities(feeds.decode_valid_polls(feeds.filter_by_feed(polls, "alerts"))),
        "alert",
    )
    return (
        alerts.withColumn("periods", realtime.periods("alert", "fetched_at"))
        .withColumn("chosen", realtime.chosen_period("periods")["index"])
        .select("payload_id", "entity_index", "chosen", F.inline("periods"))
        .select(
            "payload_id",
            "entity_index",
            F.col("index").alias("period_index"),
            F.col("start").alias("period_start"),
            F.col("end").alias("period_end"),
            "is_active",
            F.col("index").eqNullSafe(F.col("chosen")).alias("is_chosen"),
        )
    )


def summarize_poll_health(polls: DataFrame) -> DataFrame:
    """Count failed, undecodable, empty and unchanged polls per endpoint, feed and UTC hour.

    A poll is unchanged if its payload is identical to that of the previous valid poll. Payloads are compared by
    SHA-256 digest to avoid shuffling them.
    """
    digest = F.unhex(F.sha2(F.coalesce("content", F.lit(b"")), 256))
    passthrough_columns = [
        "endpoint",
        "feed",
        "fetched_at",
        "payload_id",
        "status_code",
        "digest",
    ]
    decoded_polls = gtfs_realtime.decode(
        spread(polls).withColumn("digest", digest),
        passthrough_columns,
        with_entities=False,
    )
    hour_start = utc_hour_start("fetched_at")
    is_valid = F.col("good")
    return (
        with_neighbours(
            decoded_polls.withColumn("good", feeds.is_good()),
            ["endpoint", "feed", "good"],
            ["fetched_at", "payload_id"],
            hour_start,
        )
        .groupBy("endpoint", "feed", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(~feeds.succeeded()).alias("failed"),
            F.count_if(feeds.succeeded() & ~is_valid).alias("undecodable"),
            F.count_if(is_valid & (F.col("entity_count") == 0)).alias("empty"),
            F.count_if(is_valid & (F.col("digest") == F.col("previous.digest"))).alias(
                "unchanged"
            ),
            F.sum(F.when(is_valid, F.col("entity_count")).otherwise(0)).alias(
                "entities"
            ),
        )
    )


def find_backfill_gaps(
    responses: DataFrame, days: int = weather.BACKFILL_DAYS
) -> DataFrame:
    """Return the outcome of every request expected from the daily runs, to identify which ones need a retry.

    A run is expected on every date from the first to the last fetch, for every station that was ever requested.
    """
    request_key = ["request_station", "run_date", "request_date"]
    first_run_date, last_run_date = responses.agg(
        F.min(weather.run_date()), F.max(weather.run_date())
    ).first()
    expected_requests = (
        responses.select("request_station")
        .distinct()
        .withColumn(
            "run_date",
            F.explode(
                F.sequence(date_literal(first_run_date), date_literal(last_run_date))
            ),
        )
        .withColumn("request_date", F.explode(weather.backfill_dates("run_date", days)))
    )
    backfill_responses = weather.filter_backfill_responses(
        responses, days=days
    ).withColumn("run_date", weather.run_date())
    response_statuses = backfill_responses.select(
        *request_key, feeds.succeeded().alias("succeeded")
    )
    valid_records = weather_service.good_records(
        backfill_responses, request_key
    ).select(*request_key, "record_index")

    outcome = (
        F.when(F.col("responses") == 0, "missing")
        .when(~F.col("succeeded"), "failed")
        .when(F.col("good_records") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        union_all([expected_requests, response_statuses, valid_records])
        .groupBy(*request_key)
        .agg(
            F.count("succeeded").alias("responses"),
            F.count("record_index").alias("good_records"),
            F.bool_or("succeeded").alias("succeeded"),
        )
        .select(*request_key, "responses", "good_records", outcome.alias("outcome"))
    )
