"""Streaming jobs over raw vehicle reports, which must arrive in ``ingestion_time`` order.

A report is *timely* if its event time is between 15 minutes before and one minute after its ingestion time. This bounds
how far out of order reports can be, so watermarks can evict state without dropping a timely report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layover.clean import positions
from layover.functions.ordering import least_row
from layover.functions.times import seconds_between, utc_date
from layover.functions.values import is_present, null_to_empty, present
from layover.sinks import tables
from layover.streaming import control
from layover.streaming.control import EVERY_MINUTE, Trigger

MAX_AGE_SECONDS, MAX_LEAD_SECONDS = 900, 60
WATERMARK_SECONDS = MAX_AGE_SECONDS + MAX_LEAD_SECONDS + 1

SESSION_GAP_SECONDS = 600


def _report_age_seconds() -> Column:
    return seconds_between("fix_time", "ingestion_time")


def filter_timely_reports(raw: DataFrame) -> DataFrame:
    return positions.get_valid_reports(raw).filter(
        _report_age_seconds().between(-MAX_LEAD_SECONDS, MAX_AGE_SECONDS)
    )


def unique_fixes(raw: DataFrame) -> DataFrame:
    """Deduplicate fixes in update mode, emitting each in its first batch with that batch's timestamp as ``passed_on``.

    ``dropDuplicates`` would pick arbitrarily among conflicting reports, so an aggregation selects the preferred one.
    A fix is new as long as its first-seen and last-seen batches are the same.
    """
    return (
        filter_timely_reports(raw)
        .withColumn("batch", F.unix_millis(F.current_timestamp()))
        .withWatermark("fix_time", f"{WATERMARK_SECONDS} seconds")
        .groupBy("fix_time", "vehicle_id")
        .agg(
            positions.pick_preferred_report().alias("report"),
            F.min("batch").alias("passed_on"),
            F.max("batch").alias("last_seen"),
        )
        .filter(F.col("passed_on") == F.col("last_seen"))
        .select(
            "vehicle_id",
            "fix_time",
            *positions.typed_columns("report."),
            "report.ingestion_time",
            "passed_on",
        )
    )


def start_unique_fixes(
    raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append deduplicated reports as soon as they arrive, partitioned by UTC ``fix_date``.

    Each batch writes its own subpartition under the date. A retried batch has the same timestamp, so it overwrites
    its earlier output.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        tables.overwrite_partitions(
            batch.withColumn("fix_date", utc_date("fix_time")),
            path,
            "fix_date",
            "passed_on",
        )

    return control.start_foreach_batch(
        unique_fixes(raw), write_batch, checkpoint, trigger, mode="update"
    )


def _latest_per_vehicle(reports: DataFrame) -> DataFrame:
    latest_report = least_row(
        "recency", *positions.PRECEDENCE_COLUMNS, carry=("fix_time", "lat", "lon")
    )
    return (
        reports.withColumn("recency", -F.unix_seconds("fix_time"))
        .groupBy("vehicle_id", "shard")
        .agg(latest_report.alias("report"))
        .select(
            "vehicle_id",
            "shard",
            *[
                f"report.{name}"
                for name in ("fix_time", "lat", "lon", *positions.PRECEDENCE_COLUMNS)
            ],
        )
    )


def get_latest_reports(raw: DataFrame, shards: int = 4) -> DataFrame:
    """Return each vehicle's latest valid report with its tie-breaker columns, ignoring future-dated reports."""
    valid_reports = positions.get_valid_reports(raw).filter(
        _report_age_seconds() >= -MAX_LEAD_SECONDS
    )
    return _latest_per_vehicle(
        valid_reports.withColumn("shard", F.pmod(F.hash("vehicle_id"), F.lit(shards)))
    )


def start_latest_positions(
    raw: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    shards: int = 4,
) -> StreamingQuery:
    """Upsert the output of :func:`get_latest_reports` into a table.

    Reports may arrive in any order; a late report never overwrites a newer one.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        tables.merge(
            get_latest_reports(batch, shards), path, "shard", _latest_per_vehicle
        )

    return control.start_foreach_batch(raw, write_batch, checkpoint, trigger)


def latest_positions(latest_reports: DataFrame) -> DataFrame:
    """Select each vehicle's last known position from the table of latest reports."""
    return latest_reports.select("vehicle_id", "fix_time", *positions.typed_columns())


def get_activity_reports(raw: DataFrame) -> DataFrame:
    route_reports = filter_timely_reports(raw).filter(is_present("route_id"))
    return route_reports.select(
        "route_id",
        "vehicle_id",
        "fix_time",
        positions.parse_speed("speed").alias("speed"),
    )


def route_activity(reports: DataFrame) -> DataFrame:
    """Compute report count, distinct vehicles and mean speed per route over 15-minute windows sliding every 5 minutes.

    Pre-aggregating by vehicle gives an exact distinct count without a set in state, and reduces skew from busy routes.
    """
    return (
        reports.groupBy(
            "route_id", "vehicle_id", F.window("fix_time", "15 minutes", "5 minutes")
        )
        .agg(
            F.count("*").alias("reports"),
            F.sum("speed").alias("speed_sum"),
            F.count("speed").alias("speeds"),
        )
        .groupBy("route_id", "window")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("vehicles"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        )
        .select(
            "route_id",
            F.col("window.start").alias("window_start"),
            "reports",
            "vehicles",
            "mean_speed",
        )
    )


def start_route_activity(
    raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append each window of :func:`route_activity` once no timely report can change it, and evict its state."""
    reports = control.with_drainable_watermark(
        get_activity_reports(raw), "fix_time", WATERMARK_SECONDS, checkpoint
    )
    return control.start_append_stream(
        route_activity(reports), path, checkpoint, trigger
    )


def build_session_events(raw: DataFrame) -> DataFrame:
    """Explode each timely report into a fix event with an empty ``trip_id``, plus a trip event if it has a trip."""
    trip_ids = F.array_distinct(F.array(F.lit(""), null_to_empty("trip_id")))
    return filter_timely_reports(raw).select(
        "vehicle_id", "fix_time", F.explode(trip_ids).alias("trip_id")
    )


def vehicle_sessions(events: DataFrame) -> DataFrame:
    """Sessionize each vehicle's events, starting a new session after more than ten minutes of inactivity.

    Events are deduplicated first, so a session's state is a count and a small set of trips, however long it lasts.
    Timestamps are whole seconds, so the extra half second keeps a gap of exactly ten minutes within the session.
    """
    return (
        events.dropDuplicates()
        .groupBy(
            "vehicle_id",
            F.session_window("fix_time", f"{SESSION_GAP_SECONDS}.5 seconds"),
        )
        .agg(
            F.min("fix_time").alias("session_start"),
            F.max("fix_time").alias("session_end"),
            F.count_if(F.col("trip_id") == "").alias("fixes"),
            F.size(F.collect_set(present("trip_id"))).cast("long").alias("trips"),
        )
        .drop("session_window")
    )


def start_vehicle_sessions(
    raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append each session from :func:`vehicle_sessions` once no timely report can extend it, and evict its state."""
    events = control.with_drainable_watermark(
        build_session_events(raw), "fix_time", WATERMARK_SECONDS, checkpoint
    )
    return control.start_append_stream(
        vehicle_sessions(events), path, checkpoint, trigger
    )
