"""Flatten polls of the three GTFS-Realtime feeds into raw tables.

Each poll appends a full feed snapshot, timestamped with its fetch time. Null, '' and 0 are not interchangeable:
some unset fields stay null while others take their protobuf default, as documented on each function.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover import schemas
from layover.functions.values import (
    ColumnOrName,
    to_column,
    null_to_empty,
    null_to_zero,
)
from layover.operators.frames import cached, run_concurrently
from layover.sinks import tables
from layover.sources import feeds

TRIP_STRING_FIELDS = ("trip_id", "route_id", "start_time", "start_date")


def float_to_string(value: ColumnOrName) -> Column:
    """Cast a 32-bit float to a string via double, so readers do not lose precision."""
    return to_column(value).cast("double").cast("string")


def vehicle_position_rows(entities: DataFrame) -> DataFrame:
    """Return one row per vehicle report. All report fields are strings, and null when unset."""
    return feeds.extract_entity_part(entities, "vehicle").select(
        F.col("vehicle.vehicle.id").alias("vehicle_id"),
        "vehicle.trip.trip_id",
        "vehicle.trip.route_id",
        *[
            float_to_string(f"vehicle.position.{name}").alias(name)
            for name in ("latitude", "longitude", "bearing", "speed")
        ],
        F.col("vehicle.timestamp").cast("string").alias("timestamp"),
        "fetched_at",
    )


def stop_updates(entities: DataFrame) -> DataFrame:
    """Explode to one row per ``stop`` update, with its ``trip`` and ``vehicle``. Trips with none are dropped."""
    updates_df = feeds.extract_entity_part(entities, "trip_update")
    return updates_df.select(
        "trip_update.trip",
        "trip_update.vehicle",
        "fetched_at",
        F.explode("trip_update.stop_time_update").alias("stop"),
    )


def trip_update_rows(entities: DataFrame) -> DataFrame:
    """Return one row per stop time update. Trip fields default to '' or 0; stop and vehicle fields default to null."""
    return stop_updates(entities).select(
        *[null_to_empty(f"trip.{name}").alias(name) for name in TRIP_STRING_FIELDS],
        null_to_zero("trip.schedule_relationship").alias("schedule_relationship"),
        "stop.stop_id",
        "stop.stop_sequence",
        F.col("stop.arrival.time").alias("arrival_time"),
        F.col("stop.departure.time").alias("departure_time"),
        F.col("vehicle.id").alias("vehicle_id"),
        "fetched_at",
    )


def first_translation(translated_string: ColumnOrName) -> Column:
    """Return the first translation in any language: '' if its text is unset, or null if there are no translations."""
    translation = F.get(to_column(translated_string)["translation"], 0)
    return F.when(translation.isNotNull(), null_to_empty(translation["text"]))


def periods(alert: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return an alert's periods, each with its ``index`` and an ``is_active`` flag evaluated at ``as_of``.

    Unset bounds default to 0, and an end of 0 means open-ended. Both bounds are inclusive, at second precision.
    """
    as_of_seconds = F.unix_seconds(as_of)

    def annotate_period(period: Column, index: Column) -> Column:
        start = null_to_zero(period["start"])
        end = null_to_zero(period["end"])
        is_active = (start <= as_of_seconds) & ((end == 0) | (as_of_seconds <= end))
        return F.struct(
            index.alias("index"),
            start.alias("start"),
            end.alias("end"),
            is_active.alias("is_active"),
        )

    return F.transform(to_column(alert)["active_period"], annotate_period)


def chosen_period(alert_periods: ColumnOrName) -> Column:
    """Return the active entry of :func:`periods` with the latest start (first on ties), or null if none is active."""
    active_periods = F.filter(alert_periods, lambda period: period["is_active"])
    sortable_periods = F.transform(
        active_periods,
        lambda period: F.struct(
            (-period["start"]).alias("age"), period.alias("period")
        ),
    )
    return F.array_min(sortable_periods)["period"]


def informed_entity_ids(alert: ColumnOrName) -> Column:
    """Return the agency, route and stop IDs of each informed entity in an alert, defaulting to '' when unset."""
    return F.transform(
        to_column(alert)["informed_entity"],
        lambda entity: F.struct(
            *[
                null_to_empty(entity[name]).alias(name)
                for name in ("agency_id", "route_id", "stop_id")
            ]
        ),
    )


def build_alert_summaries(entities: DataFrame) -> DataFrame:
    """Return one row per alert, active or not, with the period active at poll time and its informed entities."""
    alerts_df = feeds.extract_entity_part(entities, "alert").withColumn(
        "period", chosen_period(periods("alert", "fetched_at"))
    )
    return alerts_df.select(
        "alert.cause",
        "alert.effect",
        first_translation("alert.header_text").alias("header"),
        first_translation("alert.description_text").alias("description"),
        F.col("alert.severity_level").alias("severity"),
        "period.start",
        "period.end",
        "fetched_at",
        informed_entity_ids("alert").alias("informed"),
    )


def alert_rows(entities: DataFrame) -> DataFrame:
    """Return one row per alert and informed entity. Alerts with no informed entities keep one row with null IDs."""
    return (
        build_alert_summaries(entities)
        .select("*", F.inline_outer("informed"))
        .drop("informed")
    )


@dataclass(frozen=True)
class FeedSpec:
    flatten: Callable[[DataFrame], DataFrame]
    files_per_batch: int


FEEDS = {
    "vehicle_positions": FeedSpec(vehicle_position_rows, files_per_batch=1),
    "trip_updates": FeedSpec(trip_update_rows, files_per_batch=4),
    "alerts": FeedSpec(alert_rows, files_per_batch=1),
}


def with_ingestion_time(
    df: DataFrame, ingestion_time: Column | None = None
) -> DataFrame:
    """Set ``ingestion_time``, defaulting to the fetch time so that reprocessing a poll is deterministic."""
    return df.withColumn(
        "ingestion_time",
        F.col("fetched_at") if ingestion_time is None else ingestion_time,
    ).drop("fetched_at")


def to_table_rows(
    decoded_df: DataFrame, feed: str, ingestion_time: Column | None = None
) -> DataFrame:
    """Flatten decoded polls and conform them to the feed's raw table schema."""
    return with_ingestion_time(
        FEEDS[feed].flatten(feeds.entities(decoded_df)), ingestion_time
    ).to(schemas.FEED_SCHEMAS[feed])


def decode_to_raw_rows(polls_df: DataFrame, feed: str) -> DataFrame:
    """Decode a batch or stream of landed polls into rows for one feed's raw table."""
    return to_table_rows(
        feeds.decode_valid_polls(feeds.filter_by_feed(polls_df, feed), ["fetched_at"]),
        feed,
    )


def decode_for_quarantine(polls_df: DataFrame) -> DataFrame:
    """Decode all polls, retaining the raw ``content`` only for those with errors."""
    decoded_df = feeds.decode_all_polls(polls_df, schemas.FEED_POLLS.names)
    return decoded_df.withColumn(
        "content", F.when(feeds.has_errors(), F.col("content"))
    )


def load_feed(
    polls_df: DataFrame,
    feed: str,
    path: str,
    files: int | None = None,
    quarantine: str | None = None,
    ingestion_time: Column | None = None,
) -> int:
    """Append one feed's landed polls to its raw table in a small number of files, and return the row count.

    Failed polls, undecodable payloads and invalid entities never fail the load; they go to the ``quarantine`` table
    if one is given. Each poll is decoded once for both tables. An empty batch writes nothing.
    """
    with cached(
        decode_for_quarantine(feeds.filter_by_feed(polls_df, feed))
    ) as decoded_df:
        raw_df = to_table_rows(decoded_df, feed, ingestion_time)
        writes = [
            partial(tables.append, raw_df, path, files or FEEDS[feed].files_per_batch)
        ]
        if quarantine:
            writes.append(
                partial(tables.append, feeds.get_rejected_polls(decoded_df), quarantine)
            )
        return run_concurrently(polls_df.sparkSession, writes)[0]
