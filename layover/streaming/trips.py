"""Streaming jobs over raw trip updates, which must arrive in ``ingestion_time`` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layover.analytics.punctuality import LATE_ABOVE
from layover.clean import predictions
from layover.functions.times import seconds_between
from layover.functions.values import is_present
from layover.operators.snapshots import VersionedTable
from layover.sinks import tables
from layover.streaming import control
from layover.streaming.control import EVERY_MINUTE, Trigger

SIGHTING_COLUMNS = ("vehicle_id", "trip_id", "ingestion_time")

# The raw columns needed to determine whether a row is a prediction, and to identify its trip and poll.
TRIP_UPDATE_COLUMNS = (
    "trip_id",
    "start_date",
    "schedule_relationship",
    "stop_sequence",
    "arrival_time",
    "departure_time",
    "ingestion_time",
)

# A prediction covers sightings of its trip up to this many seconds before or after it.
COVERAGE_SECONDS = 90

# Rows arrive in order, so the watermark delay only needs to allow for the rest of a poll arriving in the next batch.
WATERMARK_SECONDS = 60

# The two streams are aggregated into one state row per trip and time slot, regardless of their row counts.
SLOT_SECONDS = 900


def get_sightings(vehicle_positions: DataFrame) -> DataFrame:
    return vehicle_positions.filter(
        is_present("vehicle_id") & is_present("trip_id")
    ).select(*SIGHTING_COLUMNS)


def prediction_polls(trip_updates: DataFrame) -> DataFrame:
    usable_updates = trip_updates.filter(predictions.is_usable()).select(
        "start_date", "trip_id", "ingestion_time"
    )
    return predictions.with_service_date(usable_updates).drop("service_date")


def prediction_coverage(sightings: DataFrame, polls: DataFrame) -> DataFrame:
    """For each distinct sighting of a vehicle on a trip, count the polls that predicted the trip around that time.

    Each slot's window is padded on both sides, so it contains every poll that can cover a sighting in the slot.
    """
    window_args = (
        SLOT_SECONDS + 2 * COVERAGE_SECONDS,
        SLOT_SECONDS,
        SLOT_SECONDS - COVERAGE_SECONDS,
    )
    window = F.window(
        "ingestion_time", *[f"{seconds} seconds" for seconds in window_args]
    )
    ingestion_micros = F.unix_micros("ingestion_time")
    tolerance_micros = COVERAGE_SECONDS * 1_000_000
    slots = (
        sightings.unionByName(polls, allowMissingColumns=True)
        .groupBy("trip_id", window)
        .agg(
            F.collect_set(
                F.when(
                    F.isnotnull("vehicle_id"),
                    F.struct("vehicle_id", ingestion_micros.alias("at")),
                )
            ).alias("seen"),
            F.collect_set(F.when(F.isnull("vehicle_id"), ingestion_micros)).alias(
                "polls"
            ),
        )
    )
    seen_at = F.col("at")
    slot_start = F.unix_micros("window.start") + tolerance_micros
    slot_end = F.unix_micros("window.end") - tolerance_micros
    return (
        slots.select("trip_id", "window", "polls", F.inline("seen"))
        .filter((slot_start <= seen_at) & (seen_at < slot_end))
        .withColumn(
            "polls",
            F.filter(
                "polls",
                lambda polled_at: F.abs(polled_at - seen_at) <= tolerance_micros,
            ),
        )
        .select(
            "vehicle_id",
            "trip_id",
            F.timestamp_micros(seen_at).alias("ingestion_time"),
            F.size("polls").cast("long").alias("prediction_polls"),
            F.timestamp_micros(F.array_max("polls")).alias("last_predicted_at"),
        )
    )


def start_prediction_coverage(
    vehicle_positions: DataFrame,
    trip_updates: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Append each row of :func:`prediction_coverage` once both streams have passed its slot, and evict its state.

    The global watermark follows the slower stream, so either stream may run ahead.
    """
    sightings = control.with_drainable_watermark(
        get_sightings(vehicle_positions),
        "ingestion_time",
        WATERMARK_SECONDS,
        checkpoint,
    )
    polls = control.with_drainable_watermark(
        prediction_polls(trip_updates), "ingestion_time", WATERMARK_SECONDS, checkpoint
    )
    return control.start_append_stream(
        prediction_coverage(sightings, polls), path, checkpoint, trigger
    )


def late_run_alarms(trip_updates: DataFrame, calls: VersionedTable) -> DataFrame:
    """Return each run's first prediction of an arrival more than five minutes behind schedule."""
    arrivals = predictions.predictions(trip_updates).filter(F.isnotnull("arrival"))
    delay = seconds_between("planned_arrival", "arrival")
    first_prediction = F.min(
        F.struct("ingestion_time", "stop_sequence", (-delay).alias("earliness"))
    )
    return (
        predictions.with_planned_times(arrivals, calls)
        .filter(delay > LATE_ABOVE)
        .groupBy("service_date", "trip_id")
        .agg(first_prediction.alias("first"))
        .select(
            "service_date",
            "trip_id",
            F.col("first.ingestion_time").alias("raised_at"),
            "first.stop_sequence",
            (-F.col("first.earliness")).alias("predicted_delay"),
        )
    )


def start_late_run_alarms(
    trip_updates: DataFrame,
    calls: VersionedTable,
    path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Append one alarm per run as soon as it is predicted to be late.

    Alarms are deduplicated against those stored for the batch's service dates, so no streaming state accumulates and a
    stale poll cannot raise a duplicate, however late it arrives. Only the timetable snapshots in effect on those dates
    are read.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        service_dates = predictions.with_service_date(
            batch.select("start_date").distinct()
        ).collect()
        alarms = late_run_alarms(
            batch, calls.covering(row.service_date for row in service_dates)
        )
        tables.append_new(alarms, path, ["service_date", "trip_id"], "service_date")

    return control.start_foreach_batch(trip_updates, write_batch, checkpoint, trigger)
