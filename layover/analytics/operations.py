"""What actually ran: delivered trips, real headways, travel times, connections and the quality of predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layover.clean import predictions, timetable
from layover.clean.predictions import EVENT_KEY, event_time
from layover.functions.times import bucket, local_hour, seconds_between
from layover.functions.values import (
    date_literal,
    is_present,
    null_to_empty,
    null_to_zero,
)
from layover.operators.frames import materialized
from layover.operators.joins import salted_join
from layover.operators.percentiles import compute_percentiles
from layover.operators.snapshots import VersionedTable

RUN_KEY = ["service_date", "trip_id"]

# The lower ends of the bands into which predictions fall by how far ahead they look, in seconds.
HORIZON_BOUNDS_SECONDS = (0, 120, 300, 600, 1200)

# A connection is planned if the departure is due this many seconds after the arrival.
MIN_CHANGE_SECONDS, MAX_CHANGE_SECONDS = 60, 600


def classify_trip_delivery(
    trip_updates: DataFrame, days: DataFrame, trips: VersionedTable
) -> DataFrame:
    """Every planned or seen run as operated, cancelled or unseen, over the service days that the feed covers.

    A run is cancelled if its latest poll says so; one that was cancelled and then reinstated has operated.
    """
    named = trip_updates.filter(is_present("trip_id"))
    seen_days = predictions.with_service_date(named.select("start_date").distinct())
    first, last = seen_days.agg(F.min("service_date"), F.max("service_date")).first()
    covered = days.filter(
        F.col("service_date").between(date_literal(first), date_literal(last))
    )
    planned = timetable.planned_runs(covered, trips).select(
        *RUN_KEY, "route_id", F.lit(True).alias("planned")
    )

    # One number that orders rows by poll and then by cancellation keeps this a hash aggregate.
    verdict = F.unix_micros("ingestion_time") * 2 + predictions.is_cancelled().cast(
        "long"
    )
    seen = (
        named.groupBy("trip_id", "start_date", "stop_sequence")
        .agg(
            F.max(verdict).alias("verdict"),
            F.bool_or(predictions.is_usable()).alias("has_event"),
        )
        .groupBy("trip_id", "start_date")
        .agg(
            F.max("verdict").alias("verdict"),
            F.count_if("has_event").alias("stop_events"),
        )
        .transform(predictions.with_service_date)
    )
    status = (
        F.when(F.isnull("verdict"), "unseen")
        .when(F.pmod("verdict", F.lit(2)) == 1, "cancelled")
        .otherwise("operated")
    )
    return planned.join(seen, RUN_KEY, "full").select(
        *RUN_KEY,
        F.isnotnull("planned").alias("planned"),
        "route_id",
        status.alias("status"),
        null_to_zero("stop_events").alias("stop_events"),
    )


def compute_observed_headways(events: DataFrame, trips: VersionedTable) -> DataFrame:
    """The real gaps between vehicles per day, route, direction and stop, with bunching and the wait to expect.

    Events are counted per second first, so the window of the busiest stop is no longer than its day.
    """
    group = ["service_date", "route_id", "direction_id", "stop_id"]
    placed = events.dropna(subset=["route_id", "stop_id"])
    directed = trips.select("trip_id", "direction_id").attach(
        placed, "service_date", ["trip_id"], "left"
    )

    in_time = Window.partitionBy(*group).orderBy("second")
    whole_day = in_time.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spaced = (
        directed.withColumns(
            {
                "direction_id": null_to_empty("direction_id"),
                "second": F.unix_seconds(event_time()),
            }
        )
        .groupBy(*group, "second")
        .count()
        .withColumns(
            {
                "gap": F.col("second") - F.lag("second").over(in_time),
                "gaps": F.sum("count").over(whole_day) - 1,
                "span": F.max("second").over(whole_day)
                - F.min("second").over(whole_day),
            }
        )
        .filter(F.col("gaps") > 0)
    )
    gap = F.col("gap").cast("double")
    gaps = F.col("gaps")
    span = F.col("span")
    simultaneous = F.when(span > 0, F.sum(F.col("count") - 1)).otherwise(0)
    return (
        spaced.groupBy(*group, "gaps", "span")
        .agg(
            (span / gaps).alias("mean_gap"),
            null_to_zero(F.max("gap")).alias("max_gap"),
            (F.count_if(2 * gap * gaps < span) + simultaneous).alias("bunched"),
            F.try_divide(F.sum(gap * gap), 2 * span).alias("expected_wait"),
        )
        .drop("span")
    )


def passages(events: DataFrame) -> DataFrame:
    """Each run's moves between neighbouring stop events: the two stops, the ``started`` time and the ``seconds``."""
    along_run = Window.partitionBy("trip_id", "service_date").orderBy("stop_sequence")
    started = F.coalesce("departure", "arrival")
    return (
        events.select(
            F.col("stop_id").alias("from_stop_id"),
            F.lead("stop_id").over(along_run).alias("to_stop_id"),
            started.alias("started"),
            seconds_between(started, F.lead(event_time()).over(along_run)).alias(
                "seconds"
            ),
        )
        .dropna()
        .filter(F.col("seconds") >= 0)
    )


def compute_segment_travel_times(events: DataFrame) -> DataFrame:
    """The typical and the bad-day travel time between neighbouring stops, by local hour."""
    moves = passages(events).withColumn("local_hour", local_hour("started"))
    times = compute_percentiles(
        moves,
        ["from_stop_id", "to_stop_id", "local_hour"],
        "seconds",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return times.withColumnRenamed("total", "passages")


def compute_prediction_error(polled: DataFrame) -> DataFrame:
    """How far predicted arrivals were from the final ones, per route and by how far ahead they looked.

    ``polled`` has one prediction per stop and poll, so a stop's window is no longer than the number of polls.
    """
    newest_first = Window.partitionBy(*EVENT_KEY).orderBy(F.desc("ingestion_time"))
    final = F.first(F.struct("ingestion_time", "arrival", "route_id")).over(
        newest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    horizon = seconds_between("ingestion_time", "arrival")
    error = seconds_between("final.arrival", "arrival")
    band = F.greatest(
        *[F.when(horizon >= start, start) for start in HORIZON_BOUNDS_SECONDS]
    )
    return (
        polled.withColumn("final", final)
        .filter(F.col("ingestion_time") < F.col("final.ingestion_time"))
        .select("final.route_id", band.alias("horizon_from"), error.alias("error"))
        .dropna()
        .groupBy("route_id", "horizon_from")
        .agg(
            F.count("*").alias("predictions"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
            F.count_if(F.abs("error") <= 60).alias("within_minute"),
        )
    )


def compute_missed_connections(events: DataFrame, calls: VersionedTable) -> DataFrame:
    """Per stop and pair of routes: the planned connections, how many were missed, and the mean wait for the others.

    Events with the same times are counted together. An arrival meets only the departures due in its two adjacent
    time slots, bundled per route and planned second, so a route's own departures are skipped without being listed.
    Pairs are summed where they arise and never shuffled.
    """
    width = MAX_CHANGE_SECONDS - MIN_CHANGE_SECONDS
    place = ["service_date", "stop_id"]
    timed = predictions.with_planned_times(
        events.dropna(subset=["route_id", "stop_id"]), calls
    )
    sides = F.array(
        *[
            F.struct(
                F.lit(side).alias("side"),
                F.unix_seconds(f"planned_{side}").alias("due"),
                F.unix_seconds(side).alias("at"),
            )
            for side in ("arrival", "departure")
        ]
    )
    bundles = (
        timed.select(*place, "route_id", F.inline(sides))
        .dropna()
        .groupBy(*place, "route_id", "side", "due", "at")
        .count()
        .groupBy(*place, "route_id", "side", "due")
        .agg(F.collect_list(F.struct("at", "count")).alias("times"))
    )
    bundles = materialized(bundles)

    def side(name: str, route: str) -> DataFrame:
        renamed = {"route_id": route, "due": f"{name}_due", "times": f"{name}s"}
        return (
            bundles.filter(F.col("side") == name)
            .drop("side")
            .withColumnsRenamed(renamed)
        )

    earliest = bucket(F.col("arrival_due") + MIN_CHANGE_SECONDS, width)
    arrivals = side("arrival", "from_route_id").withColumn(
        "slot", F.explode(F.array(earliest, earliest + 1))
    )
    departures = side("departure", "to_route_id").withColumn(
        "slot", bucket("departure_due", width)
    )

    pairs = F.col("arrival.count") * F.col("departure.count")
    wait = F.col("departure.at") - F.col("arrival.at")
    return (
        salted_join(arrivals, departures, [*place, "slot"])
        .filter(F.col("from_route_id") != F.col("to_route_id"))
        .filter(
            (F.col("departure_due") - F.col("arrival_due")).between(
                MIN_CHANGE_SECONDS, MAX_CHANGE_SECONDS
            )
        )
        .withColumn("arrival", F.explode("arrivals"))
        .withColumn("departure", F.explode("departures"))
        .groupBy("stop_id", "from_route_id", "to_route_id")
        .agg(
            F.sum(pairs).alias("connections"),
            F.sum(F.when(wait < 0, pairs).otherwise(0)).alias("missed"),
            (
                F.sum(F.when(wait >= 0, pairs * wait.cast("double")))
                / F.sum(F.when(wait >= 0, pairs))
            ).alias("mean_wait"),
        )
    )


def compute_peak_concurrent_runs(events: DataFrame) -> DataFrame:
    """The most runs under way at once per service day: for each route, and for all of them with a null route.

    Starts and ends are netted per second before the running total, so the network's window is no longer than its day.
    """
    line = ["service_date", "route_id"]
    spans = (
        events.groupBy(*RUN_KEY)
        .agg(
            F.min("route_id").alias("route_id"),
            F.min(event_time()).alias("start"),
            F.max(event_time()).alias("end"),
        )
        .filter(F.isnotnull("route_id") & (F.col("start") < F.col("end")))
    )
    steps = F.array(
        *[
            F.struct(F.col(time).alias("at"), F.lit(step).alias("step"))
            for time, step in (("start", 1), ("end", -1))
        ]
    )
    so_far = (
        Window.partitionBy(*line)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("route_id", F.explode(F.array("route_id", F.lit(None))))
        .select(*line, F.inline(steps))
        .groupBy(*line, "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
        .withColumn("under_way", F.sum("step").over(so_far))
        .groupBy(*line)
        .agg(
            F.sum("starts").alias("runs"),
            F.max("under_way").alias("peak"),
            F.min(F.struct(-F.col("under_way"), "at"))["at"].alias("peak_at"),
        )
    )
