"""Service alert impact: affected runs and alert duration per route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layover.clean.alerts import alert_key
from layover.clean.predictions import event_time
from layover.functions.times import SECONDS_PER_DAY, bucket
from layover.functions.values import is_present, null_to_empty
from layover.operators.joins import salted_join

# An alert affects stop events up to this many seconds after a poll that contains it.
RUN_OVERLAP_SECONDS = 120

# An alert counts as active for this many seconds after a poll, covering the gap until the next poll.
POLL_COVERAGE_SECONDS = 90


def active(alerts: DataFrame) -> DataFrame:
    """Return the raw alert rows that had an active period at poll time."""
    return alerts.filter(F.isnotnull("start"))


def find_affected_runs(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate, per alert and run, the stop events matching the alert's route, stop or both while it was active.

    Polls in the same time bucket are merged into one interval, and each event is exploded into its three possible
    lookup keys. This makes the match an equi-join on route, stop and time bucket.
    """
    overlap_micros = RUN_OVERLAP_SECONDS * 1_000_000
    target_columns = [
        null_to_empty("route_id").alias("named_route"),
        null_to_empty("stop_id").alias("named_stop"),
    ]
    alert_intervals = (
        active(alerts)
        .filter(is_present("route_id") | is_present("stop_id"))
        .select(
            alert_key().alias("alert"),
            *target_columns,
            F.unix_micros("ingestion_time").alias("polled"),
        )
        .groupBy(
            "alert",
            "named_route",
            "named_stop",
            bucket("polled", overlap_micros).alias("slot"),
        )
        .agg(
            F.min("polled").alias("shown_from"),
            (F.max("polled") + overlap_micros).alias("shown_to"),
        )
        .withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    )

    route = F.col("route_id")
    stop = F.col("stop_id")
    wildcard = F.lit("")
    lookup_keys = [
        F.struct(r.alias("named_route"), s.alias("named_stop"))
        for r, s in ((route, wildcard), (wildcard, stop), (route, stop))
    ]
    keyed_events = events.select(
        "service_date",
        "trip_id",
        "stop_sequence",
        event_time().alias("time"),
        F.inline(F.array(*lookup_keys)),
    ).withColumn("slot", bucket(F.unix_micros("time"), overlap_micros))

    return (
        salted_join(
            keyed_events, alert_intervals, ["named_route", "named_stop", "slot"], 20_000
        )
        .filter(F.unix_micros("time").between(F.col("shown_from"), F.col("shown_to")))
        .groupBy("alert", "service_date", "trip_id")
        .agg(
            F.count_distinct("stop_sequence").alias("stop_events"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .select(
            "alert.*",
            "service_date",
            "trip_id",
            "stop_events",
            "first_time",
            "last_time",
        )
    )


def compute_route_alert_duration(alerts: DataFrame) -> DataFrame:
    """Compute how long each route had at least one active alert per UTC date, counting overlaps once.

    Polls in the same time bucket are merged first, so each route-day partition has under a thousand rows to sort.
    """
    route_day_key = ["route_id", "day"]
    poll_seconds = F.unix_seconds("ingestion_time")
    intervals = (
        active(alerts)
        .filter(is_present("route_id"))
        .groupBy("route_id", bucket(poll_seconds, POLL_COVERAGE_SECONDS))
        .agg(
            F.min(poll_seconds).alias("opens"),
            (F.max(poll_seconds) + POLL_COVERAGE_SECONDS).alias("closes"),
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    bucket("opens", SECONDS_PER_DAY),
                    bucket(F.col("closes") - 1, SECONDS_PER_DAY),
                )
            ),
        )
        .withColumns(
            {
                "opens": F.greatest("opens", F.col("day") * SECONDS_PER_DAY),
                "closes": F.least("closes", (F.col("day") + 1) * SECONDS_PER_DAY),
            }
        )
    )
    time_window = Window.partitionBy(*route_day_key).orderBy("opens", "closes")
    return (
        intervals.withColumn(
            "apart", F.col("opens") > F.lag("closes").over(time_window)
        )
        .withColumn(
            "stretch",
            F.count_if("apart").over(
                time_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*route_day_key, "stretch")
        .agg((F.max("closes") - F.min("opens")).alias("seconds"))
        .groupBy(*route_day_key)
        .agg(
            F.sum("seconds").alias("covered_seconds"),
            F.count("*").alias("stretches"),
            F.max("seconds").alias("longest_seconds"),
        )
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
        .withColumnRenamed("day", "utc_date")
    )
