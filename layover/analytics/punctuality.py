"""Punctuality metrics computed from stop events with a ``delay_seconds`` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.clean.predictions import event_time
from layover.functions.times import SECONDS_PER_HOUR, bucket
from layover.functions.values import null_to_empty
from layover.operators.sequences import with_neighbours
from layover.operators.snapshots import VersionedTable

# An event is on time from one minute early to five minutes late.
EARLY_BELOW, LATE_ABOVE = -60, 300


def is_early() -> Column:
    return F.col("delay_seconds") < EARLY_BELOW


def is_late() -> Column:
    return F.col("delay_seconds") > LATE_ABOVE


def aggregate_by_route_and_day(delays: DataFrame) -> DataFrame:
    """Compute additive delay totals for rollups. Map-side aggregation reduces a busy route to one row per day."""
    return delays.groupBy("route_id", "service_date").agg(
        F.count("*").alias("events"),
        F.count_if(is_early()).alias("early"),
        F.count_if(is_late()).alias("late"),
        F.sum("delay_seconds").alias("total_delay"),
    )


def aggregate_known_routes_by_day(delays: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_by_route_and_day` to events with a non-null ``route_id``."""
    return aggregate_by_route_and_day(delays.filter(F.isnotnull("route_id")))


def compute_on_time_performance(delays: DataFrame, routes: VersionedTable) -> DataFrame:
    """Roll up early, on-time and late event counts by agency, route and day. An unknown route or agency is ''."""
    daily_totals = routes.select("route_id", "agency_id").attach(
        aggregate_by_route_and_day(delays), "service_date", ["route_id"], "left"
    )
    level = F.get(
        F.lit(["day", "route", "agency", "all"]), F.bit_count(F.grouping_id())
    )
    on_time_count = F.col("events") - F.col("early") - F.col("late")
    return (
        daily_totals.withColumns(
            {name: null_to_empty(name) for name in ("agency_id", "route_id")}
        )
        .rollup("agency_id", "route_id", "service_date")
        .agg(
            level.alias("level"),
            *[
                F.sum(name).alias(name)
                for name in ("events", "early", "late", "total_delay")
            ]
        )
        .filter(F.col("events") > 0)
        .select(
            "level",
            "agency_id",
            "route_id",
            "service_date",
            "events",
            "early",
            on_time_count.alias("on_time"),
            "late",
            (on_time_count / F.col("events")).alias("on_time_share"),
            (F.col("total_delay") / F.col("events")).alias("mean_delay"),
        )
    )


def compute_delay_trend(delays: DataFrame) -> DataFrame:
    """Compute each route's daily mean delay, rolling mean over seven calendar days, and week-over-week change."""
    date_window = Window.partitionBy("route_id").orderBy(F.unix_date("service_date"))
    rolling_window = date_window.rangeBetween(-6, 0)
    week_ago_window = date_window.rangeBetween(-7, -7)
    return (
        aggregate_known_routes_by_day(delays)
        .withColumn("mean_delay", F.col("total_delay") / F.col("events"))
        .select(
            "route_id",
            "service_date",
            "events",
            "mean_delay",
            (
                F.sum("total_delay").over(rolling_window)
                / F.sum("events").over(rolling_window)
            ).alias("mean_delay_7d"),
            (F.col("mean_delay") - F.max("mean_delay").over(week_ago_window)).alias(
                "week_change"
            ),
        )
    )


def find_most_delayed_stops(
    delays: DataFrame, stops: VersionedTable, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` stops by total delay on each service day. Early events do not offset late ones."""
    rank_window = Window.partitionBy("service_date").orderBy(
        F.desc("late_seconds"), "stop_id"
    )
    top_stops = (
        delays.filter(F.isnotnull("stop_id"))
        .groupBy("service_date", "stop_id")
        .agg(
            F.sum(F.greatest("delay_seconds", F.lit(0))).alias("late_seconds"),
            F.count("*").alias("events"),
        )
        .filter(F.col("late_seconds") > 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    with_stop_names = stops.select("stop_id", "stop_name").attach(
        top_stops, "service_date", ["stop_id"], "left"
    )
    return with_stop_names.select(
        "service_date", "position", "stop_id", "stop_name", "late_seconds", "events"
    )


def runs(delays: DataFrame) -> DataFrame:
    """Return one row per run with its route, vehicle, ``first`` and ``last`` event by sequence, and ``worst_delay``."""
    event = F.struct(
        "stop_sequence",
        F.unix_seconds(event_time()).alias("time"),
        "delay_seconds",
        "planned",
        "route_id",
    )
    return delays.groupBy("trip_id", "service_date").agg(
        F.min("route_id").alias("route_id"),
        F.min("vehicle_id").alias("vehicle_id"),
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        F.count("*").alias("events"),
        F.max("delay_seconds").alias("worst_delay"),
    )


def compute_delay_propagation(delays: DataFrame) -> DataFrame:
    """Pair each run with its vehicle's previous run that day to show how delay propagates across the layover."""
    vehicle_runs = (
        runs(delays)
        .filter(F.isnotnull("vehicle_id"))
        .select(
            "vehicle_id",
            "service_date",
            "trip_id",
            F.col("first.time").alias("started"),
            F.col("first.delay_seconds").alias("start_delay"),
            F.col("last.time").alias("ended"),
            F.col("last.delay_seconds").alias("end_delay"),
        )
    )
    return (
        with_neighbours(
            vehicle_runs,
            ["vehicle_id", "service_date"],
            ["started", "trip_id"],
            bucket("started", SECONDS_PER_HOUR),
        )
        .filter(F.isnotnull("previous"))
        .select(
            "service_date",
            "trip_id",
            "vehicle_id",
            F.col("previous.trip_id").alias("previous_trip_id"),
            F.col("previous.end_delay").alias("previous_end_delay"),
            "start_delay",
            (F.col("started") - F.col("previous.ended")).alias("layover_seconds"),
        )
    )
