"""Approximate aggregations using bounded-memory sketches that can be merged across tasks and days."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.times import utc_date
from layover.functions.values import is_present, null_to_zero, present
from layover.sinks.tables import replace_partitions

# HyperLogLog with 2^14 registers has a standard error of about 0.8% and uses at most 16 kB.
HLL_LOG_REGISTERS = 14

# A percentile's rank error is at most the number of values divided by this.
PERCENTILE_ACCURACY = 2000


def build_activity_summaries(vehicle_positions: DataFrame) -> DataFrame:
    """Count position reports and build HyperLogLog sketches of vehicle and trip ids per route and UTC date."""
    return (
        vehicle_positions.filter(is_present("route_id"))
        .groupBy("route_id", utc_date("ingestion_time").alias("date"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg(present("vehicle_id"), HLL_LOG_REGISTERS).alias(
                "vehicles"
            ),
            F.hll_sketch_agg(present("trip_id"), HLL_LOG_REGISTERS).alias("trips"),
        )
    )


def write_activity_summaries(vehicle_positions: DataFrame, path: str) -> DataFrame:
    """Write the summaries, overwriting the date partitions present in the input, and return the full table."""
    return replace_partitions(build_activity_summaries(vehicle_positions), path, "date")


def estimate_active_counts(summaries: DataFrame) -> DataFrame:
    """Sum reports and estimate distinct vehicles and trips per route and day, per route, per day and overall."""
    level = F.get(
        F.lit(["route_day", "route", "day", "all"]), F.grouping_id().cast("int")
    )
    estimates = [
        null_to_zero(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(name)
        for name in ("vehicles", "trips")
    ]
    return (
        summaries.cube("route_id", "date")
        .agg(level.alias("level"), F.sum("reports").alias("reports"), *estimates)
        .filter(F.col("reports") > 0)
        .select("level", "route_id", "date", "reports", "vehicles", "trips")
    )


def estimate_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delays per route and network-wide (null ``route_id``)."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        F.col("delay_seconds").cast("double"),
        list(percentiles.values()),
        PERCENTILE_ACCURACY,
    )
    return (
        delays.filter(F.isnotnull("route_id"))
        .rollup("route_id")
        .agg(F.count("*").alias("events"), estimates.alias("estimates"))
        .filter(F.col("events") > 0)
        .select(
            "route_id",
            "events",
            *[
                F.get("estimates", index).alias(name)
                for index, name in enumerate(percentiles)
            ]
        )
    )


def estimate_busiest_stops(
    trip_updates: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find, in one pass, every stop with at least ``min_share`` of the rows and none with less than half that share.

    Each task keeps a frequent-items sketch with a count error of at most 3.5 / capacity of all rows. The capacity
    limits this to ``min_share / 10``, well within the margin on either side of the ``0.75 * min_share`` threshold.
    """
    max_candidates = math.ceil(2 / min_share)
    capacity = math.ceil(35 / min_share)
    top_stops = F.call_function(
        "approx_top_k", F.col("stop_id"), F.lit(max_candidates), F.lit(capacity)
    )
    return (
        trip_updates.filter(is_present("stop_id"))
        .agg(top_stops.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("stop_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
