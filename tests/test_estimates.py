"""Compare sketch estimates with exact results at cardinalities that exceed every sketch's capacity."""

import math

import pytest
from pyspark.sql import functions as F

from layover import sql
from layover.analytics import estimates, queries
from tests.support import collect_sorted

NUM_ROWS = 300_000


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(NUM_ROWS, numPartitions=8).withColumn(
        "hash", F.pmod(F.xxhash64("id"), F.lit(10**9))
    )


def text(column):
    return column.cast("string")


def assert_counts_are_close(estimates_df, reports) -> None:
    exact_df = (
        reports.filter(F.col("route_id") != "")
        .cube(
            "route_id",
            F.date_from_unix_date(
                (F.unix_seconds("ingestion_time") / 86_400).cast("int")
            ),
        )
        .agg(
            F.count("*"),
            *[
                F.count_distinct(F.nullif(name, F.lit("")))
                for name in ("vehicle_id", "trip_id")
            ],
        )
    )
    exact_counts = {
        (route, day): counts for route, day, *counts in collect_sorted(exact_df)
    }
    rows = collect_sorted(estimates_df)
    assert len(rows) == len(exact_counts)
    for level, route, day, count, *distinct_counts in rows:
        assert level == (
            "_".join(name for name, value in (("route", route), ("day", day)) if value)
            or "all"
        )
        assert count == exact_counts[route, day][0]
        assert distinct_counts == pytest.approx(
            exact_counts[route, day][1:], rel=0.05, abs=2
        )


def test_distinct_counts_roll_up_from_stored_summaries(numbers, tmp_path):
    reports = numbers.select(
        text(F.col("id") % 3).alias("route_id"),
        text(F.col("hash") % 90_000).alias("vehicle_id"),
        F.when(F.col("id") % 3 > 0, text(F.col("hash") % 50)).alias("trip_id"),
        F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("ingestion_time"),
    )
    for day in (0, 1):
        summaries = estimates.write_activity_summaries(
            reports.filter(F.col("id") % 2 == day), str(tmp_path)
        )
    assert_counts_are_close(estimates.estimate_active_counts(summaries), reports)


def test_distinct_counts_on_edge_case_rows(spark, odd):
    assert_counts_are_close(
        queries.approx_active_counts(spark, odd),
        spark.read.parquet(f"{odd}/vehicle_positions.parquet"),
    )


def assert_ranks_are_close(estimates_df, delays: list[tuple]) -> None:
    rows = collect_sorted(estimates_df)
    assert {row[0] for row in rows} == {route for route, _ in delays} | {None}
    for route, event_count, *approx_percentiles in rows:
        sorted_delays = sorted(
            delay for delay_route, delay in delays if route in (None, delay_route)
        )
        assert event_count == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx_percentiles):
            assert (
                sorted_delays[math.ceil((quantile - 0.01) * event_count) - 1]
                <= estimate
                <= sorted_delays[
                    min(math.ceil((quantile + 0.01) * event_count), event_count) - 1
                ]
            )


def test_percentile_rank_error_is_within_one_percent(numbers):
    delays = numbers.select(
        text(F.least(F.col("id") % 9, F.lit(2))).alias("route_id"),
        (F.col("hash") % 10**6 - 500).alias("delay_seconds"),
    )
    assert_ranks_are_close(
        estimates.estimate_delay_percentiles(delays), collect_sorted(delays)
    )


def test_finds_busiest_stops_in_long_tailed_distribution(numbers):
    bucket = F.col("hash") % 10_000
    stop = (
        F.when(bucket < 3300, "hub")
        .when(bucket < 3355, "busy")
        .when(bucket < 3377, "quiet")
        .when(bucket < 3500, "")
        .otherwise(text(F.col("id")))
    )
    updates = numbers.select(stop.alias("stop_id"))
    exact_counts = dict(
        collect_sorted(
            updates.filter(F.col("stop_id").isin("hub", "busy", ""))
            .groupBy("stop_id")
            .count()
        )
    )
    total = NUM_ROWS - exact_counts.pop("")
    actual = collect_sorted(estimates.estimate_busiest_stops(updates))
    assert {stop: count for stop, count, _ in actual} == pytest.approx(
        exact_counts, abs=0.0025 * total
    )
    assert {row[2] for row in actual} == {total}
