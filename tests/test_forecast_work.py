"""Check that forecasting optimizations match their unoptimized equivalents. All rows are synthetic."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from layover import session
from layover.clean import predictions, timetable
from layover.functions.values import day, round_to_long
from layover.lake import Lake
from layover.models import arrival_forecasts
from layover.operators import percentiles
from layover.operators.frames import Workspace
from layover.operators.snapshots import VersionedTable
from layover.sinks import tables
from tests import support
from tests.support import collect_sorted


def test_cases_are_shuffled_and_sorted_once_across_both_joins(spark, odd):
    lake = Lake(spark, odd)
    updates = lake.table("trip_updates")
    features_df = arrival_forecasts.with_features(
        arrival_forecasts.build_forecast_cases(updates), lake.calls
    )
    training_df = arrival_forecasts.with_outcomes(
        features_df, predictions.stop_events(updates)
    )
    with session.joining_in_place(spark), session.disable_auto_broadcast(spark):
        assert training_df.collect()
    plan = (
        training_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    cases_branch = plan[: plan.index("FileScan")]
    assert [
        cases_branch.count(operator)
        for operator in ("Exchange ", "Sort [", "ShuffledHashJoin ")
    ] == [1, 1, 2]


def test_round_to_long_matches_half_up_rounding_at_and_near_ties(spark):
    ties = [sign * (integer + 0.5) for sign in (1, -1) for integer in (0, 1, 2, 2**40)]
    values = [
        None,
        0.0,
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (-math.inf, math.inf)
        ),
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    expected_df = df.select("value", F.round("value").cast("long"))
    assert collect_sorted(df.select("value", round_to_long("value"))) == collect_sorted(
        expected_df
    )


def test_day_parses_only_valid_eight_digit_dates(spark):
    valid = {
        "20250301": date(2025, 3, 1),
        "20240229": date(2024, 2, 29),
        "20251231": date(2025, 12, 31),
    }
    invalid = ["20250229", "20251301", "20250001", "20250100"]
    invalid += ["+2250301", " 2250301", "2250301 ", "020250301", "250301.0"]
    df = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid, None]], "text string"
    )
    assert dict(df.select("text", day("text")).collect()) == valid | dict.fromkeys(
        [*invalid, None]
    )


def test_high_cardinality_medians_match_histogram_medians(spark):
    df = spark.range(3000).select(
        F.floor(F.sqrt("id") * 5).alias("key"), (F.xxhash64("id") % 9).alias("value")
    )
    medians = [
        percentiles.compute_percentiles(
            df, ["key"], "value", {"median": 50}, many_groups
        )
        for many_groups in (True, False)
    ]
    assert collect_sorted(medians[0]) == collect_sorted(medians[1])


def test_materialized_timetable_matches_original_for_every_snapshot(spark, odd):
    calls = VersionedTable(
        Lake(spark, odd).table("stop_times"), timetable.calls
    ).select("trip_id", "arrival_clock")
    with Workspace(spark) as workspace:
        materialized = calls.stored(workspace.keep)
        for as_of_date in (date.min, *calls.snapshots.dates):
            assert collect_sorted(materialized.on(as_of_date)) == collect_sorted(
                calls.on(as_of_date)
            )


def test_batch_without_cases_writes_no_files(spark, odd, tmp_path):
    late_updates = (
        Lake(spark, odd)
        .table("trip_updates")
        .withColumn("ingestion_time", F.lit(datetime(2200, 1, 1, tzinfo=UTC)))
    )
    future_arrivals = predictions.predictions(late_updates).filter(
        arrival_forecasts.is_future_arrival()
    )
    assert not tables.append_partitioned(
        arrival_forecasts.build_forecast_cases(late_updates),
        f"{tmp_path}/cases",
        "service_date",
        future_arrivals,
    )
    assert not support.parquet_file_mtimes(tmp_path)


def test_config_without_default_is_unset_on_exit(spark):
    with session.small_input_splits(spark):
        assert (
            int(spark.conf.get("spark.sql.files.minPartitionNum"))
            > spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None
