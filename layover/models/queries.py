"""Train each model on the raw tables in a data directory, save it in a new folder, and return its results."""

from pyspark.sql import DataFrame, SparkSession

from layover.lake import Lake
from layover.models import (
    alert_effects,
    route_groups,
    run_delays,
    temperature,
    weather_effects,
)
from layover.sinks.folders import work_folder


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return run_delays.build_run_table(lake.delays, lake.calls, lake.home_weather)


def end_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual final delay of each run in the last three days."""
    return run_delays.train_end_delay(
        _runs(spark, data_dir), work_folder(spark, "end-delay-model")
    )


def late_run_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-departure probability of a five-minute delay for each run in the last three days."""
    return run_delays.train_late_risk(
        _runs(spark, data_dir), work_folder(spark, "late-risk-model")
    )


def alert_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict effect codes from the text of new and unlabelled alerts."""
    return alert_effects.train(
        Lake(spark, data_dir).table("alerts"), work_folder(spark, "alert-effect-model")
    )


def route_delay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four groups by punctuality."""
    return route_groups.train(
        Lake(spark, data_dir).delays, work_folder(spark, "route-groups")
    )


def temperature_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily high temperatures, and predict a held-out year for evaluation."""
    return temperature.train(
        Lake(spark, data_dir).archive_days, work_folder(spark, "temperature-model")
    )


def weather_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seconds of delay caused by an inch of snow, an inch of rain and a disruption, with 95% intervals."""
    lake = Lake(spark, data_dir)
    return weather_effects.estimate_effects(
        weather_effects.aggregate_route_hours(
            lake.delays, lake.table("alerts"), lake.home_weather
        )
    )
