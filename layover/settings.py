"""Transit network settings, read from the Spark session so they can be set with ``--conf``."""

from pyspark.sql import SparkSession


def local_zone() -> str:
    """Return the time zone of the network's schedules."""
    return SparkSession.active().conf.get("spark.layover.timeZone", "America/Chicago")


def home_station() -> str:
    """Return the ID of the weather station used for the whole network."""
    return SparkSession.active().conf.get(
        "spark.layover.homeStation", "GHCND:ZZ000000001"
    )


def stale_start_seconds() -> int:
    """Return the start-time deviation above which a run's prediction is stale and cannot inform its end delay."""
    return int(
        SparkSession.active().conf.get("spark.layover.staleStartSeconds", "3600")
    )


def delay_cap_seconds() -> int:
    """Return the cap on delay and delay growth that keeps outliers like breakdowns from skewing the end-delay fit."""
    return int(SparkSession.active().conf.get("spark.layover.usualDelaySeconds", "900"))
