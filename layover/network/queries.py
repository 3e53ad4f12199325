"""Entry points that run each network analysis on the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.lake import Lake
from layover.network import rides, trajectories
from layover.operators.frames import Workspace


def stop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stops reachable from each stop within one, two and three rides."""
    return rides.count_reachable_stops(Lake(spark, data_dir).calls.latest())


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stops by PageRank, weighted by the number of scheduled trips between them."""
    return rides.compute_stop_importance(Lake(spark, data_dir).calls.latest())


def run_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each trip's GPS fixes to monotonic progress along its path, even where the path doubles back."""
    lake = Lake(spark, data_dir)
    return trajectories.build_trajectories(
        lake.fixes, lake.shape_points, lake.trip_shapes, lake.calls, lake.stops
    )
