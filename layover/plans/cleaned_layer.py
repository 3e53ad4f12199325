"""Build the cleaned layer from the raw layer."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.analytics.timetable import write_trip_dimension
from layover.clean import (
    alerts,
    positions,
    predictions,
    stop_history,
    timetable,
    weather,
)
from layover.functions.times import utc_date
from layover.ingest import layout
from layover.lake import Lake
from layover.operators.frames import run_concurrently
from layover.plans.progress import RunProgress
from layover.sinks.tables import replace_partitions

# Each job takes the lake, an output path and a quarantine path, and returns the written table.
JOBS: dict[str, Callable[[Lake, str, str], DataFrame]] = {
    "fixes": lambda lake, *paths: positions.write_fixes(
        lake.table("vehicle_positions"), *paths
    ),
    "stop_events": lambda lake, *paths: predictions.write_stop_events(
        lake.table("trip_updates"), *paths
    ),
    "stop_times": lambda lake, *paths: timetable.write_stop_times(
        lake.table("stop_times"), *paths
    ),
    "stop_delays": lambda lake, path, _: predictions.write_delays(lake.delays, path),
    "alert_episodes": lambda lake, path, _: alerts.write_episodes(
        lake.table("alerts"), path
    ),
    "stop_history": lambda lake, path, _: stop_history.write_history(lake.stops, path),
    "trips": lambda lake, path, _: write_trip_dimension(
        lake.trips, lake.routes, lake.calls, lake.stops, path
    ),
    "weather_days": lambda lake, path, _: weather.write_daily_weather(
        lake.archive_days, lake.observations, path
    ),
}


def write(lake: Lake, root: str, job: str) -> DataFrame:
    """Write one cleaned table under ``root`` and return it."""
    return JOBS[job](lake, f"{root}/{job}", f"{root}/{layout.QUARANTINE}/{job}")


def write_dates(lake: Lake, root: str, job: str, dates: Sequence[date]) -> DataFrame:
    """Overwrite only the given date partitions of a daily table, leaving its quarantine to full refreshes."""
    if job == "fixes":
        fixes = positions.get_fixes_with_report_counts(
            lake.table("vehicle_positions")
        ).withColumn("fix_date", utc_date("fix_time"))
        return replace_partitions(
            fixes.filter(F.col("fix_date").isin(list(dates))),
            f"{root}/{job}",
            "fix_date",
        )
    if job == "stop_events":
        updates = lake.table("trip_updates").filter(
            F.col("start_date").isin([f"{day:%Y%m%d}" for day in dates])
        )
        return replace_partitions(
            predictions.get_stop_events_with_poll_counts(updates),
            f"{root}/{job}",
            "service_date",
        )
    if job == "stop_delays":
        events = lake.stop_events.filter(F.col("service_date").isin(list(dates)))
        return predictions.write_delays(
            predictions.with_delays(events, lake.calls.covering(dates)), f"{root}/{job}"
        )
    return write(lake, root, job)


def build(
    lake: Lake,
    root: str,
    run_id: str,
    jobs: Iterable[str] = tuple(JOBS),
    dates: Sequence[date] | None = None,
) -> None:
    """Write all or the selected tables concurrently. Rerunning with the same ``run_id`` skips completed tables.

    Delays are written last, and are computed from the stop events written by this run.
    """
    progress, jobs = RunProgress(lake.spark, root, run_id), list(dict.fromkeys(jobs))
    writer = write if dates is None else partial(write_dates, dates=dates)

    def run_job(source: Lake, job: str) -> None:
        progress.step(job, partial(writer, source, root, job))

    run_concurrently(
        lake.spark,
        [partial(run_job, lake, job) for job in jobs if job != "stop_delays"],
    )
    if "stop_delays" in jobs:
        run_job(
            (
                Lake(lake.spark, lake.folder.uri, cleaned=root)
                if "stop_events" in jobs
                else lake
            ),
            "stop_delays",
        )
