"""Start Structured Streaming jobs that read lake tables as their sources."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from layover import schemas
from layover.lake import Lake
from layover.streaming import control, feeds, trips, vehicles

# Maps each job to its start function and streaming source tables.
JOBS: dict[str, tuple[Callable[..., StreamingQuery], tuple[str, ...]]] = {
    "feed_quarantine": (feeds.start_quarantine, ("feed_polls",)),
    "alert_changes": (feeds.start_alert_changes, ("feed_polls",)),
    "unique_fixes": (vehicles.start_unique_fixes, ("vehicle_positions",)),
    "latest_positions": (vehicles.start_latest_positions, ("vehicle_positions",)),
    "route_activity": (vehicles.start_route_activity, ("vehicle_positions",)),
    "vehicle_sessions": (vehicles.start_vehicle_sessions, ("vehicle_positions",)),
    "prediction_coverage": (
        trips.start_prediction_coverage,
        ("vehicle_positions", "trip_updates"),
    ),
    "late_run_alarms": (trips.start_late_run_alarms, ("trip_updates",)),
}


def start(
    lake: Lake,
    job: str,
    path: str,
    checkpoint: str,
    trigger: control.Trigger = control.EVERY_MINUTE,
) -> StreamingQuery:
    """Start a job, or resume it from its checkpoint. Alarms use the timetable snapshots available at startup."""
    start_query, source_tables = JOBS[job]
    streams = [
        control.read_stream(lake.spark, lake.path(name), schemas.TABLE_SCHEMAS[name])
        for name in source_tables
    ]
    timetable_kwargs = (
        {"calls": lake.calls} if start_query is trips.start_late_run_alarms else {}
    )
    return start_query(
        *streams, **timetable_kwargs, path=path, checkpoint=checkpoint, trigger=trigger
    )
