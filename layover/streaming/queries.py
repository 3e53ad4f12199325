"""Replay a data directory's tables through each streaming job, with restarts, and return the job's output table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from layover import schemas
from layover.clean import predictions
from layover.lake import Lake
from layover.models import arrival_forecasts, evaluation
from layover.operators.frames import Workspace, run_concurrently, union_all
from layover.session import joining_in_place, small_input_splits
from layover.sinks.folders import work_folder
from layover.sinks.tables import read_table
from layover.sources.feeds import filter_by_feed
from layover.streaming import feeds, forecasts, ingestion, trips, vehicles
from layover.streaming.replay import replay


def _replay_as_stream(
    start: Callable[..., StreamingQuery],
    sources: Sequence[DataFrame],
    schema: StructType,
    time: str = "ingestion_time",
) -> DataFrame:
    spark = sources[0].sparkSession
    output_path = work_folder(spark, "streamed")
    replay(start, sources, time, output_path)
    return read_table(spark, output_path, schema)


def _stream_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    polls = filter_by_feed(Lake(spark, data_dir).table("feed_polls"), feed)
    return _replay_as_stream(
        partial(feeds.start_ingest, feed=feed),
        [polls],
        schemas.FEED_SCHEMAS[feed],
        "fetched_at",
    )


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw vehicle positions written by streaming ingestion."""
    return _stream_feed(spark, data_dir, "vehicle_positions")


def stream_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trip updates written by streaming ingestion."""
    return _stream_feed(spark, data_dir, "trip_updates")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw alerts written by streaming ingestion."""
    return _stream_feed(spark, data_dir, "alerts")


def continuous_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds as concurrent streams and count the rows each poll added to its table."""

    def count_ingested_rows(feed: str) -> DataFrame:
        ingested = _stream_feed(spark, data_dir, feed)
        return ingested.groupBy(F.lit(feed).alias("feed"), "ingestion_time").agg(
            F.count("*").alias("row_count")
        )

    return union_all(
        run_concurrently(
            spark, [partial(count_ingested_rows, feed) for feed in schemas.FEED_SCHEMAS]
        )
    )


def stream_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds in one job and count polls, rows and rejects per endpoint, feed and outcome."""
    output_path = work_folder(spark, "streamed")
    replay(
        ingestion.start,
        [Lake(spark, data_dir).table("feed_polls")],
        "fetched_at",
        output_path,
    )
    return ingestion.report(spark, output_path)


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of alerts opened, changed or closed by each poll."""
    polls = filter_by_feed(Lake(spark, data_dir).table("feed_polls"), "alerts")
    return _replay_as_stream(
        feeds.start_alert_changes, [polls], feeds.ALERT_CHANGES_SCHEMA, "fetched_at"
    )


def stream_unique_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timely vehicle reports, deduplicated by vehicle and fix time."""
    raw = Lake(spark, data_dir).table("vehicle_positions")
    return _replay_as_stream(
        vehicles.start_unique_fixes, [raw], vehicles.unique_fixes(raw).schema
    ).drop("passed_on")


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each vehicle."""
    raw = Lake(spark, data_dir).table("vehicle_positions")
    return vehicles.latest_positions(
        _replay_as_stream(
            vehicles.start_latest_positions,
            [raw],
            vehicles.get_latest_reports(raw).schema,
        )
    )


def stream_route_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count, vehicle count and mean speed per route over sliding windows."""
    raw = Lake(spark, data_dir).table("vehicle_positions")
    return _replay_as_stream(
        vehicles.start_route_activity,
        [raw],
        vehicles.route_activity(vehicles.get_activity_reports(raw)).schema,
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's activity sessions."""
    raw = Lake(spark, data_dir).table("vehicle_positions")
    return _replay_as_stream(
        vehicles.start_vehicle_sessions,
        [raw],
        vehicles.vehicle_sessions(vehicles.build_session_events(raw)).schema,
    )


def stream_prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sighting of a vehicle on a trip, count the polls that predicted the trip around that time."""
    lake = Lake(spark, data_dir)
    positions = lake.table("vehicle_positions").select(*trips.SIGHTING_COLUMNS)
    updates = lake.table("trip_updates").select(*trips.TRIP_UPDATE_COLUMNS)
    schema = trips.prediction_coverage(
        trips.get_sightings(positions), trips.prediction_polls(updates)
    ).schema
    return _replay_as_stream(
        trips.start_prediction_coverage, [positions, updates], schema
    )


def stream_late_run_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alarm per run that the feed predicted to be more than five minutes late."""
    lake = Lake(spark, data_dir)
    updates = lake.table("trip_updates")
    start = partial(trips.start_late_run_alarms, calls=lake.calls)
    return _replay_as_stream(
        start, [updates], trips.late_run_alarms(updates, lake.calls).schema
    )


def stream_arrival_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream corrected arrivals and prediction intervals for the last three days, using a model fit on earlier days."""
    lake = Lake(spark, data_dir)
    model_path = work_folder(spark, "forecast-model")
    output_path = work_folder(spark, "streamed")
    updates = lake.table("trip_updates")
    future_arrivals = predictions.predictions(updates).filter(
        arrival_forecasts.is_future_arrival()
    )
    holdout_dates = [
        day.isoformat().replace("-", "")
        for day in evaluation.get_last_days(future_arrivals, "service_date")
    ]
    is_holdout = F.col("start_date").isin(holdout_dates)
    holdout_updates = updates.filter(is_holdout)
    train_updates = updates.filter(~is_holdout)

    with Workspace(spark) as workspace:
        calls = lake.calls.select(
            "trip_id", "stop_sequence", "arrival_clock", "departure_clock"
        ).stored(workspace.keep)
        train_features = arrival_forecasts.with_features(
            arrival_forecasts.build_forecast_cases(train_updates), calls
        )
        arrival_forecasts.fit(
            arrival_forecasts.with_outcomes(
                train_features, predictions.stop_events(train_updates)
            ),
            model_path,
        )
        with small_input_splits(spark), joining_in_place(spark):
            replay(
                partial(forecasts.start, calls=calls, model=model_path),
                [holdout_updates],
                "ingestion_time",
                output_path,
            )
            labeled = arrival_forecasts.with_outcomes(
                forecasts.stored(spark, output_path),
                predictions.stop_events(holdout_updates),
            )
            evaluation.report(spark, model_path, arrival_forecasts.figures(labeled))
    return forecasts.stored(spark, output_path)
