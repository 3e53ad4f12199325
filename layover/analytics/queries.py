"""Entry points that run each analysis on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.analytics import (
    alerts,
    disruptions,
    estimates,
    observed_schedule,
    operations,
    punctuality,
    timetable,
    vehicles,
    weather,
)
from layover.clean import predictions
from layover.lake import Lake
from layover.operators.batches import split_by_time
from layover.operators.frames import Workspace, materialized
from layover.plans import cleaned_layer, mart, publishing, refresh
from layover.sinks.folders import work_folder
from layover.sinks.versions import VersionedLake


def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each schedule version adds, removes, reroutes or retimes."""
    return timetable.diff_snapshots(Lake(spark, data_dir).calls)


def trip_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every scheduled trip of every snapshot, with its agency, terminal stops, times and length."""
    return cleaned_layer.write(
        Lake(spark, data_dir), work_folder(spark, "cleaned"), "trips"
    )


def route_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned runs, time in service and service span per route and date."""
    lake = Lake(spark, data_dir)
    return timetable.compute_service_levels(lake.service_days, lake.trips, lake.calls)


def planned_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned headways per route, stop, date and direction."""
    lake = Lake(spark, data_dir)
    return timetable.compute_planned_headways(lake.service_days, lake.trips, lake.calls)


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's stop patterns in the latest schedule, and its main pattern per direction."""
    lake = Lake(spark, data_dir)
    return timetable.find_route_patterns(lake.trips.latest(), lake.calls.latest())


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance by agency, route and day, with subtotals."""
    lake = Lake(spark, data_dir)
    return punctuality.compute_on_time_performance(lake.delays, lake.routes)


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily mean delay, seven-day rolling mean and week-over-week change."""
    return punctuality.compute_delay_trend(Lake(spark, data_dir).delays)


def worst_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stops with the highest total delay on each service day."""
    lake = Lake(spark, data_dir)
    return punctuality.find_most_delayed_stops(lake.delays, lake.stops)


def delay_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's delay at the end of one run and the start of the next."""
    return punctuality.compute_delay_propagation(Lake(spark, data_dir).delays)


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed headways, bunching and expected wait time at each stop."""
    lake = Lake(spark, data_dir)
    return operations.compute_observed_headways(lake.stop_events, lake.trips)


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 travel times between consecutive stops, by hour of day."""
    return operations.compute_segment_travel_times(Lake(spark, data_dir).stop_events)


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's arrival prediction error by route and prediction horizon."""
    return operations.compute_prediction_error(
        predictions.deduplicate_per_poll(Lake(spark, data_dir).table("trip_updates"))
    )


def trip_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the schedule with the feed to identify operated, cancelled, unseen and unplanned runs."""
    lake = Lake(spark, data_dir)
    return operations.classify_trip_delivery(
        lake.table("trip_updates"), lake.service_days, lake.trips
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned and missed connections per stop and route pair."""
    lake = Lake(spark, data_dir)
    return operations.compute_missed_connections(lake.stop_events, lake.calls)


def peak_runs_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent runs per route and network-wide."""
    return operations.compute_peak_concurrent_runs(Lake(spark, data_dir).stop_events)


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated GPS outliers that imply an impossible speed both to and from the fix."""
    return vehicles.detect_gps_jumps(Lake(spark, data_dir).fixes)


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and time travelled per vehicle and day."""
    return vehicles.compute_daily_distance(Lake(spark, data_dir).fixes)


def vehicle_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where vehicles were stationary for three minutes or more."""
    return vehicles.halts(Lake(spark, data_dir).fixes)


def nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each GPS fix to the nearest stop within 200 metres."""
    lake = Lake(spark, data_dir)
    return vehicles.find_nearest_stop(lake.fixes, lake.stops)


def stop_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer when each vehicle passed the stops on its trip from GPS fixes alone."""
    lake = Lake(spark, data_dir)
    return vehicles.infer_stop_passings(lake.fixes, lake.calls, lake.stops)


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported speeds by spatial grid cell and hour of day."""
    return vehicles.build_speed_grid(Lake(spark, data_dir).fixes)


def fix_with_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each GPS fix to the next-stop prediction as of its timestamp."""
    lake = Lake(spark, data_dir)
    return vehicles.with_next_stop_prediction(
        lake.fixes, predictions.predictions(lake.table("trip_updates"))
    )


def alert_affected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs affected by each service alert."""
    lake = Lake(spark, data_dir)
    return alerts.find_affected_runs(lake.table("alerts"), lake.stop_events)


def route_alert_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each route had an active alert per day."""
    return alerts.compute_route_alert_duration(Lake(spark, data_dir).table("alerts"))


def weather_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly climate normals and extremes."""
    return weather.compute_monthly_normals(Lake(spark, data_dir).archive_days)


def freezing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days when a station's temperature never rose above freezing."""
    return weather.find_freezing_spells(Lake(spark, data_dir).archive_days)


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's delays on snowy, rainy and dry days."""
    lake = Lake(spark, data_dir)
    return weather.compute_delay_by_condition(lake.delays, lake.home_weather)


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each route's daily delay with each weather metric."""
    lake = Lake(spark, data_dir)
    return weather.compute_delay_correlation(lake.delays, lake.home_observations)


def route_day_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the data mart combining schedules, all three feeds and weather per route and day."""
    return mart.build(
        Lake(spark, data_dir), work_folder(spark, "mart"), run_id="initial"
    )


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the landed schedules and two poll batches through all layers and return the route-day mart."""
    source_lake = Lake(spark, data_dir)
    root = work_folder(spark, "refreshed")
    versioned_lake = VersionedLake(spark, work_folder(spark, "raw"))
    publishing.adopt(versioned_lake, "history", source_lake, refresh.SOURCE_TABLES)
    refresh.refresh(versioned_lake, root)
    with Workspace(spark) as workspace:
        existing_keys = workspace.keep(
            refresh.route_days(spark, root).select(
                *mart.ROUTE_DAY_KEY, F.lit(False).alias("is_new")
            )
        )
        publishing.publish_schedules(
            versioned_lake, source_lake.table("landed_files"), refresh.SCHEDULE_TABLES
        )
        for batch_index, polls in enumerate(
            split_by_time(source_lake.table("feed_polls"), "fetched_at", 2)
        ):
            publishing.publish_polls(versioned_lake, f"polls-{batch_index}", polls)
            refresh.refresh(versioned_lake, root)
        route_days = refresh.route_days(spark, root).join(
            existing_keys, mart.ROUTE_DAY_KEY, "left"
        )
        return materialized(route_days.fillna(True, ["is_new"]))


def export_observed_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each service day's observed schedule as GTFS files and return the exported stop times."""
    lake = Lake(spark, data_dir)
    root = work_folder(spark, "observed-schedule")
    folders = observed_schedule.export(lake.stop_events, lake.stops, lake.routes, root)
    return observed_schedule.read_exported_stop_times(spark, root, folders)


def unannounced_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of severe delay on each route, and whether and when an alert announced them."""
    lake = Lake(spark, data_dir)
    return disruptions.match_disruptions_to_alerts(lake.delays, lake.table("alerts"))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and trips by route and day, rolled up from stored sketches."""
    positions = Lake(spark, data_dir).table("vehicle_positions")
    return estimates.estimate_active_counts(
        estimates.write_activity_summaries(positions, work_folder(spark, "activity"))
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delays per route and network-wide, in bounded memory."""
    return estimates.estimate_delay_percentiles(Lake(spark, data_dir).delays)


def approx_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which stops account for at least 0.5% of the trip update feed, in bounded memory."""
    return estimates.estimate_busiest_stops(Lake(spark, data_dir).table("trip_updates"))
