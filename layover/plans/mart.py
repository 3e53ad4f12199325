"""Build the data mart, with one row per route and service day, from the raw layer via cleaned tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover.analytics import alerts as alert_reach
from layover.clean import alerts, predictions
from layover.functions.times import local_date
from layover.functions.values import is_present
from layover.lake import Lake
from layover.operators.frames import run_concurrently, union_all
from layover.operators.snapshots import VersionedTable
from layover.plans.progress import RunProgress
from layover.sinks import tables

ROUTE_DAY_KEY = ["service_date", "route_id"]
MART_TABLE = "route_days"
MART_SCHEMA = (
    StructType()
    .add("service_date", "date")
    .add("route_id", "string")
    .add("observed_runs", "long")
    .add("mean_delay", "double")
    .add("planned_runs", "long")
    .add("vehicles", "long")
    .add("active_alerts", "long")
    .add("tmax", "double")
    .add("prcp", "double")
    .add("snow", "double")
)


def count_planned_route_runs(days: DataFrame, trips: VersionedTable) -> DataFrame:
    """Count planned runs per date and route. Trips are pre-aggregated per service before being expanded to dates."""
    service_counts = trips.transform(
        lambda df: df.groupBy("snapshot_date", "service_id", "route_id").count()
    )
    daily_counts = service_counts.attach(days, "service_date", ["service_id"])
    return daily_counts.groupBy(*ROUTE_DAY_KEY).agg(
        F.sum("count").alias("planned_runs")
    )


def route_alerts(raw_alerts: DataFrame) -> DataFrame:
    """Return the distinct active alerts for each route and local date."""
    alerts_with_route = alert_reach.active(raw_alerts).filter(is_present("route_id"))
    return alerts_with_route.select(
        local_date("ingestion_time").alias("service_date"),
        "route_id",
        alerts.alert_key().alias("alert"),
    ).distinct()


def route_days(
    events: DataFrame,
    fixes: DataFrame,
    active_alerts: DataFrame,
    planned_runs: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Return run, delay, vehicle and alert metrics, plus the weather, for each route and day that has stop events.

    Each input is aggregated to one row per route and day before the inputs are combined.
    """
    observed = (
        events.filter(F.isnotnull("route_id"))
        .groupBy(*ROUTE_DAY_KEY)
        .agg(
            F.count_distinct("trip_id").alias("observed_runs"),
            F.avg("delay_seconds").alias("mean_delay"),
        )
    )
    counts = {
        "planned_runs": planned_runs,
        "vehicles": fixes.groupBy(*ROUTE_DAY_KEY).agg(
            F.count_distinct("vehicle_id").alias("vehicles")
        ),
        "active_alerts": active_alerts.groupBy(*ROUTE_DAY_KEY).agg(
            F.count("*").alias("active_alerts")
        ),
    }
    combined_counts = (
        union_all(counts.values())
        .groupBy(*ROUTE_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    return (
        observed.join(combined_counts, ROUTE_DAY_KEY, "left")
        .fillna(0, list(counts))
        .join(
            weather.select("service_date", "tmax", "prcp", "snow"),
            "service_date",
            "left",
        )
        .select(
            *ROUTE_DAY_KEY,
            "observed_runs",
            "mean_delay",
            *counts,
            "tmax",
            "prcp",
            "snow",
        )
    )


def build(
    lake: Lake, root: str, run_id: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write the cleaned tables and then the mart under ``root``, for all or the given service days. Return the mart.

    Only the partitions covered by the run are overwritten. Rerunning with the same ``run_id`` after an interruption
    skips completed tables.
    """
    spark = lake.spark
    progress = RunProgress(lake.spark, root, run_id)
    date_filter, updates, calls = F.lit(True), lake.table("trip_updates"), lake.calls
    fixes = lake.dated_fixes
    raw_alerts = lake.table("alerts")
    if dates is not None:
        # In any time zone, a local date is within one day of the UTC date. These bounds are pushed down to the scans.
        utc_dates = sorted(
            {day + timedelta(offset) for day in dates for offset in (-1, 0, 1)}
        ) or [date(1970, 1, 1)]
        start, end = (
            datetime.combine(day, time(), UTC)
            for day in (utc_dates[0], utc_dates[-1] + timedelta(1))
        )
        fixes = fixes.filter(F.col("fix_date").isin(utc_dates))
        raw_alerts = raw_alerts.filter(F.col("ingestion_time").between(start, end))
        date_filter, calls = F.col("service_date").isin(list(dates)), calls.covering(
            dates
        )
        updates = updates.filter(
            F.col("start_date").isin([f"{day:%Y%m%d}" for day in dates])
        )

    def write_table(
        name: str, df: DataFrame, partition_col: str = "service_date"
    ) -> DataFrame:
        path = f"{root}/{name}"
        progress.step(name, lambda: tables.replace_partitions(df, path, partition_col))
        return tables.read_table(spark, path, df.schema)

    def write_by_month(name: str, df: DataFrame) -> DataFrame:
        """Write a table in full, partitioned by month. For tables with few rows per day that extend far beyond the feeds."""
        return write_table(
            name, df.withColumn("month", F.trunc("service_date", "month")), "month"
        ).drop("month")

    events = predictions.with_delays(
        predictions.stop_events(updates), calls, keep_unmatched=True
    )
    fixes = fixes.drop("fix_date").withColumn("service_date", local_date("fix_time"))
    cleaned_tables = run_concurrently(
        spark,
        [
            partial(write_table, "stop_events", events),
            partial(write_table, "fixes", fixes.filter(date_filter)),
            partial(
                write_table,
                "route_alerts",
                route_alerts(raw_alerts).filter(date_filter),
            ),
            partial(
                write_by_month,
                "planned_runs",
                count_planned_route_runs(lake.service_days, lake.trips),
            ),
            partial(write_by_month, "home_weather", lake.home_weather),
        ],
    )
    return write_table(
        MART_TABLE, route_days(*[df.filter(date_filter) for df in cleaned_tables])
    )
