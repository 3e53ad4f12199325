"""Detect periods of severe delay on a route and check whether a service alert announced them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layover.analytics.alerts import active
from layover.analytics.punctuality import LATE_ABOVE
from layover.clean.predictions import event_time
from layover.functions.times import bucket

QUARTER_HOUR_SECONDS = 900

# Minimum number of stop events needed to classify a quarter hour as disrupted.
MIN_EVENTS = 3

# Lookback for matching alerts, in quarter hours before a disruption starts.
NOTICE_QUARTERS = 2

ROUTE_QUARTER_KEY = ["route_id", "quarter"]
DISRUPTION_KEY = ["route_id", "spell"]


def find_disruptions(delays: DataFrame) -> DataFrame:
    """Find each route's maximal periods of consecutive UTC quarter hours with over half of their stop events late.

    ``first`` and ``last`` are a disruption's first and last quarter hour. Events are pre-aggregated per run and
    quarter hour, and only disrupted quarter hours are sorted, so window partitions do not grow with traffic.
    """
    quarter = bucket(F.unix_seconds(event_time()), QUARTER_HOUR_SECONDS).alias(
        "quarter"
    )
    run_counts = (
        delays.filter(F.isnotnull("route_id"))
        .groupBy("route_id", quarter, "service_date", "trip_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("delay_seconds") > LATE_ABOVE).alias("late"),
            F.max("delay_seconds").alias("max_delay"),
        )
    )
    totals = run_counts.groupBy(*ROUTE_QUARTER_KEY).agg(
        F.sum("events").alias("events"), F.sum("late").alias("late")
    )
    disrupted_quarters = totals.filter(
        (F.col("events") >= MIN_EVENTS) & (2 * F.col("late") > F.col("events"))
    )
    disruption_id = F.col("quarter") - F.row_number().over(
        Window.partitionBy("route_id").orderBy("quarter")
    )
    return (
        run_counts.join(
            disrupted_quarters.select(*ROUTE_QUARTER_KEY, disruption_id.alias("spell")),
            ROUTE_QUARTER_KEY,
        )
        .groupBy(*DISRUPTION_KEY)
        .agg(
            F.min("quarter").alias("first"),
            F.max("quarter").alias("last"),
            F.sum("events").alias("events"),
            F.count_distinct("service_date", "trip_id").alias("runs"),
            F.max("max_delay").alias("max_delay"),
        )
        .drop("spell")
    )


def match_disruptions_to_alerts(delays: DataFrame, alerts: DataFrame) -> DataFrame:
    """Join each result of :func:`find_disruptions` to the first matching poll with an active alert for its route.

    ``status`` is 'ahead' if that poll was in the half hour before the disruption, 'during' if it was within the
    disruption, and 'unannounced' if there is no such poll.
    """
    quarter = bucket(F.unix_seconds("ingestion_time"), QUARTER_HOUR_SECONDS).alias(
        "quarter"
    )
    first_alerts = (
        active(alerts)
        .groupBy("route_id", quarter)
        .agg(F.min("ingestion_time").alias("alerted_at"))
    )
    disruptions = find_disruptions(delays)
    start, end = (
        F.timestamp_seconds(bound * QUARTER_HOUR_SECONDS)
        for bound in (F.col("first"), F.col("last") + 1)
    )
    status = F.when(F.isnull("alerted_at"), "unannounced").when(
        F.col("alerted_at") < start, "ahead"
    )
    return (
        disruptions.withColumn(
            "quarter", F.explode(F.sequence(F.col("first") - NOTICE_QUARTERS, "last"))
        )
        .join(first_alerts, ROUTE_QUARTER_KEY, "left")
        .groupBy(*disruptions.columns)
        .agg(F.min("alerted_at").alias("alerted_at"))
        .withColumns(
            {
                "spell_start": start,
                "spell_end": end,
                "status": status.otherwise("during"),
            }
        )
        .select(
            "route_id",
            "spell_start",
            "spell_end",
            "events",
            "runs",
            "max_delay",
            "alerted_at",
            "status",
        )
    )
