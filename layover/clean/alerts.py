"""Sessionize alerts, which are re-ingested on every poll, into episodes.

The raw table has no alert ID, so cause, effect and header serve as the natural key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.ordering import greatest_row
from layover.functions.times import bucket, utc_date
from layover.functions.values import present
from layover.sinks.tables import replace_partitions

MAX_GAP_SECONDS = 600


def alert_key() -> Column:
    """Return the alert's natural key as a struct, so that comparisons are null-safe."""
    return F.struct("cause", "effect", "header")


def sessionize_alerts(
    raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return one row per alert episode. A gap of more than ``max_gap_seconds`` between polls starts a new episode.

    Rows are pre-aggregated into time buckets as wide as the maximum gap, so no bucket can span two episodes. This
    limits each alert's window partition to a few rows per hour, regardless of how many stops the alert references.
    """
    max_gap_micros = max_gap_seconds * 1_000_000
    alerts = raw.withColumns(
        {
            "alert": alert_key(),
            "slot": bucket(F.unix_micros("ingestion_time"), max_gap_micros),
        }
    )

    time_buckets = (
        alerts.groupBy("alert", "slot", "ingestion_time")
        .agg(
            F.bool_or(F.isnotnull("start")).alias("active"),
            F.max("description").alias("description"),
            F.max("severity").alias("severity"),
        )
        .groupBy("alert", "slot")
        .agg(
            F.min("ingestion_time").alias("opened"),
            greatest_row("ingestion_time", "description").alias("last"),
            F.count("*").alias("polls"),
            F.count_if("active").alias("active_polls"),
            F.max("severity").alias("severity"),
        )
    )
    alert_window = Window.partitionBy("alert").orderBy("slot")
    gap_micros = F.unix_micros("opened") - F.unix_micros(
        F.lag("last.ingestion_time").over(alert_window)
    )
    time_buckets = time_buckets.withColumn(
        "begins", F.coalesce(gap_micros > max_gap_micros, F.lit(True))
    ).withColumn(
        "first_seen",
        F.max(F.when(F.col("begins"), F.col("opened"))).over(
            alert_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    affected_entities = alerts.select(
        "alert",
        "slot",
        present("route_id").alias("route_id"),
        present("stop_id").alias("stop_id"),
    ).distinct()
    entity_counts = (
        affected_entities.join(
            time_buckets.select("alert", "slot", "first_seen"), ["alert", "slot"]
        )
        .groupBy("alert", "first_seen")
        .agg(
            F.count_distinct("route_id").alias("routes"),
            F.count_distinct("stop_id").alias("stops"),
        )
    )
    return (
        time_buckets.groupBy("alert", "first_seen")
        .agg(
            F.max("last").alias("last"),
            F.sum("polls").alias("polls"),
            F.sum("active_polls").alias("active_polls"),
            F.max("severity").alias("severity"),
        )
        .join(entity_counts, ["alert", "first_seen"])
        .select(
            "alert.*",
            "first_seen",
            F.col("last.ingestion_time").alias("last_seen"),
            "polls",
            "active_polls",
            "last.description",
            "severity",
            "routes",
            "stops",
        )
    )


def write_episodes(raw: DataFrame, path: str) -> DataFrame:
    """Write the episodes partitioned by UTC start date, and return the table."""
    return replace_partitions(
        sessionize_alerts(raw).withColumn("first_date", utc_date("first_seen")),
        path,
        "first_date",
    )
