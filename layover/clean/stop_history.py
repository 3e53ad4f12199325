"""SCD Type 2 stop dimension that tracks changes to each stop's name and coordinates.

A version spans consecutive snapshots in which the stop is unchanged. ``valid_to`` is the first snapshot in which it is
changed or missing, and is null for the current version. A stop that disappears and reappears starts a new version.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.values import date_literal, null_to_zero
from layover.operators.snapshots import VersionedTable
from layover.sinks import tables

TRACKED_COLUMNS = ("stop_name", "stop_lat", "stop_lon")
DIMENSION_COLUMNS = ("stop_id", "version", *TRACKED_COLUMNS, "valid_from", "valid_to")


def versions(stops: VersionedTable) -> DataFrame:
    """Build the dimension from all snapshots. Each stop has one row per snapshot, so window partitions stay small."""
    stop_window = Window.partitionBy("stop_id").orderBy("snapshot_date")
    stop_snapshots = stops.rows.select(
        "stop_id",
        "snapshot_date",
        F.struct(*TRACKED_COLUMNS).alias("looks"),
        stops.snapshots.after("snapshot_date").alias("until"),
    )
    is_same_version = (
        F.lag(F.struct("looks", F.col("until").alias("snapshot_date")))
        .over(stop_window)
        .eqNullSafe(F.struct("looks", "snapshot_date"))
    )
    return (
        stop_snapshots.withColumn("begins", ~is_same_version)
        .withColumn(
            "version",
            F.count_if("begins")
            .over(stop_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
        )
        .groupBy("stop_id", "version", "looks")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("until", "snapshot_date").alias("valid_to"),
        )
        .select("stop_id", "version", "looks.*", "valid_from", "valid_to")
    )


def apply_snapshot(
    history: DataFrame, stops: DataFrame, snapshot_date: date
) -> DataFrame:
    """Apply a snapshot: close the versions of changed or missing stops, and open versions for changed or new stops."""
    incoming = stops.select("stop_id", F.struct(*TRACKED_COLUMNS).alias("looks"))
    is_current = F.isnull("valid_to")
    should_close = is_current & ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("looks"))
    updated_history = history.join(incoming, "stop_id", "left").withColumn(
        "valid_to",
        F.when(should_close, date_literal(snapshot_date)).otherwise(F.col("valid_to")),
    )

    latest_versions = history.groupBy("stop_id").agg(
        F.max("version").alias("version"),
        F.max(F.when(is_current, F.struct(*TRACKED_COLUMNS))).alias("current"),
    )
    new_versions = (
        incoming.join(latest_versions, "stop_id", "left")
        .filter(~F.col("looks").eqNullSafe(F.col("current")))
        .select(
            "stop_id",
            (null_to_zero("version") + 1).alias("version"),
            "looks.*",
            date_literal(snapshot_date).alias("valid_from"),
        )
    )
    return updated_history.select(*DIMENSION_COLUMNS).unionByName(
        new_versions, allowMissingColumns=True
    )


def write_history(stops: VersionedTable, path: str) -> DataFrame:
    """Write the dimension partitioned by ``valid_from``, and return it."""
    return tables.replace_partitions(versions(stops), path, "valid_from")


def merge_snapshot(stops: VersionedTable, snapshot_date: date, path: str) -> DataFrame:
    """Merge a snapshot into the stored dimension and return the result. Reapplying a snapshot is a no-op."""
    spark = stops.raw.sparkSession
    schema = versions(stops).schema
    tables.recover_pending_rewrites(spark, path, "valid_from", schema)
    history = tables.read_table(spark, path, schema)
    last_change_date = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[
        0
    ]
    if last_change_date is None or last_change_date < snapshot_date:
        tables.rewrite_partitions(
            apply_snapshot(history, stops.on(snapshot_date), snapshot_date),
            path,
            "valid_from",
        )
    return tables.read_table(spark, path, schema)
