"""Publish raw data to a versioned lake and summarize its version history."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover import schemas
from layover.functions.times import timestamp_literal, utc_date
from layover.ingest import csv_tables, layout, polls, schedules
from layover.lake import Lake
from layover.operators.frames import run_concurrently, union_all
from layover.sinks.versions import BATCH_COLUMN, LakeSnapshot, VersionedLake


def adopt(
    versioned_lake: VersionedLake,
    batch_name: str,
    source: Lake,
    table_names: Iterable[str],
) -> int:
    """Publish tables of a lake without versions as they lie. Nothing is copied, so they must not change any more."""
    return versioned_lake.adopt(
        batch_name,
        {
            layout.relative_table_path(table): source.path(table)
            for table in table_names
            if source.has(table)
        },
    )


def publish_polls(
    versioned_lake: VersionedLake, batch_name: str, polls_df: DataFrame
) -> int:
    """Publish the data, quarantine and audit rows for a batch of polls, unless a batch with that name already exists."""
    return versioned_lake.publish(batch_name, partial(polls.load, polls_df))


def publish_schedules(
    versioned_lake: VersionedLake,
    files: DataFrame,
    table_names: Sequence[str] = schedules.TABLES,
) -> int:
    """Publish landed schedule versions missing from the lake's tables. No lake version is created if there are none."""
    spark = files.sparkSession
    latest_version = len(versioned_lake.log())
    snapshot = versioned_lake.at(latest_version)

    def get_schedule_versions(table: str) -> list[str]:
        df = snapshot.read(
            table, StructType().add(schedules.PARTITION_COLUMN, "string")
        )
        return [version for (version,) in df.dropna().distinct().collect()]

    existing_versions = run_concurrently(
        spark, [partial(get_schedule_versions, table) for table in table_names]
    )
    new_files_df = schedules.filter_new_version_files(
        files, dict(zip(table_names, existing_versions))
    )
    if new_files_df.isEmpty():
        return latest_version
    write_tables = partial(
        csv_tables.append_tables, new_files_df, partition=schedules.PARTITION_COLUMN
    )
    return versioned_lake.publish(f"schedules-{latest_version + 1}", write_tables)


def get_ingestion_dates(feed_dfs: Mapping[str, DataFrame]) -> list[date]:
    """Return the sorted, distinct UTC ingestion dates across the realtime tables."""
    dates_df = union_all(
        df.select(utc_date("ingestion_time").alias("date")) for df in feed_dfs.values()
    )
    return sorted(day for (day,) in dates_df.dropna().distinct().collect())


def publish_dates(
    versioned_lake: VersionedLake,
    feed_dfs: Mapping[str, DataFrame],
    dates: Sequence[date],
) -> int:
    """Publish realtime rows ingested on the given UTC dates as one batch per date, named after that date."""
    if not dates:
        return len(versioned_lake.log())
    start_time = datetime.combine(min(dates), time.min, UTC)
    end_time = datetime.combine(max(dates), time.max, UTC)
    in_range = F.col("ingestion_time").between(
        timestamp_literal(start_time), timestamp_literal(end_time)
    )
    table_dfs = {
        layout.feed_table(feed): df.filter(in_range) for feed, df in feed_dfs.items()
    }
    return versioned_lake.publish_dates(table_dfs, utc_date("ingestion_time"), dates)


def publish_date(
    versioned_lake: VersionedLake,
    feed_dfs: Mapping[str, DataFrame],
    ingestion_date: date,
) -> int:
    """Run :func:`publish_dates` for a single date."""
    return publish_dates(versioned_lake, feed_dfs, [ingestion_date])


def get_feed_history(versioned_lake: VersionedLake) -> DataFrame:
    """Return the row count, poll count and latest ingestion time per lake version and realtime table.

    Each distinct ingestion time counts as one poll. ``batch`` is the batch that the version published or rolled back.
    Each batch's files are scanned once, regardless of how many versions include them. Polls that belong to the same set
    of batches are pre-aggregated before the join with the versions.
    """
    spark = versioned_lake.root.spark
    change_log = versioned_lake.log()
    all_batches = LakeSnapshot(
        versioned_lake.root,
        tuple(change.batch for change in change_log if not change.is_rollback),
    )
    schema = StructType().add("ingestion_time", "timestamp").add(BATCH_COLUMN, "string")
    feeds_df = union_all(
        all_batches.read(layout.feed_table(feed), schema).withColumn(
            "table_name", F.lit(feed)
        )
        for feed in schemas.FEED_SCHEMAS
    )
    per_batch_df = feeds_df.groupBy(
        "table_name", "ingestion_time", BATCH_COLUMN
    ).count()
    per_poll_df = per_batch_df.groupBy("table_name", "ingestion_time").agg(
        F.sort_array(F.collect_list(F.struct(BATCH_COLUMN, "count"))).alias("shares")
    )
    batch_totals_df = (
        per_poll_df.select(
            "*", F.col("shares")[BATCH_COLUMN].alias("holders"), F.inline("shares")
        )
        .groupBy("table_name", "holders", BATCH_COLUMN)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("polls"),
            F.max("ingestion_time").alias("last"),
        )
    )

    version_ranges, end_versions = [], {}
    for change in reversed(change_log):
        if change.is_rollback:
            end_versions[change.batch.name] = change.version - 1
        else:
            end_version = end_versions.pop(change.batch.name, len(change_log))
            batch_ids = {
                folder.removeprefix(f"{BATCH_COLUMN}=")
                for folder in change.batch.folders.values()
            }
            version_ranges += [
                (batch_id, change.version, end_version) for batch_id in batch_ids
            ]
    version_ranges_df = spark.createDataFrame(
        version_ranges, f"{BATCH_COLUMN} string, first_version long, last_version long"
    )
    per_version_df = (
        batch_totals_df.join(version_ranges_df, BATCH_COLUMN)
        .withColumn("version", F.explode(F.sequence("first_version", "last_version")))
        .groupBy("version", "table_name", "holders", "polls", "last")
        .agg(F.sum("rows").alias("rows"))
    )
    change_rows = [(change.version, change.batch.name) for change in change_log]
    changes_df = spark.createDataFrame(change_rows, "version long, batch string")
    return (
        changes_df.withColumn(
            "table_name", F.explode(F.lit(list(schemas.FEED_SCHEMAS)))
        )
        .join(per_version_df, ["version", "table_name"], "left")
        .groupBy("version", "table_name", "batch")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("polls").alias("polls"),
            F.max("last").alias("last_ingested"),
        )
        .fillna(0, ["row_count", "polls"])
    )
