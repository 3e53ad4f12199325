"""Load landed data into the raw layer: in full, for the period set on the ``Lake``, or per streaming micro-batch."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from layover.ingest import layout, realtime, schedules, weather
from layover.ingest.layout import Root, resolve_table_path
from layover.lake import Lake
from layover.operators.frames import run_concurrently, union_all
from layover.plans.progress import RunProgress
from layover.sinks.tables import read_table
from layover.streaming.control import EVERY_MINUTE, Trigger, start_foreach_batch


def _load_polls(polls: DataFrame, feed: str, root: Root) -> None:
    table_path = resolve_table_path(root, layout.feed_table(feed))
    quarantine_path = resolve_table_path(root, f"{layout.QUARANTINE}/{feed}")
    realtime.load_feed(polls, feed, table_path, quarantine=quarantine_path)


def _load_feed(feed: str, landed: Lake, root: Root) -> None:
    _load_polls(landed.table("feed_polls"), feed, root)


def _load_daily_weather(
    landed: Lake, root: Root, stations: Iterable[str] | None = None
) -> None:
    table_path = resolve_table_path(root, layout.DAILY_WEATHER)
    quarantine_path = resolve_table_path(root, f"{layout.QUARANTINE}/daily_weather")
    weather.load_daily(
        landed.table("weather_responses"),
        table_path,
        quarantine=quarantine_path,
        stations=stations,
    )


# Each job reads landing tables and appends to raw tables under a root path.
JOBS: dict[str, Callable[[Lake, Root], None]] = {
    "schedule_history": lambda landed, root: schedules.load_history(
        landed.table("landed_files"), root
    ),
    "weather_history": lambda landed, root: weather.load_history(
        landed.table("landed_files"), root
    ),
    "daily_weather": _load_daily_weather,
    **{feed: partial(_load_feed, feed) for feed in realtime.FEEDS},
}


def load(
    landed: Lake,
    root: str,
    run_id: str,
    job_names: Iterable[str] = tuple(JOBS),
    stations: Iterable[str] | None = None,
) -> None:
    """Run the given jobs (all by default) concurrently. Each appends once per ``run_id``, even across restarts."""
    job_names = list(dict.fromkeys(job_names))
    if unknown_jobs := set(job_names) - set(JOBS):
        raise ValueError(
            f"unknown jobs {sorted(unknown_jobs)}; expected some of {list(JOBS)}"
        )
    progress = RunProgress(landed.spark, root, run_id)
    loaders = JOBS | {"daily_weather": partial(_load_daily_weather, stations=stations)}
    run_concurrently(
        landed.spark,
        [
            partial(progress.appending_step, job, partial(loaders[job], landed))
            for job in job_names
        ],
    )


def start_feed_stream(
    polls: DataFrame,
    feed: str,
    root: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Run a feed's batch load exactly once per micro-batch, writing its table and quarantine from one decode pass."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = RunProgress(
            batch_df.sparkSession,
            root,
            f"stream-{query_id}/{batch_id // 1000}/{batch_id}",
        )
        progress.appending_step(feed, partial(_load_polls, batch_df, feed))

    return start_foreach_batch(polls, write_batch, checkpoint, trigger)


def get_table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Return row and partition counts for each of the twelve raw tables without reading any data columns."""

    def read_partition_column(table: str, partition_column: str | None) -> DataFrame:
        column_name = partition_column or "unpartitioned"
        df = read_table(
            spark, f"{root}/{table}", StructType().add(column_name, "string")
        )
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(column_name).alias("partition"),
            F.lit(1).alias("rows"),
        )

    table_names_df = spark.range(1).select(
        F.explode(F.lit(list(layout.PARTITION_COLUMNS))).alias("table_name")
    )
    return (
        union_all(
            [
                *[
                    read_partition_column(*table_spec)
                    for table_spec in layout.PARTITION_COLUMNS.items()
                ],
                table_names_df,
            ]
        )
        .groupBy("table_name")
        .agg(
            F.count("rows").alias("row_count"),
            F.count_distinct("partition").alias("partition_count"),
        )
    )
