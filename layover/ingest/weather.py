"""Ingest yearly weather archives and daily weather service responses."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover import schemas
from layover.functions.times import utc_date
from layover.functions.values import ColumnOrName
from layover.ingest import csv_tables, layout
from layover.operators.frames import cached, run_concurrently
from layover.sinks import tables
from layover.sources import landing, weather_service

log = logging.getLogger(__name__)

# Station data arrives late, so each daily run refetches this many preceding days.
BACKFILL_DAYS = 5


def _log_skipped_files(files: DataFrame) -> None:
    skipped_count, example_path = (
        landing.weather_files(files)
        .filter(~F.col("is_csv"))
        .agg(F.count("*"), F.min("path"))
        .first()
    )
    if skipped_count:
        log.warning(
            "skipping %d weather files that are not CSV, such as %s",
            skipped_count,
            example_path,
        )


def load_history(files: DataFrame, root: layout.Root) -> None:
    """Append all landed archives to the ``weather`` table under ``root``, partitioned by the year in the file name.

    Other files in a weather folder are logged and skipped. Not idempotent: a rerun appends everything again. Each
    record carries its file's modification time, so cleaning can prefer a revised download over an older one.
    """
    archives_df = landing.weather_archives(files).withColumns(
        {
            "table_name": F.lit(layout.WEATHER),
            layout.FILE_MTIME_COLUMN: F.unix_micros("modified_at").cast("string"),
        }
    )
    append_archives = partial(
        csv_tables.append_tables,
        archives_df,
        root,
        "partition_year",
        keep=[layout.FILE_MTIME_COLUMN],
    )
    run_concurrently(
        files.sparkSession, [append_archives, partial(_log_skipped_files, files)]
    )


def run_date() -> Column:
    """Return the UTC date of the daily run that fetched a response."""
    return utc_date("fetched_at")


def backfill_dates(run_date_col: ColumnOrName, days: int = BACKFILL_DAYS) -> Column:
    """Return the dates in a run's backfill window, newest first. The run date is incomplete, so it is excluded."""
    if days < 1:
        raise ValueError("a backfill covers at least one day")
    return F.sequence(F.date_sub(run_date_col, 1), F.date_sub(run_date_col, days))


def filter_backfill_responses(
    responses_df: DataFrame,
    run_dates: Iterable[date] | None = None,
    days: int = BACKFILL_DAYS,
    stations: Iterable[str] | None = None,
) -> DataFrame:
    """Keep responses within their run's backfill window, optionally filtering by run date and station."""
    if days < 1:
        raise ValueError("a backfill covers at least one day")
    if run_dates is not None:
        responses_df = responses_df.filter(run_date().isin(list(run_dates)))
    if stations is not None:
        responses_df = responses_df.filter(
            F.col("request_station").isin(list(stations))
        )
    return responses_df.filter(F.datediff(run_date(), "request_date").between(1, days))


def to_observation_rows(records_df: DataFrame) -> DataFrame:
    """Project valid records to the raw table schema, preserving each record's station and original unit."""
    valid_df = records_df.filter(F.isnull("reason")).withColumnRenamed(
        "fetched_at", "ingestion_time"
    )
    return valid_df.select(*schemas.DAILY_WEATHER.names)


def keep_earliest_runs(df: DataFrame) -> DataFrame:
    """For each station and date, keep only the rows from the earliest run that has data."""
    with_run_date_df = df.withColumn("run_date", utc_date("ingestion_time"))
    earliest_runs_df = with_run_date_df.groupBy("station", "date").agg(
        F.min("run_date").alias("run_date")
    )
    return with_run_date_df.join(
        earliest_runs_df, ["station", "date", "run_date"], "left_semi"
    ).select(*df.columns)


def build_response_quarantine(validated_df: DataFrame) -> DataFrame:
    """Build the quarantine table from validated responses with a non-empty ``rejects`` array."""
    return validated_df.filter(F.size("rejects") > 0).select(
        *schemas.WEATHER_RESPONSES.names, "rejects"
    )


def load_daily(
    responses_df: DataFrame,
    path: str,
    run_dates: Iterable[date] | None = None,
    days: int = BACKFILL_DAYS,
    skip_stored: bool = False,
    quarantine: str | None = None,
    stations: Iterable[str] | None = None,
) -> bool:
    """Append observations from the given runs (default: all), partitioned by date. Return whether any were written.

    Backfill windows overlap, so by default a date is stored once per run that fetched it. With ``skip_stored``, each
    station and date is written only by the first run that has it, making reruns idempotent. Failed responses and
    invalid records never fail the load; they go to the ``quarantine`` table if set. Each response body is parsed once.
    """
    responses_df = filter_backfill_responses(responses_df, run_dates, days, stations)
    with cached(weather_service.validate_responses(responses_df)) as validated_df:
        observations_df = validated_df.select(
            F.inline("records"), F.col("fetched_at").alias("ingestion_time")
        )
        if skip_stored:
            writes = [
                partial(
                    tables.append_new,
                    keep_earliest_runs(observations_df),
                    path,
                    ["station", "date"],
                    "date",
                )
            ]
        else:
            writes = [partial(tables.append_partitioned, observations_df, path, "date")]
        if quarantine:
            writes.append(
                partial(
                    tables.append, build_response_quarantine(validated_df), quarantine
                )
            )
        return run_concurrently(responses_df.sparkSession, writes)[0]
