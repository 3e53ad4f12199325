"""Incrementally refresh the cleaned tables and the route-day table from a versioned raw layer, by date partition.

A refresh reads the lake's change log from the last processed version. New batches are cleaned and merged into only the
date partitions they have rows for, however old, so the raw history is not rescanned. Partitions affected by a rollback
are rebuilt from the remaining batches listed in the lineage recorded by earlier refreshes. A schedule snapshot affects
the dates on which it is effective. The route-day table is then recomputed from the stored cleaned tables for the dates
on which any of them changed.

Merges are idempotent, the affected dates are derived only from the log, and the processed version is recorded last. An
interrupted refresh is therefore safe to rerun, even if the lake has newer versions by then.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover import settings
from layover.clean import positions, predictions, weather
from layover.functions.times import local_date
from layover.functions.values import is_in
from layover.ingest import layout
from layover.lake import Lake
from layover.operators.frames import run_concurrently, union_all
from layover.operators.snapshots import SnapshotIndex, VersionedTable
from layover.plans import mart
from layover.plans.bearings import PartitionLineage
from layover.sinks import tables
from layover.sinks.folders import HadoopPath
from layover.sinks.versions import Batch, LakeSnapshot, VersionedLake

log = logging.getLogger(__name__)

DATE = "service_date"
EVENTS, PLANNED = "stop_events", "planned_runs"

# Upstream dependencies of the route-day table: the schedule tables, and the full set of raw tables.
SCHEDULE_TABLES = ("trips", "stop_times", "calendar", "calendar_dates")
SOURCE_TABLES = (
    "trip_updates",
    "vehicle_positions",
    "alerts",
    "weather_responses",
    layout.DAILY_WEATHER,
    *SCHEDULE_TABLES,
)


@dataclass(frozen=True)
class CleanedTableSpec:
    """Definition of a cleaned table that is maintained by incremental merges.

    ``candidates`` transforms any subset of the ``sources`` into rows with a service date. ``combine`` deduplicates them
    to one row per key, regardless of input order or repeats. ``in_order`` indicates that its output is sorted by date.
    """

    sources: tuple[str, ...]
    candidates: Callable[[Lake], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    in_order: bool = False


def _read_position_reports(lake: Lake) -> DataFrame:
    return positions.get_reports_with_precedence(
        lake.table("vehicle_positions")
    ).withColumn(DATE, local_date("fix_time"))


def _read_home_weather_records(lake: Lake) -> DataFrame:
    landed_df = weather.get_station_records(
        lake.table("weather_responses"), settings.home_station()
    )
    loaded_df = lake.table(layout.DAILY_WEATHER).filter(
        F.col("station") == settings.home_station()
    )
    return loaded_df.unionByName(landed_df.select(*loaded_df.columns)).withColumn(
        DATE, F.col("date")
    )


CLEANED_TABLES = {
    EVENTS: CleanedTableSpec(
        ("trip_updates",),
        lambda lake: predictions.predictions(lake.table("trip_updates")),
        predictions.last_of,
    ),
    "fixes": CleanedTableSpec(
        ("vehicle_positions",),
        _read_position_reports,
        positions.first_of,
        in_order=True,
    ),
    "route_alerts": CleanedTableSpec(
        ("alerts",),
        lambda lake: mart.route_alerts(lake.table("alerts")),
        lambda df: df.distinct(),
    ),
    "home_observations": CleanedTableSpec(
        ("weather_responses", layout.DAILY_WEATHER),
        _read_home_weather_records,
        weather.last_of,
    ),
}


class _IncrementalRefresh:
    """A single refresh that advances the tables under a root path from one lake version to a later one."""

    def __init__(
        self,
        versioned_lake: VersionedLake,
        root: str,
        lineage: PartitionLineage,
        latest_version: int,
    ):
        self.spark = versioned_lake.root.spark
        self.source = versioned_lake.root
        self.root = root
        self.bearings = lineage
        self.latest = latest_version

        # A batch both published and rolled back since the last refresh counts as withdrawn: an interrupted refresh may
        # have merged it.
        change_log = versioned_lake.log()[:latest_version]
        active_batches = versioned_lake.at(latest_version).batches
        batch_versions = {change.batch.name: change.version for change in change_log}
        self.merged = {
            batch_versions[batch.name]: batch
            for batch in active_batches
            if batch_versions[batch.name] <= lineage.version
        }
        self.lake = self._lake_of(active_batches)
        self.added = self._lake_of(
            batch
            for batch in active_batches
            if batch_versions[batch.name] > lineage.version
        )
        self.withdrawn = self._lake_of(
            change.batch
            for change in change_log[lineage.version :]
            if change.is_rollback
        )
        self.new = {
            table_name: table_spec.candidates(self.added)
            for table_name, table_spec in CLEANED_TABLES.items()
        }

    def _lake_of(self, batches: Iterable[Batch]) -> Lake:
        return Lake(
            self.spark,
            self.source.uri,
            contents=LakeSnapshot(self.source, tuple(batches)),
        )

    def _bearing_on(self, table_name: str, dates: set[date]) -> Lake:
        """Return a lake of the active, already merged batches that may have contributed to the given date partitions."""
        source_versions = self.bearings.versions(table_name, dates)
        return self._lake_of(
            batch
            for version, batch in self.merged.items()
            if version in source_versions
        )

    def run(self) -> dict[str, set[date]]:
        changed_dates = dict(
            zip(
                CLEANED_TABLES,
                run_concurrently(
                    self.spark,
                    [partial(self._merge, table_name) for table_name in CLEANED_TABLES],
                ),
            )
        )
        schedules = {"trips": self.lake.trips, "calendar": self.lake.calendar}
        schedules["calendar_dates"] = self.lake.calendar_exceptions
        rescheduled_dates = [
            self._rescheduled(*schedule) for schedule in schedules.items()
        ]
        changed_dates[PLANNED] = changed_dates[EVENTS].union(*rescheduled_dates)
        changed_dates[mart.MART_TABLE] = (
            set().union(*changed_dates.values()) & self._observed_dates()
        )
        for table_name, build_table in (
            (PLANNED, self._planned),
            (mart.MART_TABLE, self._route_days),
        ):
            if changed_dates[table_name]:
                tables.overwrite_date_partitions(
                    build_table(changed_dates[table_name]),
                    self._path(table_name),
                    DATE,
                    changed_dates[table_name],
                )
        return changed_dates

    def _path(self, table_name: str) -> str:
        return f"{self.root}/{table_name}"

    def _stored(
        self, table_name: str, schema: StructType, dates: set[date]
    ) -> DataFrame:
        return tables.read_table(self.spark, self._path(table_name), schema).filter(
            is_in(DATE, dates)
        )

    def _observed_dates(self) -> set[date]:
        return set(
            map(
                date.fromisoformat,
                layout.list_partition_values(self.spark, self._path(EVENTS), DATE),
            )
        )

    def _rescheduled(self, table_name: str, current_table: VersionedTable) -> set[date]:
        """Return the observed dates within the effective range of any added or rolled-back snapshot of a table."""
        changed_lakes = [
            lake for lake in (self.added, self.withdrawn) if lake.has(table_name)
        ]
        start_dates = {
            start
            for lake in changed_lakes
            for start in SnapshotIndex.of(lake.table(table_name)).dates
        }
        effective_ranges = [
            (
                start,
                min(
                    (d for d in current_table.snapshots.dates if d > start),
                    default=None,
                ),
            )
            for start in start_dates
        ]
        observed_dates = self._observed_dates()
        return {
            day
            for day in observed_dates
            for start, end in effective_ranges
            if start <= day and (end is None or day < end)
        }

    def _merge(self, table_name: str) -> set[date]:
        table_spec = CLEANED_TABLES[table_name]
        new_df = self.new[table_name]
        path = self._path(table_name)

        def collect_dates(df: DataFrame) -> set[date]:
            return {day for (day,) in df.select(DATE).distinct().collect()}

        rebuild_dates = (
            collect_dates(table_spec.candidates(self.withdrawn))
            if any(map(self.withdrawn.has, table_spec.sources))
            else set()
        )
        upsert_dates = (
            collect_dates(new_df)
            if any(map(self.added.has, table_spec.sources))
            else set()
        )
        self.bearings.note(table_name, upsert_dates, self.latest)
        dates = rebuild_dates | upsert_dates
        if table_name == EVENTS:
            dates |= self._rescheduled("stop_times", self.lake.calls)
        if not dates:
            return dates

        tables.recover_pending_rewrites(
            self.spark, path, DATE, self._schema(table_name)
        )
        previous_dfs = (
            [table_spec.candidates(self._bearing_on(table_name, rebuild_dates))]
            if rebuild_dates
            else []
        )
        rebuild_dfs = [df.filter(is_in(DATE, rebuild_dates)) for df in previous_dfs]
        merged_df = table_spec.combine(
            union_all(
                [
                    self._stored(table_name, new_df.schema, dates - rebuild_dates),
                    new_df,
                    *rebuild_dfs,
                ]
            )
        )
        if table_name == EVENTS:
            merged_df = predictions.with_delays(
                merged_df, self.lake.calls.covering(dates), keep_unmatched=True
            )
        tables.overwrite_date_partitions(
            merged_df.select(*self._schema(table_name).names),
            path,
            DATE,
            dates,
            table_spec.in_order,
        )
        return dates

    def _schema(self, table_name: str) -> StructType:
        """Return the schema of a stored table that the route-day table depends on."""
        if table_name == PLANNED:
            return StructType(
                [mart.MART_SCHEMA[column] for column in (*mart.ROUTE_DAY_KEY, PLANNED)]
            )
        schema = StructType(list(self.new[table_name].schema))
        return schema.add("delay_seconds", "long") if table_name == EVENTS else schema

    def _planned(self, dates: set[date]) -> DataFrame:
        service_days_df = self.lake.service_days.filter(is_in(DATE, dates))
        return mart.count_planned_route_runs(
            service_days_df, self.lake.trips.covering(dates)
        )

    def _route_days(self, dates: set[date]) -> DataFrame:
        stored_dfs = [
            self._stored(table_name, self._schema(table_name), dates)
            for table_name in (*CLEANED_TABLES, PLANNED)
        ]
        events_df, fixes_df, alerts_df, observations_df, planned_df = stored_dfs
        home_weather_df = weather.pivot_measures(observations_df).withColumnRenamed(
            "date", DATE
        )
        return mart.route_days(
            events_df, fixes_df, alerts_df, planned_df, home_weather_df
        )


def _refresh_marker_location(spark: SparkSession, root: str) -> HadoopPath:
    return HadoopPath(spark, root) / "_refreshed.json"


def get_refreshed_version(spark: SparkSession, root: str) -> int:
    """Return the last lake version processed into ``root``. If the marker file is lost, all batches are merged again."""
    return PartitionLineage.read(_refresh_marker_location(spark, root)).version


def refresh(versioned_lake: VersionedLake, root: str) -> dict[str, Sequence[date]]:
    """Refresh the tables under ``root`` to the latest lake version and return the overwritten dates per table.

    The first refresh creates the tables. All are partitioned by ``service_date``, and other partitions are left
    untouched. A given ``root`` must always be refreshed from the same lake.
    """
    spark = versioned_lake.root.spark
    latest_version = len(versioned_lake.log())
    lineage = PartitionLineage.read(_refresh_marker_location(spark, root))
    refreshed_version = lineage.version
    if refreshed_version > latest_version:
        raise ValueError(
            f"{root} has reached version {refreshed_version}, so it does not follow {versioned_lake.root.uri}"
        )
    if refreshed_version == latest_version:
        return {}
    changed_dates = _IncrementalRefresh(
        versioned_lake, root, lineage, latest_version
    ).run()
    lineage.write(_refresh_marker_location(spark, root), latest_version)
    log.info(
        "reached version %d; dates replaced: %s",
        latest_version,
        {table_name: len(dates) for table_name, dates in changed_dates.items()},
    )
    return {
        table_name: sorted(dates)
        for table_name, dates in changed_dates.items()
        if dates
    }


def route_days(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored route-day table."""
    return tables.read_table(spark, f"{root}/{mart.MART_TABLE}", mart.MART_SCHEMA)
