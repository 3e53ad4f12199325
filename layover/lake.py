"""A single entry point for reading the raw and cleaned tables in a data lake directory."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import schemas, settings
from layover.clean import positions, predictions, shapes, timetable, weather
from layover.functions.times import utc_date
from layover.ingest import layout
from layover.operators.frames import empty
from layover.operators.snapshots import VersionedTable
from layover.sinks.folders import HadoopPath
from layover.sinks.tables import read_table
from layover.sinks.versions import LakeSnapshot, VersionedLake

# The arrival timestamp column of each landing table.
LANDING_TIME_COLUMNS = {
    "feed_polls": "fetched_at",
    "weather_responses": "fetched_at",
    "landed_files": "modified_at",
}


class Lake:
    """Reader for the landing and raw tables under a directory, with lazily evaluated cleaned views.

    A table is read from ``NAME.parquet`` or from the path the ingestion jobs write to. Weather is read from the
    landing tables if they exist, falling back to the raw tables they were loaded into.

    ``since`` (inclusive) and ``until`` (exclusive) filter the landing tables by arrival time. If ``cleaned`` is set,
    fixes and stop events are read from that cleaned layer instead of being recomputed.

    A versioned lake is pinned to its latest snapshot at construction, so reads are consistent across tables even if
    new versions are published. Pass ``contents`` to read a different version or a subset of its batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: datetime | None = None,
        until: datetime | None = None,
        cleaned: str | None = None,
        contents: LakeSnapshot | None = None,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self.since = since
        self.until = until
        self.cleaned = cleaned
        versioned_lake = VersionedLake(spark, folder)
        self.contents = contents or (
            versioned_lake.at() if versioned_lake.exists() else None
        )

    def path(self, name: str) -> str:
        if self.contents:
            raise ValueError(
                f"the folder of {name} may hold unpublished batches; a versioned lake is read by table"
            )
        export_path = self.folder / f"{name}.parquet"
        return (
            export_path.uri
            if export_path.exists()
            else (self.folder / layout.relative_table_path(name)).uri
        )

    def has(self, name: str) -> bool:
        if self.contents:
            return self.contents.has(layout.relative_table_path(name))
        return HadoopPath(self.spark, self.path(name)).exists()

    def table(self, name: str) -> DataFrame:
        """Read a landing or raw table with its predefined schema."""
        schema = schemas.TABLE_SCHEMAS[name]
        if self.contents:
            df = self.contents.read(layout.relative_table_path(name), schema)
        else:
            df = (
                self.spark.read.schema(schema)
                .parquet(self.path(name))
                .select(*schema.names)
            )
        if name in LANDING_TIME_COLUMNS and self.since:
            df = df.filter(F.col(LANDING_TIME_COLUMNS[name]) >= self.since)
        if name in LANDING_TIME_COLUMNS and self.until:
            df = df.filter(F.col(LANDING_TIME_COLUMNS[name]) < self.until)
        return df

    def _optional(self, name: str) -> DataFrame:
        return (
            self.table(name)
            if self.has(name)
            else empty(self.spark, schemas.TABLE_SCHEMAS[name])
        )

    def _stored(self, name: str, derived_df: DataFrame) -> DataFrame:
        if self.cleaned and HadoopPath(self.spark, f"{self.cleaned}/{name}").exists():
            return read_table(self.spark, f"{self.cleaned}/{name}", derived_df.schema)
        return derived_df

    @cached_property
    def stops(self) -> VersionedTable:
        return VersionedTable(self.table("stops"), timetable.stops)

    @cached_property
    def routes(self) -> VersionedTable:
        return VersionedTable(self.table("routes"), timetable.routes)

    @cached_property
    def trips(self) -> VersionedTable:
        return VersionedTable(self.table("trips"), timetable.trips)

    @cached_property
    def calls(self) -> VersionedTable:
        return VersionedTable(self.table("stop_times"), timetable.calls)

    @cached_property
    def calendar(self) -> VersionedTable:
        return VersionedTable(self.table("calendar"), timetable.calendar)

    @cached_property
    def calendar_exceptions(self) -> VersionedTable:
        return VersionedTable(
            self.table("calendar_dates"), timetable.calendar_exceptions
        )

    @cached_property
    def shape_points(self) -> VersionedTable:
        return VersionedTable(self._optional("shapes"), shapes.points)

    @cached_property
    def trip_shapes(self) -> VersionedTable:
        return VersionedTable(self._optional("trip_shapes"), shapes.trip_shapes)

    @cached_property
    def service_days(self) -> DataFrame:
        return timetable.service_days(self.calendar, self.calendar_exceptions)

    @cached_property
    def dated_fixes(self) -> DataFrame:
        """Position fixes with a UTC ``fix_date``, the partition column of the stored table."""
        fixes_df = positions.fixes(self.table("vehicle_positions"))
        return self._stored(
            "fixes", fixes_df.withColumn("fix_date", utc_date("fix_time"))
        )

    @cached_property
    def fixes(self) -> DataFrame:
        return self.dated_fixes.drop("fix_date")

    @cached_property
    def stop_events(self) -> DataFrame:
        return self._stored(
            "stop_events", predictions.stop_events(self.table("trip_updates"))
        )

    @cached_property
    def delays(self) -> DataFrame:
        return predictions.with_delays(self.stop_events, self.calls)

    @cached_property
    def archive_days(self) -> DataFrame:
        if self.has("landed_files"):
            return weather.archive_days(
                weather.parse_landed_archives(self.table("landed_files"))
            )
        if self.contents:
            raw_df = self.contents.read_text(layout.WEATHER, "partition_year")
        else:
            raw_df = layout.read_csv_table(
                self.spark, self.path(layout.WEATHER), "partition_year"
            )
        return weather.archive_days(weather.select_raw_archives(raw_df))

    @cached_property
    def observations(self) -> DataFrame:
        if self.has("weather_responses"):
            return weather.observations(self.table("weather_responses"))
        return weather.get_latest_values(self.table(layout.DAILY_WEATHER))

    @cached_property
    def home_observations(self) -> DataFrame:
        if self.has("weather_responses"):
            return weather.get_station_observations(
                self.table("weather_responses"), settings.home_station()
            )
        return self.observations.filter(F.col("station") == settings.home_station())

    @cached_property
    def home_weather(self) -> DataFrame:
        """The home station's weather measures, pivoted to one row per ``service_date``."""
        return (
            weather.pivot_measures(self.home_observations)
            .drop("station")
            .withColumnRenamed("date", "service_date")
        )
