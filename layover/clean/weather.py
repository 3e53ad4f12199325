"""Merge the yearly weather archives and the daily API into one value per station, date and measure.

Values keep their published units: degrees Fahrenheit, inches and miles per hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.ordering import greatest_row
from layover.functions.values import parse_iso_date, number
from layover.ingest import layout
from layover.operators.frames import spread, with_computed
from layover.operators.ranking import first_per_key
from layover.sinks import tables
from layover.sources import csv_files, landing, weather_service

# GHCN-Daily measures: wind speed, precipitation, snowfall, snow depth, and mean, maximum and minimum temperature.
MEASURES = ("AWND", "PRCP", "SNOW", "SNWD", "TAVG", "TMAX", "TMIN")
DAILY_MEASURES = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "AWND")
ARCHIVE_COLUMNS = ("STATION", "DATE", *MEASURES)

# Station ids have this prefix in the API but not in the archives.
STATION_PREFIX = "GHCND:"

VALUE_KEY = ("station", "date", "datatype")


def parse_landed_archives(files: DataFrame) -> DataFrame:
    """Parse the landed archives into string columns, keeping each source file's ``modified_at`` timestamp."""
    blocks = spread(
        csv_files.blocks(
            landing.weather_archives(files).select("modified_at", "content")
        )
    )
    return csv_files.read_columns(blocks, ARCHIVE_COLUMNS, keep=["modified_at"])


def select_raw_archives(raw: DataFrame) -> DataFrame:
    """Select the archive columns and ``modified_at`` from the raw table. Records with no file mtime rank as oldest."""
    column_names = (*ARCHIVE_COLUMNS, layout.FILE_MTIME_COLUMN)
    *string_columns, mtime_micros = [
        F.col(name) if name in raw.columns else F.lit(None).cast("string")
        for name in column_names
    ]
    return raw.select(
        *string_columns, F.timestamp_micros(mtime_micros.try_cast("long"))
    ).toDF(*ARCHIVE_COLUMNS, "modified_at")


def archive_days(records: DataFrame) -> DataFrame:
    """Return one row per station and date with an archived value, with a lower-case column for each measure.

    Non-numeric values, such as ``T`` for a trace amount, become null. Where downloads overlap, each measure takes
    its non-null value from the most recently modified file, with ties broken by the greatest value.
    """
    measure_names = [measure.lower() for measure in MEASURES]
    parsed = with_computed(
        records.toDF("station", "date", *measure_names, "modified_at"),
        station=F.concat(F.lit(STATION_PREFIX), "station"),
        date=parse_iso_date("date"),
        **{name: number(name) for name in measure_names},
    )
    latest_values = [
        F.max(F.when(F.isnotnull(name), F.struct("modified_at", name)))[name].alias(
            name
        )
        for name in measure_names
    ]
    return (
        parsed.dropna(subset=["station", "date"])
        .dropna("all", subset=measure_names)
        .groupBy("date", "station")
        .agg(*latest_values)
    )


def get_latest_values(raw: DataFrame) -> DataFrame:
    """Return the most recently ingested value per station, date and datatype, since daily values can be revised."""
    latest = raw.groupBy(*VALUE_KEY).agg(
        greatest_row("ingestion_time", "value").alias("row")
    )
    return latest.select(*VALUE_KEY, "row.value")


def last_of(raw: DataFrame) -> DataFrame:
    """Return the full rows selected by :func:`get_latest_values`, so they can be merged with later records."""
    return first_per_key(raw, VALUE_KEY, [F.desc("ingestion_time"), F.desc("value")])


def _parse_valid_records(responses: DataFrame) -> DataFrame:
    return weather_service.good_records(responses).withColumnRenamed(
        "fetched_at", "ingestion_time"
    )


def observations(responses: DataFrame) -> DataFrame:
    """Parse all landed responses and deduplicate their records with :func:`get_latest_values`."""
    return get_latest_values(_parse_valid_records(responses))


def get_station_records(responses: DataFrame, station_id: str) -> DataFrame:
    """Return the valid records for one station.

    Any response may contain them, regardless of its request parameters. Responses with neither the station id nor
    an escape sequence cannot match, so they are filtered out before parsing.
    """
    body = F.col("content").cast("string")
    candidates = responses.filter(body.contains(station_id) | body.contains("\\"))
    return _parse_valid_records(candidates).filter(F.col("station") == station_id)


def get_station_observations(responses: DataFrame, station_id: str) -> DataFrame:
    """Return the latest value per date and datatype for one station."""
    return get_latest_values(get_station_records(responses, station_id))


def pivot_measures(
    df: DataFrame, measures: tuple[str, ...] = DAILY_MEASURES
) -> DataFrame:
    """Pivot observations to one row per station and date, with a lower-case column for each measure."""
    measure_columns = [
        F.max(F.when(F.col("datatype") == measure, F.col("value"))).alias(
            measure.lower()
        )
        for measure in measures
    ]
    return (
        df.filter(F.col("datatype").isin(*measures))
        .groupBy("date", "station")
        .agg(*measure_columns)
    )


def daily_weather(archive_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Merge both sources into one row per station and date, with a ``source`` column. API values take precedence."""
    measure_names = [measure.lower() for measure in DAILY_MEASURES]
    joined = (
        pivot_measures(observations_df)
        .alias("daily")
        .join(archive_df.alias("archive"), ["date", "station"], "full")
    )
    from_daily = F.coalesce(*[f"daily.{name}" for name in measure_names]).isNotNull()
    from_archive = F.coalesce(
        *[
            F.when(F.isnull(f"daily.{name}"), F.col(f"archive.{name}"))
            for name in measure_names
        ]
    ).isNotNull()
    source = (
        F.when(from_daily & from_archive, "both")
        .when(from_daily, "daily")
        .when(from_archive, "archive")
    )
    measure_columns = [
        F.coalesce(f"daily.{name}", f"archive.{name}").alias(name)
        for name in measure_names
    ]
    return joined.select(
        "station", "date", *measure_columns, source.alias("source")
    ).filter(F.isnotnull("source"))


def write_daily_weather(
    archive_df: DataFrame, observations_df: DataFrame, path: str
) -> DataFrame:
    """Write the merged weather table partitioned by year, and return it."""
    merged = daily_weather(archive_df, observations_df)
    return tables.replace_partitions(
        merged.withColumn("year", F.year("date")), path, "year"
    )


def _aggregate_first_and_last(histories: DataFrame) -> DataFrame:
    first_fetch = F.min(
        F.struct("first_fetched", (-F.col("first_value")).alias("negated"))
    )
    return (
        histories.groupBy(*VALUE_KEY)
        .agg(
            first_fetch.alias("first"),
            greatest_row("last_fetched", "value").alias("last"),
        )
        .select(
            *VALUE_KEY,
            "last.value",
            (-F.col("first.negated")).alias("first_value"),
            "first.first_fetched",
            "last.last_fetched",
        )
        .withColumn("revised", F.col("value") != F.col("first_value"))
    )


def build_value_histories(responses: DataFrame) -> DataFrame:
    """Return the first and last fetched value per key, with a ``revised`` flag. Ties go to the greater value."""
    records = weather_service.good_records(responses)
    fetched_at = F.col("fetched_at")
    return _aggregate_first_and_last(
        records.withColumns(
            {
                "first_value": F.col("value"),
                "first_fetched": fetched_at,
                "last_fetched": fetched_at,
            }
        )
    )


def merge_responses(responses: DataFrame, path: str) -> None:
    """Upsert responses into a :func:`build_value_histories` table. The merge is idempotent and order-independent."""
    tables.merge(
        build_value_histories(responses), path, "date", _aggregate_first_and_last
    )
