"""Storage paths and partitioning of the raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layover import schemas
from layover.operators.frames import empty
from layover.sinks.folders import HadoopPath

WEATHER = "weather"
DAILY_WEATHER = "noaa_daily_weather"
QUARANTINE = "quarantine"

# Weather table column holding the source file's modification time, in microseconds since the Unix epoch.
FILE_MTIME_COLUMN = "_file_modified_micros"

# A job's output location: a base directory, or a function mapping each table to a path (e.g. a versioned lake batch).
Root = str | Callable[[str], str]


def resolve_table_path(root: Root, table: str) -> str:
    return root(table) if callable(root) else f"{root}/{table}"


def feed_table(feed: str) -> str:
    return f"realtime_gtfs/{feed}"


def relative_table_path(table: str) -> str:
    """Return the path of a landing or raw table relative to its root."""
    return feed_table(table) if table in schemas.FEED_SCHEMAS else table


# Partition column for each raw table, or None if it is unpartitioned.
PARTITION_COLUMNS = {
    **dict.fromkeys(schemas.SCHEDULE_SCHEMAS, "partition_date"),
    WEATHER: "partition_year",
    DAILY_WEATHER: "date",
    **dict.fromkeys(map(feed_table, schemas.FEED_SCHEMAS)),
}


def list_partition_values(spark: SparkSession, path: str, partition: str) -> list[str]:
    """List a table's partition values from its directory names, without reading any data."""
    prefix = f"{partition}="
    return [
        name.removeprefix(prefix)
        for name in HadoopPath(spark, path).names()
        if name.startswith(prefix)
    ]


def read_csv_table(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Read a table that was loaded from CSV files, merging the schemas of all its files.

    The partition column type is explicit because Spark would otherwise infer a value like ``20250101`` as a number.
    """
    if not list_partition_values(spark, path, partition):
        return empty(spark, StructType().add(partition, "string"))
    column_names = spark.read.option("mergeSchema", True).parquet(path).columns
    schema = StructType()
    for name in column_names:
        schema.add(name, "string")
    return spark.read.schema(schema).parquet(path)
