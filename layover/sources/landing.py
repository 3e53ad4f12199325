"""Read raw files from the landing zone and extract metadata from their paths.

Jobs receive landed files as a DataFrame of ``path``, ``modified_at`` and ``content``. Paths are case-sensitive and have
the form ``ROOT/gtfs/GTFSyyyymmdd/TABLE.txt`` or ``ROOT/weather/YEAR-NAME.csv``, where ROOT identifies the source.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import schemas
from layover.functions.values import ColumnOrName, present
from layover.sinks.folders import HadoopPath

SNAPSHOT_PREFIX = "GTFS"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Files above this size are never loaded as a single value.
MAX_INLINE_BYTES = 32 << 20


def read_files(
    spark: SparkSession, folder: str, whole_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Recursively read a directory into a DataFrame of landed files, using the directory itself as ROOT.

    Files larger than ``whole_bytes`` have null ``content`` and their location in ``unread``. Load jobs read these files
    in parallel by byte range.
    """
    parent = HadoopPath(spark, folder).qualified().rsplit("/", 1)[0]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    metadata_cols = [
        F.substr("path", F.lit(len(parent) + 2)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
    ]
    unread = F.struct("path", F.col("_metadata.file_path").alias("uri")).alias("unread")
    small_df = files.filter(F.col("length") <= whole_bytes)
    large_df = files.filter(F.col("length") > whole_bytes)
    return small_df.select(*metadata_cols, "content").unionByName(
        large_df.select(*metadata_cols, unread), allowMissingColumns=True
    )


def read_feed_files(
    spark: SparkSession, folder: str, feed: str, stream: bool = False
) -> DataFrame:
    """Read a directory of ``.pb`` payloads as one poll per file, using the file modification time as ``fetched_at``."""
    reader = spark.readStream if stream else spark.read
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.pb")
        .load(folder)
    )
    return files.select(
        F.col("path").alias("payload_id"),
        F.lit(folder).alias("endpoint"),
        F.lit(feed).alias("feed"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        "content",
    )


def snapshot_key(folder: ColumnOrName) -> Column:
    """Remove every occurrence of the prefix from a snapshot directory name. The result is not validated as a date."""
    return present(F.replace(folder, F.lit(SNAPSHOT_PREFIX), F.lit("")))


def year_key(file_name: ColumnOrName) -> Column:
    """Return a weather archive's name up to the first dash, if any. The result is not validated as a year."""
    return present(F.substring_index(file_name, "-", 1))


def snapshot_files(files: DataFrame) -> DataFrame:
    """Select the files under a snapshot directory, adding ``root``, ``folder``, ``partition_date`` and ``file_name``.

    Files at any depth match. ``file_name`` is relative to the snapshot directory, so it has a slash for nested files.
    """
    parts = F.split("path", "/", 4)
    return (
        files.filter(F.col("path").contains(f"/gtfs/{SNAPSHOT_PREFIX}"))
        .withColumns(
            {
                "root": F.get(parts, 0),
                "folder": F.get(parts, 2),
                "file_name": F.get(parts, 3),
            }
        )
        .filter(
            (F.get(parts, 1) == "gtfs")
            & F.col("folder").startswith(SNAPSHOT_PREFIX)
            & F.isnotnull("file_name")
        )
        .withColumn("partition_date", snapshot_key("folder"))
    )


def is_dated_snapshot() -> Column:
    """Return whether a file's snapshot directory name is the prefix followed by eight digits."""
    return F.col("folder").rlike(rf"^{SNAPSHOT_PREFIX}[0-9]{{8}}\z")


def schedule_files(
    files: DataFrame, tables: Iterable[str] = tuple(schemas.SCHEDULE_SCHEMAS)
) -> DataFrame:
    """Select the files for ``tables`` directly under a snapshot directory, adding ``table_name``."""
    is_requested = F.col("file_name").isin([f"{table}.txt" for table in tables])
    return (
        snapshot_files(files)
        .filter(is_requested)
        .withColumn("table_name", F.substring_index("file_name", ".", 1))
    )


def weather_files(files: DataFrame) -> DataFrame:
    """Select the files directly under a weather directory, adding ``file_name``, ``partition_year`` and ``is_csv``."""
    parts = F.split("path", "/")
    return (
        files.filter(
            F.col("path").contains("/weather/")
            & (F.size(parts) == 3)
            & (F.get(parts, 1) == "weather")
        )
        .withColumn("file_name", F.get(parts, 2))
        .withColumns(
            {
                "partition_year": year_key("file_name"),
                "is_csv": F.col("file_name").endswith(".csv"),
            }
        )
    )


def weather_archives(files: DataFrame) -> DataFrame:
    return weather_files(files).filter("is_csv").drop("is_csv")
